"""Loads deal large logs to more tasks and leave the session as it was."""

from __future__ import annotations

import pytest

from gameledger.plans import warehouse
from gameledger.plans.warehouse import Warehouse
from gameledger.schemas import FX_RATES, RAW_PURCHASES, RAW_REGISTRATIONS

WIDTH = "spark.sql.shuffle.partitions"


def test_a_load_widens_its_shuffles_with_the_logs(spark, tmp_path, monkeypatch):
    before = dict(spark.conf.getAll)
    seen = []

    def judge(*_):
        seen.append(int(spark.conf.get(WIDTH)))
        raise InterruptedError

    monkeypatch.setattr(warehouse, "judge_new_rows", judge)
    registrations = spark.createDataFrame([], RAW_REGISTRATIONS)
    for lines in (10, 4_000_000):
        purchases = spark.range(lines).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_PURCHASES])
        with pytest.raises(InterruptedError):
            warehouse.load_new_rows(registrations, purchases, spark.createDataFrame([], FX_RATES), Warehouse(spark, str(tmp_path / "w")))
    assert seen == [int(before[WIDTH]), 20]
    assert dict(spark.conf.getAll) == before
