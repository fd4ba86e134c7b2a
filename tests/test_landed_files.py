"""Logs and rate responses read from files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gameledger.plans.warehouse import Warehouse, ingest_raw_logs
from gameledger.schemas import PURCHASE_FIELDS, PURCHASE_LOG
from gameledger.sources.json_lines import read_landed_logs
from gameledger.sources.rates import daily_rates, read_landed_rates
from gameledger.sources.tables import read_table
from tests.oracle import normalised


def _land(folder, response_id, requested, status, body: bytes):
    place = folder / f"response_id={response_id}" / f"requested_at={requested.replace(':', '%3A')}" / f"status={status}"
    place.mkdir(parents=True)
    (place / "body.json").write_bytes(body)


def test_rates_come_from_whole_files(spark, tmp_path):
    # Invented responses: one over several lines, a revision, an empty one, a cut-off one, an error.
    first = b'{"rates": {\n  "2020-05-01": {"EUR": 0.9,\r\n "GBP": 0.8},\n  "2020-05-02": {}\n}}\n'
    _land(tmp_path, 1, "2020-06-01 08:00:00", 200, first)
    _land(tmp_path, 2, "2020-07-01 08:00:00", 200, b'{"rates": {"2020-05-01": {"EUR": 0.95}}}')
    _land(tmp_path, 3, "2020-08-01 08:00:00", 200, b"")
    _land(tmp_path, 4, "2020-08-01 08:00:00", 200, first[:40])
    _land(tmp_path, 5, "2020-08-01 08:00:00", 429, b'{"rates": {"2020-05-01": {"EUR": 7}}}')
    landed = read_landed_rates(spark, str(tmp_path))
    known = {r.response_id: (r.requested_at, r.status) for r in landed.collect()}
    assert known[1] == (dt.datetime(2020, 6, 1, 8), 200) and known[5][1] == 429
    got = {(r.rate_date, r.currency): r.rate for r in daily_rates(landed).collect()}
    assert got == {(dt.date(2020, 5, 1), "EUR"): 0.95, (dt.date(2020, 5, 1), "GBP"): 0.8}


def test_logs_load_alike_however_lines_are_spread(spark, data_root, tmp_path):
    lines = read_table(spark, f"{data_root}/sf0.001", "log_lines")
    loaded = []
    for files in (1, 5):
        landed = tmp_path / f"landed-{files}"
        for log in ("log_user_register", PURCHASE_LOG):
            own = lines.where(F.substring_index("file_name", "/", 1) == log).select("line")
            own.repartition(files).write.text(str(landed / log))
        wh = Warehouse(spark, str(tmp_path / f"wh-{files}"))
        for _ in range(2):  # loading again replaces the rows
            ingest_raw_logs(read_landed_logs(spark, str(landed)), wh, quarantine=True)
        raw = wh.read("raw_purchases")
        assert raw.select("index").distinct().count() == raw.count()
        loaded.append(normalised(raw.select(*PURCHASE_FIELDS).collect()))
    wh = Warehouse(spark, str(tmp_path / "wh-table"))
    ingest_raw_logs(lines, wh, quarantine=True)
    assert loaded[0] == loaded[1] == normalised(wh.read("raw_purchases").select(*PURCHASE_FIELDS).collect())
