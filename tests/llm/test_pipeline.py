"""The corpus pipeline on a small table: each stage does its part, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gameledger.sources.tables import read_table

STAGE = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    given = read_table(spark, folder, "documents")
    # Repeated rows and rows without text or id, made up for the test.
    odd = given.limit(3).unionByName(given.limit(3).withColumn("text", F.lit(None).cast("string")))
    odd = odd.unionByName(given.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    return given.unionByName(odd).withColumn("score", F.lit("own"))


def test_stages_keep_columns_and_drop_copies(spark, docs, folder):
    for name in list(STAGE)[:-1]:
        out = STAGE[name](spark, docs, folder)
        assert out.schema.simpleString() == docs.schema.simpleString()
        kept = out.collect()
        assert kept and {r.score for r in kept} == {"own"}
        if name == "near-duplicate removal":
            texts = [" ".join((r.text or "").split()).lower() for r in kept]
            assert len(set(texts)) == len(texts)
        assert STAGE[name](spark, docs.limit(0), folder).count() == 0


def test_whole_run(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    rows = found.orderBy("start").collect()
    given = {r.doc_id for r in read_table(spark, folder, "documents").select("doc_id").collect()}
    assert rows and {r.doc_id for r in rows} < given
    assert [r.start for r in rows[1:]] == [r.start + r.n_tokens for r in rows[:-1]]
