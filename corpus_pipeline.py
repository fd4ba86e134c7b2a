"""From raw documents to a tokenized training corpus.

``STAGES`` names the stages in order.  Each takes the session, the documents that
the stage before it kept, and the folder of input tables, and returns documents
with the same columns; the last returns where each document lies in the written
token files.  ``run`` applies them all to the ``documents`` table.

Every stage takes texts of any length and any further columns.  A missing text counts
as an empty one, which the classifier scores like any other; documents without words
are near duplicates of each other, and the mix leaves them out.  Of repeated rows one
stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameledger.llm import decontaminate, mixing, quality, queries, simhash
from gameledger.llm.common import free_name, small_batches
from gameledger.session import staged
from gameledger.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    small_batches(spark)
    network = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    own = free_name(docs, "own_score")  # the documents may bring a score of their own
    scored = quality.quality_scores(docs.withColumnRenamed("score", own), network)
    good = scored.where(F.col("score") >= queries.PASSING_SCORE)
    return good.drop("score").withColumnRenamed(own, "score").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=3)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents."""
    return decontaminate.without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source by its target weight; repeats become further documents."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as files of token ids."""
    return queries.token_files_of(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages, each to what the stage before it stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
