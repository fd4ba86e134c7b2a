"""The training-data operators with production settings, over a folder of tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
``documents``, ``pages``, ``benchmark`` and ``labels``, and returns one row for
each document or page of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameledger.llm import (
    collocations,
    decontaminate,
    exact_dedup,
    main_text,
    mixing,
    personal_data,
    quality,
    ranked_search,
    repeated_text,
    secret_scan,
    simhash,
    token_files,
    url_rules,
)
from gameledger.llm.common import small_batches
from gameledger.sources.tables import read_table

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
"""Verdict, host and path of each rule."""

END_ID = 2
PASSING_SCORE = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return read_table(spark, base_dir, name)


def _span_columns(base_kinds: tuple) -> list[Column]:
    """The document's id, how many spans each base kind has, a digest of those, and all spans as text."""
    kinds = [k.name for k in base_kinds]
    base = F.filter("found", lambda s: s["rank"] < len(kinds))
    names = F.col("found.name")
    return [
        F.col("doc_id"),
        *((F.size(names) - F.size(F.array_remove(names, k))).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(personal_data.written(base), 256).alias("base_sha256"),
        personal_data.written(F.col("found")).alias("spans"),
    ]


def repeated_text_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more from earlier text, and what is left."""
    found = repeated_text.without_repeats(_table(spark, base_dir, "documents"), length=100)
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and where it stands."""
    found = personal_data.personal_data(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(*_span_columns(personal_data.BASE_KINDS), F.col("found.score").alias("scores"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document: counts by kind and where they stand."""
    found = secret_scan.find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(*_span_columns(secret_scan.BASE_RULES))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each page."""
    found = main_text.main_text(_table(spark, base_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    judged = url_rules.judge(_table(spark, base_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_counts(_table(spark, base_dir, "documents"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much benchmark text each document repeats, and from which items."""
    docs, benchmark = (_table(spark, base_dir, t) for t in ("documents", "benchmark"))
    found = decontaminate.benchmark_hits(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "hits.n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality probability for each document, learned from the labelled ones."""
    docs, labels = (_table(spark, base_dir, t) for t in ("documents", "labels"))
    scored = quality.quality_scores(docs.select("doc_id", "text"), quality.learn_quality(docs, labels))
    return scored.select(
        "doc_id",
        quality.held_out().alias("held_out"),
        "score",
        (F.col("score") >= PASSING_SCORE).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files_of(docs: DataFrame) -> DataFrame:
    """Write the documents as token files and read back where each one lies in them."""
    manifest = token_files.write_token_files(docs, default_tokenizer(), END_ID)
    return token_files.read_token_files(docs.sparkSession, manifest)


def token_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as files of token ids, read back."""
    return token_files_of(_table(spark, base_dir, "documents"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together most firmly."""
    return collocations.collocations(_table(spark, base_dir, "documents"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, items = (_table(spark, base_dir, t) for t in ("documents", "benchmark"))
    return ranked_search.best_documents(docs, items, best=20)
