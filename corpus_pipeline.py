"""From raw documents to packed training sequences.

Five stages, each on what its predecessor kept: quality rules, exact
duplicates, near duplicates, redaction of secrets, packing. Every stage is
written as Parquet below the cluster's checkpoint folder and read again, so a
lost executor costs one stage at most.

Stages take and return the columns of ``documents``; the last one returns the
packing table. Decisions are made per doc_id. Of rows that repeat one, the
exact-duplicate stage keeps a single row; a row without one is never removed.

The stages' tables stay in the folder given as ``output_dir``, or in a new one
below the checkpoint folder; whoever runs the pipeline removes them when the
result is no longer needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm import exact_dedup, packing, quality_rules, secret_scans, simhash
from panewise.llm.common import documents, let, saved, small_side, tokenizer_folder
from panewise.session import fresh_output_dir

SHINGLE_WORDS = 4
SEQUENCE_TOKENS = 2048


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids of ``removed``."""
    gone = saved(removed.select("doc_id").distinct())
    return docs.join(small_side(gone, gone.count()), "doc_id", "left_anti").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, quality_rules.quality_verdicts(docs).filter("NOT kept"))


def _once(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with one row for every doc_id that ``ids`` holds several times."""
    repeated = saved(ids.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    n = repeated.count()
    if not n:
        return docs
    side = small_side(repeated, n)
    others = docs.join(side, "doc_id", "left_anti").select(*docs.columns)
    return others.union(docs.join(side, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    groups = saved(exact_dedup.deduplicate(docs).select("doc_id", "keep_id"))
    return _once(_without(docs, groups.filter("doc_id != keep_id")), groups)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, simhash.near_duplicates(docs, SHINGLE_WORDS).filter("doc_id != component_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a placeholder for every secret; ``n_chars`` follows where a text changed."""
    cleaned = let(F.struct(F.col("text").alias("before"), secret_scans.redacted(F.col("text")).alias("after")), lambda t: F.struct(
        t["after"].alias("text"),
        F.when(t["after"] != t["before"], F.length(t["after"]).cast("long")).otherwise(F.col("n_chars")).alias("n_chars")))
    # One column of the result holds both, so that no name of the table can clash with a helper's.
    whole = docs.select(cleaned.alias("cleaned"), F.struct(*docs.columns).alias("row"))
    return whole.select(*(F.col(f"{'cleaned' if c in ('text', 'n_chars') else 'row'}.{c}").alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, SEQUENCE_TOKENS, tokenizer_folder())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """The packing table of the ``documents`` table in ``sf_dir`` after all stages."""
    folder = output_dir or fresh_output_dir(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
