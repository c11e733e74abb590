"""Exact duplicates of an incoming batch against an immutable snapshot, and within the batch.

Texts are compared without their white space. A snapshot stores one row per
distinct text and, for every bucket of its digests, a static binary-fuse filter.
An incoming batch is first grouped by digest, so that many copies count once,
and each distinct digest is screened by its bucket's filter. Only those the
filter lets through are joined with the snapshot's rows, and only for those both
texts are read and compared byte for byte. The rest are new.

Of equal texts the one with the most characters before white space was removed
stays, then the smallest doc_id. Null text counts as empty; all empty texts are
equal. Rows that share a doc_id are one document and stay or go together; a row
without a doc_id wins only if all its equals lack one too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.llm import fuse_filter
from panewise.llm.common import SPACE_CLASS, saved, small_side, whole_text

DIGESTS_PER_FILTER = 250_000


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts (``digest, key, bucket, best, n``) and one filter per bucket."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, f"[{SPACE_CLASS}]+", "")


def digests(docs: DataFrame, is_new: Column) -> DataFrame:
    """``doc_id, digest`` (SHA-256 of the normalised text), ``n_chars`` and ``is_new`` of every row of ``docs``."""
    text = whole_text()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(normalised(text), 256)).alias("digest"),
                       F.length(text).alias("n_chars"), F.coalesce(is_new, F.lit(False)).alias("is_new"))


def distinct_texts(rows: DataFrame) -> DataFrame:
    """One row per digest with its best document and row count; copies are combined before the shuffle."""
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))).alias("best")
    return rows.groupBy("digest").agg(best, F.count(F.lit(1)).alias("n")).withColumn("key", F.xxhash64("digest"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.col("key"), F.lit(buckets)).cast("int")


def take_snapshot(texts: DataFrame) -> Snapshot:
    """An immutable snapshot of ``distinct_texts`` rows with a filter per bucket of some 250,000 digests."""
    texts = saved(texts)
    buckets = texts.count() // DIGESTS_PER_FILTER + 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        seed, segment, table = fuse_filter.build(rows["key"].to_numpy())
        return pd.DataFrame({"bucket": [key[0]], "seed": [seed], "segment": [segment], "slots": [table]})

    texts = texts.withColumn("bucket", _bucket(buckets))
    filters = texts.select("bucket", "key").groupBy("bucket").applyInPandas(
        build, "bucket int, seed int, segment int, slots binary")
    return Snapshot(texts, saved(filters), buckets)


def screened(snapshot: Snapshot, texts: DataFrame) -> DataFrame:
    """The keys of ``texts`` that their bucket's filter lets through."""
    def probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if filters.empty or rows.empty:
            return rows.iloc[:0][["key"]]
        f = filters.iloc[0]
        return rows[["key"]][fuse_filter.contains(rows["key"].to_numpy(), int(f["seed"]), int(f["segment"]), f["slots"])]

    incoming = texts.select(_bucket(snapshot.buckets).alias("bucket"), "key")
    return incoming.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(probe, "key long")


def matched(snapshot: Snapshot, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Digests of ``texts`` whose text is, byte for byte, one of the snapshot's; ``docs`` holds the texts of both."""
    known = snapshot.texts.select("digest", F.col("best.minus_id").alias("old"))
    candidates = saved(texts.join(screened(snapshot, texts), "key", "left_semi").join(known, "digest").select(
        "digest", F.explode(F.array(-F.col("old"), -F.col("best.minus_id"))).alias("doc_id")))
    # Copies of one document have one doc_id; the texts below are those of single representatives.
    wanted = small_side(candidates, candidates.count())
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).join(wanted, "doc_id")
    texts_read = read.groupBy("digest").agg(F.min(normalised(F.col("text"))).alias("low"), F.max(normalised(F.col("text"))).alias("high"))
    return texts_read.filter(F.col("low") == F.col("high")).select("digest")


def deduplicate(docs: DataFrame, is_new: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, digest, n_chars, keep_id, group_size``.

    Rows for which ``is_new`` holds, a condition on any columns of ``docs``, form the
    incoming batch, the others the snapshot; by default half of the documents, picked by a hash of the doc_id.
    The groups do not depend on the choice.
    """
    is_new = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1 if is_new is None else is_new
    rows = saved(digests(docs, is_new))
    snapshot = take_snapshot(distinct_texts(rows.filter("NOT is_new")))
    batch = saved(distinct_texts(rows.filter("is_new")))
    joint = matched(snapshot, batch, docs).withColumn("joint", F.lit(True))
    sides = snapshot.texts.select("digest", "best", "n", F.lit(False).alias("is_new")).union(
        batch.select("digest", "best", "n", F.lit(True).alias("is_new")))
    # A digest that both sides hold is one group only if its texts were found equal.
    groups = sides.join(joint, "digest", "left").withColumn("part", F.when(F.col("joint"), F.lit(False)).otherwise(F.col("is_new")))
    groups = groups.groupBy("digest", "part").agg(
        F.max("best").alias("best"), F.sum("n").alias("group_size"), F.collect_set("is_new").alias("sides"))
    named = groups.select("digest", F.explode("sides").alias("is_new"), (-F.col("best.minus_id")).alias("keep_id"), "group_size")
    return rows.join(named, ["digest", "is_new"]).select("doc_id", "digest", "n_chars", "keep_id", "group_size")
