"""Windowing and the three window aggregates: sum per key, window max and window count.

Design: raw records are aggregated exactly once, by ``(window, key)``, with
map-side partial aggregation, so each record is read and parsed once. The
window's max and count are then rolled up from those per-key rows (max of
maxima, sum of counts) with a window function partitioned by the window; it
runs over one row per key, never over raw records, and spills rather than
failing when a window has very many keys. (Attaching the roll-up with a join
would make Spark plan the per-key aggregate twice, scanning the feed twice.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.timecols import add_seconds, floor_time
from panewise.session import materialize_small

# Two years of one-minute windows: some 30 bytes each, about 30 MB as a broadcast table.
BROADCAST_WINDOWS = 1_000_000
INT32_RANGE = 2**32
INT32_MIN = -(2**31)


def with_window(records: DataFrame, seconds: int = 60, time_col: str = "event_time") -> DataFrame:
    """Adds ``window_start`` and ``window_end`` of the epoch-aligned tumbling window."""
    start = floor_time(F.col(time_col), seconds)
    return records.withColumn("window_start", start).withColumn(
        "window_end", add_seconds(F.col("window_start"), seconds)
    )


def key_aggregates(windowed: DataFrame, groups: Sequence[str] = ("window_start",)) -> DataFrame:
    """One row per group and key: ``key_sum`` (64-bit), ``key_max`` and ``key_count``."""
    return windowed.groupBy(*groups, "key").agg(
        F.sum(F.col("value").cast("long")).alias("key_sum"),
        F.max("value").alias("key_max"),
        F.count(F.lit(1)).alias("key_count"),
    )


def window_stats(per_key: DataFrame, groups: Sequence[str] = ("window_start",)) -> DataFrame:
    """Largest value and record count of each group, rolled up from per-key rows."""
    return per_key.groupBy(*groups).agg(
        F.max("key_max").alias("window_max"),
        F.sum("key_count").alias("window_count"),
    )


def rollup(per_key: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Re-aggregates finer per-key rows (``key_sum, key_max, key_count``) to ``groups`` and key."""
    return per_key.groupBy(*groups, "key").agg(
        F.sum("key_sum").alias("key_sum"),
        F.max("key_max").alias("key_max"),
        F.sum("key_count").alias("key_count"),
    )


def attach_stats(per_key: DataFrame, groups: Sequence[str] = ("window_start",),
                 max_name: str = "window_max", count_name: str = "window_count") -> DataFrame:
    """Gives each per-key row the largest value and record count of its whole group."""
    whole = Window.partitionBy(*groups)
    return per_key.select(
        *groups, "key", "key_sum",
        F.max("key_max").over(whole).alias(max_name),
        F.sum("key_count").over(whole).alias(count_name),
    )


def attach_joined_stats(per_key: DataFrame, groups: Sequence[str] = ("window_start",)) -> DataFrame:
    """The result of ``attach_stats``, for windows with more keys than one task should hold.

    The per-key rows are saved, so that their totals per window and the rows
    themselves come from one pass over the records. Windows are few next to keys:
    while their number is small they are broadcast and no per-key row moves, else
    adaptive execution splits a large window's join.
    """
    rows = materialize_small(per_key)
    stats = materialize_small(window_stats(rows, groups))
    stats = F.broadcast(stats) if stats.count() <= BROADCAST_WINDOWS else stats
    return rows.join(stats, list(groups)).select(*groups, "key", "key_sum", "window_max", "window_count")


def summarize(windowed: DataFrame, groups: Sequence[str] = ("window_start",),
              max_name: str = "window_max", count_name: str = "window_count") -> DataFrame:
    """Per group and key: the key's sum next to the group's largest value and record count."""
    return attach_stats(key_aggregates(windowed, groups), groups, max_name, count_name)


def window_summary(records: DataFrame, seconds: int = 60) -> DataFrame:
    """``window_start, window_end, key, key_sum, window_max, window_count`` over all records."""
    summary = summarize(with_window(records, seconds))
    return summary.select(
        "window_start", add_seconds(F.col("window_start"), seconds).alias("window_end"),
        "key", "key_sum", "window_max", "window_count",
    )


def sum_per_key(records: DataFrame, seconds: int = 60) -> DataFrame:
    return with_window(records, seconds).groupBy("window_start", "key").agg(
        F.sum(F.col("value").cast("long")).alias("key_sum")
    )


def wrap_int32(exact: F.Column) -> F.Column:
    """The signed 32-bit two's-complement value congruent to ``exact`` modulo 2^32."""
    return (F.pmod(exact - F.lit(INT32_MIN), F.lit(INT32_RANGE)) + F.lit(INT32_MIN)).cast("int")


def sum_per_key_wrapped(records: DataFrame, seconds: int = 60) -> DataFrame:
    sums = sum_per_key(records, seconds)
    return sums.select(
        "window_start", "key",
        wrap_int32(F.col("key_sum")).alias("key_sum_32"),
        F.col("key_sum").alias("exact_sum"),
        (wrap_int32(F.col("key_sum")).cast("long") != F.col("key_sum")).alias("overflowed"),
    )


def window_count(records: DataFrame, seconds: int = 60) -> DataFrame:
    return with_window(records, seconds).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("window_count")
    )


def window_max(records: DataFrame, seconds: int = 60) -> DataFrame:
    return with_window(records, seconds).groupBy("window_start").agg(F.max("value").alias("window_max"))


def rewindow(key_sums: DataFrame, seconds: int) -> DataFrame:
    """Rolls per-key window sums up into larger epoch-aligned windows of ``seconds``."""
    regrouped = key_sums.withColumn("window_start", floor_time(F.col("window_start"), seconds))
    return regrouped.groupBy("window_start", "key").agg(F.sum("key_sum").alias("key_sum")).select(
        "window_start", add_seconds(F.col("window_start"), seconds).alias("window_end"), "key", "key_sum"
    )
