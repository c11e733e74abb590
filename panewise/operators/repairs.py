"""Corrections of a summary table that was kept without the late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTALS = ("key_sum", "window_max", "window_count")
COLUMNS = ("window_start", "key", *(c for total in TOTALS for c in (f"live_{total}", total)))


def _wrong(rows: DataFrame) -> DataFrame:
    same = F.lit(True)
    for total in TOTALS:
        same = same & F.col(f"live_{total}").eqNullSafe(F.col(total))
    return rows.filter(~same).select(*COLUMNS)


def late_corrections(groups: DataFrame) -> DataFrame:
    """True and live totals of every window and key whose live row is missing or wrong.

    Takes per-batch aggregates with their ``late`` flag, so both sides come
    from one pass: the live totals are those of the groups that were on time.
    """
    live = ~F.col("late")
    per_key = groups.groupBy("window_start", "key").agg(
        F.sum("key_sum").alias("key_sum"), F.max("key_max").alias("key_max"), F.sum("key_count").alias("key_count"),
        F.sum(F.when(live, F.col("key_sum"))).alias("live_key_sum"),
        F.max(F.when(live, F.col("key_max"))).alias("live_key_max"),
        F.sum(F.when(live, F.col("key_count"))).alias("live_key_count"),
    )
    whole = Window.partitionBy("window_start")
    present = F.col("live_key_count").isNotNull()
    return _wrong(per_key.select(
        "window_start", "key", "key_sum", "live_key_sum",
        F.max("key_max").over(whole).alias("window_max"),
        F.sum("key_count").over(whole).alias("window_count"),
        F.when(present, F.max("live_key_max").over(whole)).alias("live_window_max"),
        F.when(present, F.sum("live_key_count").over(whole)).alias("live_window_count"),
    ))


def table_corrections(live: DataFrame, truth: DataFrame) -> DataFrame:
    """The same rows for a stored summary table, compared with the true totals."""
    renamed = live.select("window_start", "key", *(F.col(total).alias(f"live_{total}") for total in TOTALS))
    return _wrong(truth.join(renamed, ["window_start", "key"], "left"))
