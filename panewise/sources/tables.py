"""Result tables kept up to date in place: the window summary and merged summary lines.

The summary table is partitioned by the hour of its windows, and an update
recomputes and replaces whole hours, so running it again after a crash mends
them. The merged-lines table only grows: it holds the lines themselves and
adds them up when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.timecols import MICROS_PER_SECOND, floor_div
from panewise.operators.lines import merge_panes
from panewise.sources.sinks import read_if_present

SUMMARY_COLUMNS = ("window_start", "key", "key_sum", "window_max", "window_count")
LINE_COLUMNS = ("message_id", "emit_minute", "key", "key_sum", "publish_time")


def _overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition).parquet(path)
    )


def window_hour(col: F.Column) -> F.Column:
    return floor_div(F.unix_micros(col), 3600 * MICROS_PER_SECOND)


def write_summary_table(summary: DataFrame, table_dir: str) -> None:
    """Write summary rows, replacing every window hour they cover and keeping the others."""
    rows = summary.select(*SUMMARY_COLUMNS).withColumn("window_hour", window_hour(F.col("window_start")))
    _overwrite_partitions(rows, table_dir, "window_hour")


def read_summary_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*SUMMARY_COLUMNS)


def merge_summary_lines(spark: SparkSession, typed_lines: DataFrame, table_dir: str) -> None:
    """Add well-formed lines to the merged-lines table, each message id once.

    Only lines the table lacks are appended, and nothing is rewritten: reading
    the same messages again, in another order or after a crash, adds nothing.
    """
    new = typed_lines.select(*LINE_COLUMNS)
    present = read_if_present(spark, table_dir)
    if present is not None:
        new = new.join(present.select("message_id"), "message_id", "left_anti").select(*LINE_COLUMNS)
    new.checkpoint().write.mode("append").parquet(table_dir)


def read_merged_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per emit minute and key: the pane deltas added up; a line that two writers added counts once."""
    return merge_panes(spark.read.parquet(table_dir).dropDuplicates(["message_id"]))
