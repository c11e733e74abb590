"""Backfill jobs: the window summary and its parts, recomputed over the whole stored feed.

Every record counts here, however late it arrived; the streaming jobs that
drop late data live in ``replay_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.render import emit_minute, summary_line
from panewise.operators import aggregates, ingest, monitoring, panes
from panewise.plans.ingest_jobs import feed
from panewise.session import fresh_output_dir
from panewise.sources import tables
from panewise.sources.sinks import read_table, write_topic

WINDOW_SECONDS = 60
DECLARED_WINDOW_SECONDS = 10
ROLLUP_SECONDS = 300
ELEMENT_LIMIT = 1000


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.records(feed(spark, tables_dir))


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the one-minute window that holds its event time."""
    windowed = aggregates.with_window(records(spark, tables_dir), WINDOW_SECONDS)
    return windowed.select("message_id", "key", "value", "event_time", "window_start", "window_end")


def project_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's value with its window, key dropped, duplicates kept."""
    return aggregates.with_window(records(spark, tables_dir), WINDOW_SECONDS).select("window_start", "value")


def sum_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 64-bit sum per one-minute window and key."""
    return aggregates.sum_per_key(records(spark, tables_dir), WINDOW_SECONDS)


def sum_per_key_wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and key: the sum as a 32-bit wrapping total, next to the exact sum."""
    return aggregates.sum_per_key_wrapped(records(spark, tables_dir), WINDOW_SECONDS)


def window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per one-minute window, all keys, repeats included."""
    return aggregates.window_count(records(spark, tables_dir), WINDOW_SECONDS)


def window_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest single record value per one-minute window, any key."""
    return aggregates.window_max(records(spark, tables_dir), WINDOW_SECONDS)


def attach_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each per-key window sum next to its own window's max and count."""
    per_key = aggregates.key_aggregates(aggregates.with_window(records(spark, tables_dir), WINDOW_SECONDS))
    return aggregates.attach_joined_stats(per_key)


def window_summary_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship summary over every record of the stored feed, no lateness cut."""
    return aggregates.window_summary(records(spark, tables_dir), WINDOW_SECONDS)


def window_summary_backfill_into(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Write the backfill summary to the summary table (replacing the window hours it covers) and read it."""
    tables.write_summary_table(window_summary_backfill(spark, tables_dir), table_dir)
    return tables.read_summary_table(spark, table_dir)


def sized_window(spark: SparkSession, tables_dir: str, seconds: int = DECLARED_WINDOW_SECONDS) -> DataFrame:
    """The backfill summary with the window length chosen at launch (10 s by default)."""
    return aggregates.window_summary(records(spark, tables_dir), seconds)


def rewindow(spark: SparkSession, tables_dir: str, seconds: int = ROLLUP_SECONDS) -> DataFrame:
    """Per-key one-minute sums rolled up into larger windows (five minutes by default)."""
    return aggregates.rewindow(aggregates.sum_per_key(records(spark, tables_dir), WINDOW_SECONDS), seconds)


def stamp_emit_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each backfill summary row with the epoch minute of its clock (here the window end)."""
    summary = window_summary_backfill(spark, tables_dir)
    return summary.select("window_start", "key", emit_minute(F.col("window_end")).alias("emit_minute"))


def summary_lines_at_window_end(summary: DataFrame) -> DataFrame:
    return summary.select(
        "window_start", "key",
        summary_line(
            emit_minute(F.col("window_end")), F.col("key"), F.col("key_sum"),
            F.col("window_max"), F.col("window_count"),
        ).alias("line"),
    )


def format_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published text line of every backfill summary row, clock at window end."""
    return summary_lines_at_window_end(window_summary_backfill(spark, tables_dir))


def write_messages(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish every summary line as one message to a topic folder and read the messages back.

    Writing replaces what an earlier run wrote to the same folder, so a
    restarted job does not duplicate messages.
    """
    topic = topic_dir or fresh_output_dir(spark, "summary_topic")
    write_topic(format_summary(spark, tables_dir), topic)
    return read_table(spark, topic).select("data")


def cap_panes(spark: SparkSession, tables_dir: str, limit: int = ELEMENT_LIMIT) -> DataFrame:
    """Each one-minute window cut into panes of at most ``limit`` records, none lost."""
    windowed = aggregates.with_window(records(spark, tables_dir), WINDOW_SECONDS)
    return panes.cap_panes(windowed, limit).select(
        "window_start", "pane", "key", "key_sum", "pane_max", "pane_count"
    )


def cap_panes_per_key(spark: SparkSession, tables_dir: str, limit: int = ELEMENT_LIMIT) -> DataFrame:
    """Each window and key cut into panes of at most ``limit`` records."""
    windowed = aggregates.with_window(records(spark, tables_dir), WINDOW_SECONDS)
    return panes.cap_panes_per_key(windowed, limit).select("window_start", "key", "pane", "key_sum", "records")


def hot_key_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window: the dominant key and its share of the window's records, to watch skew."""
    per_key = aggregates.key_aggregates(aggregates.with_window(records(spark, tables_dir), WINDOW_SECONDS))
    return monitoring.hot_key_share(per_key)
