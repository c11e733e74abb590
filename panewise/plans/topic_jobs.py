"""Jobs over the output and error topics: read published lines back, triage and redrive dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators import aggregates, ingest, lines, redrive
from panewise.plans.ingest_jobs import feed
from panewise.sources import tables
from panewise.sources.messages import read_feed, read_topic, table_path
from panewise.sources.sinks import as_messages, write_table

SUMMARY_LINES = "summary_lines"
ERROR_MESSAGES = "error_messages"
ARCHIVE_MESSAGES = "archive_messages"
ARCHIVE_LINES = "archive_lines"
WINDOW_SECONDS = 60


def summary_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, SUMMARY_LINES))


def error_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, ERROR_MESSAGES))


def parse_summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published lines back as typed rows, one per message; malformed lines go to quarantine."""
    return lines.typed_lines(summary_topic(spark, tables_dir))


def merge_summary_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emit minute and key: the pane deltas added up, each published line counted once."""
    return lines.merge_panes(lines.typed_lines(summary_topic(spark, tables_dir)))


def pane_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emit minute: whether all lines carry the same window max and count."""
    return lines.pane_consistency(lines.typed_lines(summary_topic(spark, tables_dir)))


def redrive_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-topic messages that the current rules turn into valid records."""
    return redrive.recovered(error_topic(spark, tables_dir))


def error_topic_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-topic messages counted by recorded reason and by the reason given today."""
    return redrive.triage(error_topic(spark, tables_dir))


def window_summary_with_redrive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill summary over the feed's records plus the records recovered from the error topic."""
    feed_records = ingest.records(feed(spark, tables_dir)).select("key", "value", "event_time")
    recovered = redrive.recovered(error_topic(spark, tables_dir)).select("key", "value", "event_time")
    combined = feed_records.unionByName(recovered)
    summary = aggregates.summarize(aggregates.with_window(combined, WINDOW_SECONDS))
    return summary.select("window_start", "key", "key_sum", "window_max", F.col("window_count"))


def publish_parsed_lines(spark: SparkSession, tables_dir: str, lines_dir: str, quarantine_dir: str) -> None:
    """Write the typed lines and, separately, the malformed lines with their raw data."""
    topic = summary_topic(spark, tables_dir)
    write_table(lines.typed_lines(topic), lines_dir)
    write_table(lines.quarantined_lines(topic), quarantine_dir)


def merge_summary_panes_into(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Upsert the published lines into the (emit_minute, key) table and return its content."""
    tables.merge_summary_lines(spark, lines.typed_lines(summary_topic(spark, tables_dir)), table_dir)
    return tables.read_merged_lines(spark, table_dir)


def redrive_into(spark: SparkSession, tables_dir: str, records_dir: str, still_failing_dir: str) -> DataFrame:
    """Append recovered dead letters to the records table once; keep the rest with today's reason.

    A recovered message is appended under its original id (the error message's
    own id when that is unknown), skipping ids the records table already holds,
    so running the redrive again adds nothing.
    """
    errors = error_topic(spark, tables_dir)
    recovered = redrive.reparse(errors).filter(F.col("reason").isNull()).select(
        F.coalesce(F.try_element_at(F.col("attributes"), F.lit("source_message_id")), F.col("message_id"))
        .alias("message_id"),
        "key", "value", "event_time", F.col("publish_time").alias("received_at"),
    )
    present = tables.read_if_present(spark, records_dir)
    if present is not None:
        # Only the ids being redriven are looked up; the records table is scanned, never shuffled.
        already = present.select("message_id").join(recovered.select("message_id"), "message_id", "left_semi")
        recovered = recovered.join(already.distinct(), "message_id", "left_anti")
    recovered.checkpoint().write.mode("append").parquet(records_dir)
    write_table(redrive.still_failing(errors), still_failing_dir)
    return spark.read.parquet(records_dir)


def window_summary_with_redrive_into(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Recompute the windows that recovered records touch and overwrite them in the summary table.

    Whole window hours are recomputed from the feed plus the recovered
    records and replaced; every other hour of the table is left as it was.
    """
    summary = window_summary_with_redrive(spark, tables_dir)
    touched = (
        redrive.recovered(error_topic(spark, tables_dir))
        .select(tables.window_hour(F.col("event_time")).alias("window_hour")).distinct()
    )
    affected = summary.withColumn("window_hour", tables.window_hour(F.col("window_start"))).join(
        touched, "window_hour", "left_semi"
    )
    tables.write_summary_table(affected.drop("window_hour"), table_dir)
    return tables.read_summary_table(spark, table_dir)


def _published_and_archived(spark: SparkSession, tables_dir: str, lines_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    topic = read_topic(spark, lines_dir or table_path(tables_dir, ARCHIVE_LINES))
    return lines.typed_lines(topic), ingest.records(read_feed(spark, table_path(tables_dir, ARCHIVE_MESSAGES)))


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emit minute and key: what an earlier run published against a recomputation from the archived feed."""
    return lines.reconcile(*_published_and_archived(spark, tables_dir), WINDOW_SECONDS)


def publish_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One further pane for every total that an earlier run left out or got wrong."""
    return lines.corrections(*_published_and_archived(spark, tables_dir), WINDOW_SECONDS)


def publish_corrections_into(spark: SparkSession, tables_dir: str, lines_dir: str) -> DataFrame:
    """Add the missing panes to the topic at ``lines_dir``, which holds the published lines; a second run adds none."""
    missing = lines.corrections(*_published_and_archived(spark, tables_dir, lines_dir), WINDOW_SECONDS).checkpoint()
    messages = as_messages(missing).select(
        F.concat(F.lit("correction-"), F.sha2("data", 256)).alias("message_id"), "data", "attributes",
        F.current_timestamp().alias("publish_time"))
    messages.write.mode("append").parquet(lines_dir)
    return missing
