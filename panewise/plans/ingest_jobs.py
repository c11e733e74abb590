"""Ingest jobs over the subscriber feed: read, time-stamp, parse, route rejects, monitor.

Each job takes the folder that holds the message tables and returns a
DataFrame; nothing runs until the caller acts on it, except where a job must
write tables first (``load_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators import ingest, json_fields, keys, monitoring
from panewise.session import fresh_output_dir
from panewise.sources.messages import read_feed, table_path
from panewise.sources.sinks import read_table, write_table

FEED = "feed_messages"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, FEED))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its body decoded as UTF-8 text; nothing filtered."""
    return ingest.decode_messages(feed(spark, tables_dir))


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its event time and where that time came from."""
    timed = ingest.with_event_time(feed(spark, tables_dir))
    return timed.select("message_id", "received_at", "event_time", "time_source")


def parse_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the deliveries whose value and event time are valid."""
    return ingest.records(feed(spark, tables_dir))


def dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that cannot become records, unchanged, each with its first reason."""
    return ingest.rejects(feed(spark, tables_dir))


def load_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest job: write the records and rejects tables, check they cover the input, return records.

    Both tables are written under ``output_dir`` (by default a fresh folder
    below the cluster's checkpoint folder). The check compares row counts of
    the two written tables with the input; a mismatch fails the job.
    """
    out = output_dir or fresh_output_dir(spark, "load_records")
    messages = feed(spark, tables_dir)
    # Each table re-reads and re-parses the feed: measured cheaper than caching the
    # classified feed, which is as large as the input.
    classified = ingest.classify(messages)
    write_table(ingest.accepted(classified).select(*ingest.RECORD_COLUMNS), f"{out}/records")
    write_table(
        ingest.rejected(classified).select(
            "message_id", "data", "attributes", "publish_time", "received_at", "reason"
        ),
        f"{out}/rejects",
    )
    written_records = read_table(spark, f"{out}/records")
    written_rejects = read_table(spark, f"{out}/rejects")
    check_coverage(messages, written_records, written_rejects)
    return written_records


def check_coverage(messages: DataFrame, records: DataFrame, rejects: DataFrame) -> None:
    """Fail unless accepted plus rejected rows equal the input rows."""
    counts = (
        messages.select(F.lit(1).alias("input"), F.lit(0).alias("output"))
        .unionByName(records.select(F.lit(0).alias("input"), F.lit(1).alias("output")))
        .unionByName(rejects.select(F.lit(0).alias("input"), F.lit(1).alias("output")))
        .agg(F.sum("input").alias("input"), F.sum("output").alias("output"))
        .first()
    )
    if (counts["input"] or 0) != (counts["output"] or 0):
        raise ValueError(f"ingest lost or repeated rows: {counts['input']} read, {counts['output']} written")


def observe_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute: deliveries read, records parsed and messages rejected."""
    return monitoring.flow_counts(ingest.classify(feed(spark, tables_dir)))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected deliveries per publish hour and reason."""
    return monitoring.reject_reasons_by_hour(ingest.classify(feed(spark, tables_dir)))


def event_time_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per publish hour by where their event time came from."""
    return monitoring.time_sources_by_hour(ingest.with_event_time(feed(spark, tables_dir)))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: records and approximate p50/p90/p99 of received minus event time."""
    return monitoring.delay_quantiles_by_hour(ingest.records(feed(spark, tables_dir)))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish hour: how many deliveries were repeats of an earlier delivery of the same message.

    Repeats count again in every summary, so this sizes how much redelivery
    inflates window counts and sums.
    """
    return monitoring.redeliveries_by_hour(feed(spark, tables_dir))


def deduplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per published message, the one received first, with the number of its deliveries."""
    return ingest.first_deliveries(ingest.records(feed(spark, tables_dir)))


def deduplicate_records_into(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Write the deduplicated records table to ``table_dir``, replacing an earlier run's, and return it."""
    write_table(deduplicate_records(spark, tables_dir), table_dir)
    return read_table(spark, table_dir)


def subscription_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute: how many messages still awaited their last delivery, and since when."""
    return monitoring.subscription_backlog(feed(spark, tables_dir))


def load_json_messages(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the fields of all messages that are JSON objects to a table, one row per leaf, and return it."""
    out = table_dir or fresh_output_dir(spark, "json_fields")
    write_table(json_fields.json_fields(ingest.classify(feed(spark, tables_dir))), out)
    return read_table(spark, out)


def current_key_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup table of all keys: latest value by event time, and running totals."""
    return keys.merged_state(keys.state_parts(ingest.records(feed(spark, tables_dir))))


def key_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the spans in which it kept reporting without a pause of five minutes."""
    return keys.sessions(ingest.records(feed(spark, tables_dir)))


def key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that differ from another only in case, outer white space or Unicode form."""
    return keys.spellings(ingest.records(feed(spark, tables_dir)))
