"""Jobs that keep tables and side outputs: idempotent upserts, redrive appends, window overwrites."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from streams import write_minute_files
from test_streaming import feed_rows

from panewise.operators import ingest, replay
from panewise.plans import ingest_jobs, replay_jobs, summary_jobs, topic_jobs
from panewise.sources.messages import FEED_SCHEMA
from panewise.streaming import panes as panes_stream


def rows_of(df, columns=None):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_merge_summary_lines_counts_each_message_once(spark, sf001, scratch_dir):
    table = f"{scratch_dir}/merged"
    first = rows_of(topic_jobs.merge_summary_panes_into(spark, sf001, table))
    again = rows_of(topic_jobs.merge_summary_panes_into(spark, sf001, table))
    assert first == again == rows_of(topic_jobs.merge_summary_panes(spark, sf001))


def test_parsed_lines_and_quarantine_cover_every_message(spark, sf001, scratch_dir):
    topic_jobs.publish_parsed_lines(spark, sf001, f"{scratch_dir}/lines", f"{scratch_dir}/quarantine")
    good = spark.read.parquet(f"{scratch_dir}/lines").count()
    bad = spark.read.parquet(f"{scratch_dir}/quarantine")
    distinct = topic_jobs.summary_topic(spark, sf001).select("message_id").distinct().count()
    assert good + bad.count() == distinct
    assert bad.filter(F.col("data").isNull()).count() == 0


def test_redrive_appends_once_and_overwrites_only_touched_windows(spark, sf001, scratch_dir):
    records = f"{scratch_dir}/records"
    ingest_jobs.load_records(spark, sf001, scratch_dir)
    before = spark.read.parquet(records).count()
    recovered = topic_jobs.redrive_dead_letters(spark, sf001).count()
    topic_jobs.redrive_into(spark, sf001, records, f"{scratch_dir}/still_failing")
    after_once = spark.read.parquet(records).count()
    topic_jobs.redrive_into(spark, sf001, records, f"{scratch_dir}/still_failing")
    assert spark.read.parquet(records).count() == after_once
    assert before < after_once <= before + recovered
    summary = f"{scratch_dir}/summary"
    backfill = summary_jobs.window_summary_backfill_into(spark, sf001, summary)
    assert rows_of(backfill) == rows_of(summary_jobs.window_summary_backfill(spark, sf001).drop("window_end"))
    got = topic_jobs.window_summary_with_redrive_into(spark, sf001, summary)
    assert rows_of(got) == rows_of(topic_jobs.window_summary_with_redrive(spark, sf001))


def test_late_side_outputs_match_audit(spark, sf001, scratch_dir):
    written = replay_jobs.write_late_records(spark, sf001, f"{scratch_dir}/late")
    assert rows_of(written) == rows_of(replay_jobs.late_record_audit(spark, sf001))


def test_live_late_audit_and_progress_metrics(spark, scratch_dir):
    rows = feed_rows(seed=23, minutes=15)
    write_minute_files(rows, f"{scratch_dir}/in")
    panes_stream.start_late_record_audit(
        spark, f"{scratch_dir}/in", f"{scratch_dir}/late", f"{scratch_dir}/state", f"{scratch_dir}/chk",
        files_per_batch=1, trigger={"availableNow": True},
    ).wait()
    columns = ["message_id", "key", "value", "event_time", "received_at", "window_start", "watermark"]
    classified = ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA))
    model = replay.flag_late(classified).filter("late").select(*columns)
    assert rows_of(spark.read.parquet(f"{scratch_dir}/late"), columns) == rows_of(model)

    progress = panes_stream.read_progress(spark, f"{scratch_dir}/state").orderBy("batch_id").collect()
    counts = replay.flag_late_groups(classified, by_key=False).groupBy("batch_minute").agg(
        F.sum("key_count").alias("records"), F.max("watermark").alias("watermark"),
        F.sum(F.when(F.col("late"), F.col("key_count")).otherwise(0)).alias("late"))
    expected = [tuple(r)[1:] for r in counts.orderBy("batch_minute").collect()]
    assert [tuple(r)[1:] for r in progress if r.records] == expected
