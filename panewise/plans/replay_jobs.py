"""Streaming-equivalent jobs: what the live summary keeps, drops and emits, computed over the stored feed.

They apply the stream's late-data rule (see ``operators.replay``) so that
audits, reports and reconciliations match a live run with the same settings.
The live jobs themselves are in ``panewise.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.render import emit_minute, summary_line
from panewise.functions.timecols import add_seconds, floor_time
from panewise.operators import aggregates, ingest, monitoring, panes, repairs, replay
from panewise.plans.ingest_jobs import feed
from panewise.sources import tables
from panewise.sources.sinks import write_table

WINDOW_SECONDS = 60
DECLARED_WINDOW_SECONDS = 10
ROLLUP_SECONDS = 300
DECLARED_LATENESS_SECONDS = 300
FLUSH_DELAY_SECONDS = 60
SWEEP_LATENESS_MINUTES = (0, 1, 2, 5, 10, 30)


def flagged(spark: SparkSession, tables_dir: str, lateness_seconds: int = 0,
            window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    return replay.flag_late(ingest.classify(feed(spark, tables_dir)), lateness_seconds, window_seconds)


def drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the zero-lateness stream keeps, with their one-minute window."""
    kept = flagged(spark, tables_dir).filter(~F.col("late"))
    return kept.select("message_id", "key", "value", "event_time", "received_at", "window_start")


def late_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the zero-lateness stream drops, with the watermark that dropped each."""
    late = flagged(spark, tables_dir).filter(F.col("late"))
    return late.select("message_id", "key", "value", "event_time", "received_at", "window_start", "watermark")


def write_late_records(spark: SparkSession, tables_dir: str, side_dir: str) -> DataFrame:
    """Write the records the zero-lateness stream drops to a side table and return them."""
    write_table(late_record_audit(spark, tables_dir), side_dir)
    return spark.read.parquet(side_dir)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window: records, how many the stream drops as late, and the largest delay."""
    groups = replay.flag_late_groups(ingest.classify(feed(spark, tables_dir)), 0, WINDOW_SECONDS, by_key=False)
    return groups.groupBy("window_start").agg(
        F.sum("key_count").alias("records"),
        F.sum(F.when(F.col("late"), F.col("key_count")).otherwise(0)).alias("late_records"),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )


def lateness_sweep(spark: SparkSession, tables_dir: str,
                   minutes: tuple[int, ...] = SWEEP_LATENESS_MINUTES) -> DataFrame:
    """For each candidate lateness, how many records the stream would drop and keep.

    One pass over per-batch, per-window counts: a record is late under
    lateness L when the zero-lateness watermark of its batch is at least L past
    its window end.
    """
    groups = replay.flag_late_groups(ingest.classify(feed(spark, tables_dir)), 0, WINDOW_SECONDS, by_key=False)
    slack = replay.late_slack_micros()
    counts = groups.agg(
        F.sum("key_count").alias("total"),
        *[F.sum(F.when(slack >= F.lit(m * 60_000_000), F.col("key_count")).otherwise(0)).alias(f"late_{m}")
          for m in minutes],
    )
    rows = ", ".join(f"{m}, late_{m}" for m in minutes)
    return counts.select(
        "total", F.expr(f"stack({len(minutes)}, {rows}) AS (lateness_minutes, late_records)")
    ).select(
        F.col("lateness_minutes").cast("int"),
        F.coalesce(F.col("late_records"), F.lit(0)).cast("long").alias("late_records"),
        (F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(F.col("late_records"), F.lit(0))).cast("long")
        .alias("kept_records"),
    )


def watermark_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch: records, the watermark in force, and records dropped as late."""
    classified = ingest.classify(feed(spark, tables_dir))
    batches = replay.batch_table(classified)
    late = (
        replay.flag_late_groups(classified, 0, WINDOW_SECONDS, by_key=False, batches=batches)
        .groupBy("batch_minute")
        .agg(F.sum(F.when(F.col("late"), F.col("key_count")).otherwise(0)).alias("late_records"))
    )
    return batches.join(late, "batch_minute", "left").select(
        "batch_minute", "records", "watermark",
        F.coalesce(F.col("late_records"), F.lit(0)).cast("long").alias("late_records"),
    )


def on_time_groups(classified: DataFrame, lateness_seconds: int, window_seconds: int,
                   batches: DataFrame | None = None) -> DataFrame:
    """Per arrival batch, window and key: aggregates of the records the stream keeps."""
    groups = replay.flag_late_groups(classified, lateness_seconds, window_seconds, batches=batches)
    return groups.filter(~F.col("late"))


def closed_summary(classified: DataFrame, lateness_seconds: int, window_seconds: int) -> DataFrame:
    """Summary of on-time records for windows the stream has closed by its end."""
    batches = replay.batch_table(classified)
    on_time = on_time_groups(classified, lateness_seconds, window_seconds, batches)
    summary = aggregates.attach_stats(aggregates.rollup(on_time, ("window_start",)))
    closes_by = add_seconds(replay.last_event_time(batches), -lateness_seconds)
    end = add_seconds(F.col("window_start"), window_seconds)
    return summary.filter(end <= closes_by).withColumn("window_end", end)


def closed_rollup(classified: DataFrame, window_seconds: int, rollup_seconds: int) -> DataFrame:
    """The closed windows' summary windowed once more, for larger windows that the stream has closed by its end."""
    batches = replay.batch_table(classified)
    per_key = aggregates.rollup(on_time_groups(classified, 0, window_seconds, batches), ("window_start",))
    larger = per_key.withColumn("window_start", floor_time(F.col("window_start"), rollup_seconds))
    end = add_seconds(F.col("window_start"), rollup_seconds)
    summary = aggregates.attach_stats(aggregates.rollup(larger, ("window_start",)))
    return summary.filter(end <= replay.last_event_time(batches)).withColumn("window_end", end)


def drained_summary(classified: DataFrame, window_seconds: int) -> DataFrame:
    """The summary of every window, and whether the feed's own time closed it or only the drain at its end."""
    batches = replay.batch_table(classified)
    summary = aggregates.attach_stats(aggregates.rollup(on_time_groups(classified, 0, window_seconds, batches), ("window_start",)))
    closed = add_seconds(F.col("window_start"), window_seconds) <= replay.last_event_time(batches)
    return summary.withColumn("closed_by", F.when(closed, "event_time").otherwise("drain"))


def live_rollup(spark: SparkSession, tables_dir: str, seconds: int = ROLLUP_SECONDS) -> DataFrame:
    """The live summary's one-minute windows windowed again: per closed five minutes and key, sum, max and count."""
    return closed_rollup(ingest.classify(feed(spark, tables_dir)), WINDOW_SECONDS, seconds).select(
        "window_start", "window_end", "key", "key_sum", "window_max", "window_count")


def drain_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the live summary publishes of a feed that ends: every window, also those still open at the end."""
    summary = drained_summary(ingest.classify(feed(spark, tables_dir)), WINDOW_SECONDS)
    line = summary_line(emit_minute(), F.col("key"), F.col("key_sum"), F.col("window_max"), F.col("window_count"))
    return summary.withColumn("line", line)


def window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per closed one-minute window and key, on-time sum, window max and count, and the line.

    The line's emit minute is the wall clock at emission, as a live run stamps it.
    """
    summary = closed_summary(ingest.classify(feed(spark, tables_dir)), 0, WINDOW_SECONDS)
    line = summary_line(emit_minute(), F.col("key"), F.col("key_sum"), F.col("window_max"), F.col("window_count"))
    return summary.select(
        "window_start", "window_end", "key", "key_sum", "window_max", "window_count", line.alias("line")
    )


def allow_lateness(spark: SparkSession, tables_dir: str,
                   lateness_seconds: int = DECLARED_LATENESS_SECONDS) -> DataFrame:
    """The streaming summary with a grace period for late records (five minutes by default)."""
    summary = closed_summary(ingest.classify(feed(spark, tables_dir)), lateness_seconds, WINDOW_SECONDS)
    return summary.select("window_start", "key", "key_sum", "window_max", "window_count")


def sized_window_stream(spark: SparkSession, tables_dir: str,
                        seconds: int = DECLARED_WINDOW_SECONDS) -> DataFrame:
    """The zero-lateness streaming summary with the window length chosen at launch (10 s by default)."""
    summary = closed_summary(ingest.classify(feed(spark, tables_dir)), 0, seconds)
    return summary.select("window_start", "key", "key_sum", "window_max", "window_count")


def delta_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch, window and key: only what the batch adds, over on-time records."""
    on_time = on_time_groups(ingest.classify(feed(spark, tables_dir)), 0, WINDOW_SECONDS)
    return panes.delta_panes(on_time).select(
        "batch_minute", "window_start", "key", "key_sum", "pane_max", "pane_count"
    )


def upsert_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final content of the summary table the stream keeps current, open windows included."""
    on_time = on_time_groups(ingest.classify(feed(spark, tables_dir)), 0, WINDOW_SECONDS)
    summary = aggregates.attach_stats(aggregates.rollup(on_time, ("window_start",)))
    return summary.select("window_start", "key", "key_sum", "window_max", "window_count")


def flush_after_delay(spark: SparkSession, tables_dir: str, delay_seconds: int = FLUSH_DELAY_SECONDS) -> DataFrame:
    """Early partial sums per window and key, one per processing-time pane of ``delay_seconds``."""
    on_time = flagged(spark, tables_dir).filter(~F.col("late"))
    return panes.flush_panes(on_time, delay_seconds)


def publish_early_panes(spark: SparkSession, tables_dir: str, delay_seconds: int = FLUSH_DELAY_SECONDS) -> DataFrame:
    """Early results: the line of each window and key's partial sum, ``delay_seconds`` after its pane opened."""
    on_time = flagged(spark, tables_dir).filter(~F.col("late"))
    return panes.early_lines(on_time, delay_seconds)


def replay_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery of the stored feed with the arrival batch in which a replay hands it to a live job."""
    messages = feed(spark, tables_dir)
    return replay.in_batches(messages, replay.numbered_batches(messages))


def gateway_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish hour and sending gateway: deliveries, and how many were rejected, untimed or late."""
    classified = ingest.classify(feed(spark, tables_dir))
    return monitoring.gateway_health(classified, replay.batch_table(classified))


def repair_late_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the live summary table that late records would have changed, with the live and the true totals."""
    groups = replay.flag_late_groups(ingest.classify(feed(spark, tables_dir)), 0, WINDOW_SECONDS)
    return repairs.late_corrections(groups)


def repair_late_windows_into(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Correct the summary table at ``table_dir`` to the true totals and return the corrections it needed.

    The window hours that hold a wrong row are rewritten whole; a second run
    finds nothing to correct and writes nothing.
    """
    truth = aggregates.summarize(aggregates.with_window(ingest.records(feed(spark, tables_dir)), WINDOW_SECONDS))
    live = tables.read_summary_table(spark, table_dir)
    corrections = repairs.table_corrections(live, truth).checkpoint()
    hours = corrections.select(tables.window_hour(F.col("window_start")).alias("window_hour")).distinct()
    wrong = truth.withColumn("window_hour", tables.window_hour(F.col("window_start"))).join(
        hours, "window_hour", "left_semi")
    tables.write_summary_table(wrong, table_dir)
    return corrections
