"""Live pane jobs: per-batch deltas, a summary table merged batch by batch, late records, and panes of a capped size.

Deltas and merges run in ``foreachBatch`` on raw records, where Spark does not
drop late rows by itself. So each batch applies the stream's late rule
explicitly: a small ``marks`` table keeps, per batch id, the largest event
time seen so far, and batch ``n`` drops records whose window ends at or
before the mark of batch ``n - 2`` minus the lateness. That is also the rule
of the live summary, so a record is in its lines or in the late audit. Every write replaces
only what its own run and batch id wrote: replaying a batch after a restart
changes nothing, and a job started with fresh progress adds to what is there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panewise.functions.timecols import MICROS_PER_SECOND, floor_time
from panewise.operators import aggregates, ingest
from panewise.sources.sinks import BATCH_COLUMN, read_if_present, write_batch_partition
from panewise.streaming.summary import (
    NO_DATA_BATCHES,
    RunningJob,
    apply_trigger,
    classified_stream,
    closable_stream,
    on_time_records,
    setting,
)
from panewise.streaming.turns import run_part


MARK_SCHEMA = "records long, running_max_us long, previous_max_us long, watermark_us long, late_records long"


def batch_mark(spark: SparkSession, records: DataFrame, batch_id: int, marks_dir: str,
               lateness_seconds: int = 0, window_seconds: int = 60) -> int | None:
    """The batch's watermark in microseconds, or None for the first two batches.

    It is the largest event time up to two batches earlier, minus the
    lateness. One row per batch keeps what the next one needs, next to the
    batch's records and how many of them are late, so the marks are also the
    progress report of all batches. Only the previous batch's row is read.
    """
    last = None
    if batch_id > 0:
        marks = read_if_present(spark, f"{marks_dir}/{BATCH_COLUMN}={batch_id - 1}", MARK_SCHEMA)
        last = marks.first() if marks is not None else None
    two_back = last["previous_max_us"] if last else None
    watermark = None if two_back is None else two_back - lateness_seconds * MICROS_PER_SECOND
    totals = aggregates.with_window(records, window_seconds).agg(
        F.count(F.lit(1)).alias("records"), F.max(F.unix_micros("event_time")).alias("max_us"),
        F.count_if(F.unix_micros("window_end") <= F.lit(watermark).cast("long")).alias("late"),
    ).first()
    previous = last["running_max_us"] if last else None
    running = max((t for t in (previous, totals["max_us"]) if t is not None), default=None)
    row = (totals["records"], running, previous, watermark, totals["late"])
    write_batch_partition(spark.createDataFrame([row], MARK_SCHEMA), marks_dir, batch_id)
    return watermark


def read_progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every batch of a pane or audit job: its records, the watermark in force and its late records."""
    return spark.read.parquet(f"{state_dir}/marks").select(
        BATCH_COLUMN, "records", F.timestamp_micros("watermark_us").alias("watermark"), "late_records")


def batch_deltas(on_time: DataFrame, records: DataFrame) -> DataFrame:
    """Per window and key: this batch's sum, with the batch-and-window max and count.

    The batch is tagged with the minute of its earliest delivery.
    """
    per_key = aggregates.key_aggregates(on_time, ("window_start",))
    first_us = records.agg(F.min(F.unix_micros("received_at"))).first()[0]
    return aggregates.attach_stats(per_key, ("window_start",), "pane_max", "pane_count").select(
        floor_time(F.timestamp_micros(F.lit(first_us)), 60).alias("batch_minute"),
        "window_start", "key", "key_sum", "pane_max", "pane_count",
    )


def start_delta_panes(spark: SparkSession, source_dir: str | DataFrame, panes_dir: str, state_dir: str,
                      checkpoint_dir: str,
                      *, window_seconds: int = 60, lateness_seconds: int = 0,
                      files_per_batch: int | None = None, trigger: dict | None = None) -> RunningJob:
    """Start the stream that writes, per micro-batch, only what that batch adds to each window."""
    run = run_part(spark, f"{checkpoint_dir}/delta_panes-run")
    classified = classified_stream(spark, source_dir, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        records = ingest.accepted(batch).select(*ingest.RECORD_COLUMNS).persist()
        try:
            mark = batch_mark(spark, records, batch_id, f"{state_dir}/marks/{run}", lateness_seconds, window_seconds)
            on_time = on_time_records(records, mark, window_seconds)
            write_batch_partition(batch_deltas(on_time, records), f"{panes_dir}/{run}", batch_id)
        finally:
            records.unpersist()

    query = apply_trigger(
        classified.writeStream.option("checkpointLocation", f"{checkpoint_dir}/delta_panes").foreachBatch(write),
        trigger,
    ).start()
    return RunningJob({"delta_panes": query})


def start_late_record_audit(spark: SparkSession, source_dir: str | DataFrame, side_dir: str, state_dir: str,
                            checkpoint_dir: str, *, window_seconds: int = 60, lateness_seconds: int = 0,
                            files_per_batch: int | None = None, trigger: dict | None = None) -> RunningJob:
    """Start the stream that writes every record the summary drops as late, with the watermark, to a side table."""
    run = run_part(spark, f"{checkpoint_dir}/late_audit-run")
    classified = classified_stream(spark, source_dir, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        records = ingest.accepted(batch).select(*ingest.RECORD_COLUMNS).persist()
        try:
            mark = batch_mark(spark, records, batch_id, f"{state_dir}/marks/{run}", lateness_seconds, window_seconds)
            windowed = aggregates.with_window(records, window_seconds)
            late = windowed.filter(F.unix_micros("window_end") <= F.lit(mark).cast("long"))
            watermark = F.timestamp_micros(F.lit(mark).cast("long"))
            write_batch_partition(
                late.select("message_id", "key", "value", "event_time", "received_at", "window_start",
                            watermark.alias("watermark")),
                f"{side_dir}/{run}", batch_id,
            )
        finally:
            records.unpersist()

    query = apply_trigger(
        classified.writeStream.option("checkpointLocation", f"{checkpoint_dir}/late_audit").foreachBatch(write),
        trigger,
    ).start()
    return RunningJob({"late_audit": query})


def merge_deltas(deltas: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add one batch's per-(window, key) aggregates to the summary table.

    The table keeps each batch's rows in a partition of their own and adds them
    up when it is read. A batch replaces nothing but its own partition, so a
    crash at any point, followed by the replay of the batch, leaves the right totals.
    """
    write_batch_partition(deltas.select("window_start", "key", "key_sum", "key_max", "key_count"), table_dir, batch_id)


def start_upsert_window_summary(spark: SparkSession, source_dir: str | DataFrame, table_dir: str,
                                state_dir: str,
                                checkpoint_dir: str, *, window_seconds: int = 60, lateness_seconds: int = 0,
                                files_per_batch: int | None = None, trigger: dict | None = None) -> RunningJob:
    """Start the stream that keeps a (window, key) summary table current, merging each batch."""
    run = run_part(spark, f"{checkpoint_dir}/upsert-run")
    classified = classified_stream(spark, source_dir, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        records = ingest.accepted(batch).select(*ingest.RECORD_COLUMNS).persist()
        try:
            mark = batch_mark(spark, records, batch_id, f"{state_dir}/marks/{run}", lateness_seconds, window_seconds)
            on_time = on_time_records(records, mark, window_seconds)
            merge_deltas(aggregates.key_aggregates(on_time, ("window_start",)), f"{table_dir}/{run}", batch_id)
        finally:
            records.unpersist()

    query = apply_trigger(
        classified.writeStream.option("checkpointLocation", f"{checkpoint_dir}/upsert").foreachBatch(write),
        trigger,
    ).start()
    return RunningJob({"upsert": query})


def read_summary_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's current totals per window and key."""
    return aggregates.attach_stats(aggregates.rollup(spark.read.parquet(table_dir), ("window_start",)))


FLUSH_OUTPUT = T.StructType([
    T.StructField("window_us", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("pane_index", T.IntegerType()),
    T.StructField("opened_us", T.LongType()),
    T.StructField("key_sum", T.LongType()),
    T.StructField("records", T.LongType()),
])
FLUSH_STATE = T.StructType([
    T.StructField("window_us", T.LongType()),
    T.StructField("window_end_us", T.LongType()),
    T.StructField("pane_index", T.IntegerType()),
    T.StructField("opened_us", T.LongType()),
    T.StructField("key_sum", T.LongType()),
    T.StructField("records", T.LongType()),
])


def _pane_step(opens_new_pane, shorten=lambda frame: frame):
    """Per (window, key) state machine over records in arrival order.

    State is the open pane only: its index, opening time, sum and size.
    ``opens_new_pane(opened_us, count, arrived_us)`` says whether a record
    starts the next pane. A pane is published when the next one opens, and the
    last one when the watermark passes the window's end, which also releases
    the group's state. ``shorten`` may merge rows of each Arrow batch that
    always share a pane, before the key's whole micro-batch is put together.
    """
    def step(group_key, frames, state: GroupState):
        key = group_key[1]
        out = []
        if state.hasTimedOut:
            window_us, _, pane, opened, total, count = state.get
            out.append((window_us, key, pane, opened, total, count))
            state.remove()
        else:
            pdf = pd.concat([shorten(f) for f in frames], ignore_index=True).sort_values(["arrived_us", "message_id"], kind="stable")
            window_us, window_end_us = int(pdf["window_us"].iloc[0]), int(pdf["window_end_us"].iloc[0])
            if state.exists:
                _, _, pane, opened, total, count = state.get
            else:
                pane, opened, total, count = -1, None, 0, 0
            for t, v, n in zip(pdf["arrived_us"].tolist(), pdf["value"].tolist(), pdf["records"].tolist()):
                if opened is not None and not opens_new_pane(opened, count, t):
                    total, count = total + v, count + n
                    continue
                if opened is not None:
                    out.append((window_us, key, pane, opened, total, count))
                pane, opened, total, count = pane + 1, t, v, n
            state.update((window_us, window_end_us, pane, opened, total, count))
            state.setTimeoutTimestamp(max(window_end_us // 1000, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in FLUSH_OUTPUT.fields])
    return step


def _stateful_panes(records: DataFrame, window_seconds: int, step) -> DataFrame:
    grouped = (
        records.withWatermark("event_time", "0 seconds")
        .select(F.window("event_time", f"{window_seconds} seconds").alias("window"), "key", "message_id",
                "received_at", "value")
        .select(
            "window", "key", "message_id",
            F.unix_micros("window.start").alias("window_us"), F.unix_micros("window.end").alias("window_end_us"),
            F.unix_micros("received_at").alias("arrived_us"), F.col("value").cast("long").alias("value"),
            F.lit(1).cast("long").alias("records"),
        )
        .groupBy("window", "key")
    )
    return grouped.applyInPandasWithState(
        step, FLUSH_OUTPUT, FLUSH_STATE, "append", GroupStateTimeout.EventTimeTimeout,
    ).select(
        F.timestamp_micros("window_us").alias("window_start"), "key", "pane_index",
        F.timestamp_micros("opened_us").alias("opened_at"), "key_sum", "records",
    )


def start_cap_panes_per_key(spark: SparkSession, source_dir: str | DataFrame, panes_dir: str, checkpoint_dir: str,
                            *, limit: int = 1000, window_seconds: int = 60,
                            files_per_batch: int | None = None, trigger: dict | None = None,
                            feed_ended: bool = False) -> RunningJob:
    """Start the stream that cuts each window and key into panes of at most ``limit`` records, in arrival order.

    A full pane is published as soon as the next record arrives; the last,
    partial pane when the window closes. No record is dropped, and a hot key
    never holds more than one open pane in state.
    """
    records = ingest.accepted(closable_stream(spark, source_dir, files_per_batch, checkpoint_dir, feed_ended))
    panes = _stateful_panes(records, window_seconds, _pane_step(lambda opened, count, t: count >= limit))
    writer = apply_trigger(
        panes.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/cap_panes").option("path", panes_dir),
        trigger,
    )
    with setting(spark, NO_DATA_BATCHES, feed_ended):
        query = writer.start()
    return RunningJob({"cap_panes": query})
