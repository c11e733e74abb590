"""Early results: each key's partial sum a fixed delay after its pane opened.

A pane opens at a window and key's first record that is in none, takes what
arrives during the delay, and is published when the feed's clock reaches its due
time, whether or not another message comes. What a batch leaves open, one row per
window and key, is the first arrival of the next one (see ``streaming.turns``).
Records that are late for their window are left out, and a window's rows go once
no more records can be on time for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.functions.timecols import add_seconds
from panewise.operators import ingest, panes
from panewise.sources.sinks import as_messages, write_batch_partition
from panewise.streaming.summary import RunningJob, folder_or_sender, on_time_records, start_turns
from panewise.streaming.turns import Turn, read_open, run_part, take_turn, write_open

PANE_SCHEMA = ("window_start timestamp, key string, pane_index int, opened_at timestamp, key_sum long, records long, "
               "pane_max int, published boolean, new boolean, kept boolean")
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def advance(on_time: DataFrame, key: Column, folder: str, batch_id: int, turn: Turn, delay_seconds: int,
            window_seconds: int) -> DataFrame:
    """Add a batch's records to the open panes per window and ``key``; returns the published ones.

    Those that fall due with this batch are ``new``; earlier ones are still there
    while they may serve a later line.
    """
    group = ["window_start", "key"]
    before = read_open(on_time.sparkSession, folder, batch_id, PANE_SCHEMA).filter("kept").drop("kept")
    carried = before.filter("NOT published").select(
        F.unix_micros("window_start").alias("window_us"), "key", F.unix_micros("opened_at").alias("arrived_us"),
        F.col("key_sum").alias("sum_at"), F.col("records").alias("n_at"), F.col("pane_max").cast("long").alias("max_at"))
    cut = panes.delayed_panes(panes.arrivals(on_time, key).unionByName(carried), delay_seconds)
    # An open pane keeps its number; after a published one comes the next.
    first = before.groupBy(*group).agg(F.max(F.col("pane_index") + F.col("published").cast("int")).alias("first"))
    reached = lambda time, seconds, now_us: F.coalesce(F.unix_micros(add_seconds(F.col(time), seconds)) <= F.lit(now_us).cast("long"), F.lit(False))
    numbered = cut.join(first, group, "left").withColumn("pane_index", F.col("pane_index") + F.coalesce("first", F.lit(0))).drop("first")
    rows = numbered.withColumn("published", reached("opened_at", delay_seconds, turn.clock_us) | F.lit(bool(turn.ended))).withColumn(
        "new", F.lit(True)).unionByName(before.filter("published").withColumn("new", F.lit(False)))
    # The last pane's number is needed while records can still be on time for the window, and any pane by keys whose
    # own pane opened during it.
    numbering = (F.col("pane_index") == F.max("pane_index").over(Window.partitionBy(*group))) & ~reached(
        "window_start", window_seconds, turn.before_us)
    kept = ~F.col("published") | numbering | ~reached("opened_at", 2 * delay_seconds, turn.clock_us)
    return write_open(rows.withColumn("kept", kept), folder, batch_id).filter("published").drop("published", "kept")


def start_early_panes(spark: SparkSession, source: str | DataFrame, checkpoint_dir: str, *,
                      topic: str | Callable[[DataFrame, int], None] | None = None, panes_dir: str | None = None,
                      delay_seconds: int = 60, window_seconds: int = 60, files_per_batch: int | None = None,
                      trigger: dict | None = None, feed_ended: bool = False) -> RunningJob:
    """Start the job that publishes partial sums ``delay_seconds`` after their pane opened.

    ``topic`` takes one line per pane, as messages without key or attributes: a
    folder, or a function that sends one batch (``sources.sinks.sent_once``).
    ``panes_dir`` takes the panes as rows. A batch repeated after a crash sends the
    same lines under the same batch id. ``feed_ended`` publishes what is open at
    the end of what ``availableNow`` takes.
    """
    part = run_part(spark, f"{checkpoint_dir}/early_panes-run")
    state = f"{checkpoint_dir}/early_panes-state"
    send = folder_or_sender(topic, part) if topic else None

    def publish(batch: DataFrame, batch_id: int, ended: bool) -> None:
        turn = take_turn(batch, batch_id, f"{state}/turns", ended, window_seconds=window_seconds)
        on_time = on_time_records(ingest.accepted(batch), turn.watermark_us, window_seconds)
        due = advance(on_time, F.col("key"), f"{state}/keys", batch_id, turn, delay_seconds, window_seconds).filter("new")
        if send:
            # The window's statistics have panes of their own, of which the latest published one stays for later lines.
            whole = advance(on_time, F.lit(""), f"{state}/windows", batch_id, turn, delay_seconds, window_seconds)
            lines = panes.pane_lines(due, whole, delay_seconds).persist()
            if not lines.isEmpty():
                send(as_messages(lines), batch_id)
            lines.unpersist()
        if panes_dir:
            write_batch_partition(due.drop("pane_max", "new"), f"{panes_dir}/{part}", batch_id)

    return start_turns(spark, "early_panes", source, checkpoint_dir, publish, files_per_batch=files_per_batch,
                       trigger=trigger or DEFAULT_TRIGGER, ended=feed_ended)
