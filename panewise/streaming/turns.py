"""Turns: micro-batches that also come when no message does, each with its place on the feed's clock.

A live job that only acts on messages leaves its last results waiting on a
quiet feed. Here a ticking stream without rows runs next to the messages, so
there is a batch at every trigger, and everything that falls due by time is
published on time.

**Late rule.** A record is late if its window ends at or before the largest
event time up to two batches earlier, minus the lateness. Only batches with
deliveries count, so neither pauses nor stops move that mark.

**Clock.** While messages come, the time is the latest arrival time seen, which
makes a replay of old messages behave as the live feed did. While none come, it
goes on with the wall clock.

**Open windows.** What is not yet published is kept in two small tables that
take turns: a batch reads the one of its predecessor and writes its own. A batch
repeated after a crash finds its saved turn, and so its clock, and does the same
again.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.timecols import MICROS_PER_SECOND, add_seconds
from panewise.operators import aggregates
from panewise.sources.messages import FEED_SCHEMA
from panewise.sources.sinks import BATCH_COLUMN, read_if_present, write_batch_partition

OPEN_SCHEMA = "window_start timestamp, key string, key_sum long, key_max int, key_count long"
# Lets availableNow take files in several batches although the ticking stream cannot; a query reads it while it runs.
SEVERAL_BATCHES = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"
# A feed without deliveries for this long is taken as quiet.
QUIET_SECONDS = 60


@dataclass(frozen=True)
class Turn:
    """One batch of a live job; times in microseconds, None while unknown."""

    deliveries: int
    records: int
    late_records: int
    newest_us: int | None      # largest event time so far
    before_us: int | None      # the same without the latest batch with deliveries: the next one's late mark
    watermark_us: int | None   # this batch's late mark
    clock_us: int              # the feed's clock
    heard_us: int              # that clock at the latest delivery
    wall_us: int
    ended: int                 # 1 if the batch closes an ended feed

    def closed_by(self, lateness_seconds: int = 0, quiet_seconds: int = QUIET_SECONDS) -> int | None:
        """Windows that end up to here can be published.

        No later record can be on time for them; on a quiet or ended feed, that
        the feed has passed them is enough.
        """
        quiet = self.ended or self.clock_us - self.heard_us >= quiet_seconds * MICROS_PER_SECOND
        passed = self.newest_us if quiet else self.before_us
        return None if passed is None else passed - lateness_seconds * MICROS_PER_SECOND


TURN_SCHEMA = ", ".join(f"{field.name} long" for field in fields(Turn))


def with_ticks(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """A message stream that makes a batch at every trigger, with messages or without."""
    spark.conf.set(SEVERAL_BATCHES, "true")
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load().filter("value < 0")
    return messages.select(*FEED_SCHEMA.names).unionByName(
        ticks.select(*(F.lit(None).cast(field.dataType).alias(field.name) for field in FEED_SCHEMA)))


def run_part(spark: SparkSession, folder: str) -> str:
    """The part of every output that belongs to this saved progress.

    Batch ids start again at 0 with fresh progress. A name drawn once and kept
    in ``folder``, next to the progress, keeps the new batches from replacing
    earlier ones.
    """
    known = read_if_present(spark, folder, "name string")
    row = known.first() if known is not None else None
    if row is None:
        row = (uuid.uuid4().hex,)
        spark.createDataFrame([row], "name string").coalesce(1).write.mode("overwrite").parquet(folder)
    return f"run={row[0]}"


def take_turn(batch: DataFrame, batch_id: int, folder: str, ended: bool = False, *, window_seconds: int = 60,
              lateness_seconds: int = 0) -> Turn:
    """The turn of a classified micro-batch; a repeated batch gets the turn it had."""
    spark = batch.sparkSession

    def saved(number: int) -> Turn | None:
        rows = read_if_present(spark, f"{folder}/{BATCH_COLUMN}={number}", TURN_SCHEMA) if number >= 0 else None
        row = rows.first() if rows is not None else None
        return Turn(*row) if row else None

    if (before := saved(batch_id)) is not None:
        return before
    last, now = saved(batch_id - 1), time.time_ns() // 1000
    watermark = None if last is None or last.before_us is None else last.before_us - lateness_seconds * MICROS_PER_SECOND
    ok = F.col("reason").isNull()
    totals = aggregates.with_window(batch, window_seconds).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(ok).alias("records"),
        F.count_if(ok & (F.unix_micros("window_end") <= F.lit(watermark).cast("long"))).alias("late"),
        F.max(F.when(ok, F.unix_micros("event_time"))).alias("newest"), F.max(F.unix_micros("received_at")).alias("arrived"),
    ).first()
    newest, before_us = (last.newest_us, last.before_us) if last else (None, None)
    if totals["deliveries"]:
        clock = heard = max(t for t in (totals["arrived"], last.clock_us if last else None, 0) if t is not None)
        before_us, newest = newest, max((t for t in (newest, totals["newest"]) if t is not None), default=None)
    elif last:
        clock, heard = last.clock_us + max(0, now - last.wall_us), last.heard_us
    else:
        clock = heard = 0
    turn = Turn(totals["deliveries"], totals["records"], totals["late"], newest, before_us, watermark, clock, heard, now, int(ended))
    write_batch_partition(spark.createDataFrame([astuple(turn)], TURN_SCHEMA), folder, batch_id)
    return turn


def read_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Progress of all batches with deliveries: records, the watermark in force and late records."""
    return spark.read.parquet(folder).filter("deliveries > 0").select(
        BATCH_COLUMN, "records", F.timestamp_micros("watermark_us").alias("watermark"), "late_records")


def read_open(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` left open."""
    before = read_if_present(spark, f"{folder}/slot={(batch_id - 1) % 2}", schema) if batch_id else None
    return spark.createDataFrame([], schema) if before is None else before


def write_open(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Save a batch's own table in place of the one two batches ago, and read it back."""
    path = f"{folder}/slot={batch_id % 2}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def close_windows(new: DataFrame, folder: str, batch_id: int, window_seconds: int, closed_by_us: int | None,
                  drain: bool = False) -> DataFrame:
    """Add per-key rows to the open windows; returns the rows of those that end by ``closed_by_us``, or of all.

    ``closed`` tells the windows that the feed has passed from those that are only drained.
    """
    schema = f"{OPEN_SCHEMA}, closed boolean, released boolean"
    still_open = read_open(new.sparkSession, folder, batch_id, schema).filter("NOT released").drop("closed", "released")
    rows = aggregates.rollup(still_open.unionByName(new.select(*still_open.columns)), ("window_start",))
    end = F.unix_micros(add_seconds(F.col("window_start"), window_seconds))
    closed = F.coalesce(end <= F.lit(closed_by_us).cast("long"), F.lit(False))
    return write_open(rows.withColumn("closed", closed).withColumn("released", F.col("closed") | F.lit(drain)),
                      folder, batch_id).filter("released").drop("released")

