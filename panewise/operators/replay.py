"""The streaming job's late-data rule, evaluated exactly over a stored feed.

A live run sees deliveries in arrival order, one micro-batch per arrival
minute. Spark filters a batch's late rows with the watermark of the batch
before it, which was itself computed from event times seen up to the batch
before that. So a batch's watermark is the largest record event time in the
batches two or more places earlier, minus the allowed lateness; the first two
batches have none, and rejected messages never count. A record is late when
its window ends at or before its batch's watermark.

Evaluating that rule over a table lets backfills, audits and reports agree
row for row with what the stream drops, without replaying the stream.

Scale: the batch table holds one row per arrival minute, so it grows with the
time span, never with message volume. It is computed once per job and
checkpointed, so its several uses do not parse the feed again. The running
maximum over it is computed in day blocks (a window per day plus a short
prefix over days), so no single task sees the whole history. The per-minute
watermarks are broadcast to the records while the counted batch table is
small (see ``BROADCAST_BATCHES``), so no record is shuffled by its arrival
minute; beyond that Spark chooses the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.timecols import add_seconds, floor_time, millis_between
from panewise.operators.aggregates import key_aggregates, with_window
from panewise.operators.ingest import with_arrival_minute
from panewise.session import materialize_small

BLOCK_SECONDS = 86_400
# Two years of arrival minutes: 16 bytes each, about 20 MB as a broadcast table.
BROADCAST_BATCHES = 1_000_000


def arrival_batches(classified: DataFrame) -> DataFrame:
    """One row per arrival minute with any delivery.

    ``records`` counts accepted deliveries and ``batch_max_event_time`` is their
    largest event time (null when the minute brought only rejects).
    """
    ok = F.col("reason").isNull()
    return with_arrival_minute(classified).groupBy("batch_minute").agg(
        F.count_if(ok).alias("records"),
        F.max(F.when(ok, F.col("event_time"))).alias("batch_max_event_time"),
    )


def batch_table(classified: DataFrame) -> DataFrame:
    """Per arrival minute: records, largest event time and the zero-lateness ``watermark``.

    Computed once and checkpointed, so every later use reads this small table;
    a lateness ``L`` is the same watermark minus ``L``.
    """
    # The watermarks use the per-minute rows twice; computed first, they take one pass over the feed.
    return materialize_small(batch_watermarks(materialize_small(arrival_batches(classified)), 0))


def marks_for(batches: DataFrame, lateness_seconds: int) -> DataFrame:
    """``batch_minute`` and the watermark in force for a given lateness, from ``batch_table``."""
    marks = batches.select("batch_minute", add_seconds(F.col("watermark"), -lateness_seconds).alias("watermark"))
    return F.broadcast(marks) if batches.count() <= BROADCAST_BATCHES else marks


def numbered_batches(messages: DataFrame) -> DataFrame:
    """One row per arrival minute with a delivery: ``batch_minute``, its ``deliveries`` and ``batch_index`` from 0."""
    minutes = with_arrival_minute(messages).groupBy("batch_minute").agg(F.count(F.lit(1)).alias("deliveries"))
    return materialize_small(minutes.withColumn(
        "batch_index", F.row_number().over(Window.orderBy("batch_minute")).cast("long") - 1))


def in_batches(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Every message, unchanged, after the index and minute of its arrival batch (from ``numbered_batches``)."""
    index = batches.select("batch_minute", "batch_index")
    index = F.broadcast(index) if batches.count() <= BROADCAST_BATCHES else index
    return with_arrival_minute(messages).join(index, "batch_minute").select(
        "batch_index", "batch_minute", *messages.columns)


def batch_watermarks(batches: DataFrame, lateness_seconds: int = 0) -> DataFrame:
    """Adds ``watermark``: the largest event time two or more batches earlier, minus lateness."""
    m = F.col("batch_max_event_time")
    b = batches.withColumn("block", floor_time(F.col("batch_minute"), BLOCK_SECONDS))
    in_block = Window.partitionBy("block").orderBy("batch_minute")
    b = (
        b.withColumn("pos", F.row_number().over(in_block) - 1)
        .withColumn("earlier_in_block", F.max(m).over(in_block.rowsBetween(Window.unboundedPreceding, -2)))
        .withColumn("is_last", F.col("batch_minute") == F.max("batch_minute").over(Window.partitionBy("block")))
    )
    blocks = b.groupBy("block").agg(
        F.max(m).alias("block_max"),
        F.max(F.when(~F.col("is_last"), m)).alias("block_max_but_last"),
    )
    # One row per day that has deliveries: a short table, ordered whole.
    over_days = Window.orderBy("block")
    blocks = (
        blocks.withColumn("before", F.max("block_max").over(over_days.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("before_prev", F.max("block_max").over(over_days.rowsBetween(Window.unboundedPreceding, -2)))
        .withColumn("prev_but_last", F.lag("block_max_but_last", 1).over(over_days))
    )
    joined = b.join(blocks, "block")
    raw = (
        F.when(F.col("pos") >= 2, F.greatest("before", "earlier_in_block"))
        .when(F.col("pos") == 1, F.col("before"))
        .otherwise(F.greatest("before_prev", "prev_but_last"))
    )
    return joined.select(
        *batches.columns,
        add_seconds(raw, -lateness_seconds).alias("watermark"),
    )


def flag_late(classified: DataFrame, lateness_seconds: int = 0, window_seconds: int = 60,
              batches: DataFrame | None = None) -> DataFrame:
    """Accepted records with ``batch_minute``, window bounds, ``watermark`` and ``late``."""
    batches = batches if batches is not None else batch_table(classified)
    recs = with_window(with_arrival_minute(classified.filter(F.col("reason").isNull())), window_seconds)
    return mark_late(recs, batches, lateness_seconds, window_seconds)


def flag_late_groups(classified: DataFrame, lateness_seconds: int = 0, window_seconds: int = 60,
                     by_key: bool = True, batches: DataFrame | None = None) -> DataFrame:
    """Accepted records pre-aggregated per arrival batch, window (and key), with ``watermark`` and ``late``.

    Lateness depends only on a record's batch and window, so summaries can
    aggregate first and attach watermarks to far fewer rows than there are
    records: ``key_sum``, ``key_max`` and ``key_count`` per group, or
    ``key_count`` and ``max_delay_ms`` without keys. ``batches`` may pass in
    the ``batch_table`` of ``classified`` to share it.
    """
    batches = batches if batches is not None else batch_table(classified)
    recs = with_window(with_arrival_minute(classified.filter(F.col("reason").isNull())), window_seconds)
    if by_key:
        groups = key_aggregates(recs, ("batch_minute", "window_start"))
    else:
        groups = recs.groupBy("batch_minute", "window_start").agg(
            F.count(F.lit(1)).alias("key_count"), F.max(delay_millis()).alias("max_delay_ms"))
    return mark_late(groups, batches, lateness_seconds, window_seconds)


def mark_late(groups: DataFrame, batches: DataFrame, lateness_seconds: int = 0, window_seconds: int = 60) -> DataFrame:
    """Adds ``window_end``, ``watermark`` and ``late`` to rows with a ``batch_minute`` and a ``window_start``.

    Rows without a window (rejected messages) are never late.
    """
    ends = groups.withColumn("window_end", add_seconds(F.col("window_start"), window_seconds))
    return ends.join(marks_for(batches, lateness_seconds), "batch_minute").withColumn(
        "late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))


def late_slack_micros() -> Column:
    """How far (µs) the zero-lateness watermark is past the window end; late under L when ≥ L."""
    return F.unix_micros("watermark") - F.unix_micros("window_end")


def delay_millis() -> Column:
    """Arrival delay of a record: ``received_at - event_time`` in whole milliseconds, rounded down."""
    return millis_between(F.col("received_at"), F.col("event_time"))


def last_event_time(batches: DataFrame) -> Column:
    """Largest accepted event time of the whole stream, as a scalar subquery over ``batch_table``."""
    return batches.agg(F.max("batch_max_event_time")).scalar()
