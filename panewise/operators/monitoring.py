"""Monitoring reports over the ingest flow.

Each is one grouped aggregate with map-side partial aggregation over a
per-row classification, so each report costs one scan and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.timecols import floor_time
from panewise.operators.ingest import with_arrival_minute
from panewise.operators.replay import delay_millis, mark_late

MINUTE = 60
HOUR = 3600
GATEWAY_ATTRIBUTE = "origin"
QUANTILES = (0.5, 0.9, 0.99)
# Rank error of percentile_approx is about 1/accuracy of the group's count.
QUANTILE_ACCURACY = 10_000


def flow_counts(classified: DataFrame) -> DataFrame:
    """Per arrival minute: deliveries read, records parsed, messages rejected."""
    return (
        with_arrival_minute(classified)
        .groupBy(F.col("batch_minute").alias("arrival_minute"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("reason").isNull()).alias("records"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )
    )


def reject_reasons_by_hour(classified: DataFrame) -> DataFrame:
    """Rejected deliveries per publish hour and reason."""
    return (
        classified.filter(F.col("reason").isNotNull())
        .groupBy(floor_time(F.col("publish_time"), HOUR).alias("hour_start"), "reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def time_sources_by_hour(timed: DataFrame) -> DataFrame:
    """Deliveries per publish hour and event-time source."""
    return timed.groupBy(
        floor_time(F.col("publish_time"), HOUR).alias("hour_start"), "time_source"
    ).agg(F.count(F.lit(1)).alias("deliveries"))


def delay_quantiles_by_hour(records: DataFrame) -> DataFrame:
    """Per event hour: record count and approximate p50/p90/p99 of arrival delay (ms)."""
    q = F.percentile_approx(delay_millis(), list(QUANTILES), QUANTILE_ACCURACY)
    return (
        records.groupBy(floor_time(F.col("event_time"), HOUR).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "hour_start", "records",
            F.get("q", 0).alias("p50_ms"), F.get("q", 1).alias("p90_ms"), F.get("q", 2).alias("p99_ms"),
        )
    )


def redeliveries_by_hour(messages: DataFrame) -> DataFrame:
    """Per publish hour: deliveries, distinct message ids, repeats and the highest delivery attempt.

    An id may come back in a later hour: all its deliveries but one, of the first hour, are repeats.
    Deliveries without an id are never repeats.
    """
    per_id = (
        messages.groupBy("message_id", floor_time(F.col("publish_time"), HOUR).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.max("delivery_attempt").alias("max_attempt"))
    )
    first = F.row_number().over(Window.partitionBy("message_id").orderBy("hour_start")) == 1
    again = F.when(F.col("message_id").isNull(), 0).otherwise(F.col("deliveries") - first.cast("int"))
    return (
        per_id.withColumn("repeats", again)
        .groupBy("hour_start")
        .agg(F.sum("deliveries").alias("deliveries"), F.count("message_id").alias("messages"),
             F.sum("repeats").alias("repeats"), F.max("max_attempt").alias("max_attempt"))
        .select("hour_start", "deliveries", "messages", "repeats", "max_attempt")
    )


def hot_key_share(per_key: DataFrame) -> DataFrame:
    """Per window: records, keys, and the key with the most records (ties: smallest key) with its share.

    Takes per-(window, key) counts, so a hot key is counted map-side first.
    """
    return (
        per_key.groupBy("window_start")
        .agg(
            F.sum("key_count").alias("records"),
            F.count(F.lit(1)).alias("keys"),
            F.min_by("key", F.struct(-F.col("key_count"), F.col("key"))).alias("top_key"),
            F.max("key_count").alias("top_key_records"),
        )
        .withColumn("top_key_share", F.col("top_key_records") / F.col("records"))
    )


def gateway_health(classified: DataFrame, batches: DataFrame) -> DataFrame:
    """Per publish hour and gateway: deliveries, rejected, without a usable time of their own, and late.

    Whether a record is late depends on its arrival minute and window alone,
    so deliveries are counted per minute and window before the watermarks of
    ``batches`` are attached.
    """
    accepted = F.col("reason").isNull()
    counts = (
        with_arrival_minute(classified)
        .groupBy(
            floor_time(F.col("publish_time"), HOUR).alias("hour_start"),
            F.try_element_at("attributes", F.lit(GATEWAY_ATTRIBUTE)).alias("gateway"),
            "batch_minute",
            F.when(accepted, floor_time(F.col("event_time"), MINUTE)).alias("window_start"),
        )
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(~accepted).alias("rejected"),
            F.count_if(F.col("time_source").isin("publish_time", "unreadable")).alias("untimed"),
        )
    )
    return mark_late(counts, batches).groupBy("hour_start", "gateway").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("rejected").alias("rejected"),
        F.sum("untimed").alias("untimed"),
        F.sum(F.when(F.col("late"), F.col("deliveries")).otherwise(0)).alias("late"),
    )


def subscription_backlog(messages: DataFrame) -> DataFrame:
    """Per arrival minute: deliveries, messages still awaiting their last delivery at its end, and the oldest of them.

    A message waits from its first publish time until its last delivery. Both
    ends become counts on the minute at whose end they first show, so the
    running totals are taken over one row per minute, not per message.
    """
    def minute_showing(time):
        return floor_time(F.timestamp_micros(F.unix_micros(time) - 1), MINUTE)

    waits = messages.groupBy("message_id").agg(
        F.min("publish_time").alias("since"), F.max("received_at").alias("until")).filter("since < until")
    arrivals = with_arrival_minute(messages).groupBy(F.col("batch_minute").alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("deliveries"))
    opened = waits.groupBy(minute_showing(F.col("since")).alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("change"))
    closed = waits.groupBy(minute_showing(F.col("until")).alias("arrival_minute")).agg(
        (-F.count(F.lit(1))).alias("change"), F.min("since").alias("oldest"))
    minutes = (
        arrivals.unionByName(opened, allowMissingColumns=True).unionByName(closed, allowMissingColumns=True)
        .groupBy("arrival_minute")
        .agg(F.sum("deliveries").alias("deliveries"), F.sum("change").alias("change"), F.min("oldest").alias("oldest"))
    )
    # One row per minute of the feed's time span, ordered whole.
    in_time = Window.orderBy("arrival_minute")
    pending = F.coalesce(F.sum("change").over(in_time.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    oldest = F.min("oldest").over(in_time.rowsBetween(1, Window.unboundedFollowing))
    return minutes.select(
        "arrival_minute", "deliveries", pending.alias("pending"), F.when(pending > 0, oldest).alias("oldest_published"),
    ).filter(F.col("deliveries").isNotNull())
