"""Ingest: messages to typed records, and every other message to a reject with one reason.

All steps are per-row column expressions, so they fuse into the scan's
whole-stage code and never shuffle. ``classify`` computes everything once;
``records`` and ``rejects`` are two filters over it, so accepted plus
rejected rows always equal the input.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.functions.eventtime import add_event_time
from panewise.functions.keyvalue import decode_utf8, key_field, reject_reason, value_field, value_of
from panewise.functions.timecols import floor_time

RECORD_COLUMNS = ("message_id", "key", "value", "event_time", "received_at")
INGEST_METRICS = "ingest_flow"
_observation_ids = itertools.count()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message rows with the body decoded as text; nothing is filtered or de-duplicated."""
    return messages.select(
        "message_id",
        decode_utf8(F.col("data")).alias("body"),
        "attributes", "publish_time", "received_at",
    )


def with_event_time(messages: DataFrame, fallback_to_publish_time: bool = True) -> DataFrame:
    """Adds ``event_time`` and ``time_source`` from the ``timestamp_ms`` attribute."""
    return add_event_time(messages, "attributes", "publish_time" if fallback_to_publish_time else None)


def classify(messages: DataFrame, fallback_to_publish_time: bool = True,
             metrics_name: str | None = None) -> DataFrame:
    """Every message with its body, key, value, event time and reject ``reason`` (null if accepted).

    The ingest counters are observed under ``metrics_name``; without one, each
    call gets its own name, so one plan may classify several inputs.
    """
    timed = with_event_time(
        messages.withColumn("body", decode_utf8(F.col("data"))), fallback_to_publish_time
    )
    classified = (
        timed.withColumn("key", key_field(F.col("body")))
        .withColumn("_value_text", value_field(F.col("body")))
        .withColumn("value", value_of(F.col("_value_text")))
        .withColumn(
            "reason",
            reject_reason(F.col("body"), F.col("_value_text"), F.col("value"), F.col("event_time")),
        )
        .drop("_value_text")
    )
    # Ingest counters, published with the job's metrics. Filters on the outcome are
    # not pushed below this point, so every message is parsed exactly once.
    return classified.observe(
        metrics_name or f"{INGEST_METRICS}_{next(_observation_ids)}",
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("reason").isNull()).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull())


def records(messages: DataFrame) -> DataFrame:
    """Accepted deliveries as ``message_id, key, value, event_time, received_at``."""
    return accepted(classify(messages)).select(*RECORD_COLUMNS)


def rejects(messages: DataFrame) -> DataFrame:
    """Deliveries that cannot become records, raw columns unchanged, with one reason."""
    return rejected(classify(messages)).select(
        "message_id", "data", "attributes", "publish_time", "received_at", "reason"
    )


def with_arrival_minute(df: DataFrame) -> DataFrame:
    """Arrival batch of a delivery: its ``received_at`` truncated to the UTC minute."""
    return df.withColumn("batch_minute", floor_time(F.col("received_at"), 60))


def first_deliveries(records: DataFrame) -> DataFrame:
    """One record per ``message_id`` and its number of ``deliveries``.

    The record received first stays; ties go to the smallest event time, key and value.
    """
    order = ("received_at", "event_time", "key", "value")
    return (
        records.groupBy("message_id")
        .agg(F.min(F.struct(*order)).alias("first"), F.count(F.lit(1)).alias("deliveries"))
        .select("message_id", "first.key", "first.value", "first.event_time", "first.received_at", "deliveries")
    )
