"""Error-topic redrive: re-parse dead letters with the current rules.

A dead letter's publish time is when it failed, not when it happened, so its
event time may only come from the ``timestamp_ms`` attribute. The reason the
old run recorded is kept for triage; it need not match what the body shows now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.operators.ingest import classify

RECOVERABLE = "recoverable"
UNKNOWN_REASON = "unknown"


def old_reason() -> F.Column:
    """The recorded ``error_reason``, lower-cased and trimmed; null when absent."""
    return F.lower(F.trim(F.try_element_at(F.col("attributes"), F.lit("error_reason"))))


def reparse(errors: DataFrame) -> DataFrame:
    """Every error message classified without the publish-time fallback."""
    return classify(errors, fallback_to_publish_time=False).withColumn("old_reason", old_reason())


def recovered(errors: DataFrame) -> DataFrame:
    """Messages that now make valid records."""
    return reparse(errors).filter(F.col("reason").isNull()).select(
        "message_id",
        F.try_element_at(F.col("attributes"), F.lit("source_message_id")).alias("source_message_id"),
        "key", "value", "event_time", "old_reason",
    )


def still_failing(errors: DataFrame) -> DataFrame:
    """Messages that stay on the error topic, with the reason they fail today."""
    return reparse(errors).filter(F.col("reason").isNotNull()).select(
        "message_id", "data", "attributes", "publish_time", F.col("reason").alias("current_reason"),
    )


def triage(errors: DataFrame) -> DataFrame:
    """Messages per (reason recorded then, reason the current rules give)."""
    return (
        reparse(errors)
        .select(
            F.coalesce(F.col("old_reason"), F.lit(UNKNOWN_REASON)).alias("old_reason"),
            F.coalesce(F.col("reason"), F.lit(RECOVERABLE)).alias("current_reason"),
        )
        .groupBy("old_reason", "current_reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
