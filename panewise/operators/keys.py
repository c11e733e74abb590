"""What is known of each key: its current state, the spans in which it reported, and other spellings of it."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panewise.functions.timecols import MICROS_PER_SECOND, floor_time

STATE_COLUMNS = ("key", "last_value", "last_event_time", "first_event_time", "last_received_at", "records", "key_sum")

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_OUTER_SPACE = re.compile(f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$")


def state_parts(records: DataFrame) -> DataFrame:
    """One row per key that can be merged with others of the same key by ``merged_state``."""
    return records.groupBy("key").agg(
        F.max(F.struct("event_time", "received_at", "value")).alias("last"), F.min("event_time").alias("first_event_time"),
        F.max("received_at").alias("last_received_at"), F.count(F.lit(1)).alias("records"),
        F.sum(F.col("value").cast("long")).alias("key_sum"))


def merged_state(parts: DataFrame) -> DataFrame:
    """Per key: the latest value by event time, and totals of all its records.

    Of equal event times, the record received last counts, then the largest value.
    """
    return parts.groupBy("key").agg(
        F.max("last").alias("last"), F.min("first_event_time").alias("first_event_time"),
        F.max("last_received_at").alias("last_received_at"), F.sum("records").alias("records"), F.sum("key_sum").alias("key_sum"),
    ).withColumn("last_value", F.col("last.value")).withColumn("last_event_time", F.col("last.event_time")).select(*STATE_COLUMNS)


def sessions(records: DataFrame, pause_seconds: int = 300) -> DataFrame:
    """Per key, the spans of records without a pause of ``pause_seconds``, each with the start of the next.

    Records in one epoch-aligned stretch of that length never have such a pause
    between them. They are added up first, so a key's records are put in order
    as one row per stretch, however many there are.
    """
    by_key = Window.partitionBy("key").orderBy("stretch")
    stretches = records.groupBy("key", floor_time(F.col("event_time"), pause_seconds).alias("stretch")).agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count(F.lit(1)).alias("records"),
        F.sum(F.col("value").cast("long")).alias("key_sum"))
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_key))
    numbered = stretches.withColumn("opens", F.coalesce((pause >= pause_seconds * MICROS_PER_SECOND).cast("int"), F.lit(0))).withColumn(
        "session", F.sum("opens").over(by_key))
    spans = numbered.groupBy("key", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("records").alias("records"),
        F.sum("key_sum").alias("key_sum"))
    return spans.withColumn("next_start", F.lead("session_start").over(Window.partitionBy("key").orderBy("session"))).drop("session")


def folded(key: str) -> str:
    """The key without differences in case, Unicode form and outer white space."""
    once = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", key).casefold())
    return _OUTER_SPACE.sub("", once)


@F.pandas_udf(T.StringType())
def _folded(keys: pd.Series) -> pd.Series:
    return keys.map(folded)


def spellings(records: DataFrame) -> DataFrame:
    """Keys that share their folded form with others, each with the most frequent spelling.

    Only distinct keys are folded, which built-in functions cannot do.
    """
    keys = records.groupBy("key").agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("value").cast("long")).alias("key_sum"))
    same = Window.partitionBy("folded")
    first = F.min(F.struct(-F.col("records"), "key")).over(same)["key"]
    return keys.withColumn("folded", _folded("key")).withColumn("n", F.count(F.lit(1)).over(same)).withColumn(
        "main_key", first).filter("n > 1").select("key", "folded", "records", "key_sum", "main_key")
