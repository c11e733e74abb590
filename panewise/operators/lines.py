"""Published summary lines read back from the output topic.

A line is ``emit_minute,key,key_sum,window_max,window_count``. Downstream
consumers parse it back into typed rows, quarantine malformed lines, merge
discarded-pane deltas per emit minute and key, and audit whether every line
of an emit minute carries the same window max and count.

Redelivered lines are identical copies sharing a ``message_id``; each is used
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.keyvalue import decode_utf8
from panewise.functions.render import summary_line
from panewise.functions.timecols import epoch_minute
from panewise.operators.aggregates import INT32_RANGE, with_window, wrap_int32

LINE_FIELDS = 5
SIGNED_DIGITS = r"\A-?[0-9]+\z"


def _number(text, kind: str):
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast(kind))


def parse_lines(topic: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``well_formed``; copies of a message kept."""
    text = F.regexp_replace(decode_utf8(F.col("data")), r"\r?\n\z", "")
    fields = F.split(text, ",", -1)
    parsed = topic.select(
        "message_id", "data", "publish_time",
        fields.alias("fields"),
    ).select(
        "message_id", "data", "publish_time",
        (F.size("fields") == LINE_FIELDS).alias("five_fields"),
        _number(F.get("fields", 0), "long").alias("emit_minute"),
        F.get("fields", 1).alias("key"),
        _number(F.get("fields", 2), "long").alias("key_sum"),
        _number(F.get("fields", 3), "int").alias("window_max"),
        _number(F.get("fields", 4), "long").alias("window_count"),
    )
    ok = (
        F.col("five_fields") & F.col("emit_minute").isNotNull() & F.col("key_sum").isNotNull()
        & F.col("window_max").isNotNull() & F.col("window_count").isNotNull()
    )
    return parsed.withColumn("well_formed", ok).drop("five_fields")


def distinct_messages(topic: DataFrame) -> DataFrame:
    """One row per ``message_id``; redeliveries are identical, so any copy serves."""
    return topic.dropDuplicates(["message_id"])


def typed_lines(topic: DataFrame) -> DataFrame:
    """Well-formed lines, one per message."""
    return (
        parse_lines(distinct_messages(topic))
        .filter("well_formed")
        .select("message_id", "emit_minute", "key", "key_sum", "window_max", "window_count", "publish_time")
    )


def quarantined_lines(topic: DataFrame) -> DataFrame:
    """Malformed lines, one per message, with their raw data."""
    return (
        parse_lines(distinct_messages(topic))
        .filter(~F.col("well_formed"))
        .select("message_id", "data", "publish_time")
    )


def merge_panes(lines: DataFrame) -> DataFrame:
    """Per emit minute and key: summed pane deltas, pane count and latest publish time."""
    return lines.groupBy("emit_minute", "key").agg(
        F.sum("key_sum").alias("key_sum"),
        F.count(F.lit(1)).alias("panes"),
        F.max("publish_time").alias("last_published"),
    )


def pane_consistency(lines: DataFrame) -> DataFrame:
    """Per emit minute: lines, distinct keys, distinct (max, count) pairs, and whether that is one."""
    return (
        lines.groupBy("emit_minute")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("key").alias("keys"),
            F.count_distinct("window_max", "window_count").alias("stat_pairs"),
        )
        .withColumn("consistent", F.col("stat_pairs") == 1)
    )


def _both_totals(published: DataFrame, records: DataFrame, window_seconds: int) -> DataFrame:
    """Per emit minute and key: the published lines' total next to that of the records, and whether they agree.

    Earlier runs added in 32 bits, so both totals wrap. Values are reduced
    modulo 2^32 before they are added, which keeps any number of them in range.
    """
    def side(rows, minute, value, name):
        return rows.groupBy(minute.alias("emit_minute"), "key").agg(
            F.count(F.lit(1)).alias(name), F.max(value).alias(f"{name}_max"),
            F.sum(F.pmod(value.cast("long"), F.lit(INT32_RANGE))).alias(f"{name}_sum"))

    lines_side = side(published, F.col("emit_minute"), F.col("key_sum"), "panes")
    feed_side = side(with_window(records, window_seconds), epoch_minute(F.col("window_end")), F.col("value"), "records")
    both = lines_side.join(feed_side, ["emit_minute", "key"], "full_outer").select(
        "emit_minute", "key",
        F.coalesce("panes", F.lit(0)).alias("panes"), wrap_int32(F.col("panes_sum")).alias("published_sum"),
        F.coalesce("records", F.lit(0)).alias("records"), wrap_int32(F.col("records_sum")).alias("recomputed_sum"), "records_max",
    )
    status = (
        F.when(F.col("panes") == 0, "not_published").when(F.col("records") == 0, "not_in_feed")
        .when(F.col("published_sum") == F.col("recomputed_sum"), "match").otherwise("differs")
    )
    return both.withColumn("status", status)


def reconcile(published: DataFrame, records: DataFrame, window_seconds: int = 60) -> DataFrame:
    """What was published per emit minute and key against what the records give."""
    return _both_totals(published, records, window_seconds).drop("records_max")


def corrections(published: DataFrame, records: DataFrame, window_seconds: int = 60) -> DataFrame:
    """The panes that are missing: added to what was published, they give the totals of the records."""
    window = Window.partitionBy("emit_minute")
    missing = F.coalesce("recomputed_sum", F.lit(0)).cast("long") - F.coalesce("published_sum", F.lit(0)).cast("long")
    rows = _both_totals(published, records, window_seconds).select(
        "emit_minute", "key", "status", wrap_int32(missing).alias("key_sum"),
        F.max("records_max").over(window).alias("window_max"), F.sum("records").over(window).alias("window_count"))
    line = summary_line(F.col("emit_minute"), F.col("key"), F.col("key_sum"), F.col("window_max"), F.col("window_count"))
    return rows.filter(F.col("status").isin("not_published", "differs")).drop("status").withColumn("line", line)
