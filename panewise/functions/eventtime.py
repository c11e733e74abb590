"""Event time of a message, read from its ``timestamp_ms`` attribute.

Producers write the attribute either as epoch milliseconds (an optional minus
sign and ASCII digits) or as RFC 3339 text with ``Z`` or a numeric offset of up
to 23:59. Anything else, and any
instant outside years 0001-9999, is unreadable. When the attribute is missing
the broker's publish time may stand in.

The expressions stay small on purpose: filters on the outcome are pushed down
by the optimizer with these expressions inlined, and a compact tree keeps the
whole scan-parse-filter stage inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_ATTRIBUTE = "timestamp_ms"

# Names for where an event time came from.
FROM_ATTRIBUTE_MS = "attribute_ms"
FROM_ATTRIBUTE_TEXT = "attribute_text"
FROM_PUBLISH_TIME = "publish_time"
UNREADABLE = "unreadable"

# Instants Spark keeps for years 0001-9999: [0001-01-01T00:00Z, 10000-01-01T00:00Z).
MIN_MICROS = -62_135_596_800_000_000
END_MICROS = 253_402_300_800_000_000

EPOCH_MILLIS_PATTERN = r"\A-?[0-9]+\z"
# RFC 3339 date-time: fixed-width fields, optional fraction, Z or +hh:mm / -hh:mm.
RFC3339_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)
OFFSET_PATTERN = r"[+-][0-9]{2}:[0-9]{2}\z"


def _in_years_1_to_9999(micros: Column) -> Column:
    return (micros >= F.lit(MIN_MICROS)) & (micros < F.lit(END_MICROS))


def parse_time_attribute(text: Column) -> Column:
    """The instant ``text`` denotes, or null when it is unreadable."""
    is_ms = text.rlike(EPOCH_MILLIS_PATTERN)
    ms = text.try_cast("long")
    from_ms = F.when(
        (ms >= F.lit(MIN_MICROS // 1000)) & (ms < F.lit(END_MICROS // 1000)),
        F.timestamp_micros(ms * F.lit(1000)),
    )
    # Validated RFC 3339 text is read by Spark's own ISO parser: it rejects impossible
    # dates and times and keeps the fraction to the microsecond. It knows offsets up to 18 hours
    # only, so the local time is read as UTC and the offset, in minutes, is taken off.
    local = F.unix_micros(F.regexp_replace(F.upper(text), OFFSET_PATTERN, "Z").try_cast("timestamp"))
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(text, -2, 2).try_cast("long")
    offset = F.when(text.rlike(OFFSET_PATTERN), F.when(F.substring(text, -6, 1) == "-", -minutes).otherwise(minutes)).otherwise(0)
    micros = local - offset * F.lit(60_000_000)
    from_text = F.when(text.rlike(RFC3339_PATTERN) & _in_years_1_to_9999(micros), F.timestamp_micros(micros))
    return F.when(is_ms, from_ms).otherwise(from_text)


def has_time_attribute(attributes: Column) -> Column:
    return F.coalesce(F.map_contains_key(attributes, F.lit(TIME_ATTRIBUTE)), F.lit(False))


def add_event_time(df: DataFrame, attributes: str = "attributes", fallback: str | None = "publish_time",
                   event_time: str = "event_time", time_source: str = "time_source") -> DataFrame:
    """Adds ``event_time`` and ``time_source`` columns.

    ``fallback`` (usually ``publish_time``) is used when the attribute map is
    null or lacks the key; pass ``None`` to leave such messages without a time.
    """
    text = F.try_element_at(F.col(attributes), F.lit(TIME_ATTRIBUTE))
    has = has_time_attribute(F.col(attributes))
    missing_time = F.col(fallback) if fallback is not None else F.lit(None).cast("timestamp")
    missing_source = FROM_PUBLISH_TIME if fallback is not None else UNREADABLE
    return df.withColumn(event_time, F.when(~has, missing_time).otherwise(parse_time_attribute(text))).withColumn(
        time_source,
        F.when(~has, F.lit(missing_source))
        .when(F.col(event_time).isNull(), F.lit(UNREADABLE))
        .when(text.rlike(EPOCH_MILLIS_PATTERN), F.lit(FROM_ATTRIBUTE_MS))
        .otherwise(F.lit(FROM_ATTRIBUTE_TEXT)),
    )
