"""Column expressions that read a ``key,value`` message body.

The body is the message data decoded as UTF-8, with each ill-formed byte
sequence replaced by U+FFFD. Field 0 is the key exactly as written; field 1
must be an optional sign and ASCII digits that fit a signed 32-bit integer;
later fields are ignored. There is no quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a message cannot become a record, in the order they are checked.
MISSING_VALUE = "missing_value"
NOT_AN_INTEGER = "not_an_integer"
OUT_OF_RANGE = "out_of_range"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (MISSING_VALUE, NOT_AN_INTEGER, OUT_OF_RANGE, BAD_TIMESTAMP)

# A value exists when some comma is followed by a character that is not a comma.
HAS_VALUE_PATTERN = r",[^,]"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def decode_utf8(data: Column) -> Column:
    """Bytes to text; each ill-formed sequence becomes U+FFFD (maximal-subpart rule)."""
    return F.make_valid_utf8(data.cast("string"))


def key_field(body: Column) -> Column:
    return F.get(F.split(body, ","), 0)


def value_field(body: Column) -> Column:
    return F.get(F.split(body, ","), 1)


def value_of(value_text: Column) -> Column:
    """Field 1 as an ``int``; null unless it is a well-formed 32-bit integer."""
    return F.when(value_text.rlike(INTEGER_PATTERN), value_text.try_cast("int"))


def reject_reason(body: Column, value_text: Column, value: Column, event_time: Column) -> Column:
    """First problem of a message, or null when it makes a record; body reasons win over time."""
    return (
        F.when(~body.rlike(HAS_VALUE_PATTERN), F.lit(MISSING_VALUE))
        .when(~value_text.rlike(INTEGER_PATTERN), F.lit(NOT_AN_INTEGER))
        .when(value.isNull(), F.lit(OUT_OF_RANGE))
        .when(event_time.isNull(), F.lit(BAD_TIMESTAMP))
    )
