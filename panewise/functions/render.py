"""The published summary line and its emission stamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panewise.functions.timecols import epoch_minute


def emit_minute(clock: Column | None = None) -> Column:
    """Epoch minute of the emission clock; the wall clock when none is given."""
    return epoch_minute(clock if clock is not None else F.current_timestamp())


def summary_line(minute: Column, key: Column, key_sum: Column, window_max: Column,
                 window_count: Column) -> Column:
    """``minute,key,sum,max,count``: plain decimals, the key as stored, no quoting or newline."""
    return F.concat(
        minute.cast("string"), F.lit(","), key, F.lit(","), key_sum.cast("string"), F.lit(","),
        window_max.cast("string"), F.lit(","), window_count.cast("string"),
    )
