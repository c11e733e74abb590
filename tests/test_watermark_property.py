"""Property: the day-block watermark equals a plain running maximum over all earlier batches."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panewise.operators import replay

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 10, 30, 20, 0, tzinfo=UTC)

batches_strategy = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=4 * 24 * 60),          # arrival minute, over four days
        st.one_of(st.none(), st.integers(min_value=-10**6, max_value=10**6)),  # batch max event offset (s)
    ),
    min_size=1, max_size=40, unique_by=lambda b: b[0],
)


def plain_watermarks(batches, lateness):
    ordered = sorted(batches)
    marks = {}
    for i, (minute, _) in enumerate(ordered):
        earlier = [e for _, e in ordered[: max(0, i - 1)] if e is not None]
        marks[minute] = max(earlier) - lateness if earlier else None
    return marks


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=batches_strategy, lateness=st.sampled_from([0, 300]))
def test_day_block_watermark_equals_running_max(spark, batches, lateness):
    rows = [
        (BASE + dt.timedelta(minutes=m), 1, None if e is None else BASE + dt.timedelta(seconds=e))
        for m, e in batches
    ]
    df = spark.createDataFrame(rows, "batch_minute timestamp, records long, batch_max_event_time timestamp")
    got = {
        int((r.batch_minute.replace(tzinfo=UTC) - BASE).total_seconds() // 60):
            None if r.watermark is None else int((r.watermark.replace(tzinfo=UTC) - BASE).total_seconds())
        for r in replay.batch_watermarks(df, lateness).collect()
    }
    assert got == plain_watermarks(batches, lateness)
