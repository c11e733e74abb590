"""The stream's late-data rule, checked against a plain Python model and a worked example."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from panewise.operators import ingest, replay
from panewise.plans import replay_jobs
from panewise.sources.messages import FEED_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 11, 1, 22, 0, tzinfo=UTC)


def message(mid, received, event=None, body="k,1"):
    """A made-up delivery; without an event time it carries an unreadable one on purpose."""
    attrs = {"timestamp_ms": str(int(event.timestamp() * 1000))} if event else {"timestamp_ms": "soon"}
    return (str(mid), body.encode(), attrs, received, None, 1, received)


def model_watermarks(rows, lateness):
    """Per arrival minute: max accepted event time of batches two or more places earlier, minus lateness."""
    def minute(t):
        return t.replace(second=0, microsecond=0)

    batches = sorted({minute(r[6]) for r in rows})
    hi = {}
    for r in rows:
        ts = r[2].get("timestamp_ms")
        if ts != "soon":
            event = dt.datetime.fromtimestamp(int(ts) / 1000, UTC)
            b = minute(r[6])
            hi[b] = max(hi.get(b, event), event)
    marks = {}
    for i, b in enumerate(batches):
        earlier = [hi[x] for x in batches[: max(0, i - 1)] if x in hi]
        marks[b] = max(earlier) - dt.timedelta(seconds=lateness) if earlier else None
    return marks


def test_watermarks_and_late_flags_match_model_across_days(spark):
    rng = random.Random(11)
    rows, mid = [], 0
    # Three days of arrival minutes with gaps, bursts, reject-only minutes and far-late events.
    minutes = sorted(rng.sample(range(3 * 24 * 60), 400))
    for m in minutes:
        arrived = BASE + dt.timedelta(minutes=m, seconds=rng.randrange(60))
        if rng.random() < 0.05:
            rows.append(message(mid, arrived))
            mid += 1
            continue
        for _ in range(rng.randrange(1, 4)):
            delay = rng.choice([0, 5, 30, 90, 600, 7200, -120])
            rows.append(message(mid, arrived, arrived - dt.timedelta(seconds=delay + rng.random())))
            mid += 1
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    for lateness in (0, 300):
        expected_marks = model_watermarks(rows, lateness)
        marks = replay.batch_watermarks(replay.arrival_batches(ingest.classify(feed)), lateness)
        got_marks = {r.batch_minute.replace(tzinfo=UTC): r.watermark for r in marks.collect()}
        got_marks = {k: (v.replace(tzinfo=UTC) if v else None) for k, v in got_marks.items()}
        assert got_marks == {k: v for k, v in expected_marks.items()}
        flagged = replay.flag_late(ingest.classify(feed), lateness).select("message_id", "late").collect()
        by_id = {r[0]: r for r in rows}
        for r in flagged:
            src = by_id[r.message_id]
            event = dt.datetime.fromtimestamp(int(src[2]["timestamp_ms"]) / 1000, UTC)
            window_end = event.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
            mark = expected_marks[src[6].replace(second=0, microsecond=0)]
            assert r.late == (mark is not None and window_end <= mark), r.message_id


def hand_stream(spark):
    """Six arrival minutes; event time is 2024-01-01T00:00:00Z plus t seconds."""
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    batches = [
        [(1, "a", 3), (20, "b", 9), (59, "a", 4)],
        [(30, "a", 1), (60, "a", 2)],
        [(70, "c", 5)],
        [(130, "b", 6)],
        [(10, "a", 100), (125, "b", 1)],
        [(1000, "z", 0)],
    ]
    rows, mid = [], 0
    for i, batch in enumerate(batches):
        arrived = dt.datetime(2024, 1, 2, 0, i, 30, tzinfo=UTC)
        for t, key, value in batch:
            rows.append(message(mid, arrived, start + dt.timedelta(seconds=t), f"{key},{value}"))
            mid += 1
    return spark.createDataFrame(rows, FEED_SCHEMA)


def summary_rows(df):
    return sorted(
        (int(r.window_start.replace(tzinfo=UTC).timestamp()) - 1704067200, r.key, r.key_sum, r.window_max, r.window_count)
        for r in df.collect()
    )


def test_hand_stream_zero_lateness(spark):
    got = replay_jobs.closed_summary(ingest.classify(hand_stream(spark)), 0, 60)
    assert summary_rows(got) == [
        (0, "a", 8, 9, 4), (0, "b", 9, 9, 4), (60, "a", 2, 5, 2), (60, "c", 5, 5, 2), (120, "b", 7, 6, 2),
    ]


def test_hand_stream_five_minutes_lateness(spark):
    got = replay_jobs.closed_summary(ingest.classify(hand_stream(spark)), 300, 60)
    assert summary_rows(got) == [
        (0, "a", 108, 100, 5), (0, "b", 9, 100, 5), (60, "a", 2, 5, 2), (60, "c", 5, 5, 2), (120, "b", 7, 6, 2),
    ]


def test_late_and_kept_records_partition_the_input(spark):
    flagged = replay.flag_late(ingest.classify(hand_stream(spark)))
    counts = flagged.groupBy("late").count().collect()
    assert {r.late: r["count"] for r in counts} == {False: 9, True: 1}
    late = flagged.filter("late").select("key", "value", F.col("watermark").cast("string").alias("w")).first()
    assert (late.key, late.value) == ("a", 100)
