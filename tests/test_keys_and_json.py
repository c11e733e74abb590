"""Key reports, JSON fields and corrections on rows made up for the tests, some of them deliberately malformed."""

from __future__ import annotations

import datetime as dt

import pytest
from streams import write_minute_files
from test_streaming import feed_rows

from panewise.operators import ingest, keys
from panewise.plans import replay_jobs, topic_jobs
from panewise.sources.messages import FEED_SCHEMA
from panewise.streaming import key_state

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_spellings(spark):
    counts = {"STRASSE": 2, "straße": 1, "a": 1, " a": 1, "A\u2003": 3, "": 1, "  ": 1, "\x1ca": 1, "b": 5, "ﬁ x": 1, "fi x": 1, "a b": 1, "a  b": 1}
    rows = [(key, 2) for key, n in counts.items() for _ in range(n)]
    got = {r.key: (r.folded, r.records, r.key_sum, r.main_key) for r in keys.spellings(spark.createDataFrame(rows, "key string, value int")).collect()}
    main = {"strasse": "STRASSE", "a": "A\u2003", "": "", "fi x": "fi x"}
    shared = {"STRASSE": "strasse", "straße": "strasse", "a": "a", " a": "a", "A\u2003": "a", "": "", "  ": "", "ﬁ x": "fi x", "fi x": "fi x"}
    assert got == {key: (form, counts[key], 2 * counts[key], main[form]) for key, form in shared.items()}


def test_sessions_of_a_key(spark):
    seconds = [0, 299, 598, 898, 1000, 5000]
    rows = [("k", 1, START + dt.timedelta(seconds=s)) for s in seconds]
    got = keys.sessions(spark.createDataFrame(rows, "key string, value int, event_time timestamp")).orderBy("session_start").collect()
    spans = [((r.session_start - START.replace(tzinfo=None)).seconds, (r.session_end - START.replace(tzinfo=None)).seconds, r.records) for r in got]
    assert spans == [(0, 598, 3), (898, 1000, 2), (5000, 5000, 1)]
    assert [r.next_start for r in got] == [got[1].session_start, got[2].session_start, None]


def test_corrections_settle_the_published_totals(spark, sf001, scratch_dir):
    lines = f"{scratch_dir}/lines"
    spark.read.parquet(f"{sf001}/archive_lines.parquet").write.parquet(lines)
    assert topic_jobs.publish_corrections_into(spark, sf001, lines).count() > 0
    assert topic_jobs.publish_corrections_into(spark, sf001, lines).count() == 0


def test_drained_rows_are_the_closed_ones_and_the_open_ones(spark, sf001):
    rows = replay_jobs.drain_summary(spark, sf001).drop("line").checkpoint()
    numbers = ["window_start", "key", "key_sum", "window_max", "window_count"]
    table = lambda df: sorted(tuple(r) for r in df.select(*numbers).collect())
    assert table(rows.filter("closed_by = 'event_time'")) == table(replay_jobs.window_summary(spark, sf001))
    assert table(rows) == table(replay_jobs.upsert_window_summary(spark, sf001))


def test_live_key_state_equals_the_stored_feed(spark, scratch_dir):
    rows = feed_rows(seed=43, minutes=5)
    for minute in range(5):
        write_minute_files(rows, f"{scratch_dir}/in", minute, minute + 1)
        if minute != 2:
            key_state.start_key_state(spark, f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/chk", files_per_batch=1,
                                      trigger={"availableNow": True}).wait()
    records = ingest.records(spark.createDataFrame(rows, FEED_SCHEMA))
    table = lambda df: sorted(tuple(r) for r in df.collect())
    assert table(key_state.read_key_state(spark, f"{scratch_dir}/table")) == table(keys.merged_state(keys.state_parts(records)))
