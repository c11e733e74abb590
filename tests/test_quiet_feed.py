"""Live jobs on feeds that fall quiet, stop, end or start anew. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import time

from pyspark.sql import functions as F
from streams import write_minute_files
from test_streaming import feed_rows, published

from panewise.operators import ingest, panes, replay
from panewise.plans import replay_jobs
from panewise.sources.messages import FEED_SCHEMA
from panewise.streaming import early_panes, ingest as live_ingest, panes as live_panes, summary

REPLAY = {"availableNow": True}
SOON = {"processingTime": "1 second"}
LINE = ["window_start", "key", "pane_index", "due_at", "key_sum", "window_max", "window_count", "line"]


def message(number: int, body: bytes, event: dt.datetime, arrived: dt.datetime) -> tuple:
    return (str(number), body, {"timestamp_ms": str(int(event.timestamp() * 1000))}, arrived, None, 1, arrived)


def text_of(spark, folder: str) -> list[str]:
    if not glob.glob(f"{folder}/**/*.parquet", recursive=True):
        return []
    return sorted(r[0] for r in spark.read.parquet(folder).select(F.decode("data", "UTF-8")).collect())


def wait_for(check, seconds: float = 90.0):
    """The first true result of ``check``, or its last one."""
    end = time.monotonic() + seconds
    while not (result := check()) and time.monotonic() < end:
        time.sleep(0.5)
    return result


def test_a_pane_comes_out_when_due_without_another_message(spark, scratch_dir):
    now = dt.datetime.now(dt.timezone.utc)
    write_minute_files([message(1, b"a,3", now, now), message(2, b"a,4", now, now)], f"{scratch_dir}/in")
    job = early_panes.start_early_panes(spark, f"{scratch_dir}/in", f"{scratch_dir}/chk", topic=f"{scratch_dir}/topic",
                                        delay_seconds=5, trigger=SOON)
    try:
        lines = wait_for(lambda: text_of(spark, f"{scratch_dir}/topic"))
    finally:
        job.stop()
    assert [line.split(",", 1)[1] for line in lines] == ["a,7,4,2"]


def test_early_lines_equal_the_stored_feed_across_stops(spark, scratch_dir):
    rows = feed_rows(seed=19, minutes=9)
    total = write_minute_files(rows, f"{scratch_dir}/in", 0, 4)
    start = lambda **more: early_panes.start_early_panes(
        spark, f"{scratch_dir}/in", f"{scratch_dir}/chk", topic=f"{scratch_dir}/topic", panes_dir=f"{scratch_dir}/panes",
        files_per_batch=1, trigger=REPLAY, **more).wait()
    start()
    write_minute_files(rows, f"{scratch_dir}/in", 4, total)
    start(feed_ended=True)
    on_time = replay.flag_late(ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA))).filter(~F.col("late"))
    columns = ["window_start", "key", "pane_index", "opened_at", "key_sum", "records"]
    table = lambda df: sorted(tuple(r) for r in df.select(*columns).collect())
    assert table(spark.read.parquet(f"{scratch_dir}/panes")) == table(panes.flush_panes(on_time, 60))
    assert text_of(spark, f"{scratch_dir}/topic") == sorted(r.line for r in panes.early_lines(on_time, 60).collect())


def test_a_quiet_feed_publishes_its_closed_windows_and_counts_what_follows(spark, scratch_dir):
    """After the pause comes a record that an unbroken run counts, and one that it drops."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    rows = [message(1, b"a,1", at(10), at(30)), message(2, b"b,5", at(130), at(140)),
            message(3, b"a,100", at(20), at(200)), message(4, b"b,7", at(300), at(270)), message(5, b"a,9", at(50), at(330))]
    write_minute_files(rows, f"{scratch_dir}/in", 0, 2)
    job = summary.start_window_summary(
        spark, f"{scratch_dir}/in", f"{scratch_dir}/topic", f"{scratch_dir}/dead", f"{scratch_dir}/chk", files_per_batch=1,
        quiet_seconds=3, trigger=SOON)
    numbers = lambda: [line.split(",", 1)[1] for line in text_of(spark, f"{scratch_dir}/topic")]
    try:
        assert wait_for(numbers) == ["a,1,1,1"]
        write_minute_files(rows, f"{scratch_dir}/in", 2, 5)
        got = wait_for(lambda: len(numbers()) > 2 and numbers())
    finally:
        job.stop()
    assert sorted(got) == ["a,1,1,1", "a,100,100,1", "b,5,5,1"]


def test_five_minute_totals_come_from_one_minute_windows(spark, scratch_dir):
    rows = feed_rows(seed=23, minutes=14)
    total = write_minute_files(rows, f"{scratch_dir}/in", 0, 7)
    start = lambda **more: summary.start_window_summary(
        spark, f"{scratch_dir}/in", f"{scratch_dir}/topic", f"{scratch_dir}/dead", f"{scratch_dir}/chk", rollup_seconds=300,
        summary_dir=f"{scratch_dir}/rows", files_per_batch=1, trigger=REPLAY, **more).wait()
    start()
    write_minute_files(rows, f"{scratch_dir}/in", 7, total)
    start(feed_ended=True)
    columns = ["window_start", "window_end", "key", "key_sum", "window_max", "window_count"]
    table = lambda df: sorted(tuple(r) for r in df.select(*columns).collect())
    expected = replay_jobs.closed_rollup(ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA)), 60, 300)
    assert expected.count() and table(spark.read.parquet(f"{scratch_dir}/rows")) == table(expected)


def test_draining_publishes_every_window_once(spark, scratch_dir):
    rows = feed_rows(seed=31, minutes=6)
    write_minute_files(rows, f"{scratch_dir}/in")
    summary.start_window_summary(
        spark, f"{scratch_dir}/in", f"{scratch_dir}/topic", f"{scratch_dir}/dead", f"{scratch_dir}/chk", files_per_batch=1,
        summary_dir=f"{scratch_dir}/rows", trigger=REPLAY, drain=True).wait()
    columns = ["window_start", "key", "key_sum", "window_max", "window_count", "closed_by"]
    table = lambda df: sorted(tuple(r) for r in df.select(*columns).collect())
    assert table(spark.read.parquet(f"{scratch_dir}/rows")) == table(
        replay_jobs.drained_summary(ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA)), 60))


def test_fresh_progress_keeps_what_an_earlier_run_published(spark, scratch_dir):
    rows = feed_rows(seed=37, minutes=4)
    write_minute_files(rows, f"{scratch_dir}/in")
    for checkpoint in ("one", "two"):
        summary.start_window_summary(spark, f"{scratch_dir}/in", f"{scratch_dir}/topic", f"{scratch_dir}/dead-{checkpoint}",
                                     f"{scratch_dir}/{checkpoint}", trigger=REPLAY, drain=True).wait()
    lines = published(spark, f"{scratch_dir}/topic")
    assert lines and lines[::2] == lines[1::2]


def test_fresh_progress_adds_to_every_live_table(spark, scratch_dir):
    """The second run reads other messages with saved progress of its own; a stop in between makes no run."""
    rows = feed_rows(seed=41, minutes=6)
    out = lambda name: f"{scratch_dir}/{name}"
    for run, (start, stop) in enumerate([(0, 3), (3, 6)]):
        source, chk = out(f"in{run}"), out(f"chk{run}")
        for minute in range(start, stop):
            write_minute_files(rows, source, minute, minute + 1)
            live_ingest.start_load_records(spark, source, out("records"), out("rejects"), chk, counters_dir=out("counters"),
                                           trigger=REPLAY).wait()
        for job, table in ((live_panes.start_delta_panes, "deltas"), (live_panes.start_late_record_audit, "late"),
                           (live_panes.start_upsert_window_summary, "summary")):
            job(spark, source, out(table), out(f"{table}-state"), chk, files_per_batch=1, trigger=REPLAY).wait()
    classified = ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA))
    assert spark.read.parquet(out("records")).count() == ingest.accepted(classified).count()
    assert spark.read.parquet(out("rejects")).count() == ingest.rejected(classified).count()
    counters = spark.read.parquet(out("counters"))
    assert counters.count() == 6 and counters.agg(F.sum("deliveries")).first()[0] == len(rows)
    kept = spark.read.parquet(out("summary")).agg(F.sum("key_count")).first()[0]
    assert kept == spark.read.parquet(out("deltas")).select("run", "batch_id", "window_start", "pane_count").distinct().agg(
        F.sum("pane_count")).first()[0]
    late = spark.read.schema("message_id string").option("recursiveFileLookup", "true").parquet(out("late")).count()
    assert kept + late == ingest.accepted(classified).count()
