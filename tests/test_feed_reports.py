"""Reports over a small made-up feed, compared with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from streams import write_minute_files

from panewise.plans import ingest_jobs, replay_jobs, summary_jobs, topic_jobs
from panewise.sources.messages import FEED_SCHEMA, TOPIC_SCHEMA
from panewise.sources.tables import read_summary_table, write_summary_table

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(second: float) -> dt.datetime:
    return START + dt.timedelta(seconds=second)


def message(mid, body, event, arrived, origin=None, published=None):
    """A made-up delivery; times are seconds after midnight, an event time of None is left out."""
    attributes = {} if event is None else {"timestamp_ms": str(int(at(event).timestamp() * 1000))}
    if origin:
        attributes["origin"] = origin
    return (mid, body, attributes, at(arrived if published is None else published), None, 1, at(arrived))


# Arrival minutes 0, 1, 3 and 4; the fourth batch's watermark is the 70 s of the second,
# so message 5 (window 0-60 s) is late there. Message 2 comes twice; message 6 has no number.
ROWS = [
    message("1", b"a,1", 10, 15, "gw-1"),
    message("2", b"b,5", 70, 75, "gw-1", published=50),
    message("2", b"b,5", 70, 190, "gw-1", published=50),
    message("4", b"a,2", 130, 195, "gw-2", published=130),
    message("5", b"a,100", 20, 250, "gw-2"),
    message("6", b"a,x", None, 255),
]


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("feed"))
    write_minute_files(ROWS, f"{folder}/feed_messages.parquet")
    return folder


def table(df) -> list[tuple]:
    """Sorted rows with times as seconds after midnight."""
    start = START.replace(tzinfo=None)
    return sorted((tuple((v - start).total_seconds() if isinstance(v, dt.datetime) else v for v in r)
                   for r in df.collect()), key=str)


def test_late_reports(spark, feed_dir):
    assert [r[0] for r in table(replay_jobs.late_record_audit(spark, feed_dir))] == ["5"]
    assert table(replay_jobs.late_arrival_report(spark, feed_dir)) == [
        (0.0, 2, 1, 230_000), (120.0, 1, 0, 65_000), (60.0, 2, 0, 120_000)]
    assert table(replay_jobs.lateness_sweep(spark, feed_dir, (0, 1))) == [(0, 1, 4), (1, 0, 5)]


def test_gateway_health(spark, feed_dir):
    assert table(replay_jobs.gateway_health(spark, feed_dir)) == [
        (0.0, "gw-1", 3, 0, 0, 0), (0.0, "gw-2", 2, 0, 0, 1), (0.0, None, 1, 1, 1, 0)]


def test_subscription_backlog(spark, feed_dir):
    """Message 2 waits from 50 s to 190 s, message 4 from 130 s to 195 s."""
    assert table(ingest_jobs.subscription_backlog(spark, feed_dir)) == [
        (0.0, 1, 1, 50.0), (180.0, 2, 0, None), (240.0, 2, 0, None), (60.0, 1, 1, 50.0)]


def test_one_record_per_message(spark, feed_dir):
    got = table(ingest_jobs.deduplicate_records(spark, feed_dir))
    assert [(r[0], r[4], r[5]) for r in got] == [("1", 15.0, 1), ("2", 75.0, 2), ("4", 195.0, 1), ("5", 250.0, 1)]


def test_redeliveries_and_hot_keys(spark, feed_dir):
    assert table(ingest_jobs.redelivery_report(spark, feed_dir)) == [(0.0, 6, 5, 1, 1)]
    assert table(summary_jobs.hot_key_share(spark, feed_dir)) == [
        (0.0, 2, 1, "a", 2, 1.0), (120.0, 1, 1, "a", 1, 1.0), (60.0, 2, 1, "b", 2, 1.0)]


def test_replay_batches_skip_empty_minutes(spark, feed_dir):
    got = table(replay_jobs.replay_feed(spark, feed_dir).select("batch_index", "batch_minute", "message_id"))
    assert got == [(0, 0.0, "1"), (1, 60.0, "2"), (2, 180.0, "2"), (2, 180.0, "4"), (3, 240.0, "5"), (3, 240.0, "6")]


def test_early_lines_take_the_latest_due_statistics(spark, feed_dir):
    """Both deliveries of message 2 open a pane of their own: they arrive 115 seconds apart."""
    got = table(replay_jobs.publish_early_panes(spark, feed_dir).drop("line"))
    assert got == [(0.0, "a", 0, 75.0, 1, 1, 1), (120.0, "a", 0, 255.0, 2, 2, 1),
                   (60.0, "b", 0, 135.0, 5, 5, 1), (60.0, "b", 1, 250.0, 5, 5, 1)]


def test_repair_of_late_windows_runs_once(spark, feed_dir, scratch_dir):
    expected = [(0.0, "a", 1, 101, 1, 100, 1, 2)]
    assert table(replay_jobs.repair_late_windows(spark, feed_dir)) == expected
    live = f"{scratch_dir}/summary"
    write_summary_table(replay_jobs.upsert_window_summary(spark, feed_dir), live)
    assert table(replay_jobs.repair_late_windows_into(spark, feed_dir, live)) == expected
    assert table(replay_jobs.repair_late_windows_into(spark, feed_dir, live)) == []
    assert table(read_summary_table(spark, live)) == table(summary_jobs.attach_window_stats(spark, feed_dir))


def test_reconciliation_with_published_lines(spark, scratch_dir):
    """Two panes add up to the feed's total; one line has no record; one record has no line; one differs."""
    minute = int(START.timestamp()) // 60 + 1
    archive = [message("1", b"a,3", 1, 2), message("2", b"a,4", 2, 3), message("3", b"b,1", 3, 4),
               message("4", b"c,1", 4, 5)]
    lines = [f"{minute},a,3,4,2", f"{minute},a,4,4,2", f"{minute},c,9,4,2", f"{minute},d,9223372036854775807,4,2",
             f"{minute},d,9223372036854775807,4,2", "broken"]
    spark.createDataFrame(archive, FEED_SCHEMA).write.parquet(f"{scratch_dir}/archive_messages.parquet")
    spark.createDataFrame([(str(i), x.encode(), None, START) for i, x in enumerate(lines)], TOPIC_SCHEMA).write.parquet(
        f"{scratch_dir}/archive_lines.parquet")
    assert table(topic_jobs.summary_reconciliation(spark, scratch_dir).drop("emit_minute")) == [
        ("a", 2, 7, 2, 7, "match"), ("b", 0, None, 1, 1, "not_published"), ("c", 1, 9, 1, 1, "differs"),
        ("d", 2, -2, 0, None, "not_in_feed")]
