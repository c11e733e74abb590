"""Live jobs replayed file by file: they must agree with the stored-feed model and survive restarts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from streams import write_minute_files

from panewise.operators import ingest, lines, replay
from panewise.plans import replay_jobs
from panewise.sources.messages import FEED_SCHEMA
from panewise.streaming import ingest as ingest_stream
from panewise.streaming import panes as panes_stream
from panewise.streaming import replay as replay_stream
from panewise.streaming import summary as summary_stream

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
REPLAY = {"availableNow": True}
WHOLE_FEED = {"trigger": REPLAY, "feed_ended": True}


def feed_rows(seed=3, minutes=12):
    """Deliveries over a dozen arrival minutes with late, early and malformed messages.

    All made up for the test; some bodies and times are deliberately broken.
    """
    rng = random.Random(seed)
    rows, mid = [], 0
    for m in range(minutes):
        arrived_minute = START + dt.timedelta(minutes=m + 1)
        for _ in range(rng.randrange(3, 9)):
            arrived = arrived_minute + dt.timedelta(seconds=rng.randrange(60), microseconds=rng.randrange(10**6))
            event = arrived - dt.timedelta(seconds=rng.choice([1, 5, 20, 45, 70, 200, -30]))
            key = rng.choice(["a", "b", "e", "E", " a"])
            body = rng.choice([f"{key},{rng.randrange(-3, 10)}"] * 8 + [f"{key},x", key, "", f"{key},2147483648"])
            attrs = rng.choice([{"timestamp_ms": str(int(event.timestamp() * 1000))}] * 6
                               + [{"timestamp_ms": "soon"}, None, {"origin": "gw-1"}])
            rows.append((str(mid), body.encode(), attrs, arrived, None, 1, arrived))
            mid += 1
    return rows


def published(spark, topic_dir):
    parsed = lines.parse_lines(spark.read.parquet(topic_dir).withColumn("message_id", F.lit("x"))
                               .withColumn("publish_time", F.current_timestamp()))
    return sorted((r.key, r.key_sum, r.window_max, r.window_count) for r in parsed.collect())


def model(spark, rows, lateness):
    classified = ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA))
    return sorted(
        (r.key, r.key_sum, r.window_max, r.window_count)
        for r in replay_jobs.closed_summary(classified, lateness, 60).collect()
    )


def test_live_summary_equals_stream_model(spark, scratch_dir):
    rows = feed_rows()
    write_minute_files(rows, f"{scratch_dir}/in")
    for lateness in (0, 300):
        out = f"{scratch_dir}/L{lateness}"
        job = summary_stream.start_window_summary(
            spark, f"{scratch_dir}/in", f"{out}/topic", f"{out}/dead", f"{out}/chk",
            lateness_seconds=lateness, files_per_batch=1, **WHOLE_FEED,
        )
        job.wait()
        assert published(spark, f"{out}/topic") == model(spark, rows, lateness)
        dead = spark.read.parquet(f"{out}/dead")
        expected_rejects = ingest.rejects(spark.createDataFrame(rows, FEED_SCHEMA))
        assert sorted(r.message_id for r in dead.collect()) == sorted(r.message_id for r in expected_rejects.collect())


def test_stops_and_pauses_change_neither_lines_nor_late_records(spark, scratch_dir):
    """Stopped after each batch, and started again without new data, the job publishes what one run does."""
    rows = feed_rows(seed=8, minutes=8)
    flagged = replay.flag_late(ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA)))
    late = sorted(r.message_id for r in flagged.filter("late").collect())
    assert late
    out = f"{scratch_dir}/out"
    args = (spark, f"{scratch_dir}/in", f"{out}/topic", f"{out}/dead", f"{out}/chk")
    total = write_minute_files(rows, f"{scratch_dir}/in", 0, 1)
    for minute in range(total):
        write_minute_files(rows, f"{scratch_dir}/in", minute, minute + 1)
        summary_stream.start_window_summary(*args, trigger=REPLAY).wait()
        panes_stream.start_late_record_audit(
            spark, f"{scratch_dir}/in", f"{out}/late", f"{out}/state", f"{out}/chk", trigger=REPLAY).wait()
        if minute % 3 == 1:
            summary_stream.start_window_summary(*args, trigger=REPLAY).wait()
    summary_stream.start_window_summary(*args, **WHOLE_FEED).wait()
    assert published(spark, f"{out}/topic") == model(spark, rows, 0)
    assert sorted(r.message_id for r in spark.read.parquet(f"{out}/late").collect()) == late


def test_late_value_counts_after_a_stop(spark, scratch_dir):
    """A record of a window that closed one batch ago still counts, with or without a stop in between."""
    def message(mid, minute, body, event_second):
        arrived = START + dt.timedelta(minutes=minute, seconds=30)
        event = START + dt.timedelta(seconds=event_second)
        return (mid, body, {"timestamp_ms": str(int(event.timestamp() * 1000))}, arrived, None, 1, arrived)

    # Made up for the test: the third message belongs to the first window, which the second one closed.
    rows = [message("1", 0, b"a,1", 10), message("2", 1, b"b,5", 70), message("3", 2, b"a,100", 20),
            message("4", 3, b"b,7", 130)]
    out = f"{scratch_dir}/out"
    args = (spark, f"{scratch_dir}/in", f"{out}/topic", f"{out}/dead", f"{out}/chk")
    write_minute_files(rows, f"{scratch_dir}/in", 0, 2)
    summary_stream.start_window_summary(*args, files_per_batch=1, trigger=REPLAY).wait()
    write_minute_files(rows, f"{scratch_dir}/in", 2, 4)
    summary_stream.start_window_summary(*args, files_per_batch=1, **WHOLE_FEED).wait()
    assert published(spark, f"{out}/topic") == [("a", 101, 100, 2), ("b", 5, 5, 1)]


def test_other_window_length_keeps_published_lines(spark, scratch_dir):
    rows = feed_rows(seed=12, minutes=5)
    write_minute_files(rows, f"{scratch_dir}/in")
    out = f"{scratch_dir}/out"
    args = (spark, f"{scratch_dir}/in", f"{out}/topic", f"{out}/dead", f"{out}/chk")
    summary_stream.start_window_summary(*args, files_per_batch=1, **WHOLE_FEED).wait()
    first = published(spark, f"{out}/topic")
    summary_stream.start_window_summary(*args, window_seconds=10, files_per_batch=1, **WHOLE_FEED).wait()
    both = published(spark, f"{out}/topic")
    tens = replay_jobs.closed_summary(ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA)), 0, 10).collect()
    assert both == sorted(first + [(r.key, r.key_sum, r.window_max, r.window_count) for r in tens])


def test_stored_feed_replayed_to_the_live_summary(spark, scratch_dir):
    """Batch by batch, with a stop on the way, into a writer that stands in for a broker."""
    rows = feed_rows(seed=21, minutes=7)
    messages = spark.createDataFrame(rows, FEED_SCHEMA).repartition(3)
    sent = {}

    def send(batch, batch_id):
        sent[batch_id] = [bytes(r.data).decode() for r in batch.collect()]

    def start(**how):
        return summary_stream.start_window_summary(
            spark, f"{scratch_dir}/in", send, f"{scratch_dir}/dead", f"{scratch_dir}/chk", **how)

    folders = {"source_dir": f"{scratch_dir}/in", "staging_dir": f"{scratch_dir}/staged"}
    assert not replay_stream.replay_batches(spark, messages, start_job=start, max_batches=3, **folders)
    assert replay_stream.replay_batches(spark, messages, start_job=start, **folders)
    got = sorted((key, int(total), int(top), int(count))
                 for lines_sent in sent.values() for _, key, total, top, count in (x.split(",") for x in lines_sent))
    assert got == model(spark, rows, 0)


def test_live_ingest_tables_survive_restart(spark, scratch_dir):
    rows = feed_rows(seed=5)
    total = write_minute_files(rows, f"{scratch_dir}/in", 0, 4)
    args = (spark, f"{scratch_dir}/in", f"{scratch_dir}/records", f"{scratch_dir}/rejects", f"{scratch_dir}/chk")
    ingest_stream.start_load_records(*args, files_per_batch=1, trigger=REPLAY).wait()
    write_minute_files(rows, f"{scratch_dir}/in", 4, total)
    ingest_stream.start_load_records(*args, files_per_batch=3, trigger=REPLAY).wait()
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = sorted(tuple(r) for r in ingest_stream.read_records(spark, f"{scratch_dir}/records").collect())
    assert got == sorted(tuple(r) for r in ingest.records(feed).collect())
    rejects = spark.read.parquet(f"{scratch_dir}/rejects")
    assert rejects.count() + len(got) == len(rows)
    assert sorted(r.reason for r in rejects.collect()) == sorted(r.reason for r in ingest.rejects(feed).collect())


def test_replayed_batch_after_crash_publishes_no_duplicates(spark, scratch_dir):
    """A crash after a batch wrote its lines but before Spark committed it must not repeat them."""
    import os

    rows = feed_rows(seed=31)
    write_minute_files(rows, f"{scratch_dir}/in")
    out = f"{scratch_dir}/out"
    args = (spark, f"{scratch_dir}/in", f"{out}/topic", f"{out}/dead", f"{out}/chk")
    summary_stream.start_window_summary(*args, files_per_batch=1, **WHOLE_FEED).wait()
    first = published(spark, f"{out}/topic")
    commits = f"{out}/chk/summary-60s-late0s/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    # Forget the commit of the last batch (in this test's own scratch folder), as a crash would.
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    summary_stream.start_window_summary(*args, files_per_batch=1, **WHOLE_FEED).wait()
    replayed = spark.read.parquet(f"{out}/topic").filter(F.col("batch_id") == last).count()
    assert replayed > 0  # the replayed batch did publish lines, and published them once
    assert published(spark, f"{out}/topic") == first == model(spark, rows, 0)


def test_ingest_batch_replayed_after_crash_writes_once(spark, scratch_dir):
    import os

    rows = feed_rows(seed=37)
    write_minute_files(rows, f"{scratch_dir}/in")
    args = (spark, f"{scratch_dir}/in", f"{scratch_dir}/records", f"{scratch_dir}/rejects", f"{scratch_dir}/chk")
    ingest_stream.start_load_records(*args, files_per_batch=2, trigger=REPLAY).wait()
    commits = f"{scratch_dir}/chk/ingest/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    # Forget the commit of the last batch (in this test's own scratch folder), as a crash would.
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    ingest_stream.start_load_records(*args, files_per_batch=2, trigger=REPLAY).wait()
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = sorted(tuple(r) for r in ingest_stream.read_records(spark, f"{scratch_dir}/records").collect())
    assert got == sorted(tuple(r) for r in ingest.records(feed).collect())
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() + len(got) == len(rows)
