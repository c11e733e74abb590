"""Rules at their edges, with results written out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panewise.functions.eventtime import parse_time_attribute
from panewise.operators import ingest
from panewise.operators.monitoring import redeliveries_by_hour
from panewise.streaming.ingest import read_records, write_ingest_batch

MESSAGES = ("message_id string, data binary, attributes map<string,string>, publish_time timestamp, ordering_key string, "
            "delivery_attempt int, received_at timestamp")


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, 5, hour, 30, tzinfo=dt.timezone.utc)


def messages(spark, rows):
    """Invented deliveries of (id, body, hour)."""
    return spark.createDataFrame([(i, body, None, at(h), None, 1, at(h)) for i, body, h in rows], MESSAGES)


def test_offsets_reach_to_the_end_of_the_day(spark):
    texts = ["2026-01-05T12:00:00+19:00", "2026-01-05T12:00:00-18:30", "2026-01-05T12:00:00.5+23:59", "2026-01-05T12:00:00+24:00",
             "2026-02-30T12:00:00+01:00", "2026-01-05T12:00:00z"]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    found = [r[0] for r in table.orderBy("i").select(F.date_format(parse_time_attribute(F.col("t")), "MM-dd HH:mm:ss.S")).collect()]
    assert found == ["01-04 17:00:00.0", "01-06 06:30:00.0", "01-04 12:01:00.5", None, None, "01-05 12:00:00.0"]


def test_repeats_count_across_hours(spark):
    rows = messages(spark, [("a", b"k,1", 8), ("a", b"k,1", 8), ("a", b"k,1", 9), ("b", b"k,1", 9)])
    found = [tuple(r)[1:] for r in redeliveries_by_hour(rows).orderBy("hour_start").collect()]
    assert found == [(2, 1, 1, 1), (2, 2, 1, 1)]


def test_ingest_takes_batches_of_only_records_or_only_rejects(spark, scratch_dir):
    good, bad = [("a", b"k,1", 8), ("b", b"k,2", 8)], [("c", b"k,x", 8)]
    for name, batches in {"records": [good, bad], "rejects": [bad, good]}.items():
        folders = f"{scratch_dir}/{name}/records", f"{scratch_dir}/{name}/rejects"
        for batch_id, rows in enumerate(batches):
            for _ in range(2):  # a batch replayed after a stop changes nothing
                write_ingest_batch(ingest.classify(messages(spark, rows)), batch_id, *folders)
        assert read_records(spark, folders[0]).count() == 2 and spark.read.parquet(folders[1]).count() == 1
