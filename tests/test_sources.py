"""Broker adapters and a property check of the body rules against a plain Python version."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

from pyspark.sql import types as T

from panewise.operators import ingest
from panewise.sources.messages import FEED_SCHEMA, from_kafka, to_kafka

T0 = dt.datetime(2026, 11, 2, 6, 0, tzinfo=dt.timezone.utc)

KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
])


def test_kafka_records_become_messages(spark):
    rows = [
        (None, b"a,5", "feed", 3, 17, T0, 0, [("timestamp_ms", b"1793599200000"), ("timestamp_ms", b"soon")]),
        (b"k", b"b,x", "feed", 0, 2, T0, 0, None),
    ]
    messages = from_kafka(spark.createDataFrame(rows, KAFKA_SCHEMA))
    got = {r.message_id: r for r in ingest.classify(messages).collect()}
    assert got["feed/3/17"].reason is None and got["feed/3/17"].time_source == "attribute_ms"
    assert got["feed/0/2"].reason == "not_an_integer" and got["feed/0/2"].time_source == "publish_time"
    out = to_kafka(spark.createDataFrame([(b"28401121,a,8,9,4",)], "data binary")).first()
    assert out.value == b"28401121,a,8,9,4"


def python_reason(body: str):
    """The body rules written plainly, one message at a time."""
    if not re.search(",[^,]", body, re.S):
        return None, None, "missing_value"
    key, value = body.split(",")[0], body.split(",")[1]
    if not re.fullmatch(r"[+-]?[0-9]+", value, re.ASCII) or value.endswith("\n"):
        return None, None, "not_an_integer"
    number = int(value)
    if not -2**31 <= number < 2**31:
        return None, None, "out_of_range"
    return key, number, None


def test_body_rules_match_python_on_generated_bodies(spark):
    rng = random.Random(2024)
    # Random made-up bodies, mostly malformed on purpose.
    alphabet = ["a", "E", " ", "\t", ",", ",", "-", "+", "0", "7", "9", "\n", ".", "e", "٥", "é", "x"]
    bodies = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 9))) for _ in range(4000)]
    bodies += [f"k,{rng.choice(['', '+', '-'])}{rng.randrange(0, 10**rng.randrange(1, 13))}" for _ in range(1000)]
    rows = [(str(i), b.encode(), {"timestamp_ms": "1793599200000"}, T0, None, 1, T0) for i, b in enumerate(bodies)]
    got = {
        int(r.message_id): (r.key if r.reason is None else None, r.value, r.reason)
        for r in ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    }
    for i, body in enumerate(bodies):
        assert got[i] == python_reason(body), repr(body)


def test_command_line_lists_batch_jobs_and_runs_one(spark, scratch_dir):
    from panewise.cli import batch_jobs, main

    jobs = batch_jobs()
    assert {"window_summary", "parse_key_value", "flush_after_delay", "merge_summary_panes"} <= set(jobs)
    assert "feed" not in jobs
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["batch", "window_count", tables, f"{scratch_dir}/out"])
    assert spark.read.parquet(f"{scratch_dir}/out").count() == jobs["window_count"](spark, tables).count()
