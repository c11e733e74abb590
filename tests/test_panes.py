"""Pane operators against brute-force Python versions on small generated data."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from panewise.operators import aggregates, panes

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 11, 2, 6, 0, tzinfo=UTC)

RECORD_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
])


def make_records(seed, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        window = BASE + dt.timedelta(minutes=rng.randrange(3))
        event = window + dt.timedelta(microseconds=rng.choice([0, 1000, 1500, 2000]) + rng.randrange(3) * 1000)
        # Arrivals cluster so that many share an instant and panes re-open repeatedly.
        arrived = window + dt.timedelta(seconds=rng.choice([1, 1, 30, 59.999, 60, 61, 125, 400, 3600]))
        key = rng.choice(["e", "e", "e", "a", "E", " a", ""])
        value = rng.choice([1, 2, -3, 2147483647, -2147483648])
        row = (f"{i:05d}", key, value, event, arrived, window)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # a verbatim repeat, as redelivered twice
    return rows


def brute_flush(rows, delay):
    groups = defaultdict(list)
    for mid, key, value, event, arrived, window in rows:
        groups[(window, key)].append((arrived, value))
    out = set()
    for (window, key), items in groups.items():
        items.sort(key=lambda x: x[0])
        pane, i = 0, 0
        while i < len(items):
            opened = items[i][0]
            j = i
            while j < len(items) and items[j][0] < opened + dt.timedelta(seconds=delay):
                j += 1
            out.add((window, key, pane, opened, sum(v for _, v in items[i:j]), j - i))
            pane, i = pane + 1, j
    return out


@pytest.mark.parametrize("batch_rows", ["1", "3", "10000"])
def test_flush_panes_match_greedy_model(spark, batch_rows):
    rows = make_records(5)
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = {
            (r.window_start.replace(tzinfo=UTC), r.key, r.pane_index, r.opened_at.replace(tzinfo=UTC), r.key_sum, r.records)
            for r in panes.flush_panes(df, 60).collect()
        }
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert got == brute_flush(rows, 60)


def brute_numbers(rows, by_key):
    groups = defaultdict(list)
    for row in rows:
        mid, key, value, event, arrived, window = row
        groups[(window, key) if by_key else (window,)].append(row)
    numbered = []
    for items in groups.values():
        items.sort(key=lambda r: (r[3], r[0], r[4]))
        numbered.extend((r, i + 1) for i, r in enumerate(items))
    return numbered


def test_cap_panes_match_sorted_numbering(spark):
    rows = make_records(9)
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    limit = 25
    for by_key in (False, True):
        expected = defaultdict(lambda: [0, None, 0])
        for (mid, key, value, event, arrived, window), no in brute_numbers(rows, by_key):
            cell = expected[(window, (no - 1) // limit, key)]
            cell[0] += value
            cell[2] += 1
        groups = ["window_start", "key"] if by_key else ["window_start"]
        numbered = panes.number_records(df, groups)
        got = defaultdict(lambda: [0, None, 0])
        for r in numbered.collect():
            cell = got[(r.window_start.replace(tzinfo=UTC), (r.record_no - 1) // limit, r.key)]
            cell[0] += r.value
            cell[2] += 1
        assert dict(got) == dict(expected)


def test_cap_panes_laws(spark):
    rows = make_records(21, n=900)
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    result = panes.cap_panes(df, limit=50).collect()
    per_pane = defaultdict(set)
    for r in result:
        assert r.pane_count <= 50
        per_pane[(r.window_start, r.pane)].add((r.pane_max, r.pane_count))
    assert all(len(v) == 1 for v in per_pane.values())
    totals = defaultdict(int)
    for r in result:
        totals[(r.window_start.replace(tzinfo=UTC), r.key)] += r.key_sum
    expected = defaultdict(int)
    for mid, key, value, event, arrived, window in rows:
        expected[(window, key)] += value
    assert dict(totals) == dict(expected)
    counts = defaultdict(int)
    for (window, pane), stats in per_pane.items():
        counts[window.replace(tzinfo=UTC)] += next(iter(stats))[1]
    windows = defaultdict(int)
    for row in rows:
        windows[row[5]] += 1
    assert dict(counts) == dict(windows)


def test_crowded_milliseconds_are_numbered_alike(spark, monkeypatch):
    """Most of the made-up records bear one and the same time."""


    rng = random.Random(6)
    rows = [(str(rng.randrange(10**6)), f"k{i % 5}", i, 1_000_000 * (60 if i % 4 else i % 90), i) for i in range(3000)]
    records = spark.createDataFrame(rows, "message_id string, key string, value int, us long, at long").selectExpr(
        "message_id", "key", "value", "timestamp_micros(us) AS event_time", "timestamp_micros(at) AS received_at").repartition(5)
    windowed = aggregates.with_window(records)
    table = lambda: sorted(tuple(r) for r in panes.cap_panes(windowed, 70).collect())
    expected = table()
    monkeypatch.setattr(panes, "CROWDED_RECORDS", 100)
    assert table() == expected
