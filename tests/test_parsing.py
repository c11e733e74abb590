"""Body, event-time and summary-line parsing on small hand-built messages, odd cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panewise.operators import ingest, lines
from panewise.sources.messages import FEED_SCHEMA, TOPIC_SCHEMA

T0 = dt.datetime(2026, 11, 2, 6, 0, tzinfo=dt.timezone.utc)
MS = "1793599200000"  # 2026-11-02T06:00:00Z


def feed_rows(spark, bodies, attributes=None):
    attrs = attributes if attributes is not None else [{"timestamp_ms": MS}] * len(bodies)
    rows = [
        (str(i), b if isinstance(b, bytes) else b.encode("utf-8"), a, T0, None, 1, T0)
        for i, (b, a) in enumerate(zip(bodies, attrs))
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


BODY_CASES = [
    # Made-up bodies for the test, many deliberately malformed.
    ("a,5", ("a", 5, None)),
    ("a,+5", ("a", 5, None)),
    ("A,5", ("A", 5, None)),
    (" a,5", (" a", 5, None)),
    (",5", ("", 5, None)),
    ("a,-5", ("a", -5, None)),
    ("a,007", ("a", 7, None)),
    ("a,1,2", ("a", 1, None)),
    ("a,1,", ("a", 1, None)),
    ("a,2147483647", ("a", 2147483647, None)),
    ("a,-2147483648", ("a", -2147483648, None)),
    ("a,2147483648", (None, None, "out_of_range")),
    ("a,99999999999999999999999", (None, None, "out_of_range")),
    ("", (None, None, "missing_value")),
    ("a", (None, None, "missing_value")),
    (",", (None, None, "missing_value")),
    ("a,", (None, None, "missing_value")),
    ("a,,", (None, None, "missing_value")),
    ("a, 5", (None, None, "not_an_integer")),
    ("a,5 ", (None, None, "not_an_integer")),
    ("a,5\n", (None, None, "not_an_integer")),
    ("a,5.0", (None, None, "not_an_integer")),
    ("a,1e3", (None, None, "not_an_integer")),
    ("a,1_000", (None, None, "not_an_integer")),
    ("a,x", (None, None, "not_an_integer")),
    ("a,-", (None, None, "not_an_integer")),
    ("a,,2", (None, None, "not_an_integer")),
    ('"a,b",5', (None, None, "not_an_integer")),
    ("a,٥", (None, None, "not_an_integer")),
    ("\u00e9,3", ("\u00e9", 3, None)),
    ("e\u0301,3", ("e\u0301", 3, None)),
    ("tab\tkey,4", ("tab\tkey", 4, None)),
    # Made up for the test: a multi-line JSON payload instead of key,value.
    ('{\n "pilot": "x",\n "fuelleft": 1.5\n}', (None, None, "not_an_integer")),
]


def test_body_rules(spark):
    bodies = [b for b, _ in BODY_CASES]
    got = {
        int(r.message_id): (r.key if r.reason is None else None, r.value, r.reason)
        for r in ingest.classify(feed_rows(spark, bodies)).collect()
    }
    for i, (body, expected) in enumerate(BODY_CASES):
        assert got[i] == expected, body


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Deliberately corrupted bytes, made up for the test.
    got = ingest.classify(feed_rows(spark, [b"n\xff\xc3,7", b"k,\xf0\x9f\x98"])).orderBy("message_id").collect()
    assert (got[0].key, got[0].value, got[0].reason) == ("n��", 7, None)
    assert got[1].reason == "not_an_integer"


TIME_CASES = [
    # Made-up attribute values for the test, including unreadable ones.
    ({"timestamp_ms": "1793599200064"}, dt.datetime(2026, 11, 2, 6, 0, 0, 64000), "attribute_ms"),
    ({"timestamp_ms": "-1000"}, dt.datetime(1969, 12, 31, 23, 59, 59), "attribute_ms"),
    ({"timestamp_ms": "1793599455"}, dt.datetime(1970, 1, 21, 18, 13, 19, 455000), "attribute_ms"),
    ({"timestamp_ms": "1793599457004000"}, None, "unreadable"),
    ({"timestamp_ms": "99999999999999999999999"}, None, "unreadable"),
    ({"timestamp_ms": "2026-11-02T06:00:12.559Z"}, dt.datetime(2026, 11, 2, 6, 0, 12, 559000), "attribute_text"),
    ({"timestamp_ms": "2026-11-02t06:00:12z"}, dt.datetime(2026, 11, 2, 6, 0, 12), "attribute_text"),
    ({"timestamp_ms": "2026-11-02T07:00:12+01:00"}, dt.datetime(2026, 11, 2, 6, 0, 12), "attribute_text"),
    ({"timestamp_ms": "2026-11-02T06:00:12.1234567891Z"}, dt.datetime(2026, 11, 2, 6, 0, 12, 123456), "attribute_text"),
    ({"timestamp_ms": "2026-13-45T99:00:00Z"}, None, "unreadable"),
    ({"timestamp_ms": "2026-02-30T00:00:00Z"}, None, "unreadable"),
    ({"timestamp_ms": "2026-11-02T24:00:00Z"}, None, "unreadable"),
    ({"timestamp_ms": "2026-11-02 06:00:00Z"}, None, "unreadable"),
    ({"timestamp_ms": "58807-07-30T22:14:57+01:00"}, None, "unreadable"),
    ({"timestamp_ms": "soon"}, None, "unreadable"),
    ({"timestamp_ms": "1.7936e12"}, None, "unreadable"),
    ({"timestamp_ms": ""}, None, "unreadable"),
    ({"timestamp_ms": "+1793599200000"}, None, "unreadable"),
    ({"origin": "gw-1"}, T0.replace(tzinfo=None), "publish_time"),
    (None, T0.replace(tzinfo=None), "publish_time"),
]


def test_event_time_rules(spark):
    df = feed_rows(spark, ["k,1"] * len(TIME_CASES), [a for a, _, _ in TIME_CASES])
    got = {
        int(r.message_id): (r.t, r.time_source, r.reason)
        for r in ingest.classify(df)
        .select("message_id", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"),
                "time_source", "reason")
        .collect()
    }
    for i, (attrs, expected, source) in enumerate(TIME_CASES):
        t, got_source, reason = got[i]
        want = expected.strftime("%Y-%m-%d %H:%M:%S.%f") if expected else None
        assert (t, got_source) == (want, source), attrs
        assert reason == (None if expected else "bad_timestamp"), attrs


def test_redrive_has_no_publish_time_fallback(spark):
    from panewise.operators import redrive

    rows = [
        ("e1", b"k,5", {"error_reason": " Bad_Timestamp ", "timestamp_ms": MS, "source_message_id": "9"}, T0),
        ("e2", b"k,5", {"error_reason": "sink_timeout"}, T0),
        ("e3", b"k,x", None, T0),
    ]
    errors = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = {r.message_id: r for r in redrive.recovered(errors).collect()}
    assert set(got) == {"e1"}
    assert (got["e1"].old_reason, got["e1"].source_message_id, got["e1"].value) == ("bad_timestamp", "9", 5)
    triage = {(r.old_reason, r.current_reason): r.messages for r in redrive.triage(errors).collect()}
    assert triage == {("bad_timestamp", "recoverable"): 1, ("sink_timeout", "bad_timestamp"): 1,
                      ("unknown", "not_an_integer"): 1}


LINE_CASES = [
    # Made-up published lines for the test, several deliberately malformed.
    (b"28401121,a,8,9,4", (28401121, "a", 8, 9, 4)),
    (b"28401121, a ,8,9,4\n", (28401121, " a ", 8, 9, 4)),
    (b"28401121,,8,9,4\r\n", (28401121, "", 8, 9, 4)),
    (b"28401121,E,-9223372036854775808,-5,4", (28401121, "E", -9223372036854775808, -5, 4)),
    (b"emit_minute,key,key_sum,window_max,window_count", None),
    (b"", None),
    (b"28401121,a,8,9", None),
    (b"28401121,a,8,9,4,5", None),
    (b"28401121,a,8.5,9,4", None),
    (b"28401121,a,8,2147483648,4", None),
    (b"28401121,a,+8,9,4", None),
    (b"28401121,a,8,9,4\n\n", None),
]


def test_summary_line_rules(spark):
    rows = [(str(i), data, None, T0) for i, (data, _) in enumerate(LINE_CASES)]
    # The same line delivered twice must count once.
    rows.append(("0", LINE_CASES[0][0], None, T0))
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA)
    typed = {int(r.message_id): (r.emit_minute, r.key, r.key_sum, r.window_max, r.window_count)
             for r in lines.typed_lines(topic).collect()}
    expected = {i: e for i, (_, e) in enumerate(LINE_CASES) if e is not None}
    assert typed == expected
    quarantined = {int(r.message_id) for r in lines.quarantined_lines(topic).collect()}
    assert quarantined == {i for i, (_, e) in enumerate(LINE_CASES) if e is None}
    assert lines.typed_lines(topic).count() == len(expected)


@pytest.mark.parametrize("sum_value,wrapped,overflowed", [
    (2147483647, 2147483647, False),
    (2147483648, -2147483648, True),
    (-2147483649, 2147483647, True),
    (4294967296 * 3 + 5, 5, True),
])
def test_wrap_int32(spark, sum_value, wrapped, overflowed):
    from panewise.operators.aggregates import wrap_int32

    row = spark.range(1).select(F.lit(sum_value).cast("long").alias("s")).select(
        wrap_int32(F.col("s")).alias("w"), (wrap_int32(F.col("s")).cast("long") != F.col("s")).alias("o")
    ).first()
    assert (row.w, row.o) == (wrapped, overflowed)
