"""Helpers that compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("feed_messages", "summary_lines", "error_messages", "archive_messages", "archive_lines")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value))
    if isinstance(value, dict):
        return ("map", tuple(sorted(value.items())))
    if isinstance(value, decimal.Decimal):
        return int(value)
    return value


def spark_rows(df: DataFrame, columns: list[str]) -> collections.Counter:
    """Rows of ``df`` with timestamps as epoch microseconds, so no time zone enters the comparison."""
    cols = []
    for field in df.select(*columns).schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.struct(F.lit("ts"), F.unix_micros(F.col(field.name))).alias(field.name))
        else:
            cols.append(F.col(field.name))
    out = collections.Counter()
    for row in df.select(*cols).collect():
        out[tuple(tuple(v) if isinstance(v, T.Row) else _norm(v) for v in row)] += 1
    return _fix_null_ts(out)


def _fix_null_ts(rows: collections.Counter) -> collections.Counter:
    fixed = collections.Counter()
    for row, n in rows.items():
        fixed[tuple(None if v == ("ts", None) else v for v in row)] += n
    return fixed


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = collections.Counter()
    for row in rel.fetchall():
        out[tuple(_norm(row[i]) for i in idx)] += 1
    return out


def diff(left: collections.Counter, right: collections.Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"spark-only {sum((left - right).values())}: {only_left}\nduckdb-only {sum((right - left).values())}: {only_right}"
