"""Replay helpers: write feed rows as one Parquet file per arrival minute, oldest first."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FEED_ARROW_SCHEMA = pa.schema([
    ("message_id", pa.string()),
    ("data", pa.binary()),
    ("attributes", pa.map_(pa.string(), pa.string())),
    ("publish_time", pa.timestamp("us", tz="UTC")),
    ("ordering_key", pa.string()),
    ("delivery_attempt", pa.int32()),
    ("received_at", pa.timestamp("us", tz="UTC")),
])


def _minute(t: dt.datetime) -> dt.datetime:
    return t.replace(second=0, microsecond=0)


def write_minute_files(rows, folder: str, start: int = 0, stop: int | None = None) -> int:
    """Write arrival minutes ``start:stop`` of ``rows`` (feed tuples) as files; returns the minute count."""
    by_minute = defaultdict(list)
    for row in rows:
        by_minute[_minute(row[6])].append(row)
    minutes = sorted(by_minute)
    Path(folder).mkdir(parents=True, exist_ok=True)
    for i, minute in enumerate(minutes[start:stop], start=start):
        batch = sorted(by_minute[minute], key=lambda r: r[6])
        columns = list(zip(*batch))
        arrays = [
            pa.array(list(col), type=field.type) if field.name != "attributes"
            else pa.array([list(a.items()) if a is not None else None for a in col], type=field.type)
            for col, field in zip(columns, FEED_ARROW_SCHEMA)
        ]
        path = f"{folder}/minute-{i:05d}.parquet"
        pq.write_table(pa.Table.from_arrays(arrays, schema=FEED_ARROW_SCHEMA), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))
    return len(minutes)
