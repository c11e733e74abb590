"""Removal of repeated byte strings by prefix doubling over thinned positions.

Every byte goes that a string of ``length`` bytes covers which also starts
anywhere else, in another document or in the same one. Plain prefix doubling
ranks every position by one byte, then by pairs of ranks at growing offsets.
Here positions first share one rank as a run, and only runs that go on to a
longer rank are taken apart:

1. A run holds neighbouring positions whose strings have the same smallest
   ``SEED``-byte part; its first rank is the name of that part. The choice
   depends on the string alone, so equal strings are in runs of equal rank.
2. Spark groups the pairs of a run's rank and the name of all its text. A
   rank that occurs once leaves the job. Runs with equal text are past the
   threshold: all their strings repeat. One run of each differing text goes on.
3. Those are cut into shorter runs, ranked by the longest part that all their
   strings share, and grouped again; the last runs are single positions.

A name is a 64-bit polynomial hash, so any task can work it out from the text;
two texts count as equal if their rank and their name agree, 128 bits together.
Copies are counted before they are shuffled, and no group is gathered.

Null counts as empty. Texts shorter than ``length`` stay whole. Repeated rows
are documents of their own, so each repeats the other. What is left of a text
may begin or end inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.common import saved, whole_text

SEED = 32
# Widths of the runs after the first step, in positions.
WIDTHS = (8, 1)
# A text is read in parts of this many positions, and parts are hashed together up to this many bytes.
PART = 65_536
# Tables with at most this many rows of a few numbers (under 64 MB) may be broadcast.
BROADCAST_ROWS = 1_000_000

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

KEY = ["text_hash", "row_hash"]
RUNS = "text_hash long, row_hash long, start long, positions long, lead long, core long, hull long"


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    base, inverse = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 2**64), np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


class Names:
    """Names of all substrings of a buffer, equal for equal text wherever it lies."""

    def __init__(self, data: bytes):
        values = np.frombuffer(data, np.uint8)
        powers, self.inverse = _powers(1 << max(len(data), PART).bit_length())
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(BYTES[values] * powers[:len(values)], out=self.sums[1:])

    def all(self, size: int) -> np.ndarray:
        """The name of every substring of ``size`` bytes."""
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.inverse[:n]

    def at(self, start: np.ndarray, size: np.ndarray | int, *also: np.ndarray) -> np.ndarray:
        """Names of some substrings, together with further numbers."""
        name = (self.sums[start + size] - self.sums[start]) * self.inverse[start]
        for number in also:
            name = (name ^ (name >> np.uint64(31))) * MIX + number.astype(np.uint64)
        return (name ^ (name >> np.uint64(32))) * MIX


def _runs(parts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """First runs of some texts: number of the text, start, positions, lead (start to smallest part), rank and name."""
    names = Names(b"".join(parts))
    seeds, window = names.all(SEED), length - SEED + 1
    lowest, width = seeds, 1
    while 2 * width <= window:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    n = len(seeds) - window + 1
    lowest = np.minimum(lowest[:n], lowest[window - width:][:n])
    ends = np.cumsum([len(part) for part in parts])
    begins = np.zeros(n + 1, bool)
    # A run ends where its smallest part falls out, or a smaller one comes in, or the text ends.
    begins[0] = begins[n] = True
    begins[1:n] = (lowest[1:] != lowest[:-1]) | (seeds[:n - 1] == lowest[:-1])
    begins[ends[:-1]] = True
    begins[ends - length + 1] = True
    edges = np.flatnonzero(begins)
    start, positions = edges[:-1], np.diff(edges)
    text = np.searchsorted(ends, start, side="right")
    inside = start + length <= ends[text]
    start, positions, text = start[inside], positions[inside], text[inside]
    lead = np.argmax(np.lib.stride_tricks.sliding_window_view(seeds, window)[start] == lowest[start, None], axis=1)
    rank = lowest[start]
    return text, start - np.append(0, ends)[text], positions, lead, rank, names.at(start, positions + length - 1, positions, lead)


def _parts(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (text number, offset, bytes) that hold every string of ``length`` bytes once."""
    group, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, PART):
            part = text[offset:offset + PART + length - 1]
            group.append((number, offset, part))
            size += len(part)
            if size >= PART:
                yield group
                group, size = [], 0
    if group:
        yield group


def first_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of every text (``KEY``, ``data``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(name).to_numpy() for name in KEY]
            for group in _parts(batch.column("data").to_pylist(), length):
                numbers, offsets = np.array([g[0] for g in group]), np.array([g[1] for g in group])
                part, start, positions, lead, core, hull = _runs([g[2] for g in group], length)
                yield _batch([*(key[numbers[part]] for key in keys), offsets[part] + start, positions, lead, core, hull], RUNS)
    return texts.mapInArrow(run, RUNS)


def _batch(columns: list[np.ndarray], schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64, copy=False)) for c in columns],
                                      [part.split()[0] for part in schema.split(", ")])


def _few(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def regrouped(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose whole text repeats, and one run of each text that shares its rank with a different text."""
    ranks = saved(runs.groupBy("core").agg(
        F.count(F.lit(1)).alias("n"), F.min("hull").alias("low"), F.max("hull").alias("high")).filter("n > 1").drop("n"))
    shared = saved(runs.join(_few(ranks, ranks.count()), "core"))
    where = [c for c in runs.columns if c not in ("core", "hull")]
    texts = saved(shared.filter("low != high").groupBy("core", "hull").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*where)).alias("one")))
    repeated = texts.filter("n > 1").select("core", "hull")
    whole = shared.filter("low = high").select(*where).union(
        shared.filter("low != high").join(_few(repeated, repeated.count()), ["core", "hull"]).select(*where))
    return whole, texts.select("core", "one.*")


def with_texts(texts: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Rows grouped by text as ``own``, next to the text's bytes; texts without any have null."""
    own = saved(rows.groupBy(*KEY).agg(F.collect_list(F.struct(*columns)).alias("own")))
    n = own.agg(F.coalesce(F.sum(F.size("own")), F.lit(0))).first()[0]
    return texts.join(_few(own, n), KEY, "left")


def shorter_runs(texts: DataFrame, runs: DataFrame, width: int, length: int) -> DataFrame:
    """``runs`` cut into runs of at most ``width`` positions, at places counted from the smallest part.

    A rank is the name of the part that every string of such a run contains.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(name).to_numpy() for name in KEY]
            for number, (data, own) in enumerate(zip(batch.column("data"), batch.column("own"))):
                fields = own.values
                start, positions, lead, core = (fields.field(c).to_numpy() for c in ("start", "positions", "lead", "core"))
                for i in range(0, len(start), PART // length):
                    yield piece([key[number] for key in keys], data.as_py(), *(c[i:i + PART // length] for c in (start, positions, lead, core)))

    def piece(key, data, start, positions, lead, core):
        windows = [data[s:s + n + length - 1] for s, n in zip(start.tolist(), positions.tolist())]
        names, base = Names(b"".join(windows)), np.append(0, np.cumsum([len(w) for w in windows]))[:-1]
        # Runs of a level begin where the distance to the smallest part is a multiple of the width.
        low, high = (lead - positions + 1) // width, lead // width
        each = high - low + 1
        of = np.repeat(np.arange(len(start)), each)
        block = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + low[of]
        near = np.maximum(lead[of] - width * block - width + 1, 0)
        last = np.minimum(lead[of] - width * block, positions[of] - 1)
        rank = names.at(base[of] + lead[of] - width * block, length - width + 1, block, core[of])
        hull = names.at(base[of] + near, last - near + length, lead[of] - near, last - near)
        n = len(of)
        return _batch([np.full(n, key[0]), np.full(n, key[1]), start[of] + near, last - near + 1, lead[of] - near, rank, hull], RUNS)

    found = with_texts(texts, runs, "start", "positions", "lead", "core").filter("own IS NOT NULL")
    return found.mapInArrow(run, RUNS)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, kept`` (bytes) and the ``removed`` spans (start, end) of the text."""
    data = F.encode(whole_text(), "UTF-8")
    # Equal keys mean a repeated row, whose text does stand twice.
    texts = docs.select("doc_id", F.xxhash64(whole_text()).alias(KEY[0]), F.xxhash64("doc_id", whole_text()).alias(KEY[1]), data.alias("data"))
    long_texts = texts.drop("doc_id").filter(F.octet_length("data") >= length)
    whole, mixed = regrouped(first_runs(long_texts, length))
    repeated = [whole]
    for width in WIDTHS:
        whole, mixed = regrouped(shorter_runs(long_texts, mixed, width, length))
        repeated.append(whole)
    spans = repeated[0].union(repeated[1]).union(repeated[2]).select(*KEY, "start", (F.col("start") + F.col("positions") + length - 1).alias("end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for data, own in zip(batch.column("data"), batch.column("own")):
                data, merged = data.as_py(), []
                for start, end in sorted(zip(*(own.values.field(c).to_pylist() for c in ("start", "end")))) if own.is_valid else ():
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for span in merged for x in span.values()), len(data)]
                kept.append(b"".join([data[x:y] for x, y in zip(edges[::2], edges[1::2])]))
                removed.append(merged)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, span)], ["doc_id", "kept", "removed"])

    return with_texts(texts, spans, "start", "end").select("doc_id", "data", "own").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, removed array<struct<start:long,end:long>>")
