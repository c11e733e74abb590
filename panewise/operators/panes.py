"""Panes: splitting a window's records into smaller emissions.

* ``cap_panes`` / ``cap_panes_per_key`` number the records of a window (or of
  a window and key) in a fixed order and cut them into panes of at most
  ``limit`` records, losing none.
* ``delta_panes`` groups on-time records by the arrival batch that brought
  them, which is what a discarding trigger emits batch by batch.
* ``flush_panes`` reproduces a processing-time trigger that fires a fixed
  delay after a pane's first record and re-arms on the next record;
  ``early_lines`` are the lines it publishes.

Numbering records inside a hot window must not put the whole window in one
task. Records are first counted per millisecond of event time; a running sum
over those counts (at most 60,000 rows per minute window) gives each
millisecond its offset, and records are only ranked inside their own
millisecond. The record number is the offset plus the local rank, exactly as
a single sort of the window would give.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panewise.functions.render import emit_minute, summary_line
from panewise.functions.timecols import MICROS_PER_SECOND, add_seconds, floor_div
from panewise.operators.aggregates import attach_stats, summarize
from panewise.session import materialize_small

RECORD_ORDER = ("event_time", "message_id", "received_at")
# More records than this in one millisecond of a window are not ranked by one task.
CROWDED_RECORDS = 1_000_000


def _ranked_by_range(records: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``record_no`` (from 1) within each group by sorting ranges of the records, whatever a group's size."""
    ordered = materialize_small(
        records.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
        .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    parts = ordered.groupBy(*groups, part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*groups, "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return ordered.withColumn("part", part).join(starts, [*groups, "part"]).withColumn(
        "record_no", F.col("before") + F.col("at") - F.col("first") + 1).select(*records.columns, "record_no")


def number_records(records: DataFrame, groups: Sequence[str], order: Sequence[str] = RECORD_ORDER,
                   crowded: int | None = None) -> DataFrame:
    """Adds ``record_no`` (from 1) within each group, ordered by ``order``.

    ``order[0]`` must be a timestamp. Records are counted per millisecond of
    it; a running sum over those counts (at most 60,000 rows per minute
    window) gives every millisecond its offset in the group. The join that
    hands each record its offset also partitions the records by millisecond,
    so they are ranked inside their millisecond without another shuffle, and
    the record number is the offset plus that rank. Milliseconds with more than
    ``crowded`` records, of which there are few, are sorted over many tasks instead.
    """
    groups = list(groups)
    instant = [*groups, "event_ms"]
    with_ms = records.withColumn("event_ms", floor_div(F.unix_micros(order[0]), 1000))
    per_ms = with_ms.groupBy(*instant).agg(F.count(F.lit(1)).alias("ms_records"))
    per_ms = per_ms if crowded is None else materialize_small(per_ms)
    running = Window.partitionBy(*groups).orderBy("event_ms")
    offsets = per_ms.select(*instant, (F.sum("ms_records").over(running) - F.col("ms_records")).alias("ms_offset"))

    def numbered(rows: DataFrame, rank: Column) -> DataFrame:
        return rows.join(offsets, instant).withColumn("record_no", F.col("ms_offset") + rank).select(*records.columns, "record_no")

    local = F.row_number().over(Window.partitionBy(*instant).orderBy(*order))
    busy = None if crowded is None else per_ms.filter(F.col("ms_records") > crowded).select(*instant)
    if busy is None or busy.isEmpty():
        return numbered(with_ms, local)
    # At most one in ``crowded`` records stands for such a millisecond.
    busy = F.broadcast(busy)
    ranked = _ranked_by_range(with_ms.join(busy, instant, "left_semi"), instant, order)
    return numbered(with_ms.join(busy, instant, "left_anti"), local).union(numbered(ranked, F.col("record_no")))


def cap_panes(windowed: DataFrame, limit: int = 1000) -> DataFrame:
    """Per window, pane and key: ``key_sum``, with ``pane_max``/``pane_count`` over the pane."""
    numbered = number_records(windowed, ["window_start"], crowded=CROWDED_RECORDS)
    paned = numbered.withColumn("pane", floor_div(F.col("record_no") - 1, limit).cast("int"))
    return summarize(paned, ("window_start", "pane"), max_name="pane_max", count_name="pane_count")


def cap_panes_per_key(windowed: DataFrame, limit: int = 1000) -> DataFrame:
    """Per window, key and pane of at most ``limit`` of that key's records: sum and size."""
    numbered = number_records(windowed, ["window_start", "key"])
    paned = numbered.withColumn("pane", floor_div(F.col("record_no") - 1, limit).cast("int"))
    return paned.groupBy("window_start", "key", "pane").agg(
        F.sum(F.col("value").cast("long")).alias("key_sum"),
        F.count(F.lit(1)).alias("records"),
    )


def delta_panes(on_time_groups: DataFrame) -> DataFrame:
    """Per arrival batch, window and key: the batch's sum, with the batch-and-window max and count.

    Takes per-(batch, window, key) aggregates (``key_sum, key_max, key_count``).
    """
    return attach_stats(on_time_groups, ("batch_minute", "window_start"), max_name="pane_max", count_name="pane_count")


FLUSH_SCHEMA = T.StructType([
    T.StructField("window_us", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("pane_index", T.IntegerType()),
    T.StructField("opened_us", T.LongType()),
    T.StructField("key_sum", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("pane_max", T.IntegerType()),
])


def _pane_frame(ws, key, pane_index, opened, sums, counts, maxima) -> pd.DataFrame:
    return pd.DataFrame({
        "window_us": np.asarray(ws, dtype=np.int64),
        "key": pd.Series(key, dtype=object),
        "pane_index": np.asarray(pane_index, dtype=np.int32),
        "opened_us": np.asarray(opened, dtype=np.int64),
        "key_sum": np.asarray(sums, dtype=np.int64),
        "records": np.asarray(counts, dtype=np.int64),
        "pane_max": np.asarray(maxima, dtype=np.int32),
    })


def _carry_frame(carry: dict) -> pd.DataFrame:
    return _pane_frame([carry["ws"]], [carry["key"]], [carry["pane"]], [carry["opened"]], [carry["sum"]], [carry["n"]],
                       [carry["max"]])


def _openers(comp: np.ndarray, first: np.ndarray, ends: np.ndarray, delay_us: int) -> np.ndarray:
    """Row indices that open a pane: from each group's first opener, jump to the first row at
    least ``delay_us`` later, for all groups at once, until every group runs out of rows."""
    active = first < ends
    pos, end = first[active], ends[active]
    found = []
    while pos.size:
        found.append(pos)
        nxt = np.searchsorted(comp, comp[pos] + delay_us, side="left")
        keep = nxt < end
        pos, end = nxt[keep], end[keep]
    return np.sort(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)


def _walk_batch(pdf: pd.DataFrame, carry: dict | None, delay_us: int):
    """Cut one sorted Arrow batch into panes; returns (finished panes, pane still open at the end)."""
    ws = pdf["window_us"].to_numpy(dtype=np.int64)
    key = pdf["key"].to_numpy(dtype=object)
    t = pdf["arrived_us"].to_numpy(dtype=np.int64)
    v = pdf["sum_at"].to_numpy(dtype=np.int64)
    c = pdf["n_at"].to_numpy(dtype=np.int64)
    m = pdf["max_at"].to_numpy(dtype=np.int64)
    n = len(t)
    new_group = np.ones(n, dtype=bool)
    new_group[1:] = (ws[1:] != ws[:-1]) | (key[1:] != key[:-1])
    gid = np.cumsum(new_group) - 1
    gstart = np.flatnonzero(new_group)
    gend = np.append(gstart[1:], n)
    seeded = carry is not None and ws[0] == carry["ws"] and key[0] == carry["key"]
    next_pane_of_carried = carry["pane"] + 1 if seeded else 0
    # A strictly increasing position over (group, arrival) so one binary search serves all groups.
    base = t[gstart].copy()
    if seeded:
        base[0] = min(base[0], carry["opened"])
    rel = t - base[gid]
    width = int(rel.max()) + delay_us + 1
    first = gstart.copy()
    if len(gstart) * width < 2**62:
        comp = gid.astype(np.int64) * width + rel
        if seeded:
            first[0] = np.searchsorted(comp, carry["opened"] - base[0] + delay_us, side="left")
        opens = _openers(comp, first, gend, delay_us)
    else:
        # Arrivals spread over centuries: walk the groups one by one instead.
        if seeded:
            first[0] = np.searchsorted(rel[: gend[0]], carry["opened"] - base[0] + delay_us, side="left")
        parts = [lo + _openers(rel[lo:hi], np.array([f - lo]), np.array([hi - lo]), delay_us)
                 for lo, hi, f in zip(gstart, gend, first)]
        opens = np.sort(np.concatenate(parts)) if parts else np.empty(0, dtype=np.int64)

    out = []
    head = int(opens[0]) if opens.size else n
    if seeded:
        carry = {**carry, "sum": carry["sum"] + int(v[:head].sum()), "n": carry["n"] + int(c[:head].sum()),
                 "max": int(m[:head].max(initial=carry["max"]))}
    if carry is not None and (opens.size or not seeded):
        out.append(_carry_frame(carry))
        carry = None
    if opens.size:
        sums = np.add.reduceat(v, opens)
        counts = np.add.reduceat(c, opens)
        maxima = np.maximum.reduceat(m, opens)
        og = gid[opens]
        idx = np.arange(opens.size)
        group_first = np.maximum.accumulate(np.where(np.r_[True, og[1:] != og[:-1]], idx, 0))
        rank = idx - group_first
        if seeded:
            rank = np.where(og == 0, rank + next_pane_of_carried, rank)
        last = opens.size - 1
        out.append(_pane_frame(ws[opens[:last]], key[opens[:last]], rank[:last], t[opens[:last]],
                               sums[:last], counts[:last], maxima[:last]))
        carry = {"ws": int(ws[opens[last]]), "key": key[opens[last]], "pane": int(rank[last]),
                 "opened": int(t[opens[last]]), "sum": int(sums[last]), "n": int(counts[last]),
                 "max": int(maxima[last])}
    return out, carry


def _walk_partition(delay_us: int):
    def walk(batches):
        carry = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            out, carry = _walk_batch(pdf, carry, delay_us)
            for frame in out:
                if len(frame):
                    yield frame
        if carry is not None:
            yield _carry_frame(carry)
    return walk


def arrivals(on_time: DataFrame, key: Column) -> DataFrame:
    """Records of a window and ``key`` that arrived at the same instant, as one row.

    They always share a pane. Summing them first, map-side and then spread over
    all tasks whatever their key, leaves one row per instant to be walked.
    """
    value = F.col("value").cast("long")
    return on_time.groupBy(
        F.unix_micros("window_start").alias("window_us"), key.alias("key"),
        F.unix_micros("received_at").alias("arrived_us"),
    ).agg(F.sum(value).alias("sum_at"), F.count(F.lit(1)).alias("n_at"), F.max(value).alias("max_at"))


def delayed_panes(instants: DataFrame, delay_seconds: int) -> DataFrame:
    """Panes per window and key over ``arrivals``, opened by a record and closed ``delay_seconds`` later.

    The task that walks a window and key takes the openings of all groups in an
    Arrow batch at once (one binary search per pane) and carries only the open
    pane's running totals to the next batch, so memory stays bounded however
    many records a hot key brings.
    """
    ordered = instants.repartition("window_us", "key").sortWithinPartitions("window_us", "key", "arrived_us")
    panes = ordered.mapInPandas(_walk_partition(delay_seconds * MICROS_PER_SECOND), FLUSH_SCHEMA)
    return panes.select(
        F.timestamp_micros("window_us").alias("window_start"), "key", "pane_index",
        F.timestamp_micros("opened_us").alias("opened_at"), "key_sum", "records", "pane_max",
    )


def flush_panes(on_time: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Panes of a trigger firing ``delay_seconds`` of processing time after each pane's first record.

    ``received_at`` is the processing clock. A pane opens at the first record
    not yet in a pane and takes every record that arrives before the opening
    time plus the delay; the next record after that opens the next pane.
    """
    return delayed_panes(arrivals(on_time, F.col("key")), delay_seconds).drop("pane_max")


def early_lines(on_time: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """The line each delayed pane publishes when it is due, ``delay_seconds`` after it opened.

    The window's max and count come from panes of their own, which the same
    trigger cuts over the records of all keys; a line takes the latest of them
    due by its own time. They can thus cover other records than the key's sum.
    """
    return pane_lines(flush_panes(on_time, delay_seconds), delayed_panes(arrivals(on_time, F.lit("")), delay_seconds), delay_seconds)


def pane_lines(per_key: DataFrame, whole: DataFrame, delay_seconds: int) -> DataFrame:
    """Lines of the panes ``per_key``, each with the latest of the panes ``whole`` of its window."""
    per_key = per_key.select("window_start", "key", "pane_index", "opened_at", "key_sum")
    stats = whole.select("window_start", "opened_at", F.struct("pane_max", "records").alias("stats"))
    so_far = Window.partitionBy("window_start").orderBy("opened_at", F.col("key").isNotNull())
    lines = (
        per_key.unionByName(stats, allowMissingColumns=True)
        .withColumn("stats", F.last("stats", ignorenulls=True).over(
            so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .filter(F.col("key").isNotNull())
        .select("window_start", "key", "pane_index", add_seconds(F.col("opened_at"), delay_seconds).alias("due_at"),
                "key_sum", F.col("stats.pane_max").alias("window_max"), F.col("stats.records").alias("window_count"))
    )
    return lines.withColumn("line", summary_line(emit_minute(F.col("due_at")), F.col("key"), F.col("key_sum"),
                                                 F.col("window_max"), F.col("window_count")))
