"""Hard negatives for contrastive training, found in a packed R-tree of the vectors.

For an anchor, its positives are the nearest vectors of its own label, and hard
negatives are the nearest ones of other labels whose score lies in a window
below a positive's. Scores are integer inner products of the scaled vectors.

The tree is packed by sort, tile, recurse: Spark sorts the table by label and
first coordinate into slabs of equal size and each slab by the second into
tiles; a tile's task goes on with the further coordinates down to leaves. Tiles
and leaves grow with the roots of the table's size, so every level stays small.
Anchors go to the tiles in rows of their own, and a task holds one tile and one
block of anchors at a time.

A leaf's bounding box bounds its inner products with an anchor, coordinate by
coordinate. Each anchor takes the leaves by falling upper bound. A leaf is left
out if its box lies outside the score window, or strictly below the worst score
in a full result; equal bounds are opened, since ties go to the smaller id.

Rows take no part if the label or vector is null or a component is null, not
finite or beyond ``LARGEST``. Shorter vectors count as padded with zeros. An
anchor that occurs twice is searched once, by the smaller of its rows; other
repeated rows are candidates of their own. A positive without any negative in
its window has no row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.timecols import floor_div
from panewise.llm.common import saved

# Scaled components up to this size keep inner products of 128 of them within 64 bits.
LARGEST = 2**28
EXACT_FLOAT = 2**53
BLOCK = 2048
INT64 = np.iinfo(np.int64)

FOUND = "anchor_id long, positive_id long, other_id long, score long"


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` from 0 in the given order."""
    ordered = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("own", F.monotonically_increasing_id()))
    part = F.shiftright("own", 33)
    # One row per partition, however large the table.
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before.alias("start"))
    return ordered.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "place", F.col("start") + F.col("own").bitwiseAND(F.lit(2**33 - 1))).drop("part", "own", "start")


def packed_tiles(vectors: DataFrame, scale: int) -> DataFrame:
    """``tile, vec_id, label, x``: scaled vectors in tiles of four times the root of their number."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    sound = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) <= LARGEST))
    rows = vectors.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), x.cast("array<int>").alias("x"))
    n, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    width = max(2, longest or 0)
    tiles = math.ceil(math.sqrt(n) / 4) or 1
    slabs = math.ceil(math.sqrt(tiles))
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), F.lit(width) - F.size("x"))))
    in_slabs = _placed(rows.withColumn("x0", F.col("x")[0]), "label", "x0", "vec_id").select(
        F.expr(f"place * {slabs} div {max(n, 1)}").alias("slab"), "vec_id", "label", "x", F.col("x")[1].alias("x1"))
    in_tiles = _placed(in_slabs, "slab", "x1", "vec_id")
    return saved(in_tiles.select(F.expr(f"place * {tiles} div {max(n, 1)}").alias("tile"), "vec_id", "label", "x"))


def _leaves(x: np.ndarray, rows: np.ndarray, axis: int, size: int) -> list[np.ndarray]:
    """Row numbers of leaves of at most ``size`` rows, cut along one coordinate after another."""
    if len(rows) <= size:
        return [rows]
    left = max(x.shape[1] - axis, 1)
    slabs = max(2, math.ceil(math.ceil(len(rows) / size) ** (1 / left)))
    order = rows[np.argsort(x[rows, axis % x.shape[1]], kind="stable")]
    return [leaf for slab in np.array_split(order, slabs) for leaf in _leaves(x, slab, axis + 1, size)]


class Tile:
    """The leaves of one tile and their bounding boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        self.leaves = [(ids[rows], labels[rows], x[rows]) for rows in _leaves(x, np.arange(len(x)), 2, math.isqrt(4 * len(x)))]
        self.low, self.high = (np.stack([f(x, axis=0) for _, _, x in self.leaves]) for f in (np.min, np.max))
        self.labels = np.array([(labels.min(), labels.max()) for _, labels, _ in self.leaves])
        self.peak = int(np.abs(x).max(initial=1))


def best_first(tile: Tile, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, owner: np.ndarray, low: np.ndarray,
               high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a tile for every score window: window number, id and score.

    Window ``w`` belongs to the anchor in row ``owner[w]`` and takes scores from
    ``low[w]`` to ``high[w]``. All anchors step through their leaves together.
    """
    number = np.float64 if int(np.abs(x).max(initial=1)) * tile.peak * x.shape[1] < EXACT_FLOAT else np.int64
    x, box_low, box_high = x.astype(number), tile.low.astype(number), tile.high.astype(number)
    up, down = np.maximum(x, 0), np.minimum(x, 0)
    upper, lower = up @ box_high.T + down @ box_low.T, up @ box_low.T + down @ box_high.T
    has_own = (tile.labels[:, 0] <= labels[:, None]) & (labels[:, None] <= tile.labels[:, 1])
    useful = has_own if same_label else ~(has_own & (tile.labels[:, 0] == tile.labels[:, 1]))
    order = np.argsort(-upper, axis=1, kind="stable")
    worst = low.copy()
    window, found, score = (np.empty(0, np.int64) for _ in range(3))
    for step in range(len(tile.leaves)):
        leaf = order[owner, step]
        due = np.flatnonzero(useful[owner, leaf] & (upper[owner, leaf] >= worst) & (lower[owner, leaf] <= high))
        if not len(due) and (upper[owner, leaf] < worst).all():
            break
        news = [(window, found, score)]
        for at in np.unique(leaf[due]):
            leaf_ids, leaf_labels, rows = tile.leaves[at]
            w = due[leaf[due] == at]
            anchors, back = np.unique(owner[w], return_inverse=True)
            scores = (x[anchors] @ rows.T.astype(number)).astype(np.int64)[back]
            fits = (scores >= worst[w, None]) & (scores <= high[w, None]) & (leaf_ids != ids[owner[w], None])
            fits &= (leaf_labels == labels[owner[w], None]) == same_label
            i, j = np.nonzero(fits)
            news.append((w[i], leaf_ids[j], scores[i, j]))
        if len(news) > 1:
            window, found, score = (np.concatenate(part) for part in zip(*news))
            ranked = np.lexsort((found, -score, window))
            window, found, score = window[ranked], found[ranked], score[ranked]
            rank = np.arange(len(window)) - np.searchsorted(window, window)
            worst[window[rank == k - 1]] = score[rank == k - 1]
            window, found, score = window[rank < k], found[rank < k], score[rank < k]
    return window, found, score


def _search(tiles: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` of all tiles per row of ``queries`` and window: ``FOUND`` with their ``rank`` from 1."""
    def numbers(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, tile = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = 2 * batch.column("tile").to_numpy() + batch.column("asks").to_numpy()
            # Cut where the tile changes or its anchors begin, and into blocks.
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), batch.num_rows]
            for start, end in ((s, min(s + BLOCK, y)) for x, y in zip(cuts, cuts[1:]) for s in range(x, y, BLOCK)):
                block = batch.slice(start, end - start)
                if key[start] // 2 != current:
                    current, parts, tile = key[start] // 2, [], None
                ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
                x = numbers(block.column("x")).reshape(len(ids), -1)
                if key[start] % 2 == 0:
                    parts.append((ids, labels, x))
                    continue
                if tile is None:
                    tile, parts = Tile(*(np.concatenate(part) for part in zip(*parts))), []
                owner = np.repeat(np.arange(len(ids)), block.column("positives").value_lengths().to_numpy())
                window, found, score = best_first(
                    tile, ids, labels, x, owner, numbers(block.column("lows")), numbers(block.column("highs")), same_label, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (ids[owner[window]], numbers(block.column("positives"))[window], found, score)],
                    ["anchor_id", "positive_id", "other_id", "score"])

    none = F.lit(None).cast("array<long>")
    index = tiles.select("tile", F.lit(0).cast("long").alias("asks"), "vec_id", "label", "x",
                         none.alias("positives"), none.alias("lows"), none.alias("highs"))
    asked = queries.select("tile", F.lit(1).cast("long").alias("asks"), "vec_id", "label", "x", "positives", "lows", "highs")
    found = index.union(asked).repartition("tile").sortWithinPartitions("tile", "asks").mapInArrow(run, FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 3,
                        from_percent: int = 50, to_percent: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``vectors``.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on
    ``vec_id`` and ``label``. A negative's score lies between ``from_percent`` and
    ``to_percent`` of the positive's.
    """
    tiles = packed_tiles(vectors, scale)
    anchors = saved(tiles.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("own")).select("vec_id", "own.*"))
    # Positives lie in the tiles that have the anchor's label, negatives in any.
    homes = tiles.select("tile", "label").distinct()
    whole = [F.array(F.lit(value).cast("long")).alias(name) for name, value in
             (("positives", 0), ("lows", INT64.min), ("highs", INT64.max))]
    near = saved(_search(tiles, anchors.join(homes, "label").select("tile", "vec_id", "label", "x", *whole), True, positives).select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))

    low, high = -floor_div(F.col("positive_score") * -from_percent, 100), floor_div(F.col("positive_score") * to_percent, 100)
    windows = near.withColumn("low", low).withColumn("high", high).filter("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "low", "high"))).alias("w"))
    last = tiles.agg(F.coalesce(F.max("tile"), F.lit(0))).first()[0]
    asked = anchors.join(windows, "vec_id").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("tile"), "vec_id", "label", "x",
        F.col("w.positive_id").alias("positives"), F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    return _search(tiles, asked, False, negatives).join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
