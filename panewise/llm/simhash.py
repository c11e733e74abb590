"""Near-duplicate documents by SimHash fingerprints, found through Golay-code fuzzy hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles. Two documents are linked when their fingerprints differ in
at most four bits.

To find the links without comparing everything, a fingerprint is cut into three
segments. Of at most four differing bits, at most two fall on some pair of
segments. The word halfway between two such pairs is one bit from either, so
each fingerprint emits, for every pair of segments, the nearest Golay codewords
of the pair itself and of the pair with any one bit flipped: two linked
fingerprints then share a key. Fingerprints with a common key are verified by
their exact distance.

Equal fingerprints are one node throughout, and inside a key only the links of a
spanning forest are emitted, so a large group of copies costs its size and not
its square. Rows of a key need eight bytes each in the task that gets them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.common import saved
from panewise.llm.components import component_roots
from panewise.llm.golay import codeword_index

HASH_SEED = 42
MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
PAIRS = ((0, 1), (0, 2), (1, 2))
BLOCK = 1 << 16


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of int64 fingerprints; numpy would count those of a signed number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text; ASCII letters are lower-cased, a text without words gives 0."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(
            starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def match_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions into ``values`` (int64) and keys, without repeats."""
    bits = values.view(np.uint64)
    own, flipped = [], []
    for first, width in SEGMENTS:
        segment = ((bits >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        own.append(codeword_index(segment))
        flipped.append(np.stack([codeword_index(segment ^ (1 << b)) for b in range(width)], axis=1))
    keys = []
    for number, (x, y) in enumerate(PAIRS):
        pair = lambda a, b: (number << 24) | (a << 12) | b
        keys += [pair(own[x], own[y])[:, None], pair(flipped[x], own[y][:, None]), pair(own[x][:, None], flipped[y])]
    table = np.sort(np.concatenate(keys, axis=1), axis=1)
    fresh = np.ones(table.shape, dtype=bool)
    fresh[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(fresh)[0], table[fresh]


def forest(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``values`` exactly as all pairs within the bit limit would."""
    left, right = [], []
    waiting = values
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            node = reached.pop()
            near = distance(waiting, node) <= MAX_BITS
            if near.any():
                found = waiting[near]
                left.append(np.full(len(found), node))
                right.append(found)
                reached.extend(found)
                waiting = waiting[~near]
    return (np.concatenate(left), np.concatenate(right)) if left else (values[:0], values[:0])


def links_in_keys(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among values with equal keys; ``keys`` is sorted."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    pairs = starts[sizes == 2]
    near = distance(values[pairs], values[pairs + 1]) <= MAX_BITS
    left, right = [values[pairs[near]]], [values[pairs[near] + 1]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        a, b = forest(values[start:start + size])
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def near_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that connect all within the bit limit."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            if len(values):
                at, keys = match_keys(values)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(values[at])], ["key", "value"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The last key of a batch may go on in the next, so its rows are kept back."""
        def made(parts: list) -> pa.RecordBatch:
            a, b = links_in_keys(*(np.concatenate([p[c] for p in parts]) for c in (0, 1)))
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        held: list = []
        for batch in batches:
            keys, values = (batch.column(c).to_numpy() for c in (0, 1))
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])
            if last or held and held[-1][0][-1] != keys[-1]:
                yield made([*held, (keys[:last], values[:last])])
                held = []
            held.append((keys[last:], values[last:]))
        if held:
            yield made(held)

    keyed = nodes.select("fingerprint").mapInArrow(emit, "key int, value long")
    together = keyed.repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest doc_id that links reach, the own one
    included. Texts without words all have fingerprint 0 and so are linked. Rows
    without a doc_id take part in links but never name a component.
    """
    marked = saved(fingerprints(docs, shingle_words))
    nodes = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(near_links(nodes))
    joined = nodes.join(roots, nodes.fingerprint == roots.a, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    lowest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = joined.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
