"""Packs tokenized documents into fixed-length training sequences.

Every document becomes its token ids plus one end id; only longer ones are cut
into pieces of a full sequence. The packing plan is made on the number of
pieces per length, a table with one entry per possible length however large the
corpus is: pieces above a third of the capacity, of which a sequence holds two
at most, are matched greedily, each with the largest partner that still fits;
smaller ones then go, longest first, to the tightest gap. The plan lists runs of
equal sequences, and each piece finds its place by its rank among the pieces of
its length.

Null text counts as empty and gives the end id alone. Rows that repeat a
document are packed like any other.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm.common import saved

END_ID = 0
END_OF_TEXT = "<|endoftext|>"
# The vocabulary's rule for cutting text before its merges apply.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
SALTS = 64

PIECES = "doc_id long, row long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, with the ids of frequent words kept.

    A boundary before a single space never lies inside a token, so a text is
    encoded word by word; texts with white-space runs, or with the vocabulary's
    special token, go to the tokenizer as a whole.
    """

    def __init__(self, folder: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.runs = regex.compile(r"\s\s")
        self.cache: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if self.runs.search(text) or END_OF_TEXT in text:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        out, cache = [self._ids(first)], self.cache
        for word in rest:
            ids = cache.get(word)
            if ids is None:
                if len(cache) >= CACHED_WORDS:
                    cache.clear()
                ids = cache[word] = self._ids(" " + word)
            out.append(ids)
        return b"".join(out)

    def _ids(self, text: str) -> bytes:
        return np.array(self.words.encode_ordinary(text), "<u4").tobytes()


@cache
def _encoder(folder: str) -> WordEncoder:
    """One encoder per Python worker, so that remembered words serve all its tasks."""
    return WordEncoder(folder)


def cut_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str) -> DataFrame:
    """One row per piece of each row of ``docs`` (``doc_id, text``); a long document's first piece is the shorter one."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                ids = encode(text) + END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                ends = range(n % capacity or capacity, n + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, row, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start = end
            out = pd.DataFrame(rows, columns=["doc_id", "row", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(pieces, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of placements: (length, first rank, pieces, first sequence, pieces per sequence, offset of the first).

    ``counts`` has the number of pieces of each length. The pieces of a run lie
    side by side, ``pieces per sequence`` of them in each of consecutive sequences.
    """
    runs: list[tuple[int, int, int, int, int, int]] = []
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    following = 0

    def place(length: int, pieces: int, first: int, each: int, gap: int) -> None:
        runs.append((length, used[length], pieces, first, each, capacity - gap))
        used[length] += pieces
        left[length] -= pieces

    def leave(gap: int, first: int, n: int) -> None:
        if n and gap:
            gaps.setdefault(gap, []).append((first, n))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        for partner in [x for x in large if x <= min(length, capacity - length)]:
            own, other = left[length], left[partner]
            pairs = own // 2 if partner == length else min(own, other)
            if pairs:
                if partner == length:
                    place(length, 2 * pairs, following, 2, capacity)
                else:
                    place(length, pairs, following, 1, capacity)
                    place(partner, pairs, following, 1, capacity - length)
                leave(capacity - length - partner, following, pairs)
                following += pairs
        if left[length]:
            n = left[length]
            place(length, n, following, 1, capacity)
            leave(capacity - length, following, n)
            following += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            fitting = min((gap for gap in gaps if gap >= length), default=None)
            if fitting is None:
                each = capacity // length
                n = -(-left[length] // each)
                first, gap, following = following, capacity, following + n
            else:
                first, n = gaps[fitting].pop()
                if not gaps[fitting]:
                    del gaps[fitting]
                each, gap = fitting // length, fitting
            full = min(n, left[length] // each)
            if full:
                place(length, full * each, first, each, gap)
                leave(gap - each * length, first, full)
            rest = left[length] if full < n else 0
            if rest:
                place(length, rest, first + full, rest, gap)
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), n - full - bool(rest))
    return runs


def pack(docs: DataFrame, capacity: int, tokenizer_dir: str) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = saved(cut_pieces(docs, capacity, tokenizer_dir))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("row", "piece"), F.lit(SALTS)).cast("int"))
    # At most capacity * SALTS rows, whatever the corpus.
    counts = salted.groupBy("length", "salt").count().toPandas().sort_values(["length", "salt"])
    counts["before"] = counts.groupby("length")["count"].cumsum() - counts["count"]
    before = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    before[counts["length"], counts["salt"]] = counts["before"]
    runs = np.array(sorted(plan_sequences(counts.groupby("length")["count"].sum().to_dict(), capacity)), dtype=np.int64).reshape(-1, 6)
    shared = docs.sparkSession.sparkContext.broadcast((before, runs))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, runs = shared.value
        first_of = np.searchsorted(runs[:, 0], np.arange(capacity + 2))
        span = runs[:, 1].max(initial=0) + 1
        keys = runs[:, 0] * span + runs[:, 1]
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = before[length, batch["salt"].to_numpy()] + batch["own"].to_numpy() - 1
            at = np.searchsorted(keys, length * span + np.minimum(rank, span - 1), side="right") - 1
            assert (at >= first_of[length]).all()
            _, first_rank, _, first, each, offset = runs[at].T
            n = rank - first_rank
            yield batch.drop(columns=["salt", "own"]).assign(sequence_id=first + n // each, offset=offset + n % each * length)

    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("row", "piece"))
    ranked = salted.select("doc_id", "piece", "start", "length", "ids_crc32", "salt", own.alias("own"))
    return ranked.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
