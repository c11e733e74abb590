"""Alignment of two tokenizers: which tokens of a byte-level and a piece vocabulary cover the same bytes.

Both vocabularies cut the same bytes, a space and the text. Walking the two
sorted lists of token ends as one merged list, every distinct end closes one
overlap (link) of a token of each side, and an end that both sides share closes
a group. The merged walk is cut into pieces of equal work: a binary search on
each diagonal of the merge grid says how many ends of either side lie before it,
so pieces need nothing from each other. Only a shared end whose two halves fall
on both sides of a cut is stitched afterwards.

Links are counted per document and id pair before they leave their task, then
over the whole corpus. The corpus-wide counts go back to the documents by
broadcast while the pairs are few, else by a shuffled join.

A null or empty text has no tokens, nor has one that a vocabulary cannot give
back byte by byte; such rows have zeros and an empty digest. Repeated rows count
each time.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm.common import saved, small_side
from panewise.llm.packing import SPLIT_PATTERN

MARK = "▁"
CACHED_WORDS = 400_000
# Texts are aligned together up to this many characters, and merged in pieces of so many token ends.
BATCH_CHARS = 1_000_000
PIECE_ENDS = 65_536

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, pair_links array<int>")


class WordPairEncoder:
    """Ids of both vocabularies for whole texts, with those of frequent words kept.

    No token of either vocabulary spans the boundary between a visible
    character and a space, so words are encoded alone.
    """

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        size = self.b.vocab_size()
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes], np.int64)
        # Each id as it is written into the list of groups, by what follows it.
        written = lambda n, ends: np.array([[f"{i}{end}".encode() for i in range(n)] for end in ends], dtype=object)
        self.a_written, self.b_written = written(len(self.a_sizes), ",|"), written(size, ",;")
        self.space_runs, self.before_space = re.compile(r"\s\s"), re.compile(r"(?<=\S)(?= )")
        self.cache: dict[str, tuple[bytes, bytes] | None] = {}

    def __call__(self, text: str) -> tuple[bytes, bytes] | None:
        """Little-endian 32-bit ids of both sides, or None if one of them cannot give back the text."""
        spaced = " " + text
        if self.space_runs.search(spaced):
            words = [word[1:] for word in self.before_space.split(spaced)]
        else:
            words = text.split(" ")
        known = self.cache
        try:
            found = [known[word] for word in words]
        except KeyError:
            found = [known[word] if word in known else self._remember(word) for word in words]
        if None in found:
            return None
        a, b = zip(*found)
        return b"".join(a), b"".join(b)

    def _remember(self, word: str) -> tuple[bytes, bytes] | None:
        spaced = " " + word
        a, b = self.a.encode_ordinary(spaced), self.b.encode(word) if word else self.b.piece_to_id([MARK])
        restored = b"".join([self.b_bytes[i] for i in b])
        exact = restored == spaced.encode() == self.a.decode_bytes(a)
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        ids = (np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes()) if exact else None
        self.cache[word] = ids
        return ids


@cache
def _encoder(folder: str) -> WordPairEncoder:
    """One encoder per Python worker, so that remembered words serve all its tasks."""
    return WordPairEncoder(folder)


def merge_cuts(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and ``b`` lie before every ``step``-th place of their merged list; ``a`` goes first on ties."""
    places = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(places - len(b), 0), np.minimum(places, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(places), bool)
        taken[open_] = a[middle[open_]] <= b[places[open_] - middle[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low, places - low


def overlaps(a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens given by their sorted ends: positions in ``a`` and ``b``, then which tokens of each close a group."""
    a_cuts, b_cuts = merge_cuts(a, b, step)
    left, right, shared = [], [], np.zeros(len(b), bool)
    for i, i_end, j, j_end in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:]):
        a_part, b_part = a[i:i_end], b[j:j_end]
        after = np.searchsorted(a_part, b_part)
        same = np.zeros(len(b_part), bool)
        inside = after < len(a_part)
        same[inside] = a_part[after[inside]] == b_part[inside]
        if i and len(b_part) and a[i - 1] == b_part[0]:
            same[0] = True
        shared[j:j_end] = same
        # Every end of a closes a link, and every end of b that is not also one of a.
        left += [np.arange(i, i_end), i + after[~same]]
        right += [j + np.searchsorted(b_part, a_part), j + np.flatnonzero(~same)]
    closing = np.zeros(len(a), bool)
    closing[np.searchsorted(a, b[shared])] = True
    return np.concatenate(left), np.concatenate(right), closing, shared


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _align(texts: list[str | None], encode: WordPairEncoder) -> dict[str, list]:
    """The columns after ``doc_id`` of ``ALIGNED`` for some texts."""
    encoded = [encode(text) if text else None for text in texts]
    a_ids, b_ids = (np.frombuffer(b"".join(ids[side] for ids in encoded if ids), "<u4").astype(np.int64) for side in (0, 1))
    a_first, b_first = (_starts(np.array([len(ids[side]) // 4 if ids else 0 for ids in encoded], np.int64)) for side in (0, 1))
    n = len(texts)
    if not len(a_ids):
        return {"n_a": [0] * n, "n_b": [0] * n, "n_groups": [0] * n, "n_links": [0] * n, "groups_sha256": [""] * n,
                "pairs": [[]] * n, "pair_links": [[]] * n}
    i, j, a_closing, b_closing = overlaps(np.cumsum(encode.a_sizes[a_ids]), np.cumsum(encode.b_sizes[b_ids]))

    # Links per document and id pair, as one sorted list of keys.
    owner = np.searchsorted(a_first, i, side="right") - 1
    span = len(encode.a_sizes) * len(encode.b_sizes)
    keys, links = np.unique(owner * span + a_ids[i] * len(encode.b_sizes) + b_ids[j], return_counts=True)
    key_first = np.searchsorted(keys, np.arange(n + 1) * span)

    # Ids in written order: a group's a side, then its b side.
    a_group, b_group = np.cumsum(a_closing) - a_closing, np.cumsum(b_closing) - b_closing
    written = np.empty(len(a_ids) + len(b_ids), dtype=object)
    written[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = encode.a_written[a_closing.astype(int), a_ids]
    written[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, side="right")] = encode.b_written[b_closing.astype(int), b_ids]
    first = (a_first + b_first).tolist()
    digests = [hashlib.sha256(b"".join(written[x:y].tolist())[:-1]).hexdigest() if y > x else "" for x, y in zip(first, first[1:])]

    groups = _starts(a_closing)[a_first]
    return {"n_a": np.diff(a_first), "n_b": np.diff(b_first), "n_groups": np.diff(groups),
            "n_links": np.bincount(owner, minlength=n), "groups_sha256": digests,
            "pairs": pa.ListArray.from_arrays(pa.array(key_first, pa.int32()), pa.array(keys % span)),
            "pair_links": pa.ListArray.from_arrays(pa.array(key_first, pa.int32()), pa.array(links, pa.int32()))}


def _some_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``BATCH_CHARS`` of text together, one at least."""
    group = np.cumsum(batch.column("size").to_numpy()) // BATCH_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def aligned_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): token, group and link counts, the groups' digest, and links per id pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_dir)
        for whole in batches:
            for batch in _some_texts(whole) if whole.num_rows else ():
                columns = {"row": batch.column("row"), "doc_id": batch.column("doc_id")}
                columns |= _align(batch.column("text").to_pylist(), encode)
                yield pa.RecordBatch.from_pydict(columns, schema=schema)

    lists = {"pairs": pa.list_(pa.int64()), "pair_links": pa.list_(pa.int32()), "groups_sha256": pa.string()}
    schema = pa.schema([(name, lists.get(name, pa.int64())) for name in (part.split()[0] for part in ALIGNED.split(", "))])
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"))
    return texts.mapInArrow(run, ALIGNED)


def align_tokenizers(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` per row of ``docs``.

    An id pair's count is the number of links that hold it in all of ``docs``.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` of them
    have the highest count that their ``b`` id has with any ``a`` id.
    """
    aligned = saved(aligned_tokens(docs, tokenizer_dir))
    own = aligned.select("row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.pair_links").alias("links"))
    pieces = _piece_count(tokenizer_dir)
    counts = saved(own.groupBy("pair").agg(F.sum("links").alias("count")))
    best = F.max("count").over(Window.partitionBy(F.col("pair") % pieces))
    ranked = counts.withColumn("best", F.col("count") == best)
    totals = own.join(small_side(ranked, counts.count()), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return aligned.drop("pairs", "pair_links").join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def _piece_count(tokenizer_dir: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")).vocab_size()
