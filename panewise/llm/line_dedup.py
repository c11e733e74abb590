"""Deletes lines and passages that an earlier document, or an earlier place of the same one, already has.

A repeat is told by passages of two kinds:

* whole lines: from any line of the text on, as many lines as it takes to reach ``line_words`` words;
* any ``min_words`` neighbouring words, for passages that start inside a line or are wrapped anew.

A word goes if it lies in a passage that stands earlier, in the order of doc_id
and place; every other word stays. Passages that overlap add up to the whole
repeated run. Where a text repeats itself without a gap, its first passage stays.

Winnowing finds them. Of the lines in a passage, or of the runs of half its
length for the second kind, the one with the smallest hash is its fingerprint,
so equal passages always share one. Only around fingerprints that occur more
than once are whole passages compared, one by one in both directions from the
fingerprint, by a 64-bit hash of all their lines or words.

White space is ignored in comparisons; blank lines do not count. Null text stays
null. Rows that share a doc_id are one document: a passage at the same place of
both counts once. A row without a doc_id is left as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.common import saved, small_side

# Whole lines are enough evidence at fewer words than a passage that may start anywhere.
LINE_WORDS, MIN_WORDS = 20, 50
# Fewer than COMMON marks can each hold a COMMON-th of all rows; those are dealt over SPREAD tasks.
COMMON, SPREAD = 1_000, 64
# Short texts are hashed together, up to so many bytes.
TOGETHER = 1 << 18

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Hashes of the words of some texts, the byte where each starts, and the words where lines and texts start."""

    hashes: np.ndarray
    starts: np.ndarray
    lines: np.ndarray
    texts: np.ndarray

    def text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts, word, "right") - 1


class Passages(NamedTuple):
    """First word, end and fingerprint of the passages of some texts; ``at`` numbers them by place."""

    first: np.ndarray
    end: np.ndarray
    mark: np.ndarray
    at: np.ndarray


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts of ``values`` (uint64) between ``starts`` and ``ends``, by a polynomial modulo 2^64."""
    size = 1 << len(values).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, size)[:len(values)], out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts]
    spans = (spans ^ (spans >> np.uint64(32))) * np.uint64(BASE)
    return spans ^ (spans >> np.uint64(29))


def split_words(texts: list[bytes]) -> Words:
    """The words of UTF-8 texts; lines without a word are left out."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    spaces = np.ones(len(data) + 2, dtype=bool)
    spaces[1:-1] = SPACES[data]
    edges = np.flatnonzero(spaces[1:] != spaces[:-1])
    starts = edges[::2]
    breaks = np.searchsorted(starts, np.flatnonzero(data == 0x0A))
    lines = np.unique(np.concatenate(([0], breaks, [len(starts)])))
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(span_hashes(data.astype(np.uint64) + np.uint64(1), starts, edges[1::2]), starts, lines,
                 np.searchsorted(starts, begins))


def _sliding(extreme: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """``extreme`` (minimum or maximum) of every ``window`` neighbouring values, from ever longer parts."""
    part, size, n = values, 1, len(values) - window + 1
    while 2 * size <= window:
        part, size = extreme(part[:-size], part[size:]), 2 * size
    return extreme(part[:n], part[window - size:][:n])


def line_passages(words: Words, line_words: int) -> tuple[Passages, np.ndarray, np.ndarray]:
    """The passages of whole lines, and the first words and hashes of the lines chosen as fingerprints."""
    bounds, ends = words.lines, words.texts[1:]
    lines = span_hashes(words.hashes, bounds[:-1], bounds[1:])
    last = np.searchsorted(bounds, bounds[:-1] + line_words)
    whole = np.flatnonzero(last < len(bounds))
    whole = whole[bounds[last[whole]] <= ends[words.text_of(bounds[whole])]]
    first, end, mark = bounds[whole], bounds[last[whole]], lines[:0]
    if len(whole):
        # One more value, so that the last line has an end to reduce up to.
        mark = np.minimum.reduceat(np.append(lines, lines[-1]), np.stack([whole, last[whole]], 1).ravel())[::2]
    chosen = np.isin(lines, mark)
    return Passages(first, end, mark, 2 * first), bounds[:-1][chosen], lines[chosen]


def word_passages(words: Words, min_words: int) -> tuple[Passages, np.ndarray, np.ndarray]:
    """The passages of ``min_words`` words, and the first words and hashes of the runs chosen as fingerprints."""
    part, n = max(1, min_words // 2), len(words.hashes)
    window = min_words - part + 1
    if n < min_words:
        none = words.starts[:0]
        return Passages(none, none, words.hashes[:0], none), none, words.hashes[:0]
    ends = np.repeat(words.texts[1:], np.diff(words.texts))
    at = np.arange(n - part + 1)
    runs = span_hashes(words.hashes, at, at + part)
    smallest = np.zeros(len(runs) + window - 1, np.uint64)
    inside = at[:n - min_words + 1] + min_words <= ends[:n - min_words + 1]
    smallest[window - 1:len(runs)] = np.where(inside, _sliding(np.minimum, runs, window), np.uint64(0))
    chosen = np.flatnonzero(runs == _sliding(np.maximum, smallest, window))
    first = np.flatnonzero(inside)
    return Passages(first, first + min_words, smallest[first + window - 1], 2 * first + 1), chosen, runs[chosen]


def text_marks(texts: list[bytes], line_words: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of a text and a fingerprint, for every place that holds one."""
    words = split_words(texts)
    _, lines, line_marks = line_passages(words, line_words)
    _, runs, run_marks = word_passages(words, min_words)
    return words.text_of(np.concatenate([lines, runs])), np.concatenate([line_marks, run_marks]).view(np.int64)


def candidates(words: Words, marks: np.ndarray, line_words: int, min_words: int) -> tuple[Passages, np.ndarray, np.ndarray]:
    """The passages around ``marks`` by place, the hashes of all their words, and the earliest equal one in the text."""
    kinds = line_passages(words, line_words)[0], word_passages(words, min_words)[0]
    found = Passages(*map(np.concatenate, zip(*kinds)))
    near = np.flatnonzero(np.isin(found.mark, marks.view(np.uint64)))
    near = near[np.argsort(found.at[near])]
    found = Passages(*(values[near] for values in found))
    content, whole = span_hashes(words.hashes, found.first, found.end), found.at % 2 == 0
    # Whole lines are equal line by line.
    content[whole] = span_hashes(span_hashes(words.hashes, words.lines[:-1], words.lines[1:]),
                                 *(np.searchsorted(words.lines, edge[whole]) for edge in (found.first, found.end)))
    in_text = content + words.text_of(found.first).astype(np.uint64) * np.uint64(BASE)
    _, earliest, same = np.unique(in_text, return_index=True, return_inverse=True)
    return found, content, earliest[same]


def first_passages(texts: list[bytes], marks: np.ndarray, line_words: int, min_words: int) -> tuple[np.ndarray, ...]:
    """The number of a text, the place in it and the content of each different passage around ``marks``."""
    words = split_words(texts)
    found, content, earliest = candidates(words, marks, line_words, min_words)
    once = np.unique(earliest)
    text = words.text_of(found.first[once])
    return text, found.at[once] - 2 * words.texts[text], content[once].view(np.int64)


def without_repeats(texts: list[bytes], marks: np.ndarray, original: list[np.ndarray], line_words: int,
                    min_words: int) -> list[tuple[bytes, int]]:
    """Each text without its repeated words and the white space after them, and how many words those were.

    ``original`` names, by their places in each text, the passages that stand nowhere earlier.
    """
    words = split_words(texts)
    found, _, earliest = candidates(words, marks, line_words, min_words)
    own = np.isin(found.at[earliest], np.concatenate([at + 2 * begin for at, begin in zip(original, words.texts)]))
    start = np.where(own, np.maximum(found.first, found.end[earliest]), found.first)
    cut = start < found.end
    n = len(words.hashes)
    gone = np.cumsum(np.bincount(start[cut], minlength=n + 1) - np.bincount(found.end[cut], minlength=n + 1)) > 0
    shortened, begin = [], 0
    for text, a, b in zip(texts, words.texts, words.texts[1:]):
        edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False))
        places = [*(np.append(words.starts[a:b] - begin, len(text))[edges])]
        kept = [text[i:j] for i, j in zip([0, *places[1::2]], [*places[::2], len(text)])]
        shortened.append((b"".join(kept), int(gone[a:b].sum())))
        begin += len(text) + 1
    return shortened


def _together(texts: list[bytes]) -> Iterator[slice]:
    """Parts of ``texts`` with up to ``TOGETHER`` bytes, or a single longer text."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) > TOGETHER:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(text)
    if texts:
        yield slice(begin, len(texts))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").to_pylist()]


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy()


def repeated_marks(texts: DataFrame, line_words: int, min_words: int) -> DataFrame:
    """``doc_id`` and ``marks``: the fingerprints of each document that occur more than once."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_numpy(), _texts(batch)
            for part in _together(texts):
                text, marks = text_marks(texts[part], line_words, min_words)
                order = np.argsort(text, kind="stable")
                begins = np.searchsorted(text[order], np.arange(len(texts[part]) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part]), pa.ListArray.from_arrays(pa.array(begins), pa.array(marks[order]))], ["doc_id", "marks"])

    by_text = saved(texts.filter("doc_id IS NOT NULL").mapInArrow(find, "doc_id long, marks array<long>"))
    marks = by_text.select("doc_id", F.explode("marks").alias("mark"))
    repeated = saved(marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    total = repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = repeated.filter(F.col("n") * COMMON > total).select("mark", F.lit(True).alias("common"))
    dealt = marks.join(F.broadcast(common), "mark", "left").select(
        "doc_id", "mark", F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(0).alias("part"))
    parts = F.when(F.col("n") * COMMON > total, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0))).cast("array<long>")
    known = repeated.select("mark", F.explode(parts).alias("part"))
    return dealt.join(known, ["mark", "part"]).groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))


def original_passages(near: DataFrame, line_words: int, min_words: int) -> DataFrame:
    """``doc_id`` and ``original``: which passages around repeated fingerprints stand nowhere earlier."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_numpy(), _texts(batch)
            for part in _together(texts):
                text, at, content = first_passages(texts[part], _flat(batch.column("marks")[part]), line_words, min_words)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (ids[part][text], at, content)], ["doc_id", "at", "content"])

    places = near.mapInArrow(find, "doc_id long, at long, content long")
    firsts = places.groupBy("content").agg(F.min(F.struct("doc_id", "at")).alias("place")).select("place.*")
    return firsts.groupBy("doc_id").agg(F.collect_list("at").alias("original"))


def drop_repeated_lines(docs: DataFrame, line_words: int = LINE_WORDS, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id``, the shortened ``text`` and ``n_dropped`` words."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given, texts = batch.column("text").is_valid(), _texts(batch)
            original = [np.array(at or [], np.int64) for at in batch.column("original").to_pylist()]
            for part in _together(texts):
                left = without_repeats(texts[part], _flat(batch.column("marks")[part]), original[part], line_words, min_words)
                kept = [text.decode() if there.as_py() else None for (text, _), there in zip(left, given[part])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.array(kept, pa.string()), pa.array([n for _, n in left], pa.int64())],
                    ["doc_id", "text", "n_dropped"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = rows.select("doc_id", F.encode("text", "UTF-8").alias("text"))
    marks = saved(repeated_marks(texts, line_words, min_words))
    ids = marks.select("doc_id")
    ids = small_side(ids, ids.count())
    # Texts with a repeated fingerprint are shuffled once, for both steps; the others stay where they are.
    near = texts.join(ids, "doc_id", "left_semi").join(marks, "doc_id")
    shortened = near.join(original_passages(near, line_words, min_words), "doc_id", "left").mapInArrow(
        rewrite, "doc_id long, text string, n_dropped long")
    return rows.join(ids, "doc_id", "left_anti").withColumn("n_dropped", F.lit(0).cast("long")).union(shortened)
