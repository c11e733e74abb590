"""SentencePiece encoding and decoding by a streaming Viterbi search.

A text is cut into the vocabulary pieces with the highest total log-probability.
The search keeps only positions that a piece can still reach back to, as many as
the longest piece has characters, and gives out ids as soon as the best paths to
all of these positions run through one boundary, so even an endless text without
spaces needs little memory. Log-probabilities follow Zipf's law over the order
of the vocabulary's merges, which the model file lists by frequency. Characters
outside the vocabulary become their UTF-8 bytes.

Spaces are written as the mark U+2581, with one put in front of every text, as
the vocabulary expects. Decoding restores the text exactly, except that a mark
that was already in it comes back as a space. Null counts as empty.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
BYTE_COST = 10.0
CACHED_WORDS = 400_000
# Runs of letters and digits, or of other characters, each with the spaces before it; line ends alone.
WORDS = re.compile(f"{MARK}*(?:[^\\W_²]+|(?:[^{MARK}\\w\\n]|[_²])+)|{MARK}+|\n")


def zipf_score(rank: float) -> float:
    """Log-probability, up to a constant, of the piece of this rank (from 0)."""
    return -math.log(rank + 2.0)


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(model.id_to_piece(i)[1:-1], 16)])
                       if model.is_byte(i) else model.id_to_piece(i).encode() for i in range(model.vocab_size())]
        plain = {model.id_to_piece(i): i for i in range(model.vocab_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.bytes = {self.pieces[i][0]: i for i in range(model.vocab_size()) if model.is_byte(i)}
        scores = {piece: zipf_score(-model.get_score(i)) for piece, i in plain.items()}
        self.longest = max(map(len, plain))
        self.single = {piece for piece in plain if len(piece) == 1}
        self.byte_score = min(scores.values()) - BYTE_COST
        # A tree of characters; under the empty string, a node has the id and score of the piece that ends there.
        self.root: dict = {}
        for piece, i in plain.items():
            node = self.root
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = (i, scores[piece])
        # No piece spans a boundary between words, so each word can be searched, and remembered, alone.
        self.by_word = all(WORDS.fullmatch(piece) for piece in plain)
        self.cache: dict[str, bytes] = {}

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best path through ``text``, given out as they become certain."""
        root, single, byte_score, window = self.root, self.single, self.byte_score, self.longest
        # By position after ``done``: best score there, and length and id (-1: bytes) of the last piece on the way.
        done, start, check = 0, 0, 4 * window
        scores, sizes, pieces = [0.0], [0], [-1]
        self._widen(min(len(text), check + window), scores, sizes, pieces)
        while done + start < len(text):
            score, node, end = scores[start], root, start
            ahead = text[done + start:done + start + window]
            start += 1
            if ahead[0] not in single and score + byte_score > scores[start]:
                scores[start], sizes[start], pieces[start] = score + byte_score, 1, -1
            for char in ahead:
                node = node.get(char)
                if node is None:
                    break
                end += 1
                if "" in node:
                    piece, gain = node[""]
                    if score + gain > scores[end]:
                        scores[end], sizes[end], pieces[end] = score + gain, end - start + 1, piece
            if start == check:
                live = [end for end in range(start, min(start + window, len(scores))) if scores[end] > -math.inf]
                shared = set.intersection(*(set(self._ends(end, sizes)) for end in live))
                reached = max(shared, default=0)
                yield from self._ids(text[done:done + reached], sizes, pieces)
                del scores[:reached], sizes[:reached], pieces[:reached]
                done, start = done + reached, start - reached
                check = start + window
                self._widen(min(len(text) - done, check + window) + 1 - len(scores), scores, sizes, pieces)
        yield from self._ids(text[done:], sizes, pieces)

    @staticmethod
    def _widen(n: int, scores: list[float], sizes: list[int], pieces: list[int]) -> None:
        scores += [-math.inf] * n
        sizes += [0] * n
        pieces += [-1] * n

    @staticmethod
    def _ends(end: int, sizes: list[int]) -> list[int]:
        """Ends of the pieces on the best way to ``end``, last first."""
        ends = []
        while end:
            ends.append(end)
            end -= sizes[end]
        return ends

    def _ids(self, text: str, sizes: list[int], pieces: list[int]) -> list[int]:
        out = []
        for end in reversed(self._ends(len(text), sizes)):
            out += [pieces[end]] if pieces[end] >= 0 else [self.bytes[b] for b in text[end - 1].encode()]
        return out

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        marked = MARK + text.replace(" ", MARK) if text else ""
        out, cache = [], self.cache
        for word in WORDS.findall(marked) if self.by_word else [marked]:
            ids = cache.get(word)
            if ids is None:
                ids = np.fromiter(self.search(word), "<i4").tobytes()
                if len(word) <= 4 * self.longest:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    cache[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        pieces = self.pieces
        text = b"".join([pieces[i] for i in np.frombuffer(ids, "<i4").tolist()]).decode("utf-8", "replace")
        return text[1:].replace(MARK, " ")


@cache
def _codec(model_file: str) -> PieceCodec:
    """One codec per Python worker, so that remembered words serve all its tasks."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, ids``, and ``restored``: decoding them gives the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            encoded, restored = [], []
            for value in batch.column("text"):
                text = value.as_py()
                ids = codec.encode(text)
                encoded.append(ids)
                restored.append(codec.decode(ids) == text.replace(MARK, " "))
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(restored, pa.bool_())], ["doc_id", "ids", "restored"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, restored boolean")
