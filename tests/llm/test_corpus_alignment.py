"""Repeated strings, token alignment and hard negatives against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panewise.llm import hard_negatives, substring_dedup, token_alignment
from panewise.llm.common import tokenizer_folder


def without_repeats(texts: list[str | None], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    data = [(text or "").encode() for text in texts]
    seen = collections.Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 2, int)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i + 1:i + length + 1] = 1
        edges = np.flatnonzero(np.diff(gone)).tolist()
        spans = list(zip(edges[::2], edges[1::2]))
        out.append((bytes(b for i, b in enumerate(t) if not gone[i + 1]), spans))
    return out


def edited_texts() -> list[str | None]:
    """Made-up texts: excerpts of a few with some words changed, repeats inside one text, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(200)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    bases, out = [text(150) for _ in range(5)], [None, "", "short", "x" * 700, "ab" * 300, "é" * 300, "the same line\n" * 50]
    for _ in range(60):
        own = rng.choice(bases).split(" ")
        for _ in range(rng.randint(0, 4)):
            own[rng.randrange(len(own))] = rng.choice(words)
        start = rng.randrange(80)
        out.append(f"{text(rng.randint(0, 40))} {' '.join(own[start:start + rng.randint(20, 150)])} {text(5)}")
    long = text(20_000)
    return [*out, long, long[5_000:90_000], out[-1]]


def test_repeated_strings_go(spark):
    texts = edited_texts()
    rows = [*enumerate(texts), (10, texts[10]), (None, texts[11])]
    cut = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 200)
    got = sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept), [tuple(s) for s in r.removed]) for r in cut.collect())
    expected = without_repeats([text for _, text in rows], 200)
    assert got == sorted((-1 if i is None else i, *e) for (i, _), e in zip(rows, expected))


def test_repeated_strings_by_shuffled_joins(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BROADCAST_ROWS", 0)
    texts = edited_texts()[:40]
    cut = substring_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 120)
    assert [bytes(r.kept) for r in cut.orderBy("doc_id").collect()] == [kept for kept, _ in without_repeats(texts, 120)]


def aligned(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{tokenizer_folder()}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_folder()}/piece_bpe_32k.model")
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    # The vocabulary writes bytes as printable characters: those that are printable as themselves, others from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(c): c for c in plain} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in plain)}
    found = []
    for text in texts:
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        a_parts, b_parts = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids], [b_bytes(i) for i in b_ids]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            found.append(([], [], [], []))
            continue
        owner = lambda parts: [k for k, part in enumerate(parts) for _ in part]
        links = sorted({*zip(owner(a_parts), owner(b_parts))})
        ends = [set(np.cumsum([len(p) for p in parts]).tolist()) for parts in (a_parts, b_parts)]
        shared, groups = sorted(ends[0] & ends[1]), []
        a_at, b_at = np.cumsum([len(p) for p in a_parts]), np.cumsum([len(p) for p in b_parts])
        for low, high in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, at) if low < e <= high) for ids, at in ((a_ids, a_at), (b_ids, b_at))))
        found.append((a_ids, b_ids, groups, [(a_ids[i], b_ids[j]) for i, j in links]))
    counts = collections.Counter(link for *_, links in found for link in links)
    best = collections.defaultdict(int)
    for (_, piece), n in counts.items():
        best[piece] = max(best[piece], n)
    return [(len(a_ids), len(b_ids), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a_ids, b_ids, groups, links in found]


ODD = ["a  b", "  a ", "a\n\n b", "a\n  b", "a \nb", "<|endoftext|> & <s>", "mark ▁ inside", "\t\t x　 y", " ", "é  \n", "don't  stop", "日本語 🎉 é x\x00y"]


@pytest.mark.parametrize("few", [True, False])
def test_token_alignment(spark, rows, monkeypatch, few):
    if not few:
        monkeypatch.setattr("panewise.llm.common.BROADCAST_ROWS", 0)
        monkeypatch.setattr(token_alignment, "BATCH_CHARS", 2_000)
    texts = [text for _, text in rows] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = [tuple(r)[1:] for r in token_alignment.align_tokenizers(docs, tokenizer_folder()).orderBy("doc_id").collect()]
    assert got == aligned(texts)


def test_merge_pieces_of_any_size_give_the_same_links():
    rng = np.random.default_rng(3)
    a, b = (np.unique(np.append(rng.integers(1, 400, 150), 400)) for _ in range(2))
    whole = token_alignment.overlaps(a, b, 10_000)
    assert len(whole[0]) == len({*a.tolist(), *b.tolist()})
    for step in (1, 2, 3, 7, 64):
        overlaps = token_alignment.overlaps(a, b, step)
        assert sorted(zip(overlaps[0], overlaps[1])) == sorted(zip(whole[0], whole[1]))
        assert (overlaps[2] == whole[2]).all() and (overlaps[3] == whole[3]).all()


def negatives(rows: list[tuple], every: int) -> list[tuple]:
    sound = [(i, [int(np.floor(v * 256)) for v in x], label) for i, x, label in rows
             if label is not None and x is not None and all(v is not None and np.isfinite(v) for v in x)]
    width = max(len(x) for _, x, _ in sound)
    x = np.array([x + [0] * (width - len(x)) for _, x, _ in sound])
    out = []
    for i, own, label in sound:
        if i % every:
            continue
        score = x @ np.array(own + [0] * (width - len(own)))
        order = sorted(range(len(sound)), key=lambda k: (-score[k], sound[k][0]))
        for p in [k for k in order if sound[k][2] == label and sound[k][0] != i][:5]:
            fits = [k for k in order if sound[k][2] != label and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            out += [(i, sound[p][0], rank, sound[k][0], int(score[p]), int(score[k])) for rank, k in enumerate(fits[:3], 1)]
    return sorted(out)


def test_hard_negatives(spark):
    """Vectors with ties, copies, a hot label, and rows that take no part."""
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in np.round(rng.normal(0.2, 0.4, 6), 1)], int(min(rng.integers(0, 9), 4))) for i in range(900)]
    rows += [(i, rows[3][1], 4) for i in range(900, 1100)]
    rows += [(1100, None, 1), (1110, [1.0, None], 1), (1120, [float("nan")] * 6, 2), (1130, [float("inf")] * 6, 2),
             (1140, [0.5] * 6, None), (1150, [0.5, 0.5], 3), (1160, [], 3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == negatives(rows, 10)


def test_empty_tables(spark, no_docs):
    assert substring_dedup.remove_repeats(no_docs).count() == 0
    assert token_alignment.align_tokenizers(no_docs, tokenizer_folder()).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0
