"""The operators on whole documents against plain Python versions, over odd rows and empty tables."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
import brute

from panewise.llm import (
    exact_dedup, fuse_filter, hilbert_sharding, line_crf, line_dedup, packing, piece_encoding, quality_rules, secret_scans, simhash,
)

FOLDER = os.environ["TOKENIZER_DIR"]
OPERATORS = {
    "packing": lambda d: packing.pack(d, 2048, FOLDER),
    "lines": line_dedup.drop_repeated_lines,
    "simhash": lambda d: simhash.near_duplicates(d, 4),
    "exact": exact_dedup.deduplicate,
    "secrets": secret_scans.scan_secrets,
    "quality": quality_rules.quality_verdicts,
    "shards": lambda d: hilbert_sharding.shard_rows(d, 4),
    "pieces": lambda d: piece_encoding.encode_documents(d, f"{FOLDER}/piece_bpe_32k.model"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_no_rows(no_docs, name):
    assert OPERATORS[name](no_docs).count() == 0


def test_packing_covers_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    expected, pieces = collections.Counter(), collections.defaultdict(list)
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        for piece, end in enumerate(range(first, len(ids) + 1, 2048)):
            start = max(0, end - 2048) if piece else 0
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
    packed = packing.pack(docs, 2048, FOLDER).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == expected
    for r in packed:
        pieces[r.sequence_id].append((r.offset, r.length))
    for placed in pieces.values():
        ends = np.cumsum([0, *(length for _, length in sorted(placed))])
        assert [offset for offset, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 2048


@pytest.mark.parametrize("seed", range(20))
def test_sequence_plan_places_all_pieces(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(5, 200))
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, capacity + 1, 30), rng.integers(0, 60, 30))}
    used, placed = collections.Counter(), collections.Counter()
    for length, rank, n, first, each, offset in packing.plan_sequences(counts, capacity):
        assert rank == placed[length]
        placed[length] += n
        for i in range(n):
            used[first + i // each] += length
            assert offset + (i % each + 1) * length <= capacity
    assert +placed == +collections.Counter(counts) and max(used.values(), default=0) <= capacity


def test_exact_groups(docs, rows):
    texts = {i: t or "" for i, t in rows if i is not None}
    same = collections.defaultdict(list)
    for i, text in rows:
        same[re.sub("[\x20\x09-\x0D]", "", text or "")].append(i)
    for r in exact_dedup.deduplicate(docs).filter("doc_id IS NOT NULL").collect():
        plain = re.sub("[\x20\x09-\x0D]", "", texts[r.doc_id])
        group = [i for i in same[plain] if i is not None]
        assert (r.keep_id, r.group_size) == (min(group, key=lambda i: (-len(texts[i]), i)), len(same[plain]))
        assert bytes(r.digest) == hashlib.sha256(plain.encode()).digest()


def test_the_incoming_batch_may_be_named_by_any_column(docs):
    order = lambda df: sorted(map(repr, df.collect()))
    batch = docs.withColumn("arrived", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3))
    assert order(exact_dedup.deduplicate(batch, F.col("arrived") == 2)) == order(exact_dedup.deduplicate(docs))


@pytest.mark.parametrize("n", [0, 1, 2, 7, 100, 1_000, 30_000])
def test_fuse_filter_never_misses_a_key(n):
    rng = np.random.default_rng(n)
    keys, others = (rng.integers(-2**63, 2**63 - 1, size, dtype=np.int64) for size in (n, 20_000))
    made = fuse_filter.build(keys)
    assert fuse_filter.contains(keys, *made).all() and fuse_filter.contains(others, *made).mean() < 0.01


def test_fingerprints_with_few_differing_bits_share_a_key():
    rng = np.random.default_rng(3)
    values = rng.integers(-2**63, 2**63 - 1, 3_000, dtype=np.int64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in values], np.uint64)
    own, near = (set(zip(*(part.tolist() for part in simhash.match_keys(v)))) for v in (values, values ^ flips.view(np.int64)))
    assert {i for i, _ in own & near} == set(range(len(values)))


def test_linked_components_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63 - 1, 20, dtype=np.int64)
    values = np.unique([int(v) ^ int(np.uint64(sum(1 << int(b) for b in rng.choice(64, 3, replace=False))).astype(np.int64))
                        for v in np.repeat(base, 15)])
    nodes = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    links = simhash.near_links(nodes)
    roots = {r.a: r.root for r in simhash.component_roots(links).collect()}
    parent = {int(v): int(v) for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:][simhash.distance(values[i + 1:], a) <= 4]:
            x, y = top(int(a)), top(int(b))
            parent[max(x, y)] = min(x, y)
    assert {v: roots.get(v, v) for v in parent} == {v: top(v) for v in parent}


def test_quality_counts(docs, rows):
    found = collections.Counter(tuple(r[c] for c in ("doc_id", *quality_rules.METRICS)) for r in quality_rules.quality_verdicts(docs).collect())
    assert found == collections.Counter((i, *brute.quality_counts(t).values()) for i, t in rows)


def _cuts(spark, sources):
    """The (symbol, repeated-line) cutoffs by source, for lists of rates that are made up for the tests."""
    rows = [("en", source, float(rate), min(float(rate), 1.0)) for source, rates in sources.items() for rate in rates]
    measured = spark.createDataFrame(rows, "lang string, source string, symbol_rate double, dup_line_rate double")
    return {r.source: (r.symbol_cut, r.dup_line_cut) for r in quality_rules.thresholds(measured).collect()}


@pytest.mark.parametrize("junk", [20, 30, 35, 60])
def test_junk_does_not_raise_the_limits_of_its_source(spark, junk):
    rates = [3.0] * (4 * junk) + [0.01 * (i % 5) for i in range(400 - 4 * junk)]
    symbols, lines = _cuts(spark, {"hot": rates, "clean": [0.0] * 400})["hot"]
    assert 0.04 <= symbols < 1 and 0.04 <= lines < 1


def test_small_sources_have_limits_of_their_own(spark):
    markup = lambda n: [0.3 + 0.05 * (i % 7) for i in range(n)]
    cuts = _cuts(spark, {"prose": [0.0] * 2_000, "single": [3.0], **{str(n): markup(n) for n in (15, 50, 199, 200)}})
    assert all(cuts[str(n)][0] >= max(markup(n)) for n in (15, 50, 199, 200))
    assert abs(cuts["199"][0] - cuts["200"][0]) < 0.02
    assert cuts["single"][0] < 3


def test_known_secrets_and_redaction(docs, rows):
    from pyspark.sql import functions as F

    texts = dict(rows)
    for r in secret_scans.scan_secrets(docs).filter("doc_id IS NOT NULL").collect():
        assert [tuple(s) for s in r.spans if s["rank"] < 3] == brute.known_secrets(texts[r.doc_id])
    cleaned = {r.doc_id: r.t for r in docs.select("doc_id", secret_scans.redacted(F.col("text")).alias("t")).collect()}
    assert cleaned[15] == '[SECRET]" next' and cleaned[0] is None and cleaned[5] == texts[5]


def test_entropy_finds_random_strings_but_not_allowed_ones(spark):
    # Made-up keys.
    texts = ["see kJ8vQz2LmX9pRt4WsB7nYc3F now", "id 3f2b8c1e-9d4a-4f6b-8e7c-1a2b3c4d5e6f", "AAAAAAAAAAAAAAAAAAAAAAAA1", "key-EXAMPLEk8vQz2LmX9pRt4"]
    found = secret_scans.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[(4, 3, 28)], [], [], []]


@pytest.mark.parametrize("alphabet", ["abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz234567"])
def test_random_keys_of_one_letter_case_are_found(spark, alphabet):
    # Made-up keys, each with a digit and a letter.
    rng = np.random.default_rng(6)
    keys = ["".join(rng.choice(list(alphabet), 18)) + alphabet[0] + alphabet[-1] for _ in range(1_000)]
    texts = spark.createDataFrame([(i, f"see {key} now") for i, key in enumerate(keys)], "doc_id long, text string")
    assert secret_scans.scan_secrets(texts).filter("size(spans) > 0").count() >= 980


def test_harmless_words_do_not_hide_keys_joined_to_them(spark):
    # Made-up keys.
    mixed, one_case, uuid = "kJ8vQz2LmX9pRt4WsB7nYc3FhD6gTa1ZeU5iNo0K", "k8vqz2lmx9prt4wsb7nyc3fhd6g", "3f2b8c1e-9d4a-4f6b-8e7c-1a2b3c4d5e6f"
    hidden = [f"example-bucket/{mixed}", f"/srv/example/{one_case}", f"{mixed}_placeholder", f"{uuid}/{mixed}"]
    harmless = [f"users/{uuid}", "example-bucket-of-plain-words-2024", "/srv/example/some-plain-words-7", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"]
    texts = spark.createDataFrame([(i, f"see {text} now") for i, text in enumerate(hidden + harmless)], "doc_id long, text string")
    found = secret_scans.scan_secrets(texts).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[(4, 3, 4 + len(text))] for text in hidden] + [[]] * len(harmless)


def test_shards_are_even_and_gapless(docs, rows):
    placed = collections.defaultdict(list)
    for r in hilbert_sharding.shard_rows(docs, 4).collect():
        placed[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in placed.values())
    assert max(map(len, placed.values())) - min(map(len, placed.values())) <= 1 and sum(map(len, placed.values())) == len(rows)


def test_hilbert_neighbours_touch(spark):
    from pyspark.sql import functions as F

    cells = spark.range(4096).select(*(F.shiftright("id", 4 * d).bitwiseAND(F.lit(15)).alias(f"x{d}") for d in range(3)))
    order = cells.select(hilbert_sharding.hilbert_index(*(F.col(f"x{d}") for d in range(3))).alias("h"), "x0", "x1", "x2").orderBy("h").collect()
    assert [r.h for r in order] == list(range(4096))
    assert all(sum(abs(a[k] - b[k]) for k in (1, 2, 3)) == 1 for a, b in zip(order, order[1:]))


def test_repeated_passages_go_and_short_lines_stay(docs, rows):
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).filter("doc_id IS NOT NULL").collect()}
    source = dict(rows)
    assert texts[5] == source[5] and texts[7] == "" and texts[10] == "intro\nend" and texts[0] is None and texts[4] == source[4]


def test_passages_inside_lines_go_from_all_but_their_first_document(spark):
    # Invented words; every third document gets one of four passages, wrapped anew, somewhere between its own words.
    rng = np.random.default_rng(4)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 10**9, n)]
    passages = [words(n) for n in (50, 51, 80, 400)]
    own = {i: words(int(rng.integers(0, 300))) for i in range(60)}
    texts, cut = {}, {}
    for i, plain in own.items():
        cut[i] = int(rng.integers(0, len(plain) + 1))
        middle = passages[i // 3 % 4] if i % 3 == 0 else []
        texts[i] = "".join(w + str(rng.choice([" ", "\n", "  "])) for w in plain[:cut[i]] + middle + plain[cut[i]:])
    result = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, r in result.items():
        if i % 3 or i < 12:
            assert (r.text, r.n_dropped) == (texts[i], 0)
        else:
            assert r.text.split() == own[i] and r.n_dropped == len(passages[i // 3 % 4])


@pytest.mark.parametrize("seed", range(4))
def test_repeated_lines_equal_brute_force(spark, seed):
    # Made-up texts of a few words only, so that lines and passages repeat, overlap and run on.
    rng = np.random.default_rng(seed)
    line_words, min_words = (int(n) for n in rng.integers(2, 10, 2))
    breaks = [" ", " ", "\n", "\n\n ", "\t"]
    texts = {i: "".join("abcdef"[x] + str(rng.choice(breaks)) for x in rng.integers(0, 2 + i % 5, int(rng.integers(0, 60)))) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    expected = brute.unrepeated_words(texts, line_words, min_words)
    for r in line_dedup.drop_repeated_lines(docs, line_words, min_words).collect():
        assert r.text.split() == expected[r.doc_id]
        assert r.n_dropped == len(texts[r.doc_id].split()) - len(r.text.split())


def test_a_shared_line_stays_in_its_first_document_only(spark):
    line = " ".join(f"shared{k}" for k in range(20))
    own = lambda i, n: " ".join(f"own{i}x{n}x{k}" for k in range(30))
    rows = [(i, f"{own(i, 0)}\n{line}\n{own(i, 1)}") for i in range(50)]
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {i: text if i == 0 else f"{own(i, 0)}\n{own(i, 1)}" for i, text in rows}


def test_pieces_match_the_library_and_decode(docs, rows):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(Path(f"{FOLDER}/piece_bpe_32k.model").read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = piece_encoding.zipf_score(-piece.score)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    total = lambda ids: round(sum(library.get_score(i) for i in ids), 1)
    texts = dict(rows)
    for r in piece_encoding.encode_documents(docs, f"{FOLDER}/piece_bpe_32k.model").filter("doc_id IS NOT NULL").collect():
        assert r.restored
        if len(texts[r.doc_id] or "") < 5_000:
            assert total(r.ids) == total(library.encode(texts[r.doc_id] or ""))


def test_line_model_ranks_held_out_documents(spark):
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "ember") for b in ("", "s", "ing", "ed", "ly")]
    line = lambda bad: " ".join((w.upper() + "!!" if bad else w) for w in rng.choice(words, 12))
    texts = [("\n".join(line(bad) for _ in range(rng.integers(1, 6))) + "\nplain closing line", 1 - bad) for bad in (0, 1) * 100]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts[:120])], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in line_crf.score_documents(docs, line_crf.train(docs, labels)).collect()}
    held = range(120, 200)
    assert min(scores[i] for i in held if texts[i][1]) > max(scores[i] for i in held if not texts[i][1])
    assert 0 <= scores[900] == scores[901] <= 1


def test_line_marginals_equal_enumeration():
    from itertools import product

    rng = np.random.default_rng(2)
    evidence, pairs, starts = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 4, 5, 7])
    good, _ = line_crf.forward_backward(evidence, starts, pairs)
    for a, b in zip(starts, starts[1:]):
        weight = {y: np.exp(evidence[a:b] @ y + sum(pairs[s, t] for s, t in zip(y, y[1:]))) for y in product((0, 1), repeat=b - a)}
        expected = sum(w * np.array(y) for y, w in weight.items()) / sum(weight.values())
        assert np.allclose(good[a:b], expected)


def test_sources_with_a_common_start_are_kept_apart(spark):
    """Every shard covers few of 16 made-up sources whose names differ at their end only."""
    rows = [(i, f"text {i}", "en", f"https://site{i % 16}") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    sharded = hilbert_sharding.shard_rows(docs, 16).join(docs, "doc_id").groupBy("shard").agg({"source": "collect_set"}).collect()
    assert len(sharded) == 16 and all(len(row[1]) <= 4 for row in sharded)


@pytest.mark.parametrize("group_rows", [1, 30, 10_000])
def test_rows_follow_the_curve_in_one_order(spark, monkeypatch, group_rows):
    """Repeated ids, repeated rows and nulls each get a place of their own."""
    monkeypatch.setattr(hilbert_sharding, "GROUP_ROWS", group_rows)
    rows = [(i % 90 or None, f"text {i % 120}" * (i % 7) or None, [None, "", "de", "en"][i % 4], f"site{i % 11}" if i % 5 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    placed = hilbert_sharding.shard_rows(docs, 7).withColumn("bucket", F.expr("pmod(xxhash64(doc_id, text_crc32), 256)")).collect()
    assert collections.Counter((r.doc_id, r.text_crc32, r.size) for r in placed) == collections.Counter(
        (doc_id, zlib.crc32((text or "").encode()), len(text or "") + 16) for doc_id, text, _, _ in rows)
    along = sorted(placed, key=lambda r: (r.shard, r.slot))
    order = [(r.hilbert, r.bucket, r.doc_id or 0, r.text_crc32, r.size) for r in along]
    assert order == sorted(order)
    assert [r.shard for r in along] == [rank * 7 // len(rows) for rank in range(len(rows))]


def test_curve_positions_are_worked_out_per_cell(spark, monkeypatch):
    worked_out = spark.sparkContext.accumulator(0)

    def position(x, y, z):
        worked_out.add(1)
        return int(x + 16 * y + 256 * z)

    monkeypatch.setattr(hilbert_sharding, "hilbert_index", F.udf(position, "int"))
    docs = spark.range(40_000).selectExpr("id AS doc_id", "repeat('x', id % 100) AS text", "'en' AS lang", "id % 50 || '' AS source")
    assert hilbert_sharding.shard_rows(docs, 4).count() == 40_000
    assert 0 < worked_out.value < 40_000


def test_ranks_need_no_second_shuffle_of_the_rows(spark):
    """Once the rows are numbered in their groups, only the groups' row counts are shuffled."""
    docs = spark.range(1000).selectExpr("id AS doc_id", "repeat('x', id % 100) AS text", "'en' AS lang", "id % 50 || '' AS source")
    plan = hilbert_sharding.shard_rows(docs, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(hilbert" not in plan
