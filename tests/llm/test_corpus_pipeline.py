"""Every stage of the corpus pipeline over odd rows: nulls, repeats, an empty table, columns with clashing names."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

# The credential and the long slug are made up for the tests.
KEY = 'token = "q7Zp2LxV9sTbW4nKc8Rd" next'
SLUG = "-".join(["word"] * 100_000) + "-7"
prose = lambda name: " ".join(f"{name}{i % 7}a{i} went to {name}{i * i % 31}" for i in range(60))
TEXT = prose("plain")


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(1, TEXT), (1, TEXT), (2, f"{TEXT}  "), (3, TEXT.upper()), (4, f"{prose('cat')} {KEY}"),
            (5, f"{prose('tree')} {SLUG}"), (6, None), (7, ""), (None, prose("house")), (8, "#$%& " * 50)]
    return spark.createDataFrame(
        [(i, text, None, "web", None if text is None else len(text), "kept as it is", 1) for i, text in rows],
        "doc_id long, text string, lang string, source string, n_chars long, redacted string, row int").repartition(3)


def test_stages_keep_columns_and_take_effect(spark, odd_documents):
    docs, ids = odd_documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "").checkpoint()
        assert kept.dtypes == docs.dtypes
        docs = kept
        ids.append(sorted(r[0] or 0 for r in docs.select("doc_id").collect()))
    # Junk and short texts go first, then copies and the repeated row, then the copy in capitals.
    assert ids == [[0, 1, 1, 2, 3, 4, 5], [0, 2, 3, 4, 5], [0, 2, 4, 5], [0, 2, 4, 5]]
    rows = {r.doc_id: r for r in docs.collect()}
    assert "q7Zp2LxV9sTbW4nKc8Rd" not in rows[4].text and rows[4].n_chars == len(rows[4].text)
    assert rows[5].text.endswith(SLUG) and {r.redacted for r in rows.values()} == {"kept as it is"}
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed.filter("piece = 0").count() == 4 and packed.agg(F.max("length")).first()[0] <= 2048


def test_an_empty_table_passes_every_stage(spark, odd_documents):
    docs = odd_documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() == 0
