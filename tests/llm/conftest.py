"""Small odd documents for the training-data operators."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, rank int, key long, n long"

PLAIN = " ".join(f"word{i} and so on" for i in range(30))
# The credential below is made up for the tests.
TEXTS = [
    None, "", " \n\t ", "one", "a b c", PLAIN, PLAIN.replace(" ", "  "), PLAIN, PLAIN.upper(), f"{PLAIN} tail",
    f"intro\n{PLAIN}\nend", "same line here\n" * 40, "x" * 50_000, "日本語 🎉 é\n" * 30, "<|endoftext|> & <b>",
    'token = "0123456789abcdef0123456789abcdef" next', "word " * 9_000, "#$%& " * 40,
]


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    return [*enumerate(TEXTS), (5, TEXTS[5]), (None, PLAIN), (None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Null ids, repeated rows, null groups, and columns whose names operators use themselves."""
    data = [(i, t, None if i and i % 5 == 0 else "en", None if i and i % 7 == 0 else "web", None, "s", 1, 2, 3) for i, t in rows]
    return spark.createDataFrame(data, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
