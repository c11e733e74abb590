"""Helpers that the training-data operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.session import shared_dir

# Words are maximal runs of characters other than space, tab, newline,
# vertical tab, form feed and carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{SPACE_CLASS}]+"

# Tables with at most this many rows of a few fixed-width columns (under 32 MB) may be broadcast.
BROADCAST_ROWS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_text(column: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that later steps reread it from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if its counted rows are few, else left to a shuffled join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_folder() -> str:
    """The folder of public vocabulary files, named by ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]
