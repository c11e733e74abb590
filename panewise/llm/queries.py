"""Jobs over the stored tables: ``(spark, tables_dir)`` to one result table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm import (
    exact_dedup, hilbert_sharding, line_crf, line_dedup, packing, piece_encoding, quality_rules, secret_scans, simhash,
    substring_dedup, token_alignment,
)
from panewise.llm.chat_formatting import as_replies, format_branches, read_back
from panewise.llm.common import documents, tokenizer_folder

SHARDS = 40
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 4
GOOD_FROM = 0.3
REPEATED_BYTES = 200
# One document in five is never trained on.
HOLD_OUT = 5


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    return packing.pack(documents(spark, tables_dir), SEQUENCE_TOKENS, tokenizer_folder())


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines of 20 words and the passages of 50 words or more that stood before."""
    return line_dedup.drop_repeated_lines(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document its links reach."""
    groups = simhash.near_duplicates(documents(spark, tables_dir), SHINGLE_WORDS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from a model that never saw the held-out ones."""
    docs, held_out = documents(spark, tables_dir), F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 0
    model = line_crf.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out))
    return line_crf.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary pieces of every document, and whether they decode to its text."""
    encoded = piece_encoding.encode_documents(documents(spark, tables_dir), f"{tokenizer_folder()}/piece_bpe_32k.model")
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "restored")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with equal text."""
    return exact_dedup.deduplicate(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return quality_rules.quality_verdicts(documents(spark, tables_dir))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; shards hold equal row counts, give or take one."""
    rows = hilbert_sharding.shard_rows(documents(spark, tables_dir), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "hilbert")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts and positions of the secrets found in it."""
    kinds = F.array(*(F.lit(k) for k in secret_scans.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < len(secret_scans.SHAPES))
    return secret_scans.scan_secrets(documents(spark, tables_dir)).select(
        "doc_id", *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(secret_scans.SHAPES)),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its formatted text."""
    back = read_back(format_branches(as_replies(turns)))
    digest = lambda parts: F.sha2(F.array_join(parts, ""), 256)
    return back.select(
        F.col("tree_id").alias("conv_id"), F.size("roles").cast("long").alias("n_turns"),
        digest(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit("\n"), t, F.lit("\n")))).alias("turns_sha256"),
        F.length(F.array_join("learned", "")).cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted", "loss_spans")


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that stand elsewhere too."""
    cut = substring_dedup.remove_repeats(documents(spark, tables_dir), REPEATED_BYTES)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.withColumn("n_removed", removed).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how usual those overlaps are in all of them."""
    return token_alignment.align_tokenizers(documents(spark, tables_dir), tokenizer_folder())
