"""Shards ordered along a Hilbert curve through the documents' metadata.

Language, source and text size are each cut into 16 ranges of about equal row
counts; languages and sources by their whole values in string order. The Hilbert index of a document's cell orders the table so that
neighbours agree in all three dimensions at once, and the ordered rows are cut
into shards whose row counts differ by at most one. Each shard then covers a
narrow range of every dimension, so that readers can skip whole files by their
minimum and maximum values.

No step sorts the table as a whole: rows are counted per cell, those counts cut
the curve into groups of about equal row counts, and rows are numbered inside
their group only. A cell's rows are ordered by a hash bucket first and groups may
end at any bucket, so a cell that holds a large share of the rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.llm.common import saved, small_side, whole_text

BITS = 4
DIMENSIONS = 3
BUCKETS = 256
GROUP_ROWS = 10_000
ROW_OVERHEAD_BYTES = 16


def _rotated(axes: Column) -> Column:
    """Skilling's inverse undo step (AIP Conf. Proc. 707, 2004) as a fold over bits and axes."""
    steps = F.sequence(F.lit(0), F.lit((BITS - 1) * DIMENSIONS - 1))

    def step(x: Column, k: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1), F.lit(BITS - 1) - F.floor(k / DIMENSIONS).cast("int"))
        axis = (k % DIMENSIONS).cast("int")
        first, own = F.get(x, F.lit(0)), F.get(x, axis)
        set_, swap = own.bitwiseAND(bit) != 0, first.bitwiseXOR(own).bitwiseAND(bit - 1)
        return F.transform(x, lambda v, j: F.when(
            j == 0, F.when(set_, v.bitwiseXOR(bit - 1)).otherwise(v.bitwiseXOR(swap))
        ).when((j == axis) & ~set_, v.bitwiseXOR(swap)).otherwise(v))

    return F.aggregate(steps, axes, step)


def hilbert_index(*axes: Column) -> Column:
    """Position on the curve of a cell given by three 4-bit coordinates."""
    def index(x: Column) -> Column:
        a = F.get(x, F.lit(0))
        b = a.bitwiseXOR(F.get(x, F.lit(1)))
        c = b.bitwiseXOR(F.get(x, F.lit(2)))
        flip = F.lit(0)
        for k in range(BITS - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(c.bitwiseAND(F.lit(1 << k)) != 0, F.lit((1 << k) - 1)).otherwise(F.lit(0)))
        gray = F.array(*(v.bitwiseXOR(flip) for v in (a, b, c)))
        taken = F.transform(F.sequence(F.lit(0), F.lit(BITS * DIMENSIONS - 1)), lambda k: F.call_function(
            "shiftleft",
            F.call_function("shiftright", F.get(gray, (k % DIMENSIONS).cast("int")),
                            F.lit(BITS - 1) - F.floor(k / DIMENSIONS).cast("int")).bitwiseAND(F.lit(1)),
            F.lit(BITS * DIMENSIONS - 1) - k))
        return F.aggregate(taken, F.lit(0), lambda total, v: total + v)

    return F.element_at(F.transform(F.array(_rotated(F.array(*(a.cast("int") for a in axes)))), index), 1)


def _curve(spark: SparkSession) -> DataFrame:
    """The position on the curve of every cell; a cell's number holds its three coordinates, the first one highest."""
    axes = (F.shiftright("cell", BITS * k).bitwiseAND(F.lit((1 << BITS) - 1)) for k in reversed(range(DIMENSIONS)))
    return spark.range(1 << (BITS * DIMENSIONS)).withColumnRenamed("id", "cell").withColumn("hilbert", hilbert_index(*axes))


def _value_ranges(rows: DataFrame, column: str) -> DataFrame:
    """Every value of ``column`` with its range number: rows are counted per value, and the ordered values cut by count."""
    values = saved(rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(column).withColumn("part", F.spark_partition_id()))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition of the values.
    parts = values.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"), F.sum("n").over(Window.partitionBy()).alias("total"))
    start = F.col("part_start") + before(Window.partitionBy("part").orderBy(column))
    # A value lies where its middle row does.
    ranged = values.join(F.broadcast(parts), "part").withColumn("middle", start + F.expr("n div 2")).select(
        column, F.expr(f"CAST(middle * {1 << BITS} div total AS INT)").alias(f"{column}_cell"))
    return small_side(ranged, values.count())


def shard_rows(docs: DataFrame, shards: int) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, hilbert, shard, slot``.

    ``docs`` needs ``doc_id, text, lang, source``. Null values order as empty
    ones. Shards are numbered along the curve from 0, slots within a shard
    from 0; with fewer rows than shards the last shards stay empty.
    """
    text = F.encode(whole_text(), "UTF-8")
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        F.coalesce("lang", F.lit("")).alias("of_lang"), F.coalesce("source", F.lit("")).alias("of_source")))
    cuts = rows.agg(F.percentile_approx("size", [k / (1 << BITS) for k in range(1, 1 << BITS)], 1000).alias("cuts"))
    ranged = rows.join(_value_ranges(rows, "of_lang"), "of_lang").join(_value_ranges(rows, "of_source"), "of_source").join(F.broadcast(cuts))
    size_cell = F.size(F.filter("cuts", lambda cut: cut < F.col("size")))
    cell = (F.col("of_lang_cell") * (1 << BITS) + F.col("of_source_cell")) * (1 << BITS) + size_cell
    ranged = ranged.withColumn("cell", cell.cast("long"))

    # Where cells start along the curve; with the buckets inside them it cuts the order into groups of some GROUP_ROWS rows.
    before = lambda order: F.coalesce(F.sum("n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = _curve(docs.sparkSession).join(F.broadcast(ranged.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))), "cell", "left")
    cells = cells.fillna(0, "n").withColumn("start", before("hilbert"))
    placed = ranged.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(BUCKETS)).cast("int")).join(F.broadcast(cells), "cell")
    grouped = placed.select(
        "doc_id", "size", "text_crc32", "hilbert", "bucket", F.expr(f"(start + n * bucket div {BUCKETS}) div {GROUP_ROWS}").alias("group"))

    # Rows are numbered inside their group; the row counts of the groups before it give the rank.
    own = F.row_number().over(Window.partitionBy("group").orderBy("hilbert", "bucket", "doc_id", "text_crc32", "size"))
    numbered = saved(grouped.withColumn("own", own).drop("bucket"))
    groups = numbered.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    groups = groups.select("group", before("group").alias("start"), F.sum("n").over(Window.partitionBy()).alias("total"))
    ranked = numbered.join(F.broadcast(groups), "group").withColumn("rank", F.col("start") + F.col("own") - 1)
    # Shard s takes the ranks from ceil(s * total / shards) on.
    shard = F.expr(f"(rank * {int(shards)}) div total")
    first = F.expr(f"(shard * total + {int(shards) - 1}) div {int(shards)}")
    return ranked.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "hilbert", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))
