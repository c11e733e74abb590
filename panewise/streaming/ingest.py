"""Live ingest: every delivery becomes a record or a reject, written to two tables.

Each micro-batch is parsed once, then written to the ``records`` and
``rejects`` tables in partitions named by the run and the batch id. A batch
replayed after a restart replaces its own partitions, so stopping and starting the
job at any point ends with the same two tables: nothing lost, nothing written
twice. A job started with fresh progress is another run and adds to them.
Every batch checks that accepted plus rejected rows equal its input. Its counters
can be kept in a table too, one row per batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators import ingest
from panewise.sources.sinks import BATCH_COLUMN, read_if_present, write_batch_partition
from panewise.streaming.summary import REJECT_COLUMNS, RunningJob, apply_trigger, classified_stream
from panewise.streaming.turns import run_part


def write_ingest_batch(batch: DataFrame, batch_id: int, records_dir: str, rejects_dir: str,
                       counters_dir: str | None = None) -> None:
    """Write one classified micro-batch to both tables, check that it is covered, and keep its counters."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    tables = ((records_dir, ingest.accepted(batch).select(*ingest.RECORD_COLUMNS)),
              (rejects_dir, ingest.rejected(batch).select(*REJECT_COLUMNS)))
    try:
        counters = batch.agg(
            F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("reason").isNull()).alias("records"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        totals = counters.first()
        for folder, rows in tables:
            write_batch_partition(rows, folder, batch_id)
        if counters_dir:
            write_batch_partition(batch.sparkSession.createDataFrame([totals], counters.schema), counters_dir, batch_id)
    finally:
        batch.unpersist()
    spark = batch.sparkSession
    # A batch without records, or without rejects, has no folder there; the schema is stated since a table may have no file yet.
    parts = [read_if_present(spark, f"{folder}/{BATCH_COLUMN}={batch_id}", rows.schema) for folder, rows in tables]
    written = sum(part.count() for part in parts if part is not None)
    if written != totals["deliveries"]:
        raise ValueError(f"batch {batch_id}: {totals['deliveries']} deliveries read, {written} rows written")


def start_load_records(spark: SparkSession, source_dir: str | DataFrame, records_dir: str, rejects_dir: str,
                       checkpoint_dir: str, *, counters_dir: str | None = None, files_per_batch: int | None = None,
                       trigger: dict | None = None) -> RunningJob:
    """Start the ingest stream over message files arriving in ``source_dir``.

    ``counters_dir`` keeps the deliveries, records and rejects of every batch.
    """
    run = run_part(spark, f"{checkpoint_dir}/ingest-run")
    records_dir, rejects_dir, counters_dir = (folder and f"{folder}/{run}" for folder in (records_dir, rejects_dir, counters_dir))
    classified = classified_stream(spark, source_dir, files_per_batch)
    query = apply_trigger(
        classified.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/ingest")
        .foreachBatch(lambda batch, batch_id: write_ingest_batch(batch, batch_id, records_dir, rejects_dir, counters_dir)),
        trigger,
    ).start()
    return RunningJob({"ingest": query})


def read_records(spark: SparkSession, records_dir: str) -> DataFrame:
    """The records table without its batch partition column."""
    return spark.read.parquet(records_dir).select(*ingest.RECORD_COLUMNS)
