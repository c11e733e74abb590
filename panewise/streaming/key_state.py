"""A lookup table of keys kept current from the stream: latest value and running totals per key.

Every batch adds one row per key that it has seen, in a partition of its own,
and reading merges them. A batch repeated after a restart replaces its partition,
so nothing counts twice. Late records count too; an older one changes the totals
but not the latest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panewise.operators import ingest, keys
from panewise.sources.sinks import write_batch_partition
from panewise.streaming.summary import RunningJob, apply_trigger, classified_stream
from panewise.streaming.turns import run_part


def start_key_state(spark: SparkSession, source: str | DataFrame, table_dir: str, checkpoint_dir: str, *,
                    files_per_batch: int | None = None, trigger: dict | None = None) -> RunningJob:
    """Start the stream that keeps the table at ``table_dir`` current."""
    run = run_part(spark, f"{checkpoint_dir}/key_state-run")

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(keys.state_parts(ingest.accepted(batch)), f"{table_dir}/{run}", batch_id)

    stream = classified_stream(spark, source, files_per_batch)
    return RunningJob({"key_state": apply_trigger(
        stream.writeStream.option("checkpointLocation", f"{checkpoint_dir}/key_state").foreachBatch(add), trigger).start()})


def read_key_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as it stands: one row per key."""
    return keys.merged_state(spark.read.parquet(table_dir))
