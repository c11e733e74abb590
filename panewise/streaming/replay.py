"""Replay of a stored feed to a live job, one whole arrival batch at a time.

Every batch becomes a folder of message files in the job's source folder,
whatever number of files it takes, and the job runs over it before the next
one is written. The job's own saved progress says what it has taken, so a
replay that was stopped goes on where it ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panewise.operators import replay
from panewise.sources.sinks import read_if_present
from panewise.sources.messages import FEED_SCHEMA
from panewise.streaming.summary import RunningJob

BATCH_FOLDER = "arrival_batch"
WHAT_IS_THERE = {"availableNow": True}


def replay_batches(spark: SparkSession, messages: DataFrame, source_dir: str,
                   start_job: Callable[..., RunningJob], *, staging_dir: str, max_batches: int | None = None) -> bool:
    """Hand ``messages`` to a live job in arrival order; True once the feed has ended.

    ``start_job`` takes ``trigger`` and ``feed_ended`` and starts the job over
    ``source_dir``. The feed is first laid out by batch in ``staging_dir``, in
    one distributed job, so each step reads only its own batch; a later call
    with the same folders resumes. ``max_batches`` stops early.
    """
    batches = replay.numbered_batches(messages)
    staged = read_if_present(spark, staging_dir)
    if staged is None or staged.count() != messages.count():
        replay.in_batches(messages, batches).drop("batch_minute").write.mode("overwrite").partitionBy(
            "batch_index").parquet(staging_dir)
    total = batches.count()
    index, cut_short = _delivered(spark, source_dir, batches)
    if index and not cut_short:
        # The last batch may lie there without having been taken.
        start_job(trigger=WHAT_IS_THERE, feed_ended=False).wait()
    stop = total if max_batches is None else min(total, index + max_batches)
    for index in range(index, stop):
        batch = spark.read.schema(FEED_SCHEMA).parquet(f"{staging_dir}/batch_index={index}")
        batch.write.mode("overwrite").parquet(f"{source_dir}/{BATCH_FOLDER}={index}")
        start_job(trigger=WHAT_IS_THERE, feed_ended=False).wait()
    if stop == total:
        start_job(trigger=WHAT_IS_THERE, feed_ended=True).wait()
    return stop == total


def _delivered(spark: SparkSession, source_dir: str, batches: DataFrame) -> tuple[int, bool]:
    """How many batches lie complete in the source folder, and whether a crash left part of another."""
    schema = T.StructType([*FEED_SCHEMA, T.StructField(BATCH_FOLDER, T.LongType())])
    present = read_if_present(spark, source_dir, schema)
    if present is None:
        return 0, False
    rows = present.groupBy(F.col(BATCH_FOLDER).alias("batch_index")).agg(F.count(F.lit(1)).alias("present"))
    found = batches.join(rows, "batch_index").agg(
        F.count_if(F.col("present") == F.col("deliveries")).alias("whole"), F.count(F.lit(1)).alias("any")).first()
    return found["whole"], found["any"] > found["whole"]
