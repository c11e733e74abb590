"""Live pane jobs replayed file by file against the stored-feed model."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from streams import write_minute_files
from test_streaming import feed_rows

from panewise.operators import aggregates, ingest, panes, replay
from panewise.plans import replay_jobs
from panewise.sources.messages import FEED_SCHEMA
from panewise.streaming import panes as panes_stream

REPLAY = {"availableNow": True}


def rows_of(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_live_delta_panes_equal_model(spark, scratch_dir):
    rows = feed_rows(seed=13, minutes=15)
    write_minute_files(rows, f"{scratch_dir}/in")
    panes_stream.start_delta_panes(
        spark, f"{scratch_dir}/in", f"{scratch_dir}/panes", f"{scratch_dir}/state", f"{scratch_dir}/chk",
        files_per_batch=1, trigger=REPLAY,
    ).wait()
    columns = ["batch_minute", "window_start", "key", "key_sum", "pane_max", "pane_count"]
    classified = ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA))
    model = panes.delta_panes(replay_jobs.on_time_groups(classified, 0, 60))
    assert rows_of(spark.read.parquet(f"{scratch_dir}/panes"), columns) == rows_of(model, columns)


def test_live_upsert_equals_model_and_ignores_replayed_batches(spark, scratch_dir):
    rows = feed_rows(seed=17, minutes=15)
    total = write_minute_files(rows, f"{scratch_dir}/in", 0, 6)
    args = (spark, f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/state", f"{scratch_dir}/chk")
    panes_stream.start_upsert_window_summary(*args, files_per_batch=1, trigger=REPLAY).wait()
    write_minute_files(rows, f"{scratch_dir}/in", 6, total)
    panes_stream.start_upsert_window_summary(*args, files_per_batch=1, trigger=REPLAY).wait()
    # Applying an already merged batch again must leave the table unchanged.
    before = rows_of(panes_stream.read_summary_table(spark, f"{scratch_dir}/table"),
                     ["window_start", "key", "key_sum", "window_max", "window_count"])
    table = spark.read.parquet(f"{scratch_dir}/table")
    last = table.agg(F.max("batch_id")).first()[0]
    deltas = table.filter(F.col("batch_id") == last).select("window_start", "key", "key_sum", "key_max", "key_count")
    (run,) = glob.glob(f"{scratch_dir}/table/run=*")
    panes_stream.merge_deltas(deltas.checkpoint(), run, last)
    after = rows_of(panes_stream.read_summary_table(spark, f"{scratch_dir}/table"),
                    ["window_start", "key", "key_sum", "window_max", "window_count"])
    assert before == after
    classified = ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA))
    model = aggregates.attach_stats(aggregates.rollup(replay_jobs.on_time_groups(classified, 0, 60), ("window_start",)))
    assert after == rows_of(model, ["window_start", "key", "key_sum", "window_max", "window_count"])


def test_merge_cut_short_ends_with_the_right_totals(spark, scratch_dir):
    """A crash that removed a batch's rows before it wrote them anew is mended by the replay of that batch."""
    def deltas(value):
        return spark.sql(f"SELECT TIMESTAMP '2024-01-01 00:00:00Z' AS window_start, 'a' AS key, {value}L AS key_sum, "
                         f"{value} AS key_max, 1L AS key_count")

    table = f"{scratch_dir}/table"
    panes_stream.merge_deltas(deltas(3), table, 0)
    panes_stream.merge_deltas(deltas(4), table, 1)
    for name in os.listdir(f"{table}/batch_id=1"):
        os.remove(f"{table}/batch_id=1/{name}")
    panes_stream.merge_deltas(deltas(4), table, 1)
    got = panes_stream.read_summary_table(spark, table).drop("window_start").collect()
    assert [tuple(r) for r in got] == [("a", 7, 4, 2)]


def test_live_capped_panes_lose_nothing(spark, scratch_dir):
    rows = feed_rows(seed=29, minutes=15)
    write_minute_files(rows, f"{scratch_dir}/in")
    panes_stream.start_cap_panes_per_key(
        spark, f"{scratch_dir}/in", f"{scratch_dir}/panes", f"{scratch_dir}/chk", limit=3,
        files_per_batch=1, trigger=REPLAY, feed_ended=True,
    ).wait()
    got = spark.read.parquet(f"{scratch_dir}/panes")
    assert got.filter("records > 3").count() == 0
    totals = rows_of(got.groupBy("window_start", "key").agg(F.sum("key_sum"), F.sum("records")),
                     ["window_start", "key", "sum(key_sum)", "sum(records)"])
    classified = ingest.classify(spark.createDataFrame(rows, FEED_SCHEMA))
    last = classified.filter("reason is null").agg(F.max("event_time")).first()[0]
    kept = replay.flag_late(classified).filter(~F.col("late")).filter(F.col("window_end") <= F.lit(last))
    sums = kept.groupBy("window_start", "key").agg(F.sum("value").cast("long").alias("s"), F.count("*").alias("n"))
    expected = rows_of(sums, ["window_start", "key", "s", "n"])
    assert totals == expected
    # In arrival order, every pane but a group's last is full.
    per_group = got.groupBy("window_start", "key").agg(F.max("pane_index").alias("last"))
    assert got.join(per_group, ["window_start", "key"]).filter("pane_index < last and records <> 3").count() == 0
