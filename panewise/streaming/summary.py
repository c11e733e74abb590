"""The flagship live job: closed-window summaries of a message stream, published as lines.

Two streaming queries share one source:

* ``summary``: every batch adds its on-time records to the open windows, one
  row per window and key, and publishes the windows that have closed, each key
  with its window's largest value and count. On a feed that has fallen quiet a
  window is published without another message. Should an on-time record still
  arrive for it, that record is published as a further line of the same window,
  so that lines add up to what an unbroken run counts.
* ``dead_letter``: messages that cannot become records, with their reason,
  appended to the error folder by the exactly-once file sink.

``streaming.turns`` has the late rule and the clock. Lines go to the topic folder
partitioned by run and batch id and replace that partition when a batch is
repeated after a crash, so no line is lost or repeated.

Both keep their progress under ``checkpoint_dir``. The summary's progress
folder is named for its window length and lateness, so launching with a new
length starts from fresh saved progress instead of clashing with old state.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panewise.functions.render import emit_minute, summary_line
from panewise.functions.timecols import add_seconds, floor_time
from panewise.operators import aggregates, ingest
from panewise.sources.messages import FEED_SCHEMA, read_feed_stream
from panewise.sources.sinks import as_messages, read_if_present, write_batch_partition
from panewise.streaming.turns import close_windows, run_part, take_turn, with_ticks

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
REJECT_COLUMNS = ("message_id", "data", "attributes", "publish_time", "received_at", "reason")


@dataclass
class RunningJob:
    """Handles of the streaming queries that make up one job."""

    queries: dict[str, StreamingQuery]
    closing: Callable[[], RunningJob] | None = None

    def wait(self, timeout_seconds: float | None = None) -> None:
        """Block until every query ends (or the timeout passes); re-raise a query's failure.

        Over an ended feed, the job's closing step follows once all have ended.
        """
        for query in self.queries.values():
            if timeout_seconds is None:
                query.awaitTermination()
            else:
                query.awaitTermination(timeout_seconds)
        if self.closing and not any(query.isActive for query in self.queries.values()):
            closing, self.closing = self.closing, None
            closing().wait(timeout_seconds)

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()


def apply_trigger(writer, trigger: dict | None):
    """``DataStreamWriter.trigger`` keywords; by default one micro-batch a minute, the window length."""
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"}))


@contextmanager
def setting(spark: SparkSession, key: str, value: bool) -> Iterator[None]:
    """A session setting for the queries started inside."""
    before = spark.conf.get(key)
    spark.conf.set(key, str(value).lower())
    try:
        yield
    finally:
        spark.conf.set(key, before)


def classified_stream(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None) -> DataFrame:
    """The message stream, classified, with the ingest counters observed per micro-batch.

    ``source`` is either a folder that receives message files, or any
    streaming DataFrame of message rows (for example ``sources.messages.from_kafka``
    over a Kafka stream).
    """
    messages = source if isinstance(source, DataFrame) else read_feed_stream(spark, source, files_per_batch)
    return ingest.classify(messages, metrics_name=ingest.INGEST_METRICS)


def closable_stream(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None,
                    checkpoint_dir: str, feed_ended: bool) -> DataFrame:
    """The classified stream joined by a folder of empty message files, each of which marks an end of the feed.

    A query that finds no new data makes no batch, so after a stop it could not
    close its last windows; an end mark is new data without a message.
    """
    ends = f"{checkpoint_dir}/feed_ends"
    if feed_ended or read_if_present(spark, ends, FEED_SCHEMA) is None:
        spark.createDataFrame([], FEED_SCHEMA).write.mode("append").parquet(ends)
    messages = source if isinstance(source, DataFrame) else read_feed_stream(spark, source, files_per_batch)
    marks = read_feed_stream(spark, ends)
    return classified_stream(spark, messages.select(*marks.columns).unionByName(marks), files_per_batch)


def on_time_records(records: DataFrame, watermark_us: int | None, window_seconds: int) -> DataFrame:
    """Records whose window ends after the batch's watermark."""
    windowed = aggregates.with_window(records, window_seconds)
    return windowed if watermark_us is None else windowed.filter(F.unix_micros("window_end") > watermark_us)


def start_turns(spark: SparkSession, name: str, source: str | DataFrame, checkpoint_dir: str,
                step: Callable[[DataFrame, int, bool], None], *, files_per_batch: int | None = None,
                trigger: dict | None = None, ended: bool = False) -> RunningJob:
    """Run ``step(classified batch, batch id, whether the feed has ended)`` at every trigger.

    For an ended feed, one more batch follows what ``availableNow`` finds.
    """
    messages = source if isinstance(source, DataFrame) else read_feed_stream(spark, source, files_per_batch)

    def start(last: bool) -> StreamingQuery:
        def run(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                step(batch, batch_id, last)
            finally:
                batch.unpersist()

        stream = classified_stream(spark, with_ticks(spark, messages), None)
        writer = stream.writeStream.option("checkpointLocation", f"{checkpoint_dir}/{name}").foreachBatch(run)
        return apply_trigger(writer, trigger).start()

    def close() -> RunningJob:
        # The ticking stream counts whole seconds.
        time.sleep(1.1)
        return RunningJob({name: start(True)})

    return RunningJob({name: start(False)}, close if ended else None)


def with_lines(closed: DataFrame, window_seconds: int) -> DataFrame:
    """Summary rows and lines of the windows that one batch released."""
    summary = aggregates.attach_stats(closed, ("window_start", "closed")).select(
        "window_start", add_seconds(F.col("window_start"), window_seconds).alias("window_end"), "key", "key_sum", "window_max",
        "window_count", F.when(F.col("closed"), "event_time").otherwise("drain").alias("closed_by"))
    return summary.withColumn("line", summary_line(
        emit_minute(), F.col("key"), F.col("key_sum"), F.col("window_max"), F.col("window_count")))


def folder_or_sender(topic: str | Callable[[DataFrame, int], None], part: str) -> Callable[[DataFrame, int], None]:
    """What publishes one batch of messages: the given function, or a writer of the topic folder's own part."""
    return topic if callable(topic) else lambda messages, batch_id: write_batch_partition(messages, f"{topic}/{part}", batch_id)


def start_window_summary(spark: SparkSession, source_dir: str | DataFrame,
                         topic: str | Callable[[DataFrame, int], None], dead_letter_dir: str,
                         checkpoint_dir: str, *, window_seconds: int = 60, lateness_seconds: int = 0,
                         rollup_seconds: int | None = None, files_per_batch: int | None = None,
                         trigger: dict | None = None, summary_dir: str | None = None, quiet_seconds: int = 60,
                         feed_ended: bool = False, drain: bool = False) -> RunningJob:
    """Start the live summary over message files arriving in ``source_dir`` (or a message stream).

    ``topic`` is a folder for the published lines, or a function that sends one
    batch of messages (``sources.sinks.sent_once``); a batch repeated after a
    crash comes with the same batch id. ``trigger`` takes
    ``DataStreamWriter.trigger`` keywords (default: every 60 seconds;
    ``{"availableNow": True}`` replays what is there and stops). When
    ``summary_dir`` is given, the typed summary rows are kept there too.

    After ``quiet_seconds`` without a delivery, closed windows are published
    without another message. With ``rollup_seconds``, closed windows are not
    published but windowed once more, and each larger window is published when it
    closes. Once ``availableNow`` has taken all there is, ``feed_ended`` also
    publishes the windows closed by the feed's last event time, and ``drain`` all
    that are open.
    """
    name = f"summary-{window_seconds}s-late{lateness_seconds}s" + (f"-rollup{rollup_seconds}s" if rollup_seconds else "")
    part = run_part(spark, f"{checkpoint_dir}/{name}-run")
    state = f"{checkpoint_dir}/{name}-state"
    send = folder_or_sender(topic, part)

    def publish(batch: DataFrame, batch_id: int, ended: bool) -> None:
        turn = take_turn(batch, batch_id, f"{state}/turns", ended, window_seconds=window_seconds, lateness_seconds=lateness_seconds)
        closed_by, drained = turn.closed_by(lateness_seconds, quiet_seconds), bool(turn.ended) and drain
        new = aggregates.key_aggregates(on_time_records(ingest.accepted(batch), turn.watermark_us, window_seconds))
        closed = close_windows(new, f"{state}/open", batch_id, window_seconds, closed_by, drained)
        if rollup_seconds:
            larger = closed.withColumn("window_start", floor_time(F.col("window_start"), rollup_seconds))
            closed = close_windows(larger, f"{state}/open-rollup", batch_id, rollup_seconds, closed_by, drained)
        rows = with_lines(closed, rollup_seconds or window_seconds).persist()
        try:
            # A quiet turn publishes nothing; a repeated one has the rows that it had.
            if not rows.isEmpty():
                send(as_messages(rows), batch_id)
                if summary_dir:
                    write_batch_partition(rows.drop("line"), f"{summary_dir}/{part}", batch_id)
        finally:
            rows.unpersist()

    job = start_turns(spark, name, source_dir, checkpoint_dir, publish, files_per_batch=files_per_batch, trigger=trigger,
                      ended=feed_ended or drain)
    dead_letters = ingest.rejected(classified_stream(spark, source_dir, files_per_batch)).select(*REJECT_COLUMNS)
    job.queries["dead_letter"] = apply_trigger(
        dead_letters.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/dead_letter")
        .option("path", dead_letter_dir),
        trigger,
    ).start()
    return job


def run_window_summary(spark: SparkSession, source_dir: str | DataFrame,
                       topic: str | Callable[[DataFrame, int], None], dead_letter_dir: str,
                       checkpoint_dir: str, **options) -> None:
    """Entry point: start the job and run until it is stopped or fails."""
    start_window_summary(spark, source_dir, topic, dead_letter_dir, checkpoint_dir, **options).wait()
