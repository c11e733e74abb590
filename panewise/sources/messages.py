"""Readers for broker-shaped message tables and streams.

A message table holds one row per delivery: an opaque ``data`` body, string
``attributes``, and broker times. The same readers serve batch backfills
(``spark.read``) and live replays (``spark.readStream``); either way only the
columns a job selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("publish_time", T.TimestampType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Subscriber deliveries as a batch table."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Subscriber deliveries as an unbounded stream of files dropped into ``path``.

    Files are taken oldest first, so a replay whose files are written in
    arrival order delivers messages in ``received_at`` order.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """An output or error topic stored as messages (summary lines, dead letters)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka records (batch or stream) as message rows.

    The record value is the body, headers become attributes (first value per key),
    the broker timestamp is the publish time, and ``topic/partition/offset``
    is the message id. Kafka does not record a separate receive time, so the
    broker timestamp stands in for it.
    """
    entries = F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:binary>>"))
    keys = F.transform(entries, lambda h: h["key"])
    # Headers may repeat a key; the first one counts, as a map holds one value per key.
    first = F.filter(entries, lambda h, i: ~F.array_contains(F.slice(keys, 1, i), h["key"]))
    headers = F.map_from_entries(F.transform(
        first,
        lambda h: F.struct(h["key"].alias("key"), F.make_valid_utf8(h["value"].cast("string")).alias("value")),
    ))
    return records.select(
        F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("message_id"),
        F.col("value").alias("data"),
        headers.alias("attributes"),
        F.col("timestamp").alias("publish_time"),
        F.col("key").cast("string").alias("ordering_key"),
        F.lit(None).cast("int").alias("delivery_attempt"),
        F.col("timestamp").alias("received_at"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Outgoing messages (``data``) as Kafka records: no key, no headers."""
    return messages.select(F.col("data").alias("value"))
