"""Session settings and the shared folder jobs write their tables under.

Jobs that write tables (records, rejects, topics, summary tables, stream
checkpoints) need a folder every executor can reach. Unless a caller passes
one, they use a fresh folder below the cluster's ``spark.checkpoint.dir``;
they never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sized for very large inputs: many shuffle partitions, merged at run time to
    # about 256 MB each, so small inputs still end up with few tasks.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (open windows and panes) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpointed intermediates are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "panewise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs assume (UTC, adaptive execution).

    An already running session is returned as it is, so its settings are kept.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    A folder set later with ``SparkContext.setCheckpointDir`` also counts. A
    local session (one machine, no cluster) without one gets a scratch folder;
    on a cluster the setting is required, since executors must all reach it.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not value and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panewise-local-"))
        value = sc.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; pass an output folder explicitly or set it on the session"
        )
    return value.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/panewise/{job}/{uuid.uuid4().hex}"


def materialize_small(df):
    """Compute a small intermediate table once and cut its lineage into the shared checkpoint folder.

    Used for tables whose size follows the time span, not the data volume
    (one row per arrival minute), that several branches of one job read: the
    feed is then parsed once for them instead of once per branch. Without a
    checkpoint folder the table is left lazy (correct, only slower).
    """
    try:
        shared_dir(df.sparkSession)
    except RuntimeError:
        return df
    return df.checkpoint(eager=True)
