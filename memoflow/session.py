"""Session settings the jobs are written for.

``recommended_conf`` lists the settings; ``local_session`` builds a local
session with them (used by tests and small runs).  On a cluster, pass the
same settings to your own builder and set ``spark.checkpoint.dir`` to a
shared folder: jobs that cut lineage or need scratch space read it from the
session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Render and compare instants in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: join strategy, partition coalescing, skew splits.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Answer count(*) / count(col) per shard from Parquet footers: aggregate
    # pushdown needs the DataSource V2 Parquet reader.
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    # Replace only the shard partitions a job writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming dedup state lives in RocksDB on local disk, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint files of a job are removed once the job's frames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Small Arrow batches: rows carry audio payloads (a count and a byte cap).
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "memoflow", extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings and no web UI."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    local_only = {
        # One machine lists folders faster than a listing job can start.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    }
    for k, v in {**RECOMMENDED_CONF, **local_only, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; raises when unset."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/memoflow-{name}-{uuid.uuid4().hex[:12]}"
