"""Session set-up and the shared working folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every trip job relies on.  Trip times are wall-clock times stored as
# UTC instants, so the session must read them in UTC.
# Shuffles start wide and adaptive execution merges small partitions to about
# 128 MB after each stage, so one setting serves a gigabyte and a petabyte;
# skewed join partitions are split; streaming state lives in RocksDB on local
# disk (checkpointed to the shared folder), not on the JVM heap.
SESSION_SETTINGS = {
    # Jobs run unattended; the event log serves stage timings, so no live web UI.
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tripflow", shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or get a session with the trip settings; the master comes from the launcher.

    ``shuffle_partitions`` sets the initial shuffle width; on a cluster use a few
    times the total core count and let adaptive execution coalesce.  Any
    setting can be overridden through ``extra`` (for example the UI).
    """
    if shuffle_partitions:
        extra = {"spark.sql.shuffle.partitions": str(shuffle_partitions), **extra}
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Read trip times as wall-clock times: they are stored as UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only when that
    is unset and the session runs in local mode is a fresh local folder made and
    recorded as the checkpoint folder; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running trip jobs")
        base = tempfile.mkdtemp(prefix="tripflow-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    path = f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)  # on whatever store the path names
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps don't compute it again."""
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
