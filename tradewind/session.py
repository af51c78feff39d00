"""Spark session set-up and the shared folder for checkpoints and run outputs."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution coalesces small
# shuffles and splits skewed ones at run time; streaming state lives in
# RocksDB, off the JVM heap, so the number of report keys is not bounded by
# executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files of frames that are no longer referenced are removed by
    # Spark itself.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "tradewind",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or an
    earlier ``setCheckpointDir``). Only when none is set, a folder under the
    warehouse location is chosen and registered, so that ``checkpoint()``
    works in every session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not sc.master.startswith("local") and (warehouse.startswith("file:") or ":" not in warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"{warehouse}/_tradewind_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared folder, for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


class Scratch:
    """Folders for one run's intermediate tables, each removed by the run that made it."""

    def __init__(self, spark: SparkSession):
        self.spark, self.made = spark, []

    def folder(self, kind: str) -> str:
        self.made.append(fresh_path(self.spark, kind))
        return self.made[-1]

    def remove_earlier(self) -> None:
        """Remove all folders made here but the last one."""
        *earlier, last = self.made
        for path in earlier:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.made = [last]


def checkpointed(df: DataFrame, cached: bool = True) -> DataFrame:
    """Save ``df`` to the shared checkpoint folder and return it with its lineage cut.

    The frame is cached while it is saved; the cache is dropped afterwards, and the
    result reads the checkpoint files. Partitioning is kept. Turn ``cached`` off for
    large frames: Spark 4 computes a frame once to save it, and a cache of many rows
    costs about as much as the rows themselves.
    """
    checkpoint_root(df.sparkSession)
    if not cached:
        return df.checkpoint()
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint()
    finally:
        kept.unpersist()
