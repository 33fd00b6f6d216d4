"""Session setup and the shared storage folder used for lineage cuts and job tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar arithmetic, AQE for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "pulseboard",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    The folder must be on storage every executor can reach.  It is taken from
    the session; nothing here invents one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, e.g. for a job's output table."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared folder (one per run)."""
    return shared_dir(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Frames made and checkpointed inside leave no shuffle files behind.

    Spark otherwise keeps them until the driver's next garbage collection, which can be long after
    the last reader.  Frames made inside should run only once, as a second run would shuffle again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def limit_batches(spark: SparkSession) -> None:
    """From now on, hand rows to this session's Python workers at most 4 MB at a time.

    By Spark's own limits a batch of whole texts can reach 64 MB, and each running task holds several
    copies of it, inside the JVM and in its worker.  A limit that the session was given stays.  Spark
    reads the setting when a frame runs, so it is not taken back.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table under the shared folder and read back.

    This cuts lineage as a checkpoint does, and Spark also knows the table's size, so it can pick
    broadcasts by itself.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
