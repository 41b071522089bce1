"""Spark session settings that the jobs assume, and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution (runtime
# broadcast decisions from measured sizes, partition coalescing, skew-join
# splitting), Arrow batches for the few Python steps, and removal of
# checkpoints that nothing refers to any more.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tapeline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``BASE_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and write intermediate tables there.  The setting is read
    from the session; when it is unset the caller must set it first.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not path and context_dir:
        # Set on the context instead of the session; checkpoints go to a new
        # folder below the given one, so use its parent.
        return context_dir.rstrip("/").rsplit("/", 1)[0]
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    if context_dir is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"

