"""Session settings every job relies on.

Dates and hours in reports are UTC calendar values, so the session time zone
is pinned to UTC. Adaptive execution re-plans joins and coalesces partitions at
runtime and splits skewed join partitions; request logs are heavily skewed
towards a few users and one premiere showtime. Ids and statuses compress well, so
a task that reads 8 MB of shuffled data can hold hundreds of megabytes of rows. For the
same reason a table can be far larger in memory than its files: by them it is sent to
every task only if four times their size is under 1 MB, otherwise only once a shuffle has
measured its rows at under 2 MB. Plans are cut short
where Spark keeps their text for its history, since jobs in rounds run hundreds of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.sources.fileCompressionFactor": "4.0",
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "2m",
    "spark.sql.maxPlanStringLength": "10000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume and return the session."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, failing loudly if the cluster set none."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running this job"
        )
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write a frame of a looping job to the checkpoint folder and go on from there."""
    shared_folder(frame.sparkSession, "lineage")
    return frame.checkpoint()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under the cluster's checkpoint folder.

    Where none is configured, a single-machine session gets a temporary one; a
    cluster must name its own.
    """
    if not checkpoint_dir(spark) and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
