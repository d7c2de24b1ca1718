"""Files that tasks write and other tasks read: always in the shared folder.

Tasks may run twice or be lost half-way, so each attempt writes files under
names of its own, and readers open only the files that a finished job lists.
"""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from seatledger.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under the cluster's checkpoint folder.

    Where none is configured, a single-machine session gets a temporary one; a
    cluster must name its own.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_file(folder: str, suffix: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a file that no other attempt writes."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, f"{path}/{uuid.uuid4().hex}{suffix}"
