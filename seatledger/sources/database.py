"""Copying operational database tables into a Parquet snapshot.

Each table is read over JDBC in parallel, split into ranges of its ``id``
column, and the copies are published together as one snapshot version. For a
consistent snapshot, point ``url`` at a read replica paused at one point in
time, or at a database snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from seatledger.schema import EXTRACT_TABLES
from seatledger.sources.publish import publish


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str], partitions: int
) -> DataFrame:
    """One table read in ``partitions`` parallel id ranges."""
    bounds = spark.read.jdbc(
        url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) AS b", properties=dict(properties)
    ).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds is not None else (None, None)
    if lo is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=partitions, properties=dict(properties),
    )


def snapshot_from_database(
    spark: SparkSession,
    url: str,
    out_root: str,
    version: str,
    properties: Mapping[str, str],
    tables: Iterable[str] = EXTRACT_TABLES,
    partitions: int = 64,
) -> str:
    """Copy the tables into Parquet under one new snapshot version."""
    frames = {name: read_jdbc_table(spark, url, name, properties, partitions) for name in tables}
    return publish(spark, out_root, version, frames)
