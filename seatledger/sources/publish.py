"""Publishing tables as complete, versioned snapshots.

Parquet files cannot be updated in place, and a job that changes several
tables must not let readers see some tables changed and others not. So a job
writes every table it produces under ``<root>/v=<version>/<table>.parquet`` and
only then appends one row to the manifest ``<root>/_manifest``. Readers resolve
the newest version listed in the manifest, so they keep seeing the previous
version until the new one is complete. A rerun after a stop writes the
version again in a new folder and lists that one.

A job's tables follow from its outcomes, so the outcomes are written first
(``settled``) and read back: they are computed once, and all tables agree.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.schema import SCHEMAS
from seatledger.sources.tables import table_path

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType()), False),
        T.StructField("published_at", T.TimestampType(), False),
    ]
)


class ConcurrentPublish(RuntimeError):
    """Another job published a version under the same folder in the meantime."""


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def settled(outcomes: DataFrame, root: str) -> DataFrame:
    """Write outcomes to a new folder of ``root`` and read them back."""
    path = f"{root.rstrip('/')}/outcomes/{uuid.uuid4().hex}.parquet"
    outcomes.write.parquet(path)
    return outcomes.sparkSession.read.schema(outcomes.schema).parquet(path)


def publish(
    spark: SparkSession,
    root: str,
    version: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, list[str]] | None = None,
) -> str:
    """Write the given tables, then list the version with all its tables in the manifest.

    Every attempt writes to a folder of its own, so a rerun leaves files alone that
    readers have open. Tables that are not given stay as the version before has
    them; if another job has published meanwhile, this one fails instead of undoing
    its changes. ``partition_by`` optionally names partition columns per table.
    Returns the version string.
    """
    partition_by = partition_by or {}
    before = newest(spark, root)
    places = dict(before.tables) if before else {}
    folder = f"{root.rstrip('/')}/v={version}/{uuid.uuid4().hex}"
    for name, frame in tables.items():
        places[name] = f"{folder}/{name}.parquet"
        frame.write.partitionBy(*partition_by.get(name, [])).parquet(places[name])
    now = newest(spark, root)
    if now != before:
        raise ConcurrentPublish(f"version {now.version} was published under {root} while {version} was being written")
    _list(spark, root, version, places)
    return version


def _list(spark: SparkSession, root: str, version: str, places: Mapping[str, str]) -> None:
    marker = spark.createDataFrame([(version, dict(places), dt.datetime.now(dt.timezone.utc))], MANIFEST_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(manifest_path(root))


def branch(spark: SparkSession, root: str, work: str, names: Iterable[str], version: str | None = None) -> None:
    """Start a version history under ``work`` from tables of ``root``, without copying them.

    They are taken from the newest or the given version, or from the files of
    ``root`` where no version has them.
    """
    listed = version_tables(spark, root, version) or {}
    _list(spark, work, version or "start", {name: listed.get(name, table_path(root, name)) for name in names})


def release(spark: SparkSession, work: str, root: str, version: str, since: Row | None) -> None:
    """List the tables of the newest version under ``work`` as one version of ``root``, without copying them.

    Other tables stay as ``root`` has them. ``since`` is the entry that was newest in ``root`` when the work
    began; if another job has published there meanwhile, this one fails instead of undoing its changes.
    """
    now = newest(spark, root)
    if now != since:
        raise ConcurrentPublish(f"version {now.version} was published under {root} while {version} was being made")
    _list(spark, root, version, (dict(now.tables) if now else {}) | dict(newest(spark, work).tables))


def newest(spark: SparkSession, root: str, version: str | None = None) -> Row | None:
    """The manifest entry published last, of any version or of the given one."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(root))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if version is not None:
        manifest = manifest.where(F.col("version") == version)
    return manifest.orderBy(F.desc("published_at")).first()


def version_tables(spark: SparkSession, root: str, version: str | None = None) -> dict[str, str] | None:
    """Places of the tables that the newest or the given version lists; None where nothing is published."""
    entry = newest(spark, root, version)
    if entry is None and version is not None:
        raise FileNotFoundError(f"no complete version {version} under {root}")
    return entry and dict(entry.tables)


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the newest version under ``root``, by name; none where nothing is published."""
    entry = newest(spark, root)
    readers = {name: spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read for name in entry.tables} if entry else {}
    return {name: reader.parquet(entry.tables[name]) for name, reader in readers.items()}


def appended(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows that all versions together wrote to a table, or None if there is none yet."""
    if newest(spark, root) is None:
        return None
    place = F.col("tables")[table]
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(root))
    places = [row[0] for row in manifest.select(place).where(place.isNotNull()).distinct().collect()]
    return spark.read.parquet(*places) if places else None


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The version published last, or None when nothing is published yet."""
    entry = newest(spark, root)
    return entry and entry.version


def read_published(
    spark: SparkSession, root: str, table: str, version: str | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Read one table of the newest (or the given) complete version, with the given or its declared schema."""
    entry = newest(spark, root, version)
    if entry is None:
        raise FileNotFoundError(f"no complete version under {root}")
    schema = schema or SCHEMAS.get(table)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(entry.tables[table])
