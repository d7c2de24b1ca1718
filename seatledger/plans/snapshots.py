"""Snapshot jobs: loading extracts, cleaning the request log, publishing versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.operators.changes import CHANGES, row_changes
from seatledger.schema import SCHEMAS, TABLES
from seatledger.session import prepare, shared_folder
from seatledger.sources import requests as request_log
from seatledger.sources.publish import publish, read_published, settled, version_tables
from seatledger.sources.tables import dealt_out, read_table, read_table_strict, table_path


def load_snapshot(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Read every table strictly, drop exact repeated rows and publish one complete version.

    A file whose columns or types differ from the declared schema fails the job.
    Returns rows read and written per table. Without an ``out_root`` the version
    goes to a new folder under the shared checkpoint folder.
    """
    prepare(spark)
    out_root = out_root or shared_folder(spark, "snapshot")
    tables = {name: read_table_strict(spark, root, name) for name in TABLES}
    publish(
        spark, out_root, version,
        {name: dealt_out(rows, rows.columns, rows.count()).distinct() for name, rows in tables.items()},
    )

    def counted(name: str) -> DataFrame:
        read = tables[name].agg(F.count(F.lit(1)).alias("rows_read"))
        written = read_published(spark, out_root, name, version).agg(F.count(F.lit(1)).alias("rows_written"))
        return read.crossJoin(written).select(F.lit(name).alias("table_name"), "rows_read", "rows_written")

    return reduce(DataFrame.unionByName, [counted(name) for name in TABLES])


def clean_request_log(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Publish the well-formed requests and the quarantine together; one row per seq tells which is which."""
    prepare(spark)
    out_root = out_root or shared_folder(spark, "request-log")
    classified = settled(request_log.classify_requests(read_table(spark, root, "api_request")), out_root)
    valid = F.col("reason").isNull()
    publish(
        spark, out_root, version,
        {"api_request": classified.where(valid).drop("reason"), "quarantine": classified.where(~valid)},
    )
    return classified.select("seq", "ts", "action", valid.alias("valid"), "reason")


def snapshot_changes(
    spark: SparkSession, old_root: str, new_root: str, old_version: str | None = None, new_version: str | None = None
) -> DataFrame:
    """Every row that differs between two snapshots: table_name, row_id, change, changed_columns.

    Without a version, a folder's newest one is taken, or its plain files where
    nothing is published. Only tables that a version has rewritten are read.
    """
    prepare(spark)
    old, new = version_tables(spark, old_root, old_version), version_tables(spark, new_root, new_version)
    rewritten = TABLES if old is None and new is None else {**(old or {}), **(new or {})}
    found = [spark.createDataFrame([], CHANGES)]
    for name in TABLES:
        places = [(old or {}).get(name, table_path(old_root, name)), (new or {}).get(name, table_path(new_root, name))]
        if name in rewritten and places[0] != places[1]:
            before, after = (spark.read.schema(SCHEMAS[name]).parquet(place) for place in places)
            found.append(row_changes(before, after).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


LOAD_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_written"
    for name in TABLES
)

CLEAN_REQUEST_LOG_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_request),
m AS (
  SELECT seq, ts, action,
    CASE
      WHEN action IS NULL OR action NOT IN ('register', 'create_cinema', 'patch_cinema', 'create_hall',
        'patch_hall', 'create_movie', 'patch_movie', 'create_showtime', 'delete_cinema', 'delete_hall',
        'delete_movie', 'delete_showtime', 'hold', 'release', 'join', 'leave', 'admit', 'book',
        'cancel', 'pay') THEN 'unknown_action'
      WHEN action = 'register' AND (fields.name IS NULL OR fields.email IS NULL OR fields.password_hash IS NULL)
        THEN 'missing_argument'
      WHEN action <> 'register' AND user_id IS NULL THEN 'missing_argument'
      WHEN action = 'create_cinema' AND (fields.name IS NULL OR fields.city IS NULL) THEN 'missing_argument'
      WHEN action = 'create_hall' AND (cinema_id IS NULL OR fields.name IS NULL OR fields.capacity IS NULL)
        THEN 'missing_argument'
      WHEN action = 'create_movie' AND (fields.title IS NULL OR fields.duration_minutes IS NULL)
        THEN 'missing_argument'
      WHEN action = 'create_showtime' AND (movie_id IS NULL OR hall_id IS NULL OR starts_at IS NULL
        OR ends_at IS NULL) THEN 'missing_argument'
      WHEN action IN ('patch_cinema', 'delete_cinema') AND cinema_id IS NULL THEN 'missing_argument'
      WHEN action IN ('patch_hall', 'delete_hall') AND hall_id IS NULL THEN 'missing_argument'
      WHEN action IN ('patch_movie', 'delete_movie') AND movie_id IS NULL THEN 'missing_argument'
      WHEN action = 'delete_showtime' AND showtime_id IS NULL THEN 'missing_argument'
      WHEN action IN ('hold', 'release') AND (showtime_id IS NULL OR seat_id IS NULL) THEN 'missing_argument'
      WHEN action IN ('join', 'leave', 'admit') AND showtime_id IS NULL THEN 'missing_argument'
      WHEN action = 'book' AND (showtime_id IS NULL OR seat_ids IS NULL) THEN 'missing_argument'
      WHEN action = 'cancel' AND booking_id IS NULL THEN 'missing_argument'
      WHEN action = 'pay' AND (booking_id IS NULL OR idempotency_key IS NULL OR approved IS NULL)
        THEN 'missing_argument'
    END AS reason
  FROM r
)
SELECT seq, ts, action, reason IS NULL AS valid, reason FROM m
"""
