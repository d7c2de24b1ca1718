"""Reading the extract and the request log with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one table's Parquet data under a snapshot root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of a table, typed by its declared schema and unordered.

    The declared schema avoids a footer scan for inference and lets Catalyst
    prune columns and push filters into the Parquet reader.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(
            _strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True
        )
    return dtype


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the table's declared schema."""


def read_table_strict(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table and fail if the file's own schema differs from the declared one.

    Only Parquet footers are read to compare; values are never coerced.
    """
    path = table_path(root, name)
    found = _strip_nullability(spark.read.parquet(path).schema)
    declared = _strip_nullability(SCHEMAS[name])
    if found != declared:
        raise SchemaMismatch(
            f"{path}: expected {declared.simpleString()}, found {found.simpleString()}"
        )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def claims(booking: DataFrame) -> DataFrame:
    """The seat claims nested in bookings, one row per claim.

    Columns: claim_id, booking_id, showtime_seat_id, claim_status and the
    booking's user_id, status (as booking_status), total_price, created_at.
    Exploding is a narrow, per-row step, so it never shuffles.
    """
    return booking.select(
        F.col("id").alias("booking_id"),
        F.col("user_id"),
        F.col("status").alias("booking_status"),
        F.col("total_price"),
        F.col("created_at"),
        F.explode("booking_seats").alias("c"),
    ).select(
        F.col("c.id").alias("claim_id"),
        "booking_id",
        F.col("c.showtime_seat_id").alias("showtime_seat_id"),
        F.col("c.status").alias("claim_status"),
        "user_id",
        "booking_status",
        "total_price",
        "created_at",
    )


#: Rows of a table that a task groups by a nearly unique key.
GROUPED_ROWS = 500_000


def dealt_out(frame: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """A table of so many rows, dealt out by keys that hardly repeat, for grouping by them.

    Spark would first group the rows of each file, which saves nothing here and holds
    nearly all of them in memory. Dealt out first, a task holds about ``GROUPED_ROWS``.
    """
    parts = rows // GROUPED_ROWS + 1
    return frame.repartition(parts, *keys) if parts > 1 else frame


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Payments with exact repeated rows (overlapping extracts) removed."""
    return payment.dropDuplicates()


class Tables:
    """Lazy name -> DataFrame access to one snapshot's tables.

    Operators take a ``Tables`` (or any object with ``t["name"]``) so they can
    run on files under a root or on DataFrames built in memory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy where the given tables replace (or add to) these ones."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, **merged)
