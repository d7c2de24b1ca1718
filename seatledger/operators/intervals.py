"""Interval overlap joins on half-open ranges [starts_at, ends_at).

Spark has no range-join strategy, and joining on the equality key alone would
pair every showtime of a hall with every other. Intervals are therefore
expanded into the UTC days they cover and joined on (key, day); a pair is kept
only in the day of the later start, which both intervals cover, so it appears
once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _day(micros: Column) -> Column:
    return F.floor(micros / DAY_MICROS)


def _prefixed(frame: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    return frame.select([F.col(c) if c in keep else F.col(c).alias(f"{prefix}{c}") for c in frame.columns])


def _intersects() -> Column:
    return (F.col("a_starts_at") < F.col("b_ends_at")) & (F.col("b_starts_at") < F.col("a_ends_at"))


def interval_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Every (left row, right row) with equal ``keys`` whose intervals intersect.

    Both frames need ``starts_at`` and ``ends_at``; empty or reversed
    intervals match nothing. Left columns come out prefixed ``a_``, right
    columns ``b_`` (the keys unprefixed).
    """
    def by_day(frame: DataFrame, prefix: str) -> DataFrame:
        valid = frame.where(F.col("starts_at").isNotNull() & (F.col("ends_at") > F.col("starts_at")))
        # The end is exclusive, to the microsecond.
        days = F.sequence(_day(F.unix_micros("starts_at")), _day(F.unix_micros("ends_at") - 1))
        return _prefixed(valid.withColumn("_d", F.explode(days)), prefix, keys + ["_d"])

    return (
        by_day(left, "a_").join(by_day(right, "b_"), keys + ["_d"])
        .where(_intersects())
        .where(F.col("_d") == _day(F.unix_micros(F.greatest("a_starts_at", "b_starts_at"))))
        .drop("_d")
    )
