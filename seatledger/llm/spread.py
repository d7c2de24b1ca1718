"""Dealing rows out to tasks: key ranges in order, and joins with very frequent keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALLEST = -(1 << 63)


def partitions(df: DataFrame) -> int:
    """Tasks per shuffle, as the session sets them for its cluster."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_part(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` lie below the key, by binary search."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= F.lit(cuts[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(cuts))


def cut_points(df: DataFrame, key: Column, parts: int) -> list[int]:
    """At most ``parts - 1`` ascending keys that cut the rows into about equal parts."""
    if parts < 2:
        return []
    found = df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    return sorted(set(found or []))


def join_frequent(left: DataFrame, right: DataFrame, key: str, weight: str, total: int, spread: Column) -> DataFrame:
    """Left join on a text key of which a few values may hold most rows of ``left``.

    ``right`` has one row per key, and in ``weight`` the number of left rows with
    it, out of ``total``. Keys with over a thousandth of the rows are fewer than a
    thousand, so they are broadcast; rows with them are then dealt out by
    ``spread`` instead of by their key. No key may start with a NUL character.
    """
    columns = [c for c in right.columns if c != key]
    often = F.col(weight) * 1000 > F.lit(total)
    top = right.where(often).select(F.col(key).alias("_top"), F.struct(*columns).alias("_found"))
    rest = right.where(~often).select(F.col(key).alias("_rest"), F.struct(*columns).alias("_other"))
    apart = F.concat(F.lit("\0"), F.xxhash64(spread).cast("string"))
    matched = left.join(F.broadcast(top), F.col(key) == F.col("_top"), "left").withColumn(
        "_key", F.when(F.col("_top").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(apart)
    )
    value = F.coalesce("_found", "_other")
    return matched.join(rest, F.col("_key") == F.col("_rest"), "left").select(
        *left.columns, *[value[c].alias(c) for c in columns]
    )
