"""Differences between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGES = "table_name string, row_id bigint, change string, changed_columns array<string>"


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that were added, removed or changed: row_id, change, changed_columns.

    Both tables have the same columns; the first one identifies a row, and copies of a
    row count once. Values compare exactly: two nulls are equal, and lists are if
    all their elements are, in order. ``changed_columns`` is in alphabetical order, and null
    for added and removed rows.
    """
    key, *others = old.columns

    def rows(table: DataFrame, side: str) -> DataFrame:
        return table.dropDuplicates([key]).select(F.col(key).alias(f"{side}_id"), F.struct(*table.columns).alias(side))

    both = rows(old, "old").join(rows(new, "new"), F.col("old_id").eqNullSafe(F.col("new_id")), "full")
    differing = F.array_compact(
        F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in sorted(others)])
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.size(differing) > 0, "changed")
    )
    return (
        both.select(F.coalesce("old_id", "new_id").alias("row_id"), change.alias("change"), differing.alias("differing"))
        .where("change is not null")
        .select("row_id", "change", F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns"))
    )
