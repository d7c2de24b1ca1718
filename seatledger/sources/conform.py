"""Bringing extracts of different schema generations to the current schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.schema import SCHEMAS


def conform_to(frame: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order; a column the extract lacks becomes null.

    Columns that exist keep their values untouched (no re-typing beyond the
    declared type, which they already have); nothing is de-duplicated.
    """
    have = set(frame.columns)
    return frame.select(
        [
            F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def conform_extracts(frames: list[DataFrame], table: str) -> DataFrame:
    """Union extracts of one table, old and new, under its current schema.

    An old booking extract that predates ``expires_at`` gets null there.
    """
    schema = SCHEMAS[table]
    return reduce(lambda a, b: a.unionByName(b), [conform_to(f, schema) for f in frames])
