"""Shared plumbing for named jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from seatledger.session import prepare
from seatledger.sources.publish import published_tables
from seatledger.sources.tables import Tables


def snapshot(spark: SparkSession, root: str) -> Tables:
    """Prepare the session and open the snapshot stored under ``root``.

    Where versions have been published under ``root``, tables come from the newest
    one, so a job can go on from what another job left. Tables that no version has
    are the files of ``root`` itself.
    """
    prepare(spark)
    return Tables(spark, root, **published_tables(spark, root))
