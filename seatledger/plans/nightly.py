"""The nightly close: the maintenance jobs in turn, published as one version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.reports import DEFAULT_AS_OF
from seatledger.plans import lifecycle, reports
from seatledger.session import prepare, shared_folder
from seatledger.sources.publish import branch, newest, release

_TABLES = ("booking", "showtime_seat", "payment", "payment_event", "ticket", "showtime", "movie", "hall", "cinema")


def nightly_close(
    spark: SparkSession, root: str, out_root: str | None = None, version: str = "1", secret: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF, start: str | None = None,
) -> DataFrame:
    """Repair the snapshot, settle payments, expire and refund bookings, and refresh occupancy.

    Each job works on what the ones before it left, so a paid booking is confirmed
    before it could expire, and a charge that the provider has refunded isn't refunded again.
    ``start`` names the published version to begin with, by default the newest. The jobs
    publish to a working folder; readers of ``out_root`` see only the last state. A run
    that stops leaves nothing there, so the next one refunds and tickets nothing twice.

    One row per job: position, job, row_count (the rows it returned).
    """
    prepare(spark)
    out_root = out_root or shared_folder(spark, "nightly-close")
    since = newest(spark, out_root)
    work = shared_folder(spark, "nightly-close-steps")
    branch(spark, root, work, _TABLES, start)
    rows = [
        lifecycle.repair_booking_state(spark, work, work, "repaired", secret, as_of).count(),
        lifecycle.sync_payment_status(spark, work, work, "synced").count(),
        lifecycle.confirm_paid_bookings(spark, work, work, "confirmed", secret, as_of).count(),
        lifecycle.sweep_expired_bookings(spark, work, work, "swept", as_of).count(),
        lifecycle.refund_cancelled_bookings(spark, work, work, "refunded").count(),
        reports.refresh_occupancy(spark, work, work, "occupancy").count(),
    ]
    release(spark, work, out_root, version, since)
    jobs = (
        "repair_booking_state", "sync_payment_status", "confirm_paid_bookings", "sweep_expired_bookings",
        "refund_cancelled_bookings", "refresh_occupancy",
    )
    return spark.createDataFrame(
        [(i, job, count) for i, (job, count) in enumerate(zip(jobs, rows), 1)], "position int, job string, row_count bigint"
    )
