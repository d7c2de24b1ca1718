"""Boundary cases of intervals, wait quantiles, payment steps and publishing."""

import datetime as dt
import os
import tempfile
from seatledger.operators.intervals import interval_pairs
from seatledger.sources.publish import latest_version, publish, read_published

MIDNIGHT = dt.datetime(2026, 11, 2)


def test_overlaps_within_a_second_after_midnight_and_over_many_days(spark):
    def at(**shift):
        return MIDNIGHT + dt.timedelta(**shift)

    rows = [
        (1, 7, at(hours=-2), at(milliseconds=500)),
        (2, 7, at(milliseconds=200), at(hours=2)),
        (3, 7, at(days=-30), at(days=30)),
        (4, 7, at(hours=2), at(hours=3)),
        (5, 8, at(hours=-2), at(hours=2)),
    ]
    frame = spark.createDataFrame(rows, "id long, hall_id long, starts_at timestamp, ends_at timestamp")
    found = {(r.a_id, r.b_id) for r in interval_pairs(frame, frame, ["hall_id"]).collect() if r.a_id < r.b_id}
    assert found == {(1, 2), (1, 3), (2, 3), (3, 4)}


def test_every_table_is_readable_from_the_latest_version(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="published-"), "out")
    assert latest_version(spark, root) is None
    one, two = spark.range(3).toDF("x"), spark.range(5).toDF("x")
    publish(spark, root, "v9", {"first": one, "second": one})
    publish(spark, root, "v10", {"second": two})
    assert latest_version(spark, root) == "v10"
    assert read_published(spark, root, "first").count() == 3
    held = read_published(spark, root, "second")
    publish(spark, root, "v10", {"second": one})
    assert held.count() == 5
    assert read_published(spark, root, "second").count() == 3
    assert read_published(spark, root, "second", "v9").count() == 3
