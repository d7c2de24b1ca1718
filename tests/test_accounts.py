"""Merging duplicate accounts, and the differences that it leaves between snapshots."""

import datetime as dt
import os

import pytest

from seatledger.operators.accounts import duplicate_accounts, merged_tables
from seatledger.operators.changes import row_changes
from seatledger.plans import lifecycle, snapshots
from seatledger.schema import SCHEMAS
from seatledger.sources.publish import branch
from seatledger.sources.tables import Tables

NOW = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _tables(spark):
    # People and bookings made up for the test.
    emails = {
        1: ("ana@x.org", "customer"), 2: (" ANA@x.org ", "customer"), 3: ("Ana@X.org", "admin"), 4: ("ána@x.org", "customer"),
        5: ("ΝΙΚΟΣ@x.org", "customer"), 6: ("νικος@x.org", "customer"), 7: ("a.na@x.org", "customer"), 8: ("aNa@x.org", "customer"),
        9: ("m@x.org", "theater_manager"), 10: ("M@x.org", "theater_manager"),
    }
    users = [(i, f"user {i}", email, "-", role, NOW) for i, (email, role) in emails.items()]
    bookings = [(i, user, None, "pending", None, None, NOW, []) for i, user in enumerate([1, 2, 2, 3, 8, None], 1)]
    managers = [(1, 10, 7), (2, 9, 7), (3, 10, 8)]
    frames = {"app_user": users, "booking": bookings, "cinema_manager": managers}
    return Tables(spark, **{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()})


def test_accounts_of_one_person_are_merged(spark):
    t = _tables(spark)
    merged = duplicate_accounts(t["app_user"], t["booking"])
    assert sorted(map(tuple, merged.collect())) == [(2, 1, 2), (6, 5, 0), (8, 1, 1), (10, 9, 0)]
    after = merged_tables(merged, t)
    assert sorted(r.id for r in after["app_user"].collect()) == [1, 3, 4, 5, 7, 9]
    assert {r.id: r.user_id for r in after["booking"].collect()} == {1: 1, 2: 1, 3: 1, 4: 3, 5: 1, 6: None}
    assert sorted(map(tuple, after["cinema_manager"].collect())) == [(1, 9, 7), (3, 9, 8)]
    assert duplicate_accounts(after["app_user"], after["booking"]).isEmpty()


def test_row_changes(spark):
    schema = "id long, name string, tags array<struct<a:int,b:string>>, amount int"
    old = [(1, "x", [(1, None)], 1), (1, "x", [(1, None)], 1), (2, "x", None, 1), (3, "x", [(1, "a"), (2, "b")], None), (4, "x", [], 1)]
    new = [(1, "x", [(1, None)], 1), (2, "X", [], 1), (3, "x", [(2, "b"), (1, "a")], 0), (5, None, None, None)]
    a, b = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    there = {(r.row_id, r.change, tuple(r.changed_columns or ())) for r in row_changes(a, b).collect()}
    assert there == {(2, "changed", ("name", "tags")), (3, "changed", ("amount", "tags")), (4, "removed", ()), (5, "added", ())}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {(r.row_id, swapped[r.change], tuple(r.changed_columns or ())) for r in row_changes(b, a).collect()}
    assert back == there
    assert row_changes(a, a).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_between_versions_follow_the_jobs(spark, data_dir, tmp_path, folder):
    root, out = os.path.join(data_dir, folder), str(tmp_path / "versions")
    branch(spark, root, out, ("booking", "showtime_seat", "api_request", "app_user", "cinema_manager"))
    assert snapshots.snapshot_changes(spark, root, out).isEmpty()
    cancelled = lifecycle.cancel_bookings(spark, out, out, "cancelled").where("outcome = 'cancelled'")
    changes = snapshots.snapshot_changes(spark, out, out, "start", "cancelled").collect()
    ids = {r.row_id for r in changes if r.table_name == "booking" and "status" in r.changed_columns}
    assert ids == {r.booking_id for r in cancelled.collect()}
    assert {r.table_name for r in changes} <= {"booking", "showtime_seat"}
    removed = {r.removed_user_id for r in lifecycle.merge_duplicate_accounts(spark, out, out, "merged").collect()}
    changes = snapshots.snapshot_changes(spark, out, out, "cancelled").collect()
    assert {r.row_id for r in changes if r.table_name == "app_user" and r.change == "removed"} == removed
    assert all(r.changed_columns == ["user_id"] for r in changes if r.table_name == "booking")
    assert lifecycle.merge_duplicate_accounts(spark, out).isEmpty()
