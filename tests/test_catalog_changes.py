"""Catalog updates and deletions, refunds and repairs, with the tables they publish."""

import datetime as dt
import os

import pytest

from seatledger.operators import catalog
from seatledger.plans import lifecycle
from seatledger.plans.common import snapshot
from seatledger.schema import SCHEMAS, TABLES
from seatledger.sources.publish import read_published
from seatledger.sources.requests import well_formed
from tests import models
from tests.conftest import duck_for

START = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _write(spark, root, **tables):
    """Small made-up tables; those not given are empty."""
    for name in TABLES:
        rows = [{f.name: row.get(f.name) for f in SCHEMAS[name]} for row in tables.get(name, [])]
        frame = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMAS[name])
        frame.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _made_up(spark, root):
    """Two cinemas whose requests free names, halls and movies for later requests."""
    requests = [
        ("patch_hall", {"hall_id": 1, "fields": {"name": "B"}}),  # held by hall 2
        ("patch_hall", {"hall_id": 2, "fields": {"name": "C"}}),
        ("patch_hall", {"hall_id": 1, "fields": {"name": "B"}}),  # free by now
        ("patch_hall", {"hall_id": 3, "fields": {"name": "B"}}),  # in another cinema
        ("patch_hall", {"hall_id": 4, "fields": {"name": "D"}}),  # its stored capacity is 0
        ("patch_hall", {"hall_id": 4, "fields": {"capacity": 5}}),
        ("patch_hall", {"hall_id": 4, "fields": {"name": "D"}}),
        ("patch_movie", {"movie_id": 1, "fields": {"title": "x" * 256}}),
        ("patch_movie", {"movie_id": 1, "fields": {"genre": "Noir"}}),
        ("patch_movie", {"movie_id": 1}),
        ("patch_cinema", {"cinema_id": 1, "fields": {"city": "Oslo"}}),
        ("patch_cinema", {"cinema_id": 1, "fields": {"city": "Rome"}, "user_id": 2}),
        ("patch_cinema", {"cinema_id": 9, "fields": {"city": "Rome"}}),
        ("delete_movie", {"movie_id": 1}),  # showtime 1 is left
        ("delete_cinema", {"cinema_id": 1}),
        ("delete_hall", {"hall_id": 2}),
        ("delete_showtime", {"showtime_id": 2}),  # claimed
        ("delete_showtime", {"showtime_id": 1}),
        ("delete_showtime", {"showtime_id": 1}),
        ("delete_movie", {"movie_id": 1}),
        ("delete_cinema", {"cinema_id": 1}),
        ("delete_hall", {"hall_id": 1}),  # went with its cinema
        ("delete_hall", {"hall_id": 3}),
        ("delete_movie", {"movie_id": 2}),
        ("delete_cinema", {"cinema_id": 2}),
    ]
    return _write(
        spark, root,
        app_user=[{"id": 1, "role": "admin"}, {"id": 2, "role": "customer"}],
        cinema=[{"id": 1, "name": "North", "city": "Bern"}, {"id": 2, "name": "South", "city": "Bern"}],
        cinema_manager=[{"id": 1, "user_id": 1, "cinema_id": 1}],
        hall=[
            {"id": i, "cinema_id": c, "name": n, "capacity": k}
            for i, c, n, k in [(1, 1, "A", 2), (2, 1, "B", 2), (3, 2, "A", 2), (4, 1, "E", 0)]
        ],
        seat=[{"id": i, "hall_id": h} for i, h in [(1, 1), (2, 1), (3, 2), (4, 3)]],
        movie=[{"id": i, "title": "M", "duration_minutes": 90} for i in (1, 2)],
        showtime=[{"id": 1, "movie_id": 1, "hall_id": 1}, {"id": 2, "movie_id": 2, "hall_id": 3}],
        showtime_seat=[{"id": i, "showtime_id": s, "seat_id": i} for i, s in [(1, 1), (2, 1), (4, 2)]],
        booking=[{"id": 1, "user_id": 2, "status": "cancelled", "booking_seats": [(1, 4, "cancelled")]}],
        api_request=[
            {"seq": i, "ts": START, "user_id": 1, "action": action, **more,
             "fields": tuple(more.get("fields", {}).get(f.name) for f in SCHEMAS["api_request"]["fields"].dataType)}
            for i, (action, more) in enumerate(requests)
        ],
    )


@pytest.fixture(params=["sf0.001", "odd", "made up"])
def root(request, spark, data_dir, tmp_path):
    return _made_up(spark, str(tmp_path / "in")) if request.param == "made up" else os.path.join(data_dir, request.param)


def test_patches_match_a_sequential_model(spark, root, tmp_path):
    out = str(tmp_path / "out")
    got = {r.seq: r.outcome for r in lifecycle.patch_catalog_rows(spark, root, out).collect()}
    want, tables = models.patch_catalog_rows(duck_for(root))
    assert got == want
    for name, rows in tables.items():
        found = {r.id: {k: v for k, v in r.asDict().items() if k != "created_at"} for r in read_published(spark, out, name).collect()}
        assert found == {i: {k: v for k, v in row.items() if k != "created_at"} for i, row in rows.items()}


def test_deletions_match_a_sequential_model(spark, root, tmp_path):
    out = str(tmp_path / "out")
    got = {r.seq: (r.outcome, r.rows_removed) for r in lifecycle.delete_catalog_rows(spark, root, out).collect()}
    want, left = models.delete_catalog_rows(duck_for(root))
    assert got == want
    for name, ids in left.items():
        assert {r.id for r in read_published(spark, out, name).select("id").collect()} == ids


def test_refunds_happen_once(spark, tmp_path):
    paid = {"booking_id": 1, "amount": None, "status": "succeeded"}
    root = _write(
        spark, str(tmp_path / "in"),
        booking=[{"id": 1, "user_id": 7, "status": "expired"}, {"id": 2, "user_id": 7, "status": "confirmed"}],
        payment=[
            {"id": 1, **paid, "provider_ref": "made-up-1"}, {"id": 1, **paid, "provider_ref": "made-up-1"},
            {"id": 2, **paid}, {"id": 3, **paid, "status": "failed", "provider_ref": "made-up-3"},
            {"id": 4, **paid, "booking_id": 2, "provider_ref": "made-up-4"},
            {"id": 5, **paid, "booking_id": 9, "provider_ref": "made-up-5"},
        ],
    )
    out = str(tmp_path / "out")
    first = lifecycle.refund_cancelled_bookings(spark, root, out)
    assert {(r.payment_id, r.user_id, r.outcome) for r in first.collect()} == {(1, 7, "refunded"), (2, 7, "no_reference")}
    after = read_published(spark, out, "payment")
    assert sorted((r.id, r.status) for r in after.collect()) == [
        (1, "refunded"), (1, "refunded"), (2, "succeeded"), (3, "failed"), (4, "succeeded"), (5, "succeeded")
    ]
    spark.read.parquet(f"{root}/booking.parquet").write.parquet(str(tmp_path / "again/booking.parquet"))
    after.write.parquet(str(tmp_path / "again/payment.parquet"))
    again = lifecycle.refund_cancelled_bookings(spark, str(tmp_path / "again"))
    assert [(r.payment_id, r.outcome) for r in again.collect()] == [(2, "no_reference")]


def test_repairs_of_a_made_up_snapshot(spark, tmp_path):
    root = _write(
        spark, str(tmp_path / "in"),
        booking=[
            {"id": 1, "status": "confirmed", "booking_seats": [(12, 1, "active"), (13, None, "active")]},
            {"id": 2, "status": "pending", "booking_seats": [(11, 1, "active")]},
            {"id": 3, "status": "expired", "booking_seats": [(10, 1, "active"), (14, 2, "active")]},
        ],
        showtime_seat=[{"id": 1, "status": "available"}, {"id": 2, "status": "booked"}, {"id": 3, "status": "available"}],
        ticket=[{"id": 1, "booking_seat_id": 99, "qr_code": "TKT-0123456789AB"}],
    )
    got = lifecycle.repair_booking_state(spark, root)
    assert {tuple(r) for r in got.collect()} == {
        ("claim_cancelled", 10), ("claim_cancelled", 14), ("claim_cancelled", 12),
        ("ticket_issued", 13), ("seat_booked", 1), ("seat_freed", 2),
    }


def test_new_catalog_rows_read_the_request_log_once(spark, sf001, capsys):
    t = snapshot(spark, sf001)
    requests = well_formed(t["api_request"], "create_cinema", "create_hall", "create_movie")
    capsys.readouterr()
    catalog.append_catalog_rows(requests, t["app_user"], t["cinema"], t["hall"], 100).explain()
    assert "api_request" not in capsys.readouterr().out
