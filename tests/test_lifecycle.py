"""Lifecycle jobs against sequential models, on the sample tables and the odd copy."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from seatledger.operators import bookings
from seatledger.operators.reports import DEFAULT_AS_OF
from seatledger.plans import lifecycle, reports
from seatledger.plans.common import snapshot
from seatledger.schema import SCHEMAS
from seatledger.sources.publish import read_published
from tests import models
from tests.conftest import duck_for

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck_for(root)


def test_create_bookings(spark, case):
    root, con = case
    got = {r.seq: (r.outcome, r.total_price, r.showtime_seat_ids) for r in lifecycle.create_bookings(spark, root).collect()}
    want = models.create_bookings(con)
    assert set(got) == set(want)
    for seq, (outcome, total, ids) in want.items():
        g = got[seq]
        assert g[0] == outcome, seq
        if outcome == "created":
            assert g[1] == total and list(g[2]) == ids, seq
        else:
            assert g[1] is None and g[2] is None


def test_cancel_bookings(spark, case):
    root, con = case
    got = {r.seq: (r.outcome, r.released_seats) for r in lifecycle.cancel_bookings(spark, root).collect()}
    assert got == models.cancel_bookings(con)


def test_apply_payments(spark, case):
    root, con = case
    got = {r.seq: (r.outcome, r.amount, r.confirmed) for r in lifecycle.apply_payments(spark, root).collect()}
    assert got == models.apply_payments(con)


def test_register_users(spark, case):
    root, con = case
    got = {r.seq: (r.outcome, r.role) for r in lifecycle.register_users(spark, root).collect()}
    assert got == models.register_users(con)


def test_schedule_showtimes(spark, case):
    root, con = case
    got = {r.seq: (r.outcome, r.seats_created) for r in lifecycle.schedule_showtimes(spark, root).collect()}
    assert got == models.schedule_showtimes(con)


def test_new_seats_get_ids_where_ids_are_large(spark, tmp_path):
    """Extracts of several systems are kept apart by large offsets in all their ids."""
    big = 9_900_000_000
    at = dt.datetime(2026, 11, 20, 18, tzinfo=dt.timezone.utc)
    show = {"action": "create_showtime", "ts": at, "user_id": big, "movie_id": 1, "starts_at": at}
    tables = {
        "app_user": [{"id": big, "role": "admin"}],
        "movie": [{"id": 1}],
        "hall": [{"id": big + 1}, {"id": big + 2}],
        "seat": [{"id": big + i, "hall_id": big + 1 + i // 3, "seat_type_id": 1} for i in range(5)],
        "seat_type": [{"id": 1, "price": Decimal("9.50")}],
        "showtime": [{"id": big, "movie_id": 1, "hall_id": big + 1, "starts_at": at, "ends_at": at}],
        "showtime_seat": [{"id": big, "showtime_id": big, "seat_id": big, "status": "booked"}],
        "api_request": [
            show | {"seq": big + i, "hall_id": big + 1 + i % 2, "starts_at": at + i * HOUR, "ends_at": at + (i + 1) * HOUR} for i in range(4)
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = str(tmp_path / "out")
    created = lifecycle.schedule_showtimes(spark, str(tmp_path), out).collect()
    assert [r.seats_created for r in sorted(created)] == [3, 2, 3, 2]
    seats = read_published(spark, out, "showtime_seat").collect()
    assert len({r.id for r in seats}) == len({(r.showtime_id, r.seat_id) for r in seats}) == len(seats) == 11


def test_sweep_is_idempotent(spark, sf01, tmp_path):
    from seatledger.sources.publish import read_published
    from seatledger.operators import bookings
    from seatledger.operators.reports import DEFAULT_AS_OF

    out = str(tmp_path / "snap")
    first = lifecycle.sweep_expired_bookings(spark, sf01).count()
    assert first > 0
    lifecycle.sweep_expired_bookings(spark, sf01, out, "v1")
    again = bookings.sweep_expired(
        read_published(spark, out, "booking"), read_published(spark, out, "showtime_seat"), DEFAULT_AS_OF
    )
    assert again.count() == 0


def test_append_catalog_rows(spark, case):
    root, con = case
    got = {r.seq: (r.action, r.outcome) for r in lifecycle.append_catalog_rows(spark, root).collect()}
    assert got == models.append_catalog_rows(con)


def test_sync_payment_status(spark, case, tmp_path):
    root, con = case
    rows = lifecycle.sync_payment_status(spark, root, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == models.sync_payment_status(con)
    now = snapshot(spark, str(tmp_path))
    again = bookings.reported_statuses(now["payment"], spark.read.parquet(f"{root}/payment_event.parquet"))
    assert again.where("outcome = 'updated'").count() == 0


@pytest.mark.parametrize("viewer", ["admin", "manager", "idle manager", "customer"])
def test_reports_show_a_viewer_only_their_cinemas(spark, sf001, viewer):
    con = duck_for(sf001)
    managed = "SELECT user_id FROM cinema_manager"
    who = {
        "admin": "role = 'admin'", "manager": f"role = 'theater_manager' AND id IN ({managed})",
        "idle manager": f"role = 'theater_manager' AND id NOT IN ({managed})", "customer": "role = 'customer'",
    }
    found = con.execute(f"SELECT min(id) FROM app_user WHERE {who[viewer]}").fetchone()[0]
    if found is None:
        pytest.skip(f"no {viewer} in the sample")
    seen = {r[0] for r in con.execute("SELECT cinema_id FROM cinema_manager WHERE user_id = ?", [found]).fetchall()}
    everything = reports.sales_by_cinema(spark, sf001).collect()
    expected = [r for r in everything if viewer == "admin" or viewer == "manager" and r.cinema_id in seen]
    assert sorted(reports.sales_by_cinema(spark, sf001, found).collect()) == sorted(expected)


def test_confirmations_and_sweeps_follow_the_stored_rows(spark, case):
    root, con = case
    paid = {r[0] for r in con.execute("SELECT booking_id FROM payment WHERE status = 'succeeded'").fetchall()}
    confirmed, expired = {}, {}
    for b in models._table(con, "booking").values():
        active = [c["showtime_seat_id"] for c in b["booking_seats"] or [] if c and c["status"] == "active"]
        if b["status"] == "pending" and b["id"] in paid:
            confirmed[b["id"]] = ("confirmed" if active else "no_active_seats", len(active))
        if b["status"] == "pending" and b["expires_at"] is not None and b["expires_at"] < DEFAULT_AS_OF:
            expired[b["id"]] = len(active)
    rows = lifecycle.confirm_paid_bookings(spark, root).collect()
    assert {r.booking_id: (r.outcome, r.tickets_issued) for r in rows} == confirmed
    assert {r.booking_id: r.claims_cancelled for r in lifecycle.sweep_expired_bookings(spark, root).collect()} == expired
