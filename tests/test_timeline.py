"""The whole log applied in order, against a sequential model, and jobs that go on from published versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seatledger.operators import bookings
from seatledger.operators.reports import DEFAULT_AS_OF
from seatledger.plans import lifecycle
from seatledger.plans.common import snapshot

WHEN = dt.datetime(2026, 11, 1, 12, tzinfo=dt.timezone.utc)


def request(seq, action, user, **arguments):
    return {"seq": seq, "ts": WHEN + dt.timedelta(seconds=seq), "action": action, "user_id": user} | arguments


def test_a_freed_seat_is_booked_again_from_the_published_version(spark, tmp_path):
    # A made-up snapshot with one showtime of two seats.
    root = str(tmp_path)
    tables = {
        "app_user": [{"id": 7, "role": "customer"}, {"id": 8, "role": "customer"}],
        "showtime_seat": [{"id": 50 + i, "showtime_id": 1, "seat_id": i, "status": "available", "price_snapshot": None} for i in (1, 2)],
        "booking": [], "api_request": [request(1, "book", 7, showtime_id=1, seat_ids=[1, 2])],
    }

    def write(name, rows):
        from seatledger.schema import SCHEMAS

        full = [tuple(r.get(f) for f in SCHEMAS[name].fieldNames()) for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    for name, rows in tables.items():
        write(name, rows)
    assert [r.outcome for r in lifecycle.create_bookings(spark, root, root, "1").collect()] == ["created"]
    made = snapshot(spark, root)["booking"].first()
    write("api_request", [request(2, "cancel", 7, booking_id=made.id), request(3, "book", 8, showtime_id=1, seat_ids=[2])])
    assert [r.outcome for r in lifecycle.create_bookings(spark, root, root, "2").collect()] == ["already_booked"]
    assert [r.outcome for r in lifecycle.cancel_bookings(spark, root, root, "3").collect()] == ["cancelled"]
    assert [r.outcome for r in lifecycle.create_bookings(spark, root, root, "4").collect()] == ["created"]
    statuses = snapshot(spark, root)["booking"].orderBy("id").select("user_id", "status").collect()
    assert [tuple(r) for r in statuses] == [(7, "cancelled"), (8, "pending")]


def test_long_chains_of_shared_keys_are_grouped_in_few_rounds(spark, monkeypatch):
    rounds = []
    cut = bookings.cut_lineage
    monkeypatch.setattr(bookings, "cut_lineage", lambda frame: rounds.append(1) or cut(frame))
    ids = [(i * 389) % 1000 for i in range(1000)]
    edges = [(b, f"k{i + d}") for i, b in enumerate(ids) for d in (0, 1)] + [(5000, "other"), (5001, "other")]
    groups = bookings.link_groups(spark.createDataFrame(edges, "booking_id long, idempotency_key string")).collect()
    assert {r.booking_id: r.group for r in groups} == dict.fromkeys(range(1000), 0) | {5000: 5000, 5001: 5000}
    assert len(rounds) < 20


def test_competing_requests_leave_no_free_seat_unsold(spark):
    # Each request wants two neighbouring seats; the first come wins, so later ones depend on it in a chain.
    wanted = spark.range(40).select(F.col("id").alias("seq"), F.lit(WHEN).alias("ts"), F.explode(F.array("id", F.col("id") + 1)).alias("ssid"))
    assert sorted(r.seq for r in bookings.settle_claims(wanted).collect()) == list(range(0, 40, 2))
