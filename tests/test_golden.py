"""Edge cases on small rows built by the tests (including odd rows)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from seatledger.operators import bookings, catalog
from seatledger.operators.folds import ordered_fold
from seatledger.schema import SCHEMAS

T0 = dt.datetime(2026, 11, 1, 10, 0, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _requests(spark, rows):
    schema = SCHEMAS["api_request"]
    full = []
    for seq, ts, user, action, showtime, seat_ids in rows:
        full.append((seq, ts, user, action, showtime, None, seat_ids) + (None,) * 11)
    return spark.createDataFrame(full, schema)


def _showtime_seats(spark, showtime, seats_, booked=()):
    return spark.createDataFrame(
        [(showtime * 100 + s, showtime, s, "booked" if s in booked else "available", Decimal("10.00"))
         for s in seats_],
        SCHEMAS["showtime_seat"],
    )


def test_rejected_bookings_take_no_seats(spark):
    users = spark.createDataFrame([(7, "u", "u@x", "h", "customer", T0)], SCHEMAS["app_user"])
    reqs = _requests(spark, [
        (1, at(0), 7, "book", 1, [1, 2]),
        (2, at(1), 7, "book", 1, [2, 3]),
        (3, at(2), 7, "book", 1, [3]),
        (4, at(3), 7, "book", 1, [4, 4]),
        (5, at(4), 7, "book", 1, []),
        (6, at(5), 8, "book", 1, [5]),
        (7, at(6), 7, "book", 1, [9]),
        (8, at(7), 7, "book", 1, [8]),
    ])
    ss = _showtime_seats(spark, 1, range(1, 10), booked={9})
    # Seat 8 is claimed, though its status says available; the claim on seat 1 was cancelled.
    claims = [(1, 108, "active"), (2, 101, "cancelled")]
    stored = spark.createDataFrame([(1, 7, None, "confirmed", Decimal("10.00"), None, T0, claims)], SCHEMAS["booking"])
    got = {r.seq: r.outcome for r in bookings.create_bookings(reqs, users, ss, stored).collect()}
    assert got == {
        1: "created", 2: "already_booked", 3: "created", 4: "seats_not_found",
        5: "created", 6: "unknown_user", 7: "already_booked", 8: "already_booked",
    }


def test_schedule_rejected_requests_block_nothing(spark):
    admin = spark.createDataFrame([(1, "a", "a@x", "h", "admin", T0)], SCHEMAS["app_user"])
    movie = spark.createDataFrame([(5, "m", 90, None, None)], SCHEMAS["movie"])
    hall = spark.createDataFrame([(3, 1, "h", 2)], SCHEMAS["hall"])
    seat = spark.createDataFrame([(1, 3, "A", 1, 1), (2, 3, "A", 2, 1)], SCHEMAS["seat"])
    stored = spark.createDataFrame([], SCHEMAS["showtime"])
    day = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    h = lambda n: day + dt.timedelta(hours=n)
    rows = [
        (1, at(0), 1, "create_showtime", 5, 3, h(10), h(12)),
        (2, at(1), 1, "create_showtime", 5, 3, h(11), h(13)),
        (3, at(2), 1, "create_showtime", 5, 3, h(12.5), h(14)),
        (4, at(3), 1, "create_showtime", 5, 3, h(20), h(19)),
        (5, at(4), 2, "create_showtime", 5, 3, h(30), h(31)),
    ]
    reqs = spark.createDataFrame(
        [(s, t, u, a, None, None, None, None, None, None, None, None, None, hid, mid, st, en, None)
         for s, t, u, a, mid, hid, st, en in rows],
        SCHEMAS["api_request"],
    )
    got = {r.seq: (r.outcome, r.seats_created)
           for r in catalog.schedule_showtimes(reqs, admin, movie, hall, seat, stored).collect()}
    assert got == {1: ("created", 2), 2: ("overlap", 0), 3: ("created", 2), 4: ("invalid", 0), 5: ("forbidden", 0)}


def test_fold_refuses_unsorted_input_is_never_needed(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("k"), F.lit(T0).alias("ts"), (5000 - F.col("id")).alias("seq")
    )

    def step(key, batches):
        import pandas as pd
        for b in batches:
            yield pd.DataFrame({"seq": b["seq"].to_numpy()})

    assert ordered_fold(df, ["k"], step, "seq long").count() == 5000


def test_catalog_rows_duplicates_and_new_cinemas(spark):
    users = spark.createDataFrame(
        [(1, "a", "a@x", "h", "admin", T0), (2, "c", "c@x", "h", "customer", T0)], SCHEMAS["app_user"]
    )
    cinema = spark.createDataFrame([(10, "Old", "City", None, T0)], SCHEMAS["cinema"])
    hall = spark.createDataFrame([(5, 10, "Hall 1", 50)], SCHEMAS["hall"])

    def req(seq, user, action, cinema_id=None, **fields):
        f = {k: None for k in ("name", "email", "password_hash", "role", "city", "address", "capacity",
                               "title", "duration_minutes", "genre", "release_year")}
        f.update(fields)
        return (seq, at(seq), user, action, None, None, None, None, None, None, None, None,
                cinema_id, None, None, None, None, tuple(f.values()))

    reqs = spark.createDataFrame([
        req(1, 1, "create_hall", 10, name="Hall 1", capacity=40),   # name taken in its cinema
        req(2, 1, "create_hall", 10, name="Hall 2", capacity=40),
        req(3, 1, "create_hall", 10, name="Hall 2", capacity=60),   # taken by the request before
        req(4, 1, "create_cinema", name="New", city="Town"),         # gets id 10 + 1 + 4 = 15
        req(5, 1, "create_hall", 15, name="Main", capacity=90),      # its cinema was created above
        req(6, 1, "create_hall", 16, name="Main", capacity=90),      # no such cinema
        req(7, 2, "create_movie", title="T", duration_minutes=90),   # customer
        req(8, 1, "create_movie", title="T", duration_minutes=0),
        req(9, 1, "create_hall", 10, name="Hall 3", capacity=0),
    ], SCHEMAS["api_request"])
    got = {r.seq: r.outcome for r in catalog.append_catalog_rows(reqs, users, cinema, hall, 10).collect()}
    assert got == {1: "duplicate", 2: "created", 3: "duplicate", 4: "created", 5: "created",
                   6: "invalid", 7: "forbidden", 8: "invalid", 9: "invalid"}
