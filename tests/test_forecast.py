"""The attendance forecast: bounds, blindness to later events, and error against a plain guess."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seatledger.operators.forecast import AS_OF, attendance
from seatledger.sources.tables import Tables, claims


def _rows(df):
    return {r.showtime_id: (r.seats, r.sold, round(r.expected_tickets, 6)) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_events_change_nothing(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    rows = _rows(attendance(t))
    assert len(rows) == t["showtime"].where(F.col("starts_at") >= F.lit(AS_OF)).count()
    assert all(expected >= sold for _, sold, expected in rows.values())
    known = t.with_tables(
        booking=t["booking"].where(F.col("created_at") < F.lit(AS_OF)).withColumn("status", F.lit("expired")),
        ticket=t["ticket"].where(F.col("issued_at") < F.lit(AS_OF)),
        showtime_seat=t["showtime_seat"].withColumn("status", F.lit("available")),
    )
    assert _rows(attendance(known)) == rows


def test_without_any_sales_none_are_expected(spark, sf001):
    t = Tables(spark, sf001)
    rows = _rows(attendance(t.with_tables(ticket=t["ticket"].limit(0))))
    assert rows and all((sold, expected) == (0, 0.0) for _, sold, expected in rows.values())


def test_error_is_well_below_a_plain_guess(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    seats = t["showtime_seat"].groupBy("showtime_id").agg(F.count("*").alias("all_seats"))
    tickets = (
        t["ticket"].join(claims(t["booking"]), F.col("booking_seat_id") == F.col("claim_id"))
        .join(t["showtime_seat"].select(F.col("id").alias("showtime_seat_id"), "showtime_id"), "showtime_seat_id")
        .join(t["showtime"].select(F.col("id").alias("showtime_id"), "starts_at"), "showtime_id").where("issued_at < starts_at")
        .groupBy("showtime_id").agg(F.count("*").alias("tickets"))
    )
    actual = t["showtime"].select(F.col("id").alias("showtime_id"), "starts_at").join(seats, "showtime_id").join(
        tickets, "showtime_id", "left"
    ).fillna(0, ["tickets"])
    rate = actual.where(F.col("starts_at") < F.lit(AS_OF)).agg(F.sum("tickets") / F.sum("all_seats")).first()[0]
    until = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    errors = attendance(t).join(actual.where(F.col("starts_at") < F.lit(until)), "showtime_id").agg(
        F.count("*"), F.sum(F.abs(F.col("expected_tickets") - F.col("tickets"))),
        F.sum(F.abs(F.col("all_seats") * F.lit(rate) - F.col("tickets"))),
    ).first()
    assert errors[0] >= 100
    assert errors[1] <= 0.75 * errors[2]
