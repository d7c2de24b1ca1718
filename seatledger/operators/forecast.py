"""Forecasting how many tickets a showtime will have sold when it starts.

Past showtimes tell two things: which share of its tickets a showtime has usually
sold so many hours ahead, and how much showtimes differ in tickets per seat. A
coming showtime's own sales are weighed against the overall rate accordingly
(demand per seat is taken as gamma-distributed, sales as Poisson): far ahead the
overall rate decides, shortly before the start its own sales do.
"""

from __future__ import annotations

import datetime as dt
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.session import cut_lineage
from seatledger.sources.tables import Tables, claims

AS_OF = dt.datetime(2026, 10, 18, tzinfo=dt.timezone.utc)
#: Sales further ahead count as made so many hours ahead, which bounds the booking curve.
HORIZON = 90 * 24


class BookingCurve(NamedTuple):
    """What past showtimes tell about coming ones."""

    rate: float  # tickets per seat
    weight: float  # how many seats' worth of own sales weigh as much as the overall rate
    sold_ahead: list[float]  # share of tickets sold at least 0, 1, ... hours ahead


def _sales(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Per showtime: starts_at, seats, sold (before ``as_of``), final (also before its start), and tickets by hours ahead."""
    booked = claims(t["booking"].where(F.col("created_at") < F.lit(as_of))).select("claim_id", "showtime_seat_id")
    seats = t["showtime_seat"].select(F.col("id").alias("showtime_seat_id"), "showtime_id")
    tickets = (
        t["ticket"].where(F.col("issued_at") < F.lit(as_of)).select(F.col("booking_seat_id").alias("claim_id"), "issued_at")
        .join(booked, "claim_id").join(seats, "showtime_seat_id")
    )
    showtimes = t["showtime"].select(F.col("id").alias("showtime_id"), "starts_at")
    ahead = F.floor((F.unix_timestamp("starts_at") - F.unix_timestamp("issued_at")) / 3600)
    hourly = (
        tickets.join(showtimes, "showtime_id")
        .groupBy("showtime_id", F.greatest(F.lit(-1), F.least(ahead, F.lit(HORIZON))).cast("int").alias("hours"))
        .agg(F.count("*").alias("tickets"))
    )
    sold = hourly.groupBy("showtime_id").agg(
        F.sum("tickets").alias("sold"),
        F.sum(F.when(F.col("hours") >= 0, F.col("tickets")).otherwise(0)).alias("final"),
        F.collect_list(F.struct("hours", "tickets")).alias("hourly"),
    )
    return (
        showtimes.join(seats.groupBy("showtime_id").agg(F.count("*").alias("seats")), "showtime_id", "left")
        .join(sold, "showtime_id", "left").fillna(0, ["seats", "sold", "final"])
    )


def fit(past: DataFrame) -> BookingCurve:
    """Learn from the sales of past showtimes. Only sums and one number per hour go to the driver."""
    rate = F.col("final") / F.col("seats")
    sums = past.where("seats > 0").agg(
        (F.sum("final") / F.sum("seats")).alias("rate"),
        F.var_samp(rate).alias("spread"), F.avg(rate / F.col("seats")).alias("noise"),
    ).first()
    hourly = past.select(F.explode("hourly").alias("h")).where("h.hours >= 0").groupBy("h.hours").agg(F.sum("h.tickets"))
    tickets = dict(map(tuple, hourly.collect()))
    total, left, ahead = sum(tickets.values()) or 1, 0, []
    for hours in range(HORIZON, -1, -1):
        left += tickets.get(hours, 0)
        ahead.append(left / total)
    # What the showtimes' rates differ by beyond chance. Without such a difference, the overall rate holds for all.
    spread = (sums.spread or 0.0) - (sums.noise or 0.0)
    known = sums.rate and spread > 0 and math.isfinite(spread)
    return BookingCurve(sums.rate or 0.0, sums.rate / spread if known else 1e9, ahead[::-1])


def attendance(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Showtimes from ``as_of`` on: showtime_id, seats, sold, expected_tickets.

    Uses only bookings and tickets made before ``as_of``, and no status. A ticket without
    a claim counts for no showtime. At least the tickets already sold are
    expected; a showtime without seats expects no more than those.
    """
    sales = cut_lineage(_sales(t, as_of))
    curve = fit(sales.where(F.col("starts_at") < F.lit(as_of)))
    ahead = F.split(F.lit(",".join(f"{share:.9g}" for share in curve.sold_ahead)), ",").cast("array<double>")
    hours = F.ceil((F.unix_timestamp("starts_at") - F.unix_timestamp(F.lit(as_of))) / 3600)
    share = F.get(ahead, F.least(hours, F.lit(HORIZON)).cast("int"))
    demand = (F.lit(curve.rate * curve.weight) + F.col("sold")) / (F.lit(curve.weight) + F.col("seats") * share)
    expected = F.col("sold") + F.col("seats") * (1 - share) * demand
    return sales.where(F.col("starts_at") >= F.lit(as_of)).select(
        "showtime_id", "seats", "sold",
        F.greatest(F.col("sold"), F.least(F.col("seats"), expected)).cast("double").alias("expected_tickets"),
    )
