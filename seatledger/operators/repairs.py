"""Repairs that make seat claims, seat statuses and tickets agree again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.sources.tables import claims


def booking_repairs(booking: DataFrame, showtime_seat: DataFrame, ticket: DataFrame) -> DataFrame:
    """The repairs a snapshot needs, as (change, row_id).

    claim_cancelled: active claims of cancelled or expired bookings, and all but
    the smallest claim id of several on one seat. seat_booked and seat_freed: seats
    whose status differs from what the claims left say. ticket_issued: claims left
    in confirmed bookings that have no ticket.
    """
    active = claims(booking).where(F.col("claim_status") == "active")
    closed = F.coalesce(F.col("booking_status").isin("cancelled", "expired"), F.lit(False))
    live = active.where(~closed)
    # One claim of every seat stays, so seats can be judged before the others are cancelled.
    seats = live.where("showtime_seat_id is not null").groupBy("showtime_seat_id").agg(
        F.min("claim_id").alias("kept"), F.max("claim_id").alias("last")
    )
    extra = live.join(seats.where("last > kept"), "showtime_seat_id").where("claim_id > kept").select("claim_id")
    status = (
        showtime_seat.select("id", "status").join(seats, F.col("id") == F.col("showtime_seat_id"), "left")
        .withColumn("right", F.when(F.col("showtime_seat_id").isNull(), "available").otherwise("booked"))
        .where(~F.col("status").eqNullSafe(F.col("right")))
    )
    unticketed = (
        live.where(F.col("booking_status") == "confirmed").join(extra, "claim_id", "left_anti")
        .join(ticket.select(F.col("booking_seat_id").alias("claim_id")), "claim_id", "left_anti")
    )

    def change(name: str, rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.lit(name).alias("change"), F.col(key).alias("row_id"))

    return (
        change("claim_cancelled", active.where(closed).select("claim_id").union(extra), "claim_id")
        .union(change("ticket_issued", unticketed, "claim_id"))
        .union(status.select(F.when(F.col("right") == "booked", "seat_booked").otherwise("seat_freed"), "id"))
    )


def cancel_claims(booking: DataFrame, cancelled: DataFrame) -> DataFrame:
    """booking with the listed claims (column id) set to cancelled."""
    hit = (
        claims(booking).join(cancelled.select(F.col("id").alias("claim_id")), "claim_id", "left_semi")
        .groupBy(F.col("booking_id").alias("id")).agg(F.collect_set("claim_id").alias("hit"))
    )
    changed = F.transform(
        "booking_seats",
        lambda c: F.when(F.array_contains("hit", c["id"]), c.withField("status", F.lit("cancelled"))).otherwise(c),
    )
    return (
        booking.join(hit, "id", "left")
        .withColumn("booking_seats", F.when(F.col("hit").isNull(), F.col("booking_seats")).otherwise(changed))
        .select(booking.columns)
    )
