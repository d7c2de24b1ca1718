"""Lookups: published views, key lookups and the owner-only booking views.

Request-driven lookups are joins from the request rows to the snapshot, so a
batch of any size costs one shuffle per join instead of one query per call.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def public_user_view(app_user: DataFrame) -> DataFrame:
    """Users with their published columns only; the password hash never leaves."""
    return app_user.select("id", "name", "email", "role", "created_at")


def lookup_users(register_requests: DataFrame, app_user: DataFrame) -> DataFrame:
    """Exact, case- and blank-sensitive email lookup of registration requests."""
    users = app_user.select(F.col("email").alias("_email"), F.col("id").alias("user_id")).where(
        F.col("_email").isNotNull()
    )
    return (
        register_requests.where(F.col("fields.email").isNotNull())
        .select("seq", F.col("fields.email").alias("email"))
        .join(users, F.col("email") == F.col("_email"), "left")
        .select("seq", "email", "user_id", F.col("user_id").isNotNull().alias("found"))
    )


def list_children(
    cinema: DataFrame,
    hall: DataFrame,
    seat: DataFrame,
    showtime: DataFrame,
    cinema_ids: DataFrame | None = None,
    hall_ids: DataFrame | None = None,
) -> DataFrame:
    """Halls of the listed cinemas; seats and showtimes of the listed halls.

    ``cinema_ids`` / ``hall_ids`` are one-column DataFrames of ids (column
    ``id``), or None for every cinema or hall. Listed ids must exist.
    """
    cinemas = cinema.select("id") if cinema_ids is None else cinema_ids.select("id").distinct().join(
        cinema.select("id"), "id", "left_semi"
    )
    halls = hall.select("id") if hall_ids is None else hall_ids.select("id").distinct().join(
        hall.select("id"), "id", "left_semi"
    )

    def kids(parent_kind, parents, child_kind, children, fk):
        return children.select(F.col(fk).alias("parent_id"), F.col("id").alias("child_id")).join(
            parents.select(F.col("id").alias("parent_id")), "parent_id", "left_semi"
        ).select(
            F.lit(parent_kind).alias("parent_kind"),
            "parent_id",
            F.lit(child_kind).alias("child_kind"),
            "child_id",
        )

    parts = [
        kids("cinema", cinemas, "hall", hall, "cinema_id"),
        kids("hall", halls, "seat", seat, "hall_id"),
        kids("hall", halls, "showtime", showtime, "hall_id"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _owned(requests: DataFrame, booking: DataFrame, columns: list[str]) -> DataFrame:
    """Requests joined to the booking they name, only when the caller owns it."""
    b = booking.select(
        F.col("id").alias("_bid"), F.col("user_id").alias("_owner"), *columns
    )
    return requests.join(
        b,
        (F.col("booking_id") == F.col("_bid")) & (F.col("user_id") == F.col("_owner")),
        "left",
    )


def booking_details(pay_requests: DataFrame, booking: DataFrame) -> DataFrame:
    """The booking each request names, with all claims ordered by claim id.

    Another user's booking is reported as not found.
    """
    j = _owned(
        pay_requests.select("seq", "user_id", "booking_id"),
        booking,
        ["status", "total_price", "expires_at", "created_at", "booking_seats"],
    )
    return j.select(
        "seq",
        "booking_id",
        F.when(F.col("_bid").isNull(), F.lit("not_found")).otherwise(F.lit("found")).alias("outcome"),
        "status",
        "total_price",
        "expires_at",
        "created_at",
        F.array_sort("booking_seats", lambda a, b: F.when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0)).alias(
            "booking_seats"
        ),
    )


def booking_tickets(pay_requests: DataFrame, booking: DataFrame, ticket: DataFrame) -> DataFrame:
    """Tickets of the named booking for its owner, only when it is confirmed.

    One row per ticket of an active claim; a request with no ticket to show
    gives one row with null ticket columns.
    """
    j = _owned(
        pay_requests.select("seq", "user_id", "booking_id"),
        booking,
        ["status", F.col("booking_seats").alias("_claims")],
    )
    outcome = (
        F.when(F.col("_bid").isNull(), F.lit("not_found"))
        .when(F.col("status") != "confirmed", F.lit("not_confirmed"))
        .when(F.col("status").isNull(), F.lit("not_confirmed"))
        .otherwise(F.lit("ok"))
    )
    judged = j.select(
        "seq",
        "booking_id",
        outcome.alias("outcome"),
        F.when(
            outcome == "ok",
            F.transform(F.filter("_claims", lambda c: c["status"] == "active"), lambda c: c["id"]),
        ).alias("_active"),
    )
    claims = judged.where(F.col("outcome") == "ok").select(
        "seq", F.explode("_active").alias("booking_seat_id")
    )
    tickets = ticket.select(
        F.col("id").alias("ticket_id"), "booking_seat_id", "qr_code", "issued_at"
    )
    found = claims.join(tickets, "booking_seat_id")
    return (
        judged.select("seq", "booking_id", "outcome")
        .join(found, "seq", "left")
        .select("seq", "booking_id", "outcome", "ticket_id", "booking_seat_id", "qr_code", "issued_at")
    )


def match_stored_payment_keys(pay_requests: DataFrame, payment: DataFrame) -> DataFrame:
    """Each request's idempotency key matched exactly against stored payments."""
    stored = payment.select(
        F.col("idempotency_key").alias("_key"),
        F.col("id").alias("stored_payment_id"),
        F.col("booking_id").alias("stored_booking_id"),
        F.col("status").alias("stored_status"),
    ).dropDuplicates()
    return (
        pay_requests.where(F.col("idempotency_key").isNotNull())
        .select("seq", "idempotency_key")
        .join(stored, F.col("idempotency_key") == F.col("_key"), "left")
        .select(
            "seq",
            "idempotency_key",
            "stored_payment_id",
            "stored_booking_id",
            "stored_status",
            F.col("stored_payment_id").isNotNull().alias("replay"),
        )
    )
