"""Declared schemas of the operational tables and the request log.

Every table is read with these schemas rather than inferred ones. Ids are
``bigint``, money is ``decimal(10,2)``, timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()
MONEY = T.DecimalType(10, 2)
BOOL = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLAIM = _struct(("id", ID), ("showtime_seat_id", ID), ("status", STR))

REQUEST_FIELDS = _struct(
    ("name", STR),
    ("email", STR),
    ("password_hash", STR),
    ("role", STR),
    ("city", STR),
    ("address", STR),
    ("capacity", INT),
    ("title", STR),
    ("duration_minutes", INT),
    ("genre", STR),
    ("release_year", INT),
)

SCHEMAS: dict[str, T.StructType] = {
    "cinema": _struct(
        ("id", ID), ("name", STR), ("city", STR), ("address", STR), ("created_at", TS)
    ),
    "hall": _struct(("id", ID), ("cinema_id", ID), ("name", STR), ("capacity", INT)),
    "seat": _struct(
        ("id", ID),
        ("hall_id", ID),
        ("row_label", STR),
        ("seat_number", INT),
        ("seat_type_id", ID),
    ),
    "movie": _struct(
        ("id", ID),
        ("title", STR),
        ("duration_minutes", INT),
        ("genre", STR),
        ("release_year", INT),
    ),
    "showtime": _struct(
        ("id", ID), ("movie_id", ID), ("hall_id", ID), ("starts_at", TS), ("ends_at", TS)
    ),
    "app_user": _struct(
        ("id", ID),
        ("name", STR),
        ("email", STR),
        ("password_hash", STR),
        ("role", STR),
        ("created_at", TS),
    ),
    "cinema_manager": _struct(("id", ID), ("user_id", ID), ("cinema_id", ID)),
    "showtime_seat": _struct(
        ("id", ID),
        ("showtime_id", ID),
        ("seat_id", ID),
        ("status", STR),
        ("price_snapshot", MONEY),
    ),
    "booking": _struct(
        ("id", ID),
        ("user_id", ID),
        ("discount_id", ID),
        ("status", STR),
        ("total_price", MONEY),
        ("expires_at", TS),
        ("created_at", TS),
        ("booking_seats", T.ArrayType(CLAIM, True)),
    ),
    "payment": _struct(
        ("id", ID),
        ("booking_id", ID),
        ("amount", MONEY),
        ("status", STR),
        ("idempotency_key", STR),
        ("provider_ref", STR),
        ("created_at", TS),
    ),
    "ticket": _struct(
        ("id", ID), ("booking_seat_id", ID), ("qr_code", STR), ("issued_at", TS)
    ),
    "api_request": _struct(
        ("seq", ID),
        ("ts", TS),
        ("user_id", ID),
        ("action", STR),
        ("showtime_id", ID),
        ("seat_id", ID),
        ("seat_ids", T.ArrayType(ID, True)),
        ("booking_id", ID),
        ("idempotency_key", STR),
        ("approved", BOOL),
        ("provider_ref", STR),
        ("batch_size", INT),
        ("cinema_id", ID),
        ("hall_id", ID),
        ("movie_id", ID),
        ("starts_at", TS),
        ("ends_at", TS),
        ("fields", REQUEST_FIELDS),
    ),
}

# The tables of a snapshot version: the database extract and the log of requests made against it.
TABLES: tuple[str, ...] = tuple(SCHEMAS)
EXTRACT_TABLES: tuple[str, ...] = tuple(n for n in SCHEMAS if n != "api_request")

# Kept beside the snapshots: the price list, the payment provider's reports, and
# payments for bookings that were only requested in the log.
SCHEMAS |= {
    "seat_type": _struct(("id", ID), ("name", STR), ("price", MONEY)),
    "payment_event": _struct(("id", ID), ("payment_id", ID), ("status", STR), ("occurred_at", TS)),
    "checkout": _struct(
        ("seq", ID), ("ts", TS), ("user_id", ID), ("book_seq", ID), ("idempotency_key", STR), ("approved", BOOL),
        ("provider_ref", STR),
    ),
}

# Status and role values of the operational schema's check constraints.
ROLES = ("customer", "theater_manager", "admin")
STAFF_ROLES = ("admin", "theater_manager")
SHOWTIME_SEAT_STATUSES = ("available", "booked")
BOOKING_STATUSES = ("pending", "confirmed", "cancelled", "expired")
CLAIM_STATUSES = ("active", "cancelled")
PAYMENT_STATUSES = ("pending", "processing", "succeeded", "failed", "refunded")
