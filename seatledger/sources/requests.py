"""The API request log: de-duplication and well-formedness.

Each row of ``api_request`` is one API call, in arrival order ``seq``; a row
may be delivered twice with the same ``seq``. A request is well formed when its
action is one of the documented actions and every argument that action needs is
present. Malformed requests are kept apart in a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The documented request actions and the arguments each one needs (besides the
# caller's user_id, which every action except register needs).
REQUIRED_ARGUMENTS: dict[str, tuple[str, ...]] = {
    "register": ("fields.name", "fields.email", "fields.password_hash"),
    "create_cinema": ("fields.name", "fields.city"),
    "patch_cinema": ("cinema_id",),
    "create_hall": ("cinema_id", "fields.name", "fields.capacity"),
    "patch_hall": ("hall_id",),
    "create_movie": ("fields.title", "fields.duration_minutes"),
    "patch_movie": ("movie_id",),
    "create_showtime": ("movie_id", "hall_id", "starts_at", "ends_at"),
    "delete_cinema": ("cinema_id",),
    "delete_hall": ("hall_id",),
    "delete_movie": ("movie_id",),
    "delete_showtime": ("showtime_id",),
    "hold": ("showtime_id", "seat_id"),
    "release": ("showtime_id", "seat_id"),
    "join": ("showtime_id",),
    "leave": ("showtime_id",),
    "admit": ("showtime_id",),
    "book": ("showtime_id", "seat_ids"),
    "cancel": ("booking_id",),
    "pay": ("booking_id", "idempotency_key", "approved"),
}

ACTIONS: tuple[str, ...] = tuple(REQUIRED_ARGUMENTS)


def _missing(action: str) -> Column:
    needed = list(REQUIRED_ARGUMENTS[action])
    if action != "register":
        needed.append("user_id")
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in needed])


def reason_column() -> Column:
    """'unknown_action', 'missing_argument' or null for a well-formed request."""
    missing = reduce(
        lambda acc, a: acc.when(F.col("action") == a, _missing(a)),
        ACTIONS[1:],
        F.when(F.col("action") == ACTIONS[0], _missing(ACTIONS[0])),
    )
    return (
        F.when(~F.col("action").isin(*ACTIONS) | F.col("action").isNull(), F.lit("unknown_action"))
        .when(missing, F.lit("missing_argument"))
        .otherwise(F.lit(None).cast("string"))
    )


def distinct_requests(api_request: DataFrame) -> DataFrame:
    """One row per seq. Rows sharing a seq are identical copies."""
    return api_request.dropDuplicates(["seq"])


def classify_requests(api_request: DataFrame) -> DataFrame:
    """Every distinct request with its ``reason`` (null when well formed)."""
    return distinct_requests(api_request).withColumn("reason", reason_column())


def clean_request_log(api_request: DataFrame) -> DataFrame:
    """Per seq: seq, ts, action, valid, reason."""
    return classify_requests(api_request).select(
        "seq", "ts", "action", F.col("reason").isNull().alias("valid"), "reason"
    )


def well_formed_copies(api_request: DataFrame, *actions: str) -> DataFrame:
    """Rows of well-formed requests, optionally only of the given actions; a request may have several copies."""
    rows = api_request
    if actions:
        rows = rows.where(F.col("action").isin(*actions))
    return rows.where(reason_column().isNull())


def well_formed(api_request: DataFrame, *actions: str) -> DataFrame:
    """Well-formed requests, one per seq, optionally only of the given actions.

    All filters run before de-duplication (copies are alike), so the action filter
    reaches the Parquet scan, and only columns that the caller uses are shuffled by seq.
    """
    return distinct_requests(well_formed_copies(api_request, *actions))


def quarantined(api_request: DataFrame) -> DataFrame:
    """Malformed requests, one per seq, with their reason."""
    return classify_requests(api_request).where(F.col("reason").isNotNull())
