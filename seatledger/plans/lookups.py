"""Lookup and seat-request jobs over one snapshot and its request log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.operators import lookups, seats
from seatledger.plans.common import snapshot
from seatledger.sources.requests import distinct_requests, well_formed


def public_user_view(spark: SparkSession, root: str) -> DataFrame:
    """Users without their password hashes."""
    return lookups.public_user_view(snapshot(spark, root)["app_user"])


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    """Registration emails looked up among existing users."""
    t = snapshot(spark, root)
    registers = distinct_requests(t["api_request"].where(F.col("action") == "register"))
    return lookups.lookup_users(registers, t["app_user"])


def _id_frame(spark: SparkSession, ids: Iterable[int] | None) -> DataFrame | None:
    if ids is None:
        return None
    return spark.createDataFrame([(int(i),) for i in ids], "id bigint")


def list_children(
    spark: SparkSession,
    root: str,
    cinema_ids: Iterable[int] | None = None,
    hall_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Halls of cinemas; seats and showtimes of halls (default: all of them)."""
    t = snapshot(spark, root)
    return lookups.list_children(
        t["cinema"], t["hall"], t["seat"], t["showtime"],
        _id_frame(spark, cinema_ids), _id_frame(spark, hall_ids),
    )


def booking_details(spark: SparkSession, root: str) -> DataFrame:
    """The booking each pay request names, for its owner only."""
    t = snapshot(spark, root)
    return lookups.booking_details(well_formed(t["api_request"], "pay"), t["booking"])


def booking_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets of the booking each pay request names, for confirmed owned bookings."""
    t = snapshot(spark, root)
    return lookups.booking_tickets(well_formed(t["api_request"], "pay"), t["booking"], t["ticket"])


def match_stored_payment_keys(spark: SparkSession, root: str) -> DataFrame:
    """Pay requests whose idempotency key is already in the payment ledger."""
    t = snapshot(spark, root)
    return lookups.match_stored_payment_keys(well_formed(t["api_request"], "pay"), t["payment"])


def check_seat_requests(spark: SparkSession, root: str) -> DataFrame:
    """Missing and booked seats of every booking request."""
    t = snapshot(spark, root)
    return seats.check_seat_requests(well_formed(t["api_request"], "book"), t["showtime_seat"])


def booking_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact price of every booking request."""
    t = snapshot(spark, root)
    return seats.booking_totals(well_formed(t["api_request"], "book"), t["showtime_seat"])


def first_claim_wins(spark: SparkSession, root: str) -> DataFrame:
    """Winners among competing single-seat requests."""
    t = snapshot(spark, root)
    return seats.first_claim_wins(
        well_formed(t["api_request"], "book"), t["showtime_seat"], t["booking"]
    )


def current_seat_prices(t) -> DataFrame:
    """Price per seat type, as new showtimes copy it: seat_type_id, price."""
    return t["seat_type"].select(F.col("id").alias("seat_type_id"), "price")


def generate_seat_inventory(
    spark: SparkSession,
    root: str,
    showtime_ids: Iterable[int] | None = None,
    prices: Mapping[int, object] | None = None,
) -> DataFrame:
    """Fresh inventory rows for showtimes (default: every showtime)."""
    t = snapshot(spark, root)
    showtimes = t["showtime"]
    if showtime_ids is not None:
        showtimes = showtimes.join(_id_frame(spark, showtime_ids), "id", "left_semi")
    if prices is None:
        price_frame = current_seat_prices(t)
    else:
        price_frame = spark.createDataFrame(
            [(int(k), v) for k, v in prices.items()], "seat_type_id bigint, price decimal(10,2)"
        )
    return seats.generate_seat_inventory(showtimes, t["seat"], price_frame)


_PAY = """(SELECT DISTINCT ON (seq) * FROM api_request
           WHERE action = 'pay' AND user_id IS NOT NULL AND booking_id IS NOT NULL
             AND idempotency_key IS NOT NULL AND approved IS NOT NULL)"""
_BOOK = """(SELECT DISTINCT ON (seq) * FROM api_request
            WHERE action = 'book' AND user_id IS NOT NULL AND showtime_id IS NOT NULL
              AND seat_ids IS NOT NULL)"""

PUBLIC_USER_VIEW_SQL = "SELECT id, name, email, role, created_at FROM app_user"

LOOKUP_USERS_SQL = """
SELECT r.seq, r.fields.email AS email, u.id AS user_id, u.id IS NOT NULL AS found
FROM (SELECT DISTINCT ON (seq) * FROM api_request WHERE action = 'register') r
LEFT JOIN app_user u ON u.email = r.fields.email
WHERE r.fields.email IS NOT NULL
"""

LIST_CHILDREN_SQL = """
SELECT 'cinema' AS parent_kind, h.cinema_id AS parent_id, 'hall' AS child_kind, h.id AS child_id
FROM hall h WHERE h.cinema_id IN (SELECT id FROM cinema)
UNION ALL
SELECT 'hall', s.hall_id, 'seat', s.id FROM seat s WHERE s.hall_id IN (SELECT id FROM hall)
UNION ALL
SELECT 'hall', st.hall_id, 'showtime', st.id FROM showtime st WHERE st.hall_id IN (SELECT id FROM hall)
"""

BOOKING_DETAILS_SQL = f"""
SELECT r.seq, r.booking_id, CASE WHEN b.id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       b.status, b.total_price, b.expires_at, b.created_at,
       list_sort(b.booking_seats) AS booking_seats
FROM {_PAY} r LEFT JOIN booking b ON b.id = r.booking_id AND b.user_id = r.user_id
"""

BOOKING_TICKETS_SQL = f"""
WITH j AS (
  SELECT r.seq, r.booking_id, b.booking_seats,
         CASE WHEN b.id IS NULL THEN 'not_found' WHEN b.status IS DISTINCT FROM 'confirmed' THEN 'not_confirmed'
              ELSE 'ok' END AS outcome
  FROM {_PAY} r LEFT JOIN booking b ON b.id = r.booking_id AND b.user_id = r.user_id
),
t AS (
  SELECT j.seq, tk.id AS ticket_id, tk.booking_seat_id, tk.qr_code, tk.issued_at
  FROM (SELECT seq, unnest(booking_seats) AS c FROM j WHERE outcome = 'ok') x
  JOIN ticket tk ON tk.booking_seat_id = x.c.id
  JOIN j ON j.seq = x.seq
  WHERE x.c.status = 'active'
)
SELECT j.seq, j.booking_id, j.outcome, t.ticket_id, t.booking_seat_id, t.qr_code, t.issued_at
FROM j LEFT JOIN t ON t.seq = j.seq
"""

MATCH_STORED_PAYMENT_KEYS_SQL = f"""
SELECT r.seq, r.idempotency_key, p.id AS stored_payment_id, p.booking_id AS stored_booking_id,
       p.status AS stored_status, p.id IS NOT NULL AS replay
FROM {_PAY} r LEFT JOIN (SELECT DISTINCT * FROM payment) p ON p.idempotency_key = r.idempotency_key
"""

_MATCHED = f"""
req AS {_BOOK},
wanted AS (SELECT DISTINCT seq, showtime_id, unnest(seat_ids) AS seat_id FROM req),
m AS (SELECT w.seq, ss.id, ss.seat_id, ss.status, ss.price_snapshot
      FROM wanted w JOIN showtime_seat ss ON ss.showtime_id = w.showtime_id AND ss.seat_id = w.seat_id),
agg AS (SELECT seq, count(*) AS n, sum(price_snapshot) AS total,
               list_sort(list(DISTINCT seat_id) FILTER (WHERE status = 'booked')) AS booked,
               list(DISTINCT seat_id) AS found
        FROM m GROUP BY seq)
"""

BOOKING_TOTALS_SQL = f"""
WITH {_MATCHED}
SELECT req.seq, CAST(coalesce(agg.total, 0) AS DECIMAL(10,2)) AS total_price
FROM req LEFT JOIN agg ON agg.seq = req.seq
"""

CHECK_SEAT_REQUESTS_SQL = f"""
WITH {_MATCHED}
SELECT req.seq, req.showtime_id,
       CASE WHEN coalesce(agg.n, 0) < len(req.seat_ids) THEN 'seats_not_found'
            WHEN len(coalesce(agg.booked, [])) > 0 THEN 'already_booked' ELSE 'ok' END AS outcome,
       list_filter(req.seat_ids, lambda x: NOT list_contains(coalesce(agg.found, []), x)) AS missing_seat_ids,
       coalesce(agg.booked, []) AS booked_seat_ids
FROM req LEFT JOIN agg ON agg.seq = req.seq
"""

FIRST_CLAIM_WINS_SQL = f"""
WITH req AS (SELECT * FROM {_BOOK} WHERE len(seat_ids) = 1),
c AS (SELECT r.seq, r.ts, ss.id AS showtime_seat_id
      FROM req r JOIN showtime_seat ss ON ss.showtime_id = r.showtime_id AND ss.seat_id = r.seat_ids[1]),
active AS (SELECT DISTINCT x.c.showtime_seat_id AS id
           FROM (SELECT unnest(booking_seats) AS c FROM booking) x WHERE x.c.status = 'active'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY showtime_seat_id ORDER BY ts, seq) AS rn FROM c)
SELECT seq, showtime_seat_id, rn = 1 AND showtime_seat_id NOT IN (SELECT id FROM active WHERE id IS NOT NULL) AS won
FROM ranked
"""
