"""Report jobs: sales, occupancy and scopes over one snapshot.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet folder per
table, plus optional report parameters. ``viewer`` None is the unscoped view.
The ``*_SQL`` constants state the same results in plain SQL over the tables
(unscoped), and the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators import access, forecast, reports
from seatledger.plans.common import snapshot
from seatledger.session import shared_folder
from seatledger.sources.publish import publish, read_published
from seatledger.sources.requests import distinct_requests


def sold_tickets(spark: SparkSession, root: str, viewer: int | None = None) -> DataFrame:
    """Every sold ticket resolved to booking, seat, showtime, movie, hall and cinema."""
    return reports.sold_tickets(snapshot(spark, root), viewer)


def sales_by_movie(spark: SparkSession, root: str, viewer: int | None = None) -> DataFrame:
    """Tickets sold and revenue per movie."""
    return reports.sales_by_movie(snapshot(spark, root), viewer)


def sales_by_cinema(spark: SparkSession, root: str, viewer: int | None = None) -> DataFrame:
    """Tickets sold and revenue per cinema."""
    return reports.sales_by_cinema(snapshot(spark, root), viewer)


def sales_by_showtime(spark: SparkSession, root: str, viewer: int | None = None) -> DataFrame:
    """Tickets sold and revenue per showtime, latest first."""
    return reports.sales_by_showtime(snapshot(spark, root), viewer)


def revenue_over_time(spark: SparkSession, root: str, viewer: int | None = None) -> DataFrame:
    """Daily tickets and revenue by booking creation date."""
    return reports.revenue_over_time(snapshot(spark, root), viewer)


def peak_hours(spark: SparkSession, root: str, viewer: int | None = None) -> DataFrame:
    """Tickets per hour of showtime start."""
    return reports.peak_hours(snapshot(spark, root), viewer)


def occupancy_rate(spark: SparkSession, root: str, viewer: int | None = None) -> DataFrame:
    """Occupancy of every showtime in scope."""
    return reports.occupancy_rate(snapshot(spark, root), viewer)


def popular_showtimes(
    spark: SparkSession,
    root: str,
    viewer: int | None = None,
    as_of: dt.datetime = reports.DEFAULT_AS_OF,
    days: int = 30,
    k: int = 20,
) -> DataFrame:
    """Top showtimes by recent ticket sales."""
    return reports.popular_showtimes(snapshot(spark, root), viewer, as_of, days, k)


def related_movies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every movie the k movies that share most of its audience."""
    return reports.related_movies(snapshot(spark, root), k)


def refresh_occupancy(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Recompute the unscoped occupancy table, publish it and return it.

    Written partitioned by cinema_id; readers of ``out_root`` keep the previous
    version until this one is complete. Without an ``out_root`` it goes to a new
    folder under the shared checkpoint folder.
    """
    table = reports.occupancy_snapshot(snapshot(spark, root))
    out_root = out_root or shared_folder(spark, "occupancy")
    publish(spark, out_root, version, {"occupancy": table}, {"occupancy": ["cinema_id"]})
    return read_published(spark, out_root, "occupancy", version, table.schema).select(table.columns)


def forecast_attendance(spark: SparkSession, root: str, as_of: dt.datetime = forecast.AS_OF) -> DataFrame:
    """Tickets that each showtime from ``as_of`` on has sold, and will have sold when it starts."""
    return forecast.attendance(snapshot(spark, root), as_of)


def manager_scope(spark: SparkSession, root: str) -> DataFrame:
    """Every (viewer, cinema) pair staff may see in reports."""
    t = snapshot(spark, root)
    return access.manager_scope(t["app_user"], t["cinema_manager"], t["cinema"])


def role_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request labelled allowed, forbidden or unknown_user."""
    t = snapshot(spark, root)
    return access.role_gate(distinct_requests(t["api_request"]), t["app_user"])


_CLAIMS_CTE = """
confirmed_claims AS (
    SELECT booking_id, total_price, created_at, c.id AS claim_id, c.showtime_seat_id
    FROM (SELECT id AS booking_id, total_price, created_at, unnest(booking_seats) AS c
          FROM booking WHERE status = 'confirmed')
),
sold AS (
    SELECT t.id AS ticket_id, cl.booking_id, t.booking_seat_id, ss.id AS showtime_seat_id,
           ss.showtime_id, st.movie_id, st.hall_id, h.cinema_id, ss.price_snapshot,
           cl.total_price, cl.created_at AS booking_created_at, st.starts_at,
           m.title AS movie_title, h.name AS hall_name, ci.name AS cinema_name
    FROM ticket t
    JOIN confirmed_claims cl ON cl.claim_id = t.booking_seat_id
    JOIN showtime_seat ss ON ss.id = cl.showtime_seat_id
    JOIN showtime st ON st.id = ss.showtime_id
    JOIN movie m ON m.id = st.movie_id
    JOIN hall h ON h.id = st.hall_id
    JOIN cinema ci ON ci.id = h.cinema_id
)"""

SOLD_TICKETS_SQL = f"""
WITH {_CLAIMS_CTE}
SELECT ticket_id, booking_id, booking_seat_id, showtime_seat_id, showtime_id, movie_id, hall_id,
       cinema_id, price_snapshot, total_price, booking_created_at, starts_at
FROM sold
"""

SALES_BY_MOVIE_SQL = f"""
WITH {_CLAIMS_CTE}
SELECT movie_id, movie_title, count(*) AS tickets_sold,
       CAST(sum(total_price) AS DOUBLE) AS total_revenue,
       CAST(sum(price_snapshot) AS DOUBLE) AS seat_revenue
FROM sold GROUP BY movie_id, movie_title
ORDER BY tickets_sold DESC, movie_id
"""

SALES_BY_CINEMA_SQL = f"""
WITH {_CLAIMS_CTE}
SELECT cinema_id, cinema_name, count(*) AS tickets_sold,
       CAST(sum(total_price) AS DOUBLE) AS total_revenue,
       CAST(sum(price_snapshot) AS DOUBLE) AS seat_revenue
FROM sold GROUP BY cinema_id, cinema_name
ORDER BY tickets_sold DESC, cinema_id
"""

SALES_BY_SHOWTIME_SQL = f"""
WITH {_CLAIMS_CTE}
SELECT showtime_id, movie_title, starts_at, cinema_name, hall_name, count(*) AS tickets_sold,
       CAST(sum(total_price) AS DOUBLE) AS total_revenue,
       CAST(sum(price_snapshot) AS DOUBLE) AS seat_revenue
FROM sold GROUP BY showtime_id, movie_title, starts_at, cinema_name, hall_name
ORDER BY starts_at DESC, showtime_id
"""

REVENUE_OVER_TIME_SQL = f"""
WITH {_CLAIMS_CTE}
SELECT CAST(timezone('UTC', booking_created_at) AS DATE) AS date, count(*) AS tickets_sold,
       CAST(sum(total_price) AS DOUBLE) AS daily_revenue,
       CAST(sum(price_snapshot) AS DOUBLE) AS seat_revenue
FROM sold GROUP BY 1 ORDER BY 1
"""

PEAK_HOURS_SQL = f"""
WITH {_CLAIMS_CTE}
SELECT CAST(hour(timezone('UTC', starts_at)) AS INTEGER) AS hour, count(*) AS tickets_sold
FROM sold GROUP BY 1 ORDER BY tickets_sold DESC, hour
"""

POPULAR_SHOWTIMES_SQL = f"""
WITH {_CLAIMS_CTE}
SELECT showtime_id, movie_title, starts_at, cinema_name, count(*) AS tickets_sold,
       CAST(sum(total_price) AS DOUBLE) AS revenue,
       CAST(sum(price_snapshot) AS DOUBLE) AS seat_revenue
FROM sold
WHERE booking_created_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY showtime_id, movie_title, starts_at, cinema_name
ORDER BY tickets_sold DESC, showtime_id
LIMIT 20
"""

_OCCUPANCY_BASE = """
WITH booked AS (
    SELECT showtime_id, count(*) AS n FROM showtime_seat WHERE status = 'booked' GROUP BY 1
)
SELECT st.id AS showtime_id, h.cinema_id, st.hall_id, m.title AS movie_title, st.starts_at,
       ci.name AS cinema_name, h.name AS hall_name, h.capacity AS total_seats,
       coalesce(b.n, 0) AS booked_seats,
       CASE WHEN h.capacity <> 0 THEN
           sign(coalesce(b.n, 0)) * sign(h.capacity)
           * floor((2000 * abs(coalesce(b.n, 0)) + abs(h.capacity)) / (2 * abs(h.capacity))) / 10.0
       END AS pct
FROM showtime st
JOIN movie m ON m.id = st.movie_id
JOIN hall h ON h.id = st.hall_id
JOIN cinema ci ON ci.id = h.cinema_id
LEFT JOIN booked b ON b.showtime_id = st.id
"""

OCCUPANCY_RATE_SQL = f"""
SELECT showtime_id, movie_title, starts_at, cinema_name, hall_name, total_seats, booked_seats,
       CAST(coalesce(pct, 0.0) AS DOUBLE) AS occupancy_percent
FROM ({_OCCUPANCY_BASE}) o
ORDER BY starts_at DESC, showtime_id
"""

REFRESH_OCCUPANCY_SQL = f"""
SELECT showtime_id, cinema_id, hall_id, movie_title, starts_at, cinema_name, hall_name,
       total_seats, booked_seats, CAST(pct AS DOUBLE) AS occupancy_percent
FROM ({_OCCUPANCY_BASE}) o
"""

MANAGER_SCOPE_SQL = """
SELECT DISTINCT u.id AS viewer_id, c.id AS cinema_id
FROM app_user u JOIN cinema c ON u.role = 'admin'
UNION
SELECT DISTINCT cm.user_id AS viewer_id, cm.cinema_id
FROM cinema_manager cm
JOIN app_user u ON u.id = cm.user_id AND u.role = 'theater_manager'
WHERE cm.cinema_id IN (SELECT id FROM cinema)
"""

ROLE_GATE_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, action, user_id FROM api_request)
SELECT r.seq, r.action, r.user_id,
       CASE WHEN r.action = 'register' THEN 'allowed'
            WHEN r.user_id IS NULL OR u.id IS NULL THEN 'unknown_user'
            WHEN (starts_with(r.action, 'create_') OR starts_with(r.action, 'patch_')
                  OR starts_with(r.action, 'delete_') OR r.action = 'admit')
                 AND u.role NOT IN ('admin', 'theater_manager') THEN 'forbidden'
            ELSE 'allowed' END AS outcome
FROM r LEFT JOIN app_user u ON u.id = r.user_id
"""

RELATED_MOVIES_SQL = f"""
WITH {_CLAIMS_CTE},
seen AS (SELECT DISTINCT s.movie_id, b.user_id FROM sold s JOIN booking b ON b.id = s.booking_id WHERE b.user_id IS NOT NULL),
audience AS (SELECT movie_id, count(*) AS n FROM seen GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS related_movie_id, count(*) AS common_customers
          FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
alike AS (SELECT p.*, common_customers / (a.n + b.n - common_customers)::double AS similarity
          FROM pairs p JOIN audience a ON a.movie_id = p.movie_id JOIN audience b ON b.movie_id = p.related_movie_id)
SELECT movie_id, related_movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, related_movie_id)::int AS rank,
       common_customers, similarity
FROM alike QUALIFY rank <= 10
"""
