"""Sales and occupancy reports.

A *sold ticket* is a ticket whose claim belongs to a confirmed booking (the
claim's own status does not matter) and which resolves to an existing showtime
seat, showtime, movie, hall and cinema. Reports are scoped through the hall's
cinema (see ``access``).

Plan shape: the fact side (ticket -> claim -> showtime seat) is joined on
unique keys and then partially aggregated per showtime (and per extra key such
as the booking day) *before* it meets the dimension tables, so the shuffle
into the report groups carries one row per showtime, not one per ticket. The
dimension side (showtime, movie, hall, cinema, scope) is small next to the
facts and is left to Spark's size-checked broadcast choice.

Revenue follows the original figure: each ticket adds its booking's whole
``total_price``, so a three-seat booking counts three times. ``seat_revenue``
adds each ticket's own ``price_snapshot``, the true takings. Sums are exact
decimals, converted to double only in the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.numbers import money_to_double, percent_one_decimal
from seatledger.operators.access import scope_halls
from seatledger.sources.tables import claims

DEFAULT_AS_OF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def ticket_facts(t) -> DataFrame:
    """Tickets of confirmed bookings resolved to their showtime seat.

    Columns: ticket_id, booking_id, booking_seat_id, showtime_seat_id,
    showtime_id, price_snapshot, total_price, booking_created_at.
    """
    confirmed = claims(t["booking"].where(F.col("status") == "confirmed")).select(
        F.col("claim_id").alias("booking_seat_id"),
        "booking_id",
        "showtime_seat_id",
        "total_price",
        F.col("created_at").alias("booking_created_at"),
    )
    tickets = t["ticket"].select(F.col("id").alias("ticket_id"), "booking_seat_id")
    seats = t["showtime_seat"].select(
        F.col("id").alias("showtime_seat_id"), "showtime_id", "price_snapshot"
    )
    return tickets.join(confirmed, "booking_seat_id").join(seats, "showtime_seat_id")


def showtime_dims(t, viewer: int | None = None) -> DataFrame:
    """Showtimes in scope whose movie, hall and cinema exist, with their names.

    Columns: showtime_id, movie_id, hall_id, cinema_id, starts_at, movie_title,
    hall_name, cinema_name, capacity.
    """
    halls = scope_halls(t, viewer).select(
        F.col("id").alias("hall_id"),
        "cinema_id",
        F.col("name").alias("hall_name"),
        "capacity",
    )
    cinemas = t["cinema"].select(F.col("id").alias("cinema_id"), F.col("name").alias("cinema_name"))
    movies = t["movie"].select(F.col("id").alias("movie_id"), F.col("title").alias("movie_title"))
    return (
        t["showtime"]
        .select(F.col("id").alias("showtime_id"), "movie_id", "hall_id", "starts_at")
        .join(movies, "movie_id")
        .join(halls, "hall_id")
        .join(cinemas, "cinema_id")
    )


def sold_tickets(t, viewer: int | None = None) -> DataFrame:
    """One row per sold ticket in the viewer's scope."""
    dims = showtime_dims(t, viewer).select("showtime_id", "movie_id", "hall_id", "cinema_id", "starts_at")
    return ticket_facts(t).join(dims, "showtime_id").select(
        "ticket_id",
        "booking_id",
        "booking_seat_id",
        "showtime_seat_id",
        "showtime_id",
        "movie_id",
        "hall_id",
        "cinema_id",
        "price_snapshot",
        "total_price",
        "booking_created_at",
        "starts_at",
    )


def _per_showtime(facts: DataFrame, *extra: Column) -> DataFrame:
    """Partial sales per showtime (and extra keys): tickets, revenue, seat revenue."""
    return facts.groupBy("showtime_id", *extra).agg(
        F.count(F.lit(1)).alias("tickets_sold"),
        F.sum("total_price").alias("revenue"),
        F.sum("price_snapshot").alias("seat_revenue"),
    )


def _rollup(per_showtime: DataFrame, dims: DataFrame, keys: list[str]) -> DataFrame:
    return (
        per_showtime.join(dims, "showtime_id")
        .groupBy(*keys)
        .agg(
            F.sum("tickets_sold").cast("long").alias("tickets_sold"),
            F.sum("revenue").alias("revenue"),
            F.sum("seat_revenue").alias("seat_revenue"),
        )
    )


def sales_by_movie(t, viewer: int | None = None) -> DataFrame:
    """Tickets and revenue per movie, most tickets first."""
    out = _rollup(_per_showtime(ticket_facts(t)), showtime_dims(t, viewer), ["movie_id", "movie_title"])
    return out.select(
        "movie_id",
        "movie_title",
        "tickets_sold",
        money_to_double(F.col("revenue")).alias("total_revenue"),
        money_to_double(F.col("seat_revenue")).alias("seat_revenue"),
    ).orderBy(F.desc("tickets_sold"), F.asc("movie_id"))


def sales_by_cinema(t, viewer: int | None = None) -> DataFrame:
    """Tickets and revenue per cinema, most tickets first."""
    out = _rollup(_per_showtime(ticket_facts(t)), showtime_dims(t, viewer), ["cinema_id", "cinema_name"])
    return out.select(
        "cinema_id",
        "cinema_name",
        "tickets_sold",
        money_to_double(F.col("revenue")).alias("total_revenue"),
        money_to_double(F.col("seat_revenue")).alias("seat_revenue"),
    ).orderBy(F.desc("tickets_sold"), F.asc("cinema_id"))


def sales_by_showtime(t, viewer: int | None = None) -> DataFrame:
    """Tickets and revenue per showtime, latest showtime first."""
    dims = showtime_dims(t, viewer)
    out = _per_showtime(ticket_facts(t)).join(dims, "showtime_id")
    return out.select(
        "showtime_id",
        "movie_title",
        "starts_at",
        "cinema_name",
        "hall_name",
        F.col("tickets_sold").cast("long").alias("tickets_sold"),
        money_to_double(F.col("revenue")).alias("total_revenue"),
        money_to_double(F.col("seat_revenue")).alias("seat_revenue"),
    ).orderBy(F.desc("starts_at"), F.asc("showtime_id"))


def revenue_over_time(t, viewer: int | None = None) -> DataFrame:
    """Tickets and revenue per UTC day the bookings were created, ascending."""
    per = _per_showtime(ticket_facts(t), F.to_date("booking_created_at").alias("date"))
    dims = showtime_dims(t, viewer).select("showtime_id")
    out = _rollup(per, dims, ["date"])
    return out.select(
        "date",
        "tickets_sold",
        money_to_double(F.col("revenue")).alias("daily_revenue"),
        money_to_double(F.col("seat_revenue")).alias("seat_revenue"),
    ).orderBy("date")


def peak_hours(t, viewer: int | None = None) -> DataFrame:
    """Tickets per UTC hour of showtime start, busiest hour first."""
    dims = showtime_dims(t, viewer).select("showtime_id", F.hour("starts_at").alias("hour"))
    per = ticket_facts(t).groupBy("showtime_id").agg(F.count(F.lit(1)).alias("tickets_sold"))
    return (
        per.join(dims, "showtime_id")
        .groupBy("hour")
        .agg(F.sum("tickets_sold").cast("long").alias("tickets_sold"))
        .select(F.col("hour").cast("int").alias("hour"), "tickets_sold")
        .orderBy(F.desc("tickets_sold"), F.asc("hour"))
    )


def popular_showtimes(
    t,
    viewer: int | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
    k: int = 20,
) -> DataFrame:
    """Top ``k`` showtimes by tickets of bookings made since ``as_of - days``.

    The lower bound is inclusive and there is no upper bound. Ties go to the
    smaller showtime id. The sort and limit plan as one top-k step.
    """
    since = F.lit(as_of) - F.make_dt_interval(days=F.lit(days))
    facts = ticket_facts(t).where(F.col("booking_created_at") >= since)
    dims = showtime_dims(t, viewer)
    return (
        _per_showtime(facts)
        .join(dims, "showtime_id")
        .select(
            "showtime_id",
            "movie_title",
            "starts_at",
            "cinema_name",
            F.col("tickets_sold").cast("long").alias("tickets_sold"),
            money_to_double(F.col("revenue")).alias("revenue"),
            money_to_double(F.col("seat_revenue")).alias("seat_revenue"),
        )
        .orderBy(F.desc("tickets_sold"), F.asc("showtime_id"))
        .limit(k)
    )


def related_movies(t, k: int = 10) -> DataFrame:
    """The ``k`` movies whose audience overlaps most with each movie's own.

    A movie's audience is every customer with a sold ticket for it; similarity is
    the customers two movies share over those of both together. Customers who saw
    the same movies are counted together before any pairs are made, so pairs grow
    with the distinct sets of movies and not with the tickets.
    Columns: movie_id, related_movie_id, rank, common_customers, similarity.
    """
    customers = t["booking"].select(F.col("id").alias("booking_id"), "user_id").where("user_id is not null")
    watched = sold_tickets(t).select("booking_id", "movie_id").distinct().join(customers, "booking_id")
    tastes = (
        watched.groupBy("user_id").agg(F.sort_array(F.collect_set("movie_id")).alias("movies"))
        .groupBy("movies").agg(F.count(F.lit(1)).alias("customers"))
    )
    # Each movie with itself counts its audience.
    pairs = (
        tastes.select("customers", "movies", F.explode("movies").alias("movie_id"))
        .select("customers", "movie_id", F.explode("movies").alias("related_movie_id"))
        .groupBy("movie_id", "related_movie_id").agg(F.sum("customers").alias("common_customers"))
    )
    own = pairs.where("movie_id = related_movie_id")
    audience = own.select("movie_id", F.col("common_customers").alias("audience"))
    related = own.select("related_movie_id", F.col("common_customers").alias("related_audience"))
    both = F.col("audience") + F.col("related_audience") - F.col("common_customers")
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "related_movie_id")
    return (
        pairs.where("movie_id != related_movie_id").join(audience, "movie_id").join(related, "related_movie_id")
        .withColumn("similarity", F.col("common_customers") / both)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("movie_id", "related_movie_id", "rank", "common_customers", "similarity")
    )


def booked_per_showtime(showtime_seat: DataFrame) -> DataFrame:
    """Number of booked showtime seats per showtime (showtimes with none absent)."""
    return (
        showtime_seat.where(F.col("status") == "booked")
        .groupBy("showtime_id")
        .agg(F.count(F.lit(1)).alias("booked_seats"))
    )


def occupancy_rate(t, viewer: int | None = None) -> DataFrame:
    """Booked seats against hall capacity for every showtime in scope.

    Booked seats are counted per showtime before the join, so the fact table
    is reduced to one row per showtime. 0.0 when nothing is booked or the
    capacity is 0. Latest showtime first.
    """
    dims = showtime_dims(t, viewer)
    booked = booked_per_showtime(t["showtime_seat"])
    out = dims.join(booked, "showtime_id", "left").withColumn(
        "booked_seats", F.coalesce(F.col("booked_seats"), F.lit(0).cast("long"))
    )
    return out.select(
        "showtime_id",
        "movie_title",
        "starts_at",
        "cinema_name",
        "hall_name",
        F.col("capacity").alias("total_seats"),
        "booked_seats",
        F.coalesce(percent_one_decimal(F.col("booked_seats"), F.col("capacity")), F.lit(0.0)).alias(
            "occupancy_percent"
        ),
    ).orderBy(F.desc("starts_at"), F.asc("showtime_id"))


def occupancy_snapshot(t, booked: DataFrame | None = None) -> DataFrame:
    """Unscoped, unordered occupancy of every showtime, the published table.

    Same figures as ``occupancy_rate`` plus cinema and hall ids; the percent
    stays null when the capacity is 0. ``booked`` gives the number of booked seats
    per showtime where it is known already.
    """
    dims = showtime_dims(t, None)
    booked = booked or booked_per_showtime(t["showtime_seat"])
    out = dims.join(booked, "showtime_id", "left").withColumn(
        "booked_seats", F.coalesce(F.col("booked_seats"), F.lit(0).cast("long"))
    )
    return out.select(
        "showtime_id",
        "cinema_id",
        "hall_id",
        "movie_title",
        "starts_at",
        "cinema_name",
        "hall_name",
        F.col("capacity").alias("total_seats"),
        "booked_seats",
        percent_one_decimal(F.col("booked_seats"), F.col("capacity")).alias("occupancy_percent"),
    )
