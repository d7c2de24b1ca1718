"""Catalog changes in bulk: user registration and showtime scheduling.

Both apply requests in arrival order, where a rejected request blocks
nothing. Registration needs only the first valid request per email, a
per-email minimum. Scheduling must compare each new showtime with the ones
accepted before it in the same hall, a fold over the hall's few remaining
requests after the checks against the snapshot have settled the rest.
"""

from bisect import bisect_left
from typing import Any, Iterator, Tuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.access import staff_callers
from seatledger.operators.folds import micros, ordered_fold
from seatledger.operators.intervals import interval_pairs
from seatledger.schema import ROLES
from seatledger.session import cut_lineage

TEXT_LIMIT = 255


def register_users(register_requests: DataFrame, app_user: DataFrame) -> DataFrame:
    """Outcome of every registration in order: email_taken, invalid or created.

    Emails compare exactly. The first valid request for an email not held by
    any user creates it; requests after that one are email_taken, and invalid
    requests before it take nothing.
    Columns: seq, email, outcome, role, plus ts, name and password_hash.
    """
    r = register_requests.select(
        "seq",
        "ts",
        F.col("fields.email").alias("email"),
        F.col("fields.name").alias("name"),
        F.col("fields.password_hash").alias("password_hash"),
        F.coalesce(F.col("fields.role"), F.lit("customer")).alias("_role"),
    )

    def too_long(c: str):
        return F.char_length(F.col(c)) > TEXT_LIMIT

    invalid = (
        F.col("name").isNull()
        | F.col("email").isNull()
        | F.col("password_hash").isNull()
        | too_long("name")
        | too_long("email")
        | too_long("password_hash")
        | ~F.col("_role").isin(*ROLES)
    )
    held = app_user.select(F.col("email").alias("_held")).where(F.col("_held").isNotNull()).distinct()
    r = (
        r.withColumn("_invalid", invalid)
        .join(held.withColumn("_exists", F.lit(True)), F.col("email") == F.col("_held"), "left")
        .drop("_held")
    )
    first = (
        r.where(~F.col("_invalid") & F.col("_exists").isNull())
        .groupBy("email")
        .agg(F.min(F.struct("ts", "seq")).alias("_first"))
    )
    j = r.join(first, "email", "left")
    me = F.struct("ts", "seq")
    outcome = (
        F.when(F.col("_exists"), F.lit("email_taken"))
        .when(F.col("_first").isNotNull() & (me > F.col("_first")), F.lit("email_taken"))
        .when(F.col("_invalid"), F.lit("invalid"))
        .otherwise(F.lit("created"))
    )
    j = j.withColumn("outcome", outcome)
    return j.select(
        "seq",
        "email",
        "outcome",
        F.when(F.col("outcome") == "created", F.col("_role")).alias("role"),
        "ts",
        "name",
        "password_hash",
    )


def _schedule_step(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold halls' remaining requests: overlap with an accepted one in the hall, else created.

    Accepted intervals never overlap, so in order of start only the two around a
    request can clash with it.
    """
    accepted: dict[int, list[tuple[int, int]]] = {}
    for batch in batches:
        starts = micros(batch["starts_at"])
        ends = micros(batch["ends_at"])
        outcomes = []
        for hall, s, e in zip(batch["hall_id"], starts, ends):
            mine = accepted.setdefault(int(hall), [])
            at = bisect_left(mine, (s, s))
            if (at and mine[at - 1][1] > s) or (at < len(mine) and mine[at][0] < e):
                outcomes.append("overlap")
            else:
                mine.insert(at, (s, e))
                outcomes.append("created")
        yield pd.DataFrame({"seq": batch["seq"].to_numpy(), "outcome": outcomes})


def schedule_showtimes(
    requests: DataFrame, app_user: DataFrame, movie: DataFrame, hall: DataFrame,
    seat: DataFrame, showtime: DataFrame,
) -> DataFrame:
    """Outcome of every create_showtime request in order.

    forbidden (caller not staff), invalid (missing values, unknown movie or
    hall, or an empty interval), overlap (with a stored showtime of the hall,
    or one created earlier in the batch), else created.
    Columns: seq, hall_id, outcome, seats_created, plus movie_id, starts_at,
    ends_at and ts.
    """
    staff = staff_callers(app_user).withColumn("_staff", F.lit(True))
    movies = movie.select(F.col("id").alias("movie_id")).distinct().withColumn("_movie", F.lit(True))
    halls = hall.select(F.col("id").alias("hall_id")).distinct().withColumn("_hall", F.lit(True))
    r = (
        requests.select("seq", "ts", "user_id", "movie_id", "hall_id", "starts_at", "ends_at")
        .join(staff, "user_id", "left")
        .join(movies, "movie_id", "left")
        .join(halls, "hall_id", "left")
    )
    invalid = (
        F.col("movie_id").isNull() | F.col("hall_id").isNull() | F.col("starts_at").isNull()
        | F.col("ends_at").isNull() | F.col("_movie").isNull() | F.col("_hall").isNull()
        | (F.col("ends_at") <= F.col("starts_at"))
    )
    # Several steps below read the few requests; without this each would read the whole log again.
    r = cut_lineage(r.withColumn(
        "_pre",
        F.when(F.col("_staff").isNull(), F.lit("forbidden")).when(invalid, F.lit("invalid")),
    ))
    candidates = r.where(F.col("_pre").isNull()).select("seq", "hall_id", "starts_at", "ends_at")
    stored = showtime.select("hall_id", "starts_at", "ends_at")
    clash = (
        interval_pairs(candidates, stored, ["hall_id"])
        .select(F.col("a_seq").alias("seq"))
        .distinct()
        .withColumn("_clash", F.lit(True))
    )
    r = cut_lineage(r.join(clash, "seq", "left").withColumn(
        "_pre", F.coalesce(F.col("_pre"), F.when(F.col("_clash"), F.lit("overlap")))
    ))
    folded = ordered_fold(
        r.where(F.col("_pre").isNull()).select("hall_id", "ts", "seq", "starts_at", "ends_at"),
        ["hall_id"],
        _schedule_step,
        "seq long, outcome string",
    )
    hall_seats = seat.groupBy("hall_id").agg(F.count(F.lit(1)).alias("_seats"))
    j = r.join(folded, "seq", "left").join(hall_seats, "hall_id", "left")
    out = j.withColumn("outcome", F.coalesce("_pre", "outcome"))
    return out.select(
        "seq",
        "hall_id",
        "outcome",
        F.when(F.col("outcome") == "created", F.coalesce("_seats", F.lit(0))).otherwise(0).cast("long").alias(
            "seats_created"
        ),
        "movie_id",
        "starts_at",
        "ends_at",
        "ts",
    )


def _longer(col: str, limit: int):
    return F.char_length(F.col(col)) > limit


def append_catalog_rows(requests: DataFrame, app_user: DataFrame, cinema: DataFrame, hall: DataFrame,
                        cinema_base: int) -> DataFrame:
    """Outcome of every create_cinema, create_hall and create_movie request, in order.

    forbidden (caller not staff); invalid (a required value missing, text over
    its limit, capacity or duration not positive, or a hall's cinema unknown);
    duplicate (a hall whose (cinema_id, name) an existing or earlier created
    hall has); else created. Cinemas created in the batch get the id
    ``cinema_base + 1 + seq`` and are known to later hall requests. The first
    valid hall per (cinema_id, name) is created, so the order rule is a
    per-name minimum rather than a fold.
    Columns: seq, action, outcome, plus ts and the request's fields for new rows.
    """
    staff = staff_callers(app_user).withColumn("_staff", F.lit(True))
    r = requests.select(
        "seq", "ts", "action", "user_id", "cinema_id",
        F.col("fields.name").alias("name"), F.col("fields.city").alias("city"),
        F.col("fields.address").alias("address"), F.col("fields.capacity").alias("capacity"),
        F.col("fields.title").alias("title"), F.col("fields.duration_minutes").alias("duration_minutes"),
        F.col("fields.genre").alias("genre"), F.col("fields.release_year").alias("release_year"),
    ).join(staff, "user_id", "left")
    action = F.col("action")
    invalid_cinema = (
        F.col("name").isNull() | F.col("city").isNull() | _longer("name", 255)
        | _longer("city", 100) | _longer("address", 500)
    )
    invalid_hall_values = (
        F.col("cinema_id").isNull() | F.col("name").isNull() | F.col("capacity").isNull()
        | _longer("name", 100) | (F.col("capacity") <= 0)
    )
    invalid_movie = (
        F.col("title").isNull() | F.col("duration_minutes").isNull() | _longer("title", 255)
        | _longer("genre", 100) | (F.col("duration_minutes") <= 0)
    )
    pre = (
        F.when(F.col("_staff").isNull(), F.lit("forbidden"))
        .when((action == "create_cinema") & invalid_cinema, F.lit("invalid"))
        .when((action == "create_hall") & invalid_hall_values, F.lit("invalid"))
        .when((action == "create_movie") & invalid_movie, F.lit("invalid"))
    )
    r = cut_lineage(r.withColumn("_pre", pre))
    new_cinemas = r.where((action == "create_cinema") & F.col("_pre").isNull()).select(
        (F.lit(cinema_base) + 1 + F.col("seq")).alias("_cid"), F.struct("ts", "seq").alias("_made")
    )
    old_cinemas = cinema.select(F.col("id").alias("_cid")).distinct().withColumn("_made", F.lit(None))
    known = old_cinemas.unionByName(new_cinemas)
    halls = r.where((action == "create_hall") & F.col("_pre").isNull())
    known_hall = (
        halls.select("seq", "ts", "cinema_id")
        .join(known, F.col("cinema_id") == F.col("_cid"))
        .where(F.col("_made").isNull() | (F.col("_made") < F.struct("ts", "seq")))
        .select("seq")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    existing_names = hall.select(
        F.col("cinema_id").alias("_hc"), F.col("name").alias("_hn")
    ).distinct().withColumn("_exists", F.lit(True))
    valid_halls = (
        halls.join(known_hall, "seq")
        .join(existing_names, (F.col("cinema_id") == F.col("_hc")) & (F.col("name") == F.col("_hn")), "left")
    )
    first = (
        valid_halls.where(F.col("_exists").isNull())
        .groupBy("cinema_id", "name")
        .agg(F.min(F.struct("ts", "seq")).alias("_first"))
    )
    hall_outcome = valid_halls.join(first, ["cinema_id", "name"], "left").select(
        "seq",
        F.when(F.col("_exists"), F.lit("duplicate"))
        .when(F.struct("ts", "seq") > F.col("_first"), F.lit("duplicate"))
        .otherwise(F.lit("created"))
        .alias("_hall"),
    )
    out = r.join(known_hall, "seq", "left").join(hall_outcome, "seq", "left")
    outcome = F.coalesce(
        F.col("_pre"),
        F.when((action == "create_hall") & F.col("_known").isNull(), F.lit("invalid")),
        F.when(action == "create_hall", F.col("_hall")),
        F.lit("created"),
    )
    return out.withColumn("outcome", outcome).drop("_pre", "_staff", "_known", "_hall")
