"""Partial updates and deletions of catalog rows, in request order.

Whether a deletion is allowed depends only on when the rows that refer to its
target go. Those moments follow from the showtimes upwards to movies, halls and
cinemas, each by one minimum per row, so no request waits for another one's
outcome. Updates depend on each other through hall names, which are unique in a
cinema; they are folded in order, per cinema for halls and per row otherwise.
"""

from collections import defaultdict
from functools import reduce
from typing import Any, Iterator, Tuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.operators.access import staff_callers
from seatledger.operators.folds import ordered_fold
from seatledger.session import cut_lineage

#: Per table the fields that requests can change, with the longest text allowed,
#: 0 for numbers that must be positive and None for fields without a rule.
FIELDS: dict[str, dict[str, int | None]] = {
    "cinema": {"name": 255, "city": 100, "address": 500},
    "hall": {"name": 100, "capacity": 0},
    "movie": {"title": 255, "duration_minutes": 0, "genre": 100, "release_year": None},
}


def _target(prefix: str, *tables: str) -> Column:
    """The id that a request names, by its action."""
    return reduce(
        lambda found, name: found.when(F.col("action") == f"{prefix}_{name}", F.col(f"{name}_id")), tables, F
    ).alias("target_id")


def _staffed(requests: DataFrame, app_user: DataFrame) -> DataFrame:
    return requests.join(staff_callers(app_user).withColumn("staff", F.lit(True)), "user_id", "left")


# ---------------------------------------------------------------- updates


def _broken(table: str, prefix: str = "") -> Column:
    """Names of the fields whose value breaks a rule of the table."""

    def breaks(field: str, limit: int | None) -> Column:
        value = F.col(prefix + field)
        return F.char_length(value) > limit if limit else value <= 0

    rules = [(field, limit) for field, limit in FIELDS[table].items() if limit is not None]
    return F.array_compact(F.array(*[F.when(breaks(field, limit), F.lit(field)) for field, limit in rules]))


def _patch_step(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold stored rows (negative seq), then the requests on them."""
    broken: dict[tuple[str, int], set[str]] = {}
    names: dict[tuple[str, int], str | None] = {}
    holders: dict[tuple[str, str | None], set[int]] = defaultdict(set)
    for batch in batches:
        seqs, outcomes = [], []
        for row in batch.itertuples(index=False):
            target = (row.group, row.id)
            if row.seq < 0:
                broken[target], names[target] = set(row.broken), row.name
                holders[row.group, row.name].add(row.id)
                continue
            name = names[target] if row.name is None else row.name
            taken = name is not None and holders[row.group, name] - {row.id}
            seqs.append(row.seq)
            if taken or broken[target] - set(row.given):
                outcomes.append("invalid")
                continue
            outcomes.append("updated")
            broken[target] = set()
            holders[row.group, names[target]].discard(row.id)
            holders[row.group, name].add(row.id)
            names[target] = name
        yield pd.DataFrame({"seq": pd.Series(seqs, dtype="int64"), "outcome": pd.Series(outcomes, dtype="object")})


def patch_catalog_rows(requests: DataFrame, t) -> DataFrame:
    """Outcome of every patch_cinema, patch_hall and patch_movie request, in order.

    forbidden (caller not staff), not_found, invalid (the updated row would break
    a rule, or two halls of a cinema would share a name), else updated. A null
    field keeps its value. A stored row that breaks a rule can only be updated by
    a request that mends it.
    Columns: seq, action, target_id, outcome, plus ts and the request's fields.
    """
    r = cut_lineage(_staffed(requests, t["app_user"]).select(
        "seq", "ts", "action", "staff", "fields", _target("patch", *FIELDS)
    ))
    settled, folded = [], []
    for number, (table, fields) in enumerate(FIELDS.items()):
        # Only hall names are unique, within the hall's cinema.
        place = F.col("cinema_id") if table == "hall" else F.col("id")
        name = F.when(F.col("cinema_id").isNotNull(), F.col("name")) if table == "hall" else F.lit(None).cast("string")
        rows = t[table].select(
            "id", F.concat_ws(":", F.lit(table), place).alias("group"), name.alias("name"), _broken(table).alias("broken"),
        )
        asked = r.where(F.col("action") == f"patch_{table}").join(
            rows.select(F.col("id").alias("target_id"), "group"), "target_id", "left"
        )
        judged = asked.withColumn(
            "early",
            F.when(F.col("staff").isNull(), "forbidden").when(F.col("group").isNull(), "not_found")
            .when(F.size(_broken(table, "fields.")) > 0, "invalid"),
        )
        settled.append(judged)
        open_ = judged.where("early is null")
        given = F.array_compact(F.array(*[F.when(F.col(f"fields.{f}").isNotNull(), F.lit(f)) for f in fields]))
        new_name = F.col("fields.name") if table == "hall" else F.lit(None).cast("string")
        folded.append(open_.select(
            "group", "ts", "seq", F.col("target_id").alias("id"), new_name.alias("name"),
            F.array().cast("array<string>").alias("broken"), given.alias("given"),
        ))
        folded.append(rows.join(open_.select("group").distinct(), "group", "left_semi").select(
            "group", F.lit("1900-01-01").cast("timestamp").alias("ts"),
            (-1 - F.col("id") * len(FIELDS) - number).alias("seq"), "id", "name", "broken",
            F.array().cast("array<string>").alias("given"),
        ))
    outcomes = ordered_fold(reduce(DataFrame.unionByName, folded), ["group"], _patch_step, "seq long, outcome string")
    return reduce(DataFrame.unionByName, settled).join(outcomes, "seq", "left").select(
        "seq", "action", "target_id", F.coalesce("early", "outcome").alias("outcome"), "ts", "fields"
    )


def patched_tables(outcomes: DataFrame, t) -> dict[str, DataFrame]:
    """cinema, hall and movie with the last value that updates gave each field."""
    changed = {}
    for table, fields in FIELDS.items():
        last = [
            F.max(F.when(F.col(f"fields.{f}").isNotNull(), F.struct("ts", "seq", F.col(f"fields.{f}").alias("value"))))
            .alias(f"new_{f}")
            for f in fields
        ]
        patches = (
            outcomes.where((F.col("action") == f"patch_{table}") & (F.col("outcome") == "updated"))
            .groupBy(F.col("target_id").alias("id")).agg(*last)
        )
        changed[table] = t[table].join(patches, "id", "left").select(
            *[F.coalesce(f"new_{c}.value", c).alias(c) if c in fields else c for c in t[table].columns]
        )
    return changed


# ---------------------------------------------------------------- deletions


def _removals(asked: DataFrame, references: DataFrame) -> DataFrame:
    """(id, gone): the first request on a row after all that refers to it has gone.

    ``references`` has a row (id, gone) per referring row; a null ``gone`` stays for good.
    """
    free = references.groupBy("id").agg(
        F.max("gone").alias("free"), (F.count(F.lit(1)) > F.count("gone")).alias("held")
    )
    allowed = ~F.coalesce("held", F.lit(False)) & (F.col("free").isNull() | (F.col("at") > F.col("free")))
    return asked.join(free, "id", "left").where(allowed).groupBy("id").agg(F.min("at").alias("gone"))


def delete_catalog_rows(requests: DataFrame, t) -> DataFrame:
    """Outcome of every delete request on cinemas, halls, movies and showtimes, in order.

    forbidden (caller not staff), not_found, blocked, else deleted. A cinema takes
    its halls and managers along, a hall its seats, a showtime its seat inventory.
    Blocked is what a remaining showtime, inventory row or seat claim refers to.
    Steps that several others read are checkpointed, so the session needs a checkpoint folder.
    Columns: seq, action, target_id, outcome, rows_removed.
    """
    r = _staffed(requests, t["app_user"]).select(
        "seq", "action", "staff", F.struct("ts", "seq").alias("at"),
        _target("delete", "cinema", "hall", "movie", "showtime"),
    ).checkpoint()

    def asked(table: str) -> DataFrame:
        mine = r.where((F.col("action") == f"delete_{table}") & F.col("staff"))
        return mine.select(F.col("target_id").alias("id"), "at").join(t[table].select("id"), "id", "left_semi")

    inventory, hall = t["showtime_seat"], t["hall"].select("id", "cinema_id")
    claimed = (
        t["booking"].select(F.explode("booking_seats.showtime_seat_id").alias("id"))
        .join(inventory.join(asked("showtime").select(F.col("id").alias("showtime_id")).distinct(), "showtime_id", "left_semi"), "id")
        .select(F.col("showtime_id").alias("id")).distinct()
    )
    at = r.schema["at"].dataType
    showtime_gone = _removals(asked("showtime"), claimed.withColumn("gone", F.lit(None).cast(at))).checkpoint()
    gone = showtime_gone.select(F.col("id").alias("showtime_id"), "gone")
    showtimes = t["showtime"].select(F.col("id").alias("showtime_id"), "movie_id", "hall_id").join(gone, "showtime_id", "left")
    movie_gone = _removals(asked("movie"), showtimes.select(F.col("movie_id").alias("id"), "gone"))

    # Halls that a request can remove, by themselves or with their cinema.
    cinemas = asked("cinema").select(F.col("id").alias("cinema_id")).distinct()
    halls = hall.join(cinemas, "cinema_id", "left_semi").select("id").union(asked("hall").select("id")).distinct()
    seats = t["seat"].select(F.col("id").alias("seat_id"), F.col("hall_id").alias("id")).join(halls, "id", "left_semi")
    hall_references = (
        inventory.select("seat_id", "showtime_id").join(seats, "seat_id").select("id", "showtime_id").distinct()
        .join(gone, "showtime_id", "left").select("id", "gone")
        .unionByName(showtimes.select(F.col("hall_id").alias("id"), "gone").join(halls, "id", "left_semi"))
        .checkpoint()
    )
    own_gone = _removals(asked("hall"), hall_references).checkpoint()
    cinema_gone = _removals(
        asked("cinema"), hall.join(hall_references, "id").select(F.col("cinema_id").alias("id"), "gone")
    ).checkpoint()
    with_cinema = hall.join(
        cinema_gone.select(F.col("id").alias("cinema_id"), F.col("gone").alias("cinema_gone")), "cinema_id"
    )

    # Rows that each removal takes along.
    hall_rows = seats.groupBy("id").agg(F.count(F.lit(1)).alias("inner"))
    managers = t["cinema_manager"].groupBy(F.col("cinema_id").alias("id")).agg(F.count(F.lit(1)).alias("inner"))
    taken_halls = (
        with_cinema.join(own_gone, "id", "left").where("gone is null or gone > cinema_gone").join(hall_rows, "id", "left")
        .select(F.col("cinema_id").alias("id"), (1 + F.coalesce("inner", F.lit(0))).alias("inner"))
    )
    inner = {
        "cinema": taken_halls.unionByName(managers).groupBy("id").agg(F.sum("inner").alias("inner")),
        "hall": hall_rows,
        "showtime": inventory.join(gone, "showtime_id", "left_semi").groupBy(F.col("showtime_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("inner")),
    }
    removed = {"cinema": cinema_gone, "hall": own_gone, "movie": movie_gone, "showtime": showtime_gone}
    parts = []
    for table, when in removed.items():
        rows = t[table].select("id", F.lit(True).alias("known")).join(when, "id", "left")
        rows = rows.join(inner[table], "id", "left") if table in inner else rows.withColumn("inner", F.lit(0))
        if table == "hall":
            rows = rows.join(with_cinema.select("id", "cinema_gone"), "id", "left")
        else:
            rows = rows.withColumn("cinema_gone", F.lit(None).cast(at))
        mine = r.where(F.col("action") == f"delete_{table}").join(rows, F.col("target_id") == F.col("id"), "left")
        outcome = (
            F.when(F.col("staff").isNull(), "forbidden")
            .when(F.col("known").isNull() | (F.col("cinema_gone") < F.col("at")) | (F.col("gone") < F.col("at")), "not_found")
            .when(F.col("gone") == F.col("at"), "deleted")
            .otherwise("blocked")
        )
        parts.append(mine.withColumn("outcome", outcome).select(
            "seq", "action", "target_id", "outcome",
            F.when(F.col("outcome") == "deleted", 1 + F.coalesce("inner", F.lit(0))).otherwise(0).cast("long").alias("rows_removed"),
        ))
    return reduce(DataFrame.unionByName, parts)


def remaining_tables(outcomes: DataFrame, t) -> dict[str, DataFrame]:
    """Every table that deletions can touch, without the removed rows."""

    def deleted(table: str, name: str) -> DataFrame:
        done = outcomes.where((F.col("action") == f"delete_{table}") & (F.col("outcome") == "deleted"))
        return done.select(F.col("target_id").alias(name))

    hall = t["hall"].join(deleted("cinema", "cinema_id"), "cinema_id", "left_anti").join(deleted("hall", "id"), "id", "left_anti")
    halls_gone = t["hall"].join(deleted("cinema", "cinema_id"), "cinema_id", "left_semi").select(F.col("id").alias("hall_id"))
    kept = {
        "cinema": t["cinema"].join(deleted("cinema", "id"), "id", "left_anti"),
        "cinema_manager": t["cinema_manager"].join(deleted("cinema", "cinema_id"), "cinema_id", "left_anti"),
        "hall": hall,
        "seat": t["seat"].join(halls_gone.union(deleted("hall", "hall_id")), "hall_id", "left_anti"),
        "movie": t["movie"].join(deleted("movie", "id"), "id", "left_anti"),
        "showtime": t["showtime"].join(deleted("showtime", "id"), "id", "left_anti"),
        "showtime_seat": t["showtime_seat"].join(deleted("showtime", "showtime_id"), "showtime_id", "left_anti"),
    }
    return {name: rows.select(t[name].columns) for name, rows in kept.items()}
