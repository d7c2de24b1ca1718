"""Merging accounts that one person opened under differently written emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.sources.tables import Tables


def same_email(email: Column) -> Column:
    """An email without outer spaces and letter case. The two small sigmas have one capital, so they count as one."""
    return F.translate(F.lower(F.trim(email)), "ς", "σ")


def duplicate_accounts(app_user: DataFrame, booking: DataFrame) -> DataFrame:
    """Accounts to remove, the account that each is merged into, and the number of bookings that move.

    Accounts with one role and one email (see ``same_email``) are one person's; the
    smallest id stays. Accounts without an email or a role are left alone.
    """
    named = app_user.select("id", "role", same_email(F.col("email")).alias("email"))
    kept = named.groupBy("role", "email").agg(F.min("id").alias("kept_user_id"), F.max("id").alias("last"))
    removed = (
        named.join(kept.where("last > kept_user_id"), ["role", "email"]).where("id > kept_user_id")
        .select(F.col("id").alias("removed_user_id"), "kept_user_id").distinct()
    )
    moved = booking.groupBy(F.col("user_id").alias("removed_user_id")).agg(F.count("*").alias("bookings_moved"))
    return removed.join(moved, "removed_user_id", "left").fillna(0, ["bookings_moved"])


def merged_tables(merged: DataFrame, t: Tables) -> dict[str, DataFrame]:
    """The tables after the merge. Of a manager's rows for one cinema, the smallest id stays."""
    moves = merged.select(F.col("removed_user_id").alias("user_id"), "kept_user_id")

    def moved(name: str) -> DataFrame:
        rows = t[name].join(moves, "user_id", "left").withColumn("user_id", F.coalesce("kept_user_id", "user_id"))
        return rows.select(t[name].columns)

    return {
        "app_user": t["app_user"].join(moves.select(F.col("user_id").alias("id")), "id", "left_anti")
        .select(t["app_user"].columns),
        "booking": moved("booking"),
        "cinema_manager": moved("cinema_manager").groupBy("user_id", "cinema_id").agg(F.min("id").alias("id"))
        .select(t["cinema_manager"].columns),
    }
