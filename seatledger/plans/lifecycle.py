"""Lifecycle jobs: apply the request log's bookings, cancels, payments and catalog changes.

Every job writes the tables it changes as one new snapshot version under
``out_root`` (see ``sources.publish``), so readers see either none or all of its
changes, and returns one outcome row per request. Without an ``out_root`` the
version goes to a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatledger.functions.codes import secret_of
from seatledger.operators import accounts, bookings, catalog, catalog_changes, repairs, timeline
from seatledger.operators.reports import DEFAULT_AS_OF
from seatledger.operators.seats import generate_seat_inventory
from seatledger.plans.common import snapshot
from seatledger.plans.lookups import current_seat_prices
from seatledger.session import shared_folder
from seatledger.schema import EXTRACT_TABLES
from seatledger.sources.publish import newest, publish, release, settled
from seatledger.sources.requests import well_formed
from seatledger.sources.tables import claims


def create_bookings(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Apply the booking requests in order, all seats or none; publishes booking and showtime_seat."""
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "create-bookings")
    out = settled(
        bookings.create_bookings(
            well_formed(t["api_request"], "book"), t["app_user"], t["showtime_seat"], t["booking"]
        ),
        out_root,
    )
    claim_ids = bookings.max_id(claims(t["booking"]), "claim_id")
    stride = max(1, out.agg(F.max(F.size("showtime_seat_ids")).alias("m")).first()["m"] or 1)
    new_rows = bookings.created_booking_rows(out, bookings.max_id(t["booking"]), claim_ids, stride)
    taken = out.where(F.col("outcome") == "created").select(F.explode("showtime_seat_ids").alias("ssid"))
    changed = {
        "booking": t["booking"].unionByName(new_rows),
        "showtime_seat": bookings.set_seat_status(t["showtime_seat"], taken, "booked"),
    }
    publish(spark, out_root, version, changed)
    return out.select(
        "seq", "outcome", "total_price",
        F.when(F.col("showtime_seat_ids").isNotNull(), F.array_sort("showtime_seat_ids")).alias("showtime_seat_ids"),
    )


def cancel_bookings(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Apply the cancel requests in order; publishes booking and showtime_seat."""
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "cancel-bookings")
    requests = well_formed(t["api_request"], "cancel")
    out = settled(bookings.cancel_bookings(requests, t["booking"], t["showtime_seat"]), out_root)
    ids = out.where(F.col("outcome") == "cancelled").select("booking_id")
    booking, seats = bookings.release_bookings(t["booking"], t["showtime_seat"], ids, "cancelled")
    publish(spark, out_root, version, {"booking": booking, "showtime_seat": seats})
    return out


def sweep_expired_bookings(
    spark: SparkSession, root: str, out_root: str | None = None, version: str = "1",
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Expire the bookings overdue at ``as_of``; publishes booking and showtime_seat."""
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "sweep-expired-bookings")
    out = settled(bookings.sweep_expired(t["booking"], t["showtime_seat"], as_of), out_root)
    booking, seats = bookings.release_bookings(t["booking"], t["showtime_seat"], out.select("booking_id"), "expired")
    publish(spark, out_root, version, {"booking": booking, "showtime_seat": seats})
    return out


def apply_payments(
    spark: SparkSession, root: str, out_root: str | None = None, version: str = "1", secret: str | None = None
) -> DataFrame:
    """Apply the pay requests in order with idempotency keys; publishes payment, booking and ticket.

    ``secret`` keys the ticket codes, so only its holder can derive them; by
    default it follows from the codes issued so far.
    """
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "apply-payments")
    requests = well_formed(t["api_request"], "pay")
    out = settled(bookings.apply_payments(requests, t["booking"], t["payment"]), out_root)
    new_payments = bookings.recorded_payments(out, bookings.max_id(t["payment"]))
    confirmed = out.where(F.col("confirmed")).select("booking_id", F.col("ts").alias("issued_at"))
    claim_rows = bookings.active_claims_needing_tickets(t["booking"], confirmed).join(confirmed, "booking_id")
    changed = {
        "payment": t["payment"].unionByName(new_payments),
        "booking": bookings.set_booking_status(t["booking"], confirmed, "confirmed"),
        "ticket": _with_tickets(t["ticket"], claim_rows, secret),
    }
    publish(spark, out_root, version, changed)
    return out.select("seq", "booking_id", "outcome", "amount", "confirmed")


def _with_tickets(ticket: DataFrame, claim_rows: DataFrame, secret: str | None) -> DataFrame:
    """The ticket table with new tickets for claims (booking_seat_id, issued_at)."""
    if claim_rows.isEmpty():
        return ticket
    secret = secret or secret_of(ticket)
    return ticket.unionByName(bookings.issue_tickets(claim_rows, ticket, secret, bookings.max_id(ticket)))


def confirm_paid_bookings(
    spark: SparkSession, root: str, out_root: str | None = None, version: str = "1", secret: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Confirm pending bookings with a succeeded payment, or report them seatless; publishes booking and ticket."""
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "confirm-paid-bookings")
    out = settled(bookings.confirm_paid_bookings(t["booking"], t["payment"]), out_root)
    confirmed = out.where(F.col("outcome") == "confirmed").select("booking_id")
    claim_rows = bookings.active_claims_needing_tickets(t["booking"], confirmed).withColumn("issued_at", F.lit(as_of))
    changed = {
        "booking": bookings.set_booking_status(t["booking"], confirmed, "confirmed"),
        "ticket": _with_tickets(t["ticket"], claim_rows, secret),
    }
    publish(spark, out_root, version, changed)
    return out


def refund_cancelled_bookings(
    spark: SparkSession, root: str, out_root: str | None = None, version: str = "1"
) -> DataFrame:
    """Refund payments kept for cancelled and expired bookings; publishes payment.

    A refunded payment is no longer refundable, so a run on the published tables refunds none twice.
    """
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "refund-cancelled-bookings")
    out = settled(bookings.refunds(t["booking"], t["payment"]), out_root)
    refunded = out.where(F.col("outcome") == "refunded").select(F.col("payment_id").alias("id"))
    publish(spark, out_root, version, {"payment": bookings.set_status(t["payment"], refunded, "refunded")})
    return out


def sync_payment_status(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Bring payment statuses up to date with the provider's reports; publishes payment and payment_quarantine.

    Refused steps and reports of unknown payments go to the quarantine, with the reason.
    """
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "sync-payment-status")
    out = settled(bookings.reported_statuses(t["payment"], t["payment_event"]), out_root)
    ahead = out.where("outcome = 'updated'").select(F.col("payment_id").alias("id"), F.col("reported_status").alias("_now"))
    events = t["payment_event"].dropDuplicates(["id"])
    refused = events.join(out.select(F.explode("refused").alias("id")), "id", "left_semi")
    unknown = events.join(t["payment"].select(F.col("id").alias("payment_id")), "payment_id", "left_anti")
    changed = {
        "payment": t["payment"].join(ahead, "id", "left").withColumn("status", F.coalesce("_now", "status"))
        .select(t["payment"].columns),
        "payment_quarantine": refused.withColumn("reason", F.lit("refused_step")).unionByName(
            unknown.withColumn("reason", F.lit("unknown_payment"))
        ),
    }
    publish(spark, out_root, version, changed)
    return out.select(
        "payment_id", "stored_status", "reported_status", F.size("refused").alias("refused_steps"), "outcome"
    )


def repair_booking_state(
    spark: SparkSession, root: str, out_root: str | None = None, version: str = "1", secret: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Make claims, seat statuses and tickets agree again; publishes booking, showtime_seat and ticket."""
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "repair-booking-state")
    out = settled(repairs.booking_repairs(t["booking"], t["showtime_seat"], t["ticket"]), out_root)

    def rows(change: str) -> DataFrame:
        return out.where(F.col("change") == change).select(F.col("row_id").alias("id"))

    seats = bookings.set_status(t["showtime_seat"], rows("seat_booked"), "booked")
    tickets = rows("ticket_issued").select(F.col("id").alias("booking_seat_id"), F.lit(as_of).alias("issued_at"))
    changed = {
        "booking": repairs.cancel_claims(t["booking"], rows("claim_cancelled")),
        "showtime_seat": bookings.set_status(seats, rows("seat_freed"), "available"),
        "ticket": _with_tickets(t["ticket"], tickets, secret),
    }
    publish(spark, out_root, version, changed)
    return out


def roll_forward_snapshot(
    spark: SparkSession, root: str, out_root: str | None = None, version: str = "1", secret: str | None = None,
    since: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the whole request log to the snapshot and publish the next one, with all its tables.

    Bookings, payments (of stored bookings and of those made in the log),
    cancellations, deleted showtimes and the expiry sweeps from ``since`` on take
    turns in order, see ``operators.timeline``. Registrations and changes to the
    catalog follow, each kind in order. Intermediate versions stay in a working folder;
    readers of ``out_root`` see only the last one.

    One row per request that can change a table: seq, action, outcome. Expired
    bookings have a row with a null seq and action 'sweep'.
    """
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "roll-forward")
    before = newest(spark, out_root)
    work = shared_folder(spark, "roll-forward-steps")
    log = settled(well_formed(t["api_request"]), work)
    desks = timeline.booking_desks(t["booking"], t["showtime_seat"])
    ids = timeline.new_ids(t["booking"], t["payment"], t["showtime_seat"])
    turns = settled(
        timeline.requests_in_turn(log, t["checkout"], t["app_user"], t["showtime_seat"], desks, ids.booking), work
    )
    last = turns.agg(F.max("ts")).first()[0]
    until = max(since, last.astimezone(dt.timezone.utc) if last else since) + timeline.SWEEP
    keys = t["payment"].select(F.col("idempotency_key").alias("key"))
    events = settled(timeline.replay(turns, desks, keys, since, until), work)
    changed = timeline.booking_changes(events, turns, t["booking"], t["showtime_seat"], ids)
    tables = {name: t[name] for name in EXTRACT_TABLES} | {"seat_type": t["seat_type"], "api_request": log}
    tables |= {
        "booking": timeline.with_changes(t["booking"], changed["booking"]),
        "showtime_seat": timeline.with_changes(t["showtime_seat"], changed["showtime_seat"]),
        "payment": t["payment"].unionByName(changed["payment"]),
        "ticket": _with_tickets(t["ticket"], changed["unticketed"], secret),
    }
    publish(spark, work, "bookings", tables)
    steps = (register_users, append_catalog_rows, patch_catalog_rows, schedule_showtimes, delete_catalog_rows)
    others = [job(spark, work, work, job.__name__).select("seq", "outcome") for job in steps]
    release(spark, work, out_root, version, before)
    actions = log.select("seq", "action").unionByName(turns.select("seq", "action").where("action = 'pay'"))
    in_turn = events.where("seq is not null and outcome != 'showtime_deleted'").select("seq", "outcome")
    outcomes = reduce(DataFrame.unionByName, others, in_turn)
    sweeps = events.where("seq is null").select("seq", F.lit("sweep").alias("action"), "outcome")
    return outcomes.join(actions.distinct(), "seq").select("seq", "action", "outcome").unionByName(sweeps)


def register_users(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Apply the registration requests in order; publishes app_user."""
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "register-users")
    out = settled(catalog.register_users(well_formed(t["api_request"], "register"), t["app_user"]), out_root)
    users = out.where(F.col("outcome") == "created").select(
        (F.lit(bookings.max_id(t["app_user"])) + 1 + F.col("seq")).alias("id"),
        "name",
        "email",
        "password_hash",
        "role",
        F.col("ts").alias("created_at"),
    )
    publish(spark, out_root, version, {"app_user": t["app_user"].unionByName(users)})
    return out.select("seq", "email", "outcome", "role")


def merge_duplicate_accounts(
    spark: SparkSession, root: str, out_root: str | None = None, version: str = "1"
) -> DataFrame:
    """Merge accounts opened twice under one email; publishes app_user, booking and cinema_manager.

    One row per removed account. A second run on the published tables finds none.
    """
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "merge-duplicate-accounts")
    out = settled(accounts.duplicate_accounts(t["app_user"], t["booking"]), out_root)
    publish(spark, out_root, version, accounts.merged_tables(out, t))
    return out


def schedule_showtimes(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Apply the create_showtime requests in order; publishes showtime and showtime_seat.

    New seats are priced with the current price of their seat type.
    """
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "schedule-showtimes")
    requests = well_formed(t["api_request"], "create_showtime")
    out = settled(
        catalog.schedule_showtimes(requests, t["app_user"], t["movie"], t["hall"], t["seat"], t["showtime"]), out_root
    )
    base = bookings.max_id(t["showtime"])
    new = out.where(F.col("outcome") == "created").select(
        (F.lit(base) + 1 + F.col("seq")).alias("id"), "movie_id", "hall_id", "starts_at", "ends_at"
    )
    inventory = generate_seat_inventory(new, t["seat"], current_seat_prices(t))
    ss_base = bookings.max_id(t["showtime_seat"])
    # A showtime's seats are numbered from 0, and ids leave room for the largest hall: they stay small where seat ids are large.
    most = t["seat"].groupBy("hall_id").count().agg(F.max("count")).first()[0] or 1
    place = F.row_number().over(Window.partitionBy("showtime_id").orderBy("seat_id")) - 1
    inventory = inventory.select(
        (F.lit(ss_base) + 1 + (F.col("showtime_id") - F.lit(base) - 1) * F.lit(most) + place).alias("id"),
        "showtime_id", "seat_id", "status", "price_snapshot",
    )
    changed = {
        "showtime": t["showtime"].unionByName(new),
        "showtime_seat": t["showtime_seat"].unionByName(inventory),
    }
    publish(spark, out_root, version, changed)
    return out.select("seq", "hall_id", "outcome", "seats_created")


def append_catalog_rows(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Apply the requests that create cinemas, halls and movies; publishes those tables with new ids."""
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "append-catalog-rows")
    bases = {name: bookings.max_id(t[name]) for name in ("cinema", "hall", "movie")}
    requests = well_formed(t["api_request"], "create_cinema", "create_hall", "create_movie")
    out = settled(
        catalog.append_catalog_rows(requests, t["app_user"], t["cinema"], t["hall"], bases["cinema"]), out_root
    )

    def created(name: str, *columns: str | Column) -> DataFrame:
        made = out.where((F.col("outcome") == "created") & (F.col("action") == f"create_{name}"))
        return t[name].unionByName(made.select((F.lit(bases[name]) + 1 + F.col("seq")).alias("id"), *columns))

    changed = {
        "cinema": created("cinema", "name", "city", "address", F.col("ts").alias("created_at")),
        "hall": created("hall", "cinema_id", "name", "capacity"),
        "movie": created("movie", "title", "duration_minutes", "genre", "release_year"),
    }
    publish(spark, out_root, version, changed)
    return out.select("seq", "action", "outcome")


def patch_catalog_rows(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Apply the partial updates of cinemas, halls and movies in order; publishes those tables."""
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "patch-catalog-rows")
    requests = well_formed(t["api_request"], "patch_cinema", "patch_hall", "patch_movie")
    out = settled(catalog_changes.patch_catalog_rows(requests, t), out_root)
    publish(spark, out_root, version, catalog_changes.patched_tables(out, t))
    return out.select("seq", "action", "target_id", "outcome")


def delete_catalog_rows(spark: SparkSession, root: str, out_root: str | None = None, version: str = "1") -> DataFrame:
    """Apply the delete requests in order with their cascades; publishes every table that can lose rows."""
    t = snapshot(spark, root)
    out_root = out_root or shared_folder(spark, "delete-catalog-rows")
    requests = well_formed(t["api_request"], "delete_cinema", "delete_hall", "delete_movie", "delete_showtime")
    out = settled(catalog_changes.delete_catalog_rows(requests, t), out_root)
    publish(spark, out_root, version, catalog_changes.remaining_tables(out, t))
    return out


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH u AS (
  SELECT id, min(id) OVER (PARTITION BY role, replace(lower(trim(email, ' ')), 'ς', 'σ')) AS kept FROM app_user
)
SELECT u.id AS removed_user_id, u.kept AS kept_user_id,
       (SELECT count(*) FROM booking b WHERE b.user_id = u.id) AS bookings_moved
FROM u WHERE u.id <> u.kept
"""
