"""The booking lifecycle as bulk transforms: book, cancel, expire, pay, confirm.

Each transform takes a snapshot and a batch of requests (or an instant) and
returns one outcome row per request; the ``*_changes`` companions give the
changed table rows so a job can publish the next snapshot version.

New ids are derived from the request's ``seq`` on top of the table's largest
id (gaps are fine, as with a database sequence), so a rerun after a lost task
or a stopped job produces the same ids.
"""

from functools import reduce
from typing import Any, Iterator, Tuple

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.codes import ticket_codes
from seatledger.operators.folds import ordered_fold
from seatledger.operators.quality import LEGAL_PAYMENT_STEPS
from seatledger.operators.seats import seat_request_summary
from seatledger.session import cut_lineage
from seatledger.sources.tables import claims

BOOKING_HOLD = dt.timedelta(minutes=10)


def max_id(frame: DataFrame, column: str = "id") -> int:
    """Largest id of a table (0 when empty): one scalar aggregate."""
    row = frame.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


# ---------------------------------------------------------------- create


def settle_claims(wanted: DataFrame) -> DataFrame:
    """Requests (seq) that get all their seats when earlier ones come first.

    ``wanted``: seq, ts and ssid, one row per request and seat. A request that is the
    earliest on all of its seats gets them, whatever else happens; those that want
    one of these seats too are then out, and the rest is settled in further rounds. So
    the busiest showtime's requests are spread over all tasks. A seat wanted in long
    chains of overlapping requests takes more rounds, each with fewer rows.
    """
    left, settled = cut_lineage(wanted), []
    while not settled or not left.isEmpty():
        first = left.groupBy("ssid").agg(F.min(F.struct("ts", "seq")).alias("first"))
        got = left.join(first, "ssid").groupBy("seq").agg(F.every(F.col("first.seq") == F.col("seq")).alias("all"))
        settled.append(cut_lineage(got.where("all").select("seq")))
        taken = left.join(settled[-1], "seq", "left_semi").select("ssid").distinct()
        out = left.join(taken, "ssid", "left_semi").select("seq").distinct()
        left = cut_lineage(left.join(out, "seq", "left_anti"))
    return reduce(DataFrame.unionByName, settled)


def create_bookings(
    book_requests: DataFrame, app_user: DataFrame, showtime_seat: DataFrame, booking: DataFrame
) -> DataFrame:
    """Outcome of every booking request, applied in arrival order, all seats or none.

    Requests that fail against the snapshot (unknown user, seats not found, a seat
    that is booked or has an active claim) are settled first and take nothing. The
    others compete for their seats, see ``settle_claims``.

    Columns: seq, outcome, total_price, showtime_seat_ids (null unless created),
    plus user_id, ts and showtime_id for building the new rows.
    """
    users = app_user.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    s = cut_lineage(seat_request_summary(book_requests, showtime_seat).join(users, "user_id", "left"))
    wanted = s.select("seq", "ts", F.explode("showtime_seat_ids").alias("ssid"))
    claimed = (
        claims(booking).where(F.col("claim_status") == "active").select(F.col("showtime_seat_id").alias("ssid"))
        .join(wanted.select("ssid").distinct(), "ssid", "left_semi")
    )
    blocked = wanted.join(claimed, "ssid", "left_semi").select("seq").distinct().withColumn("_blocked", F.lit(True))
    s = s.join(blocked, "seq", "left").withColumn(
        "_pre",
        F.when(F.col("user_id").isNull() | F.col("_known").isNull(), F.lit("unknown_user"))
        .when(F.col("n_matched") < F.col("n_listed"), F.lit("seats_not_found"))
        .when((F.size("booked_seat_ids") > 0) | F.col("_blocked"), F.lit("already_booked"))
        .when(F.size("showtime_seat_ids") == 0, F.lit("created")),
    )
    open_ = s.where(F.col("_pre").isNull()).select("seq", "ts", F.explode("showtime_seat_ids").alias("ssid"))
    won = settle_claims(open_).withColumn("_won", F.lit(True))
    outcome = F.coalesce("_pre", F.when(F.col("_won"), F.lit("created")).otherwise(F.lit("already_booked")))
    judged = s.join(won, "seq", "left").withColumn("outcome", outcome)
    created = F.col("outcome") == "created"
    return judged.select(
        "seq",
        "outcome",
        F.when(created, F.col("total_price")).alias("total_price"),
        F.when(created, F.col("showtime_seat_ids")).alias("showtime_seat_ids"),
        "user_id",
        "ts",
        "showtime_id",
    )


def created_booking_rows(outcomes: DataFrame, booking_base: int, claim_base: int, stride: int) -> DataFrame:
    """New booking rows (with nested active claims) for created requests."""
    c = outcomes.where(F.col("outcome") == "created")
    return c.select(
        (F.lit(booking_base) + 1 + F.col("seq")).alias("id"),
        "user_id",
        F.lit(None).cast("bigint").alias("discount_id"),
        F.lit("pending").alias("status"),
        F.col("total_price").cast("decimal(10,2)").alias("total_price"),
        (F.col("ts") + F.expr("INTERVAL 10 MINUTES")).alias("expires_at"),
        F.col("ts").alias("created_at"),
        F.transform(
            "showtime_seat_ids",
            lambda ssid, i: F.struct(
                (F.lit(claim_base) + 1 + F.col("seq") * F.lit(stride) + i).alias("id"),
                ssid.alias("showtime_seat_id"),
                F.lit("active").alias("status"),
            ),
        ).alias("booking_seats"),
    )


def set_status(table: DataFrame, ids: DataFrame, status: str) -> DataFrame:
    """A table with the rows listed in ``ids`` (column id) set to ``status``."""
    marks = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    return (
        table.join(marks, "id", "left")
        .withColumn("status", F.when(F.col("_hit"), F.lit(status)).otherwise(F.col("status")))
        .select(table.columns)
    )


def set_seat_status(showtime_seat: DataFrame, seat_ids: DataFrame, status: str) -> DataFrame:
    """showtime_seat with the rows whose id is in ``seat_ids`` (column ssid) set to ``status``."""
    return set_status(showtime_seat, seat_ids.select(F.col("ssid").alias("id")), status)


# ---------------------------------------------------------------- cancel


def _active_claim_seats() -> Any:
    return F.transform(
        F.filter("booking_seats", lambda c: c["status"] == "active"), lambda c: c["showtime_seat_id"]
    )


def cancel_bookings(cancel_requests: DataFrame, booking: DataFrame, showtime_seat: DataFrame) -> DataFrame:
    """Outcome of every cancel request in order.

    Only the booking's owner can act on it; the first owner request on a
    pending or confirmed booking cancels it and every later one is a no-op, so
    the order rule is a per-booking minimum rather than a fold.
    Columns: seq, booking_id, outcome, released_seats.
    """
    b = booking.select(
        F.col("id").alias("_bid"),
        F.col("user_id").alias("_owner"),
        F.col("status").alias("_status"),
        _active_claim_seats().alias("_seats"),
    )
    j = cancel_requests.select("seq", "ts", "user_id", "booking_id").join(
        b, (F.col("booking_id") == F.col("_bid")) & (F.col("user_id") == F.col("_owner")), "left"
    )
    live = F.col("_status").isin("pending", "confirmed")
    first = (
        j.where(F.col("_bid").isNotNull() & live)
        .groupBy("booking_id")
        .agg(F.min(F.struct("ts", "seq")).alias("_first"))
    )
    j = j.join(first, "booking_id", "left")
    outcome = (
        F.when(F.col("_bid").isNull(), F.lit("not_found"))
        .when(live & (F.col("_first.seq") == F.col("seq")), F.lit("cancelled"))
        .otherwise(F.lit("noop"))
    )
    j = j.withColumn("outcome", outcome)
    existing = showtime_seat.select(F.col("id").alias("ssid"))
    released = (
        j.where(F.col("outcome") == "cancelled")
        .select("seq", F.explode("_seats").alias("ssid"))
        .join(existing, "ssid", "left_semi")
        .groupBy("seq")
        .agg(F.count_distinct("ssid").alias("released_seats"))
    )
    return j.join(released, "seq", "left").select(
        "seq",
        "booking_id",
        "outcome",
        F.coalesce("released_seats", F.lit(0)).cast("long").alias("released_seats"),
    )


def release_bookings(booking: DataFrame, showtime_seat: DataFrame, ids: DataFrame, new_status: str):
    """Set the listed bookings' status, cancel their active claims and free those seats.

    ``ids`` has one column ``booking_id``. Returns (booking, showtime_seat).
    Claims that were already cancelled are not touched, so a seat sold again
    to a later booking stays booked.
    """
    marks = ids.select(F.col("booking_id").alias("_bid")).distinct().withColumn("_hit", F.lit(True))
    hit = booking.join(marks, booking["id"] == marks["_bid"], "left")
    freed = hit.where(F.col("_hit")).select(F.explode(_active_claim_seats()).alias("ssid"))
    new_booking = hit.select(
        *[
            F.when(F.col("_hit"), F.lit(new_status)).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.when(
                F.col("_hit"),
                F.transform(
                    "booking_seats",
                    lambda cl: F.struct(
                        cl["id"].alias("id"),
                        cl["showtime_seat_id"].alias("showtime_seat_id"),
                        F.when(cl["status"] == "active", F.lit("cancelled")).otherwise(cl["status"]).alias("status"),
                    ),
                ),
            ).otherwise(F.col("booking_seats")).alias("booking_seats")
            if c == "booking_seats"
            else F.col(c)
            for c in booking.columns
        ]
    )
    return new_booking, set_seat_status(showtime_seat, freed, "available")


# ---------------------------------------------------------------- expire


def sweep_expired(booking: DataFrame, showtime_seat: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bookings the expiry sweep expires at ``as_of``, with claims and seats freed.

    Columns: booking_id, claims_cancelled, seats_released. Running it on its
    own output changes nothing, since expired bookings are no longer pending.
    """
    overdue = booking.where((F.col("status") == "pending") & (F.col("expires_at") < F.lit(as_of))).select(
        F.col("id").alias("booking_id"), _active_claim_seats().alias("_seats")
    )
    existing = showtime_seat.select(F.col("id").alias("ssid"))
    freed = (
        overdue.select("booking_id", F.explode("_seats").alias("ssid"))
        .join(existing, "ssid", "left_semi")
        .groupBy("booking_id")
        .agg(F.count_distinct("ssid").alias("seats_released"))
    )
    return overdue.join(freed, "booking_id", "left").select(
        "booking_id",
        F.size("_seats").cast("int").alias("claims_cancelled"),
        F.coalesce("seats_released", F.lit(0)).cast("long").alias("seats_released"),
    )


# ---------------------------------------------------------------- confirm


def active_claims_needing_tickets(booking: DataFrame, booking_ids: DataFrame) -> DataFrame:
    """(booking_id, booking_seat_id) of every active claim of the listed bookings."""
    return (
        claims(booking)
        .where(F.col("claim_status") == "active")
        .join(booking_ids.select("booking_id").distinct(), "booking_id", "left_semi")
        .select("booking_id", F.col("claim_id").alias("booking_seat_id"))
    )


def confirm_paid_bookings(booking: DataFrame, payment: DataFrame) -> DataFrame:
    """Pending bookings with a succeeded payment: confirm them, or report no seats.

    Columns: booking_id, outcome, tickets_issued.
    """
    paid = payment.where(F.col("status") == "succeeded").select("booking_id").distinct()
    pending = booking.where(F.col("status") == "pending").select(
        F.col("id").alias("booking_id"),
        F.size(F.filter("booking_seats", lambda c: c["status"] == "active")).alias("_n"),
    )
    j = pending.join(paid, "booking_id", "left_semi")
    return j.select(
        "booking_id",
        F.when(F.col("_n") > 0, F.lit("confirmed")).otherwise(F.lit("no_active_seats")).alias("outcome"),
        F.col("_n").cast("int").alias("tickets_issued"),
    )


def issue_tickets(claim_rows: DataFrame, ticket: DataFrame, secret: str, ticket_base: int) -> DataFrame:
    """Ticket rows for claims: id, booking_seat_id, qr_code, issued_at.

    ``claim_rows``: booking_seat_id, issued_at. Ids follow the claim id above
    the table's largest ticket id; codes are unique among old and new tickets
    (see ``ticket_codes``).
    """
    coded = ticket_codes(claim_rows.select("booking_seat_id"), ticket.select("qr_code"), secret)
    return claim_rows.join(coded, "booking_seat_id").select(
        (F.lit(ticket_base) + F.col("booking_seat_id")).alias("id"),
        "booking_seat_id",
        "qr_code",
        "issued_at",
    )


def set_booking_status(booking: DataFrame, ids: DataFrame, status: str) -> DataFrame:
    """booking with the listed ids (column booking_id) set to ``status``."""
    return set_status(booking, ids.select(F.col("booking_id").alias("id")), status)


# ---------------------------------------------------------------- refund


def refunds(booking: DataFrame, payment: DataFrame) -> DataFrame:
    """Succeeded payments of cancelled or expired bookings: refunded, or no_reference.

    The payment provider needs its own reference to refund a charge. Repeated
    rows of a payment are one payment.
    Columns: payment_id, booking_id, user_id, amount, provider_ref, outcome.
    """
    closed = booking.where(F.col("status").isin("cancelled", "expired")).select(F.col("id").alias("booking_id"), "user_id")
    kept = payment.where(F.col("status") == "succeeded").dropDuplicates(["id"])
    return kept.join(closed, "booking_id").select(
        F.col("id").alias("payment_id"), "booking_id", "user_id", "amount", "provider_ref",
        F.when(F.col("provider_ref").isNotNull(), "refunded").otherwise("no_reference").alias("outcome"),
    )


# ---------------------------------------------------------------- the provider's reports


def _reachable(steps: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """All pairs of statuses that allowed steps, one or more, connect."""
    found = set(steps)
    while longer := {(a, d) for a, b in found for c, d in found if b == c} - found:
        found |= longer
    return sorted(found)


def _one_of(pairs: list[tuple[str, str]], before: Column, after: Column) -> Column:
    return F.concat_ws(">", before, after).isin(*[f"{a}>{b}" for a, b in pairs])


def reported_statuses(payment: DataFrame, payment_event: DataFrame) -> DataFrame:
    """Each stored payment's status beside the one that the provider's reports lead to.

    A payment starts as pending; its reports are steps by time, those of one time by
    id. A step that the payment rules forbid is refused and changes nothing. Repeated
    rows of an id count once.
    Columns: payment_id, stored_status, reported_status, refused (event ids), outcome:
    same, updated (the reports are ahead), behind (the stored status is) or conflict.
    """
    start = F.struct(F.lit("pending").alias("status"), F.expr("cast(array() as array<long>)").alias("refused"))

    def step(state: Column, event: Column) -> Column:
        refused = F.struct(state["status"].alias("status"), F.concat(state["refused"], F.array(event["id"])).alias("refused"))
        moved = F.struct(event["status"].alias("status"), state["refused"].alias("refused"))
        return (
            F.when(event["status"] == state["status"], state)
            .when(_one_of(LEGAL_PAYMENT_STEPS, state["status"], event["status"]), moved).otherwise(refused)
        )

    reports = payment_event.dropDuplicates(["id"]).groupBy("payment_id").agg(
        F.sort_array(F.collect_list(F.struct("occurred_at", "id", "status"))).alias("events")
    ).select("payment_id", F.aggregate("events", start, step).alias("last"))
    stored, reported = F.col("stored_status"), F.col("reported_status")
    leads = _reachable(LEGAL_PAYMENT_STEPS)
    return (
        payment.dropDuplicates(["id"]).select(F.col("id").alias("payment_id"), F.col("status").alias("stored_status"))
        .join(reports, "payment_id")
        .select("payment_id", "stored_status", F.col("last.status").alias("reported_status"), F.col("last.refused").alias("refused"))
        .withColumn(
            "outcome",
            F.when(stored == reported, "same").when(_one_of(leads, stored, reported), "updated")
            .when(_one_of(leads, reported, stored), "behind").otherwise("conflict"),
        )
    )


# ---------------------------------------------------------------- pay


def _pay_step(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold one group of linked bookings' pay requests in order."""
    used: set[str] = set()
    status: dict[int, str] = {}
    for batch in batches:
        out_outcome, out_amount, out_confirmed = [], [], []
        for row in batch.itertuples(index=False):
            amount = None
            confirmed = False
            if row.idempotency_key in used:
                outcome = "replayed"
            elif not row.found:
                outcome = "not_found"
            else:
                state = status.get(row.booking_id, row.b_status)
                if state != "pending":
                    outcome = "not_pending"
                elif not (row.approved is True or row.approved == 1):
                    outcome = "failed"
                    used.add(row.idempotency_key)
                    amount = row.total_price
                else:
                    outcome = "succeeded"
                    used.add(row.idempotency_key)
                    amount = row.total_price
                    if row.b_active > 0:
                        status[row.booking_id] = "confirmed"
                        confirmed = True
            out_outcome.append(outcome)
            out_amount.append(amount)
            out_confirmed.append(confirmed)
        yield pd.DataFrame(
            {
                "seq": batch["seq"].to_numpy(),
                "outcome": out_outcome,
                "amount": pd.Series(out_amount, dtype="object"),
                "confirmed": out_confirmed,
            }
        )


def link_groups(edges: DataFrame) -> DataFrame:
    """Connected groups of bookings that share an idempotency key.

    ``edges``: booking_id, idempotency_key. Returns booking_id, group (the smallest
    booking id of its group). Each round gives a booking, and the booking it follows so
    far, the smallest label among those that share a key with it, and then follows
    labels to their own labels. So the rounds grow with the logarithm of the longest
    chain of shared keys.
    """
    e = cut_lineage(edges.select("booking_id", "idempotency_key").distinct())
    labels = e.select("booking_id").distinct().withColumn("group", F.col("booking_id"))
    if e.isEmpty():
        return labels
    while True:
        near = e.join(labels, "booking_id").groupBy("idempotency_key").agg(F.min("group").alias("near"))
        least = e.join(near, "idempotency_key").groupBy("booking_id").agg(F.min("near").alias("near"))
        met = labels.join(least, "booking_id")
        pulled = (
            met.select("booking_id", F.col("near").alias("group"))
            .unionByName(met.select(F.col("group").alias("booking_id"), F.col("near").alias("group")))
            .groupBy("booking_id").agg(F.min("group").alias("group"))
        )
        further = pulled.select(F.col("booking_id").alias("group"), F.col("group").alias("_next"))
        updated = cut_lineage(pulled.join(further, "group").select("booking_id", F.col("_next").alias("group")))
        changed = updated.join(labels.withColumnRenamed("group", "_old"), "booking_id").where("group != _old")
        if changed.isEmpty():
            return updated
        labels = updated


def apply_payments(pay_requests: DataFrame, booking: DataFrame, payment: DataFrame) -> DataFrame:
    """Outcome of every pay request in order, with idempotency keys.

    A key already in the payment ledger makes a request 'replayed' outright.
    The rest are folded in (ts, seq) order per group of bookings linked by a
    shared key, since a key used on one booking replays on another.
    Columns: seq, booking_id, outcome, amount, confirmed, plus the request's
    user_id, ts, idempotency_key and provider_ref for building rows.
    """
    stored = payment.select(F.col("idempotency_key").alias("_k")).distinct().withColumn("_stored", F.lit(True))
    b = booking.select(
        F.col("id").alias("_bid"),
        F.col("user_id").alias("_owner"),
        F.col("status").alias("b_status"),
        F.col("total_price"),
        F.size(F.filter("booking_seats", lambda c: c["status"] == "active")).alias("b_active"),
    )
    r = (
        pay_requests.select("seq", "ts", "user_id", "booking_id", "idempotency_key", "approved", "provider_ref")
        .join(stored, F.col("idempotency_key") == F.col("_k"), "left")
        .join(b, (F.col("booking_id") == F.col("_bid")) & (F.col("user_id") == F.col("_owner")), "left")
        .withColumn("found", F.col("_bid").isNotNull())
    )
    fresh = r.where(F.col("_stored").isNull())
    pairs = fresh.select("booking_id", "idempotency_key").distinct()
    reused = pairs.groupBy("idempotency_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    groups = link_groups(pairs.join(reused, "idempotency_key", "left_semi"))
    folded = ordered_fold(
        fresh.join(groups, "booking_id", "left").select(
            F.coalesce("group", "booking_id").alias("group"), "ts", "seq", "booking_id", "idempotency_key", "approved", "found",
            "b_status", "b_active", "total_price",
        ),
        ["group"],
        _pay_step,
        "seq long, outcome string, amount decimal(10,2), confirmed boolean",
    )
    return (
        r.join(folded, "seq", "left")
        .select(
            "seq",
            "booking_id",
            F.when(F.col("_stored"), F.lit("replayed")).otherwise(F.col("outcome")).alias("outcome"),
            F.when(F.col("_stored"), F.lit(None)).otherwise(F.col("amount")).cast("decimal(10,2)").alias("amount"),
            F.coalesce(F.col("confirmed"), F.lit(False)).alias("confirmed"),
            "user_id",
            "ts",
            "idempotency_key",
            "provider_ref",
        )
    )


def recorded_payments(outcomes: DataFrame, payment_base: int) -> DataFrame:
    """New payment rows for the requests that recorded one."""
    return outcomes.where(F.col("outcome").isin("failed", "succeeded")).select(
        (F.lit(payment_base) + 1 + F.col("seq")).alias("id"),
        "booking_id",
        "amount",
        F.col("outcome").alias("status"),
        "idempotency_key",
        F.when(F.col("outcome") == "succeeded", F.col("provider_ref")).alias("provider_ref"),
        F.col("ts").alias("created_at"),
    )
