"""Payment requests applied as they arrive, with idempotency keys that are never forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.codes import secret_of
from seatledger.operators import bookings
from seatledger.plans.common import snapshot
from seatledger.streaming.ordered import Rule, Turn

ACTIONS = ("pay",)


def _among(table: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of a large table that a few requests name, without shuffling the table for a small batch."""
    return table.join(wanted.select(F.col(wanted.columns[0]).alias(column)).distinct(), column, "left_semi")


def payment_rule(root: str, secret: str | None = None) -> Rule:
    """Payments against the snapshot in ``root``: the rules of ``bookings.apply_payments``.

    Each turn appends to outcomes (one row per request), payment and ticket. A key is
    used if a stored payment or one recorded in any earlier turn has it; a
    booking confirmed in an earlier turn is no longer pending.
    """

    def apply(turn: Turn) -> dict[str, DataFrame]:
        t = snapshot(turn.spark, root)
        keys = turn.requests.select("idempotency_key")
        used = _among(t["payment"].select("idempotency_key"), "idempotency_key", keys)
        booking = _among(t["booking"], "id", turn.requests.select("booking_id"))
        tickets = t["ticket"]
        if (earlier := turn.earlier("outcomes")) is not None:
            used = used.unionByName(_among(turn.earlier("payment").select("idempotency_key"), "idempotency_key", keys))
            paid = _among(earlier.where("confirmed").select("booking_id"), "booking_id", turn.requests.select("booking_id"))
            booking = bookings.set_booking_status(booking, paid, "confirmed")
            tickets = tickets.unionByName(turn.earlier("ticket"))
        out = bookings.cut_lineage(bookings.apply_payments(turn.requests, booking, used))
        confirmed = out.where("confirmed").select("booking_id", F.col("ts").alias("issued_at"))
        claims = bookings.active_claims_needing_tickets(booking, confirmed).join(confirmed, "booking_id")
        new = t["ticket"].limit(0)
        if not claims.isEmpty():
            new = bookings.issue_tickets(claims, tickets, secret or secret_of(t["ticket"]), bookings.max_id(t["ticket"]))
        return {
            "outcomes": out.select("seq", "booking_id", "outcome", "amount", "confirmed"),
            "payment": bookings.recorded_payments(out, bookings.max_id(t["payment"])), "ticket": new,
        }

    return apply
