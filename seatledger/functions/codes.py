"""Ticket codes: 'TKT-' and 12 upper-case hexadecimal digits, unique and repeatable.

A code is the first 12 hex digits of SHA-256 over a caller-held secret, the
claim id and an attempt number. The same inputs give the same code, so a rerun
issues the same tickets. 48 bits collide rarely but not never (likely around
20 million tickets), so colliding codes are re-derived with the next attempt
number until every code is unique among old and new tickets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.session import checkpoint_dir, require_checkpoint_dir

CODE_PREFIX = "TKT-"
CODE_HEX_DIGITS = 12


def code_for(secret: str, claim_id: Column, attempt: Column) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(secret), claim_id.cast("string"), attempt.cast("string")), 256)
    return F.concat(F.lit(CODE_PREFIX), F.upper(F.substring(digest, 1, CODE_HEX_DIGITS)))


def secret_of(ticket: DataFrame) -> str:
    """A secret that only holders of the ticket table know: a digest of all codes in it.

    It is the same for every run over the same tickets. A table without tickets
    has none, so its first tickets need a secret of the caller's own.
    """
    codes = ticket.agg(F.sum(F.xxhash64("qr_code").cast("decimal(38,0)"))).first()[0]
    if codes is None:
        raise ValueError("no ticket has a code yet: pass a secret for the first ones")
    return str(codes)


def ticket_codes(claims: DataFrame, existing_codes: DataFrame, secret: str) -> DataFrame:
    """(booking_seat_id, qr_code) for each claim, unique among themselves and ``existing_codes``.

    ``existing_codes`` has a ``qr_code`` column. Among new codes that collide,
    the smallest claim id keeps its code and the others move to the next attempt.
    """
    old = existing_codes.select(F.col("qr_code").alias("_old")).where(F.col("_old").isNotNull()).distinct()
    state = claims.select("booking_seat_id").distinct().withColumn("attempt", F.lit(0))
    durable = checkpoint_dir(claims.sparkSession) is not None
    if durable:
        require_checkpoint_dir(claims.sparkSession)
    while True:
        coded = state.withColumn("qr_code", code_for(secret, F.col("booking_seat_id"), F.col("attempt")))
        # Each round reads the previous one; checkpointing cuts the growing lineage.
        coded = coded.checkpoint() if durable else coded.cache()
        keepers = coded.groupBy("qr_code").agg(F.min("booking_seat_id").alias("_keep"))
        clash_new = coded.join(keepers, "qr_code").where(F.col("booking_seat_id") != F.col("_keep"))
        clash_old = coded.join(old, F.col("qr_code") == F.col("_old"), "left_semi")
        bad = clash_new.select("booking_seat_id").unionByName(clash_old.select("booking_seat_id")).distinct()
        if bad.limit(1).count() == 0:
            return coded.select("booking_seat_id", "qr_code")
        bumped = bad.withColumn("_bump", F.lit(1))
        state = (
            coded.join(bumped, "booking_seat_id", "left")
            .select(
                "booking_seat_id",
                (F.col("attempt") + F.coalesce(F.col("_bump"), F.lit(0))).alias("attempt"),
            )
        )
