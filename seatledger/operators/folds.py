"""Ordered folds: apply requests one after another within a conflict key.

Some rules are inherently sequential: whether a request succeeds depends on
which earlier requests with the same conflict key (a showtime, a hall, a
booking) succeeded, and a rejected request must not block a later one. Such a
rule is a fold over the key's requests in arrival order ``(ts, seq)``.

The rows are hash-bucketed by key and sorted within partitions by
``(bucket, ts, seq)``; the grouped map then receives each bucket's rows as a
stream of Arrow batches already in that order, so memory is bounded by the
fold's own state, not by the size of any key's group. Each batch is checked to be in
order, and the job fails rather than fold out of order.

Callers first settle every request that can be judged without the fold (for
instance against the snapshot alone), so only contested requests reach it.
"""

from typing import Any, Callable, Iterator, Tuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Step = Callable[[Tuple[Any, ...], Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


class OutOfOrder(RuntimeError):
    """A fold received rows out of (ts, seq) order."""


def micros(series: pd.Series) -> np.ndarray:
    """Timestamps as integer microseconds since the epoch (nulls are not expected)."""
    return pd.to_datetime(series, utc=True).astype("datetime64[us, UTC]").to_numpy(
        dtype="datetime64[us]"
    ).astype("int64")


def instants(values: pd.Series) -> pd.Series:
    """Integer microseconds since the epoch, or nulls, as UTC timestamps; the reverse of ``micros``.

    ``pd.to_datetime`` fails on some long columns that hold both repeated values and a null.
    """
    at = values.astype("Int64").to_numpy("datetime64[us]", na_value=np.datetime64("NaT"))
    return pd.Series(at, index=values.index).dt.tz_localize("UTC")


def _in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None
    for batch in batches:
        if batch.empty:
            continue
        ts = micros(batch["ts"])
        seq = batch["seq"].to_numpy()
        ok = (ts[1:] > ts[:-1]) | ((ts[1:] == ts[:-1]) & (seq[1:] > seq[:-1]))
        if not ok.all():
            raise OutOfOrder("rows within a key are not sorted by (ts, seq)")
        first = (ts[0], seq[0])
        if last is not None and not (first > last):
            raise OutOfOrder("batches within a key are not sorted by (ts, seq)")
        last = (ts[-1], seq[-1])
        yield batch


def ordered_fold(frame: DataFrame, keys: list[str], step: Step, schema: str, buckets: int | None = None) -> DataFrame:
    """Run ``step`` over rows in (ts, seq) order, with all rows of one key together.

    Rows are grouped into ``buckets`` hash buckets of ``keys`` (default: the
    session's shuffle partition count), so a bucket holds many keys and the
    per-group cost of the grouped map is paid a few times per partition rather
    than once per key. ``step(bucket, batches)`` must keep its state per key
    (the key columns are in every row) and sees each key's rows in order.
    """
    if buckets is None:
        buckets = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))

    def run(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from step(key, _in_order(batches))

    bucket = F.pmod(F.xxhash64(*keys), F.lit(max(1, buckets)))
    return (
        frame.withColumn("_bucket", bucket)
        .repartition("_bucket")
        .sortWithinPartitions("_bucket", "ts", "seq")
        .groupBy("_bucket")
        .applyInPandas(run, schema)
    )
