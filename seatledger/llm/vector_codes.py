"""Short codes for vectors: each part is replaced by the nearest of a few learned entries.

Components become integers, so distances, ties and means are exact and a rerun
gives the same codes. To find a part's nearest entry, space is cut into coarse
cells. For each cell met, the entries that could be nearest somewhere in its box are
remembered: those whose least distance to the box is not above another entry's
greatest. Only these are then measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.spread import join_frequent
from seatledger.llm.storage import stored
from seatledger.llm.words import mix

SCALE = 4096
#: Components must be smaller than this for distances to fit 64-bit integers.
LARGEST = 1 << 14
_CELL_BITS = 10
_CACHED = 1 << 16


class Nearest:
    """Finds the nearest of up to 64 entries for many parts at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.int64)
        self.factors = mix(np.arange(1, entries.shape[1] + 1, dtype=np.uint64))
        self.everything = np.uint64((1 << len(entries)) - 1)
        self.cells: dict[int, int] = {}
        self.corners = np.zeros((0, entries.shape[1]), np.int64)
        self.masks = np.zeros(0, np.uint64)

    def _possible(self, corners: np.ndarray) -> np.ndarray:
        """For each cell, a bit for every entry that no other one dominates across its box."""
        low = (corners << _CELL_BITS)[:, None, :]
        below, above = low - self.entries, self.entries - (low + (1 << _CELL_BITS) - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        possible = least <= most.min(axis=1, keepdims=True)
        return (possible.astype(np.uint64) << np.arange(len(self.entries), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def _candidates(self, parts: np.ndarray) -> np.ndarray:
        cells = parts >> _CELL_BITS
        keys = (cells.astype(np.uint64) * self.factors).sum(axis=1, dtype=np.uint64)
        distinct, first, of = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.cells) > _CACHED:
            self.cells, self.corners, self.masks = {}, self.corners[:0], self.masks[:0]
        names = distinct.tolist()
        new = [i for i, name in enumerate(names) if name not in self.cells]
        if new:
            corners = cells[first[new]]
            self.cells.update((names[i], len(self.masks) + at) for at, i in enumerate(new))
            self.corners = np.concatenate([self.corners, corners])
            self.masks = np.concatenate([self.masks, self._possible(corners)])
        at = np.array([self.cells[name] for name in names], np.int64)[of.ravel()]
        # Two cells may share a hash: a part outside the remembered cell is measured against all entries.
        return np.where((self.corners[at] == cells).all(axis=1), self.masks[at], self.everything)

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry (the lower one of equals), and the squared distance."""
        candidates = self._candidates(parts)
        best = np.full(len(parts), np.iinfo(np.int64).max)
        index = np.zeros(len(parts), np.int64)
        for i, entry in enumerate(self.entries):
            rows = np.flatnonzero(candidates >> np.uint64(i) & np.uint64(1))
            apart = parts[rows] - entry
            distance = np.einsum("ij,ij->i", apart, apart)
            closer = distance < best[rows]
            best[rows[closer]], index[rows[closer]] = distance[closer], i
        return index, best


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the vector in integer units, for all usable vectors.

    Left out are null vectors and those with null, non-finite or huge (``LARGEST``)
    components. ``vectors`` has the columns vec_id, embedding and label; others are ignored.
    """

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2).cast(pa.large_list(pa.float64()))
            values = column.flatten().to_numpy(zero_copy_only=False)
            lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            with np.errstate(invalid="ignore"):
                bad = np.concatenate([[0], np.cumsum(~(np.abs(values) < LARGEST))])
            keep = (lengths > 0) & (bad[ends[1:]] == bad[ends[:-1]])
            units = np.floor(np.where(np.repeat(keep, lengths), values, 0) * SCALE).astype(np.int32)
            lists = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(units)).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), lists], ["vec_id", "label", "units"]
            ).filter(pa.array(keep))

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInArrow(
        convert, "vec_id long, label string, units array<int>"
    )


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), parts, -1)


def train(units: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray | None:
    """Codebooks (part, entry, component) after ``rounds`` of assigning and averaging; None without vectors.

    They start from the vectors with the smallest ids. Entries without any part stay.
    Each round brings only sums per entry to the driver, which are as small as the codebooks.
    """
    first = units.orderBy(F.asc_nulls_last("vec_id"), "units").limit(entries).collect()
    if not first:
        return None
    if len(first[0].units) % parts:
        raise ValueError(f"vectors of {len(first[0].units)} components can't be cut into {parts} equal parts")
    books = np.array([row.units for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):

        def sums(batches: Iterable[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            finders = [Nearest(book) for book in books]
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for part, (finder, rows) in enumerate(zip(finders, _matrix(batch.column(0), parts).swapaxes(0, 1))):
                    index, _ = finder.find(rows)
                    np.add.at(total[part], index, np.column_stack([rows, np.ones(len(rows), np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"]
            )

        found = units.select("units").mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total"))
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for slot, value in found.collect():
            total.flat[slot] = value
        counts = total[:, :, -1:]
        books = np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), books)
    return books


def encode(units: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and error (squared distance) of every vector."""
    digits = np.array([f"{i:02x}" for i in range(256)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Nearest(book) for book in books]
        for batch in batches:
            rows = _matrix(batch.column(2), len(books))
            code, error = np.full(len(rows), "", object), np.zeros(len(rows), np.int64)
            for part, finder in enumerate(finders):
                index, distance = finder.find(rows[:, part])
                code, error = code + digits[index].astype(object), error + distance
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(code, pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    return units.mapInArrow(run, "vec_id long, label string, code string, error long")


def compress(vectors: DataFrame) -> DataFrame:
    """Train codebooks on all vectors and encode them all.

    Columns: vec_id, code, error, label_error (the errors of all vectors with this
    label; null is a label too), codebooks_sha256. Repeated rows are separate vectors.
    Vectors of another length than the one with the smallest id are left out.
    """
    units = stored(integer_vectors(vectors), "integer-vectors")
    first = units.orderBy(F.asc_nulls_last("vec_id"), "units").select(F.size("units")).first()
    usable = units.where(F.size("units") == (first[0] if first else 0))
    books = train(usable)
    if books is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        )
    coded = encode(usable, books)
    named = coded.withColumn("label", F.coalesce(F.concat(F.lit("="), "label"), F.lit("none")))
    codes = stored(named, "vector-codes")
    totals = codes.groupBy("label").agg(F.count(F.lit(1)).alias("vectors"), F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_frequent(codes, totals, "label", "vectors", codes.count(), F.col("vec_id")).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

