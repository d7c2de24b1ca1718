"""Threshold-scaled document fingerprints.

A fingerprint keeps every 5-word shingle hash below a fixed fraction of the hash
range, so its size follows the text and two fingerprints can be merged or
compared whatever the lengths. Texts too short to fill it keep a larger
fraction, up to all their shingles. The fingerprint is hexadecimal: its
threshold, then the kept hashes in ascending order, 16 digits each. Two
fingerprints are compared below the smaller of their thresholds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.spread import SMALLEST, cut_points, partitions, range_part
from seatledger.llm.words import shingles, split_words, text_buffer, text_slices

FRACTION = 1 / 16
LEAST = 64
_TOP = (1 << 64) - 1


def sketch(column: pa.Array, fraction: float = FRACTION, least: int = LEAST) -> list[np.ndarray]:
    """Per text its threshold followed by the kept hashes, ascending.

    ``least`` is the number of hashes that a short text is expected to keep. A
    null text is empty; a text without words keeps no hash.
    """
    data, offsets = text_buffer(column)
    rows = len(column)
    hashes, row, _ = shingles(split_words(data, offsets), rows)
    counts = np.bincount(row, minlength=rows)
    share = np.clip(least / np.maximum(counts, 1), fraction, 1.0)
    limits = np.array([min(_TOP, int(s * (1 << 64))) for s in share.tolist()], np.uint64)
    kept = hashes <= limits[row]
    hashes, row = hashes[kept], row[kept]
    cuts = np.searchsorted(row, np.arange(rows + 1))
    return [
        np.concatenate([limits[i : i + 1], np.unique(hashes[cuts[i] : cuts[i + 1]])]) for i in range(rows)
    ]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other has too (0 to 1).

    Two texts without words are alike (1), as are two whose common threshold
    leaves both empty and that are equal.
    """
    limit = min(a[0], b[0])
    x, y = a[1 : np.searchsorted(a[1:], limit, "right") + 1], b[1 : np.searchsorted(b[1:], limit, "right") + 1]
    if not len(x) or not len(y):
        return float(np.array_equal(a, b))
    return len(np.intersect1d(x, y, assume_unique=True)) / min(len(x), len(y))


def to_text(sketched: np.ndarray) -> str:
    return sketched.astype(">u8").tobytes().hex()


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``fingerprint`` to rows with a text."""
    kept = [c for c in docs.columns if c != "fingerprint"]
    schema = docs.select(*kept).withColumn("fingerprint", F.lit("")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = [to_text(s) for s in sketch(batch.column(batch.schema.get_field_index(text)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*kept, "fingerprint"])

    return docs.select(*kept).mapInArrow(run, schema)


def _with_successors(docs: DataFrame) -> DataFrame:
    """Documents by descending doc_id within ranges, each range ending with a copy
    (``ahead``) of the document that follows it; the last is followed by the first.

    Only the largest key of each range goes to the driver.
    """
    keyed = docs.select(
        F.coalesce("doc_id", F.lit(SMALLEST)).alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    parts = partitions(docs)
    cuts = cut_points(keyed, F.col("key"), parts)
    keyed = keyed.withColumn("part", range_part(F.col("key"), cuts))
    firsts = {r.part: r.first for r in keyed.groupBy("part").agg(F.max("key").alias("first")).collect()}
    used = sorted(firsts)
    own = F.struct(F.col("part"), F.lit(False).alias("ahead"))
    place = F.array(own)
    if used:
        # The first document of a range also follows the range above it.
        above = {p: used[(i + 1) % len(used)] for i, p in enumerate(used)}
        to = F.element_at(F.create_map(*[F.lit(x) for pair in above.items() for x in pair]), F.col("part"))
        is_first = F.col("key").isin(list(firsts.values()))
        place = F.when(is_first, F.array(own, F.struct(to.alias("part"), F.lit(True).alias("ahead")))).otherwise(place)
    return (
        keyed.withColumn("place", F.explode(place))
        .select("place.part", "place.ahead", "key", "doc_id", "text")
        .repartitionById(len(cuts) + 1, F.col("part"))
        .sortWithinPartitions("part", "ahead", F.desc("key"), "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare.

    The edited text replaces the second half of the text (rounded down) by as
    many characters from the start of the next document, in descending order of
    doc_id; the last is followed by the first. A null text is empty; documents
    without an id come last, and equal ids are ordered by text. Each input row
    gives one row; other columns are ignored.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ahead, texts = (batch.column(batch.schema.get_field_index(c)) for c in ("doc_id", "ahead", "text"))
        plain = texts.to_pylist()
        own = [i for i, copy in enumerate(ahead.to_pylist()[:-1]) if not copy]
        edited = []
        for i in own:
            half = len(plain[i]) // 2
            edited.append(plain[i][: len(plain[i]) - half] + plain[i + 1][:half])
        sketched, changed = sketch(texts), sketch(pa.array(edited, pa.string()))
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": ids.take(pa.array(own, pa.int64())),
                "n_chars": pa.array([len(plain[i]) for i in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array([to_text(sketched[i]) for i in own], pa.string()),
                "edited_fingerprint": pa.array([to_text(s) for s in changed], pa.string()),
                "near_edited": pa.array([containment(sketched[i], s) for i, s in zip(own, changed)], pa.float64()),
                "near_next": pa.array([containment(sketched[i], sketched[i + 1]) for i in own], pa.float64()),
            }
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in text_slices(batches):
            joined = pa.concat_batches([held, batch]) if held else batch
            yield compare(joined)
            held = joined.slice(len(joined) - 1)

    return _with_successors(docs).mapInArrow(run, schema)
