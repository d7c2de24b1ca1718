"""Removing long passages that occur more than once anywhere in a corpus.

A byte goes if any string of ``length`` bytes that covers it also starts somewhere
else. Strings are ranked by prefix doubling: positions are grouped by the rank of
their first bytes, then by pairs of that rank and the rank of the bytes at a growing
offset, and a position drops out as soon as its rank is unique.

Ranking every byte would take many times the corpus in shuffled rows. So the first
ranks are taken at sampled positions only. The text itself chooses them: each string
is represented by the eight bytes with the least hash near its start, so equal
strings choose alike. Successive strings with one sample form a piece. What all
strings of a piece share is its core, what they cover together its span. A piece
whose core is unique is kept; one whose span occurs again goes as a whole. The few
others, at the ends of passages, are cut into smaller pieces, down to single
strings, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.spread import join_frequent
from seatledger.llm.storage import stored
from seatledger.llm.words import mix, span_hashes, text_buffer, text_slices

_BLOCK = 1 << 20
_SMALL_PIECE = 12
_PIECE = "text_key binary, start int, strings int, back int, "


def sample_window(length: int) -> tuple[int, int]:
    """(bytes of a first rank, successive strings that may share a sample) for strings of ``length`` bytes."""
    if length < 12:
        raise ValueError("passages must have 12 bytes or more")
    rank = 1 << ((length // 3).bit_length() - 1)
    return rank, length - 2 * rank + 1


def _names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte strings, given in blocks of nearby ones, so that memory stays bounded."""
    out = np.zeros(len(start), np.uint64)
    order = np.argsort(start, kind="stable")
    cuts = np.searchsorted(start[order], np.arange(0, len(data) + _BLOCK, _BLOCK))
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            rows = order[a:b]
            low = start[rows[0]]
            out[rows] = span_hashes(data[low : end[rows].max()], start[rows] - low, end[rows] - low)
    return out


def _samples(data: np.ndarray, window: int) -> np.ndarray:
    """For every position, the least-hash eight bytes that start in the ``window`` positions from it."""
    eight = data.astype(np.uint64)
    for size in (1, 2, 4):
        eight = eight[:-size] | eight[size:] << np.uint64(8 * size)
    low = np.uint64(_BLOCK - 1)
    least = mix(eight) & ~low | np.arange(len(eight), dtype=np.uint64)
    size = 1
    while size < window:
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & low).astype(np.int64)


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first and last string start, and sample position of all pieces of some texts."""
    _, window = sample_window(length)
    ahead = window + length
    for low in range(0, len(data), _BLOCK - ahead):
        high = min(low + _BLOCK - ahead, len(data))
        rows = np.arange(np.searchsorted(offsets, low, "right") - 1, np.searchsorted(offsets, high))
        begin, stop = np.maximum(offsets[rows], low), np.minimum(offsets[rows + 1] - length + 1, high)
        rows, begin, stop = (x[stop > begin] for x in (rows, begin, stop))
        if not len(rows):
            continue
        # Strings at the very end still see a whole window of positions.
        block = np.concatenate([data[low : high + ahead], np.zeros(ahead, np.uint8)])[: high - low + ahead]
        sample = _samples(block, window) + low
        counts = stop - begin
        at = np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
        row, chosen = np.repeat(rows, counts), sample[at - low]
        new = np.ones(len(at), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        yield row[first], at[first], at[last], chosen[first]


def _batch(keys: pa.Array, row: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"text_key": keys.take(pa.array(row))} | columns)


def _span_name(data: np.ndarray, first: np.ndarray, last: np.ndarray, sample: np.ndarray, length: int) -> np.ndarray:
    """A name for the bytes a piece covers, together with where in them its strings start."""
    place = (sample - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
    return mix(_names(data, first, last + length) ^ mix(place))


def _first_pieces(docs: DataFrame, length: int) -> DataFrame:
    """All pieces of all texts, with the ranks of the first and the next bytes of their cores."""
    rank, _ = sample_window(length)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_buffer(batch.column(1))
            for row, first, last, sample in _pieces(data, offsets, length):
                starts = np.concatenate([sample, sample + rank])
                head, next_ = np.split(_names(data, starts, starts + rank).view(np.int64), 2)
                span = _span_name(data, first, last, sample, length).view(np.int64)
                yield _batch(
                    batch.column(0), row,
                    {
                        "start": (first - offsets[row]).astype(np.int32), "strings": (last - first + 1).astype(np.int32),
                        "back": (sample - first).astype(np.int32), "head": head, "next": next_, "span": span,
                    },
                )

    return docs.select("text_key", "text").mapInArrow(run, _PIECE + "head long, next long, span long")


def _smaller_pieces(texts: DataFrame, length: int, size: int) -> DataFrame:
    """The ``open`` pieces of texts cut into pieces of at most ``size`` strings, with core and span."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_buffer(batch.column(1))
            pieces = batch.column(2)
            row = np.repeat(np.arange(len(pieces)), pieces.value_lengths().to_numpy(zero_copy_only=False).astype(int))
            start, strings, back = (
                column.to_numpy(zero_copy_only=False).astype(np.int64) for column in pieces.flatten().flatten()
            )
            sample = offsets[row] + start + back
            lowest = (back - strings + 1) // size
            counts = back // size - lowest + 1
            of = np.repeat(np.arange(len(row)), counts)
            cell = (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + lowest[of]) * size
            row, sample, back, strings = row[of], sample[of], back[of], strings[of]
            first = sample - np.minimum(back, cell + size - 1)
            last = sample - np.maximum(back - strings + 1, cell)
            core = _names(data, sample - cell, sample - cell - size + 1 + length)
            yield _batch(
                batch.column(0), row,
                {
                    "start": (first - offsets[row]).astype(np.int32), "strings": (last - first + 1).astype(np.int32),
                    "back": (sample - first).astype(np.int32),
                    "core": mix(core ^ mix(cell.astype(np.uint64))).view(np.int64),
                    "span": _span_name(data, first, last, sample, length).view(np.int64),
                },
            )

    return texts.select("text_key", "text", "open").mapInArrow(run, _PIECE + "core long, span long")


def _matching(left: DataFrame, right: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """Left rows whose keys are in ``right``, which has one row per key and in ``weight`` its number of left rows.

    The few keys with over a thousandth of all ``total`` rows are broadcast, and their
    rows are dealt out evenly instead of meeting in one task.
    """
    often = F.col(weight) * 1000 > F.lit(total)
    top = right.where(often).select(*[F.col(k).alias(f"top_{k}") for k in keys])
    rest = right.where(~often).select(*[F.col(k).alias(f"rest_{k}") for k in keys])
    is_top = F.col(f"top_{keys[0]}").isNotNull()
    dealt = left.join(F.broadcast(top), [F.col(k) == F.col(f"top_{k}") for k in keys], "left").withColumn(
        "dealt", F.when(is_top, F.xxhash64("text_key", "start")).otherwise(F.col(keys[0]))
    )
    same = [F.col("dealt") == F.col(f"rest_{keys[0]}"), *[F.col(k) == F.col(f"rest_{k}") for k in keys[1:]]]
    return (
        dealt.join(rest, same, "left").where(is_top | F.col(f"rest_{keys[0]}").isNotNull()).select(*left.columns)
    )


def _settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces whose span occurs again, and one piece of each kind that shares its core with another kind."""
    total = pieces.count()
    kinds = stored(
        pieces.groupBy("core", "span").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", "start", "strings", "back")).alias("one")
        ),
        "piece-kinds",
    )
    again = _matching(pieces, kinds.where("copies > 1"), ["core", "span"], "copies", total)
    shared = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    unsettled = _matching(kinds.select("core", "one.*"), shared, ["core"], "kinds", total)
    return again.select("text_key", "start", "strings"), unsettled.select("text_key", "start", "strings", "back")


def _listed(pieces: DataFrame, name: str) -> DataFrame:
    """Pieces as one list per text: no longer than the text itself."""
    columns = [c for c in pieces.columns if c != "text_key"]
    return pieces.groupBy("text_key").agg(F.collect_set(F.struct(*columns)).alias(name))


def text_key(text: str = "text") -> Column:
    """The key by which equal texts are one: null is empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Texts with repeated passages: text_key, text, documents, and found, the runs (start, strings) of repeated strings.

    Each different text has one row, with its number of documents; a run of n strings covers n + length - 1 bytes.
    Equal texts repeat each other, so all of them go if they are long enough.
    """
    texts = docs.select(text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text")).where(
        F.octet_length("text") >= length
    )
    pieces = _first_pieces(texts, length)
    heads = pieces.groupBy("head").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    repeated = stored(
        _matching(pieces, heads, ["head"], "pieces", 2 * size // sample_window(length)[1])
        .withColumn("core", F.xxhash64("head", "next")).drop("head", "next"),
        "repeated-pieces",
    )
    found, unsettled = _settle(repeated)
    each = texts.groupBy("text_key").agg(F.any_value("text").alias("text"), F.count(F.lit(1)).alias("documents"))
    lists = _listed(found, "found").join(_listed(unsettled, "open"), "text_key", "full")
    affected = stored(each.join(lists, "text_key"), "repeating-texts")
    later = None
    level = affected.where("open is not null")
    for size in (_SMALL_PIECE, 1):
        found, unsettled = _settle(stored(_smaller_pieces(level, length, size), "smaller-pieces"))
        later = later.unionByName(found) if later else found
        if size > 1:
            level = affected.select("text_key", "text").join(_listed(unsettled, "open"), "text_key")
    none = F.expr("cast(array() as array<struct<start: int, strings: int>>)")
    return affected.join(_listed(later, "later"), "text_key", "left").select(
        "text_key", "text", "documents", F.concat(F.coalesce("found", none), F.coalesce("later", none)).alias("found")
    )


def cut_passages(texts: DataFrame, length: int = 400) -> DataFrame:
    """text_key, documents, removed (byte spans, merged) and kept (the other bytes) of texts with found passages."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            removed, kept = [], []
            for text, runs in zip(batch.column(2).cast(pa.binary()), batch.column(3)):
                data, spans, rest, at = text.as_py(), [], [], 0
                for start, end in sorted((r["start"], r["start"] + r["strings"] + length - 1) for r in runs.as_py()):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                for span in spans:
                    rest.append(data[at : span["start"]])
                    at = span["end"]
                removed.append(spans)
                kept.append(b"".join([*rest, data[at:]]))
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                ["text_key", "documents", "removed", "kept"],
            )

    return texts.select("text_key", "documents", "text", "found").where(F.size("found") > 0).mapInArrow(
        run, "text_key binary, documents long, removed array<struct<start: int, end: int>>, kept binary"
    )


def summarize(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256 after removing repeated passages.

    A null text is empty. Repeated rows repeat each other's text. Other columns are ignored.
    """
    cut = cut_passages(repeated_passages(docs, length), length).select(
        F.lower(F.hex("text_key")).alias("text_key"), "documents",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("cut_sha256"),
    )
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.md5(text).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("whole_sha256"),
    )
    none = F.lit(0).cast("long")
    joined = join_frequent(rows, stored(cut, "cut-texts"), "text_key", "documents", docs.count(), F.xxhash64("doc_id"))
    return joined.select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"),
    )
