"""Document quality: text measures, and a classifier trained on labelled documents.

The classifier is a logistic regression on hashed n-grams: single words, word
pairs, and runs of four UTF-8 bytes. A feature is the share of a text's n-grams
that fall in its bucket, so long and short texts weigh alike. Its probabilities
are calibrated on labelled rows that training leaves out, and compared with a
fixed threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.words import SPACE, Words, mix, shingles, split_words, text_buffer, text_slices

#: Labelled documents that training takes at most, evenly chosen by a hash of their id.
LABELLED_ROWS = 2000
#: Documents with at least this probability of being good are kept.
KEEP_FROM = 0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_BITS = 15
_SCALE = 30.0
_BLOCK = 1 << 20
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Model(NamedTuple):
    """Weights per n-gram kind and bucket, and the calibration's slope and offset."""

    weights: np.ndarray
    slope: float
    offset: float


def _sums(values: Callable[[np.ndarray], np.ndarray], data: np.ndarray, offsets: np.ndarray, width: int = 1):
    """Per row, the sum of ``values`` over its runs of ``width`` bytes, block by block."""
    total = np.zeros(len(offsets) - 1)
    stops = np.maximum(offsets[1:] - (width - 1), offsets[:-1])
    for lo in range(0, len(data) - width + 1, _BLOCK):
        part = values(data[lo : lo + _BLOCK + width - 1])
        sums = np.concatenate([[0.0], np.cumsum(part, dtype=np.float64)])
        total += sums[np.clip(stops - lo, 0, len(part))] - sums[np.clip(offsets[:-1] - lo, 0, len(part))]
    return total


def _byte_buckets(data: np.ndarray, width: int) -> np.ndarray:
    n = len(data) - width + 1
    code = np.zeros(n, np.uint64)
    for i in range(width):
        code = (code << np.uint64(8)) | data[i : i + n]
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)).astype(np.int64)


def _word_buckets(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and rows of the single words, then of the word pairs."""
    shift = np.uint64(64 - _BITS)
    pair = words.row[1:] == words.row[:-1]
    both = mix(words.hash[:-1][pair] + words.hash[1:][pair] * np.uint64(3))
    return [
        ((words.hash >> shift).astype(np.int64), words.row),
        ((both >> shift).astype(np.int64), words.row[1:][pair]),
    ]


_BYTE_WIDTHS = (4,)


def _logits(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    rows = len(offsets) - 1
    total = np.full(rows, float(weights[-1, 0]))
    for kind, (bucket, row) in enumerate(_word_buckets(words)):
        count = np.bincount(row, minlength=rows)
        total += _SCALE * np.bincount(row, weights[kind][bucket], rows) / np.maximum(count, 1)
    for kind, width in enumerate(_BYTE_WIDTHS, 2):
        count = np.maximum(np.diff(offsets) - (width - 1), 1)
        total += _SCALE * _sums(lambda d: weights[kind][_byte_buckets(d, width)], data, offsets, width) / count
    return total


def _features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One text's features as indexes into the flattened weights, and their values."""
    offsets = np.array([0, len(data)])
    buckets = [b for b, _ in _word_buckets(split_words(data, offsets))]
    index, value = [np.array([(2 + len(_BYTE_WIDTHS)) << _BITS])], [np.ones(1)]
    for kind in range(2 + len(_BYTE_WIDTHS)):
        counts = np.zeros(1 << _BITS)
        if kind < 2:
            counts += np.bincount(buckets[kind], minlength=1 << _BITS)
        else:
            width = _BYTE_WIDTHS[kind - 2]
            for lo in range(0, len(data) - width + 1, _BLOCK):
                part = _byte_buckets(data[lo : lo + _BLOCK + width - 1], width)
                counts += np.bincount(part, minlength=1 << _BITS)
        found = np.flatnonzero(counts)
        index.append(found + (kind << _BITS))
        value.append(_SCALE * counts[found] / max(counts.sum(), 1))
    return np.concatenate(index), np.concatenate(value)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


class Examples(NamedTuple):
    """Labelled texts as sparse feature rows: row i has the entries from ``start[i]`` to ``start[i + 1]``."""

    start: np.ndarray
    column: np.ndarray
    value: np.ndarray
    good: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Examples:
        index, value = (rows[name].combine_chunks() for name in ("index", "value"))
        start = np.concatenate([[0], np.cumsum(index.value_lengths().to_numpy())])
        return cls(start, index.flatten().to_numpy(), value.flatten().to_numpy(), rows["good"].to_numpy().astype(float))

    def parts(self, size: int = 128) -> Iterator[Examples]:
        """A few rows at a time, so that what is computed from them stays small."""
        for at in range(0, len(self.good), size):
            start = self.start[at : at + size + 1]
            inside = slice(start[0], start[-1])
            yield Examples(start - start[0], self.column[inside], self.value[inside], self.good[at : at + size])

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.value * weights[self.column], self.start[:-1])


def _regress(examples: Examples, size: int) -> np.ndarray:
    """Logistic regression by gradient steps with per-feature rates (Adam)."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, 81):
        slope = len(examples.good) * 1e-5 * weights
        for part in examples.parts():
            wrong = _sigmoid(part.logits(weights)) - part.good
            slope += np.bincount(part.column, part.value * np.repeat(wrong, np.diff(part.start)), size)
        slope /= len(examples.good)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _calibrate(logits: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into probabilities (Platt scaling)."""
    many, few = good.sum(), len(good) - good.sum()
    target = np.where(good > 0, (many + 1) / (many + 2), 1 / (few + 2))
    spread = max(float(np.abs(logits).mean()), 1e-6)
    at, x = np.array([1.0, 0.0]), np.stack([logits / spread, np.ones(len(logits))])
    for _ in range(100):
        p = _sigmoid(at @ x)
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target))
        at = at - step / max(1.0, float(np.abs(step).max()))
    return float(max(at[0], 1e-3)) / spread, float(at[1])


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> Model | None:
    """Fit the classifier on documents whose doc_id has a quality label of 0 or 1.

    Takes at most ``most`` labelled ids, the first by a hash of the id, so the
    choice is even and repeatable; contradictory labels of an id average. A
    quarter of them only calibrates. Returns None, a model that keeps all, unless
    both kinds are present in either part.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("_good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_buffer(batch.column(1))
            found = [_features(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "good": batch.column(2),
                    "index": pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                    "value": pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32())),
                }
            )

    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = known.dropDuplicates(["doc_id"]).select("doc_id", "text", "_good").mapInArrow(
        run, "doc_id long, good int, index array<int>, value array<float>"
    ).toArrow().sort_by("doc_id")
    spare = np.arange(len(rows)) % 4 == 3
    taught, kept_back = (Examples.of(rows.filter(pa.array(part))) for part in (~spare, spare))
    del rows
    if any(min(part.good.sum(), (1 - part.good).sum()) < 1 for part in (taught, kept_back)):
        return None
    size = ((2 + len(_BYTE_WIDTHS)) << _BITS) + 1
    weights = _regress(taught, size)
    logits = np.concatenate([part.logits(weights) for part in kept_back.parts()])
    table = np.zeros((3 + len(_BYTE_WIDTHS), 1 << _BITS), np.float32)
    table.flat[:size] = weights
    return Model(table, *_calibrate(logits, kept_back.good))


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, good_probability double, kept boolean"
)


def _measure(column: pa.Array, model: Model | None, keep_from: float) -> dict[str, np.ndarray]:
    data, offsets = text_buffer(column)
    rows = len(column)
    words = split_words(data, offsets)
    n_words = np.bincount(words.row, minlength=rows)
    hashes, row, at = shingles(words, rows)
    whole = n_words[row] >= 5
    _, place, times = np.unique(
        hashes[whole] ^ mix(row[whole].astype(np.uint64)), return_inverse=True, return_counts=True
    )
    first = at[whole][times[place] > 1]
    repeated = np.zeros(len(words.row), bool)
    for i in range(5):
        repeated[first + i] = True
    n_repeat = np.bincount(words.row[repeated], minlength=rows)
    dup_lines = []
    for a, b in zip(offsets, offsets[1:]):
        lines = [line for line in data[a:b].tobytes().split(b"\n") if line.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    probability = np.ones(rows)
    if model:
        probability = _sigmoid(model.slope * _logits(model.weights, data, offsets, words) + model.offset)
    return {
        "n_words": n_words,
        "word_chars": _sums(lambda d: ~SPACE[d] & ((d & 0xC0) != 0x80), data, offsets).astype(np.int64),
        "n_symbols": _sums(lambda d: _SYMBOL[d], data, offsets).astype(np.int64),
        "n_dup_lines": np.array(dup_lines, np.int64),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "good_probability": probability,
        "kept": ~failed & (probability >= keep_from),
    }


def judge(docs: DataFrame, model: Model | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add the measures and the verdict ``kept`` to every document.

    Measures count words, characters in words, symbols, lines equal to an earlier
    one, and words in 5-word windows that the text repeats. ``base_failed`` marks
    texts of under 10 words or with over 20% repeated words; the classifier judges
    the others. A null text has no words and fails. Columns named like a measure
    are replaced; all others stay.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]
    kept = [c for c in docs.columns if c not in names]
    schema = docs.select(*kept).schema
    for part in MEASURES.split(", "):
        schema = schema.add(*part.split())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = _measure(batch.column(batch.schema.get_field_index("text")), model, keep_from)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.values())], [*kept, *found])

    return docs.select(*kept).mapInArrow(run, schema)
