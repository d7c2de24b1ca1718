"""How corpus filters overlap: what each removes in every possible order.

A document is described by the set of filters it fails, one bit each, so a part
of the corpus is at most ``2 ** filters`` counts, whatever its size. Every subset
of filters is visited by switching one filter at a time (a Gray code), which
gives the survivors of each subset; a filter's effect at any place in any order is
then the difference of two of these states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.spread import join_frequent
from seatledger.llm.storage import stored

FILTERS = "ABCDE"

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def survivors(cells: np.ndarray) -> np.ndarray:
    """Totals left by every subset of filters.

    ``cells[m]`` holds the totals of the documents that fail exactly the filters in
    the bits of ``m``; row ``s`` of the result those left when the filters in the
    bits of ``s`` are active.
    """
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)
    states = np.zeros_like(cells)
    left, active = cells.sum(axis=0), 0
    states[0] = left
    for step in range(1, len(cells)):
        switched = step & -step
        active ^= switched
        failing = (masks & switched) > 0
        if active & switched:
            left = left - cells[failing & (failures == 0)].sum(axis=0)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            left = left + cells[failing & (failures == 0)].sum(axis=0)
        states[active] = left
    return states


def orders(part: str, cells: np.ndarray, filters: Sequence[str]) -> Iterator[tuple]:
    """The rows of one part: every order of the filters, step by step."""
    states = survivors(cells)
    n = len(filters)
    shapley = [0] * n
    for active in range(len(cells)):
        before = active.bit_count()
        for f in range(n):
            if not active >> f & 1:
                removed = states[active, 0] - states[active | 1 << f, 0]
                shapley[f] += int(removed) * factorial(before) * factorial(n - before - 1)
    for order in permutations(range(n)):
        active = 0
        for step, f in enumerate(order, 1):
            lost = states[active] - states[active | 1 << f]
            active |= 1 << f
            fails = states[0, 0] - states[1 << f, 0]
            yield (
                part, "".join(filters[i] for i in order), step, int(states[active, 0]), int(lost[0]),
                int(fails - lost[0]), int(cells[1 << f, 0]), int(lost[1]), int(lost[2]), shapley[f],
            )


def interactions(failures: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What every filter removes at each place of every order, per part of the corpus.

    ``failures``: one row per document with its ``part``, ``mask`` (bit i: it fails
    ``filters[i]``), ``good`` and ``toxic`` (booleans, null: false).
    """
    counts = failures.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def report(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in REPORT.split(", ")]
        for frame in frames:
            for part, found in zip(frame["part"], frame["cells"]):
                cells = np.zeros((1 << len(filters), 3), np.int64)
                for cell in found:
                    cells[cell["mask"]] = cell["n"], cell["good"], cell["toxic"]
                yield pd.DataFrame(orders(part, cells, filters), columns=columns)

    return parts.mapInPandas(report, REPORT)


def _mask(*failed: Column) -> Column:
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each document fails, with its source and labels.

    A: under 200 words; B: fewer than half of its words are distinct; C: over 2% of
    its characters are capitals A-Z; D: it holds one of ``#$%&*|``; E: a document with
    a smaller doc_id has the same text. Words are divided by white space. A null text
    is empty, a null source the part ''. A document without an id never fails E, nor do
    equal ids with one text; of repeated labels of one id, any 1 counts.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    measured = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.md5(text).alias("text_key"),
        F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"),
        capitals.cast("long").alias("capitals"), F.length(text).alias("length"), text.rlike("[#$%&*|]").alias("marks"),
    )
    flags = stored(
        measured.select(
            "doc_id", "part", "text_key",
            _mask(
                F.col("words") < 200,
                100 * F.col("distinct").cast("long") < 50 * F.col("words").cast("long"),
                100 * F.col("capitals") > 2 * F.col("length").cast("long"),
                F.col("marks"),
            ).alias("own"),
        ),
        "filter-failures",
    )
    copies = flags.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))
    marked = join_frequent(
        flags, copies.where("copies > 1"), "text_key", "copies", flags.count(), F.col("doc_id")
    )
    judged = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    again = F.when(F.col("doc_id") > F.col("first_id"), 1 << 4).otherwise(0)
    return marked.join(judged, "doc_id", "left").select("part", (F.col("own") + again).alias("mask"), "good", "toxic")
