"""Near-duplicate documents by Order MinHash and banded alignment.

Every text is a sequence of 5-word shingles, each labelled with its occurrence.
A band takes the three labels with the smallest hashes and hashes them in text
order, so it agrees for texts that share them in the same order. Texts that
agree in a band are candidates. Two aligned texts are linked if their common shingle
sequence is at least 0.8 of both together; linked texts form classes. Within a band
value, each text is first aligned with the most central one, the text with most
candidates, which in a group of edited copies is the one nearest to all. That joins
most of a group. Then all candidates still in different classes are compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.spread import join_frequent
from seatledger.llm.storage import stored
from seatledger.llm.words import mix, shingles, split_words, text_buffer, text_slices

SIMILARITY = 0.8
BANDS = 20
LABELS = 3
_LINKS_PER_SLICE = 1000
#: Up to so many keys of candidate texts are sent to every task.
_BROADCAST_KEYS = 1_000_000
#: Texts with a common band value meet in blocks of about so many texts and words.
_BLOCK_TEXTS, _BLOCK_WORDS = 1000, 1_000_000


def _labelled(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Tell apart the occurrences of a shingle in its text."""
    key = hashes ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    times = np.zeros(len(key), np.uint64)
    times[order] = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
    return mix(hashes + times * np.uint64(0x9E3779B97F4A7C15))


def band_values(hashes: np.ndarray, row: np.ndarray, rows: int, bands: int = BANDS) -> np.ndarray:
    """Per text (that has words) and band, the hash of its smallest labels in text order."""
    values = np.zeros((rows, bands), np.uint64)
    if not len(hashes):
        return values
    labels = _labelled(hashes, row)
    start = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    counts = np.diff(np.append(start, len(row)))
    for band in range(bands):
        drawn = mix(labels ^ np.uint64(0xD6E8FEB86659FD93 * (band + 1) & ((1 << 64) - 1)))
        places = []
        for _ in range(LABELS):
            least = np.flatnonzero(drawn == np.repeat(np.minimum.reduceat(drawn, start), counts))
            places.append(least[np.searchsorted(least, start)])
            drawn[places[-1]] = np.uint64((1 << 64) - 1)
        total = np.full(len(start), band, np.uint64)
        for place in np.sort(places, axis=0):
            total = mix(total * np.uint64(3) + labels[place])
        values[row[start], band] = total
    return values


def _sketches(texts: DataFrame) -> DataFrame:
    """Per text its 16-bit word codes, their number, and band values (none without words)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_buffer(batch.column(1))
            words = split_words(data, offsets)
            hashes, row, _ = shingles(words, len(batch))
            bands = band_values(hashes, row, len(batch)).view(np.int64)
            codes = (words.hash >> np.uint64(48)).astype("<u2")
            cuts = np.searchsorted(words.row, np.arange(len(batch) + 1))
            packed = [codes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            listed = [b.tolist() if p else [] for b, p in zip(bands, packed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary()), pa.array(np.diff(cuts)), pa.array(listed, pa.list_(pa.int64()))],
                ["text_key", "words", "n_words", "bands"],
            )

    return texts.mapInArrow(run, "text_key long, words binary, n_words long, bands array<long>")


def _shingle_labels(packed: bytes) -> np.ndarray:
    """The labelled shingles of a text's word codes, in text order."""
    codes = np.frombuffer(packed, "<u2").astype(np.uint64)
    n = max(len(codes) - 4, 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(5, len(codes))):
        total = mix(total * np.uint64(3) + codes[i : i + n])
    return _labelled(total, np.zeros(n, np.int64))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Length of the common shingle sequence of two texts, given by their shingle labels, over that of both together.

    Only shingles whose positions differ by less than texts of the least accepted similarity allow are
    aligned. Labelled shingles are unique in a text, so their longest common
    sequence is the longest rising run of matched positions.
    """
    both = len(a) + len(b)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= both * (1 - SIMILARITY) / (1 + SIMILARITY) + 1
    j = j[near][np.argsort(i[near])]
    common = len(j)
    if common and not np.all(j[1:] > j[:-1]):
        tails: list[int] = []
        for place in j.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        common = len(tails)
    return common / (both - common)


def _looked_up(found: dict[int, int], key: Column) -> Column:
    """The value of a key in a small table; null if it has none."""
    table = F.map_from_arrays(*[F.lit(list(column)).cast("array<bigint>") for column in (found.keys(), found.values())])
    return F.element_at(table, key) if found else F.lit(None).cast("bigint")


def _shared_bands(texts: DataFrame) -> DataFrame:
    """Texts that share band values with others: text_key, n_words, those values, and the sum of their sizes.

    ``often`` has the values that over a thousandth of all rows have. They are fewer than
    a thousand, so a text's own list is matched with them and only its ``rare`` values are shuffled.
    """
    rows = texts.select("text_key", "bands")
    sizes = stored(
        rows.select(F.explode("bands").alias("band")).groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band-sizes"
    )
    frequent = F.col("size") * 1000 > F.lit(texts.count() * BANDS)
    often = {r.band: r.size for r in sizes.where(frequent).collect()}
    listed = F.lit(list(often)).cast("array<bigint>")
    rare = (
        rows.select("text_key", F.explode(F.array_except("bands", listed)).alias("band")).join(sizes.where(~frequent), "band")
        .groupBy("text_key").agg(F.collect_list("band").alias("rare"), F.sum("size").alias("others"))
    )
    central = F.aggregate("often", F.lit(0).cast("bigint"), lambda total, band: total + _looked_up(often, band))
    return stored(
        texts.select("text_key", "n_words", F.array_intersect("bands", listed).alias("often")).join(rare, "text_key", "left")
        .where("size(often) > 0 or rare is not null")
        .select("text_key", "n_words", "often", "rare", (central + F.coalesce("others", F.lit(0))).alias("central")),
        "shared-bands",
    )


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Every text with the most central text of each band value that it shares."""
    centre = F.max(F.struct("central", "text_key"))["text_key"].alias("centre")
    often = dict(map(tuple, shared.select("central", "text_key", F.explode("often").alias("band")).groupBy("band").agg(centre).collect()))
    rare = shared.select("central", "text_key", F.explode("rare").alias("band"))
    near = F.array_distinct(F.transform("often", lambda band: _looked_up(often, band)))
    return (
        shared.select("text_key", F.explode(near).alias("centre"))
        .unionByName(rare.join(rare.groupBy("band").agg(centre), "band").select("text_key", "centre"))
        .where("text_key != centre").distinct()
    )


def _words_of(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Word codes of at least the texts with these keys. Most texts have no candidate:
    where the others are few enough, the rest is dropped before it is shuffled."""
    words = texts.select("text_key", "words")
    wanted = keys.distinct()
    return words.join(F.broadcast(wanted), "text_key", "left_semi") if wanted.count() <= _BROADCAST_KEYS else words


def _links(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that alignment confirms. A centre with many pairs is copied, once
    for each thousand, so that no task gets them all."""
    sizes = pairs.groupBy(F.col("centre").cast("string").alias("name")).agg(F.count("*").alias("pairs"))
    slices = F.ceil(F.col("pairs") / _LINKS_PER_SLICE).cast("int")
    dealt = join_frequent(
        pairs.withColumn("name", F.col("centre").cast("string")), sizes, "name", "pairs", pairs.count(), F.col("text_key")
    ).withColumn("slice", F.pmod(F.xxhash64("text_key"), slices))
    words = _words_of(texts, pairs.select("text_key").union(pairs.select("centre")))
    centres = (
        sizes.select(F.col("name").cast("long").alias("centre"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"))
        .join(words.select(F.col("text_key").alias("centre"), F.col("words").alias("centre_words")), "centre")
    )
    joined = dealt.join(words, "text_key").join(centres, ["centre", "slice"]).select(
        "text_key", "centre", "words", "centre_words"
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, centres = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            labels = ((_shingle_labels(a), _shingle_labels(b)) for a, b in zip(words, centres))
            alike = pa.array([similarity(a, b) >= SIMILARITY for a, b in labels], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(alike)

    return joined.mapInArrow(run, "u long, v long")


def joining_pairs(labels: list[np.ndarray], group: np.ndarray, block: np.ndarray, within: bool) -> list[tuple[int, int]]:
    """Similar texts of different groups, one pair for each two groups that they join.

    Compares texts of one block if ``within``, else of different blocks. Texts are only
    aligned if they have enough labels in common, in whatever order.
    """
    order = np.argsort([len(x) for x in labels], kind="stable")
    labels, block = [labels[i] for i in order], block[order]
    group = np.unique(group[order], return_inverse=True)[1]
    size = np.array([len(x) for x in labels])
    start = np.concatenate([[0], np.cumsum(size)])
    distinct, ids = np.unique(np.concatenate(labels), return_inverse=True)
    marked = np.zeros(len(distinct), bool)
    largest = group == np.bincount(group).argmax()
    found = []
    # Of two texts in different groups, one at least is outside the largest.
    for i in np.flatnonzero(~largest):
        lo, hi = np.searchsorted(size, [np.floor(size[i] * SIMILARITY), np.ceil(size[i] / SIMILARITY) + 1])
        marked[ids[start[i] : start[i + 1]]] = True
        common = np.add.reduceat(marked[ids[start[lo] : start[hi]]], start[lo:hi] - start[lo], dtype=np.int64)
        marked[ids[start[i] : start[i + 1]]] = False
        near = common >= SIMILARITY * (size[lo:hi] + size[i] - common)
        for j in lo + np.flatnonzero(near & ((block[lo:hi] == block[i]) == within)):
            if group[i] != group[j] and similarity(labels[i], labels[j]) >= SIMILARITY:
                found.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return found


def _blocks(texts: Column, words: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.greatest(texts / _BLOCK_TEXTS, words / _BLOCK_WORDS))).cast("int")


def _cells(apart: DataFrame) -> DataFrame:
    """Deal the texts of divided band values into cells (low, high) where any two of different classes meet.

    Texts of the largest class need not meet each other. Their blocks, numbered from -1 down, meet
    those of the other texts, numbered from 0 up; these meet each other too.
    """
    drawn, last = F.xxhash64("text_key"), F.col("outside") - 1
    largest = F.col("class") == F.col("largest")
    own = F.when(largest, -1 - F.pmod(drawn, F.col("inside"))).otherwise(F.pmod(drawn, F.col("outside"))).cast("int")
    others = F.when(largest, F.sequence(F.lit(0), last)).otherwise(F.sequence(-F.col("inside"), last))
    return apart.select("text_key", "band", "class", own.alias("block"), F.explode(others).alias("other")).select(
        "text_key", "band", "class", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )


def _remaining_links(texts: DataFrame, shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """Links that join texts of different classes which share a band value.

    Texts with a frequent band value are dealt into blocks, and the blocks meet in
    groups of their own, so that no task gets all of them.
    """
    placed = stored(
        shared.join(grouped, F.col("text_key") == F.col("u"), "left")
        .select("text_key", "n_words", "often", "rare", F.coalesce("v", "text_key").alias("class")),
        "placed-texts",
    )

    def divided(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("band", "class").agg(F.count("*").alias("size"), F.sum("n_words").alias("words"))
        most = F.max(F.struct("size", "words", "class"))
        found = sizes.groupBy("band").agg(
            F.count("*").alias("classes"), F.sum("size").alias("size"), F.sum("words").alias("words"), most.alias("most")
        )
        several = _blocks(F.col("size"), F.col("words")) > 1
        inside = _blocks(F.col("most.size"), F.col("most.words"))
        outside = _blocks(F.col("size") - F.col("most.size"), F.col("words") - F.col("most.words"))
        # Texts that fit one block all meet in it.
        return found.where("classes > 1").select(
            "band", F.when(several, F.col("most.class")).alias("largest"),
            F.when(several, inside).otherwise(0).alias("inside"), F.when(several, outside).otherwise(1).alias("outside"),
        )

    often, rare = (
        placed.select("text_key", "n_words", "class", F.explode(bands).alias("band")) for bands in ("often", "rare")
    )
    # Frequent values are fewer than a thousand.
    apart = often.join(F.broadcast(divided(often)), "band").unionByName(rare.join(divided(rare), "band"))
    dealt = stored(_cells(apart), "cells")

    def run(table: pa.Table) -> pa.Table:
        keys = table["text_key"].to_numpy()
        labels = [_shingle_labels(x) for x in table["words"].to_pylist()]
        within = table["low"][0] == table["high"][0]
        pairs = joining_pairs(labels, table["class"].to_numpy(), table["block"].to_numpy(), within)
        u, v = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"u": keys[u], "v": keys[v]})

    words = _words_of(texts, dealt.select("text_key"))
    return dealt.join(words, "text_key").groupBy("band", "low", "high").applyInArrow(run, "u long, v long")


def _towards_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the least of u and its neighbours in ``least``."""
    least = edges.groupBy(F.col("u").cast("string").alias("name")).agg(
        F.min("v").alias("least"), F.count("*").alias("edges")
    )
    named = edges.withColumn("name", F.col("u").cast("string"))
    joined = join_frequent(named, least, "name", "edges", edges.count(), F.col("v"))
    return joined.select("u", "v", F.least("u", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Connect linked keys: every key ``u`` of a group with the group's least key ``v``.

    Turns the edges into stars step by step: neighbours that are greater than a
    key move to its least neighbour, then the smaller ones do. Ends when a round
    changes nothing; each round is written to the shared folder.
    """
    edges = stored(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges
        state = seen
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        moved = _towards_least(stored(large, "edges"))
        own = moved.select("u", F.col("least").alias("v"))
        others = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v")
        edges = stored(own.unionByName(others).distinct(), "edges")


def classes(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents: doc_id, class_id (the least doc_id of its
    class), class_size, class_key, which only rows of the class share, and text_key, which
    equal texts share.

    Equal texts are always in one class, empty ones too; a null text is empty.
    Texts of under five words count as one shingle. Every row gives one row;
    rows without a doc_id are grouped like others, and a class of only such rows has
    a null class_id. Texts are told apart by a 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))
    texts = stored(_sketches(keyed.select("text_key", "text")).dropDuplicates(["text_key"]), "text-sketches")
    shared = _shared_bands(texts)
    central = components(_links(texts, stored(_central_pairs(shared), "central-pairs")))
    grouped = components(central.unionByName(_remaining_links(texts, shared, central)))
    single = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    rooted = single.join(grouped, F.col("text_key") == F.col("u"), "left").select(
        F.col("text_key").cast("string").alias("text_name"), "first", "copies",
        F.coalesce("v", "text_key").cast("string").alias("root"),
    )
    rooted = stored(rooted, "classes")
    whole = rooted.groupBy("root").agg(
        F.min("first").alias("class_id"), F.sum("copies").alias("class_size"), F.count("*").alias("texts")
    )
    named = join_frequent(rooted, whole, "root", "texts", rooted.count(), F.col("text_name"))
    rows = keyed.select("doc_id", F.col("text_key").cast("string").alias("text_name"))
    found = named.select("text_name", "copies", "class_id", "class_size", F.col("root").cast("long").alias("class_key"))
    return join_frequent(rows, found, "text_name", "copies", docs.count(), F.col("doc_id")).select(
        "doc_id", "class_id", "class_size", "class_key", F.col("text_name").cast("long").alias("text_key")
    )
