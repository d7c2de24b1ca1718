"""Mixing sources to target weights by Poisson replication.

A source's rate is the number of times that its documents are to appear on
average. Each document draws its own count from a Poisson distribution with that
mean, by inverting the distribution at a number hashed from the document and a
seed. So the draw needs no coordination, and gives the same result when repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.spread import join_frequent, partitions

#: Without given weights, a source weighs its characters to this power, which
#: evens out sources of very different size.
POWER = 0.7
#: Tables of at most so many sources are broadcast.
BROADCAST_ROWS = 10_000


def _uniform(*of: Column) -> Column:
    """A number from 0 to below 1, hashed from the arguments."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def _poisson_sums(rate: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... up to where the rest is negligible."""

    def step(state: Column, k: Column) -> Column:
        log = state["log"] + F.log("rate") - F.log(k)
        total = F.element_at(state["sums"], -1) + F.exp(log)
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(total)).alias("sums"))

    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, step)["sums"])


def rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = POWER) -> DataFrame:
    """Per source its number of documents and its target repetition rate.

    The rates give each source its share of the corpus's characters while the
    total stays. With ``weights``, sources not named there get none. A source
    without any characters keeps its documents once on average.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("_source")).agg(
        F.count("*").alias("_documents"),
        F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("chars"),
    )
    weight = F.pow("chars", F.lit(power))
    if weights is not None:
        pairs = F.from_json(F.lit("{}"), "map<string,double>") if not weights else F.create_map(
            *[F.lit(x) for pair in weights.items() for x in pair]
        )
        weight = F.coalesce(F.element_at(pairs, F.col("_source")), F.lit(0.0))
    weighed = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    total = weighed.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") * F.lit(float(total.chars or 0) / (total.weight or 1.0)) / F.col("chars")
    return weighed.select("_source", "_documents", F.when(F.col("chars") > 0, share).otherwise(1.0).alias("rate"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0, copy: str = "copy") -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in random order.

    Returns the columns of ``docs`` and one named by ``copy``, from 1 on for each document. A
    null source counts as one named ``""``. Rows that repeat an id and text draw
    the same count. The result is dealt out to tasks by a hash and sorted by it,
    which shuffles it over the whole corpus.
    """
    sources = rates(docs, weights).withColumn("_sums", _poisson_sums(F.col("rate"))).drop("rate")
    sources = sources.persist()
    # The documents' own columns travel in one, where they can't clash with those added here.
    named = docs.select(F.struct(*[c for c in docs.columns if c != copy]).alias("doc"), F.coalesce("source", F.lit("")).alias("_source"))
    if sources.count() <= BROADCAST_ROWS:
        joined = named.join(F.broadcast(sources), "_source")
    else:
        joined = join_frequent(named, sources, "_source", "_documents", docs.count(), F.col("doc.doc_id"))
    drawn = _uniform(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))
    count = F.coalesce(F.size(F.filter("_sums", lambda total: total <= drawn)), F.lit(0))
    copies = F.when(F.col("_sums").isNotNull() & (count > 0), F.sequence(F.lit(1), count))
    return (
        joined.select("doc", F.explode(copies).alias("_copy"))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "doc.text", "_copy"))
        .repartition(partitions(docs), "_order")
        .sortWithinPartitions("_order")
        .select("doc.*", F.col("_copy").alias(copy))
    )
