"""Token totals by source, language and tokenizer version, kept current by deltas.

A batch of changes is summed up to signed totals: new documents add, deleted ones
subtract, and revised ones do both. Committing appends these few rows under the
batch's name. Totals are sums over batches, each taken once, so a batch that is
committed again after a failure changes nothing.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterable, Iterator
from base64 import b64decode

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.bpe import read_definition
from seatledger.llm.words import text_slices

GROUP = ["source", "lang", "tokenizer"]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: doc_id, source, lang, tokenizer (the rank file's name), n_tokens.

    ``ranks`` is a byte-level BPE rank file. A null text has no tokens.
    """
    definition, version = read_definition(ranks), os.path.basename(ranks).partition(".")[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = {b64decode(token): int(rank) for token, rank in map(str.split, definition.splitlines())}
        encoding = tiktoken.Encoding(version, pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        for batch in text_slices(batches):
            counts = [len(encoding.encode_ordinary(t or "")) for t in batch.column(3).to_pylist()]
            columns = [*batch.columns[:3], pa.array([version] * len(batch)), pa.array(np.array(counts, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *GROUP, "n_tokens"])

    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    return docs.select("doc_id", "source", "lang", "text").mapInArrow(run, schema)


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed totals that lead from the counts of some documents to their new counts.

    ``before`` holds rows as they were counted (deleted or revised documents),
    ``after`` as they are now (new or revised ones). Repeated rows count each time.
    """
    signed = [
        rows.select(*GROUP, F.lit(sign).alias("documents"), (F.col("n_tokens") * sign).alias("tokens"))
        for rows, sign in ((before, -1), (after, 1)) if rows is not None
    ]
    both = signed[0].unionByName(signed[1]) if len(signed) == 2 else signed[0]
    return both.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit(store: str, batch: str, delta: DataFrame) -> None:
    """Append a batch's signed totals to the rollup in folder ``store``.

    A failed append leaves no rows. Committing a batch again is harmless, even with
    other counts: the totals take only the first attempt of each.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    delta.select(*GROUP, "documents", "tokens", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).coalesce(
        1
    ).write.mode("append").parquet(store)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer after all batches.

    Groups that have become empty are left out.
    """
    rows = spark.read.schema(_DELTAS).parquet(store)
    taken = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        rows.join(taken, ["batch", "attempt"], "left_semi")
        .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
