"""From raw documents to token ids for training, in five stages.

Documents of low quality go; one document of each near-duplicate class stays;
secrets are blotted out; sources are brought to their target weights; and what is
left is encoded. Each stage takes the session, the documents that its predecessor
kept, and the folder of corpus tables, and reads nothing else. All but the last
return the columns they were given, whatever further columns those are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm import bpe, mixing, near_dedup, quality, secret_scan
from seatledger.llm.jobs import read, tokenizer_path
from seatledger.llm.storage import stored


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in one, which no added column can clash with."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"))


def _together(apart: DataFrame, columns: list[str]) -> DataFrame:
    return apart.select(*[F.col("text") if c == "text" else F.col("_others")[c].alias(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality measures and the classifier trained on the labels.

    Null, empty and very short texts are rejected. Repeated rows are judged alike.
    """
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    return _together(quality.judge(_apart(docs), model).where("kept"), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class: the one with the least doc_id.

    A document without an id stays only if its whole class has none. Of rows that
    repeat an id and text, one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))
    key = F.xxhash64("doc_id", "text_key")
    kept = (
        near_dedup.classes(docs).groupBy("class_key").agg(F.min(order).alias("kept"))
        .select("kept.*").select(key.alias("_key"))
    )
    own = F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), own.alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("doc.*")


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays, with its new length in n_chars."""
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    clean = secret_scan.redact(secret_scan.scan(_apart(docs), model))
    length = F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("_others.n_chars"))
    return _together(clean.withColumn("_others", F.col("_others").withField("n_chars", length)), docs.columns)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less, and shuffle them."""
    name = "_copy"
    while name in docs.columns:
        name += "_"
    return mixing.mix(docs, copy=name).drop(name)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document: doc_id, source, lang and ids; a null text has none."""
    columns = docs.select("doc_id", "source", "lang", "text")
    return bpe.encode(columns, tokenizer_path("byte_bpe_50k.json")).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scans", secret_scans),
    ("source weights", source_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing the result of each to the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
