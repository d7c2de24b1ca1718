"""The corpus jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm import (
    bpe,
    filter_audit,
    fingerprints,
    language_model,
    mixing,
    near_dedup,
    quality,
    repeated_text,
    secret_scan,
    token_counts,
    token_files,
    vector_codes,
    warc,
)
from seatledger.llm.storage import shared_folder
from seatledger.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table with the columns its files have."""
    return spark.read.parquet(table_path(root, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer definition in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and neighbours."""
    return fingerprints.compare_with_edits(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of all documents, by a classifier trained on the labels."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = quality.train(docs, read(spark, root, "labels"))
    return quality.judge(docs, model).drop("text")


def token_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents to token ids and decode them again; digests of both."""
    tokenizer = tokenizer or tokenizer_path("byte_bpe_50k.json")
    encoded = bpe.encode(read(spark, root, "documents").select("doc_id", "text"), tokenizer)
    return bpe.decode(encoded.drop("text"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shards(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back, and sum up each document."""
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    docs = read(spark, root, "documents")
    return token_files.write_and_read(docs, tokenizer, step=token_files.checksums, columns=token_files.CHECKSUMS)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts and a digest of the pattern matches, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.scan(docs, model)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, secret_scan.KINDS))
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    base = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC bundles and describe the records read back."""
    return warc.write_and_read(read(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix(read(spark, root, "documents"))


def token_totals(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Load a new token-count rollup with all documents and return its totals."""
    ranks = ranks or tokenizer_path("byte_bpe_50k.tiktoken")
    store = shared_folder(spark, "token-totals")
    counts = token_counts.count_tokens(read(spark, root, "documents"), ranks)
    token_counts.commit(store, "first-load", token_counts.changes(None, counts))
    return token_counts.totals(spark, store)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.classes(read(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Log probabilities of all documents; one in five, by a hash of the id, is held out of training."""
    ranks = ranks or tokenizer_path("byte_bpe_50k.tiktoken")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score(read(spark, root, "documents"), held_out, ranks)


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with their errors."""
    return vector_codes.compress(read(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without passages of 400 bytes that occur more than once."""
    return repeated_text.summarize(read(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove from each source, in every order they could run in."""
    failures = filter_audit.document_failures(read(spark, root, "documents"), read(spark, root, "labels"))
    return filter_audit.interactions(failures)
