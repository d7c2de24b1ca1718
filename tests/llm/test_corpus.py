"""Corpus operators that join or regroup documents, on small made-up tables."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seatledger.llm import language_model, mixing, near_dedup, token_counts, warc
from seatledger.llm.spread import join_frequent
from seatledger.llm.storage import shared_folder, stored
from tests.llm.test_texts import DOCS, TOKENIZERS, words

RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def family(spark):
    """A text, 30 copies with one changed word each, exact copies, and unrelated texts."""
    base = words(1, 150).split()
    rows = [(1, " ".join(base)), (2, " ".join(base)), (2, " ".join(base)), (None, " ".join(base))]
    for i in range(30):
        rows.append((10 + i, " ".join([*base[: 5 * i], f"changed{i}", *base[5 * i + 1 :]])))
    rows += [(100 + i, words(100 + i, 150)) for i in range(30)] + [(200, None), (201, ""), (202, "one word"), (203, "other")]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], DOCS)


def test_near_duplicates_form_one_class(family):
    found = near_dedup.classes(family).collect()
    assert len(found) == family.count()
    by_id = {r.doc_id: r for r in found}
    assert {by_id[i].class_id for i in [None, 1, 2, *range(10, 40)]} == {1}
    assert by_id[1].class_size == 34
    assert all(by_id[i].class_id == i for i in [*range(100, 130), 202, 203])
    assert by_id[201].class_id == 200
    assert near_dedup.classes(family.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 16])
def test_near_duplicates_lose_no_link_in_a_group_of_edits(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "_BLOCK_TEXTS", block)
    draw, copies = random.Random(25), []
    for _ in range(60):
        copy = words(1, 150).split()
        for at in draw.sample(range(150), draw.randint(2, 6)):
            copy[at] = f"changed{draw.randrange(10**6)}"
        copies.append(copy)
    runs = [[tuple(c[i : i + 5]) for i in range(146)] for c in copies]
    least = list(range(60))
    for i in range(60):
        for j in range(i):
            common = sum(a == b for a, b in zip(runs[i], runs[j]))
            if common >= 0.8 * (292 - common):
                a, b = sorted((least[i], least[j]))
                least = [a if x == b else x for x in least]
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.classes(docs).collect()} == dict(enumerate(least))


def test_components_join_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "u long, v long")
    found = {r.u: r.v for r in near_dedup.components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_join_with_a_frequent_key_equals_a_plain_join(spark):
    left = spark.range(3000).select("id", F.expr("if(id % 3 = 0, 'hot', if(id % 100 = 1, null, cast(id as string)))").alias("k"))
    right = left.where("k is not null and id % 7 != 1").groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    found = join_frequent(left, right, "k", "n", 3000, F.col("id"))
    assert sorted(found.collect(), key=str) == sorted(left.join(right, "k", "left").select("id", "k", "n", "top").collect(), key=str)


def test_mixing_meets_target_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), F.expr("if(id < 5000, 'big', if(id < 5900, 'small', null))").alias("source")
    )
    found = {r.source: r["count"] for r in mixing.mix(docs, {"big": 1.0, "small": 1.0}).groupBy("source").count().collect()}
    assert None not in found
    assert abs(found["big"] - 3000) < 5 * 3000**0.5 and abs(found["small"] - 3000) < 5 * (3000 * (1 + 3000 / 900)) ** 0.5
    assert sorted(mixing.mix(docs).collect(), key=str) == sorted(mixing.mix(docs).collect(), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0
    own = docs.select("*", *[F.lit("mine").alias(c) for c in ("_source", "_sums", "_documents", "_order", "doc", "rate")])
    assert sorted(mixing.mix(own).select(*docs.columns, "copy").collect(), key=str) == sorted(mixing.mix(docs).collect(), key=str)
    assert mixing.mix(own).where("_source != 'mine' or _sums != 'mine' or _documents != 'mine' or _order != 'mine' or doc != 'mine'").count() == 0


def test_token_totals_follow_signed_changes_once(spark, family):
    store = shared_folder(spark, "totals")
    counts = stored(token_counts.count_tokens(family, RANKS), "counts")
    gone, revised = counts.where("doc_id >= 100"), counts.where("doc_id < 10")
    new = revised.withColumn("n_tokens", F.col("n_tokens") + 5)
    token_counts.commit(store, "load", token_counts.changes(None, counts))
    token_counts.commit(store, "change", token_counts.changes(gone.unionByName(revised), new))
    token_counts.commit(store, "change", token_counts.changes(gone.unionByName(revised), new))
    token_counts.commit(store, "change", token_counts.changes(None, counts))
    now = counts.where("doc_id is null or doc_id between 10 and 99").unionByName(new)
    expected = token_counts.changes(None, now)
    assert sorted(token_counts.totals(spark, store).collect()) == sorted(expected.collect())
    empty = shared_folder(spark, "totals")
    token_counts.commit(empty, "load", token_counts.changes(None, counts.limit(0)))
    assert token_counts.totals(spark, empty).count() == 0


def test_archives_give_every_page_back(spark):
    rows = [(1, "http://a/\r\n1", "<p>é</p>\r\n\r\n"), (2, None, "<p>é</p>\r\n\r\n"), (3, "u", None), (4, "u", ""), (None, "u", "x"), (5, "u", "y" * 3_000_000), (5, "u", "y" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = shared_folder(spark, "archives")
    index = stored(warc.write(pages, folder), "index")
    found = sorted((str(r.page_id), r.record_type, r.payload_bytes, r.refers_to) for r in warc.read(index, folder).collect())
    assert found == sorted([("1", "revisit", 13, 2), ("2", "response", 13, None), ("3", "revisit", 0, 4), ("4", "response", 0, None),
                            ("None", "response", 1, None), ("5", "response", 3_000_000, None), ("5", "response", 3_000_000, None)])
    assert warc.find(index, 2, folder)["payload"].decode() == "<p>é</p>\r\n\r\n"
    assert warc.find(index, 99, folder) is None
    assert warc.write_and_read(pages.limit(0)).count() == 0


def test_language_model_learns_and_counts_words(spark):
    draw = random.Random(4)
    phrases = [words(i, 6) for i in range(12)]
    texts = [(i, " ".join(draw.choices(phrases, k=12))) for i in range(300)] + [(900, None), (901, words(77, 70))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 5 == 1, RANKS).collect()}
    taught = [(t or "").split() + [""] for i, t in texts if i % 5 != 1]
    total, distinct = sum(map(len, taught)), len({w for t in taught for w in t})
    assert len(rows) == len(texts)
    assert rows[900].n_tokens == 1 and rows[900].train_tokens == total
    ends = len(taught)
    assert math.isclose(rows[900].base_score, math.log10((ends + 0.5) / (total + 0.5 * (distinct + 1))))
    assert rows[901].n_known == 1
    held_out = [r.score / r.n_tokens for r in rows.values() if r.held_out and r.doc_id < 900]
    assert sum(held_out) / len(held_out) > rows[901].score / rows[901].n_tokens + 1


def test_language_model_learns_tokens_from_all_of_a_long_text(spark):
    text = words(5, 2000)
    ranks = language_model.read_definition(RANKS)
    model = language_model.train(spark.createDataFrame([(text,)], "text string"), ranks)
    seen = np.unique(language_model._encoding(ranks).encode_ordinary(text))
    never = np.setdiff1d(np.arange(len(model.within) - 1), seen)
    assert model.within[seen].min() > model.within[never].max()


def test_language_model_cuts_texts_into_tokens_once(spark):
    """Texts are read for their tokens, to count words, and to look the counts up."""
    texts, read = [(i, words(i, 20)) for i in range(40)], spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    docs = spark.createDataFrame(texts, "doc_id long, text string").mapInArrow(count, "doc_id long, text string")
    assert language_model.score(docs, F.col("doc_id") % 5 == 1, RANKS).count() == len(texts)
    assert read.value <= 3 * len(texts)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, family, tmp_path):
    family.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    docs = family.withColumn("kept", F.lit("k")).withColumn("secrets", F.lit("s")).withColumn("copy", F.lit("c"))
    sizes = []
    for _, stage in corpus_pipeline.STAGES:
        out = stored(stage(spark, docs, str(tmp_path)), "stage")
        sizes.append(out.count())
        assert stage is corpus_pipeline.token_ids or out.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        docs = out
    assert sizes[:3] == [64, 31, 31]
