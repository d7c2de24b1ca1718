"""Corpus operators on small made-up texts, against plain Python or exact round trips."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatledger.llm import bpe, elias_fano, fingerprints, jobs, quality, secret_scan, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = ["a", "The", "ing ", "ß", "É", " ", "  ", "\n", "'s", "don't", "é", " ", "\x1c", "🤖", "²", "!!", "中", "<|endoftext|>", "\x00"]


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, one-word, repeated and long texts, null and repeated ids."""
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, words(5, 80)), (5, words(5, 80)), (6, words(5, 80)),
             (None, words(7, 30)), (8, "a" * 5000), (9, words(9, 20_000)), (5, words(10, 40))]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], DOCS)


def test_fingerprints_compare_each_document_with_its_edit(odd):
    rows = fingerprints.compare_with_edits(odd).collect()
    order = sorted(odd.collect(), key=lambda r: (-(r.doc_id if r.doc_id is not None else -1), r.text or ""))
    texts = [r.text or "" for r in order]
    expected = []
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        expected.append((str(order[i].doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in rows) == sorted(expected)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert fingerprints.compare_with_edits(odd.limit(0)).count() == 0


def test_fingerprints_estimate_containment():
    long, part = words(1, 20_000), " ".join(words(1, 20_000).split()[5000:11_000])
    other = words(2, 6000)
    a, b, c = fingerprints.sketch(pa.array([long, part, other]))
    assert fingerprints.containment(a, b) > 0.95
    assert fingerprints.containment(a, c) < 0.05
    assert fingerprints.to_text(a) == fingerprints.to_text(fingerprints.sketch(pa.array([long]))[0])


def test_quality_measures_and_held_out_verdicts(spark, odd):
    good = [(i, words(i, 60)) for i in range(200)]
    bad = [(i, " ".join(w + "###" for w in words(i, 60).split())) for i in range(200, 400)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    model = quality.train(docs, labels)
    judged = quality.judge(docs.withColumn("kept", F.lit("clash")), model).where("doc_id % 2 = 1").collect()
    assert sum(r.kept == (r.doc_id < 200) for r in judged) >= 0.97 * len(judged)
    assert quality.train(docs, labels.where("quality = 1")) is None
    for r in quality.judge(odd, None).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(found) < 999 else set()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert r.kept == (len(found) >= 10)


def test_byte_bpe_equals_the_library_and_decodes(spark, odd):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.load(bpe.read_definition(path))
    draw = random.Random(1)
    for text in ["".join(draw.choices(PIECES, k=30)) for _ in range(500)] + ["ab" * 3000, " " * 3000, "=-" * 900]:
        ids = np.frombuffer(own.encode(text), "<i4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(own.decode(ids)) == library.decode(ids.tolist(), skip_special_tokens=False)
    parts = ["".join(draw.choices("therin", k=7)) for _ in range(400)]
    assert list(own.tokens(p.encode() for p in parts)) == own._merged("".join(parts).encode())
    for row in bpe.decode(bpe.encode(odd, path), path).collect():
        assert row.decoded == (row.text or "")


def test_token_files_hold_every_document_in_order(odd):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = sorted(token_files.write_and_read(odd, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd.collect()), key=lambda i: (i is not None, i))
    start, found = 0, []
    for r in rows:
        ids = np.frombuffer(r.ids, f"<u{r.width}").tolist()
        assert r.start == start
        start += len(ids)
        found.append((str(r.doc_id), ids))
    expected = [(str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in odd.collect()]
    assert sorted(found) == sorted(expected)
    assert token_files.write_and_read(odd.limit(0), path).count() == 0


def test_frequent_words_stay_encoded_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_files, "_CACHED", 50)
    encoder, learned = token_files.WordEncoder(bpe.read_definition(f"{TOKENIZERS}/word_bpe_49k.json")), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda new: learned.extend(new) or learn(new))
    for i in range(8):
        text = f"the same few words and {words(i, 40)} the end".encode()
        fresh = token_files.WordEncoder(encoder.tokenizer.to_str())
        assert encoder.encode([text]) == fresh.encode([text])
    assert learned.count(b"the") == learned.count(b"same") == 1
    assert len(encoder) < 150 and len(encoder.stems) < 150


def test_token_files_are_read_and_summed_up_in_one_process(spark, data_dir):
    sums = jobs.token_shards(spark, os.path.join(data_dir, "sf0.001"))
    assert sums._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1
    assert sums.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


@pytest.mark.parametrize("values", [[], [7], [-5, -5, 0, 3, 3, 1 << 40], list(range(0, 90_000, 7)), [-(1 << 62), 1 << 62]])
def test_elias_fano_selects_every_value(values):
    reader = elias_fano.Reader(elias_fano.encode(np.array(values, np.int64)))
    assert reader.values().tolist() == values
    assert [reader.select(i) for i in range(0, len(values), 97)] == values[::97]


def test_secrets_are_found_and_blotted_out(spark):
    # Every credential here is made up for the test.
    draw = random.Random(3)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(60)]
    texts = [f"set token = \"{k}\" now, understandably_long_identifier_name" for k in keys]
    texts += ["🤖 password: short, api_key=abcdefgh12 AKIA1234567890AB", "lone " + "".join(draw.choices("0123456789abcdefXYZ", k=44)), "", None,
              "an understandably_long_identifier_name again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("secrets", F.lit("clash"))
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in secret_scan.scan(docs, model).collect()}
    assert found[0] == [("assign", 4, 53), ("hex", 13, 53)]
    assert found[60] == [("assign", 19, 37), ("access", 38, 54)]
    assert found[61] == [("random", 5, 49)]
    assert found[62] == found[63] == found[64] == []
    clean = {r.doc_id: r.text for r in secret_scan.redact(secret_scan.scan(docs, model)).collect()}
    assert clean[60] == "🤖 password: short, [secret] [secret]"
    assert clean[63] is None and clean[64] == texts[64]


def test_long_strings_are_judged_as_a_plain_loop_does(spark):
    # Made up for the test: random strings and names, an embedded file of a megabyte, and a text of very many strings.
    draw = random.Random(5)
    strings = ["".join(draw.choices(secret_scan.ALPHABET, k=k)) for k in (20, 44, 1000, 1_000_000)] + ["plain_long_identifier_name" * 3]
    many = " ".join("".join(draw.choices("0123456789abcdef", k=40)) for _ in range(5000))
    samples = spark.createDataFrame([(x, True) for x in strings[:3]] + [("understandably_long_name", False)], "sample string, secret boolean")
    model = secret_scan.train(samples)
    docs = spark.createDataFrame([(i, f"é {x} ") for i, x in enumerate(strings)] + [(9, many)], "doc_id long, text string")
    found = {r.doc_id: r.secrets for r in secret_scan.scan(docs, model).collect()}
    assert [(s.start, s.end) for s in found[9]] == [(i * 41, i * 41 + 40) for i in range(5000)]
    for i, string in enumerate(strings):
        places = [secret_scan.ALPHABET.index(c) for c in string]
        ratio = sum(model[a * len(secret_scan.ALPHABET) + b] for a, b in zip(places, places[1:]))
        assert any(s.end - s.start == len(string) for s in found[i]) == (ratio >= secret_scan.LEAST_RATIO)
