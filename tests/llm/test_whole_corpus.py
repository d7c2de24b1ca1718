"""Operators that compare all documents or vectors with each other, against plain loops on made-up tables."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from seatledger.llm import filter_audit, repeated_text, vector_codes

SPACES = " \t\n\v\f\r"


def test_vector_codes_equal_a_plain_search(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 16)) * 0.1).astype(np.float32).tolist()
    vectors[7] = vectors[3]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    rows += [(500, None, 1, "x"), (501, [math.nan] * 16, 1, "x"), (502, [None] + [0.0] * 15, 1, "x"), (503, [math.inf] * 16, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    units = np.floor(np.array(vectors) * 4096).astype(int).reshape(400, 8, 2)
    books = [[units[i, p].tolist() for i in range(16)] for p in range(8)]

    def nearest(p, part):
        return min((sum((int(a) - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(6):
        for p in range(8):
            members = defaultdict(list)
            for part in units[:, p]:
                members[nearest(p, part)[1]].append(part)
            for i, found in members.items():
                books[p][i] = [sum(int(x[d]) for x in found) // len(found) for d in range(2)]
    best = [[nearest(p, v[p]) for p in range(8)] for v in units]
    errors = [sum(d for d, _ in b) for b in best]
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row[2]] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = {
        i: ("".join(f"{k:02x}" for _, k in b), errors[i], by_label[rows[i][2]], digest) for i, b in enumerate(best)
    }
    assert {r[0]: tuple(r[1:]) for r in vector_codes.compress(table).collect()} == expected
    assert vector_codes.compress(table.limit(0)).count() == 0
    assert vector_codes.compress(table.where("vec_id < 5")).count() == 5


def repeated(texts, length):
    """(bytes, bytes removed, runs, digest of the rest) per text, by counting every string."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = len(bytes(gone).replace(b"\0", b" ").split())
        yield len(t), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()


def test_pieces_hold_every_string_once_in_blocks_of_any_size(monkeypatch):
    monkeypatch.setattr(repeated_text, "_BLOCK", 256)
    data = np.frombuffer(random.Random(1).randbytes(3000), np.uint8) & 3
    offsets = np.array([0, 0, 700, 710, 729, 749, 3000])
    found = [
        (row, start)
        for pieces in repeated_text._pieces(data, offsets, 20)
        for row, first, last, sample in zip(*pieces)
        for start in range(first, last + 1)
        if start <= sample < start + repeated_text.sample_window(20)[1]
    ]
    assert found == [(r, i) for r in range(6) for i in range(offsets[r], offsets[r + 1] - 19)]


@pytest.mark.parametrize("length, letters", [(20, "ab"), (20, "abcdefgh é"), (64, "abcdefgh é")])
def test_repeated_passages_equal_a_count_of_all_strings(spark, length, letters):
    draw = random.Random(length + len(letters))
    passages = ["".join(draw.choices(letters, k=draw.randint(length // 2, 4 * length))) for _ in range(12)]
    texts = []
    for _ in range(60):
        filler = ["".join(draw.choices(letters + "xyz", k=draw.randint(0, 3 * length))) for _ in range(3)]
        texts.append("".join(x for f in filler for x in (f, draw.choice(passages)[draw.randint(0, 9) :])))
    texts += [texts[0], texts[0], None, "", "a" * (length - 1), "b" * 3 * length, "short", "a" * (length + 1)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    found = {r[0]: tuple(r[1:]) for r in repeated_text.summarize(docs.repartition(4), length).collect()}
    assert found == dict(enumerate(repeated(texts, length)))


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_text.summarize(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def failures(docs):
    """The letters of the filters that each (doc_id, text) fails."""
    least = {}
    for i, text, _ in docs:
        least[text or ""] = min(i, least.get(text or "", i))
    for i, text, _ in docs:
        text = text or ""
        for space in SPACES[1:]:
            text = text.replace(space, " ")
        words = [w for w in text.split(" ") if w]
        checks = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": i > least[docs_text(docs, i)],
        }
        yield {f for f, failed in checks.items() if failed}


def docs_text(docs, i):
    return next(text or "" for j, text, _ in docs if i == j)


def test_filter_interactions_equal_running_every_order(spark):
    draw = random.Random(8)
    docs = []
    for i in range(150):
        pool = ["é" + str(k) for k in range(draw.choice([60, 900]))] + ["BIG"] * draw.choice([0, 40]) + ["#"] * draw.choice([0, 3])
        text = draw.choice(SPACES).join(draw.choices(pool, k=draw.choice([20, 250, 400])))
        docs.append((i, draw.choice([text, text, docs[i // 2][1] if i else text]), draw.choice(["a", "b", None])))
    docs += [(200, None, "a"), (201, "", "b"), (202, " ", "c")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150, 2)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    fails = dict(zip((d[0] for d in docs), failures(docs)))
    expected = {}
    for part in {d[2] or "" for d in docs}:
        members = [d[0] for d in docs if (d[2] or "") == part]
        removed_by, rows = Counter(), {}
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                earlier = sum(f in fails[i] for i in members) - len(gone)
                left = [i for i in left if f not in fails[i]]
                removed_by[f] += len(gone)
                rows[part, order, step] = (
                    len(left), len(gone), earlier, sum(fails[i] == {f} for i in members),
                    len(good.intersection(gone)), len(toxic.intersection(gone)),
                )
        expected |= {k: (*v, removed_by[k[1][k[2] - 1]]) for k, v in rows.items()}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, part string")
    judged = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.document_failures(table, judged)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected
    assert filter_audit.interactions(filter_audit.document_failures(table.limit(0), judged)).count() == 0
