"""Scoring texts with language models trained on the corpus.

The main model is a causal self-attention model over subword ids. It predicts the
class of the next token from the classes before it, then the token from its class:

    log P(token | before) = log P(class | attention over before) + log P(token | class)

Windows overlap by half: each scores its newer half once, and sees the older half
too. Training covers every token of the training texts and is spread over tasks: each
trains a copy of the model on its share of texts, and the copies are averaged, round by
round. A plain word model with counts over the whole training corpus gives a baseline.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.bpe import read_definition
from seatledger.llm.storage import stored
from seatledger.llm.token_counts import SPLIT
from seatledger.llm.words import split_words, text_buffer, text_slices

CLASSES = 64
WIDTH = 16
#: Tokens that a window scores; it sees as many before them.
STEP = 16
ROUNDS = 3
#: So many previous tokens tell the classes of tokens apart.
CONTEXTS = 256
#: So many of the most frequent words are sent to all tasks with their counts.
FREQUENT = 300_000
_END_WORD = np.uint64(0)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LN10 = float(np.log(10))


class Model(NamedTuple):
    """Token classes, log P(token | class), and the attention's parameters.

    Class 0 holds only the end of a text, which also stands before its start.
    """

    classes: np.ndarray
    within: np.ndarray
    weights: dict[str, np.ndarray]


_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(ranks: str) -> tiktoken.Encoding:
    if ranks not in _encodings:
        merges = {b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        _encodings.clear()
        _encodings[ranks] = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    return _encodings[ranks]


_SHAPES = {
    "query": (CLASSES, WIDTH),
    "key": (CLASSES, WIDTH),
    "value": (CLASSES, WIDTH),
    "last": (CLASSES, WIDTH),
    "out": (WIDTH + 1, CLASSES),  # the last row is added to all
    "distance": (2 * STEP,),
}


def _named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The attention's parameters, as views of one array that holds them all."""
    ends = np.cumsum([np.prod(s) for s in _SHAPES.values()])
    return {k: part.reshape(s) for (k, s), part in zip(_SHAPES.items(), np.split(flat, ends[:-1]))}


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in _SHAPES])


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    weights = {k: draw.normal(0, 0.3, _SHAPES[k]).astype(np.float32) for k in ("query", "key", "value", "last")}
    out = np.zeros(_SHAPES["out"], np.float32)
    out[:-1] = draw.normal(0, 0.3, (WIDTH, CLASSES))
    return weights | {"out": out, "distance": np.zeros(2 * STEP, np.float32)}


_BACK = STEP + np.arange(STEP)[:, None] - np.arange(2 * STEP)
_DISTANCE = np.maximum(_BACK, 0)
_ALL = np.ones(CLASSES, np.float32)


class _Tables(NamedTuple):
    """What the attention looks up, so that it needs few steps for each token.

    The share that a token gives to an earlier one is the product of a number for their
    classes (``pair``) and one for their places in the window (``near``), divided by the
    sum of all shares. A further class, numbered CLASSES, stands for no token and gets none.
    """

    near: np.ndarray
    pair: np.ndarray
    value: np.ndarray
    last: np.ndarray
    out: np.ndarray


def _tables(weights: dict[str, np.ndarray]) -> _Tables:
    # Bounded below, so that products of the two stay above zero.
    distance = np.exp(np.maximum(weights["distance"] - weights["distance"].max(), -20))
    likeness = weights["query"] @ weights["key"].T / np.float32(WIDTH**0.5)
    pair = np.zeros((CLASSES, CLASSES + 1), np.float32)
    pair[:, :-1] = np.exp(np.maximum(likeness - likeness.max(1, keepdims=True), -60))
    value = np.ones((CLASSES + 1, WIDTH + 1), np.float32)  # the ones sum up the shares
    value[:-1, :-1] = weights["value"]
    last = np.zeros((CLASSES, WIDTH + 1), np.float32)
    last[:, :-1] = weights["last"]
    return _Tables(np.where(_BACK < 0, np.float32(0), distance[_DISTANCE]), pair, value, last, weights["out"])


def _attend(tables: _Tables, now: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
    """Attention of windows: ``now`` and ``before`` hold previous classes, STEP each."""
    seen = np.concatenate([before, now], 1)
    pairs = (now * (CLASSES + 1))[:, :, None] + seen[:, None, :]
    share = tables.pair.ravel().take(pairs, mode="clip")
    share *= tables.near
    value = tables.value.take(seen, 0, mode="clip")
    mean = share @ value
    total = mean[:, :, WIDTH:].copy()
    mean /= total
    hidden = (mean + tables.last.take(now, 0, mode="clip")).reshape(-1, WIDTH + 1)
    logits = hidden @ tables.out
    if max(logits.max(), -logits.min()) > 80:  # only then can their exponentials overflow or vanish
        logits -= logits.max(1, keepdims=True)
    return {
        "seen": seen, "pairs": pairs, "share": share, "value": value,
        "total": total, "mean": mean, "hidden": hidden, "logits": logits,
    }


def _windows(ids: list[np.ndarray], classes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lay texts out in windows: previous classes, those of the window before, next tokens, text of each (-1: none)."""
    lengths = np.array([len(i) + 1 for i in ids])
    blocks = -(-lengths // STEP)
    at = np.concatenate([[0], np.cumsum(blocks)[:-1]]) * STEP
    end = len(classes) - 1
    target = np.full(blocks.sum() * STEP, end, np.int64)
    row = np.full(len(target), -1)
    flat = np.concatenate([x for i in ids for x in (i, [end])]).astype(np.int64)
    place = np.arange(len(flat)) + np.repeat(at - np.cumsum(lengths) + lengths, lengths)
    target[place], row[place] = flat, np.repeat(np.arange(len(ids)), lengths)
    previous = np.zeros(len(target), np.int64)
    previous[1:] = classes[target[:-1]]
    previous[at] = 0
    before = np.full(len(target), CLASSES)
    before[STEP:] = previous[:-STEP]
    before.reshape(-1, STEP)[at // STEP] = CLASSES
    return tuple(x.reshape(-1, STEP) for x in (previous, before, target, row))


def log_probabilities(model: Model, ids: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each text, its end included."""
    previous, before, target, row = _windows(ids, model.classes)
    tables, total = _tables(model.weights), np.zeros(len(ids))
    for lo in range(0, len(target), 64):
        block = slice(lo, lo + 64)
        logits = _attend(tables, previous[block], before[block])["logits"]
        token, of = target[block].ravel(), row[block].ravel()
        found = logits[np.arange(len(token)), model.classes[token]]
        found = found - np.log(np.exp(logits, out=logits) @ _ALL)
        real = of >= 0
        total += np.bincount(of[real], (found + model.within[token])[real], len(ids))
    return total


def _sums(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the rows of each class."""
    classes = classes.ravel().astype(np.uint8)
    order, ends = np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes, minlength=CLASSES)[:CLASSES])
    starts = np.concatenate([[0], ends[:-1]])
    some = np.flatnonzero(ends > starts)
    total = np.zeros((CLASSES, WIDTH), np.float32)
    rows = rows.reshape(len(classes), -1).take(order[: ends[-1]], 0, mode="clip")
    total[some] = np.add.reduceat(rows, starts[some], 0)[:, :WIDTH]
    return total


def _slopes(weights: dict[str, np.ndarray], now, before, wanted, real) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log probability of the wanted classes."""
    run = _attend(_tables(weights), now, before)
    share, mean = run["share"], run["mean"]
    part = (real / max(real.sum(), 1)).astype(np.float32)
    wrong = np.exp(run["logits"], out=run["logits"])
    wrong *= (part / (wrong @ _ALL))[:, None]
    wrong[np.arange(len(wanted)), wanted] -= part
    hidden = (wrong @ weights["out"].T).reshape(mean.shape)
    last = _sums(now, hidden)
    hidden /= run["total"]
    hidden[:, :, WIDTH] = 0
    hidden[:, :, WIDTH] = -np.einsum("bij,bij->bi", hidden, mean)
    value = _sums(run["seen"], share.transpose(0, 2, 1) @ hidden)
    share *= hidden @ run["value"].transpose(0, 2, 1)
    pair = np.bincount(run["pairs"].ravel(), share.ravel(), CLASSES * (CLASSES + 1)).reshape(CLASSES, -1)
    pair = (pair[:, :CLASSES] / WIDTH**0.5).astype(np.float32)
    return {
        "query": pair @ weights["key"],
        "key": pair.T @ weights["query"],
        "value": value,
        "last": last,
        "out": run["hidden"].T @ wrong,
        "distance": np.bincount(_DISTANCE.ravel(), share.sum(0).ravel(), 2 * STEP).astype(np.float32),
    }


def fit(weights: dict[str, np.ndarray], classes: np.ndarray, ids: list[np.ndarray], rate: float) -> dict[str, np.ndarray]:
    """Train on the texts once, in steps of 128 windows (Adam)."""
    previous, before, target, row = _windows(ids, classes)
    wanted, real = classes[target], row >= 0
    flat = _flat(weights)
    weights, mean, square = _named(flat), np.zeros_like(flat), np.zeros_like(flat)
    order = np.random.default_rng(0).permutation(len(target))
    for step, lo in enumerate(range(0, len(order), 128), 1):
        pick = order[lo : lo + 128]
        slope = _flat(_slopes(weights, previous[pick], before[pick], wanted[pick].ravel(), real[pick].ravel()))
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        flat -= np.float32(rate) * (mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8))
    return weights


def _encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """Replace ``text``, the last column, by ``ids``: its token ids, packed as ``_ids`` reads them.

    Also adds ``turn``, the round of training that a text takes part in.
    """
    tokens = len(_encoding(ranks)._mergeable_ranks)
    docs = docs.select(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)).cast("int").alias("turn"), *docs.columns)
    names = [*docs.columns[:-1], "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, kind = _encoding(ranks), np.min_scalar_type(tokens)
        for batch in text_slices(batches, limit=1 << 20):
            texts = batch.column(len(names) - 1).to_pylist()
            ids = [encoding.encode_to_numpy(t, disallowed_special=()).astype(kind).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], names)

    return docs.mapInArrow(run, docs.drop("text").schema.add("ids", "binary"))


def _ids(batches: Iterable[pa.RecordBatch], tokens: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows and their token ids, about a megabyte of ids at a time."""
    for batch in text_slices(batches, "ids", 1 << 20):
        packed = batch.column(batch.schema.get_field_index("ids")).to_pylist()
        yield batch, [np.frombuffer(i, np.min_scalar_type(tokens)) for i in packed]


def _counted(parts: Iterable[np.ndarray], name: str) -> Iterator[pa.RecordBatch]:
    """Distinct numbers and how often each occurs, among some two million at a time."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size > 1 << 21:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(np.concatenate(held), return_counts=True))), [name, "n"])
            held, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(np.concatenate(held), return_counts=True))), [name, "n"])


def _token_counts(docs: DataFrame, tokens: int) -> np.ndarray:
    """How often each token occurs in all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(tokens + 1, np.int64)
        for _, ids in _ids(batches, tokens):
            total += np.bincount(np.concatenate(ids), minlength=tokens + 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["token", "n"])

    rows = docs.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(tokens + 1)
    seen[rows["token"].to_numpy()] = rows["n"].to_numpy()
    return seen


def _classes(docs: DataFrame, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Group tokens by what comes before them (k-means), and log P(token | class).

    Counts all tokens of all texts. Gathers at most one count per token and frequent
    previous token.
    """
    seen = _token_counts(docs, tokens)
    known = np.flatnonzero(seen)
    column = np.full(tokens + 1, -1)
    often = np.argsort(-seen, kind="stable")[: min(CONTEXTS, len(known))]
    column[often] = np.arange(len(often))

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, ids in _ids(batches, tokens):
            before = np.concatenate([column[i[:-1]] for i in ids])
            after = np.concatenate([i[1:] for i in ids])
            yield (before * (tokens + 1) + after)[before >= 0]

    rows = docs.select("ids").mapInArrow(lambda batches: _counted(pairs(batches), "pair"), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    before, after = np.divmod(rows["pair"].to_numpy(), tokens + 1)
    place = np.zeros(tokens + 1, np.int64)
    place[known] = np.arange(len(known))
    table = np.zeros((len(known), CONTEXTS), np.float32)
    table[place[after], before] = rows["n"].to_numpy()
    table = np.sqrt(table / np.maximum(seen[known], 1)[:, None]).astype(np.float32)
    groups = min(CLASSES - 1, max(len(known), 1))
    centres = table[np.argsort(-seen[known], kind="stable")[:groups]].copy()
    nearest = np.zeros(len(known), np.int64)
    for _ in range(12 if len(known) else 0):
        nearest = np.argmax(table @ centres.T - (centres**2).sum(1) / 2, 1)
        weight = np.bincount(nearest, seen[known], groups)
        for g in np.flatnonzero(weight):
            centres[g] = np.average(table[nearest == g], axis=0, weights=seen[known][nearest == g])
    classes = np.ones(tokens + 1, np.int64)
    classes[known] = nearest + 1
    classes[-1] = 0
    smooth = seen + 0.1
    return classes, np.log(smooth / np.bincount(classes, smooth, CLASSES)[classes])


def train(docs: DataFrame, ranks: str) -> Model:
    """Train on the whole texts of all documents given; ``ranks`` is a rank file's text."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return _train(stored(_encoded(texts, ranks), "token-ids"), len(_encoding(ranks)._mergeable_ranks))


def _train(docs: DataFrame, tokens: int) -> Model:
    """Train on encoded texts.

    Every task trains on its share of the texts, a third of them in each round,
    and only the averages of the weights, some thousand numbers, are kept between
    rounds. Without documents the model keeps its first, random weights.
    """
    classes, within = _classes(docs, tokens)
    weights = new_weights()
    for turn in range(ROUNDS):
        start, rate = weights, 0.01 / (turn + 1)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local, count = start, 0
            for _, ids in _ids(batches, tokens):
                local, count = fit(local, classes, ids, rate), count + sum(len(i) + 1 for i in ids)
            if count:
                flat = _flat(local).astype(np.float64) * count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(flat), pa.array([count] * len(flat), pa.int64())],
                    ["place", "total", "tokens"],
                )

        share = docs.where(F.col("turn") == turn).select("ids")
        sums = share.mapInArrow(run, "place long, total double, tokens long").groupBy("place").agg(
            (F.sum("total") / F.sum("tokens")).alias("mean")
        ).toArrow().sort_by("place")
        if len(sums):
            weights = _named(sums["mean"].to_numpy().astype(np.float32))
    return Model(classes, within, weights)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of the words with A-Z lowered, then one end for each row."""
    data, offsets = text_buffer(column)
    words = split_words(_LOWER[data], offsets)
    rows = np.arange(len(column))
    return np.concatenate([words.hash, np.full(len(column), _END_WORD)]), np.concatenate([words.row, rows])


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (by hash), and the end of a text, occurs in all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted((_words(batch.column(0))[0].view(np.int64) for batch in text_slices(batches)), "word")

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _word_scores(docs: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Per row key: tokens, known tokens, and the sum of log10(count + 0.5), over all
    rows with that key, and ``rows``, their number.

    The counts of the most frequent words are sent along; rarer words meet theirs in a
    join, in which no word can then have many rows.
    """
    levels = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    fits = np.flatnonzero(np.cumsum(levels["count"].to_numpy()) <= FREQUENT)
    least = int(levels["n"][int(fits[-1])].as_py()) if len(fits) else total + 1
    often = counts.where(F.col("n") >= least).toArrow().sort_by("word")
    top, known = often["word"].to_numpy(), often["n"].to_numpy()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, row = _words(batch.column(1))
            keys, words = batch.column(0).to_numpy(), hashes.view(np.int64)
            at = np.minimum(np.searchsorted(top, words), max(len(top) - 1, 0))
            hit = top[at] == words if len(top) else np.zeros(len(words), bool)
            sums = np.bincount(row[hit], np.log10(known[at[hit]] + 0.5), len(batch)) if len(top) else np.zeros(len(batch))
            rare = ~hit
            hits = np.bincount(row[hit], minlength=len(batch))
            tokens = np.bincount(row, minlength=len(batch))
            none, rest = np.zeros(rare.sum(), np.int64), len(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([keys, keys[row[rare]]])),
                    pa.array(np.concatenate([np.zeros(rest, np.int64), words[rare]]), mask=np.arange(rest + len(none)) < rest),
                    pa.array(np.concatenate([tokens, none])),
                    pa.array(np.concatenate([hits, none])),
                    pa.array(np.concatenate([sums, none.astype(float)])),
                ],
                ["key", "word", "tokens", "known", "logs"],
            )

    found = docs.select("key", "text").mapInArrow(run, "key long, word long, tokens long, known long, logs double")
    rare = counts.where(F.col("n") < least).withColumnRenamed("word", "rare")
    # Rows that only carry sums have no word; their key keeps them spread out.
    joined = found.withColumn("meet", F.coalesce("word", "key")).join(
        rare, F.col("meet") == F.col("rare"), "left"
    )
    is_word = F.col("word").isNotNull()
    return joined.groupBy("key").agg(
        F.sum("tokens").alias("tokens"),
        F.sum(F.col("known") + (is_word & F.col("n").isNotNull()).cast("long")).alias("known"),
        F.sum(F.when(is_word, F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(F.col("logs"))).alias("logs"),
        F.count_if(~is_word).alias("rows"),
    )


def score(docs: DataFrame, held_out: Column, ranks_path: str) -> DataFrame:
    """Train both models on the documents that are not ``held_out``, and score all.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those that
    training has seen), train_tokens, base_score (log10, smoothed word frequencies)
    and score (log10, attention model). A null text is empty and has only its end;
    a null ``held_out`` counts as false. Every row gives one row. Texts are cut into
    tokens once; training and scoring read the stored ids.
    """
    ranks = read_definition(ranks_path)
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = marked.withColumn("key", F.xxhash64("doc_id", "text"))
    taught = marked.where(~F.col("held_out"))
    counts = stored(word_counts(taught), "word-counts")
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    tokens = len(_encoding(ranks)._mergeable_ranks)
    encoded = stored(_encoded(keyed.select("key", "doc_id", "held_out", "text"), ranks), "token-ids")
    model = _train(encoded.where(~F.col("held_out")), tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _ids(batches, tokens):
            found = log_probabilities(model, ids) / _LN10
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found)], ["key", "doc_id", "held_out", "score"])

    scored = encoded.select("key", "doc_id", "held_out", "ids").mapInArrow(
        run, "key long, doc_id long, held_out boolean, score double"
    )
    plain = _word_scores(keyed, counts, total)
    n = (F.col("tokens") / F.col("rows")).cast("long")
    return scored.join(plain, "key").select(
        "doc_id", "held_out", n.alias("n_tokens"),
        (F.col("known") / F.col("rows")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") / F.col("rows") - n * F.log10(F.lit(total + 0.5 * (distinct + 1)))).alias("base_score"),
        "score",
    )
