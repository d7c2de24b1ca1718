"""Finding secrets in text, in SQL functions only.

Three patterns find assigned values, access keys and long hexadecimal strings.
Two character Markov models then judge other long strings: one learned from
known secrets, one from ordinary identifiers. A string counts as random if its
log-likelihood ratio under the two exceeds a fixed bound. Positions are in code
points, the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base patterns by kind; the first group of ``assign`` is the assigned value.
ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_LONG = r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20,}+"
_IDENTIFIER = r"(?<![A-Za-z0-9+/_.=-])[A-Za-z_.-]{12,}+(?![A-Za-z0-9+/_.=-])"
#: Natural logarithm of the odds that a long string must reach: about a million to one.
LEAST_RATIO = 14.0
_SPAN = "array<struct<start:int,kind:int,end:int>>"
_LIST = 200


def _matches(text: Column, kind: str, pattern: str, least: int = 0) -> Column:
    """Spans of all matches, from the lengths of the matches and of the text between.

    With ``least``, a match is dropped if its first group is shorter.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if least else found
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    none = F.array().cast(_SPAN)

    def place(state: Column, match: Column) -> Column:
        start = (state["at"] + F.length(match["1"])).cast("int")
        end = (start + F.length(match["0"])).cast("int")
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        kept = F.when(F.length(match["2"]) >= least, span).otherwise(none)
        # Spans gather in short lists, so that a text with very many matches doesn't copy them all for each.
        full = F.size(state["last"]) >= _LIST
        return F.struct(
            end.alias("at"),
            F.when(full, F.concat(state["lists"], F.array(state["last"]))).otherwise(state["lists"]).alias("lists"),
            F.when(full, kept).otherwise(F.concat(state["last"], kept)).alias("last"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("lists"), none.alias("last"))
    spans = F.aggregate(
        F.arrays_zip(found, between, values), start, place, lambda s: F.concat(F.flatten(s["lists"]), s["last"])
    )
    return F.when(text.rlike(pattern), spans).otherwise(none)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Known secrets (the values that the base patterns find) and ordinary
    identifiers (long words without digits) of all texts: ``sample``, ``secret``."""
    text = F.coalesce("text", F.lit(""))

    def all_of(pattern: str, group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    known = F.filter(F.concat(all_of(ASSIGN, 1), all_of(ACCESS, 0), all_of(HEX, 0)), lambda s: F.length(s) >= 16)
    sets = F.array(
        F.struct(known.alias("samples"), F.lit(True).alias("secret")),
        F.struct(all_of(_IDENTIFIER, 0).alias("samples"), F.lit(False).alias("secret")),
    )
    return docs.select(F.explode(sets).alias("s")).select(F.explode("s.samples").alias("sample"), "s.secret")


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all pairs of successive characters, row by row of ``ALPHABET``.

    Counts every pair of every sample; each pair also counts once in advance.
    Only the counts per pair, a few thousand, go to the driver. Without samples of
    either kind all ratios are zero, and nothing is found.
    """
    pairs = F.transform(
        F.sequence(F.lit(1), F.length("sample") - 1), lambda i: F.substring("sample", i, F.lit(2))
    )
    counts = (
        samples.where(F.length("sample") > 1)
        .select(F.explode(pairs).alias("pair"), "secret")
        .groupBy("pair").agg(F.count_if("secret").alias("secret"), F.count_if(~F.col("secret")).alias("ordinary"))
    )
    found = {r.pair: (r.secret, r.ordinary) for r in counts.collect()}
    if not all(any(c[i] for c in found.values()) for i in (0, 1)):
        return [0.0] * len(ALPHABET) ** 2
    ratios = []
    for a in ALPHABET:
        row = [found.get(a + b, (0, 0)) for b in ALPHABET]
        secret, ordinary = (sum(c[i] for c in row) + len(ALPHABET) for i in (0, 1))
        ratios += [math.log((s + 1) / secret) - math.log((o + 1) / ordinary) for s, o in row]
    return ratios


def _ratio(string: Column, model: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in model)), ",").cast("array<double>")

    def follow(state: Column, character: Column) -> Column:
        place = F.call_function("locate", character, F.lit(ALPHABET)) - 1
        ratio = F.coalesce(F.get(table, state["last"] * len(ALPHABET) + place), F.lit(0.0))
        return F.struct(place.alias("last"), (state["total"] + ratio).alias("total"))

    # Before the first character there is none, so its place in the table lies outside.
    start = F.struct(F.lit(-len(ALPHABET)).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(string, ""), start, follow, lambda s: s["total"])


def scan(docs: DataFrame, model: list[float]) -> DataFrame:
    """Add ``secrets``: spans (start, kind as its place in ``KINDS``, end), by start, then kind.

    Strings judged random are added where no pattern has found anything. A null
    text is empty and has none; an existing column ``secrets`` is replaced. Time grows
    with the length of a string, so embedded files of some megabytes are scanned as well.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(
        F.concat(_matches(text, "assign", ASSIGN, 8), _matches(text, "access", ACCESS), _matches(text, "hex", HEX))
    )
    found = docs.drop("secrets").withColumn("_base", base).withColumn("_long", _matches(text, "random", _LONG))

    def random(span: Column) -> Column:
        string = F.substring("text", span["start"] + 1, span["end"] - span["start"])
        apart = ~F.exists("_base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return apart & (_ratio(string, model) >= LEAST_RATIO)

    return found.withColumn("secrets", F.array_sort(F.concat("_base", F.filter("_long", random)))).drop("_base", "_long")


def redact(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every found span of the text by ``mark``, once where spans overlap,
    and drop ``secrets``. Texts without secrets, and null texts, stay as they are."""

    def cut(state: Column, span: Column) -> Column:
        between = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        pieces = F.when(span["start"] >= state["at"], F.concat(state["pieces"], F.array(between, F.lit(mark))))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.coalesce(pieces, state["pieces"]).alias("pieces")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    joined = F.aggregate(
        "secrets", start, cut,
        lambda s: F.concat(F.array_join(s["pieces"], ""), F.substring("text", s["at"] + 1, F.length("text"))),
    )
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, joined).otherwise(F.col("text"))).drop("secrets")
