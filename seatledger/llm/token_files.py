"""Token-id files for training: one long id array per shard, cut by document.

A shard holds the ids of its documents one after the other, 2 or 4 bytes each as
the vocabulary needs. Where documents start, and which they are, is stored as
Elias-Fano sequences, so any document is found without a table of 64-bit
offsets. Layout: the id array; the two sequences; little-endian 64-bit numbers (rows
without an id, bytes per token id, boundary bytes, doc_id bytes); the 8 bytes
``TOKENS02``. So ids are written as they come, and only the boundaries are held in
memory. Shards hold ascending ranges of doc_id.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from seatledger.llm import elias_fano
from seatledger.llm.bpe import read_definition
from seatledger.llm.spread import SMALLEST, cut_points, partitions, range_part
from seatledger.llm.storage import new_file, shared_folder, stored
from seatledger.llm.words import text_slices

MAGIC = b"TOKENS02"
_FOOT = "<qqqq8s"
#: Words, and stems of words, that a process keeps encoded.
_CACHED = 100_000
_READ = 1 << 22

Step = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
STORED = "doc_id long, start long, ids binary, width int"
CHECKSUMS = "doc_id long, start long, n_tokens long, ids_crc32 long"

#: Lower-case Latin letters, then sentence marks: the form of most words.
_PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,;:!?*#$%&|]*)")


def id_type(tokenizer: Tokenizer) -> np.dtype:
    """The smallest type that holds all ids of a tokenizer."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def _forget(known: dict, used: set) -> None:
    """Once there are too many words, keep only those in use, which are often the frequent ones."""
    if len(known) > _CACHED:
        kept = {word: known[word] for word in used & known.keys()}
        known.clear()
        known.update(kept)


class WordEncoder(dict):
    """Packed ids per white-space separated word, each encoded once by the tokenizer.

    For tokenizers that drop white space: a text's ids are those of its words. If
    the tokenizer also lowers case and marks word ends, plain words are cut into
    letters and sentence marks, as it does itself, and the letters of many words
    are encoded in one call, where its general normalizing has nothing to do.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.letters = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        for tokenizer in (self.tokenizer, self.letters):
            tokenizer.no_padding()
            tokenizer.no_truncation()
        self.type = id_type(self.tokenizer)
        self.stems: dict[str, bytes] = {}
        described = json.loads(definition)
        suffix = described["model"].get("end_of_word_suffix")
        self.plain = bool(suffix) and '"Lowercase"' in json.dumps(described["normalizer"])
        if self.plain:
            self.letters.normalizer = None
            self.letters.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends[[i for token, i in described["model"]["vocab"].items() if token.endswith(suffix)]] = True

    def _whole(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, self.type).tobytes() for e in found]

    def _letters(self, words: list[str]) -> list[bytes]:
        ids = np.array(self.letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.type)
        cuts = [0, *((np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize).tolist()]
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, new: list[bytes]) -> None:
        joined = b" ".join(new).decode()
        words, lowered = joined.split(" "), joined.lower().split(" ")
        parts = list(map(_PLAIN.fullmatch, lowered)) if self.plain else [None] * len(words)
        used = {p[1] for p in parts if p}
        _forget(self.stems, used)
        known = self.stems
        if stems := list(used - known.keys()):
            known.update(zip(stems, self._letters(stems)))
        others = list({p[2] for p in parts if p and p[2]} | {w for w, p in zip(words, parts) if not p})
        rest = dict(zip(others, self._whole(others)))
        rest[""] = b""
        self.update((n, known[p[1]] + rest[p[2]] if p else rest[w]) for n, w, p in zip(new, words, parts))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split() for t in texts]
        used = set().union(*split)
        _forget(self, used)
        if new := list(used - self.keys()):
            self._learn(new)
        return [b"".join(map(self.__getitem__, words)) for words in split]


_loaded: dict[str, WordEncoder] = {}


def load(definition: str) -> WordEncoder:
    """The encoder for a definition, built once in each process.

    Spark has a task for every core, so the tokenizer starts no threads of its own.
    """
    if definition not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded.clear()
        _loaded[definition] = WordEncoder(definition)
    return _loaded[definition]


class _Shard:
    """A shard file being written, for documents in ascending order, null ids first."""

    def __init__(self, folder: str, part: int, width: int):
        system, self.path = new_file(folder, ".tokens")
        self.file, self.part, self.width = system.open_output_stream(self.path), part, width
        self.unnamed, self.names, self.bounds = 0, array("q"), array("q", [0])

    def add(self, doc_id: int | None, ids: bytes) -> None:
        if doc_id is None:
            self.unnamed += 1
        else:
            self.names.append(doc_id)
        self.bounds.append(self.bounds[-1] + len(ids) // self.width)
        self.file.write(ids)

    def finish(self) -> pa.RecordBatch:
        """Write the boundaries and describe the shard."""
        cuts, names = (elias_fano.encode(np.array(x, np.int64)) for x in (self.bounds, self.names))
        for piece in (cuts, names, struct.pack(_FOOT, self.unnamed, self.width, len(cuts), len(names), MAGIC)):
            self.file.write(piece)
        self.file.close()
        row = {"path": self.path, "part": self.part, "documents": len(self.bounds) - 1, "ids": self.bounds[-1]}
        return pa.RecordBatch.from_pylist([row])


def write(docs: DataFrame, tokenizer: str, end: int, folder: str) -> DataFrame:
    """Encode all texts, end each document with the id ``end``, and write shards.

    Documents go in ascending order of doc_id (null first, equal ids by their
    token ids); a null text has only the end id. Returns the finished shards: path,
    part (their order), documents and ids in each. ``tokenizer`` is the path of a
    definition that drops white space.
    """
    definition = read_definition(tokenizer)
    width = id_type(Tokenizer.from_str(definition)).itemsize
    key = F.coalesce("doc_id", F.lit(SMALLEST))
    cuts = cut_points(docs, key, partitions(docs))
    placed = docs.select(range_part(key, cuts).cast("int").alias("part"), "doc_id", "text")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load(definition)
        stop = np.array([end], words.type).tobytes()
        for batch in text_slices(batches):
            texts = batch.column(2).cast(pa.binary()).fill_null(b"").to_pylist()
            ids = pa.array([e + stop for e in words.encode(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids], ["part", "doc_id", "ids"])

    def save(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for part, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if shard is None or part != shard.part:
                    if shard:
                        yield shard.finish()
                    shard = _Shard(folder, part, width)
                shard.add(doc_id, ids)
        if shard:
            yield shard.finish()

    return (
        placed.mapInArrow(encode, "part int, doc_id long, ids binary")
        .repartitionById(len(cuts) + 1, F.col("part"))
        .sortWithinPartitions("part", F.asc_nulls_first("doc_id"), "ids")
        .mapInArrow(save, "path string, part long, documents long, ids long")
    )


def read(shards: DataFrame, folder: str, step: Step = iter, columns: str = STORED) -> DataFrame:
    """Read shards back: doc_id, start (ids of all documents before it), ids (packed), width.

    ``step`` may turn these batches into others, with the given ``columns``. It runs in the process
    that reads: a second one for each task would stay, and later hold a tokenizer and words of its own.
    Only the list of shards goes through the driver: one row per shuffle partition.
    """
    listed, start = [], 0
    for row in shards.orderBy("part").collect():
        listed.append((row.path, len(listed), start))
        start += row.ids

    def load_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = fs.FileSystem.from_uri(folder)[0]
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                with system.open_input_file(path) as file:
                    foot = file.size() - struct.calcsize(_FOOT)
                    unnamed, width, cuts, names, magic = struct.unpack(_FOOT, file.read_at(struct.calcsize(_FOOT), foot))
                    if magic != MAGIC:
                        raise ValueError(f"{path} is not a token file")
                    bounds = elias_fano.Reader(file.read_at(cuts, foot - names - cuts)).values()
                    ids = [None] * unnamed + elias_fano.Reader(file.read_at(names, foot - names)).values().tolist()
                    file.seek(0)
                    at = 0
                    while at < len(ids):
                        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _READ // width, "right")) - 1)
                        data = file.read(int(bounds[to] - bounds[at]) * width)
                        cut = ((bounds[at : to + 1] - bounds[at]) * width).tolist()
                        yield pa.RecordBatch.from_pydict(
                            {
                                "doc_id": pa.array(ids[at:to], pa.int64()),
                                "start": pa.array(bounds[at:to] + base, pa.int64()),
                                "ids": pa.array([data[a:b] for a, b in zip(cut, cut[1:])], pa.binary()),
                                "width": pa.array([width] * (to - at), pa.int32()),
                            }
                        )
                        at = to

    spark = shards.sparkSession
    paths = spark.createDataFrame(listed, "path string, part int, start long")
    if listed:
        paths = paths.repartitionById(len(listed), F.col("part"))
    return paths.mapInArrow(lambda batches: step(load_shards(batches)), columns)


def checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document read its start, number of ids, and the CRC-32 of the ids as 32-bit integers."""
    for batch in batches:
        width = batch.column(3).to_pylist()
        ids = [np.frombuffer(p, f"<u{w}") for p, w in zip(batch.column(2).to_pylist(), width)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column(0),
                "start": batch.column(1),
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64()),
            }
        )


def write_and_read(docs: DataFrame, tokenizer: str, end: int = 2, step: Step = iter, columns: str = STORED) -> DataFrame:
    """Write the corpus to new token files in the shared folder, and read all of it back as ``read`` does."""
    folder = shared_folder(docs.sparkSession, "token-files")
    shards = stored(write(docs, tokenizer, end, folder), "token-shards")
    return read(shards, folder, step, columns)
