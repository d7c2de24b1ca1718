"""Byte-level BPE as a streaming transducer, and its decoder.

Merges are applied piece by piece as the split pattern cuts the text. Within a
piece, what is read later can still change a token only if a chain of earlier
merges reaches back to it. ``Bpe`` computes from the merge list how long such a
chain can be: its lookahead. A piece is therefore read through a window, and a
token is final, and emitted, once that many bytes follow it, so memory does not
depend on the length of a piece.
"""

from __future__ import annotations

import codecs
import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seatledger.llm.words import text_slices

PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_ID_BITS = 20
_ID = (1 << _ID_BITS) - 1
_NONE = 1 << 62
_CACHED = 400_000
_TEXT_BLOCK = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable Latin-1
    characters stand for themselves, the others for letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe(dict):
    """Encoder and decoder for one tokenizer definition (JSON text).

    As a mapping, gives the packed ids of a piece and remembers recent pieces.
    """

    def __init__(self, definition: str):
        described = json.loads(definition)
        letters = byte_letters()
        vocabulary = described["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.bytes = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.of_byte = [0] * 256
        for letter, b in letters.items():
            self.of_byte[b] = vocabulary[letter]
        self.merge = {}
        for rank, (a, b) in enumerate(merges):
            pair = vocabulary[a] << _ID_BITS | vocabulary[b]
            self.merge.setdefault(pair, rank << _ID_BITS | vocabulary[a + b])
        self.of_bytes = [
            self.merge.get(a << _ID_BITS | b, _NONE) for a in self.of_byte for b in self.of_byte
        ]
        self.lookahead = self._sufficient_lookahead()
        split = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self._split = regex.compile(f"({split})") if split else None

    def _sufficient_lookahead(self) -> int:
        """Bytes after a token that can decide whether it stands.

        A merge of (a, b) is prevented if b, or a token at b's right end from which
        b was built, merges to the right first. That merge can be prevented
        likewise, by a still earlier one. Ranks fall along such a chain, so its
        greatest length in bytes follows by going through the merges in order.
        """
        made = {v & _ID: (v >> _ID_BITS, k & _ID) for k, v in self.merge.items()}
        starts: dict[int, tuple[list[int], list[int]]] = {}
        longest = 0
        for pair, value in self.merge.items():
            rank, right = value >> _ID_BITS, pair & _ID
            reach, used, part = 0, rank, right
            while True:
                ranks, reaches = starts.get(part, ((), ()))
                at = bisect_left(ranks, used)
                reach = max(reach, reaches[at - 1] if at else 0)
                if part not in made:
                    break
                used, part = made[part]
            reach += len(self.bytes[right])
            ranks, reaches = starts.setdefault(pair >> _ID_BITS, ([], []))
            ranks.append(rank)
            reaches.append(max(reach, reaches[-1] if reaches else 0))
            longest = max(longest, reach)
        return longest

    def _merged(self, piece: bytes) -> list[int]:
        """Apply the merges to one window, lowest rank first, then leftmost."""
        find, of_byte, of_bytes = self.merge.get, self.of_byte, self.of_bytes
        ids = [of_byte[b] for b in piece]
        ranks = [of_bytes[a << 8 | b] for a, b in zip(piece, piece[1:])]
        while ranks:
            best = min(ranks)
            if best == _NONE:
                break
            i = ranks.index(best)
            ids[i : i + 2] = [best & _ID]
            del ranks[i]
            if i:
                ranks[i - 1] = find(ids[i - 1] << _ID_BITS | ids[i], _NONE)
            if i < len(ranks):
                ranks[i] = find(ids[i] << _ID_BITS | ids[i + 1], _NONE)
        return ids

    def tokens(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Ids of one piece that arrives in chunks, each as soon as it is final."""
        held = b""
        for chunk in chunks:
            held += chunk
            while len(held) > 2 * self.lookahead + 64:
                window = held[: 2 * self.lookahead + 64]
                done = 0
                for i in self._merged(window):
                    if done + len(self.bytes[i]) + self.lookahead > len(window):
                        break
                    done += len(self.bytes[i])
                    yield i
                held = held[done:]
        yield from self._merged(held)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        if len(raw) <= 64:
            found = np.array(self._merged(raw), "<i4").tobytes()
            if len(self) >= _CACHED:
                self.clear()
            self[piece] = found
            return found
        return np.fromiter(self.tokens([raw]), "<i4").tobytes()

    def encode(self, text: str, special: bool = True) -> bytes:
        """Packed 32-bit ids; ``special`` turns the special tokens' strings into their ids."""
        if special and self._split and any(s in text for s in self.special):
            parts = self._split.split(text)
            return b"".join(
                np.int32(self.special[p]).tobytes() if i % 2 else self.encode(p, False) for i, p in enumerate(parts)
            )
        if len(text) <= _TEXT_BLOCK:
            return b"".join(map(self.__getitem__, PATTERN.findall(text)))
        pieces = (m.group() for m in PATTERN.finditer(text))
        return b"".join(b"".join(map(self.__getitem__, block)) for block in batched(pieces, 1 << 16))

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Text of the ids, block by block; bytes of an unfinished character wait
        for the next block, and malformed ones become U+FFFD. Unknown ids give nothing."""
        state, names = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes
        for at in range(0, len(ids), 1 << 16):
            block = ids[at : at + (1 << 16)]
            if block.max() >= len(names) or block.min() < 0:
                block = block[(block >= 0) & (block < len(names))]
            yield state.decode(b"".join([names[i] for i in block.tolist()]))
        yield state.decode(b"", final=True)


_loaded: dict[str, Bpe] = {}


def load(definition: str) -> Bpe:
    """The encoder for a definition, built once in each process."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = Bpe(definition)
    return _loaded[definition]


def read_definition(path: str) -> str:
    """A tokenizer file's text; the driver reads it and tasks receive it (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", special: bool = True) -> DataFrame:
    """Add the column ``ids``, the token ids of the text; a null text is empty.

    ``tokenizer`` is the path of a byte-level BPE definition. Every row gives one
    row, and an existing column ``ids`` is replaced.
    """
    definition = read_definition(tokenizer)
    kept = [c for c in docs.columns if c != "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(definition)
        for batch in text_slices(batches, text):
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            packed = [bpe.encode(t or "", special) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            ids = pa.ListArray.from_arrays(pa.array(offsets), values)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*kept, "ids"])

    return docs.select(*kept).mapInArrow(run, docs.select(*kept).schema.add("ids", T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add the column ``decoded``, the text of the token ids; null ids give an empty text."""
    definition = read_definition(tokenizer)
    kept = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(definition)
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                rows = batch.column(batch.schema.get_field_index(ids))
                texts = ["".join(bpe.decode(r.values.to_numpy())) if r.is_valid else "" for r in rows]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, "decoded"])

    return encoded.select(*kept).mapInArrow(run, encoded.select(*kept).schema.add("decoded", "string"))
