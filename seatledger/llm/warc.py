"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own, of about a megabyte.
A bundle ends with the seek table of the Zstandard seekable format, so standard
tools read it too. An index maps every record to its bundle, frame, and place
in the frame. A payload is stored once: equal ones refer to its record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.spread import join_frequent, partitions
from seatledger.llm.storage import new_file, shared_folder, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "record string, path string, frame_start long, frame_bytes long, start long, bytes long"
_RECORDS = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to long"
)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return None if number in ("", "none") else int(number)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit of page ``refers_to``."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = (url or _name(page_id)[1:-1]).replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: {digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_name(refers_to)}"]
    return "\r\n".join([*head, "\r\n"]).encode() + block + b"\r\n\r\n"


def parse(data: memoryview) -> Iterator[dict]:
    """The records of one decompressed frame."""
    at, data = 0, bytes(data)
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at : body - 4].decode().split("\r\n")[1:]
        head = dict(line.split(": ", 1) for line in lines)
        end = body + int(head["Content-Length"])
        content = data.index(b"\r\n\r\n", body) + 4
        http = dict(line.split(": ", 1) for line in data[body : content - 4].decode().split("\r\n")[1:])
        response = head["WARC-Type"] == "response"
        payload = data[content:end]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        url = head["WARC-Target-URI"]
        yield {
            "page_id": _page(head["WARC-Record-ID"]),
            "url": None if url.startswith("urn:page:") else url,
            "record_type": head["WARC-Type"],
            "payload": payload if response else None,
            "payload_bytes": len(payload) if response else int(http["Content-Length"]),
            "payload_digest": digest if response else head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": _page(head.get("WARC-Refers-To")),
        }
        at = end + 4


def _seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and full size of every frame, which readers may skip."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, 0x8F92EAB1)
    return struct.pack("<II", 0x184D2A5E, len(body)) + body


class _Bundle:
    """A bundle file being written, and the index rows of its records."""

    def __init__(self, folder: str):
        system, self.path = new_file(folder, ".warc.zst")
        self.file = system.open_output_stream(self.path, compression=None)
        self.index, self.frames, self.size = [], [], 0
        self.waiting, self.held = [], 0

    def add(self, name: str, data: bytes) -> None:
        self.waiting.append((name, data))
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        if not self.waiting:
            return
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(d for _, d in self.waiting))
        start = 0
        for name, data in self.waiting:
            self.index.append((name, self.path, self.size, len(packed), start, len(data)))
            start += len(data)
        self.file.write(packed)
        self.frames.append((len(packed), self.held))
        self.size += len(packed)
        self.waiting, self.held = [], 0

    def close(self) -> pa.RecordBatch:
        self.flush()
        self.file.write(_seek_table(self.frames))
        self.file.close()
        names = ["record", "path", "frame_start", "frame_bytes", "start", "bytes"]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*self.index)], names)


def write(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return the index of the records.

    Of pages with equal html, the one with the largest page_id is stored and the
    others revisit it (rows that repeat that id are stored too; a null id is
    smallest). Null html is empty; equal empty pages refer to each other as well.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    first = rows.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
    joined = join_frequent(rows, first, "digest", "copies", pages.count(), F.struct("page_id", "url"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                bundle = bundle or _Bundle(folder)
                bundle.add(_name(page_id), record(page_id, url, html.encode(), refers_to, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return joined.select("page_id", "url", "html", refers.alias("refers_to")).mapInArrow(run, _INDEX)


def read(index: DataFrame, folder: str) -> DataFrame:
    """Read every record of the indexed frames; a revisit has no payload of its own."""
    frames = index.select("path", "frame_start", "frame_bytes").distinct().repartition(partitions(index))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, unpack = fs.FileSystem.from_uri(folder)[0], zstandard.ZstdDecompressor()
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
        )
        for batch in batches:
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_file(path) as file:
                    frame = unpack.decompress(file.read_at(size, start))
                yield pa.RecordBatch.from_pylist(list(parse(frame)), schema)

    return frames.mapInArrow(run, _RECORDS)


def find(index: DataFrame, page_id: int, folder: str) -> dict | None:
    """One page's record, by reading only its frame."""
    row = index.where(F.col("record") == _name(page_id)).first()
    if row is None:
        return None
    with fs.FileSystem.from_uri(folder)[0].open_input_file(row.path) as file:
        frame = zstandard.ZstdDecompressor().decompress(file.read_at(row.frame_bytes, row.frame_start))
    return next(parse(frame[row.start : row.start + row.bytes]))


def write_and_read(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared folder and read the archives back."""
    folder = shared_folder(pages.sparkSession, "web-archives")
    return read(stored(write(pages, folder), "web-archive-index"), folder)
