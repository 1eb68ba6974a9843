"""Web archives (WARC 1.1) in seekable Zstandard bundles.

Each task writes one bundle.  Records are grouped into frames that decompress
on their own, and the bundle ends with a seek table in a frame that ordinary
Zstandard readers skip, so any reader can still take the file as one stream.  An
index maps record ids to a frame and the place inside it.

A page whose payload equals that of an earlier page (by page_id) is written as a
revisit of it, without the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.batches import map_batches, slices, utf8
from barsmith.operators.joins import bounded_broadcast
from barsmith.session import open_storage

#: Uncompressed bytes from which a frame is closed; a longer record has a frame of its own.
FRAME_BYTES = 1 << 20
#: Uncompressed bytes that a task reads back.
TASK_BYTES = 128 << 20

# The seekable format: a skippable frame of 8-byte entries, and a footer with count, descriptor and magic number.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; with ``refers_to``, a revisit that leaves the payload out."""
    head = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("X-Payload-Length", str(len(payload))),
    ]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _PROFILE)]
    block = _HTTP + (payload if refers_to is None else b"")
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head).encode()
    return b"WARC/1.1\r\n" + lines + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of each record in a stretch of whole records."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if lines[0] != "WARC/1.1":
            raise ValueError(f"no record at byte {at}: {lines[0][:40]!r}")
        head = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        block = data[end + 4:end + 4 + int(head["Content-Length"])]
        yield head, block[block.index(b"\r\n\r\n") + 4:]
        at = end + 4 + len(block) + 4


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


class Bundle:
    """Writes records to one file, frame by frame."""

    def __init__(self, file):
        import zstandard

        self.file, self.zstd = file, zstandard.ZstdCompressor(level=3)
        self.start, self.frames, self.held, self.size = 0, [], [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; its frame's start in the file and its own start in the frame."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self.flush()
        place = self.start, self.size
        self.held.append(record)
        self.size += len(record)
        return place

    def flush(self) -> None:
        if self.held:
            packed = self.zstd.compress(b"".join(self.held))
            self.file.write(packed)
            self.frames.append((len(packed), self.size))
            self.start, self.held, self.size = self.start + len(packed), [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += _FOOTER.pack(len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


def read_seek_table(file) -> list[tuple[int, int]]:
    """(start, compressed size) of each frame of an open bundle."""
    size = file.seek(0, 2)
    file.seek(size - _FOOTER.size)
    count, _, magic = _FOOTER.unpack(file.read(_FOOTER.size))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - _FOOTER.size - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write ``page_id, url, html`` as bundles below ``path``; the index of what was written.

    The index (``page_id, bundle, frame_start, offset, length``) is a table below
    ``path`` too.  Only bundles that it names count: a task that was lost may leave
    another file behind.  A null html is an empty payload.
    """
    spark = pages.sparkSession
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url",
                             "coalesce(cast(html as string), '') html").withColumn("digest", F.unhex(F.sha1("html")))
    firsts = (pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    marked = (pages.join(bounded_broadcast(firsts, 500_000), "digest", "left")  # rows of 28 bytes
              .select("page_id", "url", "html", F.expr("nullif(first, page_id)").alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in chain.from_iterable(slices(b, "html") for b in batches):
            if bundle is None:
                fs, folder = open_storage(path)
                fs.create_dir(folder)
                name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
                file = fs.open_output_stream(f"{folder}/{name}", compression=None)
                bundle = Bundle(file)
            ids = batch.column("page_id").to_pylist()
            places = []
            for page, url, html, first in zip(ids, batch.column("url").to_pylist(), utf8(batch.column("html")),
                                              batch.column("refers_to").to_pylist()):
                record = record_bytes(page, url, html, first, date)
                places.append((*bundle.add(record), len(record)))
            columns = [pa.array(c, pa.int64()) for c in zip(*places)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array([name] * len(ids)), *columns],
                ["page_id", "bundle", "frame_start", "offset", "length"])
        if bundle:
            bundle.close()
            file.close()

    index = map_batches(marked, run, "page_id long, bundle string, frame_start long, offset long, length long")
    index.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def _frames(path: str, rows: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """The uncompressed frames at (bundle, start, compressed size) of bundles below ``path``."""
    import zstandard

    fs, folder = open_storage(path)
    for bundle, start, size in rows:
        with fs.open_input_file(f"{folder}/{bundle}") as file:
            file.seek(start)
            yield zstandard.ZstdDecompressor().decompress(file.read(size))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, found by the bundles' seek tables and read frame by frame.

    Columns: page_id, url, record_type, refers_to, payload (null for revisits),
    payload_bytes and payload_digest; of a response, the last two are those of the
    payload read, of a revisit, those noted in its headers.
    """
    index = spark.read.parquet(f"{path}/index")
    bundles = index.select("bundle").distinct()
    tasks = max(spark.sparkContext.defaultParallelism, (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES)

    def tables(batches):
        fs, folder = open_storage(path)
        for batch in batches:
            rows = []
            for bundle in batch.column("bundle").to_pylist():
                with fs.open_input_file(f"{folder}/{bundle}") as file:
                    rows += [(bundle, *frame) for frame in read_seek_table(file)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bundle", "start", "size"])

    def records(batches):
        for batch in batches:
            for data in _frames(path, zip(*(c.to_pylist() for c in batch.columns))):
                rows = []
                for head, payload in parse_records(data):
                    new = head["WARC-Type"] == "response"
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((_number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"],
                                 _number(head.get("WARC-Refers-To")), payload.decode() if new else None,
                                 len(payload) if new else int(head["X-Payload-Length"]),
                                 digest if new else head["WARC-Payload-Digest"].removeprefix("sha1:")))
                long, text = pa.int64(), pa.string()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [long, text, text, long, text, long, text])],
                    ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])

    frames = map_batches(bundles, tables, "bundle string, start long, size long").repartition(tasks, "bundle", "start")
    return map_batches(frames, records, "page_id long, url string, record_type string, refers_to long, payload string, "
                                        "payload_bytes long, payload_digest string")


def fetch(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``page_id, record`` (the whole record's bytes) for the page_ids in ``wanted``, by the index alone."""
    def run(batches):
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame_start", "offset", "length")))
            found, last, data = [], None, b""
            for bundle, start, offset, length in places:
                if last != (bundle, start):
                    data, last = _frame_at(path, bundle, start), (bundle, start)
                found.append(data[offset:offset + length])
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(found, pa.binary())], ["page_id", "record"])

    index = spark.read.parquet(f"{path}/index").join(wanted.select("page_id").distinct(), "page_id")
    return map_batches(index.sortWithinPartitions("bundle", "frame_start"), run, "page_id long, record binary")


def _frame_at(path: str, bundle: str, start: int) -> bytes:
    """The uncompressed frame that begins at ``start``."""
    import zstandard

    fs, folder = open_storage(path)
    with fs.open_input_file(f"{folder}/{bundle}") as file:
        file.seek(start)
        with zstandard.ZstdDecompressor().stream_reader(file, closefd=False) as frame:
            return frame.read()
