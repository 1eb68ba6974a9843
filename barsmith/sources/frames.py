"""Lines of large Zstandard-compressed text files, several parts of one file at a time.

A Zstandard file may consist of frames that were compressed independently.  Their
borders are found by the sizes in the block headers, without decompressing, and
tasks then read parts of whole frames.  Frames end anywhere, so a line that
crosses parts is put together from its pieces, and the line feeds counted in the
parts before give each line its number.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import checkpoint_root, open_storage, ship_package

#: Compressed bytes from which a part is closed; a longer frame is a part of its own.
PART_BYTES = 32 << 20
#: Compressed bytes read at once.
READ_BYTES = 1 << 18
#: Text bytes sent on at once.
BATCH_BYTES = 4 << 20

_MAGIC, _SKIPPABLE = 0xFD2FB528, range(0x184D2A50, 0x184D2A60)


class _Headers:
    """Short reads at rising places of a file, out of a larger piece held in memory."""

    def __init__(self, file):
        self.file, self.size = file, file.size()
        self.start, self.held = 0, b""

    def at(self, place: int, count: int) -> bytes:
        if place + count > self.start + len(self.held):
            self.file.seek(place)
            self.start, self.held = place, self.file.read(READ_BYTES)
        return self.held[place - self.start:place - self.start + count]


def frame_ends(file) -> Iterator[int]:
    """Where each frame of an open file ends; a file that breaks off is an error."""
    import zstandard

    read, at = _Headers(file), 0
    while at < read.size:
        head = read.at(at, 18)  # the longest frame header
        magic, size = struct.unpack("<II", head[:8].ljust(8, b"\0"))
        if magic in _SKIPPABLE:
            at += 8 + size
        elif magic == _MAGIC:
            frame = zstandard.get_frame_parameters(head)
            at += zstandard.frame_header_size(head)
            last = False
            while not last:
                block = int.from_bytes(read.at(at, 3).ljust(3, b"\0"), "little")
                last, kind, size = block & 1, block >> 1 & 3, block >> 3
                at += 3 + (1 if kind == 1 else size)  # kind 1 repeats one byte
                if at > read.size:
                    break
            at += 4 * frame.has_checksum
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")
        if at > read.size:
            raise ValueError("the file breaks off within a frame")
        yield at


def _text(file, start: int, end: int) -> Iterator[bytes]:
    """The decompressed bytes of the frames between two places."""
    import zstandard

    file.seek(start)
    decoder = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True)
    while start < end:
        packed = file.read(min(READ_BYTES, end - start))
        start += len(packed)
        yield decoder.decompress(packed)


def _parts(files: DataFrame, root: str, part_bytes: int) -> DataFrame:
    """``path, part, start, end`` of the files' parts."""
    def run(batches):
        for batch in batches:
            rows = []
            for path in batch.column("path").to_pylist():
                if not path.endswith(".zst"):
                    raise ValueError(f"not a .zst file: {path}")
                fs, name = open_storage(os.path.join(root, path))
                start = part = end = 0
                with fs.open_input_file(name) as file:
                    try:
                        for end in frame_ends(file):
                            if end - start >= part_bytes:
                                rows.append((path, part, start, end))
                                start, part = end, part + 1
                    except ValueError as error:
                        raise ValueError(f"{path}: {error}") from None
                if end > start:
                    rows.append((path, part, start, end))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["path", "part", "start", "end"])

    tasks = max(files.sparkSession.sparkContext.defaultParallelism, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return files.select("path").distinct().repartition(tasks, "path").mapInArrow(run, "path string, part long, start long, end long")


def _edges(root: str):
    """Of each part: how many line feeds it has, what comes before the first and what after the last."""
    def run(batches):
        for batch in batches:
            rows = []
            for path, part, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                fs, name = open_storage(os.path.join(root, path))
                feeds, head, tail = 0, [], []
                with fs.open_input_file(name) as file:
                    for text in _text(file, start, end):
                        if found := text.count(b"\n"):
                            if not feeds:
                                head.append(text[:text.index(b"\n")])
                            feeds, tail = feeds + found, [text[text.rindex(b"\n") + 1:]]
                        else:
                            (tail if feeds else head).append(text)
                rows.append((path, part, start, end, feeds, b"".join(head), b"".join(tail)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["path", "part", "start", "end", "feeds", "head", "tail"])
    return run


def _whole_lines(root: str):
    """The lines that lie within one part: all but its first and last piece."""
    def rows(path, first, lines):
        numbers = range(first, first + len(lines))
        return pa.RecordBatch.from_arrays([pa.array([path] * len(lines)), pa.array(numbers, pa.int64()),
                                           pa.array(lines, pa.binary())], ["path", "line_no", "line"])

    def run(batches):
        for batch in batches:
            for path, start, end, before in zip(*(c.to_pylist() for c in batch.columns)):
                fs, name = open_storage(os.path.join(root, path))
                number, inside, rest, held, size = before + 2, False, [], [], 0
                with fs.open_input_file(name) as file:
                    for text in _text(file, start, end):
                        first, *more = text.split(b"\n")
                        rest.append(first)
                        if not more:
                            continue
                        if inside:
                            held.append(b"".join(rest))
                        held += more[:-1]
                        inside, rest, size = True, more[-1:], size + len(text)
                        if size >= BATCH_BYTES:
                            yield rows(path, number, held)
                            number, held, size = number + len(held), [], 0
                yield rows(path, number, held)
    return run


def read_zst_lines(files: DataFrame, root: str = "", part_bytes: int = PART_BYTES) -> DataFrame:
    """``path, line_no, line`` of all lines of the compressed files that ``path`` names, relative to ``root``.

    Only line feeds end lines; carriage returns, byte order marks, quotes and blank
    lines stay as they are.  Text after the last line feed is a line too, unless
    empty.  Parts hold frames of about ``part_bytes``; how a file is cut into frames and
    parts does not matter for the result.  A file of a single frame is read by one task.
    A missing or damaged file, or a name that does not end in ``.zst``, is an error.

    Files are decompressed twice: to count line feeds, and to send on the lines.
    """
    spark = files.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    parts = _parts(files, root, part_bytes).checkpoint()
    packed = parts.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, packed // PART_BYTES)
    edges = (parts.repartition(tasks, "path", "part")
             .mapInArrow(_edges(root), "path string, part long, start long, end long, feeds long, head binary, tail binary").checkpoint())
    before = F.sum("feeds").over(Window.partitionBy("path").orderBy("part")) - F.col("feeds")
    placed = edges.select("*", before.alias("before"))
    whole = (placed.where("feeds > 1").select("path", "start", "end", "before").repartition(tasks, "path", "start")
             .mapInArrow(_whole_lines(root), "path string, line_no long, line binary"))
    pieces = placed.select("path", "part", F.inline(F.array(
        F.struct((F.col("before") + 1).alias("line_no"), F.col("head").alias("piece"), (F.col("feeds") > 0).alias("ended")),
        F.struct((F.col("before") + F.col("feeds") + 1).alias("line_no"), F.when(F.col("feeds") > 0, F.col("tail")).alias("piece"),
                 F.lit(False).alias("ended")))))
    joined = F.aggregate(F.sort_array(F.collect_list(F.struct("part", "piece"))), F.lit(b""), lambda all_, p: F.concat(all_, p["piece"]))
    crossing = (pieces.where("piece is not null").groupBy("path", "line_no").agg(joined.alias("line"), F.max("ended").alias("ended"))
                .where("ended or octet_length(line) > 0").drop("ended"))
    return whole.union(crossing).select("path", "line_no", F.col("line").cast("string").alias("line"))
