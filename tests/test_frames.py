"""Compressed text read in several parts against the plain text, and types inferred per file."""

import os
import random

import pytest
import zstandard
from pyspark.errors import PythonException

from barsmith.sources import frames

# Made-up texts: quotes, carriage returns, a byte order mark, blank and long lines, a missing last line feed.
TEXTS = ["a,b\n1,2\n", "﻿a,b\r\n\"x\ny\",é中\U0001f600\r\n\n\n last", "", "\n", "\n\nx", "no line feed at all", "y" * 70_000 + "\nz\n" * 50]


def write(path, text: bytes, cuts):
    """The text as frames that end at ``cuts``, with a frame that readers skip between them."""
    with open(path, "wb") as file:
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            file.write(zstandard.ZstdCompressor(write_checksum=bool(start % 2)).compress(text[start:end]))
            file.write(b"\x50\x2a\x4d\x18\x03\x00\x00\x00abc")


@pytest.mark.parametrize("part_bytes", [1, 60, 1 << 20])
def test_lines_do_not_depend_on_frames(spark, scratch, part_bytes):
    draw = random.Random(part_bytes)
    want = []
    for k, text in enumerate(TEXTS):
        data = text.encode()
        write(os.path.join(scratch, f"{k}.csv.zst"), data, sorted(draw.randrange(len(data) + 1) for _ in range(draw.choice([0, 3, 20]))))
        lines = text.split("\n")
        want += [(f"{k}.csv.zst", n, line) for n, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)]
    files = spark.createDataFrame([(f"{k}.csv.zst", 1) for k in range(len(TEXTS))], "path string, line int")
    assert sorted(map(tuple, frames.read_zst_lines(files, scratch, part_bytes).collect())) == sorted(want)
    assert frames.read_zst_lines(files.limit(0), scratch).count() == 0


def test_one_file_is_read_by_several_tasks(spark, scratch):
    from pyspark.sql import functions as F

    data = b"".join(b"%d,x\n" % k for k in range(5000))
    write(os.path.join(scratch, "a.zst"), data, range(1000, len(data), 1000))
    lines = frames.read_zst_lines(spark.createDataFrame([("a.zst",)], "path string"), scratch, 1)
    assert lines.select(F.spark_partition_id()).distinct().count() > 2
    assert [r.line for r in lines.orderBy("line_no").collect()] == data.decode().split("\n")[:-1]


def test_bad_files_are_errors(spark, scratch):
    whole = zstandard.ZstdCompressor().compress(os.urandom(300_000))
    for name, content in [("cut.zst", whole[:-1000]), ("text.zst", b"a,b\n"), ("a.csv", b"a,b\n")]:
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    for name, reason in [("cut.zst", "breaks off"), ("text.zst", "no Zstandard frame"), ("a.csv", "not a .zst file"), ("gone.zst", "gone.zst")]:
        with pytest.raises(PythonException, match=reason):
            frames.read_zst_lines(spark.createDataFrame([(name,)], "path string"), scratch)


# Made-up files: other headers, bad values, fields beyond the header, quotes, odd numbers and repeated names.
FILES = {
    "a": "﻿t,close,n,day\r\n2024-01-02T03:04:05.000000000Z,1.250000000,7,2024-01-02\r\n\n2024-01-02T03:05:00Z,-20.5,,2024-01-03\r\n",
    "b": "close,close,,x #1\n1,true,007,\"a,\"\"b\"\"\"\nN/A,false,1e3,é,5,6\n",
    "c": "close\noops\n1.5\n",
    "d": "only,header\n",
    "e": "\n\n",
    "f": "v,w,z\n+.5,12345678901234567890,2024-02-30\n-0010.,1,2024-02-28\n",
}


def test_every_file_keeps_its_own_columns_and_types(spark):
    from barsmith.sources import inferred

    lines = spark.createDataFrame([(p, n, line) for p, t in FILES.items() for n, line in enumerate(t.split("\n"), 1)],
                                  "path string, line_no long, line string").repartition(5)
    found = {(r.path, r.position): (r.name, r.type) for r in inferred.inferred_columns(lines).collect()}
    assert found == {
        ("a", 1): ("t", "timestamp"), ("a", 2): ("close", "decimal(4,2)"), ("a", 3): ("n", "bigint"), ("a", 4): ("day", "date"),
        ("b", 1): ("close", "bigint"), ("b", 2): ("close #2", "boolean"), ("b", 3): ("column #3", "double"),
        ("b", 4): ("x #1 #4", "string"), ("b", 5): ("column #5", "bigint"), ("b", 6): ("column #6", "bigint"),
        ("c", 1): ("close", "string"), ("d", 1): ("only", "string"), ("d", 2): ("header", "string"),
        ("f", 1): ("v", "decimal(3,1)"), ("f", 2): ("w", "decimal(20,0)"), ("f", 3): ("z", "string")}
    records = {(r.path, r.line_no): r.record for r in inferred.typed_records(lines).selectExpr(
        "path", "line_no", "to_json(record) record").collect()}
    assert {k: v for k, v in records.items() if k[0] != "a"} == {
        ("b", 2): '{"close":1,"close #2":true,"column #3":7.0,"x #1 #4":"a,\\"b\\""}',
        ("b", 3): '{"close":null,"close #2":false,"column #3":1000.0,"column #5":5,"column #6":6,"x #1 #4":"é"}',
        ("c", 2): '{"close":"oops"}', ("c", 3): '{"close":"1.5"}',
        ("f", 2): '{"v":0.5,"w":12345678901234567890,"z":"2024-02-30"}', ("f", 3): '{"v":-10,"w":1,"z":"2024-02-28"}'}
    assert len([k for k in records if k[0] == "a"]) == 2
    assert inferred.typed_records(lines.limit(0)).count() == 0


def test_a_single_file_becomes_a_typed_table(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from barsmith.sources import inferred

    path = os.path.join(scratch, "a.csv")
    with open(path, "w") as file:
        file.write(FILES["a"])
    table = inferred.read_csv_inferred(spark, path)
    assert dict(table.dtypes) == {"t": "timestamp", "close": "decimal(4,2)", "n": "bigint", "day": "date"}
    assert [tuple(r)[1:] for r in table.orderBy("day").collect()] == [
        (Decimal("1.25"), 7, dt.date(2024, 1, 2)), (Decimal("-20.50"), None, dt.date(2024, 1, 3))]
