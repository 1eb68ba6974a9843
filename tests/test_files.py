"""Delivered files: discovery, naming, conversion with damaged inputs, CSV text parsing, export."""

import os

import pytest
import zstandard

from barsmith.schemas import RAW_BARS
from barsmith.sources import compressed, csv_text, export, files

GOOD = b"ts_event,rtype,symbol\n2024-01-02T09:30:00Z,33,NQH4\n2024-01-02T09:31:00Z,33,NQH4\n"


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_discovery_and_output_names(spark):
    landed = spark.createDataFrame(
        [("landing/J1/a.csv.zst", 10), ("landing/J1/redo/a.csv.zst", 11), ("landing/J1/notes.txt", 3),
         ("landing/J1/_SUCCESS", 0), ("landing/J1/b.zst", 0), ("landing/J1/a.b.zst", 5),
         ("landing/J1/x.csv.gz", 4), ("landing/top.zst", 1)], "path string, length bigint")
    found = files.file_discovery(landed).collect()
    direct = sorted(r.path for r in found if not r.recursive)
    nested = sorted(r.path for r in found if r.recursive)
    assert direct == ["landing/J1/a.b.zst", "landing/J1/a.csv.zst", "landing/J1/b.zst"]
    assert nested == sorted(direct + ["landing/J1/redo/a.csv.zst"])
    names = dict(files.csv_output_names(files.file_discovery(landed)).collect())
    assert names == {"landing/J1/a.csv.zst": "converted/J1/a.csv",
                     "landing/J1/redo/a.csv.zst": "converted/J1/redo/a.csv",
                     "landing/J1/b.zst": "converted/J1/b.csv",
                     "landing/J1/a.b.zst": "converted/J1/a.b.csv"}


def test_delivery_audit_statuses(spark):
    deliveries = spark.createDataFrame(
        [("J1", [("ok.zst", 5, "sha256:AB"), ("gone.zst", 5, "sha256:ab"), ("short.zst", 5, "sha256:ab"),
                 ("bad.zst", 5, "sha256:ab"), ("nohash.zst", 5, "sha256:ab")])],
        "job_id string, files array<struct<filename string, size bigint, hash string>>")
    landed = spark.createDataFrame(
        [("landing/J1/ok.zst", 5, "ab"), ("landing/J1/short.zst", 3, "cd"), ("landing/J1/bad.zst", 5, "cd"),
         ("landing/J1/nohash.zst", 5, None), ("landing/J1/redo/ok.zst", 5, "ab"),
         ("landing/J9/x.zst", 1, "ee")], "path string, length bigint, sha256 string")
    got = {(r.job_id, r.filename): r.status for r in files.delivery_audit(deliveries, landed).collect()}
    assert got == {("J1", "ok.zst"): "ok", ("J1", "gone.zst"): "missing",
                   ("J1", "short.zst"): "size_mismatch", ("J1", "bad.zst"): "hash_mismatch",
                   ("J1", "nohash.zst"): "unverified", ("J1", "redo/ok.zst"): "unexpected",
                   ("J9", "x.zst"): "unexpected"}


def test_batch_convert_isolates_damaged_files(spark, scratch):
    comp = zstandard.ZstdCompressor()
    big = comp.compress(GOOD * 2000)
    src = os.path.join(scratch, "in")
    _write(os.path.join(src, "good.csv.zst"), comp.compress(GOOD))
    _write(os.path.join(src, "sub", "good.csv.zst"), comp.compress(GOOD))
    _write(os.path.join(src, "junk.zst"), b"not compressed at all")  # deliberately damaged input
    _write(os.path.join(src, "cut.csv.zst"), big[: len(big) // 2])  # deliberately truncated input
    _write(os.path.join(src, "notes.txt"), b"hello")
    report = compressed.batch_convert(spark, src, os.path.join(scratch, "out"), recursive=False)
    status = {os.path.basename(r.input): r.status for r in report.collect()}
    assert status == {"good.csv.zst": "success", "junk.zst": "failed", "cut.csv.zst": "failed"}
    summary = compressed.batch_summary(report).first()
    assert (summary.total, summary.succeeded, summary.failed) == (3, 1, 2)
    nested = compressed.batch_convert(spark, src, os.path.join(scratch, "out2"), recursive=True)
    outputs = sorted(r.output for r in nested.collect() if r.status == "success")
    assert len(outputs) == 2 and len(set(outputs)) == 2
    back = spark.read.option("header", True).csv(outputs[0])
    assert back.count() == 2 and back.columns == ["ts_event", "rtype", "symbol"]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert compressed.batch_convert(spark, empty).count() == 0


def test_conversion_copies_every_file_unchanged(spark, scratch):
    comp = zstandard.ZstdCompressor()
    # Made-up files: other headers, spaces, carriage returns, a byte order mark, no rows, odd names.
    texts = {"a.csv": b"a,b\n 1 ,2\r\n3\n\n", "J/a.csv": b"b,a\n2,1", "h.csv": b"\xef\xbb\xbfonly,header\n", "_x": b'q\n"a,""b"\n'}
    bad = {"more.csv": (b"3,4\n3,4,5,6\n", "line 2: 4 fields under 2 columns"), "none": (b"\n \n", "no line with text"),
           "open.csv": (b'a,b\n1,"2\n', "line 2: a quoted field never closes")}
    src, out = os.path.join(scratch, "all"), os.path.join(scratch, "all-out")
    for name, data in [*texts.items(), *((n, d) for n, (d, _) in bad.items())]:
        _write(os.path.join(src, name + ".zst"), comp.compress(data))
    _write(os.path.join(src, "zero.csv.zst"), b"")
    rows = {r.input.split("/all/")[1]: r for r in compressed.batch_convert(spark, src, out, recursive=True).collect()}
    assert len(rows) == len(texts) + len(bad) + 1 and rows["zero.csv.zst"].status == "failed"
    for name, data in texts.items():
        row = rows[name + ".zst"]
        with open(row.output, "rb") as fh:
            assert row.status == "success" and row.error is None and fh.read() == data
    for name, (_, reason) in bad.items():
        row = rows[name + ".zst"]
        assert row.status == "failed" and row.output is None and reason in row.error
    left = [f for _, _, found in os.walk(out) for f in found]
    assert len([f for f in left if not f.endswith(".crc")]) == len(texts)


def test_conversion_rejects_bad_paths(spark, scratch):
    with pytest.raises(FileNotFoundError):
        compressed.zst_to_csv(spark, os.path.join(scratch, "missing.csv.zst"))
    with pytest.raises(ValueError):
        compressed.zst_to_csv(spark, os.path.join(scratch, "file.csv.gz"))
    assert compressed.default_csv_name("b.zst") == "b.csv"
    assert compressed.default_csv_name("a.b.zst") == "a.b.csv"
    assert compressed.default_csv_name("x.csv.zst") == "x.csv"


def test_csv_text_parsing(spark):
    header = "ts_event,rtype,publisher_id,instrument_id,open,high,low,close,volume,symbol"
    good = "2024-01-02T09:30:00.000000000Z,33,1,7,100.125000000,101,99,100.5,12,NQH4"
    # Made-up delivered lines: a BOM header, CR endings, quotes, bad prices and short lines.
    lines = spark.createDataFrame([
        ("f", 1, "﻿" + header + "\r"), ("f", 2, good + "\r"), ("f", 3, ""),
        ("f", 4, header), ("f", 5, good.replace("NQH4", '"NQH4"')),
        ("f", 6, good.replace("100.5", "1,234.50")), ("f", 7, good.replace("100.5", "nan")),
        ("f", 8, good.rsplit(",", 1)[0]), ("f", 9, good.replace(",12,", ",-3,")),
        ("f", 10, "2024-01-02T09:31:00Z,33,1,7,,,,,,"), ("f", 11, good + "\r\r"), ("f", 12, good.replace(",33,", ",33\n,")),
    ], "path string, line_no long, line string")
    parsed = csv_text.parse_bar_lines(lines)
    kept = {r.line_no: r for r in csv_text.kept_bars(parsed).collect()}
    assert sorted(kept) == [2, 5, 9, 10, 11] and kept[11].symbol == "NQH4\r"
    assert str(kept[2].open) == "100.13" and kept[5].symbol == "NQH4" and kept[9].volume == -3
    assert kept[10].open is None and kept[10].symbol is None
    rejected = {r.line_no: r.reason for r in csv_text.quarantined_lines(parsed).collect()}
    assert rejected == {6: "field_count", 7: "bad_close", 8: "field_count", 12: "bad_rtype"}
    counts = csv_text.ingest_counts(parsed).first()
    assert (counts.kept, counts.rejected, counts.skipped) == (5, 4, 3)
    prof = csv_text.dataset_profile(lines).first()
    assert prof.row_count == 10 and prof.column_count == 10 and prof.column_names[0] == "ts_event"
    prev = [r.line_no for r in csv_text.preview(lines).orderBy("line_no").collect()]
    assert prev == [2, 5, 6, 7, 8]


def test_csv_export_round_trip_and_skip(spark, scratch):
    rows = [("2024-01-02T09:30:00Z", 33, 1, 7, None, None, None, None, None, 'A,"B"', "f")]
    from decimal import Decimal
    rows.append(("2024-01-02T09:31:00Z", 33, 1, 7, Decimal("-0.50"), Decimal("1.00"),
                 Decimal("0.00"), Decimal("12345678.25"), 4, " NQH4 ", "f"))
    df = spark.createDataFrame(rows, RAW_BARS)
    target = os.path.join(scratch, "csv")
    assert export.export_csv(df, None) is False
    assert export.export_csv(df, target, source=target) is False
    assert export.export_csv(df, target) is True
    back = export.read_csv_folder(spark, target, RAW_BARS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    first = spark.read.text(target).first().value
    assert first == ",".join(RAW_BARS.fieldNames())


def test_profile_of_compressed_files(spark, scratch):
    src = os.path.join(scratch, "p")
    _write(os.path.join(src, "a.csv.zst"), zstandard.ZstdCompressor().compress(GOOD))
    _write(os.path.join(src, "b.csv.zst"), zstandard.ZstdCompressor().compress(GOOD + GOOD[GOOD.index(b"\n") + 1:]))
    got = {os.path.basename(r.path): (r.row_count, r.column_count)
           for r in compressed.profile_csv_files(spark, src).collect()}
    assert got == {"a.csv.zst": (2, 3), "b.csv.zst": (4, 3)}


def test_batch_convert_keeps_line_order(spark, scratch):
    src = os.path.join(scratch, "ordered")
    header = b"k,v\n"
    for name in ("a", "b", "c"):
        body = b"".join(b"%d,%s\n" % (i, name.encode()) for i in range(5000))
        _write(os.path.join(src, "J", f"{name}.csv.zst"), zstandard.ZstdCompressor().compress(header + body))
    report = compressed.batch_convert(spark, src, os.path.join(scratch, "ordered-out"), recursive=True)
    for r in report.collect():
        assert r.status == "success"
        lines = [x.value for x in spark.read.text(r.output).collect()]
        assert lines[0] == "k,v"
        assert [int(x.split(",")[0]) for x in lines[1:]] == list(range(5000))


def _python_parse(line, line_no):
    """A plain-Python reading of one bar line, for comparison with the Spark parser."""
    import re as _re
    from decimal import ROUND_HALF_UP, Decimal
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and text.startswith("﻿"):
        text = text[1:]
    if text == "" or text == "ts_event,rtype,publisher_id,instrument_id,open,high,low,close,volume,symbol":
        return "skipped"
    fields = text.split(",")
    if len(fields) != 10:
        return "rejected"
    vals = []
    for i, f in enumerate(fields):
        m = _re.fullmatch(r'"(.*)"', f, _re.S)
        f = m.group(1) if m else f
        if f == "":
            vals.append(None)
            continue
        if i in (1, 2, 3, 8):
            if not _re.fullmatch(r"-?\d+", f):
                return "rejected"
            v = int(f)
            if (i in (1, 2) and not -2**31 <= v < 2**31) or not -2**63 <= v < 2**63:
                return "rejected"
            vals.append(v)
        elif i in (4, 5, 6, 7):
            if not _re.fullmatch(r"-?\d+(\.\d+)?", f):
                return "rejected"
            v = Decimal(f).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            if abs(v) >= Decimal(10) ** 10:
                return "rejected"
            vals.append(v)
        else:
            vals.append(f)
    return tuple(vals)


def test_csv_parser_matches_plain_python(spark):
    import random
    rng = random.Random(4)
    pieces = ["2024-01-02T09:30:00Z", "33", "1", "-7", "100.125", "99.995", "-0.5", "1e3", "N/A", "",
              '"NQH4"', "NQH4", "12345678901", "99999999999.99", "3.", "+4", " 5", "2147483648"]
    lines = []
    for n in range(1, 400):
        k = rng.choice([9, 10, 10, 10, 11])
        line = ",".join(rng.choice(pieces) for _ in range(k))
        if rng.random() < 0.1:
            line += "\r"
        lines.append(("f", n + 1, line))
    lines.append(("f", 1, "﻿ts_event,rtype,publisher_id,instrument_id,open,high,low,close,volume,symbol\r"))
    df = spark.createDataFrame(lines, "path string, line_no long, line string")
    parsed = {r.line_no: r for r in csv_text.parse_bar_lines(df).collect()}
    names = [n for n, _, _ in csv_text.BAR_FIELDS]
    for _, n, line in lines:
        want = _python_parse(line, n)
        got = parsed[n]
        if isinstance(want, tuple):
            assert got["_class"] == "kept", (line, got.reason)
            assert tuple(got[c] for c in names) == want, line
        else:
            assert got["_class"] == want, (line, got.reason)
