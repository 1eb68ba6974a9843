"""Web archives and chat records: exact round trips, also of odd rows."""

import base64
import hashlib
import io
import json

import pytest
import zstandard
from pyspark.sql import functions as F

from barsmith.llm import chat, warc
from barsmith.session import work_dir

# Made-up pages, among them equal ones, an empty one and one with header lines in it.
PAGES = [(4, "http://a.example/1", "<p>é</p>"), (2, "http://a.example/2 x\n", "<p>é</p>"), (9, None, None), (3, "u", ""),
         (7, "http://b.example", "WARC/1.1\r\n\r\nWARC-Type: x\r\n\r\n"), (5, "v", "<p>é</p>"), (6, "w", "z" * 3_000_000)]


def test_several_tasks_read_archives_back(spark):
    pages = spark.createDataFrame([(k, "u", str(k) * 1_200_000) for k in range(9)], "page_id long, url string, html string")
    path = work_dir(spark, "archives")
    warc.write_archives(pages.repartition(1), path)
    places = warc.read_archives(spark, path).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_id for r in places) == list(range(9)) and len({r.task for r in places}) > 1


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int").repartition(2)
    path = work_dir(spark, "archives")
    index = warc.write_archives(pages, path)
    rows = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(PAGES) == index.count()
    first = {}
    for page, _, html in sorted(PAGES, key=lambda p: p[0]):
        payload = (html or "").encode()
        start = first.setdefault(payload, page)
        want = ("response", None, html or "") if start == page else ("revisit", start, None)
        r = rows[page]
        assert (r.record_type, r.refers_to, r.payload) == want and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    for r in warc.fetch(spark, path, spark.createDataFrame([(7,), (5,), (8,)], "page_id long")).collect():
        (head, payload), = warc.parse_records(bytes(r.record))
        assert head["WARC-Record-ID"] == f"<urn:page:{r.page_id}>" and (r.page_id == 5) == (payload == b"")
    path = work_dir(spark, "archives")
    warc.write_archives(pages.limit(0), path)
    assert warc.read_archives(spark, path).count() == 0


def test_bundles_are_plain_zstandard_streams():
    file = io.BytesIO()
    bundle = warc.Bundle(file)
    records = [warc.record_bytes(i, "u", b"x" * 400_000, None, "2020-01-01T00:00:00Z") for i in range(5)]
    places = [bundle.add(r) for r in records]
    bundle.close()
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.getvalue()), read_across_frames=True).read()
    assert whole == b"".join(records)
    assert [start for start, _ in warc.read_seek_table(file)] == sorted({start for start, _ in places})


RECORDS = [
    {"prompt": "p", "response": "r"}, {"response": "r", "prompt": None}, {"instruction": "i", "input": "", "output": "o"},
    {"messages": [{"role": "user", "content": "[INST] <|end|>"}, {"role": "assistant", "content": "<\\|end|></s><"}]},
    {"conversations": [{"from": "human", "value": "a\n"}, {"from": "gpt", "value": ""}, {"from": "gpt", "value": "é😀"}]},
]
TURNS = [
    [("user", "p"), ("assistant", "r")], [("user", ""), ("assistant", "r")], [("user", "i"), ("assistant", "o")],
    [("user", "[INST] <|end|>"), ("assistant", "<\\|end|></s><")], [("user", "a\n"), ("assistant", ""), ("assistant", "é😀")],
]


def test_layouts_become_turns_and_back(spark):
    bad = [None, "", "[1]", "{", '{"prompt": "p"}', '{"prompt": 1, "response": {"a": 2}}', '{"prompt": 1, "response": "r"}']
    rows = [(i, json.dumps(r)) for i, r in enumerate(RECORDS)] + [(100 + i, r) for i, r in enumerate(bad)]
    done = chat.format_chats(spark.createDataFrame(rows, "conv_id long, record string")).cache()
    for r in done.collect():
        if r.conv_id >= 100:
            assert r.formatted is None and r.problem
            continue
        turns = TURNS[r.conv_id]
        assert chat.parse_turns(r.formatted) == turns and r.problem is None
        learned = [chat.unescape(r.formatted[s.begin:s.end]) for s in r.loss]
        assert learned == [text for role, text in turns if role == "assistant"]
    for r in chat.digests(done).collect():
        turns = TURNS[r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


@pytest.mark.parametrize("seed", range(3))
def test_escapes_are_reversible(seed):
    import random
    draw = random.Random(seed)
    pieces = [*chat.CONTROLS, "\\", "<", "[", "|", "end|>", "/INST]", "a"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randrange(8)))
        assert chat.unescape(chat.escape(text)) == text and not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_rows_by_turn_become_records(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, 0, None, "x"), (1, 1, "assistant", "b")]
    records = chat.message_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: chat.parse_turns(r.formatted) for r in chat.format_chats(records).collect()}
    assert got == {1: [("user", ""), ("assistant", "b"), ("assistant", "b")], 2: [("", "x")]}
