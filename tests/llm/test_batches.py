"""Batches of texts are cut by their bytes."""

import pyarrow as pa

from barsmith.llm import batches


def test_parts_hold_few_bytes_wherever_long_texts_lie():
    long = "x" * (batches.BATCH_BYTES // 4)
    texts = ["a"] * 50 + [long] * 12 + [None, ""] + [long * 6] + ["b"] * 9
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts)})
    parts = [p.column("text").to_pylist() for p in batches.slices(batch, "text")]
    assert [t for p in parts for t in p] == texts
    assert all(len(p) == 1 or sum(len(t or "") for t in p) <= batches.BATCH_BYTES for p in parts)


def test_id_lists_are_cut_by_their_bytes(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 40)
    ids = [[1] * n for n in (1, 2, 9, 1, 30, 3)] + [None]
    batch = pa.RecordBatch.from_pydict({"ids": pa.array(ids, pa.list_(pa.int32()))})
    parts = [p.column("ids").to_pylist() for p in batches.slices(batch, "ids")]
    assert parts == [ids[:2], ids[2:4], ids[4:5], ids[5:]]
