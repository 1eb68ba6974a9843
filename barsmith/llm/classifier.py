"""Text quality as the probability of label 1, from hashed word n-grams.

A logistic regression over the shares of words and word pairs in a text, hashed
to a fixed number of weights.  It is fitted with follow-the-regularised-leader
updates, one document at a time, on a bounded sample of labelled documents,
and scores a text as the dot product of its n-gram shares and the weights.

A word that repeats the one before it counts as a ditto mark, and the signs and
capitals of each word form a second row of words, so both kinds of noise are
recognised in words never seen before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import map_batches, map_rows, utf8

#: Most labelled documents that a model is fitted on, chosen by a hash of their id.
TRAINING_DOCS = 20_000
BITS = 20
EPOCHS = 3

# Capitals become A and digits 0; small letters and all letters beyond ASCII go, so that signs remain.
_SIGNS = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))
_LETTERS = bytes([*range(97, 123), *range(128, 256)])
_DITTO = np.uint32(0x9E3779B9)


def _hashed(words: list[bytes], seed: int) -> np.ndarray:
    """Buckets of the words and of the pairs of neighbouring words."""
    single = np.fromiter(map(crc32, words), np.uint32, len(words)) ^ np.uint32(seed)
    single[1:][single[1:] == single[:-1]] = _DITTO
    pairs = single[:-1] * np.uint32(0x85EBCA6B) + single[1:] * np.uint32(0xC2B2AE35)
    both = np.concatenate([single, pairs])
    return (both * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS)


def features(text: bytes) -> tuple[np.ndarray, float]:
    """Buckets of all n-grams of a text, and the share of the text that each stands for."""
    words = text.split()
    found = np.concatenate([_hashed(words, 0), _hashed(text.translate(_SIGNS, _LETTERS).split(), 0x5BD1E995)])
    return found, 1 / max(1, len(words))


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        found, share = features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + share * float(self.weights[found].sum())))))


class Leader:
    """Follow-the-regularised-leader for logistic loss, with a step size of its own for every weight."""

    def __init__(self, size: int, rate: float = 1.0, l1: float = 1e-3, l2: float = 1e-3):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((1.0 + np.sqrt(n)) / self.rate + self.l2))

    def update(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """One example: ``values`` at the distinct places ``at``."""
        weights = self.weights(at)
        predicted = 1 / (1 + math.exp(-max(-30.0, min(30.0, float(weights @ values)))))
        gradient = (predicted - label) * values
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.rate * weights
        self.n[at] = n + gradient * gradient


def example(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and their shares; the last one, in every text, stands for the bias."""
    found, share = features(text)
    at, many = np.unique(found, return_counts=True)
    return np.append(at, 1 << BITS).astype(np.int32), np.append(many * share, 1.0).astype(np.float32)


def fit_examples(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> Model:
    """Fit on (features, shares, label) in the given order, EPOCHS times over; without examples every score is 0.5."""
    leader = Leader((1 << BITS) + 1)
    for _ in range(EPOCHS):
        for row in rows:
            leader.update(*row)
    weights = leader.weights(slice(None))
    return Model(weights[:-1].astype(np.float32), float(weights[-1]))


def fit(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_DOCS) -> Model:
    """Fit on the documents (``doc_id, text``) of at most ``most`` rows of ``labels``.

    Rows without a label are left out, and a null text is empty.  Texts become features
    where they are.  The updates run in one task, which gets only these, in the order of a
    hash of the id, and only the weights come back.
    """
    def prepared(batch: pa.RecordBatch) -> pa.RecordBatch:
        at, shares = zip(*map(example, utf8(batch.column("text")))) if batch.num_rows else ((), ())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(at, pa.list_(pa.int32())),
                                           pa.array(shares, pa.list_(pa.float32()))], ["doc_id", "label", "features", "shares"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += [(at.values.to_numpy(), shares.values.to_numpy(), y.as_py())
                     for at, shares, y in zip(batch.column("features"), batch.column("shares"), batch.column("label"))]
        model = fit_examples(rows)
        at = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1).astype(np.int32)),
                                          pa.array(np.append(model.weights[at], model.bias).astype(np.float64))],
                                         ["place", "weight"])

    order = F.xxhash64("doc_id")
    chosen = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(order, "doc_id").limit(most))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")  # at most ``most`` ids
    examples = map_rows(labelled, "text", f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label int, "
                                          "features array<int>, shares array<float>", prepared)
    sample = examples.repartition(1).sortWithinPartitions(order, "doc_id").drop("doc_id")
    weights = np.zeros(1 << BITS, np.float32)
    bias = 0.0
    for place, weight in map_batches(sample, run, "place int, weight double").collect():
        if place < 0:
            bias = weight
        else:
            weights[place] = weight
    return Model(weights, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every document; a null text is empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [sent.value.score(text) for text in utf8(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), "text",
                    "doc_id long, score double", run)


def keep_good(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([sent.value.score(text) >= threshold for text in utf8(batch.column("text"))], pa.bool_()))

    return map_rows(docs, "text", docs.schema, run)
