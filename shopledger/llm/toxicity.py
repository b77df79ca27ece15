"""Toxicity scores from embeddings of character n-grams, averaged per passage into a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import slices, text_bytes, word_spans

GRAM_BYTES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
PASSAGE_WORDS = 4
# A text of more passages needs stronger evidence, in proportion: some passage of a very long one always looks odd.
USUAL_PASSAGES = 100
TRAINING_ROWS = 8_000
TRAINING_CHARACTERS = 20_000

_VALUES = np.random.default_rng(3).integers(1, 1 << 32, 256, dtype=np.uint32) | np.uint32(1)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def passages(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """N-gram buckets of lower-case texts, by n-gram length and start byte; first byte of each passage; first passage of each text.

    N-grams lie inside a word with the space on either side; the others have
    bucket 0, which always weighs nothing.
    """
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    starts, _, first = word_spans(data, offsets)
    counts = -(-np.diff(first) // PASSAGE_WORDS)
    owner = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(owner[-1]) - np.repeat(owner[:-1], counts)
    begins = starts[np.repeat(first[:-1], counts) + at * PASSAGE_WORDS]
    padded = np.concatenate([data, np.full(max(GRAM_BYTES), 32, np.uint8)])
    n, values, space = len(data), _VALUES[padded], _IS_SPACE[padded]
    value, crossed, buckets = values[:n].copy(), np.zeros(n, bool), []
    for k in range(1, max(GRAM_BYTES)):
        value = value * np.uint32(0x01000193) + values[k:n + k]
        if k + 1 in GRAM_BYTES:
            bucket = ((value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)
            bucket[crossed] = 0
            buckets.append(bucket)
        crossed |= space[k:n + k]
    return buckets, begins, owner


def _passage_means(buckets: list[np.ndarray], begins: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean weight of each passage's n-grams, and their number."""
    if not len(begins):
        return np.zeros(0), np.zeros(0)
    total = sum(np.add.reduceat(weight[b], begins, dtype=np.float64) for b in buckets)
    size = sum(np.add.reduceat((b > 0).astype(np.int32), begins) for b in buckets)
    return total / np.maximum(size, 1), np.maximum(size, 1)


def _any_of(logits: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The chance that one or more of a text's passages is toxic; 0 without passages."""
    calm = np.concatenate([[0.0], np.cumsum(np.logaddexp(0, logits))])[owner]
    return -np.expm1(-np.diff(calm))


def _for_length(logits: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Passage scores with the odds lowered in texts of more than the usual number of passages."""
    counts = np.diff(owner)
    return logits - np.repeat(np.log(np.maximum(counts / USUAL_PASSAGES, 1)), counts)


def fit(texts: pd.Series, toxic: pd.Series, epochs: int = 25, rate: float = 4.0, dropped: float = 0.5) -> tuple[np.ndarray, float]:
    """Learn n-gram embeddings and the softmax over their passage means together, by gradient descent.

    Only whole texts are labelled: a text counts as toxic when any of its
    passages is, so the error of a toxic text falls on its worst passages. In
    each step a share `dropped` of the n-grams is left out, so that a word is
    also known by the part of its n-grams that a misspelling keeps.
    Returns each bucket's embedding times the difference of the two softmax
    rows, which is all that scoring needs, and the bias.
    """
    random = np.random.default_rng(7)
    batch = min(200, max(25, len(texts) // 16))
    embedding = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (2, DIMENSIONS)).astype(np.float32)
    bias = -4.0
    seen, seen_softmax, seen_bias = np.full(1 << BUCKET_BITS, 1e-4, np.float32), np.full(DIMENSIONS, 1e-4), 1e-4
    label, none = toxic.to_numpy(np.float64), np.zeros(1 << BUCKET_BITS, np.float32)
    for epoch in range(epochs):
        order = random.permutation(len(label))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            buckets, begins, owner = passages(pa.array(texts.iloc[rows], pa.string()))
            _, size = _passage_means(buckets, begins, none)
            for b in buckets:
                b[random.random(len(b), np.float32) < dropped] = 0
            direction = softmax[1] - softmax[0]
            weight = embedding @ direction
            weight[0] = 0
            mean, left = _passage_means(buckets, begins, weight)
            mean *= left / np.maximum(size, 1)
            chance = 1 / (1 + np.exp(-(mean + bias)))
            whole = np.clip(_any_of(mean + bias, owner), 1e-6, 1 - 1e-6)
            error = np.where(label[rows] > 0, -(1 - whole) / whole, 1.0)
            error = np.repeat(error, np.diff(owner)) * chance / len(rows)
            if not len(error):
                continue
            spread = np.repeat((error / size).astype(np.float32), np.diff(np.append(begins, len(buckets[0]))))
            pull = sum(np.bincount(b[begins[0]:], spread, 1 << BUCKET_BITS) for b in buckets).astype(np.float32)
            pull[0] = 0
            step_softmax = pull @ embedding
            seen += pull * pull * (direction @ direction)
            embedding -= (rate * pull / np.sqrt(seen))[:, None] * direction
            seen_softmax += step_softmax**2
            step = 0.03 * step_softmax / np.sqrt(seen_softmax)
            softmax += np.outer([1, -1], step / 2)
            seen_bias += error.sum() ** 2
            bias -= 0.1 * error.sum() / seen_bias**0.5
    weight = embedding @ (softmax[1] - softmax[0])
    weight[0] = 0
    return weight, float(bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """A model from some `rows` labelled texts, spread evenly over the labels by a hash of doc_id.

    `labels` has doc_id and toxic (0 or 1; null rows are ignored). Texts over
    TRAINING_CHARACTERS are not learnt from, which bounds what the driver
    holds. Without labels for both values the model calls nothing toxic.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARACTERS)
    sample = texts.join(chosen, "doc_id").select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"])
    if sample["toxic"].nunique() < 2:
        return np.zeros(1 << BUCKET_BITS, np.float32), -20.0
    return fit(sample["text"], sample["toxic"])


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """`docs` with a `score` from 0 to 1 for each whole text: the chance that any passage in it is toxic.

    Long texts do not score higher for their length alone.

    A column named `score` is replaced; the others stay. Null, empty and
    blank texts score 0. An empty table gives an empty result.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = shared.value
        for batch in slices(batches, "text"):
            buckets, begins, owner = passages(batch.column("text"))
            mean, _ = _passage_means(buckets, begins, weight)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_any_of(_for_length(mean + bias, owner), owner), pa.float64())],
                                             [*batch.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(scored, f"{schema}, score double")
