"""Language of a text, by a convolutional network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import slices, text_bytes

WINDOW_BYTES = 256
# Even, since responses are looked up for two bytes at a time.
WIDTHS = (2, 4)
FILTERS = 16
EMBEDDING = 8
TRAINING_ROWS = 4_000
TRAINING_CHARACTERS = 20_000
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in rows of WINDOW_BYTES, filled up with zeros, and each text's first row (and the total)."""
    size = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(-(-size // WINDOW_BYTES))])
    rows = np.zeros((first[-1], WINDOW_BYTES), np.uint8)
    at = np.arange(len(data)) + np.repeat(first[:-1] * WINDOW_BYTES - offsets[:-1], size)
    rows.reshape(-1)[at] = data
    return rows, first


@dataclass
class ByteNetwork:
    """Byte embeddings, filters of several widths with their strongest response in a window, and a softmax over these."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    softmax: np.ndarray
    softmax_bias: np.ndarray

    @staticmethod
    def new(languages: list[str], seed: int = 5) -> ByteNetwork:
        random = np.random.default_rng(seed)

        def normal(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        return ByteNetwork(
            languages, normal(0.5, 256, EMBEDDING), [normal((w * EMBEDDING) ** -0.5, w, EMBEDDING, FILTERS) for w in WIDTHS],
            np.zeros(len(WIDTHS) * FILTERS, np.float32), normal(0.1, len(WIDTHS) * FILTERS, len(languages)),
            np.zeros(len(languages), np.float32))

    def tables(self) -> list[list[np.ndarray]]:
        """For each filter width and pair of places in it, the response to every two bytes."""
        single = [np.einsum("be,wef->wbf", self.embedding, f) for f in self.filters]
        return [[(s[k][:, None] + s[k + 1]).reshape(1 << 16, FILTERS) for k in range(0, len(s), 2)] for s in single]

    def pooled(self, rows: np.ndarray, tables: list[list[np.ndarray]], places: bool = False):
        """Each window's strongest response per filter, and where it was."""
        pairs = (rows[:, :-1].astype(np.intp) << 8) | rows[:, 1:]
        best, where = [], []
        for table in tables:
            span = WINDOW_BYTES - 2 * len(table) + 1
            response = table[0].take(pairs[:, :span], 0)
            for k in range(1, len(table)):
                response += table[k].take(pairs[:, 2 * k:2 * k + span], 0)
            if places:
                where.append(response.argmax(1))
            best.append(response.max(1))
        return np.concatenate(best, 1) + self.bias, where

    def chances(self, rows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Each window's chance for every language."""
        return _softmax(np.maximum(self.pooled(rows, tables)[0], 0) @ self.softmax + self.softmax_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit(texts: pd.Series, langs: pd.Series, steps: int = 1500, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    """Learn a network from labelled texts, by Adam on random windows of them."""
    network = ByteNetwork.new(sorted(langs.unique()))
    target = np.searchsorted(network.languages, langs)
    rows, first = windows(*text_bytes(pa.array(texts, pa.string())))
    target = np.repeat(target, np.diff(first))
    random = np.random.default_rng(11)
    weights = [network.embedding, *network.filters, network.bias, network.softmax, network.softmax_bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        pick = random.integers(0, len(rows), batch)
        x, y = rows[pick], target[pick]
        pooled, where = network.pooled(x, network.tables(), places=True)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ network.softmax + network.softmax_bias)
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ network.softmax.T) * (pooled > 0)
        embedding, filters = np.zeros_like(network.embedding), []
        for i, f in enumerate(network.filters):
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            change = np.zeros_like(f)
            for k in range(len(f)):
                hit = x[np.arange(batch)[:, None], where[i] + k]
                change[k] = np.einsum("nf,nfe->ef", part, network.embedding[hit])
                np.add.at(embedding, hit, part[:, :, None] * f[k].T)
            filters.append(change)
        for w, g, m, v in zip(weights, [embedding, *filters, back.sum(0), active.T @ error, error.sum(0)], mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return network


def learn_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """A network from some `rows` texts with a known `lang`, spread evenly by a hash of doc_id.

    Rows with a null lang, doc_id or text are ignored, and texts over
    TRAINING_CHARACTERS, which bounds what the driver holds. None if no
    labelled text is left.
    """
    known = docs.where("lang is not null and doc_id is not null").where(F.length("text").between(1, TRAINING_CHARACTERS))
    share = min(1.0, rows / max(1, docs.where("lang is not null").count()))
    sample = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .select("doc_id", "text", "lang").toPandas().sort_values(["doc_id", "text"]))
    return fit(sample["text"], sample["lang"]) if len(sample) else None


def predicted_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The language of each whole text: (doc_id, lang_pred, score).

    A text's windows vote with their chances; `score` is the mean chance of
    the winner. Null texts and those without a letter are `und` with score
    0, as is everything when there is no network. Of equal chances the
    first language in alphabetical order wins. Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        tables = network.tables() if network else []
        for batch in slices(batches, "text"):
            text = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores = [UNKNOWN] * len(text), np.zeros(len(text))
            if network and lettered.any():
                rows, first = windows(*text_bytes(text))
                chances = np.concatenate([network.chances(rows[i:i + 64], tables) for i in range(0, len(rows), 64)])
                total = np.concatenate([np.zeros((1, chances.shape[1])), np.cumsum(chances, 0, dtype=np.float64)])[first]
                votes = np.diff(total, axis=0) / np.maximum(np.diff(first), 1)[:, None]
                names = [network.languages[k] if ok else UNKNOWN for k, ok in zip(votes.argmax(1), lettered)]
                scores = np.where(lettered, np.clip(votes.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        predicted, f"doc_id {kind}, lang_pred string, score double")
