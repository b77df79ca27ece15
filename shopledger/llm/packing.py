"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopledger.llm.arrays import slices
from shopledger.llm.stored import stored

SEQUENCE_TOKENS = 4096
END_ID = 1
# A worker forgets its words after so many, which bounds its memory.
WORDS_REMEMBERED = 1_000_000


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that never joins across white space, remembering each word's ids.

    Most words recur, and looking one up is many times faster than
    tokenizing it again. A full stop or comma after a letter is a token of
    its own, so such words share the entry of the bare word.
    """

    def __init__(self, definition: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Written out in a text, these stand for one token each, but only in this case of letters.
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, np.ndarray] = {}

    def _learn(self, words: list[bytes]) -> None:
        bare = {}
        for w in words:
            if len(w) > 1 and w[-1:] in b".," and w[:-1].decode()[-1].isalpha():
                bare[w] = w[:-1]
        new = list(dict.fromkeys(x for w in words for x in ((bare[w], w[-1:]) if w in bare else (w,)) if x not in self.known))
        for w, e in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self.known[w] = np.array(e.ids, "<u4").tobytes()
        for w, x in bare.items():
            self.known[w] = self.known[x] + self.known[w[-1:]]

    def ids(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of one text."""
        data = (text or "").encode().lower()
        if any(t in data for t in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = data.split()
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > WORDS_REMEMBERED:
                self.forget()
            self._learn([w for w in dict.fromkeys(words) if w not in self.known])
            return b"".join([self.known[w] for w in words])


@cache
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, so that later tasks find the words of earlier ones."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text, cut where they exceed `size`: (doc_id, piece, start, length, ids).

    `ids` holds little-endian unsigned 32-bit numbers; `end_id` follows each
    document's last token. Only longer documents are cut, into pieces of
    `size` tokens and a last one of the rest. Null text counts as empty, so
    every row gives at least one piece.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        for batch in slices(batches, "text"):
            rows, at, start, ids = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                all_ids = tokenizer.ids(text) + end
                for k in range(0, len(all_ids), 4 * size):
                    rows.append(row)
                    at.append(k // (4 * size))
                    start.append(k // 4)
                    ids.append(all_ids[k:k + 4 * size])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(at, pa.int32()),
                 pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place all pieces of each length at once: runs (length, first rank, first sequence, pieces in each, offset).

    `counts` has the number of pieces of each length. Longest first, the
    pieces of a length go to the smallest gaps that hold them, in order of
    rank; then the gaps are updated and the next length follows. Sequences
    with the same gap and number range stay one entry, so a round costs the
    same for ten pieces as for ten billion.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    runs, opened = [], 0

    def keep(gap: int, first: int, n: int) -> None:
        if n and gap:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(order, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect.bisect_left(order, length)
            if k < len(order):
                gap = order[k]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[k]
            else:
                gap, first, n = size, opened, -(-left // (size // length))
                opened += n
            each = min(gap // length, left)
            used = min(n, left // each)
            runs.append((length, rank, first, each, size - gap))
            keep(gap - each * length, first, used)
            keep(gap, first + used, n - used)
            rank += used * each
            left -= used * each
    return runs


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` with a place for each: `sequence_id` and `offset` in it, gapless from 0.

    `pieces` has doc_id, piece and length (1 to `size`); other columns stay.
    Spark counts the lengths and ranks the pieces within each; matching needs
    only the counts, of which there are at most `size`. Rows that repeat a
    document are packed like any other. An empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    # Ranks are counted within shares of a length, so that no common length meets in one task.
    shares = 32 + pieces.count() // 50_000
    pieces = pieces.withColumn("__share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    tallies = stored(pieces.groupBy("length", "__share").count(), "length-counts")
    counts = {r["length"]: r["n"] for r in tallies.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = best_fit(counts, size)
    before = Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    tallies = tallies.select("length", "__share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__share").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("__rank", F.row_number().over(within) - 1).join(tallies, ["length", "__share"])
              .withColumn("__rank", F.col("__rank") + F.col("__before")))
    columns = [f.name for f in pieces.schema.fields if f.name != "__share"]
    schema = ", ".join(f"`{n}` {pieces.schema[n].dataType.simpleString()}" for n in columns)
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "__rank"))
            run = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1] if len(table) else table
            within_run = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(run[:, 2] + within_run // run[:, 3]),
                 pa.array(run[:, 4] + within_run % run[:, 3] * length)], [*columns, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
