"""Passages that occur in several documents, whole or slightly edited, wherever they stand in a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import LOWER_ASCII, slices, span_hashes, text_bytes, window_hashes, word_spans
from shopledger.llm.stored import stored

LEAST_WORDS = 20
# Texts are compared by runs of this many words.
RUN = 8
# Of this many neighbouring runs the one with the smallest hash is looked up, so every 20 equal words share one.
CHOICE = LEAST_WORDS - RUN + 1
# Where texts part beside a shared run, all runs up to this far are compared, which crosses an edited word and some after it.
AROUND = 32
# Up to this many edited words in one place do not end a passage.
EDITED = 3
# Kinds of shared runs: found near a chosen one; chosen; chosen, and all texts go on alike up to the next chosen one.
NEAR, CHOSEN, WHOLE = range(3)


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """(hash of each run of words, each text's first run, word starts, word ends, each text's first word, text offsets)."""
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    hashes, runs = window_hashes(span_hashes(LOWER_ASCII[data], starts, ends), first, RUN)
    return hashes, runs, starts, ends, first, offsets


def chosen_runs(hashes: np.ndarray) -> np.ndarray:
    """The places of runs that have the smallest hash of some `CHOICE` neighbouring ones."""
    if len(hashes) < CHOICE:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, CHOICE).min(1)
    around = np.pad(least, CHOICE - 1)
    return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(around, CHOICE).max(1) == hashes)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each text has its chosen runs."""
    for batch in slices(batches, "text"):
        hashes, runs, *_ = _runs(batch)
        at = chosen_runs(hashes)
        row = np.searchsorted(runs, at, "right") - 1
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array((at - runs[row]).astype(np.int32)),
                                          pa.array(hashes[at].view(np.int64))], ["doc_id", "word", "run"])


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen runs at each text's `words`; `before` and `after` are hashes of the text up to the neighbouring chosen ones."""
    for batch in slices(batches, "text"):
        hashes, runs, starts, ends, first, offsets = _runs(batch)
        at = chosen_runs(hashes)
        row = np.searchsorted(runs, at, "right") - 1
        word = at - runs[row]
        begin, end = starts[first[row] + word], ends[first[row] + word + RUN - 1]
        last = np.append(row[1:] != row[:-1], True)[:len(row)]
        head = np.append(True, last[:-1])[:len(row)]
        data = LOWER_ASCII[text_bytes(batch.column("text"))[0]]
        after = span_hashes(data, begin, np.where(last, offsets[row + 1], np.roll(end, -1))).astype(np.uint32).view(np.int32)
        before = span_hashes(data, np.where(head, offsets[row], np.roll(begin, 1)), end).astype(np.uint32).view(np.int32)
        found = pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(word.astype(np.int32)), pa.array((begin - offsets[row]).astype(np.int32)),
             pa.array((end - offsets[row]).astype(np.int32)), pa.array(hashes[at].view(np.int64)), pa.array(before), pa.array(after),
             pa.array(head), pa.array(last)], ["doc_id", "word", "start", "end", "run", "before", "after", "head", "last"])
        asked = batch.column("words")
        wanted = runs[np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy(zero_copy_only=False))] + asked.flatten().to_numpy(zero_copy_only=False)
        yield found.filter(pa.array(np.isin(at, wanted)))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of words from `AROUND` before each place in `left` and up to `AROUND` after each in `right`."""
    for batch in slices(batches, "text"):
        hashes, runs, starts, ends, first, offsets = _runs(batch)
        steps = np.zeros(len(hashes) + 1, np.int64)
        for side, low, high in (("left", -AROUND, 1), ("right", 0, AROUND + 1)):
            places = batch.column(side)
            row = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy(zero_copy_only=False))
            at = runs[row] + places.flatten().to_numpy(zero_copy_only=False)
            np.add.at(steps, np.clip(at + low, runs[row], runs[row + 1]), 1)
            np.add.at(steps, np.clip(at + high, runs[row], runs[row + 1]), -1)
        at = np.flatnonzero(np.cumsum(steps[:-1]))
        row = np.searchsorted(runs, at, "right") - 1
        word = at - runs[row]
        begin, end = starts[first[row] + word] - offsets[row], ends[first[row] + word + RUN - 1] - offsets[row]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(word.astype(np.int32)), pa.array(begin.astype(np.int32)),
             pa.array(end.astype(np.int32)), pa.array(hashes[at].view(np.int64))], ["doc_id", "word", "start", "end", "run"])


def _goes_on(word: np.ndarray, first: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Whether only edited words part each run from the next: the first document that has them goes on there too."""
    step = np.diff(word)
    return (step > 1) & (step <= RUN + EDITED) & (np.diff(first) == 0) & (np.abs(np.diff(first_word) - step) <= EDITED)


def _joined(*runs: np.ndarray) -> Iterator[tuple]:
    """(start, end, n_words, removed, first_doc_id) of a text's passages, from its shared runs in order."""
    word, _, _, removed, first, first_word, _ = runs
    # Edited words that later documents copied stand here first, but they belong to the passage around them.
    again = np.flatnonzero(removed)
    inside = np.zeros(len(word) + 1, np.int64)
    edited = np.flatnonzero(_goes_on(word[again], first[again], first_word[again]))
    inside[again[edited] + 1] += 1
    inside[again[edited + 1]] -= 1
    word, start, end, removed, first, first_word, kind = (r[np.cumsum(inside[:-1]) == 0] for r in runs)
    cuts = np.flatnonzero((np.diff(word) > 1) & (kind[:-1] != WHOLE) & ~_goes_on(word, first, first_word)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(word)]):
        if word[b - 1] + RUN - word[a] < LEAST_WORDS:
            continue
        turns = np.flatnonzero(np.diff(removed[a:b])) + a + 1
        last_word, last_byte = -1, -1
        for x, y in zip([a, *turns], [*turns, b]):
            # Where a removed part and a kept one overlap, the words belong to the removed one.
            from_word, from_byte, to_word, to_byte = word[x], start[x], word[y - 1] + RUN, end[y - 1]
            if not removed[x]:
                if last_word > from_word:
                    from_word, from_byte = last_word, last_byte + 1
                if y < b and word[y] < to_word:
                    to_word, to_byte = word[y], start[y] - 1
            if from_word < to_word:
                yield from_byte, to_byte, to_word - from_word, removed[x], first[x:y].min()
            last_word, last_byte = to_word, to_byte


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("runs")
        fields = [f.to_numpy(zero_copy_only=False) for f in lists.flatten().flatten()]
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        ids, found = [], []
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
            word, kind = fields[0][a:b], fields[-1][a:b]
            order = np.lexsort((-kind, word))
            order = order[np.append(True, np.diff(word[order]) > 0)]
            # Between a chosen run and the next, where all texts go on alike, not every text was looked at.
            chosen = np.maximum.accumulate(np.where(kind[order] > NEAR, np.arange(len(order)), 0))
            order = order[(kind[order] > NEAR) | (kind[order][chosen] != WHOLE)]
            new = list(_joined(*(f[a:b][order] for f in fields)))
            ids += [doc_id] * len(new)
            found += new
        columns = list(zip(*found)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                         ["doc_id", "start", "end", "n_words", "removed", "first_doc_id"])


def _shared(runs: DataFrame, *more: Column) -> DataFrame:
    """(run, first, ...): the runs that several documents have, and where each stands first."""
    return (runs.groupBy("run").agg(F.max("doc_id").alias("hi"), F.min(F.struct("doc_id", "word")).alias("first"), *more)
            .where("first.doc_id <> hi").drop("hi"))


def _placed(found: DataFrame, kind: Column) -> DataFrame:
    """(doc_id, r): each shared run's place, where it stands first, and its kind."""
    return found.select("doc_id", F.struct(
        "word", "start", "end", (F.struct("doc_id", "word") != F.col("first")).alias("removed"),
        F.col("first.doc_id").alias("first_doc_id"), F.col("first.word").alias("first_word"), kind.alias("kind")).alias("r"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages found in more than one document: (doc_id, start, end, n_words, removed, first_doc_id).

    `start` and `end` are byte offsets in the UTF-8 text. Words are compared
    in lower-case A-Z, and line feeds count as spaces. Every run of 20 words
    or more that another document has is found, from its first word to its
    last. Up to three edited words in one place do not end a passage. Of
    equal words, those in the smallest doc_id, then the earliest, stay
    (`removed` is false); `first_doc_id` says where. A passage of which an
    earlier document has only a part is returned in parts, which can be
    shorter than 20 words. Null, empty and short texts have no passages. Rows
    without a doc_id are left out. An empty table gives an empty result.

    Nothing is compared pair by pair: equal runs of eight words meet by their
    hash, first a few of each text, then all of those where texts part.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.col("text").cast("string").alias("text"))
    # Most runs are in one text only. They are dropped by their hash before anything else about them is shuffled or stored.
    places = texts.mapInArrow(_places, "doc_id long, word int, run long")
    common = places.groupBy("run").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo <> hi").select("run")
    words = places.join(common, "run").groupBy("doc_id").agg(F.collect_list("word").alias("words"))
    chosen = stored(texts.join(words, "doc_id").mapInArrow(_chosen, "doc_id long, word int, start int, end int, run long, before int, after int, "
                                              "head boolean, last boolean"), "chosen-runs")
    parted = [(F.min(c) != F.max(c)).alias(f"{c}_parts") for c in ("before", "after")]
    common = stored(chosen.drop("before", "after").join(_shared(chosen, *parted), "run")
                    .select("doc_id", "word", "start", "end", "first", (F.col("before_parts") | F.col("head")).alias("left"),
                            (F.col("after_parts") | F.col("last")).alias("right")), "shared-runs")
    # Where all texts go on alike up to the next chosen run, the runs between need no look.
    places = (common.where("left or right").groupBy("doc_id")
              .agg(*(F.collect_list(F.when(F.col(side), F.col("word"))).alias(side) for side in ("left", "right"))))
    near = stored(texts.join(places, "doc_id").mapInArrow(_near, "doc_id long, word int, start int, end int, run long"), "near-runs")
    # Stored, so that the shuffles of this join are gone before those of the next step begin.
    near = stored(_placed(near.join(_shared(near), "run"), F.lit(NEAR)), "shared-near-runs")
    found = _placed(common, F.when(F.col("right"), CHOSEN).otherwise(WHOLE)).union(near)
    return (found.groupBy("doc_id").agg(F.collect_list("r").alias("runs"))
            .mapInArrow(_passages, "doc_id long, start long, end long, n_words long, removed boolean, first_doc_id long"))
