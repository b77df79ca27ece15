"""Text quality: repetition and length figures, and a character n-gram language model with a perplexity band per language."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import mix, slices, span_hashes, text_bytes, window_hashes, word_spans
from shopledger.llm.line_chunks import line_spans
from shopledger.llm.stored import stored

ORDER = 5
# Stands ORDER - 1 times before each text.
START = 2
# Below single characters the model takes all of this many as equally likely.
CHARACTERS = 1 << 16
SYMBOLS = b"#*$%&|<>"
# Every task gets the scores of n-grams that make up more than one in this many places of the corpus, so
# there are fewer of them than this (12 bytes each). The others are looked up by a join.
FREQUENT = 8_000_000
# A text is outside its language's band when its log-perplexity is further from the median than this
# many times the median distance.
BAND = 5.0
# Short texts vary more, so their band is wider: twice as wide at a third of this many characters.
SHORT = 400.0

_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _code_points(data: np.ndarray) -> np.ndarray:
    # The model's strings hold no zero characters.
    return np.maximum(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), 1)


def text_characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each after ORDER - 1 start marks, and where each text begins (and the total)."""
    marked = pc.binary_join_element_wise(chr(START) * (ORDER - 1), pc.fill_null(column, ""), "")
    return _code_points(text_bytes(marked)[0]), np.concatenate([[0], np.cumsum(pc.utf8_length(marked).to_numpy(), dtype=np.int64)])


def _gram_keys(windows: np.ndarray, langs: list[str], owner: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of ORDER code points in the language of its owner."""
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs], np.uint64)
    keys = seeds[owner] if len(langs) else np.zeros(0, np.uint64)
    for k in range(ORDER):
        keys *= _BASE
        keys += windows[:, k]
    return mix(keys)


def _text_grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of a batch, one for each character: it and the four before it.

    Returns the rows of code points that the texts hold, each n-gram's text,
    its number among the distinct ones of the batch, and their hashes. N-gram
    i of text t is row i + (ORDER - 1) * t. Distinct ones are numbered as they
    first appear.
    """
    padded, first = text_characters(batch.column("text"))
    windows = np.lib.stride_tricks.sliding_window_view(np.append(padded, np.full(ORDER - 1, START, np.uint32)), ORDER)
    rows = np.arange(batch.num_rows, dtype=np.int32)
    keys = _gram_keys(windows, batch.column("lang").to_pylist(), np.repeat(rows, np.diff(first)))
    # The last rows of each text reach into the next one.
    inside = np.ones(len(keys), bool)
    inside[(first[1:, None] - np.arange(1, ORDER)).ravel()] = False
    numbered = pa.array(keys[inside]).dictionary_encode()
    return windows, np.repeat(rows, np.diff(first) - (ORDER - 1)), numbered.indices.to_numpy(), numbered.dictionary.to_numpy()


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in a few texts, and whether in one (1) or in several (2)."""
    for batch in slices(batches, "text"):
        windows, owner, number, keys = _text_grams(batch)
        places = np.bincount(number, minlength=len(keys))
        begin, end = np.zeros(len(keys), np.int32), np.zeros(len(keys), np.int32)
        at = np.arange(len(number), dtype=np.int32)
        # Of several values for one place, the last one stays.
        end[number] = at
        begin[number[::-1]] = at[::-1]
        texts = 1 + (owner[begin] != owner[end])
        grams = windows[begin + (ORDER - 1) * owner[begin]].view(f"<U{ORDER}").ravel()
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(owner[begin])), pa.array(grams, pa.string()), pa.array(places, pa.int64()), pa.array(texts, pa.int64())],
            ["lang", "gram", "places", "texts"])


def _discount(n: Column) -> Column:
    """What modified Kneser-Ney smoothing takes from a count, by how many n-grams of the language have the counts 1 to 4."""
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))

    def step(k: int, most: float) -> Column:
        return F.greatest(F.lit(0.1), F.least(F.lit(most), k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}")))

    return F.when(n == 0, 0.0).when(n == 1, step(1, 0.95)).when(n == 2, step(2, 1.9)).otherwise(step(3, 2.8))


def _smoothed(level: DataFrame, lower: DataFrame | None) -> DataFrame:
    """(lang, gram, p): the probability of each n-gram's last character after the others.

    `level` has each n-gram's count `n`, `lower` the probabilities of the
    n-grams that are one character shorter.
    """
    kinds = level.groupBy("lang").agg(*(F.greatest(F.lit(1), F.count_if(F.col("n") == k)).alias(f"n{k}") for k in range(1, 5)))
    level = (level.join(kinds, "lang").withColumn("taken", _discount(F.col("n")))
             .select("lang", "gram", "n", "taken", F.expr("left(gram, length(gram) - 1)").alias("context"), F.expr("substring(gram, 2)").alias("rest")))
    contexts = level.where("n > 0").groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("taken").alias("spare"))
    level = level.join(contexts, ["lang", "context"], "left")
    if lower is None:
        level = level.withColumn("shorter", F.lit(1 / CHARACTERS))
    else:
        level = level.join(lower.select("lang", F.col("gram").alias("rest"), F.col("p").alias("shorter")), ["lang", "rest"])
    known = (F.col("n") - F.col("taken") + F.col("spare") * F.col("shorter")) / F.col("total")
    return level.select("lang", "gram", F.coalesce(known, "shorter").alias("p"))


def language_model(texts: DataFrame) -> DataFrame:
    """(key, places, score): every n-gram of `texts` (lang, text), hashed with its language, and its log-probability.

    A modified Kneser-Ney model of real characters for each language, counted
    over all texts. It grows with the corpus and stays on the executors. An
    n-gram's count is one less than its places, and none if only one text
    has it: a text is no evidence for itself, or noise would look familiar.
    """
    grams = stored(texts.mapInArrow(_gram_counts, "lang string, gram string, places long, texts long")
                   .groupBy("lang", "gram").agg(F.sum("places").alias("places"), F.sum("texts").alias("texts")), "n-grams")
    levels = [grams.select("lang", "gram", F.when(F.col("texts") > 1, F.col("places") - 1).otherwise(0).alias("n"))]
    while len(levels) < ORDER:
        # A shorter n-gram counts once for each different character seen before it.
        levels.append(stored(levels[-1].groupBy("lang", F.expr("substring(gram, 2)").alias("gram"))
                             .agg(F.count_if(F.col("n") > 0).alias("n")), "shorter-n-grams"))
    smoothed = None
    for level in reversed(levels):
        smoothed = stored(_smoothed(level, smoothed), "probabilities")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            windows = _code_points(text_bytes(batch.column("gram"))[0]).reshape(-1, ORDER)
            keys = _gram_keys(windows, langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("places"), batch.column("score")], ["key", "places", "score"])

    return stored(grams.join(smoothed, ["lang", "gram"]).select("lang", "gram", "places", F.log("p").cast("float").alias("score"))
                  .mapInArrow(hashed, "key long, places long, score float"), "language-model")


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its owner has it more than once, and whether an equal one comes earlier."""
    own = mix(keys + mix(owner.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    often, again = np.zeros(len(own), bool), np.zeros(len(own), bool)
    again[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, again


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])


def base_figures(column: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    data, offsets = text_bytes(column)
    rows = np.arange(len(column))
    starts, ends, first = word_spans(data, offsets)
    inside = ~_IS_SPACE[data]
    windows, runs = window_hashes(span_hashes(data, starts, ends), first)
    often, _ = _repeats(windows, np.repeat(rows, np.diff(runs)))
    at = (np.arange(len(windows)) + np.repeat(first[:-1] - runs[:-1], np.diff(runs)))[often]
    steps = np.bincount(at, minlength=len(starts) + 6) - np.bincount(at + 5, minlength=len(starts) + 6)
    line_start, line_end, line_first = line_spans(data, offsets)
    worded = np.concatenate([[0], np.cumsum(inside)])
    worded = worded[line_end] > worded[line_start]
    _, again = _repeats(span_hashes(data, line_start, line_end)[worded], np.repeat(rows, np.diff(line_first))[worded])
    repeated_lines = np.zeros(len(worded), bool)
    repeated_lines[worded] = again
    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": _per_text(repeated_lines, line_first),
        "n_repeat_words": _per_text(np.cumsum(steps)[:len(starts)] > 0, first),
    }


def text_quality(docs: DataFrame) -> DataFrame:
    """Quality figures of each text and whether to keep it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and log_perplexity. A text fails the
    base rules with fewer than 10 words, or with over 20 % of its words in
    five-word runs that it repeats. Of the others, those stay whose
    perplexity lies in their language's band: low values are formulaic text,
    high values noise. A null `lang` is a language of its own. Null and blank
    texts have no words, fail and have a null log_perplexity. Repeated rows
    are judged alike; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    model = language_model(docs)
    least = (model.agg(F.sum("places")).first()[0] or 0) / FREQUENT
    frequent = model.where(F.col("places") > least).select("key", "score").toArrow().sort_by("key")
    table = docs.sparkSession.sparkContext.broadcast(tuple(frequent.column(c).to_numpy() for c in ("key", "score")))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = table.value
        done = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            base = base_figures(batch.column("text"))
            _, owner, where, keys = _text_grams(batch)
            distinct = keys.view(np.int64)
            at = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
            found = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
            score = np.zeros(len(distinct))
            score[found] = scores[at[found]]
            rare = ~found[where]
            lists = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=batch.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(done + np.arange(batch.num_rows)), batch.column("doc_id"), batch.column("lang"), *(pa.array(base[n], pa.int64()) for n in names),
                 pa.array(np.bincount(owner, minlength=batch.num_rows), pa.int64()),
                 pa.array(np.bincount(owner, score[where], batch.num_rows), pa.float64()),
                 pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(distinct[where[rare]]))],
                ["row", "doc_id", "lang", *names, "n_chars", "frequent", "rare"])
            done += batch.num_rows

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{n} long" for n in names)
    judged = stored(docs.mapInArrow(figures, f"row long, doc_id {kind}, lang string, {columns}, n_chars long, frequent double, rare array<long>"), "quality")
    rare = (judged.select("row", F.explode("rare").alias("key")).join(model.where(F.col("places") <= least), "key")
            .groupBy("row").agg(F.sum("score").alias("others")))
    total = F.col("frequent") + F.coalesce("others", F.lit(0.0))
    scored = stored(judged.drop("rare").join(rare, "row", "left")
                    .select("doc_id", "lang", *names, F.when(F.col("n_words") > 0, -total / F.col("n_chars")).alias("log_perplexity"),
                            F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words").alias("base_failed")), "perplexity")
    good = scored.where("not base_failed")
    # One row per language, like the models, so these tables go to every executor and no language meets in one task.
    middle = good.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle"))
    spread = (good.join(F.broadcast(middle), "lang").groupBy("lang", "middle")
              .agg(F.percentile_approx(F.abs(F.col("log_perplexity") - F.col("middle")), 0.5, 10_000).alias("spread")))
    # A language whose texts all score alike still gets a band of some width.
    width = BAND * F.greatest("spread", F.lit(0.01)) * F.sqrt(1 + SHORT / F.col("word_chars"))
    inside = F.abs(F.col("log_perplexity") - F.col("middle")) <= width
    return (scored.join(F.broadcast(spread), "lang", "left")
            .select("doc_id", *names, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
                    "log_perplexity"))
