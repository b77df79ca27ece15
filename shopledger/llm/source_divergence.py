"""Audit of sources: how far each source's words depart from its language and from the language's other sources.

Each task folds whole documents into stripes: for a term of a language, the
number of documents that have it and its count in every source. Stripes are
merged by term, and the merged stripes give the divergences directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.arrays import LOWER_ASCII, mix, slices, span_hashes, text_bytes, word_spans
from shopledger.llm.stored import stored

# A language keeps the terms that this many of its documents have.
LEAST_DOCUMENTS = 3
# Terms are listed up to this rank.
TOP_TERMS = 200
# A task passes its stripes on when they hold this many counts, and compares this many counts at a time.
HELD_COUNTS = 2_000_000
BLOCK_COUNTS = 500_000
BILLION_STEPS = (1000, 1000, 1000)
STRIPE = "lang string, term string, docs long, sources array<string>, counts array<long>"

_BETWEEN = np.array([not (65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """A place of each distinct key, in ascending order of keys, and the sums of its values."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(keys)])
    return (order[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values))


class Stripes:
    """Counts of a task's documents: by language, term and source."""

    def __init__(self) -> None:
        self._codes: dict[str, int] = {}
        self._strings: list[str] = []
        self._terms: dict[int, bytes] = {}
        self._parts: list[tuple[np.ndarray, ...]] = []
        self._held = 0

    def _code(self, column: pa.Array) -> np.ndarray:
        found = pc.fill_null(column, "").dictionary_encode()
        for name in found.dictionary.to_pylist():
            if self._codes.setdefault(name, len(self._strings)) == len(self._strings):
                self._strings.append(name)
        codes = np.array([self._codes[name] for name in found.dictionary.to_pylist()], np.int64)
        return codes[found.indices.to_numpy(zero_copy_only=False)]

    def add(self, batch: pa.RecordBatch) -> None:
        lang, source = self._code(batch.column("lang")), self._code(batch.column("source"))
        data, offsets = text_bytes(batch.column("text"))
        data = LOWER_ASCII[data]
        starts, ends, first = word_spans(data, offsets, _BETWEEN)
        words = span_hashes(data, starts, ends)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
        at, count = _sums(mix(words + mix(doc.astype(np.uint64))), np.ones(len(words), np.int64))
        term, doc = words[at], doc[at]
        for i in np.unique(term, return_index=True)[1]:
            if (name := int(term[i])) not in self._terms:
                self._terms[name] = data[starts[at[i]]:ends[at[i]]].tobytes()
        # The empty term stands for the document itself, so that sources without words are known too.
        self._terms[0] = b""
        none = np.zeros(batch.num_rows, np.int64)
        self._keep(np.append(lang[doc], lang), np.append(term, none.view(np.uint64)), np.append(source[doc], source),
                   np.append(np.ones(len(doc), np.int64), none + 1), np.append(count, none))

    def _keep(self, lang: np.ndarray, term: np.ndarray, source: np.ndarray, docs: np.ndarray, counts: np.ndarray) -> None:
        at, docs, counts = _sums(mix(term + mix((lang * len(self._strings) + source).astype(np.uint64))), docs, counts)
        self._parts.append((lang[at], term[at], source[at], docs, counts))
        self._held += len(at)

    def full(self) -> bool:
        """Whether the stripes hold too many counts, after equal ones were added up."""
        if self._held > HELD_COUNTS and len(self._parts) > 1:
            parts, self._parts, self._held = self._parts, [], 0
            self._keep(*(np.concatenate(column) for column in zip(*parts)))
        return self._held > HELD_COUNTS // 2

    def rows(self) -> Iterator[pa.RecordBatch]:
        """All stripes, each with its language, term, documents, sources and counts; nothing is held afterwards."""
        if not self._parts:
            return
        lang, term, source, docs, counts = (np.concatenate(column) for column in zip(*self._parts))
        order = np.lexsort((source, term, lang))
        lang, term, source, docs, counts = (x[order] for x in (lang, term, source, docs, counts))
        starts = np.flatnonzero(np.append(True, (np.diff(lang) != 0) | (np.diff(term) != 0)))
        ends, docs = np.append(starts[1:], len(lang)), np.add.reduceat(docs, starts)
        strings = pa.array(self._strings, pa.string())
        for a in range(0, len(starts), 20_000):
            s, e = starts[a:a + 20_000], ends[a:a + 20_000]
            offsets, inside = pa.array(np.append(s, e[-1]) - s[0], pa.int32()), slice(s[0], e[-1])
            yield pa.RecordBatch.from_arrays(
                [strings.take(pa.array(lang[s])), pa.array([self._terms[t] for t in term[s].tolist()], pa.binary()).cast(pa.string()),
                 pa.array(docs[a:a + 20_000]),
                 pa.ListArray.from_arrays(offsets, strings.take(pa.array(source[inside]))),
                 pa.ListArray.from_arrays(offsets, pa.array(counts[inside]))], ["lang", "term", "docs", "sources", "counts"])
        self._parts, self._held, self._terms = [], 0, {}


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes = Stripes()
    for batch in slices(batches, "text"):
        stripes.add(batch)
        if stripes.full():
            yield from stripes.rows()
    yield from stripes.rows()


def _add_up(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Stripes of neighbouring rows with the same language and term, as one each."""
    lang, term = rows.column("lang"), rows.column("term")
    changes = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    starts = np.append(0, np.flatnonzero(changes) + 1)
    row = np.repeat(np.append(0, np.cumsum(changes)), rows.column("sources").value_lengths().to_numpy(zero_copy_only=False))
    sources = rows.column("sources").flatten().dictionary_encode()
    kinds = max(len(sources.dictionary), 1)
    keys = row * kinds + sources.indices.to_numpy(zero_copy_only=False)
    at, counts = _sums(keys, rows.column("counts").flatten().to_numpy(zero_copy_only=False))
    offsets = pa.array(np.searchsorted(row[at], np.arange(len(starts) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [lang.take(pa.array(starts)), term.take(pa.array(starts)), pa.array(np.add.reduceat(rows.column("docs").to_numpy(), starts)),
         pa.ListArray.from_arrays(offsets, sources.dictionary.take(pa.array(keys[at] % kinds))),
         pa.ListArray.from_arrays(offsets, pa.array(counts))], rows.schema.names)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One stripe for each language and term of rows in that order. Only the last one is held from batch to batch."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.Table.from_batches([held, batch.cast(held.schema)]).combine_chunks().to_batches()[0]
        rows = _add_up(rows)
        yield rows[:-1]
        held = rows[-1:]
    if held is not None:
        yield held


@dataclass
class Language:
    """A language's sources in order, the number of kept terms in each, and how many different ones it keeps."""

    sources: list[str]
    sizes: np.ndarray
    n_terms: int


def shares(counts: np.ndarray, sizes: np.ndarray | int, n_terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / (size + n_terms)), digit by digit so that no product overflows."""
    rest, total = counts + 1, sizes + n_terms
    share = np.zeros_like(rest)
    for step in BILLION_STEPS:
        share = share * step + rest * step // total
        rest = rest * step % total
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class Divergences:
    """Sums over a task's stripes: each pair of sources of a language, and the terms that stand out most in each source."""

    def __init__(self, languages: dict[str, Language]):
        self._languages = languages
        self._pairs: dict[str, np.ndarray] = {}
        self._terms: dict[tuple[str, int], list[tuple[int, str]]] = {}

    def add(self, lang: str, terms: list[str], sources: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> None:
        """Stripes of one language with terms in ascending order; `sources`, `rows` and `counts` list their counts."""
        known = self._languages[lang]
        n = len(known.sources)
        table = np.zeros((len(terms), n), np.int64)
        table[rows, sources] = counts
        p = shares(table, known.sizes, known.n_terms)
        pairs = self._pairs.setdefault(lang, np.zeros((n, n), np.int64))
        for other in range(n):
            pairs[:, other] += divergence(p, p[:, other:other + 1]).sum(0)
        q = shares(table.sum(1), int(known.sizes.sum()), known.n_terms)[:, None]
        values = np.where((table > 0) & (p > q), divergence(p, q), -1)
        for source in range(n):
            best = np.argsort(-values[:, source], kind="stable")[:TOP_TERMS]
            new = [(-int(values[i, source]), terms[i]) for i in best if values[i, source] >= 0]
            if new:
                top = self._terms.setdefault((lang, source), [])
                top[:] = sorted(top + new, key=lambda x: (x[0], x[1].encode()))[:TOP_TERMS]

    def rows(self) -> Iterator[pa.RecordBatch]:
        names = ["lang", "source", "part", "item", "value"]
        for lang, pairs in self._pairs.items():
            sources = self._languages[lang].sources
            for source, values in zip(sources, pairs):
                found = [(lang, source, "pair", o, int(v)) for o, v in zip(sources, values) if o != source]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], _RESULT)
        for (lang, source), top in self._terms.items():
            yield pa.RecordBatch.from_pylist([dict(zip(names, (lang, self._languages[lang].sources[source], "term", t, -v))) for v, t in top], _RESULT)


_RESULT = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def merged_stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, docs, sources, counts): the counts of each language's kept terms in the sources that have them.

    The empty term lists all sources of a language, with counts of 0.
    """
    texts = docs.select(*(F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")))
    stripes = texts.mapInArrow(_folded, STRIPE).repartition("lang", "term").sortWithinPartitions("lang", "term")
    return stripes.mapInArrow(_merged, STRIPE).where(f"docs >= {LEAST_DOCUMENTS} or term = ''")


def languages(stripes: DataFrame) -> dict[str, Language]:
    """Sources and sizes of each language.

    They are sent to every task. The result has a row for each pair of a
    language's sources, so this table is about as long as its square root.
    """
    sizes = (stripes.select("lang", "term", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", F.col("sources").alias("source"))
             .agg(F.sum("counts").alias("size")).orderBy("lang", "source").collect())
    terms = {r["lang"]: r["n"] for r in stripes.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("n")).collect()}
    found: dict[str, list] = {}
    for r in sizes:
        found.setdefault(r["lang"], []).append(r)
    return {lang: Language([r["source"] for r in rows], np.array([r["size"] for r in rows], np.int64), terms[lang])
            for lang, rows in found.items()}


def source_divergences(docs: DataFrame) -> DataFrame:
    """How each source of a language departs from it: (lang, source, part, item, value, rank).

    Part `pair` has a row for every other source of the language, with the
    divergence of this source's term shares from the other's. Part `term` has
    the up to 200 terms that this source has more of than the language, by
    their share of the divergence. Shares are whole billionths with one added
    to every count, and all arithmetic is in whole numbers.

    `docs` has text, lang and source; nulls count as empty, other columns are
    ignored. Terms are runs of letters and of characters beyond ASCII, with
    A-Z in lower case; those in fewer than three documents of a language are
    left out. Repeated rows are documents of their own. Sources without words
    are compared like others. An empty table gives an empty result. A task
    keeps a number for each pair of sources of a language.
    """
    stripes = stored(merged_stripes(docs), "stripes")
    known = docs.sparkSession.sparkContext.broadcast(languages(stripes))

    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {lang: {s: i for i, s in enumerate(x.sources)} for lang, x in known.value.items()}
        found = Divergences(known.value)
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                rows = rows.take(pc.sort_indices(rows.column("term").cast(pa.binary())))
                step = max(1, BLOCK_COUNTS // len(places[lang]))
                for a in range(0, rows.num_rows, step):
                    block = rows[a:a + step]
                    if block.column("term")[0].as_py() == "":
                        # This stripe only names the sources.
                        found.add(lang, [], *[np.zeros(0, np.int64)] * 3)
                        block = block[1:]
                    sources = block.column("sources").flatten().dictionary_encode()
                    codes = np.array([places[lang][s] for s in sources.dictionary.to_pylist()], np.int64)
                    at = np.repeat(np.arange(block.num_rows), block.column("sources").value_lengths().to_numpy(zero_copy_only=False))
                    found.add(lang, block.column("term").to_pylist(), codes[sources.indices.to_numpy(zero_copy_only=False)] if len(at) else at,
                              at, block.column("counts").flatten().to_numpy(zero_copy_only=False))
        yield from found.rows()

    parts = stripes.mapInArrow(emitted, "lang string, source string, part string, item string, value long")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pairs = parts.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).select("*", rank)
    return stored(pairs.unionAll(parts.where("part = 'term'").select("*", rank).where(F.col("rank") <= TOP_TERMS)), "divergences")
