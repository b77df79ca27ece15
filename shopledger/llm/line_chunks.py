"""Removal of passages of several lines, or of one long line, that occur again anywhere in the corpus.

Rolling hashes over neighbouring lines find where texts repeat each other, and
cut the repeated parts into chunks at places that depend on the lines alone.
Chunks do not overlap, so the first copy of each one stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.llm.arrays import mix, slices, span_hashes, text_bytes
from shopledger.llm.stored import stored

# A chunk has at least this many bytes; a line of this size is one by itself.
LEAST_BYTES = 80
# Within a repeated part, one place in so many is a boundary, chosen by the hash of the lines around it.
BOUNDARY = 8
# Bodies that a task keeps to compare copies with, in bytes.
HELD_BYTES = 64 << 20

_BLANK = "".join(map(chr, range(33)))
LINK = "doc_id long, version long, line int, next int, hash long, next_hash long, size int, next_size int, key long"


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines (without their line feeds), and each text's first line (and the total)."""
    feeds = np.flatnonzero(data == 10)
    first = np.concatenate([[0], np.cumsum(np.diff(np.searchsorted(feeds, offsets)) + 1)])
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    starts[~inner], starts[inner] = offsets[:-1], feeds + 1
    inner = np.ones(first[-1], bool)
    inner[first[1:] - 1] = False
    ends[~inner], ends[inner] = offsets[1:], feeds
    return starts, ends, first


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each two neighbouring lines and for each long one, with a `key` that equal ones share. Blank lines do not count."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first = line_spans(data, offsets)
        inked = np.concatenate([[0], np.cumsum(data > 32)])
        lines = np.flatnonzero(inked[ends] > inked[starts])
        row = np.searchsorted(first, lines, "right") - 1
        place, size = lines - first[row], ends[lines] - starts[lines]
        hashes = span_hashes(data, starts[lines], ends[lines])
        pairs, long = np.flatnonzero(row[1:] == row[:-1]), np.flatnonzero(size >= LEAST_BYTES)
        a, b = np.append(pairs, long), np.append(pairs + 1, long)
        keys = mix(mix(hashes[a]) + hashes[b] + (a == b))
        own = pa.array(row[a])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(own), batch.column("version").take(own), *(pa.array(v.astype(np.int32)) for v in (place[a], place[b])),
             *(pa.array(v.view(np.int64)) for v in (hashes[a], hashes[b])), *(pa.array(np.minimum(v, 1 << 30).astype(np.int32)) for v in (size[a], size[b])),
             pa.array(keys.view(np.int64))], [c.split()[0] for c in LINK.split(", ")])


def cut(line: np.ndarray, after: np.ndarray, hashes: np.ndarray, next_hashes: np.ndarray, size: np.ndarray, next_size: np.ndarray,
        count: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first line, line after the last, hash) of the chunks in a text's repeated links.

    Links that follow each other make a run. It is cut where the rolling hash
    says so, and where two lines are far more often apart than together, as
    between two passages that happen to meet.
    """
    order = np.lexsort((after, line))
    at = 0
    while at < len(order):
        run, ends = [], []
        # A long line's own link comes before the link to its next line.
        while at < len(order) and (not run or line[order[at]] == run[-1][0]):
            i = order[at]
            if not run:
                run.append((int(line[i]), hashes[i], int(size[i])))
            if after[i] != line[i]:
                run.append((int(after[i]), next_hashes[i], int(next_size[i])))
                ends.append(int(count[i]))
            at += 1
        total, begin, done = sum(r[2] for r in run), 0, 0
        for k in range(1, len(run) + 1):
            done += run[k - 1][2]
            if k < len(run):
                together, around = ends[k - 1], [ends[j] for j in (k - 2, k) if 0 <= j < len(ends)]
                chosen = (int(run[k - 1][1]) + 3 * int(run[k][1])) % (1 << 64) >> 32 & BOUNDARY - 1 == 0
                if not (chosen or (len(around) == 2 and 2 * together <= min(around))) or done < LEAST_BYTES or total - done < LEAST_BYTES:
                    continue
            if done >= LEAST_BYTES:
                name = xxhash.xxh3_64_intdigest(np.array([r[1] for r in run[begin:k]], np.uint64).tobytes())
                yield run[begin][0], run[k - 1][0] + 1, name - (1 << 63)
            total, begin, done = total - done, k, 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("links")
        fields = [f.to_numpy(zero_copy_only=False) for f in lists.flatten().flatten()]
        fields[2:4] = [f.view(np.uint64) for f in fields[2:4]]
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        found = [(row, *chunk) for row, (a, b) in enumerate(zip(bounds, bounds[1:])) for chunk in cut(*(f[a:b] for f in fields))]
        row, start, stop, name = zip(*found) if found else [()] * 4
        own = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(own), batch.column("version").take(own), pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(name, pa.int64())],
            ["doc_id", "version", "start", "stop", "chunk"])


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each repeated chunk, once per task unless its copies differ."""
    seen: dict[int, str] = {}
    held = 0
    for batch in batches:
        found = []
        for text, chunks in zip(batch.column("text").to_pylist(), batch.column("chunks").to_pylist()):
            lines = text.split("\n")
            for c in chunks:
                body = "\n".join(x for x in lines[c["start"]:c["stop"]] if x.strip(_BLANK))
                if seen.get(c["chunk"]) != body:
                    found.append((c["chunk"], body))
                    seen[c["chunk"]] = body
                    held += len(body)
            if held > HELD_BYTES:
                seen, held = {}, 0
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["chunk", "body"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch.column("text"), np.zeros(batch.num_rows, np.int32)
        affected = np.flatnonzero(pc.fill_null(pc.list_value_length(batch.column("chunks")), 0).to_numpy(zero_copy_only=False))
        if len(affected):
            texts = texts.to_pylist()
            for row in affected.tolist():
                gone = {i for c in batch.column("chunks")[row].as_py() if c["again"] for i in range(c["start"], c["stop"])}
                if gone:
                    texts[row] = "\n".join(line for i, line in enumerate(texts[row].split("\n")) if i not in gone)
                    removed[row] = len(gone)
            texts = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("rest"), texts, pa.array(removed)], ["rest", "text", "removed_lines"])


def repeated_chunks(texts: DataFrame) -> DataFrame:
    """(doc_id, version, start, stop, chunk, again): chunks that occur more than once; all but the first are `again`.

    `texts` has doc_id, version and text; the two ids name a text. Only hashes
    and sizes of lines are shuffled, and after the first count only those of
    repeated lines.
    """
    links = texts.mapInArrow(_links, LINK)
    often = links.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    place = F.struct("line", "next", "hash", "next_hash", "size", "next_size", "n")
    runs = links.join(often, "key").groupBy("doc_id", "version").agg(F.collect_set(place).alias("links"))
    chunks = stored(runs.mapInArrow(_cut, "doc_id long, version long, start int, stop int, chunk long"), "chunks")
    first = chunks.groupBy("chunk").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "version", "start")).alias("first")).where("n > 1")
    return chunks.join(first, "chunk").select("doc_id", "version", "start", "stop", "chunk", (F.struct("doc_id", "version", "start") != F.col("first")).alias("again"))


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, and how many lines each text lost (`removed_lines`).

    A passage has two lines or more, blank ones not counted, or is one line;
    it has 80 bytes or more. When it occurs again, byte for byte, in any text,
    all its lines go there; they stay where they stand first, by doc_id and
    then by their place in the text. Long passages are compared in chunks of
    some eight lines, so that copies with single edited lines lose the rest. A
    passage of which other texts have only parts can stay in all of them.

    Other columns are kept, whatever their names; one named `removed_lines` is
    replaced. Null and empty texts stay as they are, so do rows without a
    doc_id. Rows that share a doc_id and a text are one occurrence. An empty
    table gives an empty result.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    rest = F.struct(*(F.col(f"`{c}`") for c in columns if c != "text"))
    rows = docs.select(rest.alias("rest"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("text").cast("string").alias("text"))
    places = stored(repeated_chunks(rows.where("doc_id is not null").select("doc_id", "version", "text")), "repeated-chunks")
    while True:
        # This table grows with the documents and is larger in memory than on disk, so it is never sent to all executors.
        chunks = places.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "stop", "chunk", "again")).alias("chunks"))
        marked = stored(rows.join(chunks.hint("merge"), ["doc_id", "version"], "left").select("rest", "text", "chunks"), "marked")
        bodies = marked.where("chunks is not null").select("text", "chunks").mapInArrow(_bodies, "chunk long, body string")
        # Chunks with one hash and different bytes are no copies. There are hardly ever any.
        differ = stored(bodies.groupBy("chunk").agg(F.min("body").alias("lo"), F.max("body").alias("hi")).where("lo <> hi").select("chunk"), "different-chunks")
        if differ.isEmpty():
            break
        places = stored(places.join(differ, "chunk", "left_anti"), "repeated-chunks")
    schema = T.StructType([marked.schema["rest"], T.StructField("text", T.StringType()), T.StructField("removed_lines", T.IntegerType())])
    cleaned = marked.mapInArrow(_without, schema)
    return cleaned.select(*(F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in columns), "removed_lines")
