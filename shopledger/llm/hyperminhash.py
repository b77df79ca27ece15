"""Near-duplicate documents by HyperMinHash: compressed MinHash registers, bands of them, and a check on full shingle sets.

A register holds the smallest hash of a bucket as its number of leading zeros
and the ten bits after them. Documents that agree in a band of eight registers
are compared by their registers first and then, if these leave a chance, by
their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.arrays import mix, shingle_sets, slices
from shopledger.llm.components import connected_components
from shopledger.llm.similar_documents import set_id
from shopledger.llm.stored import stored

SHINGLE = 2
PERCENT = 80
REGISTERS = 256
MANTISSA_BITS = 10
# 64 bands of eight registers: two documents with a similarity of 0.8 share a band 9,999 times in 10,000.
BAND = 8
BANDS = 64
# A pair is checked on its shingles unless its estimate is this many standard deviations below the least similarity.
DEVIATIONS = 4.5
# Partners of a document that are checked first.
FIRST_PARTNERS = 2
# Documents that share a band meet in pages of about this many shingles; each counts for 250 more, the size of its registers.
PAGE_SHINGLES = 500_000
BATCH = 2048
SALTS = 8

_rng = np.random.default_rng(12)
_SEEDS = _rng.integers(1, 1 << 63, REGISTERS, dtype=np.uint64)
_PLACES = np.concatenate([_rng.permutation(REGISTERS).reshape(-1, BAND) for _ in range(BANDS * BAND // REGISTERS)])


def _register(rest: np.ndarray) -> np.ndarray:
    """A hash without its bucket bits, as leading zeros and the bits after the first one."""
    fraction, exponent = np.frexp((rest >> np.uint64(11)).astype(np.float64))
    mantissa = np.maximum(2 * fraction - 1, 0) * (1 << MANTISSA_BITS)
    return ((53 - exponent) * (1 << MANTISSA_BITS) + mantissa.astype(np.int64)).astype(np.uint16)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a sorted set of shingle hashes.

    A bucket that no hash falls into takes the smallest value of a hash
    function of its own over the whole set, so that registers of short texts
    agree as often as those of long ones.
    """
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, np.diff(bucket) != 0))
    least = np.zeros(REGISTERS, np.uint64)
    least[bucket[starts]] = shingles[starts] << np.uint64(8)
    empty = np.ones(REGISTERS, bool)
    empty[bucket[starts]] = False
    if empty.any():
        least[empty] = mix(shingles[None, :] + _SEEDS[empty][:, None]).min(1)
    return _register(least)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row of registers; equal keys mean equal registers in the same band."""
    chosen = np.ascontiguousarray(sketches[:, _PLACES]).view(np.uint64)
    return mix(mix(chosen[..., 0] + np.arange(BANDS, dtype=np.uint64)) + chosen[..., 1]).view(np.int64)


@cache
def _collisions(size_class: int) -> float:
    """How often registers of two sets of about 2**size_class other shingles agree by chance."""
    size = 2.0**size_class
    zeros, mantissa = np.arange(54)[:, None], np.arange(1 << MANTISSA_BITS)[None, :]
    low = 2.0**-(zeros + 1) * (1 + mantissa / (1 << MANTISSA_BITS))
    high = low + 2.0**-(zeros + 1) / (1 << MANTISSA_BITS)

    def between(n: float) -> np.ndarray:
        """The chance that the smallest of about n hashes lies there."""
        return np.exp(-n * low) - np.exp(-n * high)

    # A bucket has its own share of the hashes or, if that is none, the smallest of all.
    chance = between(size / REGISTERS) + np.exp(-size / REGISTERS) * between(size)
    return float((chance**2).sum())


def may_be_similar(agree: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes that agree in this many registers can have the least similarity."""
    smaller, larger = np.minimum(n_a, n_b), np.maximum(n_a, n_b)
    classes = np.log2(np.maximum(smaller, 1)).astype(int)
    chance = np.array([_collisions(int(c)) for c in range(int(classes.max(initial=0)) + 1)])[classes]
    estimate = (agree / REGISTERS - chance) / (1 - chance)
    deviation = np.sqrt(PERCENT * (100 - PERCENT) / REGISTERS) / 100
    return (estimate >= PERCENT / 100 - DEVIATIONS * deviation) & (100 * smaller >= PERCENT * larger)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), SHINGLE)
        nodes = [set_id(s) if len(s) else None for s in sets]
        sketches = []
        for s, node in zip(sets, nodes):
            # One sketch of each set is enough, however many copies a task has.
            new = node is not None and node not in seen
            sketches.append(registers(s).tobytes() if new else None)
            seen.add(node)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "node", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), SHINGLE)
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])


def _registers_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for a in range(0, whole.num_rows, BATCH):
            batch = whole[a:a + BATCH]
            keys = band_keys(_registers_of(batch.column("sketch")))
            each = pa.array(np.repeat(np.arange(len(keys)), BANDS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), *(batch.column(c).take(each) for c in ("node", "n"))], ["key", "node", "n"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those pairs that may be similar, and in how many registers they agree."""
    for whole in batches:
        for start in range(0, whole.num_rows, BATCH):
            batch = whole[start:start + BATCH]
            agree = (_registers_of(batch.column("sketch_a")) == _registers_of(batch.column("sketch_b"))).sum(1)
            fits = pa.array(may_be_similar(agree, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(agree)], ["a", "b", "agree"]).filter(fits)


def _crossing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each page that may be similar to one of another group, among those asking and the others.

    A pair counts in the first band that it shares, and only there.
    """
    for batch in batches:
        for page in batch.to_pylist():
            (node, group, n, sketch), (nodes, groups, sizes, sketches) = (
                [np.array([r[c] for r in page[side]]) for c in ("node", "component", "n")]
                + [np.frombuffer(b"".join(r["sketch"] for r in page[side]), np.uint16).reshape(-1, REGISTERS)] for side in ("asking", "others"))
            keys, other_keys, found = band_keys(sketch), band_keys(sketches), set()
            for i in range(len(node)):
                agree = (sketches == sketch[i]).sum(1)
                likely = np.flatnonzero((groups != group[i]) & may_be_similar(agree, np.full(len(sizes), n[i]), sizes))
                same = other_keys[likely] == keys[i]
                likely = likely[keys[i][same.argmax(1)] == page["key"]]
                found.update(nodes[likely].tolist() + [int(node[i])] * bool(len(likely)))
            yield pa.RecordBatch.from_pydict({c: pa.array([page[c]] * len(found), t) for c, t in (("key", pa.int64()), ("asker", pa.int32()), ("page", pa.int32()))}
                                             | {"node": pa.array(sorted(found), pa.int64())})


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many entries each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Entries of one set alone are common to no pair.
    owner, place = owner[count[place] > 1], (np.cumsum(count > 1) - 1)[place[count[place] > 1]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        part = slice(*np.searchsorted(place, (start, start + width)))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], place[part] - start] = 1
        common += has @ has.T
    return common.astype(np.int64)


def _linked_in_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between groups in each page: one for each document and each group that it is linked to."""
    for batch in batches:
        for members in batch.column("members"):
            rows = members.values
            node, group = (rows.field(c).to_numpy() for c in ("node", "component"))
            sets = [x.values.to_numpy() for x in rows.field("shingles")]
            size, common = np.array([len(x) for x in sets]), common_shingles(sets)
            linked = (100 * common >= PERCENT * (size[:, None] + size - common)) & (group[:, None] != group)
            a, b = np.nonzero(linked)
            _, one = np.unique(np.stack([a, group[b]]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(node[a[one]]), pa.array(node[b[one]])], ["a", "b"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough, in whole numbers."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(one, "a").join(two, "b").select("a", "b", both.alias("both"), (F.size("sa") + F.size("sb")).alias("total"))
            .where(100 * F.col("both") >= PERCENT * (F.col("total") - F.col("both"))).select("a", "b"))


def _with_hubs(shared: DataFrame) -> DataFrame:
    """(a, b): each document with the hub of every band key it shares.

    The hub is the document that shares most keys with others. The source of
    many edited copies is one, as it is closer to each of them than they are
    to each other.
    """
    weight = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    hub = F.max(F.struct("weight", "node")).over(Window.partitionBy("key"))["node"]
    return (shared.join(weight, "node").select(F.col("node").alias("a"), hub.alias("b")).where("a <> b").distinct())


def _between_groups(shared: DataFrame, sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, asker, page, node, component): documents that share a band and may be linked across groups, in pages.

    In each band key the documents outside its largest group ask all others.
    """
    placed = shared.select("key", "node", "n").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = placed.groupBy("key", "component").agg(F.sum(F.col("n") + REGISTERS).alias("size"))
    keys = counts.groupBy("key").agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("total"), F.count(F.lit(1)).alias("groups"))
    keys = keys.where("groups > 1").select("key", F.col("largest.component").alias("main"), F.expr(f"1 + total div {PAGE_SHINGLES}").cast("int").alias("pages"),
                                           F.expr(f"1 + (total - largest.size) div {PAGE_SHINGLES}").cast("int").alias("askers"))
    rows = placed.join(keys, "key").join(sketches.select("node", "sketch"), "node").withColumn("member", F.struct("node", "component", "n", "sketch"))
    page = [F.pmod(F.xxhash64("node"), F.col(c)).cast("int").alias(a) for c, a in (("askers", "asker"), ("pages", "page"))]
    asking = rows.where("component <> main").select("key", page[0], F.explode(F.expr("sequence(0, pages - 1)")).alias("page"), F.col("member").alias("asking"))
    others = rows.select("key", F.explode(F.expr("sequence(0, askers - 1)")).alias("asker"), page[1], F.col("member").alias("other"))
    pages = asking.unionByName(others, allowMissingColumns=True).groupBy("key", "asker", "page").agg(
        F.collect_list("asking").alias("asking"), F.collect_list("other").alias("others"))
    found = pages.where("size(asking) > 0 and size(others) > 0").mapInArrow(_crossing, "key long, asker int, page int, node long")
    return found.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's shingle count, group and whether it stays: (doc_id, n_shingles, component_id, kept).

    `docs` has `doc_id` (a whole number) and `text`; other columns are
    ignored. Shingles are runs of two words in lower-case A-Z; a single word
    is one shingle. Documents are linked when 0.8 or more of their shingles
    are common to both, which is checked on the full sets. `component_id` is
    the smallest doc_id reachable by links, and that document stays. Texts
    without words, or null, are linked with nothing and stay. Equal texts are
    one set, however often they occur. Rows that repeat a doc_id are compared
    row by row; a row without one is returned with the group of its text, if
    any. An empty table gives an empty result.

    One link in some 10,000 with a similarity of just 0.8 shares no band and
    is missed, unless other links join the two; closer ones are found.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.mapInArrow(_sketched, "doc_id long, n_shingles long, node long, sketch binary"), "sketches")
    nodes = stored(rows.where("node is not null").groupBy("node")
                   .agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
                        F.first("sketch", ignorenulls=True).alias("sketch")), "sets")
    sketches = nodes.select("node", "n", "sketch")
    banded = sketches.mapInArrow(_banded, "key long, node long, n long")
    shared = stored(banded.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("size > 1"), "shared-bands")
    one, two = (sketches.toDF(x, f"n_{x}", f"sketch_{x}") for x in "ab")
    likely = stored(_with_hubs(shared).join(one, "a").join(two, "b").mapInArrow(_likely, "a long, b long, agree long"), "likely-pairs")
    closest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("agree"), "b"))
    pairs = likely.withColumn("place", closest).where(f"place <= {FIRST_PARTNERS}").select("a", "b")

    def full_sets(asked: DataFrame) -> DataFrame:
        chosen = nodes.join(asked.toDF("node").distinct(), "node", "left_semi").select("doc_id").distinct()
        return stored(texts.join(chosen, "doc_id", "left_semi").mapInArrow(_sets, "node long, shingles array<long>")
                      .where("node is not null").dropDuplicates(["node"]), "full-sets")

    links = stored(_links(pairs, full_sets(pairs.select("a").union(pairs.select("b")))), "links")
    groups = connected_components(links)
    paged = stored(_between_groups(shared, sketches, groups), "pages")
    across = stored(paged.join(full_sets(paged.select("node")), "node").groupBy("key", "asker", "page")
                    .agg(F.collect_list(F.struct("node", "component", "shingles")).alias("members")).select("members")
                    .mapInArrow(_linked_in_page, "a long, b long").distinct(), "links-between-groups")
    if not across.isEmpty():
        groups = connected_components(links.union(across))
    # The smallest doc_id is sought among distinct sets, so a text with many copies is one row here.
    member = nodes.select("node", "doc_id", "copies").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = (member.join(first, "component").where("copies > 1 or component_id <> doc_id")
             .select("node", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    # Copies of one text are dealt over several tasks, each with its own row of the group's name.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    return (rows.select("doc_id", "n_shingles", "node", salt.alias("salt")).join(named, ["node", "salt"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
