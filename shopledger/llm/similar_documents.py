"""Groups of near-identical documents: every link of Jaccard similarity 0.8 or more over five-word shingles.

Documents are put into groups of similar ones, each group keeps the union of
its members' shingles, and a document is compared with a group's members only
when its overlap with that union leaves room for a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.arrays import mix, shingle_sets, slices
from shopledger.llm.components import connected_components
from shopledger.llm.stored import stored

PERCENT = 80
# Shingles below this hash get a document frequency. It is a little more than the share that must be
# compared, so that a document can be found by its rarest shingles.
COUNTED = np.uint64(int(0.28 * 2**64))
GROUP_SHINGLES = 50_000
HUBS = 6


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set, the same for equal sets."""
    total = np.array([mix(shingles).sum(), mix(~shingles).sum(), len(shingles)], np.uint64)
    total[1:] = mix(total[1:])
    return int(mix(total[:1] + (total[1:2] ^ (total[2:] << np.uint64(1)))).view(np.int64)[0])


def compared(n: int) -> int:
    """How many shingles of a set of n must be looked up so that no link is missed."""
    return n - -(-PERCENT * n // 100) + 1 if n else 0


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        names = [set_id(s) if len(s) else None for s in sets]
        keys = []
        for s, name in zip(sets, names):
            if name is None or name in seen:
                keys.append(None)
                continue
            seen.add(name)
            low = int(np.searchsorted(s, COUNTED))
            keys.append(s[:max(low, compared(len(s)))].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(names, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])


def _linked(a: str, b: str | Column) -> Column:
    """Whether two shingle arrays are similar enough, in whole numbers."""
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= PERCENT * (F.size(a) + F.size(b) - both)


def _lookup_keys(signatures: DataFrame) -> DataFrame:
    """(key, node, n, rare): for each distinct set the shared shingles among its rarest ones.

    Any two linked sets have one of these in common: when shingles are put in
    one order for all documents, the first n - 0.8 n + 1 of two linked sets
    overlap. The order here is by document frequency, so passages found in
    many documents come last and do not bring their documents together.
    `rare` is the number of a set's shingles that no other set has.
    """
    keyed = signatures.where("keys is not null")
    rows = keyed.select(F.explode("keys").alias("key"), "node")
    shared = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("df"), F.min("node").alias("lo"), F.max("node").alias("hi"))
              .where("lo <> hi").select("key", "df"))
    found = rows.join(shared, "key").groupBy("node").agg(F.collect_set(F.struct("df", "key")).alias("found"))
    sizes = keyed.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first(F.size("keys")).alias("looked"))
    need = F.expr(f"n - ceil({PERCENT} * n / 100) + 1 - (looked - size(found))").cast("int")
    return (found.join(sizes, "node")
            .select("node", "n", (F.col("looked") - F.size("found")).alias("rare"), need.alias("need"), "found")
            .where("need > 0")
            .select("node", "n", "rare", F.explode(F.expr("slice(sort_array(found), 1, need)")).alias("f"))
            .select(F.col("f.key").alias("key"), "node", "n", "rare"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are linked."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(one, "a").join(two, "b").where(_linked("sa", "sb")).select("a", "b")


def _column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _may_link(shared_a: str, na: str, shared_b: str | Column, nb: str | Column) -> Column:
    """Whether two sets can be linked, by their sizes and how many of their shingles any other set has."""
    return (100 + PERCENT) * F.least(shared_a, shared_b) >= PERCENT * (_column(na) + _column(nb))


def _links_to_hubs(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between each set and the hubs of its keys: at most six, those that share most keys with it.

    The first hub is the set with the fewest shingles of its own: the source
    of many edited copies has none. The others are chosen by a hash, for
    copies whose source is missing. So a few comparisons per copy gather
    them, not one per pair; links that this misses are found between groups.
    """
    ranks = [F.col("rare"), *(F.xxhash64("node", F.lit(i)) for i in range(1, HUBS))]
    hubs = keys.groupBy("key").agg(F.array_distinct(F.array(*(
        F.struct(x["node"], x["n"], x["shared"])
        for x in (F.min(F.struct(r.cast("long").alias("rank"), "node", "n", "shared")) for r in ranks)
    ))).alias("hubs"))
    pairs = (keys.join(hubs, "key").select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("shared").alias("sa"),
                                           F.explode("hubs").alias("hub"))
             .select("a", "na", "sa", "hub.*").toDF("a", "na", "sa", "b", "nb", "sb")
             .where((F.col("a") != F.col("b")) & _may_link("sa", "na", "sb", "nb"))
             .groupBy("a", "b").count())
    closest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), "b"))
    return _verified(pairs.withColumn("place", closest).where(f"place <= {HUBS}").select("a", "b"), sets)


def _links_between_groups(keys: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """All remaining links, between sets of different groups.

    A group's members lie in pages of some 50,000 shingles, each with the
    union of its members' shingles. Sets of the smaller group query the pages
    of the larger that share a key with them. A page is opened when the
    overlap with its union reaches 0.8 of the query's size.
    """
    placed = keys.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.min("n").alias("least_n"))
             .where("lo <> hi").select("key", "least_n"))
    placed = stored(placed.join(mixed, "key").where(_may_link("shared", "n", "shared", "least_n")).drop("least_n"), "open-keys")
    members = placed.select("component", "node", "n").distinct()
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("total"))
    paged = (placed.join(sizes, "component")
             .withColumn("page", F.expr(f"pmod(xxhash64(node), 1 + total div {GROUP_SHINGLES})")))
    in_page = paged.select("component", "page", "node", "n", "shared").distinct()
    queries = paged.select("key", F.col("node").alias("q"), F.col("n").alias("nq"), F.col("shared").alias("sq"),
                           F.struct("members", "component").alias("from"))
    pages = (paged.groupBy("key", "component", "page", "members")
             .agg(F.min("n").alias("smallest"), F.max("shared").alias("shared")))
    asked = (queries.join(pages, "key")
             .where((F.col("from") < F.struct("members", "component"))
                    & _may_link("sq", "nq", "shared", "smallest"))
             .select("q", "nq", "sq", "component", "page").distinct())
    asked = stored(asked, "queries")
    pages = (in_page.join(asked.select("component", "page").distinct(), ["component", "page"]).join(sets, "node")
             .groupBy("component", "page").agg(F.collect_list(F.struct("node", "n", "shared", "shingles")).alias("members"))
             .withColumn("union", F.array_distinct(F.flatten("members.shingles"))))
    opened = (asked.join(sets.select(F.col("node").alias("q"), "shingles"), "q").join(pages, ["component", "page"])
              .where(100 * F.size(F.array_intersect("shingles", "union")) >= PERCENT * F.col("nq")))
    # A page's members are connected already, so one link to any of them is enough.
    found = F.filter("members", lambda m: _may_link("sq", "nq", m["shared"], m["n"]) & _linked("shingles", m["shingles"]))
    return opened.select(F.col("q").alias("a"), F.get(found, F.lit(0))["node"].alias("b")).where("b is not null")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Each document's shingle count and group: (doc_id, n_shingles, component_id).

    `docs` has `doc_id` (a whole number) and `text`; other columns are
    ignored. Words are runs of anything but space and 0x09-0x0D, with A-Z in
    lower case; a text of one to four words is one shingle. Two documents are
    linked when their intersection is at least 0.8 of their union, and
    `component_id` is the smallest doc_id reachable by links. Null, empty and
    blank texts have 0 shingles and are linked with nothing. A row without a
    doc_id is returned with a null component unless others equal it. Rows that
    repeat a doc_id are compared row by row. An empty table gives an empty
    result. Shingles and sets are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, node long, keys array<long>"),
                        "signatures")
    keys = stored(_lookup_keys(signatures), "keys")
    nodes = keys.select("node").distinct()
    chosen = (signatures.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id").distinct())
    sets = stored(texts.join(chosen, "doc_id", "left_semi").mapInArrow(_sets, "node long, shingles array<long>")
                  .where("node is not null").dropDuplicates(["node"]), "sets")
    # Only these sets can still be linked. Among them, all shingles can be counted, which leaves far fewer keys.
    keys = stored(_lookup_keys(sets.select("node", F.size("shingles").alias("n_shingles"), F.col("shingles").alias("keys"))),
                  "final-keys").withColumn("shared", F.col("n") - F.col("rare"))
    near = stored(_links_to_hubs(keys, sets), "hub-links")
    groups = connected_components(near)
    across = stored(_links_between_groups(keys, sets, groups), "cross-links")
    if not across.isEmpty():
        groups = connected_components(near.union(across))
    placed = signatures.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = placed.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return placed.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
