"""Search for benchmark items inside documents, by MinHash and exact shingle containment, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.stored import stored

PERCENT = 80


def word_array(text: str) -> Column:
    """Lower-case words of a text column, split at spaces and 0x09-0x0D; null has none."""
    words = F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), "[\\x20\\x09-\\x0D]+")
    return F.array_remove(words, "")


def with_shingles(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """The columns `keep` and `shingles`, the hashes of the text's five-word runs, in order.

    One to four words are one run; no words give an empty array.
    """
    # The words are bound to a name of a lambda, so that the text is split once and not once for each run.
    runs = F.transform(F.array(word_array(text)), lambda words: F.when(
        F.size(words) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))),
                                       lambda i: F.xxhash64(F.slice(words, i, 5)))
    ).otherwise(F.array().cast("array<bigint>")))
    return df.select(*keep, runs[0].alias("shingles"))


def item_signatures(items: DataFrame) -> DataFrame:
    """(item_id, needed, key): the smallest hashes of each item's `shingles`.

    Items are partitioned by size, each partition doubling the one before.
    The signature of a partition is just longer than the shingles an item of
    its largest size may lack, so every document that holds 0.8 of an item
    holds at least one of its signature.
    """
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles").cast("double"))))
    kept = (F.floor(largest * (100 - PERCENT) / 100) + 1).cast("int")
    return (items.select("item_id", F.sort_array("shingles").alias("sorted"), kept.alias("kept"))
            .select("item_id", F.explode(F.expr("slice(sorted, 1, kept)")).alias("key")))


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, n_found, n_shingles, containment).

    An item is found when the document has at least 0.8 of its distinct
    five-word shingles, anywhere. `docs` has doc_id and text, `benchmark`
    item_id and text; other columns are ignored. Texts without words match
    nothing; an item of one to four words matches only a text of just these.
    Rows without an id are left out. Where an id repeats, its best match
    counts, once. Empty tables give an empty result.

    The signature table is small next to the documents, and Spark sends it
    to all executors when its size allows; a larger one is joined by shuffle.
    """
    items = (with_shingles(benchmark.where("item_id is not null"), "text", "item_id")
             .select("item_id", F.array_distinct("shingles").alias("shingles")).where("size(shingles) > 0"))
    items = stored(items, "items")
    signatures = stored(item_signatures(items), "item-signatures")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    keys = with_shingles(docs, "text", "doc_id").select("doc_id", F.explode("shingles").alias("key"))
    candidates = stored(keys.join(signatures, "key").select("doc_id", "item_id").distinct(), "candidates")
    found = (with_shingles(docs.join(candidates.select("doc_id").distinct(), "doc_id"), "text", "doc_id")
             .join(candidates, "doc_id").join(items.withColumnRenamed("shingles", "wanted"), "item_id")
             .select("doc_id", "item_id", F.size(F.array_intersect("wanted", "shingles")).cast("long").alias("n_found"),
                     F.size("wanted").cast("long").alias("n_shingles")))
    return (found.where(F.expr(f"100 * n_found >= {PERCENT} * n_shingles"))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("n_found", "n_shingles")).alias("best"))
            .select("doc_id", "item_id", "best.*", (F.col("best.n_found") / F.col("best.n_shingles")).alias("containment")))
