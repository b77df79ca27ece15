"""Repair of order ids that were exported with another spelling than in the payout, or with one wrong character."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spelling(order_id: str) -> Column:
    """An id without outer spaces and with a-z in one case."""
    return F.translate(F.trim(F.col(order_id)), ascii_uppercase, ascii_lowercase)


def order_ids(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order id of a shop's payouts and order lines, and what else is spelled alike.

    Returns shop_id, order_id, lines (number of order lines), paid, spelling,
    paid_alike (payout ids of this spelling) and lines_alike (whether an order
    line has this spelling).
    """
    ids = (lines.select("shop_id", "order_id", F.lit(1).alias("line"))
           .unionAll(orders.select("shop_id", "order_id", F.lit(0).alias("line"))).where("order_id is not null")
           .groupBy("shop_id", "order_id").agg(F.sum("line").alias("lines"), (F.min("line") == 0).alias("paid"))
           .withColumn("spelling", spelling("order_id")))
    alike = Window.partitionBy("shop_id", "spelling")
    return ids.withColumns({"paid_alike": F.collect_set(F.when(F.col("paid"), F.col("order_id"))).over(alike),
                            "lines_alike": F.max(F.col("lines") > 0).over(alike)})


def _with_keys(ids: DataFrame) -> DataFrame:
    """One row per id and key: the spelling itself and all that one character less leaves of it.

    Two spellings one change apart have a key in common, and only about as
    many spellings share a key as there are characters to put in.
    """
    cut = F.transform(F.sequence(F.lit(0), F.length("spelling")), lambda i: F.when(i == 0, F.col("spelling")).otherwise(
        F.concat(F.substring("spelling", F.lit(1), i - 1), F.substring("spelling", i + 1, F.length("spelling")))))
    return ids.withColumn("key", F.explode(F.array_distinct(cut)))


def one_character_apart(lost: DataFrame, free: DataFrame) -> DataFrame:
    """(shop_id, line_order_id, order_id, lines, lost_close, free_close): pairs that one changed, added or missing character parts.

    `lost_close` and `free_close` say how many partners the two ids have.
    """
    a = _with_keys(lost.select("shop_id", F.col("order_id").alias("line_order_id"), "lines", "spelling")).withColumnRenamed("spelling", "__lost")
    b = _with_keys(free.select("shop_id", "order_id", "spelling"))
    pairs = (a.join(b, ["shop_id", "key"]).where(F.levenshtein("__lost", "spelling") == 1)
             .select("shop_id", "line_order_id", "order_id", "lines").distinct())
    return pairs.withColumns({
        "lost_close": F.count(F.lit(1)).over(Window.partitionBy("shop_id", "line_order_id")),
        "free_close": F.count(F.lit(1)).over(Window.partitionBy("shop_id", "order_id"))})


def repaired_ids(ids: DataFrame, close: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lost ids with their one possible payout id, and those set aside with all candidates.

    `ids` comes from `order_ids` and `close` from `one_character_apart`.
    """
    lost = ids.where("lines > 0 and not paid")
    columns = ("shop_id", "line_order_id", "order_id", "kind", "lines")
    by_spelling = lost.where("size(paid_alike) = 1").select(
        "shop_id", F.col("order_id").alias("line_order_id"), F.col("paid_alike")[0].alias("order_id"), F.lit("spelling").alias("kind"), "lines")
    single = "lost_close = 1 and free_close = 1"
    matched = by_spelling.unionByName(close.where(single).select("*", F.lit("character").alias("kind")).select(*columns))
    aside = (lost.where("size(paid_alike) > 1").select("shop_id", F.col("order_id").alias("line_order_id"), "lines", F.col("paid_alike").alias("candidates"))
             .unionByName(close.where(f"not ({single})").groupBy("shop_id", "line_order_id", "lines").agg(F.collect_set("order_id").alias("candidates"))))
    return matched, aside
