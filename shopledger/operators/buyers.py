"""How many buyers a shop has in any period, and how likely they are to come back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import order_day

# 2**12 registers: a standard error of 1.6 % in at most 4 KB.
SKETCH_BITS = 12


def daily_buyers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(shop_id, settlement_date, buyers): a sketch of each day's buyers. Sketches of several days can be merged."""
    same_order = ["shop_id", "order_id"]
    return (orders.select(*same_order, "settlement_date").join(lines.select(*same_order, "buyer"), same_order, "left")
            .groupBy("shop_id", "settlement_date").agg(F.hll_sketch_agg("buyer", SKETCH_BITS).alias("buyers")))


def buyers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(shop_id, buyers): about how many different buyers each shop had from `first` to `last`, both included."""
    return (daily.where(F.col("settlement_date").between(F.lit(first), F.lit(last))).groupBy("shop_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers")))


def _merged(a: str, b: Column) -> Column:
    return F.when(F.col(a).isNotNull() & b.isNotNull(), F.hll_union(F.col(a), b)).otherwise(F.coalesce(F.col(a), b))


def rolling_buyers(daily: DataFrame, periods: Sequence[int]) -> DataFrame:
    """(shop_id, settlement_date, period_days, buyers) for the periods that end on each day of `daily`.

    Sketches are merged into blocks of 1, 2, 4, ... days. Merging a day twice
    changes nothing, so any period is two overlapping blocks, not a merge of
    all its days. Days are consecutive within a shop, with nulls for those
    without orders, so that a block is found by its distance.
    """
    days = daily.groupBy("shop_id").agg(F.explode(F.sequence(F.min("settlement_date"), F.max("settlement_date"))).alias("settlement_date"))
    blocks = days.join(daily.withColumnRenamed("buyers", "b0"), ["shop_id", "settlement_date"], "left")
    by_day = Window.partitionBy("shop_id").orderBy("settlement_date")
    level = {n: n.bit_length() - 1 for n in periods}
    for i in range(max(level.values())):
        blocks = blocks.withColumn(f"b{i + 1}", _merged(f"b{i}", F.lag(f"b{i}", 2**i).over(by_day)))
    counts = [F.coalesce(F.hll_sketch_estimate(_merged(f"b{i}", F.lag(f"b{i}", n - 2**i).over(by_day))), F.lit(0)).alias(str(n))
              for n, i in level.items()]
    wide = blocks.select("shop_id", "settlement_date", F.col("b0").isNotNull().alias("__has_orders"), *counts).where("__has_orders")
    return (wide.unpivot(["shop_id", "settlement_date"], [str(n) for n in periods], "period_days", "buyers")
            .withColumn("period_days", F.col("period_days").cast("int")))


def reorder_probability(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(shop_id, days, at_risk, returned, p_return): the chance that a buyer orders again within `days` days of a purchase.

    A product-limit estimate: buyers who have not returned yet count for as
    long as they were watched, up to the shop's last purchase day. Purchases
    are reduced to one per buyer and day first, and waits to one row per
    length, so no window holds more rows than there are days.
    """
    same_order = ["shop_id", "order_id"]
    bought = (orders.select(*same_order, order_day().alias("day")).where("day is not null")
              .join(lines.where("buyer is not null").select(*same_order, "buyer"), same_order)
              .select("shop_id", "buyer", "day").distinct())
    later = F.lead("day").over(Window.partitionBy("shop_id", "buyer").orderBy("day"))
    waits = bought.withColumn("next", later).select("shop_id", F.date_diff("next", "day").alias("wait"), F.when(F.col("next").isNull(), F.col("day")).alias("open"))
    waits = waits.groupBy("shop_id", "wait", "open").agg(F.count(F.lit(1)).alias("n"))
    # The shop's last purchase is always an open one.
    shop = Window.partitionBy("shop_id")
    days = F.coalesce("wait", F.date_diff(F.max("open").over(shop), "open"))
    counts = (waits.select("shop_id", days.alias("days"), "n", "open").groupBy("shop_id", "days")
              .agg(F.sum("n").alias("waits"), F.sum(F.when(F.col("open").isNull(), F.col("n")).otherwise(0)).alias("returned")))
    longest_first, shortest_first = shop.orderBy(F.desc("days")), shop.orderBy("days")
    left = counts.withColumn("at_risk", F.sum("waits").over(longest_first))
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(shortest_first)
    return left.withColumn("p_return", 1 - stay).where("returned > 0").select("shop_id", "days", "at_risk", "returned", "p_return")
