"""Per-SKU aggregates over the order detail and the order lines.

Every aggregate takes `by`, the report key (always starting with shop_id):
("shop_id",) for a shop over all input, ("shop_id", "settlement_date") for
daily reports, ("source_file", "shop_id") for one report per income file.
One SKU may hold a large share of all lines; the aggregates are plain
`groupBy().agg()` so map-side partial aggregation collapses a hot SKU to one
row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import approved_return_qty, completed_qty, sum0
from shopledger.schema import APPROVED_RETURN

SHOP = ("shop_id",)


def sku_ledger(detail: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Completed units, approved returned units and settlement per report key and SKU.

    Completed means the order paid out more than 0; returns are not
    subtracted, so a unit can be both completed and returned. `sku_settlement`
    repeats an order's whole settlement on each of its lines (fan-out), so it
    over-states multi-line orders by design; headline totals never use it.
    Rows without a SKU are left out.
    """
    return (detail.where(F.col("sku").isNotNull())
            .groupBy(*by, "sku")
            .agg(sum0(completed_qty()).alias("completed_qty"),
                 sum0(approved_return_qty()).alias("returned_qty"),
                 sum0("settlement").alias("sku_settlement")))


def sku_product_report(detail: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Quantity, distinct orders, revenue and settlement per SKU and product name.

    Null SKU and null name form groups of their own. Revenue and settlement
    are summed per detail row, so multi-line orders count once per line.
    One aggregate computes all four measures (one shuffle, not two joined).
    """
    return (detail.groupBy(*by, "sku", "product_name")
            .agg(sum0("quantity").alias("quantity"),
                 F.count_distinct("order_id").alias("orders"),
                 sum0("product_price").alias("revenue"),
                 sum0("settlement").alias("settlement")))


def group_totals(df: DataFrame, by: Sequence[str], column: str, name: str) -> DataFrame:
    """Sum of `column` per report key on every row, as `name`.

    For already aggregated rows (one per SKU, status or province of a
    report), where a report's rows are few: a window reads `df` once instead
    of aggregating it a second time and joining back.
    """
    return df.withColumn(name, F.coalesce(F.sum(column).over(Window.partitionBy(*by)), F.lit(0)))


def sku_sales_mix(ledger: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Each SKU's percent of the report's completed units; null when the total is 0."""
    t = group_totals(ledger, by, "completed_qty", "__total")
    pct = F.when(F.col("__total") != 0,
                 F.col("completed_qty").cast("double") / F.col("__total").cast("double") * F.lit(100.0))
    return t.select(*by, "sku", "completed_qty", pct.alias("percent"))


def sku_margin_report(costed: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Cost of goods and margin per SKU from a costed SKU ledger (see `with_costs`)."""
    margin = F.col("sku_settlement") - F.col("total_cost")
    ratio = F.when(F.col("sku_settlement") > 0,
                   margin.cast("double") / F.col("sku_settlement").cast("double"))
    return costed.select(*by, "sku", "completed_qty", "sku_settlement",
                         F.col("total_cost").alias("cost_of_goods"),
                         margin.alias("margin"), ratio.alias("margin_ratio"))


def returns_by_sku(lines: DataFrame) -> DataFrame:
    """Sold units, approved returned units and return rate per shop and SKU, from the lines."""
    approved = F.col("return_status") == F.lit(APPROVED_RETURN)
    g = (lines.where(F.col("sku").isNotNull())
         .groupBy("shop_id", "sku")
         .agg(sum0("quantity").alias("sold_qty"),
              sum0(F.when(approved, F.col("returned_qty"))).alias("returned_qty"),
              F.count(F.when(approved, F.lit(1))).alias("return_lines")))
    rate = F.when(F.col("sold_qty") > 0,
                  F.col("returned_qty").cast("double") / F.col("sold_qty").cast("double"))
    return g.withColumn("return_rate", rate)


def sku_name_variants(lines: DataFrame) -> DataFrame:
    """SKUs listed under two or more distinct product names."""
    return (lines.where(F.col("sku").isNotNull())
            .groupBy("shop_id", "sku")
            .agg(F.count_distinct("product_name").alias("names"), F.count(F.lit(1)).alias("lines"))
            .where(F.col("names") >= 2))


def skus_of_paid_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (shop_id, order_id, sku) of the orders that paid out more than 0."""
    paid = orders.where(F.col("settlement") > 0).select("shop_id", "order_id")
    return (lines.where(F.col("sku").isNotNull()).select("shop_id", "order_id", "sku")
            .join(paid, ["shop_id", "order_id"], "left_semi").distinct())


def pairs_bought_together(order_skus: DataFrame) -> DataFrame:
    """Per shop and pair of SKUs: orders with both, with either, and the lift over chance.

    `order_skus` holds each order's distinct SKUs. Pairs are formed inside an
    order, so their number follows the orders' sizes, not a SKU's popularity.
    Lift is orders_together x orders of the shop / (orders_a x orders_b).
    """
    order = ["shop_id", "order_id"]
    a, b = (order_skus.withColumnRenamed("sku", name) for name in ("sku_a", "sku_b"))
    together = (a.join(b, order).where(F.col("sku_a") < F.col("sku_b"))
                .groupBy("shop_id", "sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together")))
    single = order_skus.groupBy("shop_id", "sku").agg(F.count(F.lit(1)).alias("orders"))
    shops = order_skus.select(*order).distinct().groupBy("shop_id").agg(F.count(F.lit(1)).alias("__orders"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (together.join(single.toDF("shop_id", "sku_a", "orders_a"), ["shop_id", "sku_a"])
            .join(single.toDF("shop_id", "sku_b", "orders_b"), ["shop_id", "sku_b"]).join(shops, "shop_id")
            .select("shop_id", "sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("__orders") / chance).alias("lift")))
