"""Order counts by status, province and buyer, with shares and top-k.

Counts are exact distinct order ids (never approximations). A distinct count
is planned by Spark as two aggregation steps keyed first by the order id, so
a hot status or buyer is spread over many tasks. Shares divide by a
window total over rows that are already aggregated, one per status or province.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import percent_label, round_half_even
from shopledger.operators.sku import group_totals

SHOP = ("shop_id",)


def distinct_orders(detail: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Distinct non-null order ids per report key and non-null `key` value."""
    return (detail.where(F.col(key).isNotNull())
            .groupBy(*by, key)
            .agg(F.count_distinct("order_id").alias("orders")))


def _percent(value: str, total: str):
    """value / total x 100; null when the total is 0 (e.g. a report whose order ids are all missing)."""
    return F.when(F.col(total) != 0, F.col(value).cast("double") / F.col(total).cast("double") * F.lit(100.0))


def status_distribution(detail: DataFrame, by: Sequence[str] = SHOP, label: bool = True) -> DataFrame:
    """Distinct orders per reported status with percent (one decimal, ties to even).

    The percent divides by the sum of the per-status counts, so an order whose
    lines carry two statuses counts under both and in the total twice.
    """
    t = group_totals(distinct_orders(detail, by, "status"), by, "orders", "__total")
    t = t.withColumn("percent", round_half_even(_percent("orders", "__total"), 1))
    cols = [*by, "status", "orders", "percent"]
    if label:
        t = t.withColumn("percent_label", percent_label("percent"))
        cols.append("percent_label")
    return t.select(*cols)


def province_distribution(detail: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Distinct orders per province with the unrounded percent; province text is exact."""
    t = group_totals(distinct_orders(detail, by, "province"), by, "orders", "__total")
    return t.select(*by, "province", "orders", _percent("orders", "__total").alias("percent"))


def buyer_order_counts(detail: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Distinct orders of every buyer; buyer text is exact (a trailing space is another buyer)."""
    return distinct_orders(detail, by, "buyer")


def top_buyers(detail: DataFrame, by: Sequence[str] = SHOP, k: int = 10) -> DataFrame:
    """The k buyers with most distinct orders per report key, ties by buyer text.

    Ties at the cut are broken, not extended, so a key returns min(k, buyers)
    rows. The rank filter lets Spark insert a partial per-key limit before the
    shuffle, so each task forwards at most k rows per key.
    """
    counts = buyer_order_counts(detail, by)
    w = Window.partitionBy(*by).orderBy(F.col("orders").desc(), F.col("buyer").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*by, "rank", "buyer", "orders"))


def repeat_buyers(detail: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """How many buyers ordered more than once, and their share of buyer orders."""
    n = F.col("orders")
    g = buyer_order_counts(detail, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(n >= 2, F.lit(1))).alias("repeat_buyers"),
        F.sum(F.when(n >= 2, n).otherwise(F.lit(0))).alias("__repeat_orders"),
        F.sum(n).alias("__orders"))
    share = F.when(F.col("__orders") != 0,
                   F.col("__repeat_orders").cast("double") / F.col("__orders").cast("double"))
    return g.select(*by, "buyers", "repeat_buyers", share.alias("repeat_share"))


def cohort_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per shop, month of first purchase and months since: buyers of the cohort, those who bought, and their orders.

    Purchases are reduced to one row per buyer, order and month first; the
    first month is a minimum per buyer, so no shop or month meets in one task.
    """
    bought = (orders.select("shop_id", "order_id", F.trunc("settlement_date", "month").alias("month"))
              .join(lines.where(F.col("buyer").isNotNull()).select("shop_id", "order_id", "buyer"), ["shop_id", "order_id"])
              .distinct())
    first = bought.groupBy("shop_id", "buyer").agg(F.min("month").alias("cohort_month"))
    cohorts = first.groupBy("shop_id", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("month", "cohort_month").cast("int")
    active = (bought.join(first, ["shop_id", "buyer"]).groupBy("shop_id", "cohort_month", offset.alias("month_offset"))
              .agg(F.countDistinct("buyer").alias("active_buyers"), F.countDistinct("order_id").alias("orders")))
    return active.join(cohorts, ["shop_id", "cohort_month"]).select(
        "shop_id", "cohort_month", "month_offset", "cohort_size", "active_buyers", "orders",
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention"))
