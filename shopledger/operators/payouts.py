"""What orders that are not settled yet will pay out, judged by what their SKUs paid before."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.exports import ORDER, counted_once, lines_of_latest_export

CANCELLED = "Đã hủy"


def expected_payouts(orders: DataFrame, lines: DataFrame, as_of: datetime.date) -> DataFrame:
    """(shop_id, order_id, expected_settlement) of every order with lines and no order row dated before `as_of`.

    Later order rows are not looked at. A unit of a SKU is expected to pay the
    median of what it paid in earlier orders of that SKU alone; SKUs without
    such orders pay what the shop's units do, and units of a shop without any
    what all shops' do. Cancelled orders are expected to cost what they cost
    the shop before. Lines count from an order's latest export, a null
    quantity as one unit. SKUs are compared without case and outer spaces. Lines without an order id are left out.
    """
    lines = (lines_of_latest_export(lines.where("order_id is not null"))
             .select(*ORDER, F.upper(F.trim("sku")).alias("item"), F.coalesce("quantity", F.lit(1)).alias("units"), (F.col("order_status") == CANCELLED).alias("cancelled")))
    settled = counted_once(orders.where((F.col("settlement_date") < F.lit(as_of)) & F.col("order_id").isNotNull())).where("not repeat")
    settled = settled.select(*ORDER, "settlement")
    whole = lines.groupBy(*ORDER).agg(F.count(F.lit(1)).alias("lines"), F.first("item").alias("item"), F.sum("units").alias("units"),
                                      F.coalesce(F.bool_or("cancelled"), F.lit(False)).alias("cancelled"))
    past = whole.join(settled, list(ORDER)).where("settlement <> 0")
    sales = (past.where("not cancelled and lines = 1 and units > 0 and settlement > 0")
             .select("shop_id", "item", (F.col("settlement") / F.col("units")).alias("paid")))
    middle = F.percentile_approx("paid", 0.5, 10_000)
    by_item = sales.where("item is not null").groupBy("shop_id", "item").agg(middle.alias("item_pays"))
    by_shop = sales.groupBy("shop_id").agg(middle.alias("shop_pays"))
    overall = sales.agg(middle.alias("all_pay"))
    lost = past.where("cancelled").groupBy("shop_id").agg(F.percentile_approx("settlement", 0.5, 10_000).alias("cancelled_pays"))
    pays = F.coalesce("item_pays", "shop_pays", F.lit(overall.first()["all_pay"]).cast("double"), F.lit(0.0))
    return (lines.join(settled, list(ORDER), "left_anti")
            .join(by_item, ["shop_id", "item"], "left").join(by_shop, "shop_id", "left")
            .groupBy(*ORDER).agg(F.sum(F.col("units") * pays).alias("sold"), F.coalesce(F.bool_or("cancelled"), F.lit(False)).alias("cancelled"))
            .join(lost, "shop_id", "left")
            .select(*ORDER, F.when(F.col("cancelled"), F.coalesce("cancelled_pays", F.lit(0)).cast("double")).otherwise(F.col("sold"))
                    .alias("expected_settlement")))
