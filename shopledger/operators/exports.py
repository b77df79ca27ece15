"""Orders that were exported more than once: what was known when, and which copy counts.

Exports are compared by arrival time and then by file name. Order rows without
an order id match no lines and repeat nothing, so they go around the joins and
windows instead of meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import sum0

ORDER = ("shop_id", "order_id")
LINE_COLUMNS = ("line_source_file", "order_status", "sku", "quantity")


def detail_as_of_settlement(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order row with its order's lines as the latest export had them when the row arrived.

    Lines that land after the order row are left out, so results for old rows
    never change. An order row without known lines stays once, with null line
    columns. Order rows and lines are each shuffled and sorted once, by order;
    the latest export is chosen within the sorted rows.
    """
    keep = ["source_file", "source_row", *ORDER, "settlement_date", "settlement"]
    orders = orders.select(*keep, "landed_at")
    known = lines.select(F.col("shop_id").alias("__shop"), F.col("order_id").alias("__order"), F.col("landed_at").alias("__landed"), *LINE_COLUMNS)
    same_order = (F.col("shop_id") == F.col("__shop")) & (F.col("order_id") == F.col("__order"))
    joined = orders.where("order_id is not null").join(known, same_order & (F.col("__landed") <= F.col("landed_at")), "left")
    row = Window.partitionBy(*ORDER, "source_file", "source_row", "landed_at")
    latest = F.max(F.struct("__landed", "line_source_file")).over(row)["line_source_file"]
    joined = joined.withColumn("__latest", latest).where(F.col("line_source_file").eqNullSafe(F.col("__latest")))
    no_id = orders.where("order_id is null").select(*keep, *[F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in LINE_COLUMNS])
    return joined.select(*keep, *LINE_COLUMNS).unionAll(no_id)


def counted_once(orders: DataFrame) -> DataFrame:
    """Order rows with `counted`, the place of the row that counts for their order, and whether they are a `repeat` of it.

    The first row to arrive counts; ties go to the smaller file name and row.
    """
    orders = orders.select(*ORDER, "settlement_date", "product_price", "settlement", "landed_at", "source_file", "source_row")
    arrival = Window.partitionBy(*ORDER).orderBy("landed_at", "source_file", "source_row")
    place = F.struct("source_file", "source_row")
    with_id = orders.where("order_id is not null").select(
        "*", F.first(place).over(arrival).alias("counted"), (F.row_number().over(arrival) > 1).alias("repeat"))
    return with_id.unionAll(orders.where("order_id is null").select("*", place.alias("counted"), F.lit(False).alias("repeat")))


def lines_of_latest_export(lines: DataFrame) -> DataFrame:
    """Order lines of each order's latest export only; equal lines within it stay."""
    latest = F.max(F.struct("landed_at", "line_source_file")).over(Window.partitionBy(*ORDER))["line_source_file"]
    return lines.withColumn("__latest", latest).where(F.col("line_source_file").eqNullSafe(F.col("__latest"))).drop("__latest")


def corrected_profit(counted: DataFrame, lines: DataFrame, resolved_costs: DataFrame) -> DataFrame:
    """Per shop and day: figures over the order rows that count, and number and settlement of the repeated ones.

    `counted` comes from `counted_once`, `lines` from `lines_of_latest_export`.
    Units are summed per SKU before they meet their costs.
    """
    day = ["shop_id", "settlement_date"]
    paid = counted.where(~F.col("repeat") & (F.col("settlement") > 0)).select(*ORDER, "settlement_date")
    goods = (paid.join(lines.where("sku is not null").select(*ORDER, "sku", "quantity"), list(ORDER))
             .groupBy(*day, "sku").agg(F.sum("quantity").alias("units"))
             .join(resolved_costs.select("shop_id", "sku", "unit_cost"), ["shop_id", "sku"])
             .groupBy(*day).agg(sum0(F.col("unit_cost") * F.col("units")).alias("__goods")))
    counts = ~F.col("repeat")
    figures = counted.groupBy(*day).agg(
        F.count_if(counts).alias("orders"), sum0(F.when(counts, F.col("product_price"))).alias("revenue"),
        sum0(F.when(counts, F.col("settlement"))).alias("settlement"), F.count_if("repeat").alias("repeats"),
        sum0(F.when(F.col("repeat"), F.col("settlement"))).alias("repeated_settlement"))
    cost_of_goods = F.coalesce("__goods", F.lit(0))
    return figures.join(goods, day, "left").select(
        *day, "orders", "revenue", "settlement", cost_of_goods.alias("cost_of_goods"),
        (F.col("settlement") - cost_of_goods).alias("profit"), "repeats", "repeated_settlement")
