"""Checks on the raw exports: what would silently distort a report.

Each check is one or two aggregates (or an anti-join) over a whole table and
returns the offending keys with the evidence, so a data team can fix the
export or exclude it before it reaches the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions import is_order_row, order_day, sum0


def income_orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order rows whose (shop_id, order_id) has no order line (exact text)."""
    keys = lines.select(F.col("shop_id").alias("__s"), F.col("order_id").alias("__o"))
    cond = (orders["shop_id"] == keys["__s"]) & orders["order_id"].eqNullSafe(keys["__o"])
    return (orders.join(keys, cond, "left_anti")
            .select("source_file", "source_row", "shop_id", "order_id", "settlement"))


def unsettled_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of the order export with no order-level settlement row yet."""
    settled = orders.select(F.col("shop_id").alias("__s"), F.col("order_id").alias("__o"))
    cond = (lines["shop_id"] == settled["__s"]) & lines["order_id"].eqNullSafe(settled["__o"])
    return (lines.join(settled, cond, "left_anti")
            .groupBy("shop_id", "order_id")
            .agg(F.count(F.lit(1)).alias("lines"), sum0("quantity").alias("quantity")))


def duplicate_order_exports(orders: DataFrame) -> DataFrame:
    """Orders whose order row was exported two or more times."""
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy("shop_id", "order_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("files"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"))
            .where(F.col("copies") >= 2))


def orders_in_several_files(lines: DataFrame) -> DataFrame:
    """Orders whose lines appear in two or more order-export files."""
    return (lines.groupBy("shop_id", "order_id")
            .agg(F.count_distinct("line_source_file").alias("files"), F.count(F.lit(1)).alias("lines"))
            .where(F.col("files") >= 2))


def _per_file_dates(income: DataFrame) -> DataFrame:
    """Per (file, shop, settlement date): rows and the smallest source_row of an order row."""
    return (income.groupBy("source_file", "shop_id", "settlement_date")
            .agg(F.count(F.lit(1)).alias("__rows"),
                 F.min(F.when(is_order_row(), F.col("source_row"))).alias("__first_order_row")))


def report_settlement_date(income: DataFrame) -> DataFrame:
    """The settlement date of each income file's report: the date on its first order row.

    `n_dates` counts the distinct dates over all rows of the file. Two small
    aggregates, no join: first per (file, date), then per file.
    """
    g = (_per_file_dates(income).groupBy("source_file", "shop_id")
         .agg(F.min_by("settlement_date", "__first_order_row").alias("settlement_date"),
              F.min("__first_order_row").alias("__first"),
              F.count_distinct("settlement_date").alias("n_dates")))
    return g.where(F.col("__first").isNotNull()).select("source_file", "shop_id", "settlement_date", "n_dates")


def mixed_settlement_date_files(income: DataFrame) -> DataFrame:
    """Income files whose rows carry two or more settlement dates.

    `report_date` is the date of the file's first order row (null if none);
    `other_rows` counts rows whose date differs from it (all rows when null).
    """
    per_date = _per_file_dates(income)
    head = (per_date.groupBy("source_file", "shop_id")
            .agg(F.min_by("settlement_date", "__first_order_row").alias("report_date"),
                 F.min("__first_order_row").alias("__first"),
                 F.count_distinct("settlement_date").alias("n_dates"))
            .where(F.col("n_dates") >= 2)
            .withColumn("report_date", F.when(F.col("__first").isNotNull(), F.col("report_date"))))
    j = per_date.join(head, ["source_file", "shop_id"], "inner")
    differs = F.col("report_date").isNull() | ~F.col("settlement_date").eqNullSafe(F.col("report_date"))
    return (j.groupBy("source_file", "shop_id", "report_date", "n_dates")
            .agg(F.sum(F.when(differs, F.col("__rows")).otherwise(F.lit(0))).cast("long").alias("other_rows")))


def late_files(income: DataFrame, min_delay_days: int = 5) -> DataFrame:
    """Income files that landed `min_delay_days` or more after the earliest payout day they cover."""
    g = (income.groupBy("source_file", "shop_id")
         .agg(F.min("settlement_date").alias("day"), F.min("landed_at").alias("landed_at"),
              F.count(F.lit(1)).alias("rows")))
    delay = F.date_diff(F.to_date("landed_at"), F.col("day")).cast("long")
    return (g.withColumn("delay_days", delay).where(F.col("delay_days") >= min_delay_days)
            .select("source_file", "shop_id", "day", "landed_at", "delay_days", "rows"))


def row_level_profile(income: DataFrame) -> DataFrame:
    """Rows and settlement per exact row_level value; only 'Order' itself is an order row."""
    return (income.groupBy("shop_id", "row_level")
            .agg(F.count(F.lit(1)).alias("rows"), sum0("settlement").alias("settlement"))
            .select("shop_id", "row_level", "rows",
                    F.coalesce(is_order_row(), F.lit(False)).alias("is_order_row"), "settlement"))


def negative_settlement_orders(orders: DataFrame) -> DataFrame:
    """Order rows paid out zero or less (cancellations, failed deliveries)."""
    return (orders.where(F.col("settlement") <= 0)
            .select("source_file", "source_row", "shop_id", "order_id", "settlement_date",
                    "product_price", "settlement", "return_shipping", "failed_delivery_shipping"))


def fanout_gap(orders: DataFrame, detail: DataFrame) -> DataFrame:
    """How far summed per-SKU settlement overstates true settlement, per shop."""
    true = orders.groupBy("shop_id").agg(sum0("settlement").alias("true_settlement"))
    fan = (detail.where(F.col("sku").isNotNull()).groupBy("shop_id")
           .agg(sum0("settlement").alias("sku_settlement_total")))
    j = true.join(fan, "shop_id", "left")
    total = F.coalesce("sku_settlement_total", F.lit(0)).cast("long")
    return j.select("shop_id", "true_settlement", total.alias("sku_settlement_total"),
                    (total - F.col("true_settlement")).alias("gap"))


def order_date_range(income: DataFrame, by=("shop_id",)) -> DataFrame:
    """First and last order day over all settlement rows (every row level), per key.

    Unparsable or empty dates are ignored; repeated rows cannot change a min or max.
    """
    d = order_day("order_date")
    return (income.select(*by, d.alias("__day")).where(F.col("__day").isNotNull())
            .groupBy(*by)
            .agg(F.min("__day").alias("first_order_date"), F.max("__day").alias("last_order_date")))


def settlement_lag_stats(orders: DataFrame) -> DataFrame:
    """Days from order day to payout day per shop: min, mean, max and rows used."""
    lag = F.date_diff(F.col("settlement_date"), order_day("order_date")).cast("long")
    return (orders.select("shop_id", lag.alias("lag")).where(F.col("lag").isNotNull())
            .groupBy("shop_id")
            .agg(F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"),
                 F.avg("lag").alias("mean_lag"), F.count(F.lit(1)).alias("n")))
