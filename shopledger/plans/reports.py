"""Report queries over a folder of exports: per shop, per day, per month.

Each function takes a session and the folder holding the Parquet exports and
returns a lazy DataFrame. They all compose the same few operators; the only
thing that changes between a shop-wide, daily or monthly report is the
report key `by`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.operators import breakdowns, costs, detail as det, finance, quality, sku
from shopledger.schema import DEFAULT_COMMISSION_RATE, FEE_COLUMNS
from shopledger.session import run_folder
from shopledger.sources import sinks, tables

SHOP = ("shop_id",)
DAILY = ("shop_id", "settlement_date")
MONTHLY = ("shop_id", "month")

DETAIL_COLUMNS = ("source_file", "source_row", "shop_id", "order_id", "settlement_date", "product_price",
                  "settlement", "sku", "product_name", "quantity", "status", "return_status",
                  "returned_qty", "province", "buyer")


class Inputs:
    """The exports of one folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = tables.read_export(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def income(self) -> DataFrame:
        return self._get("settlement_rows")

    @property
    def lines(self) -> DataFrame:
        return self._get("order_lines")

    @property
    def unit_costs(self) -> DataFrame:
        return self._get("unit_costs")

    @property
    def unit_cost_periods(self) -> DataFrame:
        return self._get("unit_cost_periods")

    @property
    def uploads(self) -> DataFrame:
        return self._get("report_uploads")

    @property
    def shops(self) -> DataFrame:
        return self._get("shops")

    @property
    def ledger(self) -> DataFrame:
        return self._get("ledger_history")

    def orders(self, by: Sequence[str] = SHOP) -> DataFrame:
        """Order rows, with a `month` key added when the report key asks for it."""
        o = det.order_income(self.income)
        if "month" in by:
            o = o.withColumn("month", F.trunc("settlement_date", "month"))
        return o

    def detail(self, by: Sequence[str] = SHOP) -> DataFrame:
        return det.order_detail(self.orders(by), self.lines)

    def costed(self, by: Sequence[str] = SHOP, detail: DataFrame | None = None) -> DataFrame:
        d = self.detail(by) if detail is None else detail
        return costs.with_costs(sku.sku_ledger(d, by), costs.resolve_costs(self.unit_costs))

    def shop_rates(self) -> DataFrame:
        return self.shops.select("shop_id", "commission_rate")


def profit_and_loss_by(inp: Inputs, by: Sequence[str], rate: finance.Rate) -> DataFrame:
    """Profit and loss of every report key of `by`."""
    orders = inp.orders(by)
    costed = costs.with_costs(sku.sku_ledger(det.order_detail(orders, inp.lines), by),
                              costs.resolve_costs(inp.unit_costs))
    return finance.profit_and_loss(orders, costed, by, rate)


# ---- inputs as landed ---------------------------------------------------------------------------

def order_income(spark: SparkSession, folder: str) -> DataFrame:
    """Order-level settlement rows without product name and buyer."""
    return Inputs(spark, folder).orders().select("shop_id", "source_file", "source_row", "order_id",
                                                 "settlement_date", "product_price", "settlement",
                                                 *FEE_COLUMNS)


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the reported status added next to the raw one."""
    lines = det.normalize_status(Inputs(spark, folder).lines)
    return lines.select("shop_id", "line_source_file", "order_id", "order_status", "status", "sku",
                        "product_name", "quantity", "return_status", "returned_qty", "province", "buyer")


def order_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row joined to each of its order lines."""
    return Inputs(spark, folder).detail().select(*DETAIL_COLUMNS)


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order day per shop over every settlement row."""
    return quality.order_date_range(Inputs(spark, folder).income, SHOP)


def file_order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order day per income file, as its report header shows."""
    return quality.order_date_range(Inputs(spark, folder).income, ("source_file", "shop_id"))


def sku_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct SKUs sold per shop, ordered for cost entry."""
    return costs.sku_catalog(Inputs(spark, folder).lines).orderBy("shop_id", "sku")


def unit_cost_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Resolved unit cost of every SKU sold, with where it came from; unusable cost rows are written aside."""
    inp = Inputs(spark, folder)
    sinks.write_table(costs.invalid_unit_costs(inp.unit_costs), out or run_folder(spark, "unit-cost-quarantine"))
    return costs.unit_cost_table(inp.lines, inp.unit_costs)


# ---- per shop over all input ----------------------------------------------------------------------

def settlement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline revenue, settlement, platform fees and taxes per shop."""
    return finance.settlement_summary(Inputs(spark, folder).orders(), SHOP)


def sku_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity, orders, revenue and settlement per shop, SKU and product name."""
    return sku.sku_product_report(Inputs(spark, folder).detail(), SHOP)


def sku_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Completed and returned units and settlement per shop and SKU."""
    return sku.sku_ledger(Inputs(spark, folder).detail(), SHOP)


def sku_cost(spark: SparkSession, folder: str) -> DataFrame:
    """SKU ledger with unit cost and total cost of completed units."""
    return Inputs(spark, folder).costed(SHOP)


def sku_commission(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's settlement share and commission of its shop's profit at 7 percent."""
    inp = Inputs(spark, folder)
    c = finance.sku_commission(inp.orders(), inp.costed(SHOP), SHOP, DEFAULT_COMMISSION_RATE)
    return c.select("shop_id", "sku", "sku_settlement", "unit_cost", "total_cost", "settlement_share",
                    "commission")


def profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """One profit-and-loss record per shop over all input, at 7 percent."""
    return profit_and_loss_by(Inputs(spark, folder), SHOP, DEFAULT_COMMISSION_RATE)


def commission_rounding_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-dong SKU commissions adding up to each shop's rounded total."""
    inp = Inputs(spark, folder)
    c = finance.sku_commission(inp.orders(), inp.costed(SHOP), SHOP, DEFAULT_COMMISSION_RATE)
    return finance.commission_in_dong(c, SHOP)


def formatted_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of each shop's eight profit-and-loss figures."""
    return finance.formatted_figures(profit_and_loss(spark, folder), SHOP)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per reported status per shop, with percent and label."""
    return breakdowns.status_distribution(Inputs(spark, folder).detail(), SHOP)


def sku_sales_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's percent of its shop's completed units."""
    return sku.sku_sales_mix(sku_ledger(spark, folder), SHOP)


def province_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per province per shop, unrounded percent."""
    return breakdowns.province_distribution(Inputs(spark, folder).detail(), SHOP)


def top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten buyers with most distinct orders per shop."""
    return breakdowns.top_buyers(Inputs(spark, folder).detail(), SHOP, 10)


def buyer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders of every buyer per shop."""
    return breakdowns.buyer_order_counts(Inputs(spark, folder).detail(), SHOP)


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers with two or more orders and their share of orders, per shop."""
    return breakdowns.repeat_buyers(Inputs(spark, folder).detail(), SHOP)


def fee_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Signed non-zero total of each fee and tax column per shop."""
    return finance.fee_breakdown(Inputs(spark, folder).orders(), SHOP)


def sku_margin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Completed units, settlement, cost of goods and margin per shop and SKU."""
    return sku.sku_margin_report(Inputs(spark, folder).costed(SHOP), SHOP)


def fanout_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, the over-statement of summed SKU settlement from multi-line orders."""
    inp = Inputs(spark, folder)
    return quality.fanout_gap(inp.orders(), inp.detail())


def ranked(df: DataFrame, by: str) -> DataFrame:
    """`df` with an int `rank` by falling `by`; equal values share a rank, nulls come last.

    Rows are dealt out by ranges of `by`, so equal values meet in one task
    and no task has all rows. A row's rank is its place in its range after
    the rows of the ranges above. The ranges are written down first, because
    Spark may cut them elsewhere when it computes them again.
    """
    order = F.col(by).desc()
    path = run_folder(df.sparkSession, "ranges")
    dealt = df.repartitionByRange(order).withColumn("__range", F.spark_partition_id())
    sinks.write_table(dealt, path)
    dealt = sinks.read_back(df.sparkSession, path, dealt)
    above = (dealt.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows"))
             .withColumn("__above", F.sum("__rows").over(Window.orderBy("__range")) - F.col("__rows")))
    place = F.rank().over(Window.partitionBy("__range").orderBy(order))
    return (dealt.join(above, "__range").withColumn("rank", (F.col("__above") + place).cast("int"))
            .select(*df.columns, "rank"))


def shop_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Shops ranked by profit over all input; equal profits share a rank."""
    return ranked(profit_and_loss(spark, folder).select("shop_id", "profit"), "profit")


def settlement_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to payout per shop: minimum, mean and maximum."""
    return quality.settlement_lag_stats(Inputs(spark, folder).orders())


# ---- per shop and day, per shop and month -------------------------------------------------------

def daily_profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss per shop and settlement date at each shop's own rate."""
    inp = Inputs(spark, folder)
    return profit_and_loss_by(inp, DAILY, inp.shop_rates())


def monthly_profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss per shop and settlement month at each shop's own rate."""
    inp = Inputs(spark, folder)
    return profit_and_loss_by(inp, MONTHLY, inp.shop_rates())


def daily_fee_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero fee and tax totals per shop, settlement date and fee type."""
    return finance.fee_breakdown(Inputs(spark, folder).orders(), DAILY)


def fee_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Residual platform fees against the signed fee columns per shop and day."""
    return finance.fee_reconciliation(Inputs(spark, folder).orders(), DAILY)


def daily_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per reported status per shop and day, with rounded percent."""
    return breakdowns.status_distribution(Inputs(spark, folder).detail(), DAILY, label=False)


def daily_top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten buyers with most distinct orders per shop and day."""
    return breakdowns.top_buyers(Inputs(spark, folder).detail(), DAILY, 10)


def daily_province_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per province per shop and day, unrounded percent."""
    return breakdowns.province_distribution(Inputs(spark, folder).detail(), DAILY)


def daily_sku_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Completed and returned units and settlement per shop, day and SKU."""
    return sku.sku_ledger(Inputs(spark, folder).detail(), DAILY)


def daily_sku_commission(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, day and SKU: settlement share and commission of that day's profit."""
    inp = Inputs(spark, folder)
    c = finance.sku_commission(inp.orders(), inp.costed(DAILY), DAILY, inp.shop_rates())
    return c.select(*DAILY, "sku", "settlement_share", "commission")


def daily_sku_sales_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's percent of completed units per shop and day."""
    return sku.sku_sales_mix(daily_sku_ledger(spark, folder), DAILY)


def monthly_fee_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each fee type's signed total and its share of revenue per shop and settlement month."""
    return finance.fee_rates(Inputs(spark, folder).orders(MONTHLY), MONTHLY)


def sku_monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Completed units, settlement, cost of goods and margin per shop, SKU and settlement month."""
    return sku.sku_margin_report(Inputs(spark, folder).costed(MONTHLY), MONTHLY)


def historical_cost_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop day's cost of goods and profit at the unit costs that were valid on that day."""
    inp = Inputs(spark, folder)
    return finance.restated_profit(inp.orders(), inp.lines, inp.unit_cost_periods)


def buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers by month of first purchase, and how many of them buy again in each later month."""
    inp = Inputs(spark, folder)
    return breakdowns.cohort_retention(inp.orders(), inp.lines)


def sku_settlement_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's part of what its shop was really paid, with its cost of goods and profit."""
    inp = Inputs(spark, folder)
    return finance.allocated_settlement(inp.orders(), inp.lines, costs.resolve_costs(inp.unit_costs))


def sku_pairs_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of SKUs found in the same paid orders, and how much more often than by chance.

    The SKUs of each paid order are written down once, as the pairs and all
    three order counts are taken from them.
    """
    inp = Inputs(spark, folder)
    found = sku.skus_of_paid_orders(inp.orders(), inp.lines)
    path = f"{run_folder(spark, 'order-skus')}/order_skus"
    sinks.write_table(found, path)
    return sku.pairs_bought_together(sinks.read_back(spark, path, found))
