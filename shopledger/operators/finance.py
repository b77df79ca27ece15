"""Headline figures, costs, profit, commission and fee breakdowns.

Money stays exact (`bigint` sums) until the single division of a share or a
commission; those are done in double in the order the business rule states
them, so that the same inputs always give the same bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money_label, sum0
from shopledger.operators.detail import join_on_keys
from shopledger.schema import DEFAULT_COMMISSION_RATE, FEE_COLUMNS, PNL_COLUMNS, PNL_MONEY_COLUMNS

SHOP = ("shop_id",)
Rate = float | DataFrame


def settlement_summary(orders: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Revenue, settlement, platform fees and both taxes per report key, from order rows.

    Summed over the order rows themselves, never over the order detail, so
    the number of lines of an order cannot change them. Platform fees are the
    residual revenue - settlement, not the sum of the fee columns.
    """
    g = orders.groupBy(*by).agg(
        sum0("product_price").alias("revenue"),
        sum0("settlement").alias("settlement"),
        sum0("vat").alias("vat"),
        sum0("personal_income_tax").alias("personal_income_tax"),
    )
    return g.select(*by, "revenue", "settlement",
                    (F.col("revenue") - F.col("settlement")).alias("platform_fees"),
                    "vat", "personal_income_tax")


def with_rate(df: DataFrame, rate: Rate, by: Sequence[str] = SHOP) -> DataFrame:
    """Attach the commission percent as `__rate`.

    `rate` is one percent for every report, or a table with `commission_rate`
    and one or more columns of the report key (such as shop_id), whose null
    or missing rates fall back to the default.
    """
    if isinstance(rate, DataFrame):
        keys = [k for k in by if k in rate.columns]
        df = df.join(rate.select(*keys, F.col("commission_rate").alias("__given_rate")), keys, "left")
        return df.withColumn("__rate", F.coalesce("__given_rate", F.lit(DEFAULT_COMMISSION_RATE)))
    if not 0.0 <= float(rate) <= 100.0:
        raise ValueError(f"commission rate {rate} is outside 0-100")
    return df.withColumn("__rate", F.lit(float(rate)))


def _double(c: str) -> Column:
    return F.col(c).cast("double")


def cost_totals(costed: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Per report key: cost of goods, summed SKU settlement (T) and its cost-bearing part (E)."""
    return costed.groupBy(*by).agg(
        sum0("total_cost").alias("cost_of_goods"),
        sum0("sku_settlement").alias("__T"),
        sum0(F.when(F.col("unit_cost") > 0, F.col("sku_settlement"))).alias("__E"),
    )


def profit_and_loss(orders: DataFrame, costed: DataFrame, by: Sequence[str] = SHOP,
                    rate: Rate = DEFAULT_COMMISSION_RATE) -> DataFrame:
    """One profit-and-loss record per report key.

    profit = settlement - cost of goods; commission splits the report's profit
    by settlement share over the SKUs that carry a positive cost:
    profit x E / T x rate / 100 when T > 0, else 0 (a closed form of the
    per-SKU sum, so no order-dependent sum of doubles). A report key with
    order rows but no SKU keeps its row with zero cost and commission.
    """
    p = with_rate(join_on_keys(settlement_summary(orders, by), cost_totals(costed, by), by, "left"), rate, by)
    cogs = F.coalesce("cost_of_goods", F.lit(0)).cast("long")
    profit = F.col("settlement") - cogs
    t = F.coalesce("__T", F.lit(0))
    commission = F.when(t > 0, profit.cast("double") * F.coalesce("__E", F.lit(0)).cast("double")
                        / t.cast("double") * F.col("__rate") / F.lit(100.0)).otherwise(F.lit(0.0))
    return p.select(*by, "revenue", "settlement", "platform_fees", "vat", "personal_income_tax",
                    cogs.alias("cost_of_goods"), profit.alias("profit"), commission.alias("commission"))


def sku_commission(orders: DataFrame, costed: DataFrame, by: Sequence[str] = SHOP,
                   rate: Rate = DEFAULT_COMMISSION_RATE) -> DataFrame:
    """Each SKU's settlement share and its commission from the report's profit.

    share = sku_settlement / T (0 unless T > 0); commission =
    profit x share x rate / 100 for SKUs with a positive cost, else 0.
    T and cost of goods are window sums over the report's SKU rows (SKU-level
    aggregates, so a report's window is small), which reads the costed
    ledger once; the report's settlement comes from its order rows.
    """
    w = Window.partitionBy(*by)
    s = costed.withColumns({"__T": F.sum("sku_settlement").over(w), "__cogs": F.sum("total_cost").over(w)})
    summary = orders.groupBy(*by).agg(sum0("settlement").alias("__settlement"))
    s = with_rate(join_on_keys(s, summary, by, "left"), rate, by)
    profit = (F.coalesce("__settlement", F.lit(0)) - F.col("__cogs")).cast("double")
    share = F.when(F.col("__T") > 0, _double("sku_settlement") / _double("__T")).otherwise(F.lit(0.0))
    commission = F.when(F.col("unit_cost") > 0, profit * share * F.col("__rate") / F.lit(100.0)).otherwise(F.lit(0.0))
    return s.select(*costed.columns, share.alias("settlement_share"), commission.alias("commission"))


def commission_in_dong(sku_comm: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Whole-dong SKU commissions that add up to the report's rounded total.

    Largest-remainder allocation: each SKU gets floor(c); the report total is
    the exact sum rounded half away from zero; the units left over go one each
    to the SKUs with the largest fractional parts (ties by SKU). Sums use
    decimals, so the total does not depend on summation order.
    """
    c = F.col("commission")
    base = sku_comm.select(*by, "sku", "commission",
                           F.floor(c).cast("long").alias("__floor"),
                           (c - F.floor(c)).alias("__frac"))
    report = Window.partitionBy(*by)
    j = (base.withColumn("__R", F.round(F.sum(c.cast("decimal(38,12)")).over(report), 0).cast("long"))
         .withColumn("__floor_sum", F.sum("__floor").over(report)))
    w = Window.partitionBy(*by).orderBy(F.col("__frac").desc(), F.col("sku").asc())
    j = j.withColumn("__rank", F.when(c != 0, F.row_number().over(w)))
    extra = F.when(F.col("__rank") <= F.col("__R") - F.col("__floor_sum"), F.lit(1)).otherwise(F.lit(0))
    dong = F.when(c == 0, F.lit(0)).otherwise(F.col("__floor") + extra).cast("long")
    return j.select(*by, "sku", "commission", dong.alias("commission_dong"))


def fee_breakdown(orders: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Signed total of each fee and tax column per report key, as (fee_type, amount); zeros dropped."""
    wide = orders.groupBy(*by).agg(*[sum0(c).alias(c) for c in FEE_COLUMNS])
    long = wide.unpivot(list(by), list(FEE_COLUMNS), "fee_type", "amount")
    return long.where(F.col("amount") != 0)


def fee_reconciliation(orders: DataFrame, by: Sequence[str] = ("shop_id", "settlement_date")) -> DataFrame:
    """Residual platform fees against the signed sum of the fee columns per report key."""
    row_fees = sum(F.coalesce(F.col(c), F.lit(0)) for c in FEE_COLUMNS)
    g = orders.groupBy(*by).agg(sum0("product_price").alias("__rev"), sum0("settlement").alias("__set"),
                                sum0(row_fees).alias("fee_total"))
    fees = F.col("__rev") - F.col("__set")
    return g.select(*by, fees.alias("platform_fees"), "fee_total",
                    (fees + F.col("fee_total")).alias("difference"))


def formatted_figures(pnl: DataFrame, by: Sequence[str] = SHOP) -> DataFrame:
    """Display labels of the eight profit-and-loss figures, one row per figure."""
    labels = pnl.select(*by, *[money_label(c, integral=(c != "commission")).alias(c) for c in PNL_COLUMNS])
    return labels.unpivot(list(by), list(PNL_COLUMNS), "figure", "label")


def fee_rates(orders: DataFrame, by: Sequence[str] = ("shop_id", "month")) -> DataFrame:
    """Each fee and tax column's signed total as a share of revenue, per report key.

    One aggregate of revenue and the 18 fee sums, reshaped to one row per fee
    type; `rate` is null when the report has no revenue.
    """
    wide = orders.groupBy(*by).agg(sum0("product_price").alias("revenue"),
                                   *[sum0(c).alias(c) for c in FEE_COLUMNS])
    long = wide.unpivot([*by, "revenue"], list(FEE_COLUMNS), "fee_type", "amount")
    rate = F.when(F.col("revenue") != 0, _double("amount") / _double("revenue"))
    return long.select(*by, "fee_type", "revenue", "amount", rate.alias("rate"))


def units_at_cost(orders: DataFrame, lines: DataFrame, periods: DataFrame) -> DataFrame:
    """(shop_id, settlement_date, sku, quantity, cost): units of paid orders, and the unit cost valid on the day.

    Units are summed per shop, day and SKU before the periods are joined, so
    a popular SKU is one row a day. A cost counts when all periods that cover
    the day agree on one value of 0 or more; otherwise it is null.
    """
    product = ["shop_id", "settlement_date", "sku"]
    sold = (orders.where(F.col("settlement") > 0).select("shop_id", "order_id", "settlement_date")
            .join(lines.where(F.col("sku").isNotNull()).select("shop_id", "order_id", "sku", "quantity"), ["shop_id", "order_id"])
            .groupBy(*product).agg(sum0("quantity").alias("quantity")))
    covers = (F.col("valid_from") <= F.col("settlement_date")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("settlement_date")))
    agreed = (F.min("unit_cost") == F.max("unit_cost")) & (F.count("unit_cost") == F.count(F.lit(1))) & (F.min("unit_cost") >= 0)
    cost = (sold.join(periods, ["shop_id", "sku"]).where(covers).groupBy(*product)
            .agg(F.when(agreed, F.min("unit_cost")).alias("cost")))
    return sold.join(cost, product, "left")


def restated_profit(orders: DataFrame, lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Settlement, cost of goods and profit per shop and day, at the unit costs valid on the day.

    Units without a valid cost add to `uncosted_qty`.
    """
    day = ["shop_id", "settlement_date"]
    goods = (units_at_cost(orders, lines, periods).groupBy(*day)
             .agg(sum0(F.col("cost") * F.col("quantity")).alias("cost_of_goods"),
                  sum0(F.when(F.col("cost").isNull(), F.col("quantity"))).alias("uncosted_qty")))
    paid = orders.groupBy(*day).agg(sum0("settlement").alias("settlement"))
    goods_cost = F.coalesce("cost_of_goods", F.lit(0))
    return paid.join(goods, day, "left").select(
        *day, "settlement", goods_cost.alias("cost_of_goods"), (F.col("settlement") - goods_cost).alias("profit"),
        F.coalesce("uncosted_qty", F.lit(0)).alias("uncosted_qty"))


def allocated_settlement(orders: DataFrame, lines: DataFrame, resolved_costs: DataFrame) -> DataFrame:
    """Settlement, cost of goods and profit per shop and SKU, each order's payout split over its lines.

    Lines share the payout by quantity (null and negative count 0), or evenly
    if no line has any. The payout of an order without lines, or of lines
    without a SKU, goes to the null SKU, so that a shop's rows add up to what
    it was paid. Order rows and lines are shuffled once, on the order.
    """
    order = ["shop_id", "order_id"]
    paid = orders.groupBy(*order).agg(sum0("settlement").alias("__paid"),
                                      F.count_if(F.col("settlement") > 0).alias("__completed"))
    same = Window.partitionBy(*order)
    weight = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    weighed = lines.select(*order, "sku", "quantity", weight.alias("__weight")).withColumns(
        {"__weights": F.sum("__weight").over(same), "__lines": F.count(F.lit(1)).over(same)})
    share = (F.when(F.col("__weights") > 0, _double("__weight") / _double("__weights"))
             .otherwise(F.lit(1.0) / F.coalesce("__lines", F.lit(1))))
    sold = (paid.join(weighed, order, "left").groupBy("shop_id", "sku")
            .agg(sum0(F.col("quantity") * F.col("__completed")).alias("completed_qty"),
                 F.sum(_double("__paid") * share).alias("allocated_settlement")))
    goods = F.coalesce("unit_cost", F.lit(0)) * F.col("completed_qty")
    return (sold.join(resolved_costs.select("shop_id", "sku", "unit_cost"), ["shop_id", "sku"], "left")
            .select("shop_id", "sku", "completed_qty", "allocated_settlement", goods.alias("cost_of_goods"),
                    (F.col("allocated_settlement") - goods).alias("profit")))
