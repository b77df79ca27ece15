"""What changed from one day or month to the next: profit, fees, payouts, and totals at every level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import sum0
from shopledger.operators.finance import units_at_cost
from shopledger.schema import FEE_COLUMNS

# A fee is judged against this many earlier days.
USUAL_DAYS = 28
# It is unusual beyond this many times its usual distance from the median, and at least one percent of revenue.
SPREADS = 5
LEAST_CHANGE = 10_000


def totals_at_all_levels(orders: DataFrame) -> DataFrame:
    """Revenue, settlement, fees and distinct orders per day, month and shop, and over all shops.

    An order is marked where it is first seen on a day, in a month and in its
    shop, so that distinct orders become sums: the levels are added up from one
    row per shop and day, and order rows are shuffled once.
    """
    month = F.trunc("settlement_date", "month")
    per_order = orders.groupBy("shop_id", "order_id", "settlement_date").agg(
        sum0("product_price").alias("revenue"), sum0("settlement").alias("settlement"))
    # Rows without an order id are one row per shop and day by now.
    order, has_id = Window.partitionBy("shop_id", "order_id").orderBy("settlement_date"), F.col("order_id").isNotNull()
    previous = F.lag("settlement_date").over(order)
    daily = (per_order.select("shop_id", "settlement_date", "revenue", "settlement", has_id.alias("day"),
                              (has_id & (previous.isNull() | (F.trunc(previous, "month") < month))).alias("month_"),
                              (has_id & previous.isNull()).alias("shop"))
             .groupBy("shop_id", "settlement_date", month.alias("month"))
             .agg(F.sum("revenue").alias("revenue"), F.sum("settlement").alias("settlement"),
                  *(F.count_if(c).alias(c) for c in ("day", "month_", "shop"))))
    keys = [F.col(c) for c in ("shop_id", "month", "settlement_date")]
    # The keys that a level leaves out set a bit each: 0 for days, 1 for months, 3 for shops, 7 for all.
    level = F.grouping_id()
    totals = daily.groupingSets([keys, keys[:2], keys[:1], []], *keys).agg(
        level.alias("__level"), F.sum("revenue").alias("revenue"), F.sum("settlement").alias("settlement"),
        *(F.sum(c).alias(c) for c in ("day", "month_", "shop")))
    is_day, is_month = F.col("__level") == 0, F.col("__level") == 1
    name = F.when(is_day, "day").when(is_month, "month").when(F.col("__level") == 3, "shop").otherwise("all")
    return totals.select(
        name.alias("level"), "shop_id", "month", "settlement_date", "revenue", "settlement",
        (F.col("revenue") - F.col("settlement")).alias("platform_fees"),
        F.when(is_day, F.col("day")).when(is_month, F.col("month_")).otherwise(F.col("shop")).alias("orders"))


def payout_gaps(orders: DataFrame) -> DataFrame:
    """(shop_id, gap_start, gap_end, days, is_open): unbroken runs of days on which a shop was paid nothing.

    Looks from a shop's first payout to the last settlement day of any shop;
    a run that lasts until then is open.
    """
    last = orders.agg(F.max("settlement_date")).scalar()
    paid = orders.where("settlement > 0 and settlement_date is not null").select("shop_id", "settlement_date").distinct()
    later = F.lead("settlement_date").over(Window.partitionBy("shop_id").orderBy("settlement_date"))
    runs = paid.select("shop_id", F.date_add("settlement_date", 1).alias("gap_start"), later.alias("__next"), last.alias("__last"))
    runs = runs.select("shop_id", "gap_start", F.coalesce(F.date_sub("__next", 1), "__last").alias("gap_end"), F.col("__next").isNull().alias("is_open"))
    days = F.date_diff("gap_end", "gap_start") + 1
    return runs.withColumn("days", days).where("days > 0").select("shop_id", "gap_start", "gap_end", "days", "is_open")


def _median(values: Column) -> Column:
    """The middle of an array of `USUAL_DAYS` numbers, the mean of the two middle ones."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(USUAL_DAYS // 2 - 1)) + F.get(ordered, F.lit(USUAL_DAYS // 2))) / F.lit(2.0)


def unusual_fees(orders: DataFrame) -> DataFrame:
    """(shop_id, settlement_date, fee_type, rate, usual_rate, spread): fees that left their usual share of a shop's revenue.

    Rates are per million of revenue. A day is judged against the shop's 28
    days with revenue before it: by the median rate and the median distance
    from it, which single odd days do not move.
    """
    daily = (orders.groupBy("shop_id", "settlement_date")
             .agg(sum0("product_price").alias("__revenue"), *[sum0(c).alias(c) for c in FEE_COLUMNS]).where("__revenue > 0"))
    # Rounded in whole numbers, halves away from 0. Decimals keep the product from overflowing.
    whole = "cast({} as decimal(38, 0))"
    rates = [F.expr(f"sign({c}) * ((2000000 * {whole.format(f'abs({c})')} + __revenue) div (2 * {whole.format('__revenue')}))").cast("long").alias(c)
             for c in FEE_COLUMNS]
    long = (daily.select("shop_id", "settlement_date", *rates)
            .unpivot(["shop_id", "settlement_date"], list(FEE_COLUMNS), "fee_type", "rate"))
    before = Window.partitionBy("shop_id", "fee_type").orderBy("settlement_date").rowsBetween(-USUAL_DAYS, -1)
    judged = long.withColumn("__before", F.collect_list("rate").over(before)).where(F.size("__before") == USUAL_DAYS)
    # Each median gets a lambda's name and then a row's columns; otherwise Spark would sort again for every use of it.
    usual = F.transform(F.array("__before"), lambda rates: F.struct(rates.alias("rates"), _median(rates).alias("usual_rate")))
    usual = F.transform(usual, lambda u: F.struct(
        u["usual_rate"].alias("usual_rate"), _median(F.transform(u["rates"], lambda r: F.abs(r - u["usual_rate"]))).alias("spread")))
    return (judged.select("shop_id", "settlement_date", "fee_type", "rate", F.inline(usual))
            .where(F.abs(F.col("rate") - F.col("usual_rate")) > F.greatest(SPREADS * F.col("spread"), F.lit(float(LEAST_CHANGE)))))


def profit_change(orders: DataFrame, lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Each shop's profit per month, its change from the month before, and that change split into five causes.

    volume: more or fewer units at last month's profit per unit. price: revenue
    per unit, at last month's payout share. fees: the payout share. mix: dearer
    or cheaper products among the units. cost: other unit costs of the same
    products. The five add up to the change. Months that follow one without
    revenue or units are left out.
    """
    month, shop = F.trunc("settlement_date", "month"), Window.partitionBy("shop_id").orderBy("month")
    sold = (units_at_cost(orders, lines.where("quantity > 0"), periods).groupBy("shop_id", month.alias("month"), "sku")
            .agg(F.sum("quantity").alias("u"), sum0(F.col("cost") * F.col("quantity")).alias("c")))
    product = Window.partitionBy("shop_id", "sku").orderBy("month")
    known = F.lag("month").over(product) == F.add_months("month", -1)
    unit_cost = F.when(known, F.lag("c").over(product) / F.lag("u").over(product)).otherwise(F.col("c") / F.col("u"))
    goods = (sold.withColumn("k", F.col("u") * unit_cost).groupBy("shop_id", "month")
             .agg(F.sum("u").alias("u"), F.sum("c").alias("c"), F.sum("k").alias("k")))
    paid = orders.groupBy("shop_id", month.alias("month")).agg(sum0("product_price").alias("r"), sum0("settlement").alias("s"))
    both = paid.join(goods, ["shop_id", "month"], "left").fillna(0, ["u", "c", "k"])
    both = both.withColumns({f"{x}0": F.lag(x).over(shop) for x in ("r", "s", "u", "c")} | {"__before": F.lag("month").over(shop)})
    r, s, u, c, k, r0, s0, u0, c0 = map(F.col, ("r", "s", "u", "c", "k", "r0", "s0", "u0", "c0"))
    # Ratios come first: the product of two months' money can be more than a long holds.
    units, payout = u / u0, s0 / r0
    return (both.where((F.col("__before") == F.add_months("month", -1)) & (r0 > 0) & (u0 > 0))
            .select("shop_id", "month", (s - c).alias("profit"), (s - c - s0 + c0).alias("change"), ((s0 - c0) * (units - 1)).alias("volume"),
                    ((r - r0 * units) * payout).alias("price"), (s - r * payout).alias("fees"), (c0 * units - k).alias("mix"), (k - c).alias("cost")))
