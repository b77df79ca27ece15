"""Queries that follow orders, buyers, fees and profit over time, each as (spark, folder) -> DataFrame.

Those that write a side table put it into `out`, or into a new folder under
the session's shared folder.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import buyers, costs, exports, order_ids, payouts, trends
from shopledger.operators.detail import order_rows
from shopledger.plans.reports import Inputs
from shopledger.session import run_folder
from shopledger.sources import sinks


def _written(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write a table and read it back, so that what follows does not work it out again."""
    path = os.path.join(out, name)
    sinks.write_table(df, path)
    return sinks.read_back(df.sparkSession, path, df)


def order_detail_as_of_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """The order detail as it was known when each settlement file arrived, to reproduce past reports."""
    inp = Inputs(spark, folder)
    return exports.detail_as_of_settlement(order_rows(inp.income), inp.lines)


def corrected_profit_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily profit with every order counted once. The repeated order rows are written aside, each with the row that counts."""
    inp = Inputs(spark, folder)
    out = out or run_folder(spark, "corrected-profit")
    counted = _written(exports.counted_once(order_rows(inp.income)), out, "order_rows")
    repeats = counted.where("repeat").select(*exports.ORDER, "settlement_date", "settlement", "source_file", "source_row",
                                             F.col("counted.source_file").alias("counted_file"), F.col("counted.source_row").alias("counted_row"))
    sinks.write_table(repeats, os.path.join(out, "repeated_order_rows"))
    return exports.corrected_profit(counted, exports.lines_of_latest_export(inp.lines), costs.resolve_costs(inp.unit_costs))


def order_id_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Order lines that miss their payout by the spelling of their order id. Ambiguous ids are written aside with their candidates."""
    inp = Inputs(spark, folder)
    out = out or run_folder(spark, "order-id-repair")
    ids = _written(order_ids.order_ids(order_rows(inp.income), inp.lines).where("not paid or lines = 0"), out, "unmatched_ids")
    close = order_ids.one_character_apart(ids.where("not paid and size(paid_alike) = 0"), ids.where("paid and not lines_alike"))
    matched, aside = order_ids.repaired_ids(ids, _written(close, out, "close_ids"))
    sinks.write_table(aside, os.path.join(out, "ambiguous_ids"))
    return matched


def rolling_distinct_buyers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Different buyers of each shop in the 7, 30 and 90 days up to each settlement day.

    The daily sketches stay in `out`; `buyers.buyers_between` answers any other
    period from them.
    """
    inp = Inputs(spark, folder)
    daily = _written(buyers.daily_buyers(order_rows(inp.income), inp.lines), out or run_folder(spark, "daily-buyers"), "daily_buyers")
    return buyers.rolling_buyers(daily, (7, 30, 90))


def reorder_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a buyer orders again within a number of days, per shop."""
    inp = Inputs(spark, folder)
    return buyers.reorder_probability(order_rows(inp.income), inp.lines)


def profit_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Why each shop's profit changed from month to month: volume, price, fees, mix and unit costs."""
    inp = Inputs(spark, folder)
    return trends.profit_change(order_rows(inp.income), inp.lines, inp.unit_cost_periods)


def unusual_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a fee took an unusual share of a shop's revenue."""
    return trends.unusual_fees(order_rows(Inputs(spark, folder).income))


def payout_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which a shop was paid nothing."""
    return trends.payout_gaps(order_rows(Inputs(spark, folder).income))


def settlement_totals_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement totals per day, month and shop, and over all shops."""
    return trends.totals_at_all_levels(order_rows(Inputs(spark, folder).income))


def pending_payouts(spark: SparkSession, folder: str, out: str | None = None, as_of: datetime.date = datetime.date(2025, 6, 1)) -> DataFrame:
    """What each order not settled before `as_of` will probably pay out. Each shop's total is written aside."""
    inp = Inputs(spark, folder)
    out = out or run_folder(spark, "pending-payouts")
    expected = _written(payouts.expected_payouts(order_rows(inp.income), inp.lines, as_of), out, "expected_payouts")
    totals = expected.groupBy("shop_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("expected_settlement").alias("expected_settlement"))
    sinks.write_table(totals, os.path.join(out, "shop_totals"))
    return expected
