"""Data checks over a folder of exports, run before a report is trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import costs, quality, sku
from shopledger.plans.reports import Inputs


def income_orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows whose order has no line in the order export."""
    inp = Inputs(spark, folder)
    return quality.income_orders_without_lines(inp.orders(), inp.lines)


def unsettled_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in the order export with no order-level settlement row yet."""
    inp = Inputs(spark, folder)
    return quality.unsettled_order_lines(inp.lines, inp.orders())


def duplicate_order_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose order-level settlement row appears more than once."""
    return quality.duplicate_order_exports(Inputs(spark, folder).orders())


def orders_in_several_files(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines appear in more than one order-export file."""
    return quality.orders_in_several_files(Inputs(spark, folder).lines)


def invalid_unit_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-cost rows that cannot be used, with the reason."""
    return costs.invalid_unit_costs(Inputs(spark, folder).unit_costs)


def missing_unit_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Sold SKUs without a unit-cost row, with the units costed at zero."""
    inp = Inputs(spark, folder)
    return costs.missing_unit_costs(inp.lines, inp.unit_costs)


def mixed_settlement_date_files(spark: SparkSession, folder: str) -> DataFrame:
    """Income files whose rows carry more than one settlement date."""
    return quality.mixed_settlement_date_files(Inputs(spark, folder).income)


def report_settlement_date(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement date of each income file's report: the date on its first order row."""
    return quality.report_settlement_date(Inputs(spark, folder).income)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Income files that landed five or more days after the payout day they cover."""
    return quality.late_files(Inputs(spark, folder).income, 5)


def row_level_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement rows per exact row_level value, exposing variants that are not order rows."""
    return quality.row_level_profile(Inputs(spark, folder).income)


def negative_settlement_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows paid out zero or less."""
    return quality.negative_settlement_orders(Inputs(spark, folder).orders())


def sku_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs listed under more than one product name."""
    return sku.sku_name_variants(Inputs(spark, folder).lines)


def returns_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Approved returns per shop and SKU from the order lines, with return rate."""
    return sku.returns_by_sku(Inputs(spark, folder).lines)
