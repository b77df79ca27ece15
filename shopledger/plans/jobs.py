"""End-to-end batch jobs: landing the exports, writing report tables, filling the ledger.

Each job writes its outputs under one output folder and returns its main
result read back from what it wrote. Expensive intermediates (the order
detail) are written once as a table and every side output is computed from
that table, which cuts the lineage: a lost executor re-reads the table
instead of re-running the join.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions import parse_order_time
from shopledger.operators import breakdowns, costs, detail as det, finance, sku
from shopledger.plans import ledger as ledger_plan
from shopledger.plans.reports import DAILY, Inputs
from shopledger.session import run_folder
from shopledger.sources import sinks

REPORT = ("source_file", "shop_id")
INCOME_COLUMNS = ("source_file", "source_row", "shop_id", "row_level", "order_id", "order_ts", "settlement_date",
                  "product_price", "settlement")
LINE_COLUMNS = ("shop_id", "line_source_file", "order_id", "order_status", "status", "sku", "quantity",
                "return_status", "returned_qty", "province", "buyer")
# What a report's order detail keeps of an order row. Fees are summed over the order rows, never over the detail.
DETAIL_ORDER_COLUMNS = ("source_file", "source_row", "shop_id", "order_id", "settlement_date", "product_price", "settlement")
REPORT_PNL_COLUMNS = ("source_file", "shop_id", "settlement_date", "revenue", "settlement", "platform_fees", "vat",
                      "personal_income_tax", "cost_of_goods", "profit", "commission")


# ---- landing ------------------------------------------------------------------------------------------

def split_order_dates(income: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Income rows with `order_ts` parsed, and the rows whose order date cannot be read.

    Rows without an order date (adjustments) are kept with a null time. The
    quarantine rows carry a `reason`. Repeated (source_file, source_row) rows
    are copies of one workbook row and are kept once.
    """
    parsed = income.withColumn("order_ts", parse_order_time("order_date"))
    bad = F.col("order_date").isNotNull() & F.col("order_ts").isNull()
    good = parsed.where(~bad).dropDuplicates(["source_file", "source_row"])
    quarantine = parsed.where(bad).withColumn("reason", F.lit("order_date is not 'YYYY-MM-DD HH:MM' "
                                                               "or 'DD/MM/YYYY HH:MM'"))
    return good, quarantine


def land_income(income: DataFrame, out: str) -> DataFrame:
    """Write typed income rows partitioned by settlement date, and the quarantine beside them."""
    good, quarantine = split_order_dates(income)
    sinks.write_table(good, os.path.join(out, "income"), ("settlement_date",))
    sinks.write_table(quarantine, os.path.join(out, "income_quarantine"))
    return sinks.read_back(income.sparkSession, os.path.join(out, "income"), good)


def repeated_orders(lines: DataFrame) -> DataFrame:
    """(shop_id, order_id) of the orders found in two or more export files, by one aggregate over order and file."""
    return (lines.groupBy("shop_id", "order_id")
            .agg(F.min("line_source_file").alias("__lo"), F.max("line_source_file").alias("__hi"))
            .where(F.col("__lo") != F.col("__hi"))
            .select("shop_id", "order_id"))


def split_repeated_orders(lines: DataFrame, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Order lines with `status`, minus the orders found in two or more export files (quarantined).

    `repeated` are these orders, if they are known already. They are removed
    by an anti-join, so no order's lines are gathered.
    """
    lines = det.normalize_status(lines)
    repeated = repeated_orders(lines) if repeated is None else repeated
    keys = ["shop_id", "order_id"]
    return lines.join(repeated, keys, "left_anti"), lines.join(repeated, keys, "left_semi")


def land_order_lines(lines: DataFrame, out: str) -> DataFrame:
    """Write the accepted order lines partitioned by shop, and the quarantined ones beside them.

    The repeated orders are written first, as a table of their own: both
    outputs need them, and Spark then knows how few they are and sends them
    to the lines instead of shuffling all lines to them.
    """
    repeated = repeated_orders(lines)
    sinks.write_table(repeated, os.path.join(out, "repeated_orders"))
    good, quarantine = split_repeated_orders(lines, sinks.read_back(lines.sparkSession, os.path.join(out, "repeated_orders"), repeated))
    sinks.write_table(good, os.path.join(out, "order_lines"), ("shop_id",))
    sinks.write_table(quarantine.withColumn("reason", F.lit("order exported in several files")),
                      os.path.join(out, "order_lines_quarantine"))
    return sinks.read_back(lines.sparkSession, os.path.join(out, "order_lines"), good)


def income_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed income rows with parsed order time; unreadable dates are quarantined."""
    landed = land_income(Inputs(spark, folder).income, run_folder(spark, "income-ingest"))
    return landed.select(*INCOME_COLUMNS)


def order_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order lines with status; orders exported in several files are quarantined."""
    landed = land_order_lines(Inputs(spark, folder).lines, run_folder(spark, "order-lines-ingest"))
    return landed.select(*LINE_COLUMNS)


# ---- per-file reports -----------------------------------------------------------------------------------

def report_dates(orders: DataFrame) -> DataFrame:
    """Each income file's report date: the settlement date of its first order row."""
    return (orders.groupBy(*REPORT)
            .agg(F.min_by("settlement_date", "source_row").alias("report_date")))


def write_report_tables(orders: DataFrame, lines: DataFrame, unit_costs: DataFrame, out: str,
                        by: Sequence[str] = REPORT) -> tuple[DataFrame, DataFrame]:
    """Write the order detail and the costed SKU ledger of each report, by shop and report date.

    Only the partitions of the reports in `orders` are replaced, so earlier
    reports of other days stay. Returns both tables read back.
    """
    spark = orders.sparkSession
    # The report date is attached to the order rows, before the detail join,
    # so only the (smaller) order rows meet the per-file dates table.
    dated = det.join_on_keys(orders.select(*DETAIL_ORDER_COLUMNS), report_dates(orders), REPORT, "left")
    detail = det.order_detail(dated.withColumnRenamed("report_date", "report_settlement_date"), lines)
    part = ("shop_id", "report_settlement_date")
    detail_path, ledger_path = os.path.join(out, "order_detail"), os.path.join(out, "sku_ledger")
    sinks.overwrite_partitions(detail, detail_path, part)
    written = sinks.read_back(spark, detail_path, detail)
    costed = costs.with_costs(sku.sku_ledger(written, (*by, "report_settlement_date")),
                              costs.resolve_costs(unit_costs))
    sinks.overwrite_partitions(costed, ledger_path, part)
    return written, sinks.read_back(spark, ledger_path, costed)


def report_tables_write(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's costed SKU ledger, written by shop and date and read back."""
    inp = Inputs(spark, folder)
    _, costed = write_report_tables(inp.orders(), inp.lines, inp.unit_costs, run_folder(spark, "report-tables"))
    return costed.select(
        "source_file", "shop_id", "sku", "completed_qty", "returned_qty", "sku_settlement", "unit_cost",
        "total_cost")


def settlement_report_job(spark: SparkSession, folder: str, out: str | None = None, ledger: str | None = None,
                          rate: float | None = None) -> DataFrame:
    """The whole report of every income workbook, as one job.

    Validates both exports against their schemas, quarantines unreadable order
    dates, writes each report's order detail and SKU ledger, computes one
    profit-and-loss row per workbook at its shop's rate, and appends those
    rows to the ledger (keyed by the report's settlement date). Figures use
    all order rows of the workbook; quarantined rows are kept aside for
    review, not dropped from the money.

    Runs may share `out` and `ledger` (default: a folder in `out`). A run
    replaces the report tables of its own shops and days and leaves the
    others; its quarantine lies under its run id. Every run appends its rows
    to the ledger, so a day reported twice has two rows there, the later one
    standing. `rate` is a commission percent for all shops, in place of their
    own.
    """
    run_id = ledger_plan.new_run_id()
    out = out or run_folder(spark, "settlement-report")
    inp = Inputs(spark, folder)
    _, quarantine = split_order_dates(inp.income)
    sinks.append(quarantine.withColumn("run_id", F.lit(run_id)), os.path.join(out, "income_quarantine"), ("run_id",))
    orders = inp.orders()
    _, costed = write_report_tables(orders, inp.lines, inp.unit_costs, out)
    costed = costed.drop("report_settlement_date")
    pnl = finance.profit_and_loss(orders, costed, REPORT, inp.shop_rates() if rate is None else rate)
    pnl = det.join_on_keys(pnl, report_dates(orders), REPORT, "left").withColumnRenamed("report_date",
                                                                                          "settlement_date")
    pnl = pnl.select(*REPORT_PNL_COLUMNS)
    pnl_path = os.path.join(out, "profit_and_loss", run_id)
    sinks.write_table(pnl, pnl_path)
    written = sinks.read_back(spark, pnl_path, pnl)
    ledger_plan.append_to_ledger(written.drop("source_file"), ledger or os.path.join(out, "ledger"), run_id)
    return written.select(*REPORT_PNL_COLUMNS)


# ---- all shops, every day -----------------------------------------------------------------------------

def all_shops_daily_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every shop's daily profit and loss with its side tables, in one job.

    The order detail is written once (partitioned by settlement date) and
    the SKU ledger, breakdowns and profit and loss are all computed from that
    table. Invalid unit-cost rows are written to a quarantine table.
    """
    out = out or run_folder(spark, "all-shops-daily")
    inp = Inputs(spark, folder)
    orders = inp.orders()
    sinks.write_table(costs.invalid_unit_costs(inp.unit_costs), os.path.join(out, "unit_cost_quarantine"))
    detail = det.order_detail(orders.select(*DETAIL_ORDER_COLUMNS), inp.lines)
    sinks.write_table(detail, os.path.join(out, "order_detail"), ("settlement_date",))
    detail = sinks.read_back(spark, os.path.join(out, "order_detail"), detail)

    costed = costs.with_costs(sku.sku_ledger(detail, DAILY), costs.resolve_costs(inp.unit_costs))
    sinks.write_table(costed, os.path.join(out, "sku_ledger"), ("settlement_date",))
    costed = sinks.read_back(spark, os.path.join(out, "sku_ledger"), costed)
    side = {
        "status_distribution": breakdowns.status_distribution(detail, DAILY),
        "province_distribution": breakdowns.province_distribution(detail, DAILY),
        "buyer_order_counts": breakdowns.buyer_order_counts(detail, DAILY),
        "top_buyers": breakdowns.top_buyers(detail, DAILY, 10),
        "fee_breakdown": finance.fee_breakdown(orders, DAILY),
    }
    for name, df in side.items():
        sinks.write_table(df, os.path.join(out, name), ("settlement_date",))
    pnl_path = os.path.join(out, "profit_and_loss")
    pnl = finance.profit_and_loss(orders, costed, DAILY, inp.shop_rates())
    sinks.write_table(pnl, pnl_path, ("settlement_date",))
    return sinks.read_back(spark, pnl_path, pnl).select(
        "shop_id", "settlement_date", "revenue", "settlement", "platform_fees", "vat", "personal_income_tax",
        "cost_of_goods", "profit", "commission")

