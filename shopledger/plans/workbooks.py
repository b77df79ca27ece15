"""From uploaded workbooks to reports: land their rows, and report each upload once in the ledger.

Every run writes its tables under `<table>/run_id=<run>`, so runs never touch
each other's files. An upload counts as reported once the ledger has its row,
which also names the run whose tables hold its details; a run that stopped
earlier leaves tables that no ledger row names, and the next run reports its
uploads again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import costs, detail as det, finance, sku
from shopledger.plans import ledger as ledger_plan
from shopledger.plans.reports import Inputs
from shopledger.schema import ORDER_LINES, PNL_COLUMNS, REPORT_UPLOADS, SETTLEMENT_ROWS
from shopledger.session import run_folder
from shopledger.sources import sinks, workbook

REPORT = ("upload_id", "shop_id")
LANDED_COLUMNS = ("upload_id", "kind", "source_row", "order_id", "row_level", "order_date", "settlement_date",
                  "product_price", "settlement", "vat", "personal_income_tax", "order_status", "sku", "quantity",
                  "return_status", "returned_qty")


def _write_run(df: DataFrame, out: str, name: str, run_id: str) -> DataFrame:
    """Write this run's part of a table and read it back."""
    path = os.path.join(out, name, f"run_id={run_id}")
    sinks.write_table(df, path)
    return sinks.read_back(df.sparkSession, path, df)


def land_uploads(uploads: DataFrame, out: str, run_id: str) -> tuple[DataFrame, DataFrame]:
    """Write the uploads' settlement rows and order lines, and return both with their `upload_id`.

    Uploads that cannot be read are set aside whole in `rejected_uploads`, and
    rows with an amount or quantity that is no whole number in
    `rejected_rows`, as text and with the reason. Workbooks are decoded once.
    """
    cells = _write_run(workbook.upload_cells(uploads), out, "workbook_cells", run_id)
    _write_run(cells.where(F.col("problem").isNotNull())
               .select("upload_id", "shop_id", "uploaded_at", "income_file", "orders_file", F.col("problem").alias("reason")),
               out, "rejected_uploads", run_id)
    unreadable = F.when(F.col("kind") == "income", workbook.unreadable_numbers(workbook.INCOME_NUMBERS)).when(
        F.col("kind") == "orders", workbook.unreadable_numbers(workbook.LINE_NUMBERS))
    cells = cells.where(F.col("problem").isNull()).withColumn("__unreadable", unreadable)
    _write_run(cells.where(F.size("__unreadable") > 0)
               .withColumn("reason", F.concat(F.lit("no whole number in "), F.array_join("__unreadable", ", ")))
               .drop("problem", "__unreadable"), out, "rejected_rows", run_id)
    good = cells.where(F.size("__unreadable") == 0)
    income = good.where("kind = 'income'").select("upload_id", *workbook.shaped(
        SETTLEMENT_ROWS, workbook.INCOME_NUMBERS, source_file=F.col("income_file"), landed_at=F.col("uploaded_at")))
    lines = good.where("kind = 'orders'").select("upload_id", "source_row", *workbook.shaped(
        ORDER_LINES, workbook.LINE_NUMBERS, line_source_file=F.col("orders_file"), landed_at=F.col("uploaded_at")))
    return _write_run(income, out, "settlement_rows", run_id), _write_run(lines, out, "order_lines", run_id)


def report_uploads(uploads: DataFrame, unit_costs: DataFrame, out: str, ledger: str) -> None:
    """Report every upload that the ledger does not have yet, and append one row for each.

    An upload's order rows are joined to its own order lines; its detail and
    costed SKU ledger are written as tables. Money comes from the order rows,
    and commission uses the upload's own percent. The row's settlement date
    is that of its first order row. An upload without order rows gets none.
    """
    spark, run_id = uploads.sparkSession, ledger_plan.new_run_id()
    ledger_plan.finish_merges(spark, ledger)
    if sinks.table_exists(spark, ledger):
        reported = ledger_plan.read_ledger(spark, ledger).where(F.col("upload_id").isNotNull()).select("upload_id")
        uploads = uploads.join(reported, "upload_id", "left_anti")
    income, lines = land_uploads(uploads, out, run_id)
    orders = det.order_income(income)
    narrow = orders.select(*REPORT, "source_row", "order_id", "settlement_date", "product_price", "settlement")
    detail = _write_run(det.order_detail(narrow, lines, within="upload_id"), out, "order_detail", run_id)
    costed = _write_run(costs.with_costs(sku.sku_ledger(detail, REPORT), costs.resolve_costs(unit_costs)),
                        out, "sku_ledger", run_id)
    dates = orders.groupBy(*REPORT).agg(F.min_by("settlement_date", "source_row").alias("settlement_date"))
    pnl = finance.profit_and_loss(orders, costed, REPORT, uploads.select("upload_id", "commission_rate"))
    ledger_plan.append_to_ledger(pnl.join(dates, list(REPORT)), ledger, run_id)


def upload_of_files(spark: SparkSession, income: str, orders: str, shop_id: int, rate: float | None = None) -> DataFrame:
    """Two workbook files as one upload. Its id comes from their bytes, so the same files are reported once."""
    def file(path: str, kind: str) -> DataFrame:
        return spark.read.format("binaryFile").load(path).select(
            F.lit(shop_id).alias("shop_id"), F.element_at(F.split("path", "/"), -1).alias(f"{kind}_file"),
            F.col("content").alias(f"{kind}_workbook"))

    upload = file(income, "income").join(file(orders, "orders"), "shop_id").withColumns({
        "upload_id": F.xxhash64("shop_id", "income_workbook", "orders_workbook"),
        "commission_rate": F.lit(rate), "uploaded_at": F.localtimestamp()})
    return upload.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_UPLOADS.fields])


# ---- queries ----------------------------------------------------------------------------------------

def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all readable uploads, of both kinds, as landed."""
    income, lines = land_uploads(Inputs(spark, folder).uploads, run_folder(spark, "workbook-ingest"), ledger_plan.new_run_id())
    both = income.withColumn("kind", F.lit("income")).unionByName(lines.withColumn("kind", F.lit("orders")),
                                                                  allowMissingColumns=True)
    return both.select(*LANDED_COLUMNS)


def workbook_report_job(spark: SparkSession, folder: str, out: str | None = None, ledger: str | None = None) -> DataFrame:
    """The ledger after reporting every upload; a new one starts from the earlier ledger rows.

    Runs may share `out` and `ledger` (default: a folder in `out`).
    """
    inp = Inputs(spark, folder)
    out = out or run_folder(spark, "workbook-report")
    ledger = ledger or os.path.join(out, "ledger")
    ledger_plan.begin_ledger(inp.ledger, ledger)
    report_uploads(inp.uploads, inp.unit_costs, out, ledger)
    return ledger_plan.read_ledger(spark, ledger).select("upload_id", "shop_id", "settlement_date", *PNL_COLUMNS)
