"""Reports from uploaded workbooks. All workbooks here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shopledger.__main__ import main
from shopledger.plans import ledger as ledger_plan, workbooks
from shopledger.schema import REPORT_UPLOADS, UNIT_COSTS
from shopledger.sources import sinks, workbook
from tests.xlsx import NumberCell, write_xlsx

NOW = dt.datetime(2025, 7, 2, 9, 0)
INCOME = [c for c, name in workbook.INCOME_HEADERS.items() if name not in workbook.OPTIONAL_INCOME_COLUMNS]


def _income(*rows):
    """Settlement sheet rows from (row_level, order_id, settlement_date, price, settlement, vat)."""
    names = ("row_level", "order_id", "settlement_date", "product_price", "settlement", "vat")
    return [INCOME] + [[dict(zip(names, r)).get(workbook.INCOME_HEADERS[h]) for h in INCOME] for r in rows]


def _orders(*rows):
    """Order sheet rows from (order_id, sku, quantity)."""
    names = ("order_id", "sku", "quantity")
    return [list(workbook.ORDER_HEADERS)] + [[dict(zip(names, r)).get(c) for c in workbook.ORDER_HEADERS.values()] for r in rows]


@pytest.fixture
def files(tmp_path):
    def write(name, sheets):
        path = os.path.join(tmp_path, name)
        write_xlsx(path, sheets)
        return path

    income = write("income.xlsx", {"Summary": [["x"]], workbook.INCOME_SHEET: _income(
        ("Điều chỉnh", None, "2025-07-03", 0, -5, 0),
        ("Order", "007", "2025-07-01", 100.0, "80", -1),
        ("Order", "008", "2025-07-02", 50, 0, None),
        ("Order", "009", "2025-07-02", 50, "1,234 đ", None))})
    orders = write("orders.xlsx", {"orders": _orders(("007", "A", 2), ("007", "B", 1), ("008", "A", 4), ("007", "A", 12.7))})
    return income, orders


@pytest.fixture
def unit_costs(spark):
    return spark.createDataFrame([(1, "A", 10, NOW)], UNIT_COSTS)


def _bytes(path):
    with open(path, "rb") as f:
        return f.read()


def test_each_upload_is_reported_once(spark, files, unit_costs, tmp_path):
    income, orders = map(_bytes, files)
    no_quantity = os.path.join(tmp_path, "no_quantity.xlsx")
    write_xlsx(no_quantity, {"orders": [[h for h in workbook.ORDER_HEADERS if h != "Số lượng"]]})
    uploads = spark.createDataFrame([
        (1, 1, 10.0, NOW, "i", income, "o", orders),
        (2, 1, None, NOW, "i", income, "o", orders),
        (3, 1, None, NOW, "i", income[:200], "o", orders),
        (4, 1, None, NOW, "i", income, "o", None),
        (5, 1, None, NOW, "i", income, "o", _bytes(no_quantity)),
    ], REPORT_UPLOADS)
    out, ledger = os.path.join(tmp_path, "out"), os.path.join(tmp_path, "ledger")
    workbooks.report_uploads(uploads.where("upload_id <> 2"), unit_costs, out, ledger)
    workbooks.report_uploads(uploads, unit_costs, out, ledger)
    rows = {r["upload_id"]: r for r in ledger_plan.read_ledger(spark, ledger).collect()}
    assert sorted(rows) == [1, 2] and ledger_plan.read_ledger(spark, ledger).count() == 2
    r = rows[1]
    assert (r["settlement_date"], r["revenue"], r["settlement"], r["vat"]) == (dt.date(2025, 7, 1), 150, 80, -1)
    # Two units of A are completed; A and B each carry the order's 80, and only A has a cost.
    assert (r["cost_of_goods"], r["profit"], r["commission"]) == (20, 60, pytest.approx(3.0))
    assert rows[2]["commission"] == pytest.approx(60 * 0.5 * 0.07)
    rejected = {r["upload_id"]: r["reason"] for r in spark.read.parquet(f"{out}/rejected_uploads").collect()}
    assert sorted(rejected) == [3, 4, 5] and "Số lượng" in rejected[5]
    aside = {(r["upload_id"], r["kind"], r["order_id"], r["reason"]) for r in spark.read.parquet(f"{out}/rejected_rows").collect()}
    assert aside == {(u, kind, order, f"no whole number in {column}") for u in (1, 2)
                     for kind, order, column in (("income", "009", "settlement"), ("orders", "007", "quantity"))}


def test_no_uploads(spark, unit_costs, tmp_path):
    out, ledger = os.path.join(tmp_path, "out"), os.path.join(tmp_path, "ledger")
    workbooks.report_uploads(spark.createDataFrame([], REPORT_UPLOADS), unit_costs, out, ledger)
    assert spark.read.parquet(f"{out}/settlement_rows").count() == 0


def test_command_reports_two_files(spark, files, unit_costs, tmp_path):
    costs, ledger = os.path.join(tmp_path, "costs"), os.path.join(tmp_path, "ledger")
    unit_costs.write.parquet(costs)
    for _ in range(2):
        main(["workbook", "--income", files[0], "--orders", files[1], "--shop", "1", "--costs", costs, "--rate", "10",
              "--out", os.path.join(tmp_path, "out"), "--ledger", ledger])
    row, = ledger_plan.read_ledger(spark, ledger).collect()
    assert row["shop_id"] == 1 and row["profit"] == 60 and row["commission"] == pytest.approx(3.0)


def test_files_name_unreadable_amounts(spark, files):
    rows = workbook.read_income_workbooks(spark, files[0], 1).where("size(unreadable) > 0").collect()
    assert [(r["order_id"], r["settlement"], r["unreadable"]) for r in rows] == [("009", None, ["settlement"])]


def test_malformed_number_cells_set_only_their_rows_aside(spark, files, unit_costs, tmp_path):
    broken = os.path.join(tmp_path, "broken.xlsx")
    write_xlsx(broken, {workbook.INCOME_SHEET: _income(
        ("Order", "007", "2025-07-01", 100, NumberCell("abc"), 0), ("Order", "007", "2025-07-01", NumberCell(" "), 5, 0),
        ("Order", "007", "2025-07-01", 100, NumberCell("1E999999999"), 0), ("Order", "007", "2025-07-01", 1, NumberCell("NaN"), 0),
        ("Order", "007", "2025-07-01", 100, 60, 0))})
    income, orders = map(_bytes, files)
    uploads = spark.createDataFrame([(1, 1, None, NOW, "i", _bytes(broken), "o", orders),
                                     (2, 1, None, NOW, "i", income, "o", orders)], REPORT_UPLOADS)
    out, ledger = os.path.join(tmp_path, "out"), os.path.join(tmp_path, "ledger")
    workbooks.report_uploads(uploads, unit_costs, out, ledger)
    assert {r["upload_id"]: r["settlement"] for r in ledger_plan.read_ledger(spark, ledger).collect()} == {1: 60, 2: 80}
    aside = spark.read.parquet(f"{out}/rejected_rows").where("upload_id = 1 and kind = 'income'")
    assert {r["source_row"]: r["reason"].split()[-1] for r in aside.collect()} == {
        0: "settlement", 1: "product_price", 2: "settlement", 3: "settlement"}


def test_uploads_hidden_by_a_stopped_merge_are_not_reported_again(spark, files, unit_costs, tmp_path, monkeypatch):
    uploads = spark.createDataFrame([(1, 1, None, NOW, "i", _bytes(files[0]), "o", _bytes(files[1]))], REPORT_UPLOADS)
    out, ledger = os.path.join(tmp_path, "out"), os.path.join(tmp_path, "ledger")
    workbooks.report_uploads(uploads, unit_costs, out, ledger)

    def stop(df, path, partition_by):
        # The stop comes after the old partition is gone and before the new one is there.
        day = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/settlement_date=2025-07-01")
        day.getFileSystem(spark._jsc.hadoopConfiguration()).delete(day, True)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(sinks, "overwrite_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            sinks.swap_in_partitions(spark, ledger_plan.read_ledger(spark, ledger), ledger, ledger_plan.PARTITION)
    assert ledger_plan.read_ledger(spark, ledger).count() == 0
    workbooks.report_uploads(uploads, unit_costs, out, ledger)
    assert [r["upload_id"] for r in ledger_plan.read_ledger(spark, ledger).collect()] == [1]
