"""Workbook ingest: exact round trips of the Parquet exports through .xlsx files."""

from __future__ import annotations

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from shopledger.sources import tables, workbook
from tests.xlsx import write_xlsx

INCOME_BY_COLUMN = {v: k for k, v in workbook.INCOME_HEADERS.items()}
ORDER_BY_COLUMN = {v: k for k, v in workbook.ORDER_HEADERS.items()}


def _cell(v):
    if v is None:
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _headers(columns, names):
    out = []
    for i, c in enumerate(columns):
        h = names[c]
        if i == 0:
            h = f"  {h} "  # padded header, as exports sometimes carry
        if i == 1:
            h = unicodedata.normalize("NFD", h)
        out.append(h)
    return out + ["Ghi chú"]


@pytest.fixture(scope="module")
def shop_files(spark, sf0001):
    income = tables.settlement_rows(spark, sf0001)
    shop = income.groupBy("shop_id").count().orderBy(F.desc("count")).first()["shop_id"]
    return shop, income.where(F.col("shop_id") == shop)


def test_income_workbooks_round_trip(spark, shop_files, tmp_path):
    shop, income = shop_files
    columns = list(workbook.INCOME_HEADERS.values())
    files = [r["source_file"] for r in income.select("source_file").distinct().limit(3).collect()]
    expected = income.where(F.col("source_file").isin(files))
    for n, f in enumerate(files):
        rows = expected.where(F.col("source_file") == f).orderBy("source_row").collect()
        body = [[_cell(r[c]) for c in columns] + [f"note {r['source_row']}"] for r in rows]
        write_xlsx(os.path.join(tmp_path, f"{f}.xlsx"),
                   {"Summary": [["x"]], workbook.INCOME_SHEET: [_headers(columns, INCOME_BY_COLUMN)] + body},
                   shared=n % 2 == 0)
    got = workbook.read_income_workbooks(spark, str(tmp_path), shop)
    keep = ["source_file", "source_row", *columns]
    want = expected.withColumn("source_file", F.concat("source_file", F.lit(".xlsx"))).select(*keep)
    assert got.select(*keep).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*keep)).count() == 0
    assert got.where(F.col("income_extra")["Ghi chú"].isNull()).count() == 0


def test_order_workbooks_round_trip(spark, sf0001, shop_files, tmp_path):
    shop, _ = shop_files
    lines = tables.order_lines(spark, sf0001).where(F.col("shop_id") == shop)
    columns = list(workbook.ORDER_HEADERS.values())
    files = [r[0] for r in lines.select("line_source_file").distinct().limit(2).collect()]
    expected = lines.where(F.col("line_source_file").isin(files))
    for f in files:
        rows = expected.where(F.col("line_source_file") == f).collect()
        body = [[_cell(r[c]) for c in columns] + [None] for r in rows]
        write_xlsx(os.path.join(tmp_path, f"{f}.xlsx"), {"orders": [_headers(columns, ORDER_BY_COLUMN)] + body})
    got = workbook.read_order_workbooks(spark, str(tmp_path), shop)
    keep = ["line_source_file", *columns]
    want = expected.withColumn("line_source_file", F.concat("line_source_file", F.lit(".xlsx"))).select(*keep)
    assert got.select(*keep).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*keep)).count() == 0


def test_missing_header_names_the_file(spark, tmp_path):
    header = [h for h in workbook.ORDER_HEADERS if h != "Số lượng"]
    write_xlsx(os.path.join(tmp_path, "bad.xlsx"), {"orders": [header, ["A"] * len(header)]})
    with pytest.raises(Exception, match="Số lượng"):
        workbook.read_order_workbooks(spark, str(tmp_path), 1).collect()


def test_serial_and_day_first_dates(spark, tmp_path):
    header = list(workbook.INCOME_HEADERS)
    rows = [header,
            ["Order", "A", None, None, "2025-03-01 10:00", 45726, None, None, 100, 90] + [0] * 18,
            ["Order", "B", None, None, "2025-03-01 10:00", "10/03/2025", None, None, 100.0, 90] + [0] * 18]
    write_xlsx(os.path.join(tmp_path, "d.xlsx"), {workbook.INCOME_SHEET: rows})
    got = {r["order_id"]: r for r in workbook.read_income_workbooks(spark, str(tmp_path), 7).collect()}
    assert str(got["A"]["settlement_date"]) == "2025-03-10"
    assert str(got["B"]["settlement_date"]) == "2025-03-10"
    assert got["B"]["product_price"] == 100 and got["A"]["shop_id"] == 7
