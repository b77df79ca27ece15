"""Data checks and ledger queries equal their SQL statements on the scale tables and the odd rows."""

from __future__ import annotations

import pytest

from shopledger.plans import checks, checks_sql, ledger, ledger_sql
from tests.compare import assert_same_rows, duck

CASES = [
    (checks, checks_sql, "income_orders_without_lines", ()),
    (checks, checks_sql, "unsettled_order_lines", ()),
    (checks, checks_sql, "duplicate_order_exports", ()),
    (checks, checks_sql, "orders_in_several_files", ()),
    (checks, checks_sql, "invalid_unit_costs", ()),
    (checks, checks_sql, "missing_unit_costs", ()),
    (checks, checks_sql, "mixed_settlement_date_files", ()),
    (checks, checks_sql, "report_settlement_date", ()),
    (checks, checks_sql, "late_files", ()),
    (checks, checks_sql, "row_level_profile", ()),
    (checks, checks_sql, "negative_settlement_orders", ()),
    (checks, checks_sql, "sku_name_variants", ()),
    (checks, checks_sql, "returns_by_sku", ("return_rate",)),
    (ledger, ledger_sql, "ledger_duplicate_reports", ()),
    (ledger, ledger_sql, "export_rows", ("commission",)),
    (ledger, ledger_sql, "ledger_drift", ()),
    (ledger, ledger_sql, "ledger_append", ("commission",)),
    (ledger, ledger_sql, "ledger_upsert", ("commission",)),
]
IDS = [c[2] for c in CASES]


@pytest.mark.parametrize("module,sql_module,name,float_cols", CASES, ids=IDS)
def test_scale_tables(spark, sf001, module, sql_module, name, float_cols):
    df = getattr(module, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), getattr(sql_module, name.upper()), float_cols)


@pytest.mark.parametrize("module,sql_module,name,float_cols", CASES, ids=IDS)
def test_odd_rows(spark, odd, module, sql_module, name, float_cols):
    df = getattr(module, name)(spark, odd)
    assert_same_rows(df, duck(odd), getattr(sql_module, name.upper()), float_cols)
