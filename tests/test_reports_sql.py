"""Every report query equals its SQL statement, on the scale tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from shopledger.plans import reports, reports_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("order_income", ()),
    ("normalize_status", ()),
    ("order_detail", ()),
    ("settlement_summary", ()),
    ("sku_product_report", ()),
    ("sku_ledger", ()),
    ("daily_sku_ledger", ()),
    ("sku_cost", ()),
    ("sku_margin_report", ("margin_ratio",)),
    ("profit_and_loss", ("commission",)),
    ("daily_profit_and_loss", ("commission",)),
    ("monthly_profit_and_loss", ("commission",)),
    ("sku_commission", ("settlement_share", "commission")),
    ("daily_sku_commission", ("settlement_share", "commission")),
    ("status_distribution", ("percent",)),
    ("daily_status_distribution", ("percent",)),
    ("province_distribution", ("percent",)),
    ("daily_province_distribution", ("percent",)),
    ("top_buyers", ()),
    ("daily_top_buyers", ()),
    ("buyer_order_counts", ()),
    ("repeat_buyers", ("repeat_share",)),
    ("sku_sales_mix", ("percent",)),
    ("daily_sku_sales_mix", ("percent",)),
    ("fee_breakdown", ()),
    ("daily_fee_breakdown", ()),
    ("fee_reconciliation", ()),
    ("fanout_gap", ()),
    ("sku_catalog", ()),
    ("unit_cost_table", ()),
    ("order_date_range", ()),
    ("file_order_date_range", ()),
    ("settlement_lag_stats", ("mean_lag",)),
    ("shop_profit_ranking", ()),
    ("monthly_fee_rates", ("rate",)),
    ("sku_monthly_margin", ("margin_ratio",)),
    ("historical_cost_restatement", ()),
    ("buyer_cohort_retention", ("retention",)),
    ("sku_settlement_allocation", ("allocated_settlement", "profit")),
    ("sku_pairs_bought_together", ("lift",)),
]


@pytest.mark.parametrize("name,float_cols", CASES, ids=[c[0] for c in CASES])
def test_scale_tables(spark, sf001, name, float_cols):
    df = getattr(reports, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), getattr(reports_sql, name.upper()), float_cols)


@pytest.mark.parametrize("name,float_cols", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, float_cols):
    df = getattr(reports, name)(spark, odd)
    assert_same_rows(df, duck(odd), getattr(reports_sql, name.upper()), float_cols)
