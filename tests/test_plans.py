"""Physical plans over the real tables: filters reach the scans, columns are pruned, no Python in the path."""

from __future__ import annotations

from shopledger.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_order_row_filter_is_pushed_and_columns_pruned(spark, sf0001):
    text = _formatted(reports.sku_ledger(spark, sf0001))
    assert "EqualTo(row_level,Order)" in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert scans and all("tax_id" not in s and "personal_income_tax" not in s for s in scans)


def test_report_queries_stay_in_the_jvm(spark, sf0001):
    for name in ("daily_profit_and_loss", "sku_commission", "status_distribution", "daily_top_buyers",
                 "fee_breakdown", "order_date_range"):
        text = _plan(getattr(reports, name)(spark, sf0001))
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)
