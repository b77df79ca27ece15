"""Analytic queries: exact ones against SQL, approximate ones against brute force, models held out."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shopledger.operators import analytics as ops, risk
from shopledger.plans import analytics, analytics_sql, reports, reports_sql
from shopledger.schema import APPROVED_RETURN
from tests.compare import assert_same_rows, duck
from tests.test_rules import income_df, lines_df


@pytest.mark.parametrize("module,sql,name,floats", [
    (reports, reports_sql, "formatted_figures", ()),
    (reports, reports_sql, "commission_rounding_allocation", ("commission",)),
    (analytics, analytics_sql, "export_overlap_groups", ()),
    (analytics, analytics_sql, "approx_top_skus", ()),
], ids=["formatted_figures", "commission_rounding_allocation", "export_overlap_groups", "approx_top_skus"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exact_against_sql(spark, request, module, sql, name, floats, which):
    folder = request.getfixturevalue(which)
    df = getattr(module, name)(spark, folder)
    assert_same_rows(df, duck(folder), getattr(sql, name.upper()), floats)


def test_whole_dong_commissions_add_up(spark, sf001):
    df = reports.commission_rounding_allocation(spark, sf001).toPandas()
    for _, g in df.groupby("shop_id"):
        total = sum(g["commission"])
        expected = math.floor(abs(total) + 0.5) * (1 if total >= 0 else -1)
        assert abs(g["commission_dong"].sum() - expected) == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_buyers_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    approx = analytics.approx_distinct_buyers(spark, folder)
    exact = (reports.Inputs(spark, folder).detail()
             .groupBy("shop_id", "settlement_date").agg(F.count_distinct("buyer").alias("exact")))
    rows = approx.join(exact, ["shop_id", "settlement_date"], "full").collect()
    assert rows and all(r["buyers"] is not None and r["exact"] is not None for r in rows)
    small = [r for r in rows if r["exact"] <= 1]
    assert all(r["buyers"] == r["exact"] for r in small)
    big = [r for r in rows if r["exact"] > 1]
    ok = sum(abs(r["buyers"] - r["exact"]) <= 0.05 * r["exact"] for r in big)
    assert ok >= 0.95 * len(big)


def test_settlement_quantiles_are_values_within_one_percent_rank(spark, sf001):
    q = {r["shop_id"]: r for r in analytics.approx_settlement_quantiles(spark, sf001).collect()}
    values = (reports.Inputs(spark, sf001).orders().where("settlement IS NOT NULL")
              .groupBy("shop_id").agg(F.sort_array(F.collect_list("settlement")).alias("v")).collect())
    assert len(q) == len(values)
    for r in values:
        v = r["v"]
        n = len(v)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            got = q[r["shop_id"]][col]
            assert got in v
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_return_risk_beats_chance_on_held_out_lines(spark, sf001):
    scored = analytics.return_risk_scores(spark, sf001)
    assert scored.where("p_return < 0 OR p_return > 1").count() == 0
    assert risk.area_under_roc(scored) >= 0.60


def test_return_risk_scores_every_line_of_late_orders(spark, sf001):
    inp = reports.Inputs(spark, sf001)
    late = inp.orders().where("settlement_date >= DATE'2025-06-01'").select("shop_id", "order_id").distinct()
    expected = inp.lines.join(late, ["shop_id", "order_id"], "left_semi").count()
    assert analytics.return_risk_model(spark, sf001).count() == expected


def test_return_risk_joins_lines_and_orders_once(spark, tmp_path):
    days = [dt.date(2025, 5, 1 + i) if i < 20 else dt.date(2025, 6, i - 19) for i in range(40)]
    income_df(spark, [{"order_id": str(i), "source_row": i, "row_level": "Order", "settlement_date": d, "product_price": 9, "settlement": 9}
                      for i, d in [*enumerate(days), (0, days[30])]]).write.parquet(str(tmp_path / "settlement_rows.parquet"))
    lines_df(spark, [{"order_id": str(i), "sku": ("kept", "returned")[i % 2], "quantity": 1, "return_status": APPROVED_RETURN if i % 2 else None}
                     for i in range(44)]).write.parquet(str(tmp_path / "order_lines.parquet"))
    scored = analytics.return_risk_scores(spark, str(tmp_path))
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()
    found = {int(r["order_id"]): r["p_return"] for r in scored.collect()}
    assert sorted(found) == [0, *range(20, 40)]
    assert max(p for i, p in found.items() if i % 2 == 0) < min(p for i, p in found.items() if i % 2)


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, sf001):
    history = ops.daily_totals(reports.Inputs(spark, sf001).orders())
    cutoff = history.agg(F.max("settlement_date")).first()[0]
    train = history.where(F.col("settlement_date") <= F.date_sub(F.lit(cutoff), 14))
    fc = ops.forecast_settlement(train, horizon=14)
    assert fc.groupBy("shop_id").count().where("count <> 14").count() == 0
    actual = history.where(F.col("settlement_date") > F.date_sub(F.lit(cutoff), 14))
    j = fc.join(actual.withColumnRenamed("settlement_date", "forecast_date"), ["shop_id", "forecast_date"], "left")
    j = j.withColumn("actual", F.coalesce("settlement", F.lit(0)))
    flat = train.groupBy("shop_id").agg((F.sum("settlement") / F.countDistinct("settlement_date")).alias("flat"))
    e = j.join(flat, "shop_id").agg(F.sum(F.abs(F.col("predicted_settlement") - F.col("actual"))).alias("model"),
                                    F.sum(F.abs(F.col("flat") - F.col("actual"))).alias("flat")).first()
    assert e["model"] < e["flat"]


def test_forecast_of_a_short_steady_history(spark):
    history = spark.range(14).selectExpr("1L AS shop_id", "date_add(DATE'2025-01-01', CAST(id AS INT)) AS settlement_date",
                                         "100L AS settlement")
    assert {round(r["predicted_settlement"], 6) for r in ops.forecast_settlement(history).collect()} == {100.0}
