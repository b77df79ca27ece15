"""Properties of the report figures over generated exports (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopledger.operators import costs, detail as det, finance, sku
from shopledger.schema import APPROVED_RETURN, FEE_COLUMNS, ORDER_LINES, SETTLEMENT_ROWS, UNIT_COSTS

DAILY = ("shop_id", "settlement_date")
SKUS = ["A", "B", "C", "D"]

order_row = st.fixed_dictionaries({
    "order": st.integers(0, 7),
    "day": st.integers(0, 2),
    "price": st.integers(0, 1000),
    "settlement": st.one_of(st.none(), st.integers(-200, 1000)),
    "vat": st.one_of(st.none(), st.integers(-50, 0)),
})
line = st.fixed_dictionaries({
    "order": st.integers(0, 9),
    "sku": st.one_of(st.none(), st.sampled_from(SKUS)),
    "qty": st.one_of(st.none(), st.integers(0, 5)),
    "approved": st.booleans(),
    "returned": st.one_of(st.none(), st.integers(0, 2)),
})
cost = st.fixed_dictionaries({"sku": st.sampled_from(SKUS), "unit_cost": st.one_of(st.none(), st.integers(-5, 50))})

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def build(spark, orders, lines, cost_rows):
    base = {f.name: None for f in SETTLEMENT_ROWS.fields}
    base.update({c: 0 for c in FEE_COLUMNS})
    income = spark.createDataFrame([{
        **base, "shop_id": 1, "source_file": f"f{o['day']}", "source_row": i, "row_level": "Order",
        "order_id": f"o{o['order']}", "settlement_date": dt.date(2025, 3, 1 + o["day"]),
        "product_price": o["price"], "settlement": o["settlement"], "vat": o["vat"],
        "landed_at": dt.datetime(2025, 3, 5)} for i, o in enumerate(orders)], SETTLEMENT_ROWS)
    lb = {f.name: None for f in ORDER_LINES.fields}
    lines_df = spark.createDataFrame([{
        **lb, "shop_id": 1, "line_source_file": "w", "order_id": f"o{x['order']}", "sku": x["sku"],
        "quantity": x["qty"], "return_status": APPROVED_RETURN if x["approved"] else None,
        "returned_qty": x["returned"], "landed_at": dt.datetime(2025, 3, 5)} for x in lines], ORDER_LINES)
    costs_df = spark.createDataFrame([{"shop_id": 1, "updated_at": dt.datetime(2025, 1, 1), **c} for c in cost_rows],
                                     UNIT_COSTS)
    return det.order_income(income), lines_df, costs_df


def report(orders, lines, cost_rows, by):
    costed = costs.with_costs(sku.sku_ledger(det.order_detail(orders, lines), by), costs.resolve_costs(cost_rows))
    return costed, finance.profit_and_loss(orders, costed, by), finance.sku_commission(orders, costed, by)


@pytest.mark.filterwarnings("ignore")
@SETTINGS
@given(orders=st.lists(order_row, min_size=1, max_size=8), lines=st.lists(line, max_size=10),
       cost_rows=st.lists(cost, max_size=6))
def test_report_identities(spark, orders, lines, cost_rows):
    o, ln, c = build(spark, orders, lines, cost_rows)
    _, pnl, comm = report(o, ln, c, DAILY)
    p = {(r["settlement_date"]): r for r in pnl.collect()}
    for r in p.values():
        assert r["revenue"] - r["settlement"] == r["platform_fees"]
        assert r["settlement"] - r["cost_of_goods"] == r["profit"]
    by_day: dict = {}
    for r in comm.collect():
        s = by_day.setdefault(r["settlement_date"], {"share": 0.0, "commission": 0.0, "positive": False})
        s["share"] += r["settlement_share"]
        s["commission"] += r["commission"]
        s["positive"] = s["positive"] or r["settlement_share"] != 0.0
    for day, s in by_day.items():
        assert s["share"] == pytest.approx(1.0 if s["positive"] else 0.0)
        assert s["commission"] == pytest.approx(p[day]["commission"], rel=1e-9, abs=1e-6)


@pytest.mark.filterwarnings("ignore")
@SETTINGS
@given(orders=st.lists(order_row, min_size=1, max_size=8), lines=st.lists(line, max_size=10),
       cost_rows=st.lists(cost, max_size=6))
def test_daily_run_equals_one_run_per_day_and_ignores_partitioning(spark, orders, lines, cost_rows):
    o, ln, c = build(spark, orders, lines, cost_rows)
    _, daily, _ = report(o, ln, c, DAILY)
    together = sorted(tuple(r) for r in daily.collect())
    apart = []
    for day in {r["settlement_date"] for r in o.select("settlement_date").collect()}:
        one = o.where(F.col("settlement_date") == F.lit(day))
        _, pnl, _ = report(one, ln, c, ("shop_id",))
        apart += [(r["shop_id"], day, *list(r)[1:]) for r in pnl.collect()]
    assert together == sorted(apart)
    _, spread, _ = report(o.repartition(5), ln.repartition(3), c, DAILY)
    assert sorted(tuple(r) for r in spread.collect()) == together
