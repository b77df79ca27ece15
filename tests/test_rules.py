"""Business rules on small hand-built exports (all rows below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopledger.functions import parse_order_time
from shopledger.operators import breakdowns, costs, detail as det, finance, ledger, quality, sku
from shopledger.plans import jobs, reports
from shopledger.schema import APPROVED_RETURN, FEE_COLUMNS, ORDER_LINES, SETTLEMENT_ROWS, UNIT_COSTS

SHOP = ("shop_id",)
COMPLETED, CANCELLED, DELIVERED = "Hoàn thành", "Đã hủy", "Đơn hàng đã đến User"
RECEIVED = "Người mua xác nhận đã nhận được hàng"
D = dt.date


def income_df(spark, rows):
    base = {f.name: None for f in SETTLEMENT_ROWS.fields}
    base.update({c: 0 for c in FEE_COLUMNS})
    base.update({"shop_id": 1, "source_file": "f1", "landed_at": dt.datetime(2025, 3, 12, 8, 0)})
    return spark.createDataFrame([{**base, **r} for r in rows], SETTLEMENT_ROWS)


def lines_df(spark, rows):
    base = {f.name: None for f in ORDER_LINES.fields}
    base.update({"shop_id": 1, "line_source_file": "l1", "landed_at": dt.datetime(2025, 3, 12, 9, 0)})
    return spark.createDataFrame([{**base, **r} for r in rows], ORDER_LINES)


def costs_df(spark, rows):
    return spark.createDataFrame(
        [{"shop_id": 1, "updated_at": dt.datetime(2025, 1, 1), **r} for r in rows], UNIT_COSTS)


@pytest.fixture(scope="module")
def golden(spark):
    def o(i, level, oid, odate, sdate, price, settle, fixed, ret, vat, pit):
        return {"source_row": i, "row_level": level, "order_id": oid, "order_date": odate, "settlement_date": sdate,
                "product_price": price, "settlement": settle, "fixed_fee": fixed, "return_shipping": ret,
                "vat": vat, "personal_income_tax": pit}
    income = income_df(spark, [
        o(0, "Order", "001A", "2025-03-01 10:00", D(2025, 3, 10), 200000, 170000, -27000, 0, -2000, -1000),
        o(1, "Sku", "001A", "2025-02-27 10:00", D(2025, 3, 10), 120000, 102000, -18000, 0, 0, 0),
        o(2, "Order", "002B", "2025-03-02 10:00", D(2025, 3, 10), 100000, 85000, -13500, 0, -1000, -500),
        o(3, "Order", "003C", "2025-03-03 10:00", D(2025, 3, 11), 0, -15000, 0, -15000, 0, 0),
        o(4, "Order", "004D", "2025-03-04 10:00", D(2025, 3, 9), 50000, 45000, -4000, None, None, None),
        o(5, "Order", "005E", "2025-03-05 10:00", D(2025, 3, 10), 80000, 70000, -8800, 0, -800, -400),
    ])

    def ln(oid, s, name, q, status, rs, rq, prov, buyer):
        return {"order_id": oid, "sku": s, "product_name": name, "quantity": q, "order_status": status,
                "return_status": rs, "returned_qty": rq, "province": prov, "buyer": buyer}
    lines = lines_df(spark, [
        ln("001A", "TEA", "Green tea", 2, COMPLETED, None, 0, "Hà Nội", "an"),
        ln("001A", "CUP", "Cup", 1, COMPLETED, None, 0, "Hà Nội", "an"),
        ln("002B", "TEA", "Green tea", 3, RECEIVED + " (1)", APPROVED_RETURN, 1, "Đà Nẵng", "binh"),
        ln("003C", "CUP", "Cup", 1, CANCELLED, APPROVED_RETURN, 1, "Hà Nội", "an"),
        ln("005E", None, "Gift", 4, COMPLETED, None, None, None, "chi"),
        ln("009Z", "POT", "Pot", 1, COMPLETED, None, 0, "Huế", "dung"),
    ])
    unit_costs = costs_df(spark, [{"sku": "TEA", "unit_cost": 20000}, {"sku": "CUP", "unit_cost": 0},
                                  {"sku": "POT", "unit_cost": 50000}])
    orders = det.order_income(income)
    detail = det.order_detail(orders, lines)
    costed = costs.with_costs(sku.sku_ledger(detail), costs.resolve_costs(unit_costs))
    return {"income": income, "lines": lines, "costs": unit_costs, "orders": orders, "detail": detail,
            "costed": costed}


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_golden_date_range_uses_every_row_level(golden):
    r = quality.order_date_range(golden["income"]).first()
    assert (r["first_order_date"], r["last_order_date"]) == (D(2025, 2, 27), D(2025, 3, 5))


def test_golden_detail_keeps_orders_without_lines_and_drops_lines_without_orders(golden):
    d = golden["detail"]
    assert d.count() == 6
    assert d.where("order_id = '004D' AND sku IS NULL AND quantity IS NULL").count() == 1
    assert d.where("order_id = '009Z'").count() == 0


def test_golden_summary_and_report_date(golden):
    s = finance.settlement_summary(golden["orders"]).first()
    assert (s["revenue"], s["settlement"], s["platform_fees"], s["vat"], s["personal_income_tax"]) == \
        (430000, 355000, 75000, -3800, -1900)
    r = quality.report_settlement_date(golden["income"]).first()
    assert r["settlement_date"] == D(2025, 3, 10)


def test_golden_sku_ledger_cost_share_and_commission(golden):
    c = by_key(finance.sku_commission(golden["orders"], golden["costed"]), "sku")
    assert set(c) == {"CUP", "TEA"}
    assert (c["CUP"]["completed_qty"], c["CUP"]["returned_qty"], c["CUP"]["sku_settlement"]) == (1, 1, 155000)
    assert (c["TEA"]["completed_qty"], c["TEA"]["returned_qty"], c["TEA"]["sku_settlement"]) == (5, 1, 255000)
    assert c["TEA"]["total_cost"] == 100000 and c["CUP"]["total_cost"] == 0
    assert c["CUP"]["settlement_share"] == pytest.approx(0.378049, abs=1e-6)
    assert c["TEA"]["settlement_share"] == pytest.approx(0.621951, abs=1e-6)
    assert c["CUP"]["commission"] == 0.0
    assert c["TEA"]["commission"] == pytest.approx(11101.829268, abs=1e-6)


def test_golden_profit_and_loss(golden):
    p = finance.profit_and_loss(golden["orders"], golden["costed"]).first()
    assert (p["cost_of_goods"], p["profit"]) == (100000, 255000)
    assert p["commission"] == pytest.approx(11101.829268, abs=1e-6)


def test_golden_fan_out_overstates_settlement(golden):
    g = quality.fanout_gap(golden["orders"], golden["detail"]).first()
    assert (g["true_settlement"], g["sku_settlement_total"]) == (355000, 410000)


def test_golden_sku_product_report_keeps_null_groups(golden):
    rows = {(r["sku"], r["product_name"]): (r["quantity"], r["orders"], r["revenue"], r["settlement"])
            for r in sku.sku_product_report(golden["detail"]).collect()}
    assert rows == {("CUP", "Cup"): (2, 2, 200000, 155000), ("TEA", "Green tea"): (5, 2, 300000, 255000),
                    (None, "Gift"): (4, 1, 80000, 70000), (None, None): (0, 1, 50000, 45000)}


def test_golden_breakdowns(golden):
    st = by_key(breakdowns.status_distribution(golden["detail"]), "status")
    assert {k: (v["orders"], v["percent"]) for k, v in st.items()} == \
        {COMPLETED: (2, 50.0), CANCELLED: (1, 25.0), DELIVERED: (1, 25.0)}
    mix = by_key(sku.sku_sales_mix(sku.sku_ledger(golden["detail"])), "sku")
    assert mix["CUP"]["percent"] == pytest.approx(16.666667, abs=1e-6)
    assert mix["TEA"]["percent"] == pytest.approx(83.333333, abs=1e-6)
    prov = by_key(breakdowns.province_distribution(golden["detail"]), "province")
    assert {k: v["orders"] for k, v in prov.items()} == {"Hà Nội": 2, "Đà Nẵng": 1}
    top = [(r["buyer"], r["orders"]) for r in breakdowns.top_buyers(golden["detail"]).orderBy("rank").collect()]
    assert top == [("an", 2), ("binh", 1), ("chi", 1)]


def test_golden_fees_do_not_reconcile_with_platform_fees(golden):
    fees = {r["fee_type"]: r["amount"] for r in finance.fee_breakdown(golden["orders"]).collect()}
    assert fees == {"return_shipping": -15000, "fixed_fee": -53300, "vat": -3800, "personal_income_tax": -1900}
    assert sum(fees.values()) == -74000


def test_repeated_order_row_doubles_money_not_distinct_orders(spark):
    income = income_df(spark, [
        {"source_row": 0, "row_level": "Order", "order_id": "A", "settlement_date": D(2025, 3, 1),
         "product_price": 100, "settlement": 90},
        {"source_row": 0, "source_file": "f2", "row_level": "Order", "order_id": "A",
         "settlement_date": D(2025, 3, 1), "product_price": 100, "settlement": 90}])
    lines = lines_df(spark, [{"order_id": "A", "sku": "S", "quantity": 2, "order_status": COMPLETED}])
    orders = det.order_income(income)
    d = det.order_detail(orders, lines)
    assert finance.settlement_summary(orders).first()["revenue"] == 200
    assert sku.sku_ledger(d).first()["completed_qty"] == 4
    assert breakdowns.status_distribution(d).first()["orders"] == 1


def test_null_order_ids_match_each_other_and_count_no_order(spark):
    income = income_df(spark, [{"source_row": 0, "row_level": "Order", "order_id": None,
                                "settlement_date": D(2025, 3, 1), "product_price": 10, "settlement": 5}])
    lines = lines_df(spark, [{"order_id": None, "sku": "S", "quantity": 1, "order_status": COMPLETED}])
    d = det.order_detail(det.order_income(income), lines)
    assert d.where("sku = 'S'").count() == 1
    status = breakdowns.status_distribution(d).first()
    assert status["orders"] == 0 and status["percent"] is None


def test_approved_return_without_quantity_adds_nothing(spark):
    income = income_df(spark, [{"source_row": 0, "row_level": "Order", "order_id": "A",
                                "settlement_date": D(2025, 3, 1), "product_price": 10, "settlement": 5}])
    lines = lines_df(spark, [{"order_id": "A", "sku": "S", "quantity": 1, "return_status": APPROVED_RETURN,
                              "returned_qty": None}])
    assert sku.sku_ledger(det.order_detail(det.order_income(income), lines)).first()["returned_qty"] == 0


def test_cost_above_settlement_gives_negative_profit_and_commission(spark):
    income = income_df(spark, [{"source_row": 0, "row_level": "Order", "order_id": "A",
                                "settlement_date": D(2025, 3, 1), "product_price": 100, "settlement": 50}])
    lines = lines_df(spark, [{"order_id": "A", "sku": "S", "quantity": 2}])
    orders = det.order_income(income)
    costed = costs.with_costs(sku.sku_ledger(det.order_detail(orders, lines)),
                              costs.resolve_costs(costs_df(spark, [{"sku": "S", "unit_cost": 100}])))
    p = finance.profit_and_loss(orders, costed).first()
    assert p["profit"] == -150 and p["commission"] == pytest.approx(-150 * 0.07)


def test_non_positive_sku_settlement_gives_zero_shares(spark):
    income = income_df(spark, [{"source_row": 0, "row_level": "Order", "order_id": "A",
                                "settlement_date": D(2025, 3, 1), "product_price": 0, "settlement": -10}])
    lines = lines_df(spark, [{"order_id": "A", "sku": "S", "quantity": 1}])
    orders = det.order_income(income)
    costed = costs.with_costs(sku.sku_ledger(det.order_detail(orders, lines)),
                              costs.resolve_costs(costs_df(spark, [{"sku": "S", "unit_cost": 5}])))
    c = finance.sku_commission(orders, costed).first()
    assert (c["settlement_share"], c["commission"]) == (0.0, 0.0)
    assert finance.profit_and_loss(orders, costed).first()["commission"] == 0.0


def test_report_date_is_first_order_row_even_after_other_rows(spark):
    income = income_df(spark, [
        {"source_row": 0, "row_level": "Điều chỉnh", "settlement_date": D(2025, 3, 9), "product_price": 0},
        {"source_row": 1, "row_level": "Order", "order_id": "A", "settlement_date": D(2025, 3, 10),
         "product_price": 1},
        {"source_row": 2, "row_level": "Order", "order_id": "B", "settlement_date": D(2025, 3, 8),
         "product_price": 1}])
    r = quality.report_settlement_date(income).first()
    assert (r["settlement_date"], r["n_dates"]) == (D(2025, 3, 10), 3)


def test_status_percent_rounds_ties_to_even(spark):
    def order(i):
        return {"source_row": i, "row_level": "Order", "order_id": f"O{i}", "settlement_date": D(2025, 3, 1),
                "product_price": 1, "settlement": 1}
    income = income_df(spark, [order(i) for i in range(16)])
    statuses = ["X"] + ["Y"] * 15
    lines = lines_df(spark, [{"order_id": f"O{i}", "order_status": s} for i, s in enumerate(statuses)])
    st = by_key(breakdowns.status_distribution(det.order_detail(det.order_income(income), lines)), "status")
    assert st["X"]["percent"] == 6.2 and st["X"]["percent_label"] == "6%"
    lines8 = lines_df(spark, [{"order_id": f"O{i}", "order_status": "X" if i == 0 else "Y"} for i in range(8)])
    st8 = by_key(breakdowns.status_distribution(det.order_detail(det.order_income(income), lines8)), "status")
    assert st8["X"]["percent"] == 12.5 and st8["X"]["percent_label"] == "12%"


def test_one_order_with_two_statuses_counts_under_both(spark):
    income = income_df(spark, [{"source_row": 0, "row_level": "Order", "order_id": "A",
                                "settlement_date": D(2025, 3, 1), "product_price": 1, "settlement": 1}])
    lines = lines_df(spark, [{"order_id": "A", "order_status": COMPLETED},
                             {"order_id": "A", "order_status": CANCELLED}])
    st = by_key(breakdowns.status_distribution(det.order_detail(det.order_income(income), lines)), "status")
    assert st[COMPLETED]["percent"] == 50.0 and st[CANCELLED]["percent"] == 50.0


def test_mis_cased_row_levels_are_not_order_rows(spark):
    income = income_df(spark, [{"source_row": i, "row_level": lvl, "order_id": str(i), "product_price": 1}
                               for i, lvl in enumerate(["Order", " Order", "Order ", "order", "ORDER", "Sku"])])
    assert det.order_income(income).count() == 1
    prof = quality.row_level_profile(income).where("is_order_row").collect()
    assert [r["row_level"] for r in prof] == ["Order"]


def test_order_date_layouts(spark):
    texts = ["2025-01-05 10:07", "31/12/2024 20:35", "2025-02-30 10:00", "N/A", "00/00/0000", " 2025-01-05 10:07",
             "2025-01-05 24:10", None]
    df = spark.createDataFrame([(t,) for t in texts], "order_date string")
    got = [r[0] for r in df.select(parse_order_time("order_date")).collect()]
    assert got == [dt.datetime(2025, 1, 5, 10, 7), dt.datetime(2024, 12, 31, 20, 35), None, None, None, None,
                   None, None]


def test_unreadable_dates_are_quarantined_and_copies_kept_once(spark):
    income = income_df(spark, [
        {"source_row": 0, "row_level": "Order", "order_id": "A", "order_date": "2025-01-05 10:07",
         "product_price": 1},
        {"source_row": 0, "row_level": "Order", "order_id": "A", "order_date": "2025-01-05 10:07",
         "product_price": 1},
        {"source_row": 1, "row_level": "Order", "order_id": "B", "order_date": "??", "product_price": 1},
        {"source_row": 2, "row_level": "Điều chỉnh", "order_date": None, "product_price": 0}])
    good, quarantine = jobs.split_order_dates(income)
    assert sorted(r["source_row"] for r in good.collect()) == [0, 2]
    assert [r["source_row"] for r in quarantine.collect()] == [1]


def test_orders_in_two_export_files_are_rejected(spark):
    lines = lines_df(spark, [{"order_id": "A", "line_source_file": "w1"}, {"order_id": "A", "line_source_file": "w2"},
                             {"order_id": "B", "line_source_file": "w1"}])
    good, quarantine = jobs.split_repeated_orders(lines)
    assert [r["order_id"] for r in good.collect()] == ["B"]
    assert quarantine.count() == 2


def test_landing_order_lines_does_not_shuffle_them_to_the_repeated_orders(spark, tmp_path, monkeypatch):
    lines = lines_df(spark, [{"order_id": o, "line_source_file": f} for o, f in (("A", "w1"), ("A", "w2"), ("B", "w1"), (None, "w1"), (None, "w2"))])
    plans, write = {}, jobs.sinks.write_table

    def noted(df, path, partition_by=()):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, partition_by)

    monkeypatch.setattr(jobs.sinks, "write_table", noted)
    landed = jobs.land_order_lines(lines, str(tmp_path / "landed"))
    assert sorted(str(r["order_id"]) for r in landed.collect()) == ["B", "None", "None"]
    assert [r["order_id"] for r in spark.read.parquet(str(tmp_path / "landed/order_lines_quarantine")).collect()] == ["A", "A"]
    assert all("BroadcastHashJoin" in plans[t] and "Exchange hashpartitioning" not in plans[t] for t in ("order_lines", "order_lines_quarantine"))


def test_ids_and_skus_stay_text(spark):
    income = income_df(spark, [{"source_row": 0, "row_level": "Order", "order_id": "000123",
                                "settlement_date": D(2025, 3, 1), "product_price": 1, "settlement": 1}])
    lines = lines_df(spark, [{"order_id": "000123", "sku": "NA", "quantity": 1}])
    r = sku.sku_ledger(det.order_detail(det.order_income(income), lines)).first()
    assert r["sku"] == "NA" and r["completed_qty"] == 1


def test_cost_rows_resolution(spark):
    c = costs_df(spark, [{"sku": "OK", "unit_cost": 5}, {"sku": "OK", "unit_cost": 5},
                         {"sku": "NEG", "unit_cost": -1}, {"sku": "NUL", "unit_cost": None},
                         {"sku": "TWO", "unit_cost": 1}, {"sku": "TWO", "unit_cost": 2}])
    lines = lines_df(spark, [{"order_id": "A", "sku": s} for s in ("OK", "NEG", "NUL", "TWO", "NEW")])
    table = {r["sku"]: (r["unit_cost"], r["source"]) for r in costs.unit_cost_table(lines, c).collect()}
    assert table == {"OK": (5, "given"), "NEG": (0, "invalid"), "NUL": (0, "invalid"), "TWO": (0, "invalid"),
                     "NEW": (0, "missing")}
    reasons = sorted((r["sku"], r["reason"]) for r in costs.invalid_unit_costs(c).collect())
    assert reasons == [("NEG", "negative"), ("NUL", "null"), ("TWO", "conflict"), ("TWO", "conflict")]


def test_rate_outside_percent_range_is_rejected(golden):
    with pytest.raises(ValueError):
        finance.profit_and_loss(golden["orders"], golden["costed"], rate=120.0)


def test_no_completed_units_gives_null_mix_and_no_lines_gives_profit_equal_settlement(spark):
    income = income_df(spark, [{"source_row": 0, "row_level": "Order", "order_id": "A",
                                "settlement_date": D(2025, 3, 1), "product_price": 10, "settlement": 0}])
    lines = lines_df(spark, [{"order_id": "A", "sku": "S", "quantity": 1}])
    orders = det.order_income(income)
    assert sku.sku_sales_mix(sku.sku_ledger(det.order_detail(orders, lines))).first()["percent"] is None
    no_lines = lines_df(spark, [{"order_id": "Z", "sku": "S", "quantity": 1}])
    costed = costs.with_costs(sku.sku_ledger(det.order_detail(orders, no_lines)),
                              costs.resolve_costs(costs_df(spark, [])))
    assert costed.count() == 0
    p = finance.profit_and_loss(orders, costed).first()
    assert (p["profit"], p["cost_of_goods"], p["commission"]) == (p["settlement"], 0, 0.0)


def test_export_cleaning(spark):
    df = spark.createDataFrame([("it's", None, D(2025, 1, 3), dt.datetime(2025, 1, 3, 8, 15), None)],
                               "name string, note string, day date, at timestamp_ntz, n bigint")
    r = ledger.clean_for_export(df).first()
    assert (r["name"], r["note"], r["day"], r["at"], r["n"]) == ("it''s", "", "2025-01-03", "2025-01-03 08:15:00",
                                                                  None)


def test_money_labels(spark):
    df = spark.createDataFrame([(1234500, -987654.5, 0)], "a bigint, b double, c bigint")
    from shopledger.functions import money_label
    r = df.select(money_label("a"), money_label("b", integral=False), money_label("c")).first()
    assert tuple(r) == ("1,234,500 ₫", "-987,654 ₫", "0 ₫")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_and_no_cartesian_product(golden):
    plans = [finance.sku_commission(golden["orders"], golden["costed"]),
             breakdowns.top_buyers(golden["detail"]), breakdowns.status_distribution(golden["detail"]),
             finance.profit_and_loss(golden["orders"], golden["costed"])]
    for df in plans:
        text = _plan(df)
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, bad


def test_top_buyers_limits_before_the_shuffle(golden):
    df = breakdowns.top_buyers(golden["detail"])
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_ranks_over_several_ranges(spark):
    values = [None, None, *(v % 37 for v in range(400)), *[50] * 200, -3]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        df = reports.ranked(spark.createDataFrame(list(enumerate(values)), "shop_id long, profit long"), "profit")
        got = {r["shop_id"]: r["rank"] for r in df.collect()}
        assert reports.ranked(df.select("shop_id", "profit").limit(0), "profit").count() == 0
    finally:
        spark.conf.set(name, before)
    known = [v for v in values if v is not None]
    assert got == {i: 1 + (len(known) if v is None else sum(w > v for w in known)) for i, v in enumerate(values)}
