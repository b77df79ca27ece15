"""Queries that follow orders, buyers and fees over time: against SQL, and on small exports made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shopledger.operators import buyers, exports, order_ids, payouts, trends
from shopledger.plans import insights, insights_sql
from shopledger.schema import UNIT_COST_PERIODS
from shopledger.sources import tables as sources
from tests.compare import assert_same_rows, duck
from tests.test_rules import costs_df, income_df, lines_df

CASES = [
    ("order_detail_as_of_settlement", ()),
    ("corrected_profit_report", ()),
    ("order_id_repair", ()),
    ("reorder_probability", ("p_return",)),
    ("profit_change_breakdown", ("volume", "price", "fees", "mix", "cost")),
    ("unusual_fees", ("usual_rate", "spread")),
    ("payout_gaps", ()),
    ("settlement_totals_all_levels", ()),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name,float_cols", CASES, ids=[c[0] for c in CASES])
def test_same_as_sql(spark, request, tables, name, float_cols):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(insights, name)(spark, folder), duck(folder), getattr(insights_sql, name.upper()), float_cols)


def _day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def _time(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def _orders(spark, rows):
    return income_df(spark, [{"source_row": i, "row_level": "Order", **r} for i, r in enumerate(rows)])


def test_lines_known_when_the_order_settled(spark):
    orders = _orders(spark, [{"order_id": "A", "landed_at": _time(n), "settlement": n} for n in (0, 3, 9)] + [{"order_id": None, "settlement": 7}])
    lines = lines_df(spark, [{"order_id": "A", "sku": s, "line_source_file": f, "landed_at": _time(n)}
                             for s, f, n in (("old", "f1", 2), ("old", "f1", 2), ("new", "f3", 5), ("tie", "f2", 5))])
    found = sorted((r["settlement"], r["sku"] or "") for r in exports.detail_as_of_settlement(orders, lines).collect())
    assert found == [(0, ""), (3, "old"), (3, "old"), (7, ""), (9, "new")]


def test_repeated_orders_count_once(spark):
    orders = _orders(spark, [
        {"order_id": "A", "settlement_date": _day(1), "settlement": 100, "product_price": 120, "landed_at": _time(5), "source_file": "g"},
        {"order_id": "A", "settlement_date": _day(0), "settlement": 100, "product_price": 120, "landed_at": _time(4), "source_file": "h"},
        {"order_id": None, "settlement_date": _day(1), "settlement": 5, "product_price": 5},
        {"order_id": None, "settlement_date": _day(1), "settlement": 5, "product_price": 5}])
    lines = lines_df(spark, [{"order_id": "A", "sku": "S", "quantity": q, "line_source_file": f, "landed_at": _time(1)}
                             for q, f in ((9, "a"), (2, "b"), (2, "b"))])
    counted = exports.counted_once(orders)
    assert [r["counted"]["source_file"] for r in counted.where("repeat").collect()] == ["h"]
    report = exports.corrected_profit(counted, exports.lines_of_latest_export(lines), costs_df(spark, [{"sku": "S", "unit_cost": 10}]))
    assert sorted(tuple(r)[1:] for r in report.collect()) == [
        (_day(0), 1, 120, 100, 40, 60, 0, 0), (_day(1), 2, 10, 10, 0, 10, 1, 100)]


def test_lost_order_ids(spark):
    orders = _orders(spark, [{"order_id": o} for o in ("A1", "b2 ", "B2", "CCC3", "DDD4", "EEE5", "", "XY", "Z")])
    lines = lines_df(spark, [{"order_id": o} for o in ("a1 ", "a1 ", " b2", "CC3", "DDD5", "DDDD4", "EEF5", "GEE5", "ZZ9", "Z")])
    ids = order_ids.order_ids(orders, lines)
    close = order_ids.one_character_apart(ids.where("lines > 0 and not paid and size(paid_alike) = 0"), ids.where("paid and not lines_alike"))
    matched, aside = order_ids.repaired_ids(ids, close)
    assert sorted(tuple(r)[1:] for r in matched.collect()) == [("CC3", "CCC3", "character", 1), ("a1 ", "A1", "spelling", 2)]
    assert {r["line_order_id"]: sorted(r["candidates"]) for r in aside.collect()} == {
        " b2": ["B2", "b2 "], "DDD5": ["DDD4"], "DDDD4": ["DDD4"], "EEF5": ["EEE5"], "GEE5": ["EEE5"]}


def test_buyers_of_any_period(spark):
    rng = random.Random(5)
    bought = [(rng.randrange(120), f"b{int(rng.random() ** 2 * 3000)}") for _ in range(9_000)] + [(200, None), (300, "b1")]
    orders = _orders(spark, [{"order_id": str(i), "settlement_date": _day(d)} for i, (d, _) in enumerate(bought)])
    daily = buyers.daily_buyers(orders, lines_df(spark, [{"order_id": str(i), "buyer": b} for i, (_, b) in enumerate(bought)])).cache()

    def exact(first, last):
        return len({b for d, b in bought if first <= d <= last and b})

    found = {(r["settlement_date"], r["period_days"]): r["buyers"] for r in buyers.rolling_buyers(daily, (1, 7, 30, 90)).collect()}
    assert len(found) == 4 * len({d for d, _ in bought})
    errors = []
    for (day, period), n in found.items():
        d = (day - _day(0)).days
        want = exact(d - period + 1, d)
        assert want > 1 or n == want
        errors.append(abs(n - want) / max(want, 1))
    assert sorted(errors)[int(0.95 * len(errors))] <= 0.05 and max(errors) < 0.1
    r, = buyers.buyers_between(daily, _day(10), _day(99)).collect()
    assert r["buyers"] == pytest.approx(exact(10, 99), rel=0.05)


def test_chance_to_order_again(spark):
    # Buyer a returns after 2 and 3 days, b never (watched for 4 days), c buys on the last day only.
    bought = [("a", 0), ("a", 2), ("a", 5), ("b", 1), ("b", 1), ("c", 5), (None, 3)]
    orders = _orders(spark, [{"order_id": str(i), "order_date": f"{_day(d)} 10:00"} for i, (_, d) in enumerate(bought)] + [{"order_id": "0", "order_date": "N/A"}])
    lines = lines_df(spark, [{"order_id": str(i), "buyer": b} for i, (b, _) in enumerate(bought)])
    assert [tuple(r)[1:4] + (round(r["p_return"], 9),) for r in buyers.reorder_probability(orders, lines).orderBy("days").collect()] == [
        (2, 3, 1, round(1 / 3, 9)), (3, 2, 1, round(2 / 3, 9))]


def test_profit_change_adds_up(spark):
    def month(m):
        return dt.date(2025, m, 9)
    orders = _orders(spark, [{"order_id": str(i), "settlement_date": month(m), "product_price": p, "settlement": s}
                             for i, (m, p, s) in enumerate([(1, 100, 80), (2, 300, 210), (2, 50, -5), (4, 10, 10)])])
    lines = lines_df(spark, [{"order_id": o, "sku": s, "quantity": q} for o, s, q in (("0", "A", 2), ("1", "A", 1), ("1", "B", 3), ("1", "A", -9), ("3", "A", 1))])
    periods = spark.createDataFrame([(1, "A", 10, dt.date(2024, 1, 1), dt.date(2025, 1, 31)), (1, "A", 12, dt.date(2025, 2, 1), None),
                                     (1, "B", 20, dt.date(2024, 1, 1), None)], UNIT_COST_PERIODS)
    r, = trends.profit_change(orders, lines, periods).collect()
    # January: 2 units, cost 20, profit 60. February: 4 units, cost 72, payout 205 of 350, profit 133.
    assert (r["month"], r["profit"], r["change"]) == (dt.date(2025, 2, 1), 133, 73)
    assert [r[c] for c in ("volume", "price", "fees", "mix", "cost")] == pytest.approx([60, 120, -75, -30, -2])


def test_profit_change_of_large_months(spark):
    # The product of two such months' money is more than a long holds.
    orders = _orders(spark, [{"order_id": str(m), "settlement_date": dt.date(2025, m, 9), "product_price": p * 10**12, "settlement": s * 10**12}
                             for m, p, s in ((1, 100, 80), (2, 300, 210))])
    lines = lines_df(spark, [{"order_id": str(m), "sku": "A", "quantity": m * 10**9} for m in (1, 2)])
    r, = trends.profit_change(orders, lines, spark.createDataFrame([(1, "A", 10**4, dt.date(2024, 1, 1), None)], UNIT_COST_PERIODS)).collect()
    assert (r["profit"], r["change"]) == (190 * 10**12, 120 * 10**12)
    assert [r[c] for c in ("volume", "price", "fees", "mix", "cost")] == pytest.approx([70 * 10**12, 80 * 10**12, -30 * 10**12, 0, 0], abs=1)


def test_unusual_fee_is_found_once(spark):
    rows = [{"order_id": str(d), "settlement_date": _day(2 * d), "product_price": 1000, "vat": -10 - d % 2, "fixed_fee": -50 if d == 30 else 0} for d in range(33)]
    found = trends.unusual_fees(_orders(spark, rows + [{"settlement_date": _day(61), "vat": -900, "product_price": 0}])).collect()
    assert [tuple(r)[1:] for r in found] == [(_day(60), "fixed_fee", -50_000, 0.0, 0.0)]


def test_gaps_between_payouts(spark):
    rows = [(1, 0, 5), (1, 0, 5), (1, 1, 0), (1, 2, None), (1, 4, 5), (2, 3, 5), (3, 9, -1)]
    orders = _orders(spark, [{"shop_id": s, "settlement_date": _day(d), "settlement": paid} for s, d, paid in rows])
    assert sorted(tuple(r) for r in trends.payout_gaps(orders).collect()) == [
        (1, _day(1), _day(3), 3, False), (1, _day(5), _day(9), 5, True), (2, _day(4), _day(9), 6, True)]


def test_orders_count_once_at_each_level(spark):
    rows = [(1, "A", 30), (1, "A", 31), (1, "A", 31), (1, None, 31), (2, "A", 30), (2, None, 30), (2, None, 30)]
    orders = _orders(spark, [{"shop_id": s, "order_id": o, "settlement_date": _day(d), "product_price": 10, "settlement": 7} for s, o, d in rows])
    found = {(r["level"], r["shop_id"], r["settlement_date"] or r["month"]): (r["revenue"], r["platform_fees"], r["orders"])
             for r in trends.totals_at_all_levels(orders).collect()}
    assert found == {("day", 1, _day(30)): (10, 3, 1), ("day", 1, _day(31)): (30, 9, 1), ("day", 2, _day(30)): (30, 9, 1),
                     ("month", 1, _day(0)): (10, 3, 1), ("month", 1, _day(31)): (30, 9, 1), ("month", 2, _day(0)): (30, 9, 1),
                     ("shop", 1, None): (40, 12, 1), ("shop", 2, None): (30, 9, 1), ("all", None, None): (70, 21, 2)}


def test_expected_payouts_by_hand(spark):
    past, later = _day(1), _day(40)
    orders = _orders(spark, [
        {"shop_id": 1, "order_id": "a", "settlement_date": past, "settlement": 100, "source_file": "f"},
        {"shop_id": 1, "order_id": "b", "settlement_date": past, "settlement": 220, "source_file": "f"},
        {"shop_id": 1, "order_id": "c", "settlement_date": past, "settlement": 120, "source_file": "f"},
        {"shop_id": 1, "order_id": "d", "settlement_date": past, "settlement": -25, "source_file": "f"},
        {"shop_id": 1, "order_id": "w", "settlement_date": later, "settlement": 9999, "source_file": "g"}])
    line = {"shop_id": 1, "line_source_file": "l", "order_status": "Hoàn thành"}
    lines = lines_df(spark, [
        line | {"order_id": "a", "sku": "S", "quantity": 1}, line | {"order_id": "b", "sku": "s ", "quantity": 2},
        line | {"order_id": "c", "sku": "S", "quantity": 1},
        line | {"order_id": "d", "sku": "S", "quantity": 1, "order_status": payouts.CANCELLED},
        line | {"order_id": "w", "sku": "S", "quantity": 2}, line | {"order_id": "w", "sku": None, "quantity": None},
        line | {"order_id": "x", "sku": "S", "quantity": 5, "order_status": payouts.CANCELLED},
        line | {"order_id": "y", "sku": "new", "quantity": 3}, line | {"order_id": None, "sku": "S", "quantity": 1},
        line | {"order_id": "z", "shop_id": 2, "sku": "S", "quantity": 1}])
    found = {(r["shop_id"], r["order_id"]): r["expected_settlement"] for r in payouts.expected_payouts(orders, lines, _day(30)).collect()}
    assert found == {(1, "w"): 330, (1, "x"): -25, (1, "y"): 330, (2, "z"): 110}
    assert {r["expected_settlement"] for r in payouts.expected_payouts(orders.limit(0), lines, _day(30)).collect()} == {0}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_expected_payouts_of_orders_settled_later(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = insights.pending_payouts(spark, folder).toPandas()
    assert found["expected_settlement"].notna().all() and not found.duplicated(["shop_id", "order_id"]).any()
    later = sources.settlement_rows(spark, folder).where("row_level = 'Order' and settlement_date >= '2025-06-01' and settlement <> 0").toPandas()
    both = found.merge(later, on=["shop_id", "order_id"])
    assert len(both) > 50 and ((both["expected_settlement"] - both["settlement"]).abs() / both["settlement"].abs()).median() <= 0.15
