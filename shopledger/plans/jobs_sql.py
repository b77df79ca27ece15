"""The batch jobs' main results restated as plain SQL (DuckDB dialect), for tests."""

from __future__ import annotations

from shopledger.plans.reports_sql import BASE, DAILY_PROFIT_AND_LOSS, PARSED_ORDER_TIME, _pnl, _sku_ledger

INCOME_INGEST = f"""
SELECT DISTINCT ON (source_file, source_row) source_file, source_row, shop_id, row_level, order_id,
       {PARSED_ORDER_TIME} AS order_ts, settlement_date, product_price, settlement
FROM settlement_rows
WHERE order_date IS NULL OR ({PARSED_ORDER_TIME}) IS NOT NULL
"""

ORDER_LINES_INGEST = BASE + """
SELECT shop_id, line_source_file, order_id, order_status, status, sku, quantity, return_status, returned_qty,
       province, buyer
FROM l WHERE (shop_id, order_id) NOT IN (
  SELECT (shop_id, order_id) FROM order_lines GROUP BY shop_id, order_id
  HAVING count(DISTINCT line_source_file) >= 2)
"""

_REPORT = ("source_file", "shop_id")

REPORT_TABLES_WRITE = BASE + "," + _sku_ledger(_REPORT) + """
SELECT source_file, shop_id, sku, completed_qty, returned_qty, sku_settlement, unit_cost, total_cost FROM sc
"""

SETTLEMENT_REPORT_JOB = f"""
WITH p AS ({_pnl(_REPORT, shop_rate=True)}),
r AS (SELECT source_file, arg_min(settlement_date, source_row) AS settlement_date
      FROM settlement_rows WHERE row_level = 'Order' GROUP BY source_file)
SELECT p.source_file, p.shop_id, r.settlement_date, p.revenue, p.settlement, p.platform_fees, p.vat,
       p.personal_income_tax, p.cost_of_goods, p.profit, p.commission
FROM p JOIN r USING (source_file)
"""

ALL_SHOPS_DAILY_REPORT_JOB = DAILY_PROFIT_AND_LOSS
