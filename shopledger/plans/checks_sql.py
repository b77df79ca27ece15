"""The data checks and ledger queries restated as plain SQL (DuckDB dialect), for tests."""

from __future__ import annotations

from shopledger.plans.reports_sql import APPROVED

INCOME_ORDERS_WITHOUT_LINES = """
SELECT o.source_file, o.source_row, o.shop_id, o.order_id, o.settlement
FROM settlement_rows o
WHERE o.row_level = 'Order' AND NOT EXISTS (
  SELECT 1 FROM order_lines l WHERE l.shop_id = o.shop_id AND l.order_id IS NOT DISTINCT FROM o.order_id)
"""

UNSETTLED_ORDER_LINES = """
SELECT shop_id, order_id, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM settlement_rows o WHERE o.row_level = 'Order' AND o.shop_id = l.shop_id
                  AND o.order_id IS NOT DISTINCT FROM l.order_id)
GROUP BY shop_id, order_id
"""

DUPLICATE_ORDER_EXPORTS = """
SELECT shop_id, order_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM settlement_rows WHERE row_level = 'Order' AND order_id IS NOT NULL
GROUP BY shop_id, order_id HAVING count(*) >= 2
"""

ORDERS_IN_SEVERAL_FILES = """
SELECT shop_id, order_id, count(DISTINCT line_source_file) AS files, count(*) AS lines
FROM order_lines GROUP BY shop_id, order_id HAVING count(DISTINCT line_source_file) >= 2
"""

INVALID_UNIT_COSTS = """
WITH bad AS (
  SELECT shop_id, sku FROM unit_costs GROUP BY shop_id, sku
  HAVING NOT coalesce(count(*) = count(unit_cost) AND min(unit_cost) = max(unit_cost) AND min(unit_cost) >= 0,
                      false)
)
SELECT u.shop_id, u.sku, u.unit_cost, u.updated_at,
       CASE WHEN u.unit_cost < 0 THEN 'negative' WHEN u.unit_cost IS NULL THEN 'null' ELSE 'conflict' END AS reason
FROM unit_costs u JOIN bad ON u.shop_id = bad.shop_id AND u.sku = bad.sku
"""

MISSING_UNIT_COSTS = """
SELECT l.shop_id, l.sku, count(*) AS lines, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS quantity
FROM order_lines l
WHERE l.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM unit_costs u WHERE u.shop_id = l.shop_id AND u.sku = l.sku)
GROUP BY l.shop_id, l.sku
"""

MIXED_SETTLEMENT_DATE_FILES = """
WITH f AS (
  SELECT source_file, shop_id, count(DISTINCT settlement_date) AS n_dates,
         arg_min(settlement_date, source_row) FILTER (WHERE row_level = 'Order') AS report_date
  FROM settlement_rows GROUP BY source_file, shop_id
)
SELECT f.source_file, f.shop_id, f.report_date, f.n_dates,
       CAST(sum(CASE WHEN f.report_date IS NULL OR s.settlement_date IS DISTINCT FROM f.report_date THEN 1 ELSE 0 END)
            AS BIGINT) AS other_rows
FROM f JOIN settlement_rows s ON s.source_file = f.source_file AND s.shop_id = f.shop_id
WHERE f.n_dates >= 2
GROUP BY f.source_file, f.shop_id, f.report_date, f.n_dates
"""

REPORT_SETTLEMENT_DATE = """
SELECT source_file, shop_id,
       arg_min(settlement_date, source_row) FILTER (WHERE row_level = 'Order') AS settlement_date,
       count(DISTINCT settlement_date) AS n_dates
FROM settlement_rows GROUP BY source_file, shop_id
HAVING count(*) FILTER (WHERE row_level = 'Order') > 0
"""

LATE_FILES = """
SELECT * FROM (
  SELECT source_file, shop_id, min(settlement_date) AS day, min(landed_at) AS landed_at,
         CAST(CAST(min(landed_at) AS DATE) - min(settlement_date) AS BIGINT) AS delay_days, count(*) AS rows
  FROM settlement_rows GROUP BY source_file, shop_id
) WHERE delay_days >= 5
"""

ROW_LEVEL_PROFILE = """
SELECT shop_id, row_level, count(*) AS rows, coalesce(row_level = 'Order', false) AS is_order_row,
       CAST(coalesce(sum(settlement), 0) AS BIGINT) AS settlement
FROM settlement_rows GROUP BY shop_id, row_level
"""

NEGATIVE_SETTLEMENT_ORDERS = """
SELECT source_file, source_row, shop_id, order_id, settlement_date, product_price, settlement,
       return_shipping, failed_delivery_shipping
FROM settlement_rows WHERE row_level = 'Order' AND settlement <= 0
"""

SKU_NAME_VARIANTS = """
SELECT shop_id, sku, count(DISTINCT product_name) AS names, count(*) AS lines
FROM order_lines WHERE sku IS NOT NULL GROUP BY shop_id, sku HAVING count(DISTINCT product_name) >= 2
"""

RETURNS_BY_SKU = f"""
SELECT shop_id, sku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS sold_qty,
       CAST(coalesce(sum(returned_qty) FILTER (WHERE return_status = '{APPROVED}'), 0) AS BIGINT) AS returned_qty,
       count(*) FILTER (WHERE return_status = '{APPROVED}') AS return_lines,
       CASE WHEN coalesce(sum(quantity), 0) > 0
            THEN CAST(coalesce(sum(returned_qty) FILTER (WHERE return_status = '{APPROVED}'), 0) AS DOUBLE)
                 / CAST(sum(quantity) AS DOUBLE) END AS return_rate
FROM order_lines WHERE sku IS NOT NULL GROUP BY shop_id, sku
"""

LEDGER_DUPLICATE_REPORTS = """
SELECT shop_id, settlement_date, count(*) AS copies,
       (count(DISTINCT (revenue, settlement, platform_fees, vat, personal_income_tax, cost_of_goods, profit,
                        commission)) > 1) AS differing
FROM ledger_history WHERE settlement_date IS NOT NULL
GROUP BY shop_id, settlement_date HAVING count(*) >= 2
"""

EXPORT_ROWS = """
SELECT shop_id, coalesce(strftime(settlement_date, '%Y-%m-%d'), '') AS settlement_date, revenue, settlement,
       platform_fees, vat, personal_income_tax, cost_of_goods, profit, commission,
       coalesce(strftime(written_at, '%Y-%m-%d %H:%M:%S'), '') AS written_at
FROM ledger_history
"""
