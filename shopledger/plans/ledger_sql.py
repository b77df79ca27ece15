"""The ledger queries restated as plain SQL (DuckDB dialect), for tests."""

from __future__ import annotations

from shopledger.plans.checks_sql import EXPORT_ROWS, LEDGER_DUPLICATE_REPORTS
from shopledger.plans.reports_sql import DAILY_PROFIT_AND_LOSS

_FIGURES = "revenue, settlement, platform_fees, vat, personal_income_tax, cost_of_goods, profit, commission"

# The standing row of each dated shop day: latest written, then larger profit and commission.
_STANDING = f"""
standing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_id, settlement_date
                                 ORDER BY written_at DESC, profit DESC, commission DESC) AS rn
    FROM ledger_history WHERE settlement_date IS NOT NULL) WHERE rn = 1
)"""

LEDGER_APPEND = f"""
WITH computed AS ({DAILY_PROFIT_AND_LOSS})
SELECT shop_id, settlement_date, {_FIGURES}, false AS is_new FROM ledger_history
UNION ALL
SELECT shop_id, settlement_date, {_FIGURES}, true AS is_new FROM computed
"""

LEDGER_UPSERT = f"""
WITH computed AS ({DAILY_PROFIT_AND_LOSS}), {_STANDING}
SELECT shop_id, settlement_date, {_FIGURES}, false AS from_history FROM computed
UNION ALL
SELECT s.shop_id, s.settlement_date, {', '.join('s.' + f for f in _FIGURES.split(', '))}, true FROM standing s
WHERE NOT EXISTS (SELECT 1 FROM computed c WHERE c.shop_id = s.shop_id AND c.settlement_date = s.settlement_date)
UNION ALL
SELECT shop_id, settlement_date, {_FIGURES}, true FROM ledger_history WHERE settlement_date IS NULL
"""

LEDGER_DRIFT = f"""
WITH computed AS ({DAILY_PROFIT_AND_LOSS}), {_STANDING}
SELECT c.shop_id, c.settlement_date, s.revenue AS ledger_revenue, c.revenue, c.revenue - s.revenue AS revenue_diff,
       s.settlement AS ledger_settlement, c.settlement, c.settlement - s.settlement AS settlement_diff,
       s.profit AS ledger_profit, c.profit, c.profit - s.profit AS profit_diff
FROM computed c JOIN standing s ON c.shop_id = s.shop_id AND c.settlement_date = s.settlement_date
"""

__all__ = ["EXPORT_ROWS", "LEDGER_APPEND", "LEDGER_DRIFT", "LEDGER_DUPLICATE_REPORTS", "LEDGER_UPSERT"]
