"""The report queries restated as plain SQL (DuckDB dialect), one constant per query.

They state each figure directly from the tables (settlement_rows,
order_lines, unit_costs, shops), with no shared code with the Spark
operators, so the test suite can run both over the same Parquet files and
compare. Each constant is named for the table it computes.
"""

from __future__ import annotations

RECEIVED = "Người mua xác nhận đã nhận được hàng"
DELIVERED = "Đơn hàng đã đến User"
APPROVED = "Đã Chấp Thuận Yêu Cầu"

FEES = ("shipping_paid_by_buyer", "shipping_actual", "shipping_subsidy", "return_shipping",
        "shipping_program_refund", "failed_delivery_shipping", "product_subsidy", "seller_voucher",
        "seller_cofunded_voucher", "seller_coin_cashback", "seller_cofunded_coin_cashback", "fixed_fee",
        "service_fee", "payment_fee", "affiliate_commission", "shipping_program_fee", "vat",
        "personal_income_tax")

# Order rows, status-normalised lines, the left-joined detail and resolved costs.
BASE = f"""
WITH o AS (
  SELECT *, date_trunc('month', settlement_date)::DATE AS month
  FROM settlement_rows WHERE row_level = 'Order'
),
l AS (
  SELECT *, CASE WHEN contains(order_status, '{RECEIVED}') THEN '{DELIVERED}' ELSE order_status END AS status
  FROM order_lines
),
d AS (
  SELECT o.source_file, o.source_row, o.shop_id, o.order_id, o.settlement_date, o.month,
         o.product_price, o.settlement, l.sku, l.product_name, l.quantity, l.status,
         l.return_status, l.returned_qty, l.province, l.buyer
  FROM o LEFT JOIN l ON o.shop_id = l.shop_id AND o.order_id IS NOT DISTINCT FROM l.order_id
),
cost AS (
  SELECT shop_id, sku,
         CASE WHEN count(*) = count(unit_cost) AND min(unit_cost) = max(unit_cost) AND min(unit_cost) >= 0
              THEN min(unit_cost) ELSE 0 END AS unit_cost
  FROM unit_costs GROUP BY shop_id, sku
)
"""


def _keys(keys: tuple[str, ...], alias: str = "") -> str:
    return ", ".join(f"{alias}{k}" for k in keys)


def _sku_ledger(keys: tuple[str, ...]) -> str:
    return f"""
sl AS (
  SELECT {_keys(keys)}, sku,
    CAST(coalesce(sum(CASE WHEN settlement > 0 THEN quantity END), 0) AS BIGINT) AS completed_qty,
    CAST(coalesce(sum(CASE WHEN return_status = '{APPROVED}' AND returned_qty <> 0 THEN returned_qty END), 0)
         AS BIGINT) AS returned_qty,
    CAST(coalesce(sum(settlement), 0) AS BIGINT) AS sku_settlement
  FROM d WHERE sku IS NOT NULL GROUP BY {_keys(keys)}, sku
),
sc AS (
  SELECT sl.*, coalesce(cost.unit_cost, 0) AS unit_cost,
         CAST(coalesce(cost.unit_cost, 0) * sl.completed_qty AS BIGINT) AS total_cost
  FROM sl LEFT JOIN cost ON sl.shop_id = cost.shop_id AND sl.sku = cost.sku
)"""


def _pnl(keys: tuple[str, ...], shop_rate: bool) -> str:
    rate = "coalesce(shops.commission_rate, 7.0)" if shop_rate else "7.0"
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM t.{k}" for k in keys)
    return BASE + "," + _sku_ledger(keys) + f""",
s AS (
  SELECT {_keys(keys)}, CAST(coalesce(sum(product_price), 0) AS BIGINT) AS revenue,
         CAST(coalesce(sum(settlement), 0) AS BIGINT) AS settlement,
         CAST(coalesce(sum(vat), 0) AS BIGINT) AS vat,
         CAST(coalesce(sum(personal_income_tax), 0) AS BIGINT) AS personal_income_tax
  FROM o GROUP BY {_keys(keys)}
),
t AS (
  SELECT {_keys(keys)}, CAST(sum(total_cost) AS BIGINT) AS cogs, CAST(sum(sku_settlement) AS BIGINT) AS tt,
         CAST(coalesce(sum(CASE WHEN unit_cost > 0 THEN sku_settlement END), 0) AS BIGINT) AS ee
  FROM sc GROUP BY {_keys(keys)}
)
SELECT {_keys(keys, 's.')}, s.revenue, s.settlement, s.revenue - s.settlement AS platform_fees, s.vat,
       s.personal_income_tax, coalesce(t.cogs, 0) AS cost_of_goods,
       s.settlement - coalesce(t.cogs, 0) AS profit,
       CASE WHEN coalesce(t.tt, 0) > 0
            THEN CAST(s.settlement - coalesce(t.cogs, 0) AS DOUBLE) * CAST(t.ee AS DOUBLE) / CAST(t.tt AS DOUBLE)
                 * {rate} / 100.0
            ELSE 0.0 END AS commission
FROM s LEFT JOIN t ON {on} LEFT JOIN shops ON shops.shop_id = s.shop_id
"""


def _sku_commission(keys: tuple[str, ...], shop_rate: bool) -> str:
    rate = "coalesce(shops.commission_rate, 7.0)" if shop_rate else "7.0"
    on = " AND ".join(f"sc.{k} IS NOT DISTINCT FROM g.{k}" for k in keys)
    return BASE + "," + _sku_ledger(keys) + f""",
g AS (
  SELECT x.*, x.settlement - coalesce(y.cogs, 0) AS profit, y.tt FROM
    (SELECT {_keys(keys)}, coalesce(sum(settlement), 0) AS settlement FROM o GROUP BY {_keys(keys)}) x
    JOIN (SELECT {_keys(keys)}, sum(total_cost) AS cogs, sum(sku_settlement) AS tt FROM sc
          GROUP BY {_keys(keys)}) y USING ({_keys(keys)})
)
SELECT {_keys(keys, 'sc.')}, sc.sku, sc.sku_settlement, sc.unit_cost, sc.total_cost,
       CASE WHEN g.tt > 0 THEN CAST(sc.sku_settlement AS DOUBLE) / CAST(g.tt AS DOUBLE) ELSE 0.0 END
         AS settlement_share,
       CASE WHEN sc.unit_cost > 0
            THEN CAST(g.profit AS DOUBLE)
                 * (CASE WHEN g.tt > 0 THEN CAST(sc.sku_settlement AS DOUBLE) / CAST(g.tt AS DOUBLE) ELSE 0.0 END)
                 * {rate} / 100.0
            ELSE 0.0 END AS commission
FROM sc JOIN g ON {on} LEFT JOIN shops ON shops.shop_id = sc.shop_id
"""


def _distinct_orders(keys: tuple[str, ...], col: str) -> str:
    return f"""
c AS (SELECT {_keys(keys)}, {col}, count(DISTINCT order_id) AS orders
      FROM d WHERE {col} IS NOT NULL GROUP BY {_keys(keys)}, {col}),
tot AS (SELECT {_keys(keys)}, sum(orders) AS total FROM c GROUP BY {_keys(keys)})"""


def _status(keys: tuple[str, ...], label: bool) -> str:
    on = " AND ".join(f"c.{k} IS NOT DISTINCT FROM tot.{k}" for k in keys)
    pct = "round_even(CAST(c.orders AS DOUBLE) / CAST(tot.total AS DOUBLE) * 100.0 * 10, 0) / 10"
    lab = f", CAST(CAST(round_even({pct}, 0) AS BIGINT) AS VARCHAR) || '%' AS percent_label" if label else ""
    return BASE + "," + _distinct_orders(keys, "status") + f"""
SELECT {_keys(keys, 'c.')}, c.status, c.orders, {pct} AS percent{lab}
FROM c JOIN tot ON {on}
"""


def _province(keys: tuple[str, ...]) -> str:
    on = " AND ".join(f"c.{k} IS NOT DISTINCT FROM tot.{k}" for k in keys)
    return BASE + "," + _distinct_orders(keys, "province") + f"""
SELECT {_keys(keys, 'c.')}, c.province, c.orders,
       CAST(c.orders AS DOUBLE) / CAST(tot.total AS DOUBLE) * 100.0 AS percent
FROM c JOIN tot ON {on}
"""


def _top_buyers(keys: tuple[str, ...]) -> str:
    return BASE + f""",
c AS (SELECT {_keys(keys)}, buyer, count(DISTINCT order_id) AS orders
      FROM d WHERE buyer IS NOT NULL GROUP BY {_keys(keys)}, buyer),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY {_keys(keys)} ORDER BY orders DESC, buyer ASC) AS INTEGER)
        AS rank FROM c)
SELECT {_keys(keys)}, rank, buyer, orders FROM r WHERE rank <= 10
"""


def _sales_mix(keys: tuple[str, ...]) -> str:
    on = " AND ".join(f"sl.{k} IS NOT DISTINCT FROM tot.{k}" for k in keys)
    return BASE + "," + _sku_ledger(keys) + f""",
tot AS (SELECT {_keys(keys)}, sum(completed_qty) AS total FROM sl GROUP BY {_keys(keys)})
SELECT {_keys(keys, 'sl.')}, sl.sku, sl.completed_qty,
       CASE WHEN tot.total <> 0 THEN CAST(sl.completed_qty AS DOUBLE) / CAST(tot.total AS DOUBLE) * 100.0 END
         AS percent
FROM sl JOIN tot ON {on}
"""


def _fees(keys: tuple[str, ...]) -> str:
    unions = "\nUNION ALL ".join(
        f"SELECT {_keys(keys)}, '{c}' AS fee_type, CAST(coalesce(sum({c}), 0) AS BIGINT) AS amount "
        f"FROM o GROUP BY {_keys(keys)}" for c in FEES)
    return BASE + f"""
SELECT * FROM ({unions}) WHERE amount <> 0
"""


SHOP, DAILY, MONTHLY = ("shop_id",), ("shop_id", "settlement_date"), ("shop_id", "month")

ORDER_INCOME = BASE + f"""
SELECT shop_id, source_file, source_row, order_id, settlement_date, product_price, settlement, {', '.join(FEES)}
FROM o
"""

NORMALIZE_STATUS = BASE + """
SELECT shop_id, line_source_file, order_id, order_status, status, sku, product_name, quantity,
       return_status, returned_qty, province, buyer
FROM l
"""

ORDER_DETAIL = BASE + """
SELECT source_file, source_row, shop_id, order_id, settlement_date, product_price, settlement, sku,
       product_name, quantity, status, return_status, returned_qty, province, buyer
FROM d
"""

SETTLEMENT_SUMMARY = BASE + """
SELECT shop_id, CAST(coalesce(sum(product_price), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(settlement), 0) AS BIGINT) AS settlement,
       CAST(coalesce(sum(product_price), 0) - coalesce(sum(settlement), 0) AS BIGINT) AS platform_fees,
       CAST(coalesce(sum(vat), 0) AS BIGINT) AS vat,
       CAST(coalesce(sum(personal_income_tax), 0) AS BIGINT) AS personal_income_tax
FROM o GROUP BY shop_id
"""

SKU_PRODUCT_REPORT = BASE + """
SELECT shop_id, sku, product_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       count(DISTINCT order_id) AS orders, CAST(coalesce(sum(product_price), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(settlement), 0) AS BIGINT) AS settlement
FROM d GROUP BY shop_id, sku, product_name
"""

SKU_LEDGER = BASE + "," + _sku_ledger(SHOP) + "\nSELECT * FROM sl"
DAILY_SKU_LEDGER = BASE + "," + _sku_ledger(DAILY) + "\nSELECT * FROM sl"
SKU_COST = BASE + "," + _sku_ledger(SHOP) + "\nSELECT * FROM sc"
SKU_MARGIN_REPORT = BASE + "," + _sku_ledger(SHOP) + """
SELECT shop_id, sku, completed_qty, sku_settlement, total_cost AS cost_of_goods,
       sku_settlement - total_cost AS margin,
       CASE WHEN sku_settlement > 0 THEN CAST(sku_settlement - total_cost AS DOUBLE) / sku_settlement END
         AS margin_ratio
FROM sc
"""

PROFIT_AND_LOSS = _pnl(SHOP, shop_rate=False)
DAILY_PROFIT_AND_LOSS = _pnl(DAILY, shop_rate=True)
MONTHLY_PROFIT_AND_LOSS = _pnl(MONTHLY, shop_rate=True)
SKU_COMMISSION = _sku_commission(SHOP, shop_rate=False)
DAILY_SKU_COMMISSION = (
    "SELECT shop_id, settlement_date, sku, settlement_share, commission FROM ("
    + _sku_commission(DAILY, shop_rate=True) + ")")

STATUS_DISTRIBUTION = _status(SHOP, label=True)
DAILY_STATUS_DISTRIBUTION = _status(DAILY, label=False)
PROVINCE_DISTRIBUTION = _province(SHOP)
DAILY_PROVINCE_DISTRIBUTION = _province(DAILY)
TOP_BUYERS = _top_buyers(SHOP)
DAILY_TOP_BUYERS = _top_buyers(DAILY)
SKU_SALES_MIX = _sales_mix(SHOP)
DAILY_SKU_SALES_MIX = _sales_mix(DAILY)
FEE_BREAKDOWN = _fees(SHOP)
DAILY_FEE_BREAKDOWN = _fees(DAILY)

BUYER_ORDER_COUNTS = BASE + """
SELECT shop_id, buyer, count(DISTINCT order_id) AS orders FROM d WHERE buyer IS NOT NULL GROUP BY shop_id, buyer
"""

REPEAT_BUYERS = BASE + """,
c AS (SELECT shop_id, buyer, count(DISTINCT order_id) AS n FROM d WHERE buyer IS NOT NULL GROUP BY shop_id, buyer)
SELECT shop_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS repeat_share
FROM c GROUP BY shop_id
"""

FEE_RECONCILIATION = BASE + f"""
SELECT shop_id, settlement_date,
       CAST(coalesce(sum(product_price), 0) - coalesce(sum(settlement), 0) AS BIGINT) AS platform_fees,
       CAST(coalesce(sum({' + '.join(f'coalesce({c}, 0)' for c in FEES)}), 0) AS BIGINT) AS fee_total,
       CAST(coalesce(sum(product_price), 0) - coalesce(sum(settlement), 0)
            + coalesce(sum({' + '.join(f'coalesce({c}, 0)' for c in FEES)}), 0) AS BIGINT) AS difference
FROM o GROUP BY shop_id, settlement_date
"""

FANOUT_GAP = BASE + """
SELECT t.shop_id, t.true_settlement, coalesce(f.total, 0) AS sku_settlement_total,
       coalesce(f.total, 0) - t.true_settlement AS gap
FROM (SELECT shop_id, CAST(coalesce(sum(settlement), 0) AS BIGINT) AS true_settlement FROM o GROUP BY shop_id) t
LEFT JOIN (SELECT shop_id, CAST(coalesce(sum(settlement), 0) AS BIGINT) AS total FROM d WHERE sku IS NOT NULL
           GROUP BY shop_id) f USING (shop_id)
"""

SKU_CATALOG = """
SELECT DISTINCT shop_id, sku FROM order_lines WHERE sku IS NOT NULL
"""

UNIT_COST_TABLE = """
WITH cat AS (SELECT DISTINCT shop_id, sku FROM order_lines WHERE sku IS NOT NULL),
v AS (SELECT shop_id, sku,
             count(*) = count(unit_cost) AND min(unit_cost) = max(unit_cost) AND min(unit_cost) >= 0 AS ok,
             min(unit_cost) AS lo
      FROM unit_costs GROUP BY shop_id, sku)
SELECT cat.shop_id, cat.sku,
       CAST(CASE WHEN v.ok THEN v.lo ELSE 0 END AS BIGINT) AS unit_cost,
       CASE WHEN v.shop_id IS NULL THEN 'missing' WHEN v.ok THEN 'given' ELSE 'invalid' END AS source
FROM cat LEFT JOIN v ON cat.shop_id = v.shop_id AND cat.sku = v.sku
"""

# Order dates that parse under either accepted layout, as a timestamp.
PARSED_ORDER_TIME = """
CASE WHEN regexp_full_match(order_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}')
          THEN try_strptime(order_date, '%Y-%m-%d %H:%M')
     WHEN regexp_full_match(order_date, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}')
          THEN try_strptime(order_date, '%d/%m/%Y %H:%M') END"""

ORDER_DATE_RANGE = f"""
SELECT shop_id, min(CAST(t AS DATE)) AS first_order_date, max(CAST(t AS DATE)) AS last_order_date
FROM (SELECT shop_id, {PARSED_ORDER_TIME} AS t FROM settlement_rows) WHERE t IS NOT NULL GROUP BY shop_id
"""

FILE_ORDER_DATE_RANGE = f"""
SELECT source_file, shop_id, min(CAST(t AS DATE)) AS first_order_date, max(CAST(t AS DATE)) AS last_order_date
FROM (SELECT source_file, shop_id, {PARSED_ORDER_TIME} AS t FROM settlement_rows) WHERE t IS NOT NULL
GROUP BY source_file, shop_id
"""

SETTLEMENT_LAG_STATS = f"""
SELECT shop_id, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag, count(*) AS n
FROM (SELECT shop_id, CAST(settlement_date - CAST({PARSED_ORDER_TIME} AS DATE) AS BIGINT) AS lag
      FROM settlement_rows WHERE row_level = 'Order')
WHERE lag IS NOT NULL GROUP BY shop_id
"""

SHOP_PROFIT_RANKING = (
    "SELECT shop_id, profit, CAST(rank() OVER (ORDER BY profit DESC) AS INTEGER) AS rank FROM ("
    + PROFIT_AND_LOSS + ")")

FORMATTED_FIGURES = f"""
WITH p AS ({PROFIT_AND_LOSS}),
v AS (
  SELECT shop_id, 'revenue' AS figure, revenue AS amount FROM p
  UNION ALL SELECT shop_id, 'settlement', settlement FROM p
  UNION ALL SELECT shop_id, 'platform_fees', platform_fees FROM p
  UNION ALL SELECT shop_id, 'vat', vat FROM p
  UNION ALL SELECT shop_id, 'personal_income_tax', personal_income_tax FROM p
  UNION ALL SELECT shop_id, 'cost_of_goods', cost_of_goods FROM p
  UNION ALL SELECT shop_id, 'profit', profit FROM p
  UNION ALL SELECT shop_id, 'commission', CAST(round_even(commission, 0) AS BIGINT) FROM p
)
SELECT shop_id, figure, format('{{:,}}', amount) || ' ₫' AS label FROM v
"""

COMMISSION_ROUNDING_ALLOCATION = f"""
WITH c AS (SELECT shop_id, sku, commission FROM ({SKU_COMMISSION})),
t AS (SELECT shop_id, CAST(round(sum(CAST(commission AS DECIMAL(38, 12))), 0) AS BIGINT) AS r,
             CAST(sum(floor(commission)) AS BIGINT) AS fl
      FROM c GROUP BY shop_id),
k AS (SELECT c.*, CASE WHEN commission <> 0 THEN row_number() OVER (
        PARTITION BY shop_id ORDER BY (commission <> 0) DESC, commission - floor(commission) DESC, sku) END AS rk
      FROM c)
SELECT k.shop_id, k.sku, k.commission,
       CASE WHEN k.commission = 0 THEN 0
            ELSE CAST(floor(k.commission) AS BIGINT) + CASE WHEN k.rk <= t.r - t.fl THEN 1 ELSE 0 END END
         AS commission_dong
FROM k JOIN t USING (shop_id)
"""

MONTHLY_FEE_RATES = BASE + """,
w AS (SELECT shop_id, month, CAST(coalesce(sum(product_price), 0) AS BIGINT) AS revenue, """ + ", ".join(
    f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in FEES) + """ FROM o GROUP BY shop_id, month)
SELECT shop_id, month, fee_type, revenue, amount,
       CASE WHEN revenue <> 0 THEN CAST(amount AS DOUBLE) / CAST(revenue AS DOUBLE) END AS rate
FROM (UNPIVOT w ON """ + ", ".join(FEES) + """ INTO NAME fee_type VALUE amount)
"""

SKU_MONTHLY_MARGIN = BASE + "," + _sku_ledger(MONTHLY) + """
SELECT shop_id, month, sku, completed_qty, sku_settlement, total_cost AS cost_of_goods,
       sku_settlement - total_cost AS margin,
       CASE WHEN sku_settlement > 0 THEN CAST(sku_settlement - total_cost AS DOUBLE) / sku_settlement END
         AS margin_ratio
FROM sc
"""

HISTORICAL_COST_RESTATEMENT = """
WITH o AS (SELECT * FROM settlement_rows WHERE row_level = 'Order'),
sold AS (SELECT o.shop_id, o.settlement_date, l.sku, l.quantity FROM o JOIN order_lines l USING (shop_id, order_id)
         WHERE o.settlement > 0 AND l.sku IS NOT NULL),
days AS (SELECT DISTINCT shop_id, settlement_date, sku FROM sold),
cost AS (SELECT d.shop_id, d.settlement_date, d.sku, min(p.unit_cost) AS cost
         FROM days d JOIN unit_cost_periods p ON d.shop_id = p.shop_id AND d.sku = p.sku AND p.valid_from <= d.settlement_date
              AND (p.valid_to IS NULL OR p.valid_to >= d.settlement_date)
         GROUP BY ALL HAVING min(p.unit_cost) = max(p.unit_cost) AND count(p.unit_cost) = count(*) AND min(p.unit_cost) >= 0),
goods AS (SELECT shop_id, settlement_date, CAST(coalesce(sum(cost * quantity), 0) AS BIGINT) AS cost_of_goods,
                 CAST(coalesce(sum(quantity) FILTER (cost IS NULL), 0) AS BIGINT) AS uncosted_qty
          FROM sold LEFT JOIN cost USING (shop_id, settlement_date, sku) GROUP BY ALL),
paid AS (SELECT shop_id, settlement_date, CAST(coalesce(sum(settlement), 0) AS BIGINT) AS settlement FROM o GROUP BY ALL)
SELECT shop_id, settlement_date, settlement, coalesce(cost_of_goods, 0) AS cost_of_goods,
       settlement - coalesce(cost_of_goods, 0) AS profit, coalesce(uncosted_qty, 0) AS uncosted_qty
FROM paid LEFT JOIN goods USING (shop_id, settlement_date)
"""

BUYER_COHORT_RETENTION = """
WITH b AS (SELECT o.shop_id, l.buyer, o.order_id, CAST(date_trunc('month', o.settlement_date) AS DATE) AS month
           FROM settlement_rows o JOIN order_lines l USING (shop_id, order_id)
           WHERE o.row_level = 'Order' AND l.buyer IS NOT NULL),
f AS (SELECT shop_id, buyer, min(month) AS cohort_month FROM b GROUP BY ALL),
c AS (SELECT shop_id, cohort_month, count(*) AS cohort_size FROM f GROUP BY ALL)
SELECT shop_id, cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, cohort_size,
       count(DISTINCT buyer) AS active_buyers, count(DISTINCT order_id) AS orders, count(DISTINCT buyer) / cohort_size AS retention
FROM b JOIN f USING (shop_id, buyer) JOIN c USING (shop_id, cohort_month)
GROUP BY shop_id, cohort_month, month, cohort_size
"""

SKU_SETTLEMENT_ALLOCATION = """
WITH o AS (SELECT row_number() OVER () AS id, shop_id, order_id, coalesce(settlement, 0) AS paid
           FROM settlement_rows WHERE row_level = 'Order'),
j AS (SELECT o.id, o.shop_id, o.paid, l.sku, l.quantity, greatest(coalesce(l.quantity, 0), 0) AS w
      FROM o LEFT JOIN order_lines l ON o.shop_id = l.shop_id AND o.order_id = l.order_id),
s AS (SELECT *, sum(w) OVER (PARTITION BY id) AS ws, count(*) OVER (PARTITION BY id) AS n FROM j),
g AS (SELECT shop_id, sku, CAST(coalesce(sum(quantity) FILTER (paid > 0), 0) AS BIGINT) AS completed_qty,
             sum(CASE WHEN ws > 0 THEN paid * (w / ws) ELSE paid / n END) AS allocated_settlement
      FROM s GROUP BY shop_id, sku),
c AS (SELECT shop_id, sku, min(unit_cost) AS cost FROM unit_costs GROUP BY shop_id, sku
      HAVING count(*) = count(unit_cost) AND min(unit_cost) = max(unit_cost) AND min(unit_cost) >= 0)
SELECT g.*, coalesce(cost, 0) * completed_qty AS cost_of_goods, allocated_settlement - coalesce(cost, 0) * completed_qty AS profit
FROM g LEFT JOIN c ON g.shop_id = c.shop_id AND g.sku = c.sku
"""

SKU_PAIRS_BOUGHT_TOGETHER = """
WITH k AS (SELECT DISTINCT l.shop_id, l.order_id, l.sku FROM order_lines l JOIN settlement_rows o USING (shop_id, order_id)
           WHERE o.row_level = 'Order' AND o.settlement > 0 AND l.sku IS NOT NULL),
n AS (SELECT shop_id, count(DISTINCT order_id) AS n FROM k GROUP BY ALL),
s AS (SELECT shop_id, sku, count(*) AS orders FROM k GROUP BY ALL),
p AS (SELECT a.shop_id, a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together
      FROM k a JOIN k b ON a.shop_id = b.shop_id AND a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b, orders_together * n / (a.orders * b.orders) AS lift
FROM p JOIN n USING (shop_id) JOIN s a ON a.shop_id = p.shop_id AND a.sku = sku_a JOIN s b ON b.shop_id = p.shop_id AND b.sku = sku_b
"""
