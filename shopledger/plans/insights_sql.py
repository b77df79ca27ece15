"""The queries of `insights` as plain SQL over the same tables; the tests compare both."""

ORDER_DETAIL_AS_OF_SETTLEMENT = """
WITH o AS (SELECT row_number() OVER () AS id, * FROM settlement_rows WHERE row_level = 'Order'),
k AS (SELECT o.id, l.line_source_file, l.order_status, l.sku, l.quantity, l.landed_at
      FROM o JOIN order_lines l ON o.shop_id = l.shop_id AND o.order_id = l.order_id AND l.landed_at <= o.landed_at),
f AS (SELECT id, arg_max(line_source_file, (landed_at, line_source_file)) AS latest FROM k GROUP BY id)
SELECT source_file, source_row, shop_id, order_id, settlement_date, settlement, line_source_file, order_status, sku, quantity
FROM o LEFT JOIN (SELECT k.* EXCLUDE (landed_at) FROM k JOIN f ON k.id = f.id AND line_source_file = latest) USING (id)
"""

CORRECTED_PROFIT_REPORT = """
WITH n AS (SELECT *, order_id IS NOT NULL AND row_number() OVER (
               PARTITION BY shop_id, order_id ORDER BY landed_at, source_file, source_row) > 1 AS again
           FROM settlement_rows WHERE row_level = 'Order'),
f AS (SELECT shop_id, order_id, arg_max(line_source_file, (landed_at, line_source_file)) AS line_source_file
      FROM order_lines GROUP BY ALL),
c AS (SELECT shop_id, sku, min(unit_cost) AS cost FROM unit_costs GROUP BY shop_id, sku
      HAVING count(*) = count(unit_cost) AND min(unit_cost) = max(unit_cost) AND min(unit_cost) >= 0),
g AS (SELECT n.shop_id, n.settlement_date, sum(cost * quantity) AS goods
      FROM n JOIN f USING (shop_id, order_id) JOIN order_lines l USING (shop_id, order_id, line_source_file)
           JOIN c ON c.shop_id = n.shop_id AND c.sku = l.sku
      WHERE NOT again AND n.settlement > 0 GROUP BY ALL),
d AS (SELECT shop_id, settlement_date, count(*) FILTER (NOT again) AS orders, coalesce(sum(product_price) FILTER (NOT again), 0)::BIGINT AS revenue,
             coalesce(sum(settlement) FILTER (NOT again), 0)::BIGINT AS settlement, count(*) FILTER (again) AS repeats,
             coalesce(sum(settlement) FILTER (again), 0)::BIGINT AS repeated_settlement
      FROM n GROUP BY ALL)
SELECT d.*, coalesce(goods, 0)::BIGINT AS cost_of_goods, (settlement - coalesce(goods, 0))::BIGINT AS profit
FROM d LEFT JOIN g USING (shop_id, settlement_date)
"""

ORDER_ID_REPAIR = """
WITH p AS (SELECT DISTINCT shop_id, order_id, translate(trim(order_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS s
           FROM settlement_rows WHERE row_level = 'Order' AND order_id IS NOT NULL),
l AS (SELECT shop_id, order_id, translate(trim(order_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS s, count(*) AS lines
      FROM order_lines WHERE order_id IS NOT NULL GROUP BY ALL),
lost AS (SELECT * FROM l ANTI JOIN p USING (shop_id, order_id)),
a AS (SELECT * FROM lost ANTI JOIN p USING (shop_id, s)),
b AS (SELECT * FROM p ANTI JOIN l USING (shop_id, s)),
near AS (SELECT a.shop_id, a.order_id AS line_order_id, b.order_id, a.lines FROM a JOIN b ON a.shop_id = b.shop_id
         AND abs(length(a.s) - length(b.s)) <= 1 AND levenshtein(a.s, b.s) = 1)
SELECT shop_id, lost.order_id AS line_order_id, min(p.order_id) AS order_id, 'spelling' AS kind, lines
FROM lost JOIN p USING (shop_id, s) GROUP BY ALL HAVING count(*) = 1
UNION ALL
SELECT shop_id, line_order_id, order_id, 'character', lines FROM near
QUALIFY count(*) OVER (PARTITION BY shop_id, line_order_id) = 1 AND count(*) OVER (PARTITION BY shop_id, order_id) = 1
"""

REORDER_PROBABILITY = """
WITH o AS (SELECT shop_id, order_id, CAST(CASE
               WHEN regexp_full_match(order_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M')
               WHEN regexp_full_match(order_date, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}') THEN try_strptime(order_date, '%d/%m/%Y %H:%M') END AS DATE) AS day
           FROM settlement_rows WHERE row_level = 'Order'),
b AS (SELECT DISTINCT shop_id, buyer, day FROM o JOIN order_lines USING (shop_id, order_id) WHERE day IS NOT NULL AND buyer IS NOT NULL),
n AS (SELECT *, lead(day) OVER (PARTITION BY shop_id, buyer ORDER BY day) AS later, max(day) OVER (PARTITION BY shop_id) AS last_day FROM b),
w AS (SELECT shop_id, coalesce(later, last_day) - day AS days, later IS NOT NULL AS back FROM n),
g AS (SELECT shop_id, days, count(*) AS waits, count(*) FILTER (back) AS returned FROM w GROUP BY ALL),
r AS (SELECT *, sum(waits) OVER (PARTITION BY shop_id ORDER BY days DESC) AS at_risk FROM g),
q AS (SELECT *, 1 - product(1 - returned / at_risk) OVER (PARTITION BY shop_id ORDER BY days) AS p_return FROM r)
SELECT shop_id, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned, p_return FROM q WHERE returned > 0
"""

PROFIT_CHANGE_BREAKDOWN = """
WITH o AS (SELECT *, CAST(date_trunc('month', settlement_date) AS DATE) AS month FROM settlement_rows WHERE row_level = 'Order'),
sold AS (SELECT o.shop_id, o.month, o.settlement_date, l.sku, l.quantity FROM o JOIN order_lines l USING (shop_id, order_id)
         WHERE o.settlement > 0 AND l.sku IS NOT NULL AND l.quantity > 0),
days AS (SELECT DISTINCT shop_id, settlement_date, sku FROM sold),
cost AS (SELECT d.shop_id, d.settlement_date, d.sku, min(p.unit_cost) AS cost
         FROM days d JOIN unit_cost_periods p ON d.shop_id = p.shop_id AND d.sku = p.sku AND p.valid_from <= d.settlement_date
              AND (p.valid_to IS NULL OR p.valid_to >= d.settlement_date)
         GROUP BY ALL HAVING min(p.unit_cost) = max(p.unit_cost) AND count(p.unit_cost) = count(*) AND min(p.unit_cost) >= 0),
sku AS (SELECT shop_id, month, sku, sum(quantity) AS u, sum(coalesce(cost, 0) * quantity) AS c
        FROM sold LEFT JOIN cost USING (shop_id, settlement_date, sku) GROUP BY ALL),
goods AS (SELECT a.shop_id, a.month, sum(a.u) AS u, sum(a.c) AS c, sum(a.u * coalesce(b.c / b.u, a.c / a.u)) AS k
          FROM sku a LEFT JOIN sku b ON a.shop_id = b.shop_id AND a.sku = b.sku AND b.month = a.month - INTERVAL 1 MONTH GROUP BY ALL),
m AS (SELECT shop_id, month, coalesce(sum(product_price), 0) AS r, coalesce(sum(settlement), 0) AS s FROM o GROUP BY ALL),
t AS (SELECT m.*, coalesce(u, 0) AS u, coalesce(c, 0) AS c, coalesce(k, 0) AS k FROM m LEFT JOIN goods USING (shop_id, month))
SELECT t.shop_id, t.month, CAST(t.s - t.c AS BIGINT) AS profit, CAST((t.s - t.c) - (p.s - p.c) AS BIGINT) AS change,
       (p.s - p.c) * (t.u / p.u - 1) AS volume, (t.r - p.r * (t.u / p.u)) * (p.s / p.r) AS price, t.s - t.r * (p.s / p.r) AS fees,
       p.c * (t.u / p.u) - t.k AS mix, t.k - t.c AS cost
FROM t JOIN t p ON p.shop_id = t.shop_id AND p.month = t.month - INTERVAL 1 MONTH WHERE p.r > 0 AND p.u > 0
"""

UNUSUAL_FEES = """
WITH long AS (UNPIVOT (SELECT * FROM settlement_rows WHERE row_level = 'Order')
      ON shipping_paid_by_buyer, shipping_actual, shipping_subsidy, return_shipping, shipping_program_refund, failed_delivery_shipping,
         product_subsidy, seller_voucher, seller_cofunded_voucher, seller_coin_cashback, seller_cofunded_coin_cashback, fixed_fee,
         service_fee, payment_fee, affiliate_commission, shipping_program_fee, vat, personal_income_tax INTO NAME fee_type VALUE fee),
price AS (SELECT shop_id, settlement_date, sum(product_price) AS price FROM settlement_rows WHERE row_level = 'Order' GROUP BY ALL HAVING price > 0),
names AS (SELECT DISTINCT fee_type FROM long),
sums AS (SELECT shop_id, settlement_date, fee_type, sum(fee) AS fee FROM long GROUP BY ALL),
rates AS (SELECT shop_id, settlement_date, fee_type, CAST(round(coalesce(fee, 0) * 1000000 / price) AS BIGINT) AS rate
          FROM price CROSS JOIN names LEFT JOIN sums USING (shop_id, settlement_date, fee_type)),
w AS (SELECT *, list(rate) OVER (PARTITION BY shop_id, fee_type ORDER BY settlement_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS old FROM rates),
u AS (SELECT *, list_median(old) AS usual_rate FROM w WHERE len(old) = 28),
s AS (SELECT *, list_median(list_transform(old, lambda x: abs(x - usual_rate))) AS spread FROM u)
SELECT shop_id, settlement_date, fee_type, rate, usual_rate, spread FROM s WHERE abs(rate - usual_rate) > greatest(5 * spread, 10000)
"""

PAYOUT_GAPS = """
WITH o AS (SELECT * FROM settlement_rows WHERE row_level = 'Order'),
paid AS (SELECT DISTINCT shop_id, settlement_date AS day FROM o WHERE settlement > 0),
days AS (SELECT shop_id, CAST(unnest(generate_series(min(day), (SELECT max(settlement_date) FROM o), INTERVAL 1 DAY)) AS DATE) AS day
         FROM paid GROUP BY shop_id),
idle AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY shop_id ORDER BY day) AS INTEGER) AS run FROM days ANTI JOIN paid USING (shop_id, day))
SELECT shop_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days,
       max(day) = (SELECT max(settlement_date) FROM o) AS is_open
FROM idle GROUP BY shop_id, run
"""

SETTLEMENT_TOTALS_ALL_LEVELS = """
WITH o AS (SELECT *, CAST(date_trunc('month', settlement_date) AS DATE) AS month FROM settlement_rows WHERE row_level = 'Order')
SELECT CASE GROUPING_ID(shop_id, month, settlement_date) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'shop' ELSE 'all' END AS level,
       shop_id, month, settlement_date, CAST(coalesce(sum(product_price), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(settlement), 0) AS BIGINT) AS settlement,
       CAST(coalesce(sum(product_price), 0) - coalesce(sum(settlement), 0) AS BIGINT) AS platform_fees,
       count(DISTINCT shop || '/' || order_id) AS orders
FROM (SELECT *, shop_id AS shop FROM o)
GROUP BY GROUPING SETS ((shop_id, month, settlement_date), (shop_id, month), (shop_id), ())
"""
