"""Exact SQL statements (DuckDB dialect) for the analytic queries that have one, for tests."""

from __future__ import annotations

# Files reach each other through shared orders; a group is named by its smallest file.
EXPORT_OVERLAP_GROUPS = """
WITH RECURSIVE pf AS (SELECT DISTINCT shop_id, order_id, line_source_file AS f FROM order_lines),
e AS (SELECT DISTINCT a.f AS src, b.f AS dst FROM pf a JOIN pf b USING (shop_id, order_id) WHERE a.f <> b.f),
reach(f, r) AS (
  SELECT DISTINCT f, f FROM pf
  UNION
  SELECT reach.f, e.dst FROM reach JOIN e ON reach.r = e.src
),
g AS (SELECT f, min(r) AS group_id FROM reach GROUP BY f)
SELECT f AS line_source_file, group_id, count(*) OVER (PARTITION BY group_id) AS group_files FROM g
"""

# Exact units per SKU; the ten largest per shop, ties by SKU text.
APPROX_TOP_SKUS = """
SELECT shop_id, CAST(rank AS INTEGER) AS rank, sku, units FROM (
  SELECT shop_id, sku, units, row_number() OVER (PARTITION BY shop_id ORDER BY units DESC, sku) AS rank FROM (
    SELECT shop_id, sku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
    FROM order_lines WHERE sku IS NOT NULL GROUP BY shop_id, sku))
WHERE rank <= 10
"""
