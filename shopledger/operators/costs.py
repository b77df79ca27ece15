"""Unit-cost resolution per (shop, SKU) and the checks around it.

A SKU's cost is usable only when every cost row of that exact (shop_id, sku)
pair agrees on one non-null, non-negative value; exact duplicate rows agree.
Anything else (a negative or null cost, or two different values) is invalid
and costs the SKU 0, the same as a SKU with no row at all. Costs are always
resolved by aggregation, never by picking a row, so the result does not
depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions import sum0

COST_KEYS = ("shop_id", "sku")


def _pair_verdicts(costs: DataFrame) -> DataFrame:
    g = costs.groupBy(*COST_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("unit_cost").alias("n_values"),
        F.min("unit_cost").alias("lo"),
        F.max("unit_cost").alias("hi"),
    )
    valid = (F.col("n_rows") == F.col("n_values")) & (F.col("lo") == F.col("hi")) & (F.col("lo") >= 0)
    return g.select(*COST_KEYS, F.coalesce(valid, F.lit(False)).alias("valid"), "lo")


def resolve_costs(costs: DataFrame) -> DataFrame:
    """One row per (shop_id, sku) with cost rows: `unit_cost` (0 when invalid) and `source`."""
    v = _pair_verdicts(costs)
    return v.select(
        *COST_KEYS,
        F.when(F.col("valid"), F.col("lo")).otherwise(F.lit(0)).cast("long").alias("unit_cost"),
        F.when(F.col("valid"), F.lit("given")).otherwise(F.lit("invalid")).alias("source"),
    )


def sku_catalog(lines: DataFrame) -> DataFrame:
    """Distinct non-null (shop_id, sku) of the order lines, SKU text taken exactly."""
    return lines.where(F.col("sku").isNotNull()).select(*COST_KEYS).distinct()


def unit_cost_table(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Resolved unit cost for every SKU sold; `source` is given, missing or invalid."""
    resolved = resolve_costs(costs)
    return (sku_catalog(lines).join(resolved, list(COST_KEYS), "left")
            .select(*COST_KEYS,
                    F.coalesce("unit_cost", F.lit(0)).cast("long").alias("unit_cost"),
                    F.coalesce("source", F.lit("missing")).alias("source")))


def invalid_unit_costs(costs: DataFrame) -> DataFrame:
    """Cost rows of pairs that cannot be used, each with its reason.

    The reason describes the row itself: 'negative', 'null', or 'conflict' for
    a valid-looking row whose pair disagrees elsewhere.
    """
    bad = _pair_verdicts(costs).where(~F.col("valid")).select(*COST_KEYS)
    c = F.col("unit_cost")
    reason = (F.when(c < 0, F.lit("negative"))
               .when(c.isNull(), F.lit("null"))
               .otherwise(F.lit("conflict")))
    return (costs.join(bad, list(COST_KEYS), "left_semi")
            .select(*COST_KEYS, "unit_cost", "updated_at", reason.alias("reason")))


def missing_unit_costs(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Sold SKUs without any cost row, with the lines and units that are costed at 0."""
    known = costs.select(*COST_KEYS)
    return (lines.where(F.col("sku").isNotNull())
            .join(known, list(COST_KEYS), "left_anti")
            .groupBy(*COST_KEYS)
            .agg(F.count(F.lit(1)).alias("lines"), sum0("quantity").alias("quantity")))


def with_costs(sku_ledger: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add `unit_cost` (0 when unknown or invalid) and `total_cost` of completed units."""
    cost = F.coalesce(F.col("unit_cost"), F.lit(0)).cast("long")
    return (sku_ledger.join(resolved.select(*COST_KEYS, "unit_cost"), list(COST_KEYS), "left")
            .select(*sku_ledger.columns, cost.alias("unit_cost"), (cost * F.col("completed_qty")).alias("total_cost")))
