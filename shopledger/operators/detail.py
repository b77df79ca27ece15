"""Order rows, status normalisation and the order detail join.

The order detail is the base of every per-SKU and per-buyer figure: each
order-level settlement row joined to every order line of the same shop and
order. It is a left join, so an order row without lines stays once with null
line fields, and lines without an order row drop out. Nothing is
de-duplicated: a repeated order row or line multiplies the detail, exactly as
the exports state it. Headline money is therefore never summed over the
detail (a multi-line order's settlement repeats on each line); it comes from
the order rows directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions import is_order_row, status_of

# Line columns the detail carries by default.
LINE_DETAIL_COLUMNS = ("sku", "product_name", "quantity", "status", "return_status",
                       "returned_qty", "province", "buyer")

ORDER_INCOME_DROPPED = ("product_name", "buyer")


def order_rows(income: DataFrame) -> DataFrame:
    """Order-level settlement rows; 'Sku', adjustment and mis-cased rows are excluded."""
    return income.where(is_order_row())


def order_income(income: DataFrame) -> DataFrame:
    """Order rows without the settlement export's product name and buyer.

    The order lines' versions of those two fields are the ones reported, so the
    settlement copies are dropped before any join.
    """
    return order_rows(income).drop(*ORDER_INCOME_DROPPED)


def normalize_status(lines: DataFrame) -> DataFrame:
    """Order lines plus `status`, the reported status; the raw `order_status` is kept."""
    return lines.withColumn("status", status_of("order_status"))


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   nullable: Sequence[str] = ()) -> Column:
    """Join condition on equal keys; the `nullable` ones also match null to null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if k in nullable else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other; key columns appear once, from the left.

    Report keys can be null in raw exports (a row without a settlement date),
    and such a group must still meet its own totals. The right side's keys are
    renamed first, so both sides may come from the same table.
    """
    keys = list(keys)
    rest = [c for c in right.columns if c not in keys]
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *rest)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.select(*[F.col(c) for c in left.columns], *[F.col(c) for c in rest])


def order_detail(orders: DataFrame, lines: DataFrame,
                 line_columns: Sequence[str] = LINE_DETAIL_COLUMNS, within: str = "shop_id") -> DataFrame:
    """Left-join order rows to their order lines on (`within`, order_id).

    `orders` are order rows (see `order_rows`) and may carry extra report-key
    columns such as a month. Order ids compare as exact text and a null id
    matches a null id. Both sides are large facts, so neither is broadcast:
    the join shuffles on the two keys, and adaptive execution splits a skewed
    key if one appears.
    """
    line_cols = [status_of("order_status").alias("status") if c == "status" and "status" not in lines.columns
                 else F.col(c) for c in line_columns]
    right = lines.select(F.col(within).alias("__line_within"), F.col("order_id").alias("__line_order"),
                         *line_cols)
    keep = [c for c in orders.columns if c not in line_columns]
    cond = (orders[within] == right["__line_within"]) & orders["order_id"].eqNullSafe(right["__line_order"])
    return orders.join(right, cond, "left").select(*[orders[c] for c in keep], *[right[c] for c in line_columns])
