"""Column expressions shared by the operators; all run inside the JVM."""

from shopledger.functions.expressions import (
    approved_return_qty,
    completed_qty,
    is_order_row,
    money_label,
    order_day,
    parse_order_time,
    percent_label,
    round_half_even,
    status_of,
    sum0,
)

__all__ = [
    "approved_return_qty",
    "completed_qty",
    "is_order_row",
    "money_label",
    "order_day",
    "parse_order_time",
    "percent_label",
    "round_half_even",
    "status_of",
    "sum0",
]
