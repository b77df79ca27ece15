"""Scalar and aggregate building blocks, written as native Spark expressions.

Nothing here calls Python per row: each helper returns a `Column`, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.schema import APPROVED_RETURN, DELIVERED_LABEL, ORDER_ROW_LEVEL, RECEIVED_PHRASE

# Accepted order-date layouts: "YYYY-MM-DD HH:MM" and "DD/MM/YYYY HH:MM", no zone,
# anchored at both ends so padded or partial text does not parse.
ISO_MINUTE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})\z"
DAY_FIRST_MINUTE = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c: Column | str) -> Column:
    """SUM that yields 0 instead of null over no values or only nulls."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def is_order_row(row_level: Column | str = "row_level") -> Column:
    """True for order-level settlement rows; the marker is compared exactly."""
    return _col(row_level) == F.lit(ORDER_ROW_LEVEL)


def _make_time(text: Column, year: int, month: int, day: int) -> Column:
    """Timestamp from a fixed-width text whose shape was checked: parts cut by position."""
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).try_cast("int")
    return F.try_make_timestamp_ntz(part(year, 4), part(month, 2), part(day, 2), part(12, 2), part(15, 2), F.lit(0))


def parse_order_time(text: Column | str = "order_date") -> Column:
    """Parse order-date text into a zone-less timestamp.

    Either layout is accepted; anything else, including impossible calendar
    times such as 2025-02-30 or 24:10, becomes null. Both layouts are fixed
    width, so one anchored pattern test picks the layout and the parts are
    cut by position (cheaper per row than extracting regex groups).
    """
    t = _col(text)
    return (F.when(t.rlike(ISO_MINUTE), _make_time(t, 1, 6, 9))
             .when(t.rlike(DAY_FIRST_MINUTE), _make_time(t, 7, 4, 1)))


def order_day(text: Column | str = "order_date") -> Column:
    """Calendar day of the parsed order date, or null."""
    return F.to_date(parse_order_time(text))


def status_of(order_status: Column | str = "order_status") -> Column:
    """Reported status: any status containing the buyer-received phrase becomes the delivered label."""
    s = _col(order_status)
    return F.when(s.contains(RECEIVED_PHRASE), F.lit(DELIVERED_LABEL)).otherwise(s)


def completed_qty(settlement: Column | str = "settlement", quantity: Column | str = "quantity") -> Column:
    """Quantity of a detail row that counts as completed: its order paid out more than 0."""
    return F.when(_col(settlement) > 0, _col(quantity))


def approved_return_qty(return_status: Column | str = "return_status",
                        returned_qty: Column | str = "returned_qty") -> Column:
    """Returned quantity of a row whose return request was approved."""
    q = _col(returned_qty)
    return F.when((_col(return_status) == F.lit(APPROVED_RETURN)) & (q != 0), q)


def round_half_even(x: Column | str, digits: int = 0) -> Column:
    """Round a double to `digits` decimals, ties to even, by scaling and `rint`."""
    if digits == 0:
        return F.rint(_col(x))
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def percent_label(percent: Column | str) -> Column:
    """Whole-percent label such as '13%', rounding ties to even."""
    return F.concat(F.rint(_col(percent)).cast("long").cast("string"), F.lit("%"))


def money_label(amount: Column | str, integral: bool = True) -> Column:
    """Whole-dong label with thousands separators, e.g. '-1,234,500 ₫'.

    Integral amounts are formatted as they are (no trip through double); a
    fractional amount is first rounded to whole dong, ties to even.
    """
    whole = _col(amount) if integral else F.rint(_col(amount)).cast("long")
    return F.concat(F.format_number(whole, 0), F.lit(" ₫"))
