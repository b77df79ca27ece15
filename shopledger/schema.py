"""Column names, literals and declared schemas of the marketplace exports.

Vendor text (status literals, row-level markers) lives here only, so that a
seller whose exports use other wording can override it in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Value of `row_level` that marks an order-level settlement row. Matched exactly:
# case and surrounding spaces count, so " Order" or "ORDER" are not order rows.
ORDER_ROW_LEVEL = "Order"

# Order-status text: any status containing RECEIVED_PHRASE is reported as DELIVERED_LABEL.
RECEIVED_PHRASE = "Người mua xác nhận đã nhận được hàng"
DELIVERED_LABEL = "Đơn hàng đã đến User"
# Return status of an approved return request, matched exactly.
APPROVED_RETURN = "Đã Chấp Thuận Yêu Cầu"

# Commission percent used when a shop has no rate of its own.
DEFAULT_COMMISSION_RATE = 7.0

# The 18 signed fee and tax columns of the settlement export, in export order.
FEE_COLUMNS = (
    "shipping_paid_by_buyer",
    "shipping_actual",
    "shipping_subsidy",
    "return_shipping",
    "shipping_program_refund",
    "failed_delivery_shipping",
    "product_subsidy",
    "seller_voucher",
    "seller_cofunded_voucher",
    "seller_coin_cashback",
    "seller_cofunded_coin_cashback",
    "fixed_fee",
    "service_fee",
    "payment_fee",
    "affiliate_commission",
    "shipping_program_fee",
    "vat",
    "personal_income_tax",
)

# Profit-and-loss money figures, in ledger order (commission is a double).
PNL_MONEY_COLUMNS = (
    "revenue",
    "settlement",
    "platform_fees",
    "vat",
    "personal_income_tax",
    "cost_of_goods",
    "profit",
)
PNL_COLUMNS = PNL_MONEY_COLUMNS + ("commission",)

_S, _L, _D, _TS, _F = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SETTLEMENT_ROWS = _struct(
    ("shop_id", _L),
    ("source_file", _S),
    ("source_row", _L),
    ("row_level", _S),
    ("order_id", _S),
    ("tax_id", _S),
    ("refund_request_id", _S),
    ("order_date", _S),
    ("settlement_date", _D),
    ("product_name", _S),
    ("buyer", _S),
    ("product_price", _L),
    ("settlement", _L),
    *[(c, _L) for c in FEE_COLUMNS],
    ("landed_at", _TS),
)

ORDER_LINES = _struct(
    ("shop_id", _L),
    ("line_source_file", _S),
    ("order_id", _S),
    ("order_status", _S),
    ("sku", _S),
    ("product_name", _S),
    ("quantity", _L),
    ("return_status", _S),
    ("returned_qty", _L),
    ("province", _S),
    ("buyer", _S),
    ("landed_at", _TS),
)

UNIT_COST_PERIODS = _struct(
    ("shop_id", _L),
    ("sku", _S),
    ("unit_cost", _L),
    ("valid_from", _D),
    ("valid_to", _D),
)

UNIT_COSTS = _struct(
    ("shop_id", _L),
    ("sku", _S),
    ("unit_cost", _L),
    ("updated_at", _TS),
)

SHOPS = _struct(
    ("shop_id", _L),
    ("shop_code", _S),
    ("shop_name", _S),
    ("country", _S),
    ("commission_rate", _F),
    ("opened_on", _D),
)

# One row per report run of a seller: its two workbooks and the commission percent chosen for it.
REPORT_UPLOADS = _struct(
    ("upload_id", _L),
    ("shop_id", _L),
    ("commission_rate", _F),
    ("uploaded_at", _TS),
    ("income_file", _S),
    ("income_workbook", T.BinaryType()),
    ("orders_file", _S),
    ("orders_workbook", T.BinaryType()),
)

LEDGER = _struct(
    ("shop_id", _L),
    ("settlement_date", _D),
    *[(c, _L) for c in PNL_MONEY_COLUMNS],
    ("commission", _F),
    ("written_at", _TS),
)

TABLE_SCHEMAS = {
    "settlement_rows": SETTLEMENT_ROWS,
    "order_lines": ORDER_LINES,
    "unit_costs": UNIT_COSTS,
    "unit_cost_periods": UNIT_COST_PERIODS,
    "shops": SHOPS,
    "ledger_history": LEDGER,
    "report_uploads": REPORT_UPLOADS,
}
