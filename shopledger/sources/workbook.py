"""Ingest raw `.xlsx` exports (settlement and order workbooks) as typed tables.

Workbooks come as whole files (`binaryFile`) or as a binary column of
uploads; each executor task decodes its workbooks' cell values with `zipfile`
and an XML pull parser and emits text cells with their row position.
Everything after that (type casts, quarantine) is Spark expressions. A
workbook cannot be split, so parallelism is across workbooks.

Headers are matched after stripping surrounding spaces and Unicode NFC
normalisation; cell text is not changed. Headers that are not known are kept
per row in an `extra` map. When files are read, a missing header fails with a
message naming the file and every missing header; among uploads, it rejects
the one upload.
"""

from __future__ import annotations

import io
import json
import os
import re
import unicodedata
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.schema import FEE_COLUMNS, ORDER_LINES, REPORT_UPLOADS, SETTLEMENT_ROWS

# Settlement workbook: the sheet read and its headers, as the marketplace writes them.
INCOME_SHEET = "Doanh thu"
INCOME_HEADERS = {
    "Đơn hàng / Sản phẩm": "row_level",
    "Mã đơn hàng": "order_id",
    "Mã Số Thuế": "tax_id",
    "Mã yêu cầu hoàn tiền": "refund_request_id",
    "Ngày đặt hàng": "order_date",
    "Ngày hoàn thành thanh toán": "settlement_date",
    "Tên sản phẩm": "product_name",
    "Người Mua": "buyer",
    "Giá sản phẩm": "product_price",
    "Tổng tiền đã thanh toán": "settlement",
    "Phí vận chuyển Người mua trả": "shipping_paid_by_buyer",
    "Phí vận chuyển thực tế": "shipping_actual",
    "Phí vận chuyển được trợ giá từ Shopee": "shipping_subsidy",
    "Phí vận chuyển trả hàng (đơn Trả hàng/hoàn tiền)": "return_shipping",
    "Phí vận chuyển được hoàn bởi PiShip": "shipping_program_refund",
    "Phí vận chuyển trả hàng (đơn giao không thành công)": "failed_delivery_shipping",
    "Sản phẩm được trợ giá từ Shopee": "product_subsidy",
    "Mã ưu đãi do Người Bán chịu": "seller_voucher",
    "Mã ưu đãi Đồng Tài Trợ do Người Bán chịu": "seller_cofunded_voucher",
    "Mã hoàn xu do Người Bán chịu": "seller_coin_cashback",
    "Mã hoàn xu Đồng Tài Trợ do Người Bán chịu": "seller_cofunded_coin_cashback",
    "Phí cố định": "fixed_fee",
    "Phí Dịch Vụ": "service_fee",
    "Phí thanh toán": "payment_fee",
    "Phí hoa hồng Tiếp thị liên kết": "affiliate_commission",
    "Phí dịch vụ PiShip": "shipping_program_fee",
    "Thuế GTGT": "vat",
    "Thuế TNCN": "personal_income_tax",
}

# Fee columns that exports of sellers outside the platform's own programs lack.
OPTIONAL_INCOME_COLUMNS = ("shipping_subsidy", "shipping_program_refund", "product_subsidy", "shipping_program_fee")

# Order workbook: the first sheet is read; these are its headers.
ORDER_HEADERS = {
    "Mã đơn hàng": "order_id",
    "Trạng Thái Đơn Hàng": "order_status",
    "SKU phân loại hàng": "sku",
    "Tên sản phẩm": "product_name",
    "Số lượng": "quantity",
    "Trạng thái Trả hàng/Hoàn tiền": "return_status",
    "Số lượng sản phẩm được hoàn trả": "returned_qty",
    "Tỉnh/Thành phố": "province",
    "Người Mua": "buyer",
}

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_WHOLE = re.compile(r"-?\d+")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Excel's day 0 for serial dates (the 1900 system, after its leap-year quirk).
_SERIAL_EPOCH = "1899-12-30"
# What reading a damaged, truncated, encrypted or foreign file as a workbook can raise.
_UNREADABLE = (ValueError, LookupError, EOFError, RuntimeError, zipfile.BadZipFile, zlib.error, ElementTree.ParseError)


def normalize_header(text: str) -> str:
    """Header text as matched: stripped and in Unicode NFC form."""
    return unicodedata.normalize("NFC", text.strip())


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(value: str) -> str:
    """A number cell as text; whole numbers as plain digits, however the file writes them (100.0, 1E5).

    A cell that is marked as a number but holds something else keeps its text,
    so that only its row is set aside.
    """
    if _WHOLE.fullmatch(value):
        return value
    try:
        number = Decimal(value)
    except InvalidOperation:
        return value
    # No amount has 40 digits; writing out 1E999999999 would take all memory.
    if not number.is_finite() or number.adjusted() > 40 or number != number.to_integral_value():
        return value
    return str(int(number))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in ElementTree.iterparse(fh):
            if el.tag == _NS + "si":
                out.append("".join(t.text or "" for t in el.iter(_NS + "t")))
                el.clear()
    return out


def _sheet_path(zf: zipfile.ZipFile, sheet: str | None) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheets = [(s.get("name"), s.get(_REL_NS + "id")) for s in book.iter(_NS + "sheet")]
    if not sheets:
        raise ValueError("workbook has no sheets")
    if sheet is None:
        rid = sheets[0][1]
    else:
        found = [r for name, r in sheets if name == sheet]
        if not found:
            raise ValueError(f"no sheet named {sheet!r}; sheets: {[n for n, _ in sheets]}")
        rid = found[0]
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError(f"sheet relation {rid} not found")


def sheet_rows(content: bytes, sheet: str | None) -> Iterator[tuple[int, list[str | None]]]:
    """(0-based sheet row, cell texts) of one sheet; absent cells are None, absent rows are skipped."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        with zf.open(_sheet_path(zf, sheet)) as fh:
            position = -1
            for _, el in ElementTree.iterparse(fh):
                if el.tag != _NS + "row":
                    continue
                position = int(el.get("r")) - 1 if el.get("r") else position + 1
                cells: dict[int, str | None] = {}
                for c in el.iter(_NS + "c"):
                    ref = _CELL_REF.match(c.get("r", ""))
                    col = _column_index(ref.group(1)) if ref else (max(cells) + 1 if cells else 0)
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = "".join(t.text or "" for t in c.iter(_NS + "t"))
                    else:
                        v = c.find(_NS + "v")
                        value = None if v is None else v.text
                        if kind == "s" and value is not None:
                            value = strings[int(value)]
                        elif kind == "b" and value is not None:
                            value = "TRUE" if value == "1" else "FALSE"
                        elif kind in (None, "n") and value:
                            value = _number_text(value)
                    cells[col] = value
                el.clear()
                width = max(cells) + 1 if cells else 0
                yield position, [cells.get(i) for i in range(width)]


def _sheet_table(content: bytes, sheet: str | None, headers: dict[str, str]) -> pd.DataFrame:
    """One sheet's data rows as text cells: source_row (0-based below the header), extra, and the known columns."""
    wanted = {normalize_header(k): v for k, v in headers.items()}
    rows = sheet_rows(content, sheet)
    header_at, header = next(rows, (0, []))
    names = [normalize_header(h) if h is not None else "" for h in header]
    missing = sorted(h for h, c in wanted.items() if h not in names and c not in OPTIONAL_INCOME_COLUMNS)
    if missing:
        raise ValueError(f"missing headers {missing}")
    out = {c: [] for c in ("source_row", "extra", *wanted.values())}
    for position, row in rows:
        if all(v is None or v == "" for v in row):
            continue
        values = dict.fromkeys(wanted.values())
        extra = {}
        for name, cell in zip(names, row):
            if name in wanted:
                values[wanted[name]] = cell or None
            elif name and cell:
                extra[name] = cell
        out["source_row"].append(position - header_at - 1)
        out["extra"].append(json.dumps(extra, ensure_ascii=False))
        for c, cell in values.items():
            out[c].append(cell)
    return pd.DataFrame(out)


def _text_schema(first: str, headers: dict[str, str]) -> str:
    return f"{first}, source_row long, extra string, " + ", ".join(f"{c} string" for c in dict.fromkeys(headers.values()))


def _raw(spark: SparkSession, path: str, sheet: str | None, headers: dict[str, str]) -> DataFrame:
    """Text cells of every workbook under `path`, with the file's path and time; each file is read once."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path)
             .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples(index=False):
                try:
                    table = _sheet_table(bytes(file.content), sheet, headers)
                except _UNREADABLE as e:
                    raise ValueError(f"{file.path}: {e}") from e
                yield table.assign(path=file.path, landed_at=file.landed_at)

    return files.mapInPandas(decode, _text_schema("path string, landed_at timestamp_ntz", headers))


def _upload_rows(upload) -> pd.DataFrame:
    """Text cells of an upload's two workbooks, or one row with the `problem` that rejects it whole."""
    tables = []
    for kind, content, sheet, headers in (("income", upload.income_workbook, INCOME_SHEET, INCOME_HEADERS),
                                          ("orders", upload.orders_workbook, None, ORDER_HEADERS)):
        if content is None:
            return pd.DataFrame({"problem": [f"no {kind} workbook"]})
        try:
            tables.append(_sheet_table(bytes(content), sheet, headers).assign(kind=kind))
        except _UNREADABLE as e:
            return pd.DataFrame({"problem": [f"{kind} workbook: {e}"]})
    return pd.concat(tables, ignore_index=True)


def upload_cells(uploads: DataFrame) -> DataFrame:
    """Text cells of every upload's workbooks, one row per data row of either `kind` ('income' or 'orders').

    `uploads` has the columns of REPORT_UPLOADS; all but the workbooks are
    repeated on each row. If either workbook is absent or unreadable, or lacks
    its sheet or a header, the upload gives a single row, whose `problem` says
    why. Columns that the other kind has are null. Uploads are dealt over the
    tasks first, as a few scan splits can hold thousands of workbooks.
    """
    given = [f for f in REPORT_UPLOADS.fields if not isinstance(f.dataType, T.BinaryType)]
    first = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given)
    schema = _text_schema(f"{first}, kind string, problem string", INCOME_HEADERS | ORDER_HEADERS)
    names = [part.split()[0] for part in schema.split(", ")]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for upload in batch.itertuples(index=False):
                rows = _upload_rows(upload).assign(**{f.name: getattr(upload, f.name) for f in given})
                rows = rows.reindex(columns=names).astype(object)
                yield rows.where(rows.notna(), None)

    return uploads.select(*REPORT_UPLOADS.names).repartition("upload_id").mapInPandas(decode, schema)


def whole_number(c: str) -> Column:
    """A money or quantity cell: digits with an optional minus; anything else is null (see `unreadable_numbers`)."""
    return F.when(F.col(c).rlike(r"^-?[0-9]+\z"), F.col(c).try_cast("long"))


def unreadable_numbers(columns: Sequence[str]) -> Column:
    """Names of the `columns` whose cell holds something that is not a whole number."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & whole_number(c).isNull(), F.lit(c)) for c in columns]))


def date_cell(c: str) -> Column:
    """A date cell: ISO text, day-first text, or an Excel serial day number."""
    text = F.col(c)
    serial = F.date_add(F.lit(_SERIAL_EPOCH).cast("date"), text.try_cast("double").cast("int"))
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "dd/MM/yyyy"),
                      F.when(text.rlike(r"^\d+(\.\d+)?$"), serial))


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


INCOME_NUMBERS = ("product_price", "settlement", *FEE_COLUMNS)
LINE_NUMBERS = ("quantity", "returned_qty")


def shaped(schema: T.StructType, numbers: Sequence[str], **given: Column) -> list[Column]:
    """Columns of `schema` from text cells: numbers and dates parsed, `given` ones as given, others as they are."""
    made = {**{c: whole_number(c) for c in numbers}, "settlement_date": date_cell("settlement_date"), **given}
    return [made.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]


def read_income_workbooks(spark: SparkSession, path: str, shop_id: int) -> DataFrame:
    """Settlement workbooks under `path` as settlement rows of `shop_id`.

    `income_extra` holds the cells of unknown headers and `unreadable` names
    the amounts that are null because their cell holds no whole number.
    """
    raw = _raw(spark, path, INCOME_SHEET, INCOME_HEADERS)
    return raw.select(*shaped(SETTLEMENT_ROWS, INCOME_NUMBERS, shop_id=F.lit(shop_id), source_file=_file_name(F.col("path"))),
                      F.from_json("extra", "map<string,string>").alias("income_extra"),
                      unreadable_numbers(INCOME_NUMBERS).alias("unreadable"))


def read_order_workbooks(spark: SparkSession, path: str, shop_id: int) -> DataFrame:
    """Order workbooks under `path` as order lines of `shop_id`, plus `line_extra` and `unreadable`."""
    raw = _raw(spark, path, None, ORDER_HEADERS)
    return raw.select(*shaped(ORDER_LINES, LINE_NUMBERS, shop_id=F.lit(shop_id), line_source_file=_file_name(F.col("path"))),
                      F.from_json("extra", "map<string,string>").alias("line_extra"),
                      unreadable_numbers(LINE_NUMBERS).alias("unreadable"))


def workbook_folder(root: str, shop_id: int) -> str:
    """Conventional folder of one shop's workbooks under a landing root."""
    return os.path.join(root, f"shop_id={shop_id}")
