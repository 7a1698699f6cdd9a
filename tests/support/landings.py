"""Synthetic lender workbooks, simulated write failures, and a reference reader for landing files."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from leadtally.operators.conform import clean_name
from leadtally.plans.intake.layouts import LAYOUTS, SheetLayout
from leadtally.sources import xlsx
from leadtally.sources.schemas import CELL_TYPES
from tests.support.tables import make_df, read_rows
from tests.support.workbooks import make_workbook

COMMISSION_HEADER = [
    "Lead ID",
    "Ngày gửi data",
    "Số hợp đồng",
    "Mã sản phẩm",
    "DoanhSố",
    "HoaHồng",
    "Ngày GN",
    "Địa chỉ",
]
VERDICT_HEADER = ["Mobile2", "Q", "DuplicateData", "Reason", "SubmitData"]
LOAN_HEADER = [
    "Lead_ID",
    "PHONE",
    "No of days",
    "LoanAmount",
    "Disburse date",
    "Fee non VAT",
    "Fee VAT",
]
TIERED_HEADER = [
    "APP_ID_C",
    "Product detail",
    "Phone number",
    "Customer name",
    "National ID",
    "Score band",
    "Dist date",
]


def make_landing_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    """Build a landing DataFrame from a mapping of file names to contents."""
    return make_df(
        spark,
        "lender_files",
        [(name, "2023-09-01", content) for name, content in files.items()],
    )


def make_claims_workbook(*rows: list) -> bytes:
    """Build a statement workbook for the commission lender."""
    return make_workbook({"Loans": [COMMISSION_HEADER, *rows]})


def make_verdicts_workbook(*lead_ids: object) -> bytes:
    """Build a statement workbook that marks the given leads from the per-lead carrier as accepted."""
    return make_workbook(
        {"Sheet1": [VERDICT_HEADER, *([lead_id, "Y"] for lead_id in lead_ids)]}
    )


@contextmanager
def stopping_at(folder: str) -> Iterator[None]:
    """Interrupt a Parquet write whose path contains ``folder``, leaving data files but no ``_SUCCESS`` marker."""
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if folder in path:
            Path(path, "_SUCCESS").unlink()
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        yield


def reference_read_files(data_dir: str) -> list[dict]:
    """Return delivery metadata and parsed ``lines`` (``None`` if corrupt) for each lender file with a valid name."""
    files = []
    for file in read_rows(data_dir, "lender_files"):
        name_match = re.fullmatch(
            r"(.*)_(\d{4}-\d\d)_(\d{8}T\d{6})_\d+\.xlsx", file["file_name"]
        )
        with suppress(ValueError):
            if name_match and name_match[1] in LAYOUTS:
                delivery = {
                    "file_name": file["file_name"],
                    "sender": name_match[1],
                    "telco": name_match[1].partition("-")[2] or None,
                    "statement_month": date.fromisoformat(f"{name_match[2]}-01"),
                    "delivered_at": datetime.strptime(
                        f"{name_match[3]}Z", "%Y%m%dT%H%M%S%z"
                    ),
                }
                files.append(
                    {
                        **delivery,
                        "lines": _reference_read_lines(file["file_bytes"], delivery),
                    }
                )
    return files


def reference_parse_cell(cell: str, data_type: str) -> object:
    """Parse a non-empty cell as ``data_type``, returning ``None`` if parsing fails."""
    text = cell.strip(" ")
    is_numeric = isinstance(cell, xlsx.NumericText)
    if data_type == "string":
        return str(cell)
    if data_type in ("date", "timestamp"):
        timestamp = None
        with suppress(ValueError, OverflowError):
            if is_numeric:
                timestamp = datetime(1899, 12, 30) + timedelta(
                    seconds=round(float(text) * 86_400)
                )
            elif re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text):
                timestamp = datetime.fromisoformat(text)
        return timestamp and (
            timestamp.date()
            if data_type == "date"
            else timestamp.replace(tzinfo=timezone.utc)
        )
    if not is_numeric and not re.fullmatch(r"-?\d+(\.\d+)?", text):
        return None
    number = Decimal(text)
    if data_type == "bigint":
        return (
            int(number)
            if number == int(number) and -(2**63) <= number < 2**63
            else None
        )
    return (
        float(number)
        if data_type == "double"
        else round(number, 4) if abs(number) < 10**16 else None
    )


def _reference_read_lines(content: bytes, delivery: dict) -> list[dict] | None:
    with suppress(IndexError, *xlsx.READ_ERRORS):
        workbook = xlsx.Workbook(ZipFile(BytesIO(content)))
        return [
            {**delivery, **line}
            for layout in LAYOUTS[delivery["sender"]]
            for line in _reference_read_sheet(workbook, layout)
        ]
    return None


def _reference_read_sheet(workbook: xlsx.Workbook, layout: SheetLayout) -> list[dict]:
    sheet_name = [
        name for name in layout.names or workbook.sheets if name in workbook.sheets
    ][0]
    rows = dict(workbook.rows(sheet_name))
    normalized = {
        row_no: [cell and clean_name(cell) for cell in row]
        for row_no, row in rows.items()
    }
    header_no = [
        row_no
        for row_no, names in normalized.items()
        if set(layout.headers.values()) <= set(names)
    ][0]
    column_indices = {
        column: normalized[header_no].index(header)
        for column, header in layout.headers.items()
    }

    defaults = {
        "sheet_name": sheet_name,
        "table_name": layout.table,
        "sheet": layout.kind,
        "row_no": 0,
        "status": "loaded",
    }
    lines = []
    for row_no, row in rows.items():
        raw = {
            column: row[index]
            for column, index in column_indices.items()
            if index < len(row) and row[index]
        }
        if raw and row_no > header_no:
            cells = {
                column: reference_parse_cell(cell, CELL_TYPES[column])
                for column, cell in raw.items()
            }
            bad_columns = ",".join(
                sorted(column for column, value in cells.items() if value is None)
            )
            rejection_fields = (
                {"status": "rejected", "bad_columns": bad_columns}
                if bad_columns
                else {}
            )
            lines.append(
                {
                    **defaults,
                    **cells,
                    **rejection_fields,
                    "row_no": row_no,
                    "raw_cells": raw,
                }
            )
    return lines or [defaults]
