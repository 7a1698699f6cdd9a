"""Parse the lenders' statement workbooks into lines of the four statement tables.

A file is named ``<sender>_<yyyy-MM>_<UTC time of delivery>_<branch>.xlsx``, as in
``birch-jade_2023-06_20230706T091144_000002.xlsx``. Files with the same sender, month and time form one delivery.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName
from leadtally.functions.cells import CELL_PARSERS
from leadtally.functions.rules import evaluate_rules, rule
from leadtally.operators.conform import conform_to_schema, union_all
from leadtally.operators.summaries import summarize
from leadtally.plans.intake.layouts import LAYOUTS, SheetLayout
from leadtally.sources.schemas import CELL_TYPES, LINE_SCHEMA
from leadtally.sources.workbooks import LOADED, scan_workbooks

FILE_NAME_PATTERN = (
    r"^([a-z-]+)_((?!0000)[0-9]{4}-[0-9]{2})_((?!0000)[0-9]{8}T[0-9]{6})_[0-9]+\.xlsx\z"
)

DELIVERY_KEYS = ("sender", "statement_month", "delivered_at")
REJECTED = "rejected"

# Any cell is a valid string, so only these columns can fail to parse.
TYPED_COLUMNS = [
    name for name, data_type in CELL_TYPES.items() if data_type != "string"
]

_SHEETS = [
    (sender, *numbered)
    for sender, layouts in LAYOUTS.items()
    for numbered in enumerate(layouts)
]


def with_delivery(files: DataFrame) -> DataFrame:
    """Add the fields parsed from the file name, and ``accepted``: whether its sender, month and time are valid."""
    parsed = with_name_parts(files, F.regexp_extract("file_name", FILE_NAME_PATTERN, 0))
    has_valid_dates = F.isnotnull("statement_month") & F.isnotnull("delivered_at")
    return parsed.withColumn(
        "accepted", F.col("sender").isin(list(LAYOUTS)) & has_valid_dates
    )


def with_name_parts(df: DataFrame, file_name: ColumnOrName = "file_name") -> DataFrame:
    """Add the delivery keys and ``telco`` parsed from an accepted file name, without revalidating it."""
    sender, month, time = (
        F.substring_index(F.substring_index(file_name, "_", part), "_", -1)
        for part in (1, 2, 3)
    )
    return df.withColumns(
        {
            "sender": sender,
            "telco": F.get(F.split(sender, "-"), 1),
            "statement_month": month.try_cast("date"),
            "delivered_at": F.try_to_timestamp(
                F.concat(time, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX")
            ),
        }
    )


def scan_lender_files(files: DataFrame) -> DataFrame:
    """Read the sender's required sheets from every file with an accepted name."""
    sheets = {
        sender: [layout.sheet for layout in layouts]
        for sender, layouts in LAYOUTS.items()
    }
    return scan_workbooks(
        with_delivery(files).filter("accepted"), F.col("sender"), sheets
    )


def is_data_row() -> Column:
    """Return whether a scanned row has a value in any mapped column. A row number or signature alone does not count."""
    return F.isnull("status") & F.array_max("cells").isNotNull()


def parse_cell(column: str, text: Column, is_numeric: Column | bool = False) -> Column:
    """Parse a cell as the type of its column, returning null if it is empty or unparseable."""
    return CELL_PARSERS[CELL_TYPES[column]](text, F.lit(is_numeric))


def with_bad_columns(lines: DataFrame, bad_cols: Column) -> DataFrame:
    """Set each line's ``bad_columns`` and ``status`` from an array of its unparseable column names."""
    flagged = lines.withColumn(
        "bad_columns", F.nullif(F.array_join(F.array_sort(bad_cols), ","), F.lit(""))
    )
    return flagged.withColumn(
        "status", F.when(F.isnull("bad_columns"), LOADED).otherwise(REJECTED)
    )


def parse_statement_lines(scanned: DataFrame) -> DataFrame:
    """Parse scanned rows into typed lines for all four tables, with ``landed_at``.

    A line with a non-empty cell that fails to parse is rejected and keeps its ``raw_cells``, keyed by column. A sheet
    without lines produces a placeholder at row 0, so even an empty delivery supersedes older ones.
    """
    sheet_keys = ["file_name", "landed_at", "sheet_no", "sheet_name"]
    empty = summarize(
        scanned.filter("problem IS NULL"), sheet_keys, lines=F.count_if(is_data_row())
    ).filter("lines = 0")
    df = with_name_parts(
        union_all([scanned.filter(is_data_row()), empty.withColumn("row_no", F.lit(0))])
    )
    layout_no = evaluate_rules(
        rule(i, sender=sender, sheet_no=sheet_no)
        for i, (sender, sheet_no, _) in enumerate(_SHEETS)
    )

    cell_indexes = {name: _cell_index(name) for name in CELL_TYPES}
    raw = {name: F.get("cells", index) for name, index in cell_indexes.items()}
    values = {
        name: parse_cell(name, raw[name], F.get("numeric", index))
        for name, index in cell_indexes.items()
    }
    bad_cols = F.array(
        *(
            F.when(F.isnull(name) & raw[name].isNotNull(), name)
            for name in TYPED_COLUMNS
        )
    )
    lines = with_bad_columns(
        df.withColumn("layout_no", layout_no).withColumns(values), bad_cols
    )

    column_names = _layout_value(lambda layout: list(layout.headers))
    metadata = {
        "table_name": _layout_value(lambda layout: layout.table),
        "sheet": _layout_value(lambda layout: layout.kind),
        "raw_cells": F.when(
            F.isnotnull("bad_columns"), F.map_from_arrays(column_names, "cells")
        ),
    }
    return conform_to_schema(
        lines.withColumns(metadata),
        f"{LINE_SCHEMA}, landed_at timestamp, raw_cells map<string, string>",
    )


def _cell_index(column: str) -> Column:
    """Return the column's index in a row's ``cells`` array, or null if the sheet has no such column."""
    return _layout_value(
        lambda layout: (
            list(layout.headers).index(column) if column in layout.headers else None
        )
    )


def _layout_value(getter: Callable[[SheetLayout], object]) -> Column:
    return F.get(F.lit([getter(layout) for *_, layout in _SHEETS]), "layout_no")
