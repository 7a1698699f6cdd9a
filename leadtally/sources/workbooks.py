"""Parse .xlsx workbooks in parallel, tolerating title rows above the header and any column order."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from io import BytesIO
from itertools import islice
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from leadtally.operators.conform import clean_name
from leadtally.sources import xlsx

LOADED = "loaded"
UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
NO_HEADER = "no_header"

ROWS_PER_BATCH = 10_000

SCANNED_SCHEMA = """
    file_name string, landed_at timestamp, sheet_no int, sheet_name string, status string, problem string,
    data_rows bigint, row_no int, cells array<string>, numeric array<boolean>, names array<string>, filled array<bigint>
"""
_ARROW_SCHEMA = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "status": pa.string(),
        "problem": pa.string(),
        "data_rows": pa.int64(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
        "names": pa.list_(pa.string()),
        "filled": pa.list_(pa.int64()),
    }
)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Sheet:
    """Specifies a required sheet: the first of ``names`` in the workbook, or the first tab if ``names`` is empty.

    ``headers`` lists the normalized names of the columns to read. The header row is the first row containing all of
    them, apart from the ``optional`` ones. Rows above it are skipped.
    """

    headers: Sequence[str]
    names: Sequence[str] = ()
    optional: Sequence[str] = ()


def to_landed_files(files_df: DataFrame) -> DataFrame:
    """Map Spark's ``binaryFile`` columns to ``file_name``, ``landed_at`` and ``file_bytes``."""
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS landed_at",
        "content AS file_bytes",
    )


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in a landing directory."""
    return to_landed_files(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def scan_workbooks(
    files_df: DataFrame, kind: Column, sheets: Mapping[str, Sequence[Sheet]]
) -> DataFrame:
    """Parse the ``sheets`` for each workbook's ``kind``. A corrupt file never fails the job or loads partially.

    Each sheet yields a summary row with its ``status``, its ``data_rows`` count and, per column, the raw header
    (``cells``), normalized name (``names``) and non-empty count (``filled``). Each data row has a null ``status``, the
    requested values in ``cells`` (using the leftmost of any duplicate headers) and a ``numeric`` flag per value. A file
    that is unreadable, or is missing a sheet or header row, yields only a single summary row.
    """
    repartitioned_df = _repartition_files(
        files_df.select("file_name", "landed_at", "file_bytes", kind.alias("kind"))
    )
    return repartitioned_df.mapInArrow(
        partial(_read_files, sheets=dict(sheets)), SCANNED_SCHEMA
    )


def get_sheet_summaries(scanned_df: DataFrame) -> DataFrame:
    """Return the summary rows from the output of :func:`scan_workbooks`."""
    return scanned_df.filter("status IS NOT NULL")


def data_rows(scanned_df: DataFrame) -> DataFrame:
    """Return the data rows from the output of :func:`scan_workbooks`."""
    return scanned_df.filter("status IS NULL")


class _IncompleteWorkbookError(Exception):
    """Raised with a status and a message when a required sheet or header row is missing."""


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Distribute files across all cores. Parsing takes seconds per megabyte, so even small inputs benefit."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    is_small = files_df.rdd.getNumPartitions() <= parallelism
    return (
        files_df.repartition(parallelism, "file_name")
        if is_small
        else files_df.hint("rebalance", "file_name")
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], sheets: Mapping[str, Sequence[Sheet]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, landed_at, content, kind in zip(*batch.columns, strict=True):
            for parsed_batch in _read_file(content.as_py(), sheets[kind.as_py()]):
                timestamped_batch = parsed_batch.add_column(
                    0, "landed_at", pa.repeat(landed_at, len(parsed_batch))
                )
                yield timestamped_batch.add_column(
                    0, "file_name", pa.repeat(file_name, len(parsed_batch))
                )


def _read_file(content: bytes, sheets: Sequence[Sheet]) -> list[pa.RecordBatch]:
    """Parse a workbook, buffering its rows as Arrow batches until the whole file has been read successfully."""
    try:
        with ZipFile(BytesIO(content)) as archive:
            workbook = xlsx.Workbook(archive)
            return [
                batch
                for sheet_no, sheet in enumerate(sheets)
                for batch in _read_sheet(workbook, sheet_no, sheet)
            ]
    except _IncompleteWorkbookError as error:
        status, message = error.args
    except xlsx.READ_ERRORS as error:
        status, message = UNREADABLE, f"{type(error).__name__}: {error}"
    return [
        pa.RecordBatch.from_pylist(
            [{"status": status, "problem": message}], _ARROW_SCHEMA
        )
    ]


def _read_sheet(
    workbook: xlsx.Workbook, sheet_no: int, sheet: Sheet
) -> Iterator[pa.RecordBatch]:
    sheet_name = next(
        (name for name in sheet.names or workbook.sheets if name in workbook.sheets),
        None,
    )
    if sheet_name is None:
        raise _IncompleteWorkbookError(
            NO_SHEET, f"there is no sheet {' or '.join(sheet.names)}"
        )
    rows = workbook.rows(sheet_name)
    required = [header for header in sheet.headers if header not in sheet.optional]
    for header_row_no, header in rows:
        col_names = [text and clean_name(text) for text in header]
        if set(required) <= set(col_names):
            break
    else:
        raise _IncompleteWorkbookError(
            NO_HEADER, f"no row of {sheet_name} has the headers {', '.join(required)}"
        )

    col_indices = [
        col_names.index(header) if header in col_names else xlsx.MAX_COLUMNS
        for header in sheet.headers
    ]
    lineage = {"sheet_no": sheet_no, "sheet_name": sheet_name}
    non_empty_counts = Counter()
    row_count = 0

    def build_record(row_no: int, row: list[str | None]) -> dict[str, object]:
        non_empty_counts.update(index for index, text in enumerate(row) if text)
        cells = [row[index] if index < len(row) else None for index in col_indices]
        return {
            **lineage,
            "row_no": row_no,
            "cells": cells,
            "numeric": [isinstance(cell, xlsx.NumericText) for cell in cells],
        }

    while records := [build_record(*row) for row in islice(rows, ROWS_PER_BATCH)]:
        row_count += len(records)
        yield pa.RecordBatch.from_pylist(records, _ARROW_SCHEMA)
    col_stats = {
        "cells": header,
        "names": col_names,
        "filled": [non_empty_counts[index] for index in range(len(header))],
    }
    summary = {
        **lineage,
        **col_stats,
        "status": LOADED,
        "data_rows": row_count,
        "row_no": header_row_no,
    }
    yield pa.RecordBatch.from_pylist([summary], _ARROW_SCHEMA)
