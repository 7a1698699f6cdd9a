"""Helpers for building small input tables and comparing results regardless of row order."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadtally.sources.schemas import SCHEMAS

Rows = Sequence[Mapping[str, Any] | tuple]

JUNE = {"statement_month": "2023-06-01", "delivered_at": "2023-07-05"}


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build a table from tuples or dicts. Missing fields are null; dates, UTC times and decimals may be strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(row) <= set(arrow_schema.names) for row in records)
    columns = {
        field.name: [_cast_value(row.get(field.name), field.type) for row in records]
        for field in arrow_schema
    }
    return pa.table(columns, schema=arrow_schema)


def project_to_schema(schema: str, rows: Iterable[Mapping[str, Any]]) -> Rows:
    """Select the schema's columns from each row, dropping any extra fields."""
    names = StructType.fromDDL(schema).names
    return [{name: row.get(name) for name in names} for row in rows]


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with :func:`make_arrow_table`. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_lake(output_dir: Path, **tables: Rows) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values. Nulls sort last."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def to_multiset(table: pa.Table) -> Counter:
    """Count the occurrences of each row, rounding doubles to 11 significant digits."""
    return Counter(
        zip(
            *(map(_to_comparable, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def read_data_files(directory: Path) -> dict[str, bytes]:
    """Return the contents of every part file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in sorted(directory.rglob("part-*"))
    }


def read_csv_lines(directory: Path) -> list[str]:
    """Return the lines of all CSV part files under a directory, in path order."""
    return [
        line
        for content in read_data_files(directory).values()
        for line in content.decode().splitlines()
    ]


def _cast_value(value: Any, data_type: pa.DataType) -> Any:
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(value)
    return value


def _to_comparable(value: Any) -> Any:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value
