"""Conform partner tables to a declared schema: names, types and columns."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from leadtally.functions.rules import first_match

Parser = Callable[[Column], Column]


def clean_name(header: str) -> str:
    """Normalize a header to ASCII snake case, e.g. ``Địa điểm (ký)`` to ``dia_diem_ky``."""
    decomposed = unicodedata.normalize("NFD", header.strip(" ").lower())
    return re.sub(r"[^a-z0-9_]", "", decomposed.replace("đ", "d").replace(" ", "_"))


def clean_names(df: DataFrame, *, upper: bool = False) -> DataFrame:
    """Apply :func:`clean_name` to every column name, optionally converting to upper case."""
    names = map(clean_name, df.columns)
    return df.toDF(*(map(str.upper, names) if upper else names))


def coerce_types(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Parse string columns into typed columns without failing on malformed values.

    Values are trimmed, and empty strings become null. Values that fail to parse also become null, and ``unreadable``
    holds the name of the first such column so that the caller can quarantine the row.
    """
    trimmed = {name: F.nullif(F.trim(name), F.lit("")) for name in parsers}
    parsed = df.withColumns(
        {f"_typed_{name}": parse(trimmed[name]) for name, parse in parsers.items()}
    )
    failures = [
        (trimmed[name].isNotNull() & F.isnull(f"_typed_{name}"), name)
        for name in parsers
    ]
    return parsed.select(
        *(
            F.col(f"_typed_{name}").alias(name) if name in parsers else name
            for name in df.columns
        ),
        first_match(failures).cast("string").alias("unreadable"),
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain only nulls. Finding them triggers one full scan."""
    non_null_counts = df.agg(*(F.count(df[name]) for name in df.columns)).first()
    return df.drop(
        *(
            name
            for name, count in zip(df.columns, non_null_counts, strict=True)
            if count == 0
        )
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns by name to match ``schema``. Missing columns are filled with null."""
    return df.to(StructType.fromDDL(schema))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def values_to_df(
    spark: SparkSession, values: Iterable[object], schema: str
) -> DataFrame:
    """Create a single-column DataFrame with the given schema from a short list of values, such as months or names."""
    (field,) = StructType.fromDDL(schema)
    values_array = F.lit(list(values)).cast(ArrayType(field.dataType))
    return spark.range(0, 1, 1, 1).select(F.explode(values_array).alias(field.name))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named tables, prepending a ``source_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
