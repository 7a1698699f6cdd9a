"""Settlement month selection. Months are ``yyyy-MM`` strings, and nothing depends on the system clock."""

import re
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from leadtally.errors import InputError
from leadtally.functions.dates import format_month, utc_day, utc_midnight

Months = str | Sequence[str] | None


def normalize_months(months: Months) -> list[str] | None:
    """Return one or more months as a validated, deduplicated, sorted list. ``None`` (all months) is passed through."""
    if months is None:
        return None
    return sorted(
        {
            _validate_month(month)
            for month in ([months] if isinstance(months, str) else months)
        }
    )


def month_start(df: DataFrame, column: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(utc_day(column) if _is_timestamp(df, column) else column, "month")


def resolve_months(months: Months, column: str, *tables: DataFrame) -> list[str]:
    """Return the requested months or, if ``months`` is ``None``, every month found in ``column`` of the tables."""
    if months is not None:
        return normalize_months(months)
    month_starts = (
        table.select(month_start(table, column).alias("day")) for table in tables
    )
    distinct_months = reduce(DataFrame.union, month_starts).dropna().distinct()
    return sorted(
        month for (month,) in distinct_months.select(format_month("day")).collect()
    )


def get_settlement_month(run_date: date, offset_days: int) -> str:
    """Return the month a scheduled job settles: the one containing the date ``offset_days`` before ``run_date``."""
    return f"{run_date - timedelta(days=offset_days):%Y-%m}"


def shift_months(months: str | Sequence[str], *offsets: int) -> list[str]:
    """Shift each month by each offset and return the distinct results within the supported date range, sorted."""
    shifted = {
        ordinal + offset for ordinal in _to_month_ordinals(months) for offset in offsets
    }
    return sorted(
        _label(ordinal)
        for ordinal in shifted
        if date.min.year <= ordinal // 12 <= date.max.year
    )


def filter_by_months(df: DataFrame, column: str, months: Months) -> DataFrame:
    """Return the rows whose date or timestamp falls in one of the months, or all rows if ``months`` is ``None``.

    Uses a few range predicates on the raw column, so the filter is pushed down to the scan and skips other months.
    """
    if months is None:
        return df
    to_bound = utc_midnight if _is_timestamp(df, column) else F.lit
    value = F.col(column)
    ordinals = _to_month_ordinals(months)
    starts = sorted(ordinal for ordinal in ordinals if ordinal - 1 not in ordinals)
    ends = sorted(ordinal + 1 for ordinal in ordinals if ordinal + 1 not in ordinals)
    predicates = []
    for start, end in zip(starts, ends, strict=True):
        from_start = value >= to_bound(_first_day(start))
        predicates.append(
            from_start
            if end // 12 > date.max.year
            else from_start & (value < to_bound(_first_day(end)))
        )
    return df.filter(reduce(or_, predicates, F.lit(False)))


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampType)


def _validate_month(month: str) -> str:
    if not re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise InputError(f"a month is written yyyy-MM, not {month!r}")
    return month


def _to_month_ordinals(months: str | Sequence[str]) -> set[int]:
    """Convert months to ordinals.

    Lists are not validated: they may be derived from the data, where a placeholder date can yield a year past 9999.
    """
    parts = (
        month.rpartition("-")
        for month in (normalize_months(months) if isinstance(months, str) else months)
    )
    return {int(year) * 12 + int(month_number) - 1 for year, _, month_number in parts}


def _label(ordinal: int) -> str:
    return f"{ordinal // 12:04}-{ordinal % 12 + 1:02}"


def _first_day(ordinal: int) -> date:
    return date(ordinal // 12, ordinal % 12 + 1, 1)
