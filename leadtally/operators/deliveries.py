"""Operators for statement lines and their deliveries.

A lender may resend a full month. The delivery with the latest ``delivered_at`` is current, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.operators.joins import broadcast_if_small
from leadtally.sources.schemas import ENVELOPE_COLUMNS


def statement_keys(lines: DataFrame) -> list[str]:
    """Return a statement's key columns: the month, plus the carrier if the lender reports per carrier."""
    return [name for name in ("statement_month", "telco") if name in lines.columns]


def get_current_deliveries(lines: DataFrame) -> DataFrame:
    """Return one row per statement, with the ``delivered_at`` of its latest delivery."""
    return lines.groupBy(*statement_keys(lines)).agg(
        F.max("delivered_at").alias("delivered_at")
    )


def get_latest_delivery_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from each statement's latest delivery, without shuffling the lines."""
    return _join_deliveries(lines, get_current_deliveries(lines), "left_semi")


def get_first_delivery_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from each statement's earliest delivery."""
    first_deliveries = lines.groupBy(*statement_keys(lines)).agg(
        F.min("delivered_at").alias("delivered_at")
    )
    return _join_deliveries(lines, first_deliveries, "left_semi")


def get_superseded_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from deliveries superseded by a later one."""
    return _join_deliveries(lines, get_current_deliveries(lines), "left_anti")


def is_blank(lines: DataFrame) -> Column:
    """Return a predicate that is true when every lender-supplied column is null."""
    return F.expr(
        " AND ".join(
            f"`{name}` IS NULL"
            for name in lines.columns
            if name not in ENVELOPE_COLUMNS
        )
    )


def drop_blank(lines: DataFrame) -> DataFrame:
    """Drop lines in which every lender-supplied column is null."""
    return lines.filter(~is_blank(lines))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``line_id``, keeping the lowest ID and adding the row count as ``copies``."""
    dedup_cols = [name for name in lines.columns if name != "line_id"]
    return lines.groupBy(*dedup_cols).agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("copies")
    )


def _join_deliveries(lines: DataFrame, deliveries: DataFrame, how: str) -> DataFrame:
    return lines.join(broadcast_if_small(deliveries), deliveries.columns, how).select(
        *lines.columns
    )
