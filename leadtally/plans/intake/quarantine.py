"""The lines that a lender delivered and that go unbilled because a cell cannot be read."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.functions.dates import format_month
from leadtally.functions.money import MONEY, total
from leadtally.operators.conform import union_all
from leadtally.operators.joins import semi_join
from leadtally.operators.periods import Months, filter_by_months, normalize_months
from leadtally.operators.summaries import summarize
from leadtally.plans.intake.loads import read_ever_rejected_lines
from leadtally.plans.tiered.claims import conform_claims
from leadtally.scratch import stage
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report
from leadtally.sources.schemas import CELL_TYPES, LINEAGE_COLUMNS

log = logging.getLogger(__name__)

MONEY_COLUMNS = [name for name, data_type in CELL_TYPES.items() if data_type == MONEY]


def find_unparseable_lines(
    lake: Lake, tables: Collection[str], months: Months = None
) -> DataFrame:
    """Return the unparseable lines in the latest deliveries, including held ones, of a lake loaded from workbooks.

    Each line has its lineage, ``problem``, ``bad_money`` flag, ``claimed_fee`` if parseable, and ``raw_cells`` as JSON.
    The tiered sheets are loaded as text, so their errors are found by parsing them as claims.
    """
    rejected = filter_by_months(
        read_ever_rejected_lines(lake.snapshot), "statement_month", months
    ).filter("bad_columns IS NOT NULL")
    error_cols = {
        "problem": F.col("bad_columns"),
        "bad_money": F.arrays_overlap(
            F.split("bad_columns", ","), F.lit(MONEY_COLUMNS)
        ),
        "claimed_fee": F.coalesce("commission", "fee_non_vat"),
        "raw_cells": F.to_json("raw_cells"),
    }
    dfs = [rejected.filter(F.col("table_name").isin(*tables)).withColumns(error_cols)]
    if "tiered_claims" in tables:
        dfs.append(
            _find_unparseable_claims(
                lake.snapshot.read("tiered_claims", normalize_months(months))
            )
        )
    lines = union_all(
        df.select("table_name", "statement_month", *LINEAGE_COLUMNS, *error_cols)
        for df in dfs
    )
    return semi_join(lines, lake.files_in_force(), ["file_name"])


def warn_unparseable(unparseable: DataFrame, *, strict: bool = False) -> None:
    """Log the results of :func:`find_unparseable_lines` per table and month. If ``strict``, a bad money cell raises."""
    keys = ["table_name", format_month("statement_month")]
    counts = summarize(
        unparseable,
        keys,
        lines=F.count("*"),
        money=F.count_if("bad_money"),
        fee=total("claimed_fee"),
    )
    for table, month, line_count, bad_money_count, fee in sorted(counts.collect()):
        message = f"{table} {month}: {line_count} unreadable lines go unbilled, {bad_money_count} for a money cell; they claim {fee}"
        if strict and bad_money_count:
            raise InputError(message)
        log.warning(message)


def report_unparseable(
    lake: Lake, tables: Collection[str], months: Months
) -> dict[str, Report]:
    """Warn about a settlement's unparseable lines and return their report, if the lake was loaded from workbooks."""
    if not lake.snapshot:
        return {}
    lines = stage(find_unparseable_lines(lake, tables, months))
    warn_unparseable(lines)
    return {"rejected_lines": Report(lines)}


def _find_unparseable_claims(lines: DataFrame) -> DataFrame:
    error_cols = {
        "table_name": F.lit("tiered_claims"),
        "problem": F.col("status"),
        "bad_money": F.col("status") != "bad_date",
        "claimed_fee": F.col("fee_no_vat"),
        "raw_cells": F.to_json(
            F.struct(*(name for name in lines.columns if name in CELL_TYPES))
        ),
    }
    return (
        conform_claims(lines)
        .filter(F.col("status").isin("bad_date", "bad_amount", "bad_fee"))
        .withColumns(error_cols)
    )
