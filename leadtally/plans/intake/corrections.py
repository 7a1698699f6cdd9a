"""Apply manual cell corrections to quarantined statement lines.

A correction identifies a cell by ``file_name``, ``sheet_name``, ``row_no`` and ``column_name``. Its ``value`` uses the
format of a workbook text cell: ``1250000.5``, ``2023-06-03``, or empty to clear the cell. The correction log, the
updated quarantine and the corrected lines are committed atomically as one load. An interrupted replay therefore changes
nothing and is safe to retry, and no line can be inserted twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.functions.rules import decode
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.dedup import find_duplicates
from leadtally.operators.joins import flag_present, lookup
from leadtally.operators.summaries import summarize
from leadtally.plans.intake.loads import StatementStore, read_ever_rejected_lines
from leadtally.plans.intake.workbooks import TYPED_COLUMNS, parse_cell, with_bad_columns
from leadtally.scratch import stage
from leadtally.sources.schemas import (
    CORRECTION_SCHEMA,
    CORRECTIONS,
    LINEAGE_COLUMNS,
    QUARANTINE,
)

CELL_KEYS = (*LINEAGE_COLUMNS, "column_name")
APPLIED = "applied"


def get_rejected_cells(store: StatementStore) -> DataFrame:
    """Return the cells awaiting correction, each with its ``raw_cell``."""
    cells = store.rejected_lines().withColumn(
        "column_name", F.explode(F.split("bad_columns", ","))
    )
    return cells.select(
        *CELL_KEYS, F.col("raw_cells")[F.col("column_name")].alias("raw_cell")
    )


def is_parseable() -> Column:
    """Return whether a correction's ``value`` is null or parses as the type of its column."""
    parseable_by_column = {
        name: parse_cell(name, F.col("value")).isNotNull() for name in TYPED_COLUMNS
    }
    return F.isnull("value") | decode("column_name", parseable_by_column, False)


def replay_corrections(store: StatementStore, corrections: DataFrame) -> None:
    """Apply a batch of corrections. Fully corrected lines are inserted into their table under their original delivery.

    A correction is skipped if its cell was fixed earlier (``already_corrected``) or is not quarantined
    (``no_rejected_cell``), if its value cannot be parsed (``unreadable``), or if it disagrees with another in the same
    batch (``conflicting``). It can be resubmitted, for example once its file has landed. A correction that is already
    logged and changes nothing is not logged again.
    """
    if missing := sorted({*CELL_KEYS, "value"} - set(corrections.columns)):
        raise InputError(f"the corrections lack {', '.join(missing)}")
    store.resume()
    classified = stage(
        _classify_corrections(store, corrections).withColumn(
            "load_no", F.lit(store.snapshot.load + 1)
        )
    )
    if not classified.isEmpty():
        updated = stage(
            _apply_corrections(
                store.rejected_lines(), classified.filter(F.col("outcome") == APPLIED)
            )
        )
        store.commit(
            updated.filter("bad_columns IS NULL"),
            {QUARANTINE: updated, CORRECTIONS: classified},
        )


def get_correction_outcomes(store: StatementStore) -> DataFrame:
    """Return one row per line ever rejected, with the number of copies in its table and its stored values, if any."""
    lines = read_ever_rejected_lines(store.snapshot)
    cells = F.struct(*TYPED_COLUMNS)
    inserted = lookup(
        store.all_lines(), lines.select(*LINEAGE_COLUMNS), LINEAGE_COLUMNS, "left_semi"
    )
    stored = summarize(
        inserted, LINEAGE_COLUMNS, stored_copies=F.count("*"), stored=F.any_value(cells)
    )
    outcomes = lookup(lines, stored, LINEAGE_COLUMNS).withColumn(
        "cells", F.coalesce("stored", cells)
    )
    delivery_cols = ["table_name", "statement_month", "delivered_at", "telco"]
    copies = F.zeroifnull("stored_copies").alias("stored_copies")
    return outcomes.select(
        *LINEAGE_COLUMNS,
        *delivery_cols,
        "status",
        copies,
        "corrected",
        "bad_columns",
        "cells.*",
    )


def _classify_corrections(store: StatementStore, corrections: DataFrame) -> DataFrame:
    """Return the corrections that apply now or are not yet logged, with their ``outcome``."""
    incoming = (
        conform_to_schema(corrections, CORRECTION_SCHEMA)
        .withColumn("value", F.nullif("value", F.lit("")))
        .distinct()
    )
    joined = stage(
        lookup(incoming, get_rejected_cells(store), CELL_KEYS).withColumn(
            "readable", is_parseable()
        )
    )
    history = store.corrections()
    key = F.struct(*CELL_KEYS, "value")

    flagged = flag_present(
        joined, history.filter(F.col("outcome") == APPLIED), CELL_KEYS, "settled"
    )
    flagged = flag_present(
        flagged,
        find_duplicates(joined.filter("readable"), CELL_KEYS),
        CELL_KEYS,
        "contested",
    )
    flagged = flag_present(
        flagged.withColumn("whole", key),
        history.withColumn("whole", key),
        ["whole"],
        "seen",
    )
    outcome = (
        F.when(F.col("settled"), "already_corrected")
        .when(F.isnull("raw_cell"), "no_rejected_cell")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("contested"), "conflicting")
        .otherwise(APPLIED)
    )
    return flagged.withColumn("outcome", outcome).filter(
        (F.col("outcome") == APPLIED) | ~F.col("seen")
    )


def _apply_corrections(rejected: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the updated version of each rejected line that has a correction."""
    fix = F.struct("column_name", "value")
    fixes = F.col("fixes")
    fixes_by_line = summarize(
        corrections, LINEAGE_COLUMNS, fixes=F.map_from_entries(F.collect_list(fix))
    )
    values = {
        name: F.coalesce(name, parse_cell(name, fixes[name])) for name in TYPED_COLUMNS
    }
    updated = lookup(rejected, fixes_by_line, LINEAGE_COLUMNS, "inner").withColumns(
        values
    )
    bad_cols = F.array_except(F.split("bad_columns", ","), F.map_keys(fixes))
    return (
        with_bad_columns(updated, bad_cols)
        .withColumn("corrected", F.col("corrected") + F.size(fixes))
        .drop("fixes")
    )
