"""Detect drift between a published ledger and the same months recomputed from current data.

A month's fingerprints cover only inputs dated in that month. Late-arriving leads, earlier cards for the same token,
handovers, rule edits and price corrections are not covered, and only surface when the month is recomputed. The
comparison is a signed aggregation over the union of both ledgers, so identical rows cancel out without a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.functions.money import MONEY_TOTAL, total
from leadtally.operators.summaries import summarize

# An entry is keyed by line ID, or by application and card. The key is not unique: tied cards, or a verdict and a loan
# with the same ID, produce multiple rows.
ENTRY_KEYS = [
    "job",
    "billing_month",
    "direction",
    "line_id",
    "application_id",
    "card_no",
]
DRIFT_SCHEMA = """
    job string, billing_month string, direction string, line_id bigint, application_id bigint, card_no string,
    change_kind string, changed_columns string, rows_before bigint, rows_after bigint, fee_change decimal(38,4)
"""

ADDED = "added"
WITHDRAWN = "withdrawn"
REPRICED = "repriced"
RELABELLED = "relabelled"


def compute_ledger_drift(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per entry that differs between two ledgers. The comparison is null-safe and counts duplicates.

    An entry is ``added`` or ``withdrawn`` if it exists in only one ledger, ``repriced`` if its fee, partner or
    row count changed, and ``relabelled`` otherwise. ``changed_columns`` is populated only for the last two.
    """
    value_columns = [name for name in published.columns if name not in ENTRY_KEYS]
    combined = published.withColumn("is_new", F.lit(False)).unionByName(
        current.withColumn("is_new", F.lit(True))
    )
    versions = summarize(
        combined,
        [*ENTRY_KEYS, *value_columns],
        before=F.count_if(~F.col("is_new")),
        after=F.count_if("is_new"),
    )
    count_delta = F.col("after") - F.col("before")

    def has_changed(name: str) -> Column:
        """Check whether a column's mean hash changed. Using the mean ignores uniform duplication of an entry's rows."""
        old_hash_sum, new_hash_sum = (
            F.sum(F.hash(name) * F.col(side)).cast("decimal(19,0)")
            for side in ("before", "after")
        )
        return old_hash_sum * F.sum("after") != new_hash_sum * F.sum("before")

    entries = summarize(
        versions,
        ENTRY_KEYS,
        differs=F.bool_or(count_delta != 0),
        changed=F.array_compact(
            F.array(*(F.when(has_changed(name), name) for name in value_columns))
        ),
        rows_before=F.sum("before"),
        rows_after=F.sum("after"),
        fee_change=total(F.col("net_fee") * count_delta.cast("decimal(17,0)")).cast(
            MONEY_TOTAL
        ),
    )
    row_count_changed = F.col("rows_before") != F.col("rows_after")
    change_kind = (
        F.when(F.col("rows_before") == 0, ADDED)
        .when(F.col("rows_after") == 0, WITHDRAWN)
        .when(
            (F.col("fee_change") != 0)
            | F.array_contains("changed", "partner")
            | row_count_changed,
            REPRICED,
        )
        .otherwise(RELABELLED)
    )
    changed_columns = F.when(
        change_kind.isin(REPRICED, RELABELLED),
        F.nullif(F.array_join("changed", ","), F.lit("")),
    )
    metrics = ["rows_before", "rows_after", "fee_change"]
    return entries.filter("differs").select(
        *ENTRY_KEYS,
        change_kind.alias("change_kind"),
        changed_columns.alias("changed_columns"),
        *metrics
    )


def find_misbilled_months(drift: DataFrame) -> set[str]:
    """Return the months whose drift affects billing.

    Label-only changes, such as those caused by a returning borrower, do not reopen a month.
    """
    months = (
        drift.filter(F.col("change_kind") != RELABELLED)
        .select("billing_month")
        .distinct()
    )
    return {month for (month,) in months.collect()}


def summarize_drift(drift: DataFrame) -> DataFrame:
    """Aggregate drifted entry counts and net fee changes by job, month, direction and change kind."""
    keys = ["job", "billing_month", "direction", "change_kind"]
    return summarize(drift, keys, entries=F.count("*"), fee_change=total("fee_change"))
