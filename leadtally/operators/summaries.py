"""Grouped aggregations, with or without total rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.functions.dates import (
    calendar_months_between,
    utc_day,
    format_utc_timestamp,
)
from leadtally.functions.money import total, add_vat

GROUP, TOTAL = "GROUP", "TOTAL"


def summarize(
    rows: DataFrame, keys: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. Null keys form their own group."""
    return rows.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def summarize_with_totals(
    rows: DataFrame, parent_keys: Sequence[str], keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Group by ``parent_keys`` and ``keys``, and add one total row per ``parent_keys`` group, in a single pass.

    ``row_type`` distinguishes total rows, whose ``keys`` are null, from null-key groups. There are no other subtotals.
    """
    grouped = rows.groupingSets(
        [[*parent_keys, *keys], list(parent_keys)], *parent_keys, *keys
    ).agg(
        F.when(F.grouping_id() == 0, GROUP).otherwise(TOTAL).alias("row_type"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return grouped.select(*parent_keys, "row_type", *keys, *measures)


def label_total(summary: DataFrame, key: str) -> DataFrame:
    """Set the ``key`` column to ``TOTAL`` on the total rows of :func:`summarize_with_totals`, and drop ``row_type``."""
    return summary.withColumn(
        key, F.when(F.col("row_type") == TOTAL, TOTAL).otherwise(F.col(key))
    ).drop("row_type")


def total_last_order(key: str) -> list[Column]:
    """Return the sort expressions that order a :func:`label_total` summary by ``key``, with totals last."""
    return [F.col(key) == TOTAL, F.col(key)]


def fee_summary(
    ledger: DataFrame, parent_keys: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Aggregate a loan ledger into entry count, loan amount, and net and gross fees per group, with totals."""
    return summarize_with_totals(
        ledger,
        parent_keys,
        keys,
        entries=F.count("*"),
        loan_amount=total("loan_amount"),
        fee_no_vat=total("commission"),
        fee_w_vat=add_vat(total("commission")),
    )


def profile_repeat_leads(leads: DataFrame, key: str) -> DataFrame:
    """Return the lead count, first, last and all send times, and month span for each ``key`` with multiple leads.

    Send times are deduplicated, sorted and concatenated per day first, which caps each set at 86,400 values. For a
    hot key, the final aggregation task then collects only one string per day.
    """
    daily = summarize(
        leads.filter(F.isnotnull(key)),
        [key, utc_day("sent_at")],
        num_sent=F.count("*"),
        earliest_sent=F.min("sent_at"),
        recent_sent=F.max("sent_at"),
        sent_times=_to_sorted_csv(F.collect_set(format_utc_timestamp("sent_at"))),
    )
    profile = summarize(
        daily,
        [key],
        num_sent=F.sum("num_sent"),
        earliest_sent=F.min("earliest_sent"),
        recent_sent=F.max("recent_sent"),
        sent_times=_to_sorted_csv(F.collect_list("sent_times")),
    )
    month_span = calendar_months_between(
        utc_day("recent_sent"), utc_day("earliest_sent")
    )
    return profile.filter("num_sent > 1").withColumn("month_diff", month_span)


def _to_sorted_csv(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), ","))
