"""Compute debit and credit adjustments for redelivered statements. Output goes to ``<out_dir>/adjustments``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import reconcile
from leadtally.functions.money import MONEY_TOTAL, total, add_vat
from leadtally.operators.conform import union_all
from leadtally.operators.deliveries import get_first_delivery_lines
from leadtally.operators.periods import Months
from leadtally.operators.summaries import summarize
from leadtally.plans.commission import settlement as commission
from leadtally.plans.multichannel import settlement as multichannel
from leadtally.plans.partners import CHANNEL_LENDER, COMMISSION_LENDER, TIERED_LENDER
from leadtally.plans.tiered import settlement as tiered
from leadtally.scratch import resolve_output_folder, stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months
from leadtally.sources.schemas import STATEMENT_TABLES

ACCOUNT_KEYS = ["partner", "statement_month"]
SETTLEMENT_READERS = {
    COMMISSION_LENDER: commission.read_priced,
    CHANNEL_LENDER: multichannel.read_priced,
    TIERED_LENDER: tiered.read_matched,
}


class FirstDeliveryLake(Lake):
    """A view of the lake that ignores statement redeliveries."""

    def as_delivered(self, table: str, months: Months = None) -> DataFrame:
        """Return the lines from the first delivery of each statement in the given months."""
        return get_first_delivery_lines(super().as_delivered(table, months))


def compute_adjustments(entries: DataFrame) -> DataFrame:
    """Return the leads whose entry count or total fee differs between the ``first`` and current settlements."""
    is_first = F.col("first")
    is_current = ~F.col("first")
    lead_totals = summarize(
        entries,
        [*ACCOUNT_KEYS, "lead_id"],
        first_entries=F.count_if(is_first),
        current_entries=F.count_if(is_current),
        first_fee=total(F.when(is_first, F.col("commission"))),
        current_fee=total(F.when(is_current, F.col("commission"))),
    )
    changed = lead_totals.filter(
        "first_entries != current_entries OR first_fee != current_fee"
    )
    adjustments = changed.withColumn(
        "net_change", F.expr("current_fee - first_fee").cast(MONEY_TOTAL)
    )
    return adjustments.withColumn("gross_change", add_vat("net_change"))


def restatement_adjustments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Settle each loan partner's first and latest deliveries, then publish and return the differences."""
    lake = Lake(spark, data_dir)
    lakes = {True: FirstDeliveryLake(spark, data_dir, lake.snapshot), False: lake}
    months = lake.statement_months(None, *STATEMENT_TABLES)

    def settle(partner: str, is_first: bool) -> DataFrame:
        ledger = SETTLEMENT_READERS[partner](lakes[is_first]).select(
            "statement_month", "lead_id", "commission"
        )
        return stage(ledger).withColumns(
            {"partner": F.lit(partner), "first": F.lit(is_first)}
        )

    entries = union_all(
        run_concurrently(
            spark,
            (
                partial(settle, partner, is_first)
                for partner in SETTLEMENT_READERS
                for is_first in lakes
            ),
        )
    )
    changes = stage(compute_adjustments(entries))

    signed_fees = entries.selectExpr(
        *ACCOUNT_KEYS, "if(first, commission, -commission) AS net_change"
    )
    discrepancies = summarize(
        union_all([signed_fees, changes]), ACCOUNT_KEYS, gap=total("net_change")
    ).filter("gap != 0")
    reconcile(
        "first totals plus adjustments less current totals", [], discrepancies.collect()
    )

    totals = summarize(
        changes,
        ACCOUNT_KEYS,
        net_total=total("net_change"),
        gross_total=add_vat(total("net_change")),
    )
    reports = {
        "lines": Report(changes, split_by="partner"),
        "totals": Report(totals, split_by="partner"),
    }
    publish_months(
        reports, f"{resolve_output_folder(spark, out_dir)}/adjustments", months
    )
    return changes
