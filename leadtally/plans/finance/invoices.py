"""Generate payment requests for the loan partners. Output is written to ``<out_dir>/payment_requests``."""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import reconcile
from leadtally.functions.money import VAT_RATE, format_money
from leadtally.functions.words import amount_in_words
from leadtally.operators.conform import union_with_source
from leadtally.operators.periods import Months
from leadtally.operators.summaries import summarize
from leadtally.plans.commission import settlement as commission
from leadtally.plans.commission.jobs import LEDGER_SCHEMA as COMMISSION_LEDGER
from leadtally.plans.intake.quarantine import report_unparseable
from leadtally.plans.multichannel import settlement as multichannel
from leadtally.plans.multichannel.jobs import LEDGER_SCHEMA as CHANNEL_LEDGER
from leadtally.plans.partners import CHANNEL_LENDER, COMMISSION_LENDER, TIERED_LENDER
from leadtally.plans.tiered import claims as tiered
from leadtally.plans.tiered.settlement import LEDGER_SCHEMA as TIERED_LEDGER
from leadtally.scratch import resolve_output_folder, stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months, scan_months
from leadtally.sources.schemas import STATEMENT_TABLES

REQUEST_SCHEMA = "partner string, statement_month date, total decimal(38,0), total_text string, total_words string"
INVOICE_KEYS = ["partner", "statement_month"]

# Output folder and schema of each partner's published ledger.
PUBLISHED_LEDGERS = {
    COMMISSION_LENDER: ("commission/ledger", COMMISSION_LEDGER),
    CHANNEL_LENDER: ("multichannel/ledger", CHANNEL_LEDGER),
    TIERED_LENDER: ("tiered/ledger", TIERED_LEDGER),
}

# Partners that use a period as the thousands separator.
DECIMAL_COMMA_PARTNERS = (TIERED_LENDER,)


def compute_amounts_due(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the unrounded gross total per partner and month. Tiered fees already include VAT."""
    commission_with_vat = F.col("commission") * (1 + VAT_RATE)
    entries = {}
    for partner, ledger in ledgers.items():
        gross = F.col("fee_gross") if partner == TIERED_LENDER else commission_with_vat
        entries[partner] = ledger.select("statement_month", gross.alias("gross"))
    return summarize(
        union_with_source(entries, "partner"),
        INVOICE_KEYS,
        due=F.sum(F.zeroifnull("gross")),
    )


def compute_current_ledgers(lake: Lake, months: list[str]) -> dict[str, DataFrame]:
    """Compute each partner's ledger from the current input.

    Tiered fees do not depend on lead matching, and no fee depends on band repair.
    """
    readers = {
        COMMISSION_LENDER: commission.read_billed,
        CHANNEL_LENDER: multichannel.read_priced,
        TIERED_LENDER: tiered.read_claims,
    }
    ledgers = run_concurrently(
        lake.spark, (partial(reader, lake, months) for reader in readers.values())
    )
    return dict(zip(readers, ledgers, strict=True))


def read_published_ledgers(
    spark: SparkSession, out_dir: str, months: list[str]
) -> dict[str, DataFrame]:
    """Read each partner's published ledger for the given months, skipping unpublished months."""
    return {
        partner: scan_months(spark, f"{out_dir}/{folder}", schema, months)
        for partner, (folder, schema) in PUBLISHED_LEDGERS.items()
    }


def payment_requests(amounts: DataFrame) -> DataFrame:
    """Round each amount due to whole units and format it as digits and as words."""
    period_grouped, comma_grouped = (
        format_money("total", 0, decimal_comma=style) for style in (True, False)
    )
    total_text = F.when(
        F.col("partner").isin(*DECIMAL_COMMA_PARTNERS), period_grouped
    ).otherwise(comma_grouped)
    totals = amounts.select(
        *INVOICE_KEYS, F.bround("due").cast("decimal(38,0)").alias("total")
    )
    return totals.withColumns(
        {"total_text": total_text, "total_words": amount_in_words("total")}
    )


def validate_request_totals(
    requests: DataFrame, amounts: DataFrame, description: str
) -> None:
    """Raise unless every amount due has a payment request that matches it within rounding tolerance."""
    within_tolerance = F.abs(F.col("total") - F.col("due")) <= Decimal("0.5")
    mismatches = amounts.join(requests, INVOICE_KEYS, "left").filter(
        ~within_tolerance.eqNullSafe(True)
    )
    reconcile(
        description, [], mismatches.select(*INVOICE_KEYS, "total", "due").collect()
    )


def invoice_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
) -> DataFrame:
    """Publish and return one payment request per loan partner and month, reconciled against its ledger.

    If new input has made a ledger under ``out_dir`` stale, nothing is written. Rerun its settlement first.
    """
    lake = Lake(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    months = lake.statement_months(months, *STATEMENT_TABLES)
    report_unparseable(lake, STATEMENT_TABLES, months)
    amounts = stage(compute_amounts_due(compute_current_ledgers(lake, months)))
    requests = payment_requests(amounts)
    validate_request_totals(
        requests,
        compute_amounts_due(read_published_ledgers(spark, out_dir, months)),
        "published ledgers that are outdated",
    )

    publish_months(
        {"payment_requests": Report(requests, split_by="partner")}, out_dir, months
    )
    written_requests = scan_months(
        spark, f"{out_dir}/payment_requests", REQUEST_SCHEMA, months
    )
    validate_request_totals(
        written_requests,
        amounts,
        "written payment requests that differ from their ledger",
    )
    return requests
