"""Monthly settlement and reporting jobs for the multichannel lender. Output goes to ``<out_dir>/multichannel``."""

from pyspark.sql import DataFrame, SparkSession

from leadtally.operators.conform import conform_to_schema
from leadtally.operators.periods import Months
from leadtally.plans.intake.quarantine import report_unparseable
from leadtally.plans.leads.marketing import attach_source
from leadtally.plans.multichannel import audits, reports
from leadtally.plans.multichannel.settlement import (
    TABLES,
    price_entries,
    read_leads_with_verdicts,
    read_loans,
    read_priced,
    read_verdicts,
)
from leadtally.plans.multichannel.terms import TERMS, ChannelTerms
from leadtally.scratch import resolve_output_folder, stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months

LEDGER_SCHEMA = """
    basis string, line_id bigint, statement_month date, lead_id bigint, batch_date date, channel string,
    sender string, product_code string, score_range string, telco_code string, loan_amount decimal(20,4),
    disbursed_date date, fee_rate decimal(9,6), commission decimal(20,4), lead_source string
"""


def resolve_billing_months(lake: Lake, months: Months = None) -> list[str]:
    """Return the requested months, defaulting to all months with a verdict or loan statement."""
    return lake.statement_months(months, *TABLES)


def recon_multichannel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: ChannelTerms = TERMS,
) -> DataFrame:
    """Settle the lender's per-lead and per-loan fees, publish the ledger and its reports, and return the ledger."""
    lake = Lake(spark, data_dir)
    months = resolve_billing_months(lake, months)
    quarantine_reports = report_unparseable(lake, TABLES, months)
    readers = [
        lambda: read_loans(lake, months),
        lambda: read_verdicts(lake, months, terms),
    ]
    loans, verdicts, classified = run_concurrently(
        spark, [*readers, lambda: stage(read_leads_with_verdicts(lake, months, terms))]
    )
    priced = stage(
        attach_source(
            price_entries(loans, verdicts, classified, terms),
            lake["lead_trails"],
            lake.rules,
        )
    )

    ledger = conform_to_schema(priced, LEDGER_SCHEMA)
    exceptions = audits.find_verdict_exceptions(verdicts, classified)
    routes = [*(rule.outcome for rule in terms.routes), reports.UNROUTED]
    outputs = {
        "ledger": Report(ledger),
        "exceptions": Report(
            exceptions,
            "billing_month",
            split_by="check_name",
            sections=audits.VERDICT_EXCEPTION_CHECKS,
        ),
        "summaries": Report(
            reports.build_fee_summaries(priced),
            split_by="summary",
            order_by=["row_type", "group_value"],
        ),
        "detail": Report(
            reports.build_route_detail(priced, terms), split_by="route", sections=routes
        ),
        "carrier_report": _build_carrier_report(reports.carrier_report(priced, terms)),
        **quarantine_reports,
    }
    publish_months(outputs, _folder(spark, out_dir), months)
    return ledger


def channel_fee_summaries(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Return the lender's four monthly fee summaries, each with a total row."""
    return reports.build_fee_summaries(read_priced(Lake(spark, data_dir), months))


def channel_statement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: ChannelTerms = TERMS,
) -> DataFrame:
    """Publish and return the monthly statement for each sender route, with net and gross fees and a total."""
    lake = Lake(spark, data_dir)
    months = resolve_billing_months(lake, months)
    statements = reports.build_route_statements(read_priced(lake, months, terms), terms)
    publish_months(
        {"statement": Report(statements, split_by="route", order_by=["row_no"])},
        _folder(spark, out_dir),
        months,
    )
    return statements


def invoice_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: ChannelTerms = TERMS,
) -> DataFrame:
    """Publish and return invoices for our website's leads, showing quantity and unit price or amount and rate."""
    lake = Lake(spark, data_dir)
    months = resolve_billing_months(lake, months)
    invoices = stage(reports.build_invoices(read_priced(lake, months, terms), terms))
    publish_months(
        {"invoices": _build_invoice_report(invoices)}, _folder(spark, out_dir), months
    )
    return invoices.drop("row_no", "entries")


def channel_payment_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: ChannelTerms = TERMS,
) -> DataFrame:
    """Publish invoices and their payment requests (totals in figures and words), and return the requests."""
    lake = Lake(spark, data_dir)
    months = resolve_billing_months(lake, months)
    invoices = stage(reports.build_invoices(read_priced(lake, months, terms), terms))
    requests = reports.payment_requests(invoices)
    outputs = {
        "invoices": _build_invoice_report(invoices),
        "payment_requests": Report(requests, split_by="scheme"),
    }
    publish_months(outputs, _folder(spark, out_dir), months)
    return requests


def carrier_loan_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: ChannelTerms = TERMS,
) -> DataFrame:
    """Publish and return the carrier's monthly extract of billed leads."""
    lake = Lake(spark, data_dir)
    months = resolve_billing_months(lake, months)
    extract = stage(reports.carrier_report(read_priced(lake, months, terms), terms))
    publish_months(
        {"carrier_report": _build_carrier_report(extract)},
        _folder(spark, out_dir),
        months,
    )
    return extract


def _build_invoice_report(invoices: DataFrame) -> Report:
    return Report(invoices.drop("entries"), order_by=["scheme", "row_no"])


def _build_carrier_report(extract: DataFrame) -> Report:
    return Report(extract.drop("basis", "line_id"), "report_date")


def _folder(spark: SparkSession, out_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, out_dir)}/multichannel"
