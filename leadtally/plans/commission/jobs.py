"""Monthly billing and statement appendices for the commission lender. Output goes to ``<out_dir>/commission``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.money import MONEY_TOTAL, total, vat, add_vat
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.periods import Months
from leadtally.operators.statements import build_statement
from leadtally.plans.commission import audits
from leadtally.plans.commission.settlement import read_lines, read_priced, settle_lines
from leadtally.plans.commission.terms import TERMS, CommissionTerms
from leadtally.plans.intake.quarantine import report_unparseable
from leadtally.plans.leads.marketing import attach_source
from leadtally.plans.leads.profile import classify_sender
from leadtally.scratch import resolve_output_folder, stage
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months, scan_months
from leadtally.sources.rule_book import RuleBook

LEDGER_SCHEMA = """
    line_id bigint, statement_month date, contract_no string, product_name string, lead_id bigint,
    phone_number string, batch_date date, channel string, product_code string, telco_code string,
    loan_amount decimal(20,4), disbursed_date date, fee_level decimal(9,6), price decimal(20,4),
    commission decimal(20,4), lead_source string
"""
DETAIL_SCHEMA = """
    statement_month date, route string, line_id bigint, lead_id bigint, batch_date date, disbursed_date date,
    channel string, sender string, product_name string, contract_no string, loan_amount decimal(20,4),
    commission decimal(20,4)
"""
UNROUTED = "unrouted"
ROUTES = ("scored", "unscored", UNROUTED)


def build_detail_report(priced_lines: DataFrame, rules: RuleBook) -> Report:
    """Build the detail report, split by product route. Products with no routing rule are kept as ``unrouted``."""
    routed_lines = rules.with_outcome(priced_lines, "product_name", "product_route")
    route = F.coalesce("product_route", F.lit(UNROUTED))
    detail = conform_to_schema(
        routed_lines.withColumns({"route": route, "sender": classify_sender()}),
        DETAIL_SCHEMA,
    )
    return Report(detail, split_by="route", sections=ROUTES)


def build_appendices(detail: DataFrame) -> DataFrame:
    """Build one numbered statement per month and route. Footers are rounded independently, so they may not add up."""
    keys = ["statement_month", "route"]
    lines = detail.selectExpr(
        *keys,
        "line_id",
        "batch_date",
        "product_name",
        "contract_no",
        "commission AS amount",
    )
    footers = {
        "TOTAL": {"amount": F.bround(total("amount")).cast(MONEY_TOTAL)},
        "VAT": {"amount": vat(total("amount"), decimals=0)},
        "TOTAL AFTER VAT": {"amount": add_vat(total("amount"), decimals=0)},
    }
    return build_statement(lines, keys, ["line_id"], footers)


def recon_commission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: CommissionTerms = TERMS,
) -> DataFrame:
    """Settle the commission lender's loans, publish the ledger with its details and audits, and return the ledger.

    The ledger bills the claimed ``commission`` and includes the recomputed ``price`` for comparison.
    """
    lake = Lake(spark, data_dir)
    months = lake.statement_months(months, "commission_claims")
    quarantine_reports = report_unparseable(lake, ["commission_claims"], months)
    lines, referenced_leads = read_lines(lake, months)
    priced_lines = stage(
        attach_source(
            settle_lines(lake, lines, referenced_leads, terms),
            lake["lead_trails"],
            lake.rules,
        )
    )
    ledger = conform_to_schema(priced_lines, LEDGER_SCHEMA)
    reports = {
        "ledger": Report(ledger),
        "detail": build_detail_report(priced_lines, lake.rules),
        "band_summary": Report(
            audits.summarize_by_band(priced_lines),
            order_by=["row_type", "product_code"],
        ),
        "fee_variance": Report(
            audits.compute_fee_variance(priced_lines),
            order_by=["row_type", "product_code", "product_name"],
        ),
        "band_coverage": Report(audits.compute_band_coverage(priced_lines)),
        "unmatched": Report(
            audits.find_unmatched_lines(lines, referenced_leads, terms)
        ),
        **quarantine_reports,
    }
    publish_months(
        reports, f"{resolve_output_folder(spark, out_dir)}/commission", months
    )
    return ledger


def commission_statement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: CommissionTerms = TERMS,
) -> DataFrame:
    """Publish and return the lender's monthly appendices for scored and unscored products.

    The detail files are refreshed first and the appendices are built from them, so the two stay consistent.
    """
    lake = Lake(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/commission"
    months = lake.statement_months(months, "commission_claims")
    publish_months(
        {"detail": build_detail_report(read_priced(lake, months, terms), lake.rules)},
        folder,
        months,
    )

    appendices = build_appendices(
        scan_months(
            spark, f"{folder}/detail", DETAIL_SCHEMA, months, keep_empty_text=True
        )
    )
    publish_months(
        {"statement": Report(appendices, split_by="route", order_by=["row_no"])},
        folder,
        months,
    )
    return appendices
