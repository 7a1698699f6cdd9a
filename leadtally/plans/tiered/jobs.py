"""Ingestion, monthly reconciliation and statement jobs for the tiered lender. Writes to ``<out_dir>/tiered``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import reconcile
from leadtally.operators.deliveries import is_blank
from leadtally.operators.periods import Months
from leadtally.operators.summaries import total_last_order
from leadtally.plans.intake.quarantine import report_unparseable
from leadtally.plans.leads.marketing import attach_source
from leadtally.plans.tiered import audits, claims
from leadtally.plans.tiered.reports import (
    build_printable_statements,
    build_product_summary,
    build_receiver_summary,
)
from leadtally.plans.tiered.settlement import read_matched_lines, to_ledger
from leadtally.plans.tiered.terms import CARD, LOAN, TERMS, TieredTerms
from leadtally.scratch import resolve_output_folder, stage
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months

log = logging.getLogger(__name__)

DETAIL_COLUMNS = (
    "statement_month",
    "contract_no",
    "product_type",
    "receiver",
    "phone_number",
    "national_id",
    "lead_id",
    "score_band",
    "disbursed_date",
    "loan_amount",
    "fee_gross",
    "commission",
)


def ingest_tiered_claims(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: TieredTerms = TERMS,
) -> DataFrame:
    """Load the current sheets into a typed table, quarantine invalid lines, and return all lines with their status."""
    lake = Lake(spark, data_dir)
    months = lake.statement_months(months, "tiered_claims")
    raw_lines = claims.read_lines(lake, months)
    conformed = claims.conform_claims(raw_lines, terms)
    typed_claims = conformed.select(*claims.CLAIM_COLUMNS)
    outputs = {
        "claims": Report(
            typed_claims.filter(F.col("status") == claims.OK).drop("status"),
            file_format="parquet",
        ),
        "quarantine": Report(claims.get_quarantined_lines(conformed)),
    }
    counts = publish_months(outputs, _folder(spark, out_dir), months)

    n_lines, n_blank = raw_lines.agg(
        F.count("*"), F.count_if(is_blank(raw_lines))
    ).first()
    reconcile(
        "loaded, quarantined and blank tiered lines",
        n_lines,
        counts["claims"] + counts["quarantine"] + n_blank,
    )
    return typed_claims


def recon_tiered(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: TieredTerms = TERMS,
) -> DataFrame:
    """Reconcile loan and card claims, publish the ledger with its detail and audit reports, and return the ledger."""
    lake = Lake(spark, data_dir)
    months = lake.statement_months(months, "tiered_claims")
    unparseable_reports = report_unparseable(lake, ["tiered_claims"], months)
    lines = stage(
        attach_source(
            read_matched_lines(lake, months, terms), lake["lead_trails"], lake.rules
        )
    )
    matched = claims.price_claims(lines, terms)

    ledger = to_ledger(matched, terms)
    outputs = {
        "ledger": Report(ledger),
        "detail": Report(
            matched.select(*DETAIL_COLUMNS),
            split_by="product_type",
            sections=(LOAN, CARD),
        ),
        "fee_summary": Report(
            build_product_summary(matched), order_by=total_last_order("product_type")
        ),
        "fee_by_receiver": Report(
            build_receiver_summary(matched),
            order_by=["row_type", "receiver", "product_type"],
        ),
        "quarantine": Report(claims.get_quarantined_lines(lines)),
        "repeated_contracts": Report(audits.find_duplicate_contracts(matched)),
        "unmatched": Report(
            matched.filter("lead_id IS NULL")
            .select(*DETAIL_COLUMNS)
            .drop("lead_id", "receiver")
        ),
        "unmatched_rate": Report(audits.compute_unmatched_rate(matched, terms)),
        "band_violations": Report(audits.find_band_violations(matched, terms)),
        "price_mismatches": Report(audits.find_price_mismatches(matched)),
        "identity_mismatches": Report(audits.find_identity_mismatches(matched)),
        **unparseable_reports,
    }
    counts = publish_months(outputs, _folder(spark, out_dir), months)
    if counts["repeated_contracts"]:
        log.warning(
            "%d billed lines share a contract number; see repeated_contracts",
            counts["repeated_contracts"],
        )
    return ledger


def tiered_statement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: TieredTerms = TERMS,
) -> DataFrame:
    """Publish and return printable loan and card statements, excluding names, phone numbers and national IDs."""
    lake = Lake(spark, data_dir)
    months = lake.statement_months(months, "tiered_claims")
    statements = build_printable_statements(claims.read_claims(lake, months, terms))
    report = Report(statements, split_by="product_type", order_by=["row_no"])
    publish_months({"statement": report}, _folder(spark, out_dir), months)
    return statements


def _folder(spark: SparkSession, out_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, out_dir)}/tiered"
