"""Two-way reconciliation of internal and vendor signature logs by phone number. Output goes to ``<out_dir>/esign``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import utc_midnight, utc_month
from leadtally.functions.documents import json_text
from leadtally.operators.audits import (
    find_one_sided_duplicates,
    explain_unmatched,
    count_by_side,
    find_one_sided_keys,
)
from leadtally.operators.dedup import dedupe
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.plans.esign.vendor import (
    get_file_outcomes,
    quarantined_files,
    scan_vendor_files,
    vendor_signings,
)
from leadtally.plans.partners import CARD_LENDER
from leadtally.scratch import resolve_output_folder, stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.reports import write_reports

# Go-live date for signing through the vendor.
SIGNING_FROM = date(2023, 5, 20)

PHONE = "phone_number"


def extract_internal_signings(
    application_log: DataFrame, applications: DataFrame, since: date = SIGNING_FROM
) -> DataFrame:
    """Extract signing events of any status for the card lender's applications."""
    signings = application_log.filter(
        (F.col("kind") == "esign") & (F.col("created_at") >= utc_midnight(since))
    )
    applicants = applications.filter(F.col("lead_client_code") == CARD_LENDER).select(
        "application_id",
        F.col("lead_phone_number").alias(PHONE),
        "lead_unique_token",
        "state_info",
    )
    return lookup(signings, applicants, ["application_id"], "inner").select(
        "log_id",
        "application_id",
        PHONE,
        "lead_unique_token",
        F.col("created_at").alias("signed_at"),
        utc_month("created_at").alias("signed_month"),
        json_text("state_info", "$.state_track[0].at").alias("onboarding_at"),
        "status",
    )


def build_signature_register(signings: DataFrame) -> DataFrame:
    """Deduplicate completed signings by phone number and token, keeping the earliest."""
    return dedupe(
        _filter_by_status(signings, "signed"),
        [PHONE, "lead_unique_token"],
        ["signed_at", "log_id"],
    )


def summarize_signing_activity(signings: DataFrame) -> DataFrame:
    """Count signings, distinct tokens and duplicated tokens per month and status."""
    group_keys = ["signed_month", "status"]
    token_counts = summarize(
        signings, [*group_keys, "lead_unique_token"], signings=F.count("*")
    )
    return summarize(
        token_counts,
        group_keys,
        signings=F.sum("signings"),
        tokens=F.count("lead_unique_token"),
        repeated_tokens=F.count_if(
            F.isnotnull("lead_unique_token") & (F.col("signings") > 1)
        ),
    )


def split_latest_month(vendor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the vendor rows into the latest month with data and all earlier months."""
    is_latest = F.col("file_month") == vendor.agg(F.max("file_month")).first()[0]
    return vendor.filter(is_latest), vendor.filter(~is_latest)


def find_unmatched_phones(
    signings: DataFrame,
    vendor_latest: DataFrame,
    vendor_history: DataFrame,
    applications: DataFrame,
) -> DataFrame:
    """Return phone numbers found only internally or only in the latest vendor files, with possible explanations."""
    internal_phones, vendor_phones = (
        df.select(PHONE, "signed_month")
        for df in (build_signature_register(signings), vendor_latest)
    )
    unmatched = find_one_sided_keys(
        internal_phones, vendor_phones, PHONE, first_month=F.min("signed_month")
    ).select(
        PHONE,
        F.when(F.col("our_count") > 0, "ours_only")
        .otherwise("vendor_only")
        .alias("side"),
        F.expr("our_count + their_count").alias("records"),
        "first_month",
    )
    evidence = {
        "in_earlier_file": vendor_history,
        "has_application": applications.withColumnRenamed("lead_phone_number", PHONE),
        "has_expired": _filter_by_status(signings, "expired"),
    }
    return explain_unmatched(unmatched, PHONE, evidence)


def find_duplicate_mismatches(
    signings: DataFrame, vendor_latest: DataFrame
) -> DataFrame:
    """Return phone numbers with multiple completed signings in exactly one of the two sources."""
    return find_one_sided_duplicates(
        _filter_by_status(signings, "signed"), vendor_latest, PHONE
    ).select(
        PHONE,
        F.when(F.col("our_count") > 1, "ours").otherwise("vendor").alias("repeated_on"),
        "our_count",
        F.col("their_count").alias("vendor_count"),
    )


def compute_monthly_gaps(register: DataFrame, vendor: DataFrame) -> DataFrame:
    """Match by phone number within each month, and count shared phones and each source's total and unmatched rows."""
    phone_counts = count_by_side(
        register.selectExpr("signed_month AS billing_month", PHONE),
        vendor.selectExpr("file_month AS billing_month", PHONE),
        ["billing_month", PHONE],
    )
    is_matched = F.expr(f"{PHONE} IS NOT NULL AND our_count > 0 AND their_count > 0")
    return summarize(
        phone_counts,
        ["billing_month"],
        our_rows=F.sum("our_count"),
        vendor_rows=F.sum("their_count"),
        ours_only=F.sum(F.when(is_matched, 0).otherwise(F.col("our_count"))),
        vendor_only=F.sum(F.when(is_matched, 0).otherwise(F.col("their_count"))),
        shared_phones=F.count_if(is_matched),
    )


def esign_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return completed internal signings, deduplicated by phone and token, with the onboarding time."""
    register = stage(build_signature_register(_read_signings(Lake(spark, data_dir))))
    write_reports(
        {"register": register},
        f"{resolve_output_folder(spark, out_dir)}/esign",
        replace=True,
    )
    return register


def recon_esign(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the internal log with the latest vendor workbooks, publish the reports and return the differences."""
    lake = Lake(spark, data_dir)
    signings, scanned = run_concurrently(
        spark,
        [
            lambda: stage(_read_signings(lake)),
            lambda: stage(scan_vendor_files(lake.files("vendor_files"))),
        ],
    )
    vendor = vendor_signings(scanned)
    vendor_latest, vendor_history = split_latest_month(vendor)
    unmatched = stage(
        find_unmatched_phones(
            signings, vendor_latest, vendor_history, lake["applications"]
        )
    )
    by_month = summarize(
        unmatched,
        ["first_month", "side"],
        phones=F.count("*"),
        records=F.sum("records"),
    )
    reports = {
        "register": build_signature_register(signings),
        "differences": unmatched,
        "differences_by_month": by_month,
        "one_sided_repeats": find_duplicate_mismatches(signings, vendor_latest),
        "vendor_rows_without_phone": vendor.filter(F.isnull(PHONE)),
        "quarantined_files": quarantined_files(get_file_outcomes(scanned)),
    }
    write_reports(
        reports, f"{resolve_output_folder(spark, out_dir)}/esign", replace=True
    )
    return unmatched


def esign_gaps_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the reconciliation for every month, returning internal-only, vendor-only and matched counts."""
    lake = Lake(spark, data_dir)
    vendor = vendor_signings(scan_vendor_files(lake.files("vendor_files")))
    return compute_monthly_gaps(build_signature_register(_read_signings(lake)), vendor)


def esign_duplicate_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone numbers with duplicate signings in the internal log or the latest vendor files, but not both."""
    lake = Lake(spark, data_dir)
    vendor = vendor_signings(scan_vendor_files(lake.files("vendor_files")))
    vendor_latest, _ = split_latest_month(stage(vendor.select("file_month", PHONE)))
    return find_duplicate_mismatches(_read_signings(lake), vendor_latest)


def esign_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internal signed, expired and pending signings per month, before deduplication, to check vendor invoices."""
    return summarize_signing_activity(_read_signings(Lake(spark, data_dir)))


def _read_signings(lake: Lake) -> DataFrame:
    return extract_internal_signings(lake["application_log"], lake["applications"])


def _filter_by_status(signings: DataFrame, status: str) -> DataFrame:
    return signings.filter(F.col("status") == status).drop("status")
