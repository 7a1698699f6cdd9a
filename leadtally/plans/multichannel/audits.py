"""Data quality checks on the multichannel lender's verdicts and pass-through figures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import utc_day
from leadtally.functions.money import VAT_RATE, safe_divide
from leadtally.functions.pricing import fee_rate, price_percent
from leadtally.functions.rules import decode, apply_overrides, rule
from leadtally.operators.conform import union_all
from leadtally.operators.dedup import find_duplicates
from leadtally.operators.deliveries import get_latest_delivery_lines
from leadtally.operators.joins import lookup, semi_join_or_filter
from leadtally.operators.matching import match_against_full_log
from leadtally.operators.summaries import profile_repeat_leads, summarize
from leadtally.plans.multichannel.settlement import (
    ACCEPTED,
    REJECTED,
    filter_billable_loans,
    classify_leads,
    read_loans,
    read_verdicts,
    sent_leads,
    is_within_window,
)
from leadtally.plans.multichannel.terms import TERMS, ChannelTerms
from leadtally.scratch import stage
from leadtally.sources.lake import Lake

VERDICT_EXCEPTION_CHECKS = ("dup_id", "dup_phone", "dup_nid", "not_our_lead")
SEEN_BEFORE_REASON = "Seen before"
VERDICT_CODES = {ACCEPTED: 1, REJECTED: 0}
UNDECIDED_CODE = 2


def find_verdict_exceptions(
    verdicts: DataFrame, classified_leads: DataFrame
) -> DataFrame:
    """Find verdicts with a duplicate lead id, phone or national id in a billing month, or for a lead we never sent."""
    id_cols = ["billing_month", "line_id", "lead_id"]
    joined = lookup(verdicts.select(*id_cols), classified_leads, ["lead_id"])

    values = joined.selectExpr(
        *id_cols,
        "string(lead_id) AS dup_id",
        "phone_number AS dup_phone",
        "nid AS dup_nid"
    )
    duplicates = find_duplicates(
        values.unpivot(id_cols, None, "check_name", "shared_value"),
        ["billing_month", "check_name", "shared_value"],
    )
    unmatched = joined.filter("sent_date IS NULL").select(
        *id_cols, F.lit("not_our_lead").alias("check_name")
    )
    return union_all([duplicates, unmatched]).select(
        "billing_month",
        "line_id",
        "check_name",
        "lead_id",
        "shared_value",
        "group_size",
    )


def audit_claims(
    billable_loans: DataFrame, leads: DataFrame, terms: ChannelTerms = TERMS
) -> DataFrame:
    """Return billable loans whose fee, VAT or day count differs from the expected value or cannot be validated."""
    sent_dates = leads.select("lead_id", utc_day("sent_at").alias("sent_date"))
    expected_fee = price_percent("loanamount", fee_rate("telco", terms.rates))
    expected_days = F.datediff(utc_day("disburse_date"), "sent_date")
    net = F.col("fee_non_vat")
    gross = F.col("fee_vat")
    audited = match_against_full_log(billable_loans, sent_dates).select(
        "line_id",
        "statement_month",
        "lead_id",
        expected_fee.alias("expected_fee"),
        _is_false_or_null(F.abs(expected_fee - net) < 1).alias("fee_differs"),
        _is_false_or_null(F.abs(gross - net * (1 + VAT_RATE)) < 1).alias("vat_differs"),
        expected_days.alias("own_days"),
        _is_false_or_null(F.abs(expected_days - F.col("no_of_days")) <= 1).alias(
            "days_differ"
        ),
    )
    return audited.filter("fee_differs OR vat_differs OR days_differ")


def get_billed_verdicts(
    verdicts: DataFrame, loans: DataFrame, terms: ChannelTerms = TERMS
) -> DataFrame:
    """Return the verdicts for billed leads. A lead with a loan counts as accepted regardless of its verdict.

    ``overruled`` flags leads the lender had rejected. ``undecided`` flags any verdict other than exactly Y or N.
    """
    in_window = loans.filter(is_within_window(terms)).withColumnRenamed(
        "statement_month", "billing_month"
    )
    billed = semi_join_or_filter(
        verdicts,
        in_window,
        ["billing_month", "lead_id"],
        F.col("telco") == terms.per_lead_carrier,
    )
    settled_flag = apply_overrides(
        "qualify_flag", [rule(ACCEPTED, telco=tuple(terms.per_loan_carriers))]
    )
    code = decode("qualify_flag", VERDICT_CODES, UNDECIDED_CODE)
    flags = {
        "verdict_code": code,
        "overruled": code == VERDICT_CODES[REJECTED],
        "undecided": code == UNDECIDED_CODE,
    }
    return billed.drop("submit_data").withColumns(
        {"settled_flag": settled_flag, **flags}
    )


def compute_verdict_rates(
    feedback: DataFrame, leads: DataFrame, terms: ChannelTerms = TERMS
) -> DataFrame:
    """Compute verdict counts and acceptance rates per month, carrier and channel from the latest deliveries."""
    lines = get_latest_delivery_lines(feedback).filter("lead_id IS NOT NULL")
    channels = classify_leads(leads, terms).select("lead_id", "channel")
    accepted, rejected = (
        F.count_if(F.col("qualify_flag") == verdict) for verdict in (ACCEPTED, REJECTED)
    )
    return summarize(
        lookup(lines, channels, ["lead_id"]).fillna({"channel": "unknown"}),
        ["statement_month", "telco", "channel"],
        lines=F.count("*"),
        leads=F.count_distinct("lead_id"),
        accepted=accepted,
        rejected=rejected,
        undecided=F.count("*") - accepted - rejected,
        seen_before=F.count_if(F.col("reason") == SEEN_BEFORE_REASON),
        acceptance_rate=safe_divide(accepted, accepted + rejected),
    )


def channel_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdict lines with a duplicate lead id, phone or national id, or for a lead we never sent."""
    lake = Lake(spark, data_dir)
    return find_verdict_exceptions(
        read_verdicts(lake), stage(classify_leads(lake["leads"]))
    )


def channel_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lender's reported fees and day counts against the contract rates and the lead log."""
    lake = Lake(spark, data_dir)
    return audit_claims(
        filter_billable_loans(read_loans(lake), read_verdicts(lake)), lake["leads"]
    )


def channel_billed_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts for billed leads, flagging leads that were rejected but later received a loan."""
    lake = Lake(spark, data_dir)
    return get_billed_verdicts(read_verdicts(lake), read_loans(lake))


def feedback_verdicts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads the lender accepted, rejected or had seen before, by month, carrier and channel."""
    lake = Lake(spark, data_dir)
    return compute_verdict_rates(lake["lead_feedback"], lake["leads"])


def repeat_borrower_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile national ids sent to the lender more than once: send count, dates and number of months."""
    return profile_repeat_leads(sent_leads(Lake(spark, data_dir)["leads"]), "nid")


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
