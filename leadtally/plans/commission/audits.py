"""Audit reports for manual review before billing the commission lender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import utc_day
from leadtally.functions.money import MONEY, MONEY_TOTAL, total, add_vat
from leadtally.functions.pricing import price_percent
from leadtally.operators.matching import match_exact
from leadtally.operators.periods import Months
from leadtally.operators.summaries import fee_summary, summarize, summarize_with_totals
from leadtally.plans.commission.settlement import band_rate, read_lines, read_priced
from leadtally.plans.commission.terms import TERMS, CommissionTerms
from leadtally.plans.leads.index import Leads
from leadtally.sources.lake import Lake


def compute_fee_variance(priced_lines: DataFrame) -> DataFrame:
    """Compare recomputed and claimed fees per month, band and product, with monthly totals."""
    return summarize_with_totals(
        priced_lines,
        ["statement_month"],
        ["product_code", "product_name"],
        claims=F.count("*"),
        loan_amount=total("loan_amount"),
        fee_recomputed=total("price"),
        fee_claimed=total("commission"),
        fee_claimed_gross=add_vat(total("commission")),
        variance=(total("price") - total("commission")).cast(MONEY_TOTAL),
    )


def summarize_by_band(priced_lines: DataFrame) -> DataFrame:
    """Aggregate loans and billed net and gross fees per month and band, with monthly totals."""
    return fee_summary(priced_lines, ["statement_month"], ["product_code"])


def audit_band_repairs(
    priced_lines: DataFrame, terms: CommissionTerms = TERMS
) -> DataFrame:
    """Return lines whose claimed band conflicted with the matched lead's, with sanity checks on the final lead."""
    original_price = price_percent("loan_amount", band_rate("matched_band", terms))
    return priced_lines.filter("contradicted").select(
        "line_id",
        "statement_month",
        "claimed_band",
        "matched_lead_id",
        "matched_band",
        F.col("lead_id").alias("final_lead_id"),
        F.col("product_code").alias("final_band"),
        (~F.equal_null("product_code", "claimed_band")).alias("still_differs"),
        F.expr("(batch_date > disbursed_date) IS TRUE").alias("lead_after_loan"),
        (F.col("price") - original_price).cast(MONEY).alias("price_change"),
    )


def compute_band_coverage(priced_lines: DataFrame) -> DataFrame:
    """Count matched lines per month whose lead has no band, before and after band repair."""
    return summarize(
        priced_lines,
        ["statement_month"],
        matched_lines=F.count("*"),
        matched_without_band=F.count_if(F.isnull("matched_band")),
        billed_without_band=F.count_if(F.isnull("product_code")),
    )


def find_unmatched_lines(
    lines: DataFrame, leads: Leads, terms: CommissionTerms = TERMS
) -> DataFrame:
    """Return unmatched claim lines, each with the first applicable reason. ``leads`` may belong to any lender."""
    lead_lookup = leads.rows.select(
        "lead_id",
        F.col("bank_code").eqNullSafe(terms.lender).alias("own_lead"),
        utc_day("sent_at").alias("logged_date"),
    )
    day_offset = F.datediff("sent_date", "logged_date")
    reason = (
        F.when(F.isnull("lead_id"), "no_lead_id")
        .when(F.isnull("own_lead"), "unknown_lead")
        .when(~F.col("own_lead"), "other_lender")
        .when(F.isnull("logged_date"), "no_send_time")
        .when(F.isnull("sent_date"), "no_sent_date")
        .when(day_offset != 0, "date_differs")
    )
    with_reasons = match_exact(
        lines, lead_lookup, ["lead_id"], "left", leads.join
    ).select(
        "line_id",
        "statement_month",
        "lead_id",
        "contract_no",
        "commission",
        reason.alias("reason"),
        F.when(F.col("own_lead"), day_offset).alias("days_off"),
    )
    return with_reasons.filter("reason IS NOT NULL")


def commission_fee_variance(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Return the lender's claimed fee, the recomputed fee and their variance per month, score band and product."""
    return compute_fee_variance(read_priced(Lake(spark, data_dir), months))


def commission_band_summary(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Return the net and gross fees billed to the lender per month and score band."""
    return summarize_by_band(read_priced(Lake(spark, data_dir), months))


def commission_band_repairs(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Return claims whose band conflicted with their lead's, with the replacement lead and resulting fee change."""
    return audit_band_repairs(read_priced(Lake(spark, data_dir), months))


def commission_unmatched_claims(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Return claims that are not billed because they match no lead, with the reason for each."""
    return find_unmatched_lines(*read_lines(Lake(spark, data_dir), months))
