"""Audit reports for manual review before billing the tiered lender."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.identities import strip_leading_zeros
from leadtally.functions.money import MONEY_TOTAL, total
from leadtally.functions.rules import evaluate_rules, rule
from leadtally.operators.dedup import find_duplicates
from leadtally.operators.matching import match_near
from leadtally.operators.summaries import summarize
from leadtally.plans.tiered.claims import gross_fee, read_claims
from leadtally.plans.tiered.settlement import (
    match_claims,
    read_candidates,
    read_matched,
)
from leadtally.plans.tiered.terms import CARD, LOAN, TERMS, TieredTerms
from leadtally.scratch import stage
from leadtally.sources.lake import Lake
from leadtally.sources.rule_book import RuleBook


def compute_unmatched_rate(matched: DataFrame, terms: TieredTerms = TERMS) -> DataFrame:
    """Count each month's claims by match tier and check that the unmatched rate is below the threshold."""
    claim_count = F.count("*")
    unmatched_count = F.count_if(F.isnull("lead_id"))
    return summarize(
        matched,
        ["statement_month"],
        claims=claim_count,
        by_phone=F.count_if(F.col("match_tier") == "phone"),
        by_nid=F.count_if(F.col("match_tier") == "nid"),
        unmatched=unmatched_count,
        unmatched_pct=100 * unmatched_count / claim_count,
        passes=100 * unmatched_count < terms.max_unmatched_percent * claim_count,
        unmatched_fee=total(F.when(F.isnull("lead_id"), F.col("fee_gross"))),
    )


def find_band_violations(matched: DataFrame, terms: TieredTerms = TERMS) -> DataFrame:
    """Find claims whose lead score is outside the claimed band for the lead's scoring model version."""
    score_ranges = [
        (bounds, {"model_version": version, "checked_band": band})
        for version, bands in terms.valid_scores.items()
        for band, bounds in bands.items()
    ]
    min_score = evaluate_rules(
        rule(bounds.low, **conditions) for bounds, conditions in score_ranges
    )
    max_score = evaluate_rules(
        rule(bounds.high, **conditions) for bounds, conditions in score_ranges
    )
    score = F.col("effective_score")
    return (
        matched.withColumn(
            "checked_band",
            F.when(F.col("product_type") == CARD, CARD).otherwise(_loan_band(terms)),
        )
        .select(
            "line_id",
            "statement_month",
            "lead_id",
            "model_version",
            "checked_band",
            "effective_score",
        )
        .withColumn(
            "direction",
            F.when(score < min_score, "below").when(score > max_score, "above"),
        )
        .filter("direction IS NOT NULL")
    )


def find_price_mismatches(claims: DataFrame) -> DataFrame:
    """Find loans whose claimed gross fee is missing or differs from the list price."""
    return claims.filter(
        (F.col("product_type") == LOAN) & ~F.equal_null("fee_w_vat", "fee_gross")
    ).select(
        "line_id",
        "statement_month",
        "contract_no",
        "score_band",
        "loan_amount",
        "fee_w_vat",
        "fee_gross",
        F.expr("fee_gross - fee_w_vat").cast(MONEY_TOTAL).alias("difference"),
    )


def find_identity_mismatches(matched: DataFrame) -> DataFrame:
    """Find claims whose national id differs from the matched lead's or cannot be compared with it."""
    mismatch_type = (
        F.when(F.isnull("lead_id"), "no_lead")
        .when(F.isnull("claim_nid") & F.isnull("lead_nid"), "both_missing")
        .when(F.isnull("claim_nid"), "claim_missing")
        .when(F.isnull("lead_nid"), "lead_missing")
        .when(
            strip_leading_zeros("claim_nid") == strip_leading_zeros("lead_nid"),
            "leading_zeros",
        )
        .otherwise("different")
    )
    return (
        matched.selectExpr(
            "line_id",
            "statement_month",
            "lead_id",
            "national_id AS claim_nid",
            "nid AS lead_nid",
        )
        .filter("(claim_nid = lead_nid) IS NOT TRUE")
        .withColumn("kind", mismatch_type)
    )


def find_duplicate_contracts(claims: DataFrame) -> DataFrame:
    """Find claims with a duplicate contract number within a statement. Every duplicate is still billed."""
    lines = claims.select(
        "line_id", "statement_month", "contract_no", "product_type", "fee_gross"
    )
    return find_duplicates(lines, ["statement_month", "contract_no"])


def find_duplicate_products(claims: DataFrame, rules: RuleBook) -> DataFrame:
    """Find claims that share a normalized phone and product type within a statement."""
    columns = [
        "line_id",
        "statement_month",
        "normal_phone",
        "product_type",
        "contract_no",
        "fee_gross",
    ]
    lines = rules.with_normal_phone(claims).select(*columns)
    return find_duplicates(lines, ["statement_month", "normal_phone", "product_type"])


def summarize_repricing(matched: DataFrame, terms: TieredTerms = TERMS) -> DataFrame:
    """Compare billed and repriced fees by month, claimed band and the highest band the lead's score qualifies for."""
    true_band = evaluate_rules(
        rule(band, model_version=version, effective_score=bands[band])
        for version, bands in terms.valid_scores.items()
        for band in reversed(terms.loan_bands)
    )
    loans = matched.filter(
        (F.col("product_type") == LOAN) & F.isnotnull("lead_id")
    ).withColumns({"claimed_band": _loan_band(terms), "true_band": true_band})
    billed = total("fee_gross")
    repriced = total(
        F.when(F.isnull("true_band"), F.col("fee_gross")).otherwise(
            gross_fee("true_band", terms)
        )
    )
    return summarize(
        loans,
        ["statement_month", "claimed_band", "true_band"],
        loans=F.count("*"),
        billed_gross=billed,
        repriced_gross=repriced,
        difference=(repriced - billed).cast(MONEY_TOTAL),
    ).fillna({"claimed_band": "other", "true_band": "none"})


def tiered_unmatched_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each statement's rate of unmatched claims; a rate below 5% passes."""
    return compute_unmatched_rate(read_matched(Lake(spark, data_dir)))


def tiered_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose lead score is below or above the band claimed by the lender."""
    return find_band_violations(read_matched(Lake(spark, data_dir)))


def tiered_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose claimed gross fee differs from the list price."""
    return find_price_mismatches(read_claims(Lake(spark, data_dir)))


def tiered_identity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose national id differs from the matched lead's, labeled by mismatch type."""
    return find_identity_mismatches(read_matched(Lake(spark, data_dir)))


def tiered_repeated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones with multiple loans or multiple cards in a month, possibly one sale under two contract numbers."""
    lake = Lake(spark, data_dir)
    return find_duplicate_products(read_claims(lake), lake.rules)


def tiered_repricing_by_true_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fees that loans would earn if priced at the band their lead's score qualifies for."""
    return summarize_repricing(read_matched(Lake(spark, data_dir)))


def unmatched_claim_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy match for each unmatched claim, allowing one wrong phone digit or an id missing leading zeros."""
    lake = Lake(spark, data_dir)
    candidates = read_candidates(lake)
    unmatched = match_claims(read_claims(lake), candidates, lake.rules).filter(
        "lead_id IS NULL"
    )
    return match_near(
        stage(
            unmatched.selectExpr(
                "line_id", "statement_month", "normal_phone", "national_id AS nid"
            )
        ),
        candidates,
    )


def _loan_band(terms: TieredTerms) -> Column:
    return F.when(F.col("score_band").isin(*terms.loan_bands), F.col("score_band"))
