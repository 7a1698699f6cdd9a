"""Audit lead matches where the settlement used the lead ID as a tie-breaker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.operators.conform import union_with_source
from leadtally.operators.dedup import find_duplicates, latest_rows_per_key
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.plans.commission import settlement as commission
from leadtally.plans.partners import COMMISSION_LENDER, TIERED_LENDER
from leadtally.plans.tiered import settlement as tiered
from leadtally.plans.tiered.claims import read_claims
from leadtally.scratch import stage
from leadtally.sources.lake import Lake

TIE_BREAK_KEYS = ["statement_month", "phone"]


def same_day_lead_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone-match candidates that were sent on the same day, leaving lead ID as the only tie-breaker.

    The result has one row per partner, statement month and tied lead, with a ``chosen`` flag and the number of
    affected ``claims``. It covers the tiered lender's matches and the commission lender's band repairs.
    """
    lake = Lake(spark, data_dir)
    candidates = union_with_source(
        {
            TIERED_LENDER: _get_tiered_candidates(lake),
            COMMISSION_LENDER: _get_commission_candidates(lake),
        },
        "partner",
    )
    flagged = candidates.selectExpr(
        "partner",
        *TIE_BREAK_KEYS,
        "sent_date",
        "lead_id",
        "lead_id = winner AS chosen",
        "claims"
    )
    return find_duplicates(stage(flagged), ["partner", *TIE_BREAK_KEYS])


def _get_tiered_candidates(lake: Lake) -> DataFrame:
    candidates = stage(tiered.read_candidates(lake))
    phone_matches = tiered.match_claims(
        read_claims(lake), candidates, lake.rules
    ).filter("match_tier = 'phone'")
    monthly_candidates = candidates.withColumns(
        {"statement_month": F.explode("months"), "phone": F.col("normal_phone")}
    )
    return lookup(
        monthly_candidates,
        _get_selected_leads(phone_matches, "normal_phone"),
        TIE_BREAK_KEYS,
        "inner",
    )


def _get_commission_candidates(lake: Lake) -> DataFrame:
    sent_leads = commission.sent_leads(lake["leads"]).selectExpr(
        "phone_number AS phone", "sent_date", "lead_id"
    )
    repaired_claims = commission.read_priced(lake).filter("contradicted")
    latest_leads = latest_rows_per_key(sent_leads, ["phone"], "sent_date").distinct()
    return lookup(
        latest_leads,
        _get_selected_leads(repaired_claims, "phone_number"),
        ["phone"],
        "inner",
    )


def _get_selected_leads(matched_claims: DataFrame, phone_column: str) -> DataFrame:
    return summarize(
        matched_claims.withColumn("phone", F.col(phone_column)),
        TIE_BREAK_KEYS,
        winner=F.max("lead_id"),
        claims=F.count("*"),
    )
