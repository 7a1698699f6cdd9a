"""Loan revenue analytics: marketing attribution, the lead funnel, and cross-lender conversions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtally.functions.dates import format_month
from leadtally.functions.money import MONEY_TOTAL, safe_divide, total
from leadtally.operators.joins import lookup
from leadtally.operators.matching import match_against_full_log
from leadtally.operators.periods import Months
from leadtally.operators.summaries import summarize
from leadtally.plans.finance.ledger import compute_loan_fees
from leadtally.plans.leads.marketing import attach_source
from leadtally.plans.leads.profile import enrich_leads, one_per_lead
from leadtally.plans.partners import LOAN_LENDERS, TIERED_LENDER
from leadtally.scratch import stage
from leadtally.sources.lake import Lake
from leadtally.sources.rule_book import RuleBook


def rank_sources(ledger: DataFrame) -> DataFrame:
    """Aggregate fees by month and marketing source, adding each source's share, rank and running total."""
    source_totals = summarize(
        ledger.fillna({"lead_source": "No trail"}),
        ["billing_month", "lead_source"],
        entries=F.count("*"),
        leads=F.count_distinct("lead_id"),
        net_fee=total("net_fee"),
    )

    # These windows run over one aggregated row per month and source, not the full ledger.
    month_window = Window.partitionBy("billing_month")
    cumulative_window = Window.partitionBy("lead_source").orderBy("billing_month")
    return source_totals.withColumns(
        {
            "fee_share": safe_divide("net_fee", F.sum("net_fee").over(month_window)),
            "fee_rank": F.rank().over(month_window.orderBy(F.desc("net_fee"))),
            "fee_to_date": F.sum("net_fee").over(cumulative_window).cast(MONEY_TOTAL),
        }
    )


def build_conversion_funnel(leads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate the loan partners' sent, qualified and billed leads and fees by month, lender, carrier and channel."""
    lender = F.col("bank_code")
    is_loan_partner = lender.isin(*LOAN_LENDERS) | lender.startswith(TIERED_LENDER)
    sent_leads = one_per_lead(
        enrich_leads(
            leads.filter(is_loan_partner & F.col("was_sent") & F.isnotnull("sent_at"))
        )
    )

    # Both sides have one row per lead and are already partitioned by lead_id, so this join needs no extra shuffle.
    leads_with_fees = sent_leads.join(
        summarize(ledger, ["lead_id"], earned=total("net_fee")), "lead_id", "left"
    )
    return summarize(
        leads_with_fees.fillna("unknown", ["telco_code", "channel"]),
        [
            format_month("sent_date").alias("sent_month"),
            "bank_code",
            "telco_code",
            "channel",
        ],
        sent=F.count("*"),
        qualified=F.count_if("qualified"),
        billed=F.count("earned"),
        net_fee=total("earned"),
    ).withColumns(
        {
            "billed_rate": safe_divide("billed", "sent"),
            "fee_per_lead": safe_divide("net_fee", "sent"),
        }
    )


def get_conversions(ledger: DataFrame, leads: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the ledger rows that have a disbursement date and match a lead with a phone number."""
    phones = leads.filter("phone_number IS NOT NULL").select("lead_id", "phone_number")
    matched = rules.with_normal_phone(
        match_against_full_log(
            ledger.filter("converted_on IS NOT NULL"), phones, "inner"
        )
    )
    return matched.selectExpr(
        "partner",
        "line_id",
        "lead_id",
        "normal_phone",
        "converted_on AS disbursed_date",
    )


def find_cross_partner_conversions(
    conversions: DataFrame,
    partners: Sequence[str] = LOAN_LENDERS,
    lookback_days: int = 30,
) -> DataFrame:
    """Find conversions whose phone converted with another partner on the same day or up to ``lookback_days`` earlier.

    To avoid a self-join, conversions are counted per phone, day and partner, then summed over a sliding window.
    Even a hot key, such as a broker's phone, contributes at most one row per calendar day and partner.
    """
    daily_keys = ["normal_phone", "disbursed_date", "partner"]
    lookback_window = (
        Window.partitionBy("normal_phone")
        .orderBy("day")
        .rangeBetween(-lookback_days, 0)
    )
    counts, last_days = [], []
    for partner in partners:
        is_partner = F.col("partner") == partner
        counts.append(
            F.when(
                ~is_partner,
                F.sum(F.when(is_partner, F.col("loans"))).over(lookback_window),
            )
        )
        last_days.append(
            F.when(
                ~is_partner,
                F.max(F.when(is_partner, F.col("day"))).over(lookback_window),
            )
        )

    daily_counts = summarize(conversions, daily_keys, loans=F.count("*")).withColumn(
        "day", F.unix_date("disbursed_date")
    )
    cross_partner_stats = daily_counts.select(
        *daily_keys,
        sum(map(F.zeroifnull, counts)).alias("neighbours"),
        sum(count.isNotNull().cast("int") for count in counts).alias("other_partners"),
        (F.col("day") - F.greatest(*last_days)).alias("days_since_nearest"),
    )
    return lookup(
        conversions, cross_partner_stats.filter("neighbours > 0"), daily_keys, "inner"
    )


def revenue_by_marketing_source(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Rank the marketing sources by the fees they earned each month across the three loan partners."""
    lake = Lake(spark, data_dir)
    return rank_sources(
        attach_source(compute_loan_fees(lake, months), lake["lead_trails"], lake.rules)
    )


def lead_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly conversion funnel from sent to billed leads, including the fee earned per lead sent."""
    lake = Lake(spark, data_dir)
    return build_conversion_funnel(lake["leads"], compute_loan_fees(lake))


def cross_lender_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed loans and cards whose phone also converted with another partner within the previous 30 days."""
    lake = Lake(spark, data_dir)
    return find_cross_partner_conversions(
        stage(get_conversions(compute_loan_fees(lake), lake["leads"], lake.rules))
    )
