"""Match tiered claims to leads by phone number, falling back to national ID."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import SECONDS_PER_DAY, utc_day, utc_midnight
from leadtally.functions.money import safe_divide
from leadtally.functions.rules import evaluate_rules, apply_overrides, rule
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.deliveries import get_current_deliveries
from leadtally.operators.joins import lookup_by_shuffle
from leadtally.operators.matching import match_waterfall
from leadtally.operators.periods import Months
from leadtally.operators.summaries import summarize
from leadtally.plans.leads.index import read_leads_covering_dates
from leadtally.plans.leads.profile import enrich_leads
from leadtally.plans.tiered.claims import conform_claims, price_claims, read_lines
from leadtally.plans.tiered.terms import CARD, LOAN, TERMS, TieredTerms
from leadtally.scratch import stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.rule_book import RuleBook

MATCH_TIERS = {"phone": ("normal_phone", "normal_phone"), "nid": ("national_id", "nid")}

CANDIDATE_COLUMNS = (
    "lead_id",
    "sent_date",
    "nid",
    "offer_product",
    "receiver",
    "bank_code",
    "bound_code",
    "telco_code",
    "logged_sender",
    "effective_score",
    "model_version",
)
LEDGER_SCHEMA = """
    line_id bigint, statement_month date, contract_no string, product_type string, bank_code string, lead_id bigint,
    batch_date date, channel string, product_code string, loan_amount decimal(20,4), disbursed_date date,
    fee_gross decimal(20,4), commission decimal(20,4), fee_rate double, sale_type string, lead_source string
"""


def get_lookback_windows(lines: DataFrame, terms: TieredTerms = TERMS) -> list[Row]:
    """Collect the lookback window (``first_day``, ``last_day``) of each statement ``month``.

    A window starts ``lookback_days`` before the statement's latest delivery date and ends on the last day of the
    statement month. With no lookback, it starts on the first eligible send date. The result is bounded by the number
    of months, so it is safe to collect.
    """
    lookback_start = F.date_sub(utc_day("delivered_at"), F.lit(terms.lookback_days))
    windows = get_current_deliveries(lines).select(
        F.col("statement_month").alias("month"),
        F.greatest(lookback_start, F.lit(terms.sent_after + timedelta(days=1))).alias(
            "first_day"
        ),
        F.last_day("statement_month").alias("last_day"),
    )
    return windows.collect()


def filter_eligible_leads(
    leads: DataFrame, first_day: date, last_day: date, terms: TieredTerms = TERMS
) -> DataFrame:
    """Return enriched, qualified leads forwarded to any of the lender's units within the inclusive date range."""
    # Compute the upper bound in epoch seconds: adding a day to a sentinel such as 9999-12-31 overflows a Python date.
    end_ts = F.timestamp_seconds(
        F.lit(((last_day - date(1970, 1, 1)).days + 1) * SECONDS_PER_DAY)
    )
    in_date_range = (F.col("sent_at") >= utc_midnight(first_day)) & (
        F.col("sent_at") < end_ts
    )
    lender_leads = leads.filter(
        F.col("bank_code").startswith(terms.lender) & in_date_range
    )
    return enrich_leads(lender_leads).filter("forwarded AND qualified")


def decode_product(leads: DataFrame, terms: TieredTerms = TERMS) -> DataFrame:
    """Add each lead's offered product type and the lender unit that received it."""
    return leads.withColumns(
        {
            "offer_product": evaluate_rules(terms.offered_products, LOAN),
            "receiver": evaluate_rules(terms.receivers, "TP"),
        }
    )


def find_candidate_leads(
    lake: Lake, lines: DataFrame, terms: TieredTerms = TERMS
) -> DataFrame:
    """Return the latest leads per phone number in each lookback window, with the statement ``months`` they apply to.

    The lead log is scanned once and is not duplicated per month. A lead stays the latest until the next send date for
    its phone number. Even for a hot key such as a broker's number, distinct send dates are bounded by the date range.
    """
    windows = get_lookback_windows(lines, terms)
    first_day = min((window.first_day for window in windows), default=terms.sent_after)
    last_day = max((window.last_day for window in windows), default=terms.sent_after)
    leads = read_leads_covering_dates(lake, first_day, last_day)
    enriched = decode_product(
        filter_eligible_leads(leads, first_day, last_day, terms), terms
    )
    eligible = stage(
        lake.rules.with_normal_phone(enriched)
        .select("normal_phone", *CANDIDATE_COLUMNS)
        .distinct()
    )

    latest_send_dates = (
        summarize(
            eligible, ["normal_phone"], days=F.sort_array(F.collect_set("sent_date"))
        )
        .select("*", F.posexplode("days").alias("position", "sent_date"))
        .withColumn("next_day", F.get("days", F.col("position") + 1))
        .select(
            "normal_phone", "sent_date", _months_where_latest(windows).alias("months")
        )
        .filter(F.size("months") > 0)
    )
    return lookup_by_shuffle(
        eligible, latest_send_dates, ["normal_phone", "sent_date"], "inner"
    )


def read_candidates(
    lake: Lake, months: Months = None, terms: TieredTerms = TERMS
) -> DataFrame:
    """Run :func:`find_candidate_leads` for the given statement months (all by default)."""
    return find_candidate_leads(lake, lake.statements("tiered_claims", months), terms)


def match_claims(
    claims: DataFrame, candidates: DataFrame, rules: RuleBook
) -> DataFrame:
    """Add the matching lead's columns to each claim, or nulls if unmatched. Both sides use normalized phone numbers."""
    return match_waterfall(rules.with_normal_phone(claims), candidates, MATCH_TIERS)


def read_matched_lines(
    lake: Lake, months: Months = None, terms: TieredTerms = TERMS
) -> DataFrame:
    """Read current lines, valid or not, with their status and matched lead for the given months (all by default)."""

    def stage_claims() -> DataFrame:
        return stage(
            lake.rules.with_normal_phone(
                conform_claims(read_lines(lake, months), terms)
            )
        )

    lines, candidates = run_concurrently(
        lake.spark, [stage_claims, lambda: read_candidates(lake, months, terms)]
    )
    return match_waterfall(lines, candidates, MATCH_TIERS)


def read_matched(
    lake: Lake, months: Months = None, terms: TieredTerms = TERMS
) -> DataFrame:
    """Read priced claims with their matched leads for the given months (all by default).

    The few invalid lines are dropped after matching, because filtering first would parse every cell several times.
    """
    return price_claims(read_matched_lines(lake, months, terms), terms)


def sale_type() -> Column:
    """Classify a claim as a direct sale of the offered product, a cross-sale, or unmatched."""
    return (
        F.when(F.isnull("lead_id"), "lead_not_found")
        .when(F.col("product_type") == F.col("offer_product"), "direct_sale")
        .otherwise("cross_sale")
    )


def with_ledger_columns(matched: DataFrame, terms: TieredTerms = TERMS) -> DataFrame:
    """Add the ledger columns to matched claims. Claims without a lead are billed under the lender's code."""
    columns = {
        "bank_code": F.coalesce("bank_code", F.lit(terms.lender)),
        "batch_date": F.col("sent_date"),
        "channel": F.coalesce("logged_sender", F.lit("sms")),
        "product_code": apply_overrides(
            "bound_code", [rule(F.col("score_band"), lead_id=None)]
        ),
        "fee_rate": safe_divide("commission", "loan_amount"),
        "sale_type": sale_type(),
    }
    return matched.withColumns(columns)


def to_ledger(matched: DataFrame, terms: TieredTerms = TERMS) -> DataFrame:
    """Conform matched claims to the ledger schema, setting ``loan_amount`` to zero for cards."""
    amount = apply_overrides("loan_amount", [rule(0, product_type=CARD)])
    return conform_to_schema(
        with_ledger_columns(matched, terms).withColumn("loan_amount", amount),
        LEDGER_SCHEMA,
    )


def tiered_candidate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest eligible leads per phone number in each statement month's lookback window, including ties."""
    candidates = read_candidates(Lake(spark, data_dir)).withColumn(
        "statement_month", F.explode("months")
    )
    return candidates.select(
        "statement_month",
        "lead_id",
        "normal_phone",
        "sent_date",
        "offer_product",
        "receiver",
    )


def tiered_waterfall_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid claim's matched lead, its match tier, and the number of candidates in that tier."""
    return read_matched(Lake(spark, data_dir)).select(
        "line_id",
        "statement_month",
        "normal_phone",
        "match_tier",
        "lead_id",
        "sent_date",
        "candidates",
    )


def _months_where_latest(windows: list[Row]) -> Column:
    """Return an array of the months whose window contains ``sent_date`` and ends before ``next_day``."""

    def is_latest_in(window: Column) -> Column:
        not_superseded = F.isnull("next_day") | (F.col("next_day") > window["last_day"])
        return (
            F.col("sent_date").between(window["first_day"], window["last_day"])
            & not_superseded
        )

    literals = F.array(*(F.struct(*map(F.lit, window)) for window in windows))
    window_array = literals.cast(
        "array<struct<month: date, first_day: date, last_day: date>>"
    )
    return F.filter(window_array, is_latest_in)["month"]
