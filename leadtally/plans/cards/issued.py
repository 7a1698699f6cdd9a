"""Bill a flat fee for each first-issued gold or silver card. Output goes to ``<out_dir>/issued``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import reconcile
from leadtally.functions.dates import utc_day, utc_month
from leadtally.functions.money import total
from leadtally.functions.pricing import price_flat
from leadtally.functions.rules import evaluate_rules
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.joins import lookup
from leadtally.operators.periods import Months, filter_by_months, resolve_months
from leadtally.operators.summaries import summarize
from leadtally.plans.cards.linking import (
    TOKEN,
    filter_applications_with_card,
    get_first_cards,
    with_matched_lead,
)
from leadtally.plans.cards.terms import OFFER_SOURCE, TERMS, CardTerms
from leadtally.scratch import resolve_output_folder, stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months

DETAIL_SCHEMA = """
    application_id bigint, lead_unique_token string, cif string, card_no string, card_name string, card_class string,
    issue_month string, issued_date date, activated_date date, lead_source string, telco_lead_id bigint,
    commission decimal(20,4)
"""
LEDGER_SCHEMA = """
    issue_month string, application_id bigint, bank_code string, telco_lead_id bigint, lead_id bigint,
    lead_source string, phone_number string, lead_unique_token string, lead_created_date date, channel string,
    product_code string, card_name string, card_class string, telco_code string, issued_date date,
    activated_date date, commission decimal(20,4)
"""
LEDGER_CHANNEL = "esms"


def classify_card(
    cards: DataFrame, months: list[str] | None = None, terms: CardTerms = TERMS
) -> DataFrame:
    """Return first-issued cards of a billable class, with their fees, for ``months`` (default all).

    The first card is selected across all history before filtering by class, so a replacement is never billed.
    """
    classified = filter_by_months(
        get_first_cards(cards), "smv_issued_at", months
    ).select(
        TOKEN,
        "cif",
        "card_no",
        F.col("smv_card_category").alias("card_name"),
        evaluate_rules(terms.card_classes).alias("card_class"),
        utc_month("smv_issued_at").alias("issue_month"),
        utc_day("smv_issued_at").alias("issued_date"),
        utc_day("smv_active_at").alias("activated_date"),
    )
    billable = classified.filter("card_class IS NOT NULL AND issued_date IS NOT NULL")
    return billable.withColumns(
        {"cards": F.lit(1), "commission": price_flat("card_class", terms.issue_fees)}
    )


def filter_billable_applications(
    applications: DataFrame, terms: CardTerms = TERMS
) -> DataFrame:
    """Return applications eligible for the issue fee, with the offer type as ``lead_source``."""
    billable = filter_applications_with_card(applications).filter(
        ~F.col("utm_campaign").eqNullSafe(terms.unpaid_campaign)
    )
    return billable.select(
        "application_id",
        TOKEN,
        "lead_phone_number",
        "has_card_active",
        evaluate_rules(terms.offer_sources, "DIGITAL").alias("lead_source"),
        F.col("lead_product_code").alias("product_code"),
        F.col("lead_telco_code").alias("telco_code"),
        F.col("mkt_channel_group").alias("channel_group"),
        utc_day("lead_created_at").alias("lead_created_date"),
    )


def price_issued_cards(
    lake: Lake, months: list[str] | None = None, terms: CardTerms = TERMS
) -> DataFrame:
    """Join billable applications to their first-issued cards on token, returning one priced row per pair."""
    cards = classify_card(lake["cards"], months, terms)
    return lookup(
        filter_billable_applications(lake["applications"], terms),
        cards,
        [TOKEN],
        "inner",
    )


def count_issued_cards(lake: Lake, terms: CardTerms = TERMS) -> DataFrame:
    """Like :func:`price_issued_cards`, but pre-aggregate each token's tied ``cards`` to limit join fan-out."""
    card_totals = summarize(
        classify_card(lake["cards"], terms=terms),
        [TOKEN, "issue_month", "card_class"],
        cards=F.sum("cards"),
        commission=total("commission"),
    )
    return lookup(
        filter_billable_applications(lake["applications"], terms),
        card_totals,
        [TOKEN],
        "inner",
    )


def summarize_issued_cards(issued: DataFrame) -> DataFrame:
    """Aggregate cards and fees by month, source and class for the lender, and also by channel group internally."""
    by_source = ["issue_month", "lead_source", "card_class"]
    by_channel = [*by_source, "channel_group"]
    grouped = issued.groupingSets([by_source, by_channel], *by_channel).agg(
        F.when(F.grouping_id() == 0, "by_channel")
        .otherwise("by_source")
        .alias("summary"),
        F.sum("cards").alias("issued"),
        F.sum(F.zeroifnull("has_card_active") * F.col("cards")).alias("active"),
        total("commission").alias("commission"),
    )
    return grouped.select("summary", *by_channel, "issued", "active", "commission")


def build_offer_ledger(matched: DataFrame, terms: CardTerms = TERMS) -> DataFrame:
    """Build the ledger of carrier-offer cards from issued cards that have been through lead matching."""
    columns = {
        "bank_code": F.lit(terms.lender),
        "channel": F.lit(LEDGER_CHANNEL),
        "phone_number": F.col("lead_phone_number"),
    }
    return conform_to_schema(
        _filter_offer_cards(matched).withColumns(columns), LEDGER_SCHEMA
    )


def recon_issued(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: CardTerms = TERMS,
) -> DataFrame:
    """Publish the priced detail, summaries and offer ledger for first-issued cards, and return the detail."""
    lake = Lake(spark, data_dir)
    months = resolve_months(months, "smv_issued_at", lake["cards"])
    issued = stage(price_issued_cards(lake, months, terms))
    matched = stage(with_matched_lead(issued, lake, terms, among=issued))
    detail = conform_to_schema(
        matched.withColumn("telco_lead_id", F.col("bridged_id")), DETAIL_SCHEMA
    )
    reports = {
        "detail": Report(detail, "issue_month"),
        "summaries": Report(
            summarize_issued_cards(matched), "issue_month", split_by="summary"
        ),
        "ledger": Report(build_offer_ledger(matched, terms), "issue_month"),
    }
    publish_months(reports, _folder(spark, out_dir), months)
    return detail


def issued_card_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: CardTerms = TERMS,
) -> DataFrame:
    """Publish and return the ledger of cards issued from carrier offers, each with its matched lead."""
    lake = Lake(spark, data_dir)
    months = resolve_months(months, "smv_issued_at", lake["cards"])
    issued = stage(_filter_offer_cards(price_issued_cards(lake, months, terms)))
    with_leads = build_offer_ledger(
        with_matched_lead(issued, lake, terms, among=issued), terms
    )
    ledger, card_count = run_concurrently(
        spark, [lambda: stage(with_leads), issued.count]
    )
    reconcile("issued cards after finding their leads", card_count, ledger.count())
    publish_months(
        {"ledger": Report(ledger, "issue_month")}, _folder(spark, out_dir), months
    )
    return ledger


def issued_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize issued cards and fees by month, offer source and card class, and also by channel group internally."""
    return summarize_issued_cards(count_issued_cards(Lake(spark, data_dir)))


def _filter_offer_cards(issued: DataFrame) -> DataFrame:
    return issued.filter(F.col("lead_source") == OFFER_SOURCE)


def _folder(spark: SparkSession, out_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, out_dir)}/issued"
