"""Fees owed to each carrier for cards activated from its offers. Output is written to ``<out_dir>/activation``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName
from leadtally.functions.dates import (
    format_billing_cycle,
    format_month,
    calendar_months_between,
    utc_day,
    utc_month,
)
from leadtally.functions.money import MONEY, total, add_vat
from leadtally.functions.pricing import price_flat
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.joins import broadcast_if_small, flag_present
from leadtally.operators.periods import Months, filter_by_months, resolve_months
from leadtally.operators.summaries import (
    label_total,
    summarize,
    total_last_order,
    summarize_with_totals,
)
from leadtally.plans.cards.linking import (
    get_forwarded_leads,
    filter_offer_applications,
    with_matched_lead,
)
from leadtally.plans.cards.terms import TERMS, CardTerms
from leadtally.scratch import resolve_output_folder, stage
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months

BILLED = "billed"
UNCONFIRMED = "unconfirmed"
UNROUTED = "unrouted"

DETAIL_SCHEMA = """
    application_id bigint, billing_month string, cycle_active string, telco_code string, lead_unique_token string,
    telco_lead_id bigint, lead_id bigint, lead_month string, card_active_date date, status string,
    fee_no_vat decimal(20,4), fee_w_vat decimal(20,4)
"""


def review_reasons(month: ColumnOrName, terms: CardTerms = TERMS) -> dict[str, Column]:
    """Return a card's review conditions for ``month``: activated during the review period, or approved at its start."""
    recently_activated = calendar_months_between(month, "card_active_date").between(
        0, terms.review_months
    )
    return {
        "by_activation": ((F.col("is_actived") == 1) & recently_activated).eqNullSafe(
            True
        ),
        "by_approval": calendar_months_between(month, "uw_approved_date").eqNullSafe(
            terms.review_months
        ),
    }


def get_cards_under_review(
    applications: DataFrame, terms: CardTerms = TERMS
) -> DataFrame:
    """Return one row per billing month and card under review.

    Each card is exploded into its few candidate months, which avoids a cross join with all billing months.
    """
    activation_month = F.trunc("card_active_date", "month")
    approval_month = F.trunc("uw_approved_date", "month")
    billing_months = applications.select(
        F.explode(F.array(activation_month, approval_month)).alias("month")
    ).distinct()
    candidate_months = F.array(
        *(
            F.add_months(activation_month, offset)
            for offset in range(terms.review_months + 1)
        ),
        F.add_months(approval_month, terms.review_months),
    )
    reasons = review_reasons("month", terms)
    return (
        applications.withColumn("month", F.explode(F.array_distinct(candidate_months)))
        .join(broadcast_if_small(billing_months), "month", "left_semi")
        .withColumns({"billing_month": format_month("month"), **reasons})
        .filter("by_activation OR by_approval")
        .select(
            "billing_month",
            "application_id",
            *reasons,
            "card_active_date",
            "uw_approved_date",
        )
    )


def confirm_with_gateway(
    cards: DataFrame, forwarded_leads: DataFrame, terms: CardTerms = TERMS
) -> DataFrame:
    """Add each card's billing ``status``. The gateway carrier is paid only for leads that its gateway forwarded."""
    carrier = F.col("lead_telco_code")
    status = (
        F.when((carrier == terms.gateway_carrier) & ~F.col("forwarded"), UNCONFIRMED)
        .when(carrier.isin(list(terms.activation_fees)), BILLED)
        .otherwise(UNROUTED)
    )
    flagged = flag_present(cards, forwarded_leads, ["telco_lead_id"], "forwarded")
    return flagged.withColumn("status", status).drop("forwarded")


def price_activations(
    lake: Lake, months: list[str] | None = None, terms: CardTerms = TERMS
) -> DataFrame:
    """Return one priced row per offer application that is under review in its activation month."""
    activations = filter_offer_applications(lake["applications"]).filter(
        "card_active_date IS NOT NULL"
    )
    flagged = filter_by_months(activations, "card_active_date", months).withColumns(
        review_reasons("card_active_date", terms)
    )
    matched = with_matched_lead(
        flagged.filter("by_activation OR by_approval"), lake, terms, among=flagged
    )

    paid_carrier = F.when(
        (F.col("status") == BILLED) & F.col("by_activation"), F.col("lead_telco_code")
    )
    fee = price_flat(paid_carrier, terms.activation_fees)
    return confirm_with_gateway(
        matched, get_forwarded_leads(lake, terms), terms
    ).select(
        "application_id",
        "lead_unique_token",
        "lead_phone_number",
        "bridged_id",
        "telco_lead_id",
        "lead_id",
        "card_active_date",
        "status",
        F.col("lead_telco_code").alias("telco_code"),
        format_month("card_active_date").alias("billing_month"),
        format_billing_cycle("card_active_date").alias("cycle_active"),
        utc_day("lead_created_at").alias("lead_created_date"),
        utc_month("lead_created_at").alias("lead_month"),
        fee.alias("fee_no_vat"),
        add_vat(fee).cast(MONEY).alias("fee_w_vat"),
    )


def compute_cycle_cost(cards: DataFrame, terms: CardTerms = TERMS) -> DataFrame:
    """Sum the unit prices of billed cards per carrier, billing cycle and lead month, with a total per cycle."""
    billed = cards.filter(F.col("status") == BILLED).fillna({"lead_month": "unknown"})
    summary = summarize_with_totals(
        billed.withColumn(
            "unit_price", price_flat("telco_code", terms.activation_fees)
        ),
        ["telco_code", "billing_month", "cycle_active"],
        ["lead_month"],
        total_cards=F.count("*"),
        fee_no_vat=total("unit_price"),
        fee_w_vat=add_vat(total("unit_price")),
    )
    return label_total(summary, "lead_month").select(
        "telco_code",
        "billing_month",
        "lead_month",
        "cycle_active",
        "total_cards",
        "fee_no_vat",
        "fee_w_vat",
    )


def identifier_checks(cards: DataFrame) -> DataFrame:
    """Count, per month, missing carrier ids before and after lead matching, and duplicate phone numbers."""
    counts_by_phone = summarize(
        cards,
        ["billing_month", "lead_phone_number"],
        cards=F.count("*"),
        unbridged=F.count_if(F.isnull("bridged_id")),
        missing=F.count_if(F.isnull("telco_lead_id")),
    )
    is_duplicate = F.isnotnull("lead_phone_number") & (F.col("cards") > 1)
    return summarize(
        counts_by_phone,
        ["billing_month"],
        cards=F.sum("cards"),
        missing_carrier_ids=F.sum("unbridged"),
        missing_after_lead_match=F.sum("missing"),
        repeated_phones=F.count_if(is_duplicate),
        cards_on_repeated_phones=F.sum(
            F.when(is_duplicate, F.col("cards")).otherwise(0)
        ),
    )


def carrier_extract(cards: DataFrame, terms: CardTerms = TERMS) -> DataFrame:
    """Build the extract for ``terms.extract_carrier``, with its own lead id and the token in place of the phone."""
    return cards.filter(F.col("telco_code") == terms.extract_carrier).selectExpr(
        "telco_lead_id AS lead_id",
        "lead_unique_token AS phone_number",
        "telco_code",
        "lead_created_date",
        "card_active_date",
        "fee_no_vat",
        "fee_w_vat",
    )


def recon_activation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: CardTerms = TERMS,
) -> DataFrame:
    """Compute activation fees, publish each carrier's detail and cost reports, and return the detail for all cards."""
    lake = Lake(spark, data_dir)
    months = resolve_months(months, "card_active_date", lake["applications"])
    cards = stage(price_activations(lake, months, terms))
    detail = conform_to_schema(cards, DETAIL_SCHEMA)
    costs = compute_cycle_cost(cards, terms)
    is_billed = F.col("status") == BILLED
    carriers = list(terms.activation_fees)
    reports = {
        "detail": Report(
            detail.filter(is_billed),
            "billing_month",
            split_by="telco_code",
            sections=carriers,
        ),
        "set_aside": Report(detail.filter(~is_billed), "billing_month"),
        "carrier_extract": Report(carrier_extract(cards, terms), "card_active_date"),
        "cycle_cost": Report(
            costs,
            "billing_month",
            split_by="telco_code",
            order_by=total_last_order("lead_month"),
        ),
        "identifier_checks": Report(identifier_checks(cards), "billing_month"),
    }
    publish_months(
        reports, f"{resolve_output_folder(spark, out_dir)}/activation", months
    )
    return detail


def activation_cycle_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's activation cost by billing cycle and lead creation month."""
    return compute_cycle_cost(price_activations(Lake(spark, data_dir)))


def activation_identifier_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of activations a carrier could dispute over a missing carrier id or duplicate phone."""
    return identifier_checks(price_activations(Lake(spark, data_dir)))


def activation_carrier_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract carrier's activated cards and their fees, with the token in place of the phone."""
    return carrier_extract(price_activations(Lake(spark, data_dir)))


def card_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards under review per billing month: activated in the last four months, or approved in the first."""
    return get_cards_under_review(Lake(spark, data_dir)["applications"])
