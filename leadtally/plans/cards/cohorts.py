"""Activation rates of the gateway carrier's monthly lead cohorts, which its minimum-fee clause depends on.

Output is written to ``<out_dir>/cohort``, under each cohort's settlement month.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import (
    format_billing_cycle,
    format_month,
    calendar_months_between,
    utc_day,
    utc_midnight,
)
from leadtally.functions.money import safe_divide
from leadtally.functions.rules import matches_condition
from leadtally.operators.joins import lookup
from leadtally.operators.periods import (
    Months,
    filter_by_months,
    resolve_months,
    shift_months,
)
from leadtally.operators.summaries import summarize
from leadtally.plans.cards.linking import TOKEN, with_carrier_id
from leadtally.plans.cards.terms import CARRIER_OFFER, TERMS, CardTerms
from leadtally.scratch import resolve_output_folder, stage
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months
from leadtally.sources.rule_book import RuleBook

NOT_ACTIVATED = "No-activate"

# Maps each eligibility list in the rule book to the column that is checked against it.
RULE_LIST_COLUMNS = {
    "served_province": "current_province",
    "served_district": "current_district",
    "cash_job": "current_job",
    "barred_job": "current_job",
}


def exclusion_conditions(terms: CardTerms = TERMS) -> dict[str, Column]:
    """Return the lender's exclusion conditions, keyed by reason. Null values never trigger an exclusion."""
    province = F.col("current_province")
    district = F.col("current_district")
    in_service_area = F.col("served_province") | F.col("served_district")
    return {
        "age": ~matches_condition("age", terms.eligible_ages),
        "area": province.isNotNull() & district.isNotNull() & ~in_service_area,
        "bureau": F.col("verdict_group").contains("cic"),
        "cash": F.col("cash_job") & (F.col("salary_payment_type") == "Cash"),
        "job": F.col("barred_job"),
        "unemployed": F.col("career") == "Not working",
    }


def find_excluded_tokens(
    applications: DataFrame, rules: RuleBook, terms: CardTerms = TERMS
) -> DataFrame:
    """Return the tokens with an exclusion reason on any application, and whether a candidate ``activated`` anyway."""
    in_scope = F.col("created_at") >= utc_midnight(terms.exclusions_from)
    reasons = [
        F.when(F.bool_or(in_scope & condition), name)
        for name, condition in exclusion_conditions(terms).items()
    ]
    for name, column in RULE_LIST_COLUMNS.items():
        applications = rules.with_listed(applications, column, name)
    tokens = summarize(
        _filter_cohort_carrier(applications, terms).filter(F.isnotnull(TOKEN)),
        [TOKEN],
        reasons=F.sort_array(F.array_compact(F.array(*reasons))),
        activated=F.count_if(_is_candidate(terms) & (F.col("is_actived") == 1)) > 0,
    )
    return tokens.filter(F.size("reasons") > 0)


def apply_exclusions(
    applications: DataFrame,
    rules: RuleBook,
    lead_months: list[str] | None = None,
    terms: CardTerms = TERMS,
) -> DataFrame:
    """Return the candidates of some or all cohorts, with their token's exclusion ``reasons`` (null if eligible)."""
    carrier_applications = filter_by_months(
        _filter_cohort_carrier(applications, terms), "lead_created_at", lead_months
    )
    candidates = carrier_applications.filter(_is_candidate(terms)).select(
        "application_id",
        TOKEN,
        format_month(utc_day("lead_created_at")).alias("lead_month"),
        format_month(_settlement_date(terms)).alias("billing_month"),
        "is_actived",
        "card_active_date",
        format_billing_cycle("card_active_date").alias("cycle_active"),
    )
    return lookup(
        candidates,
        find_excluded_tokens(applications, rules, terms).select(TOKEN, "reasons"),
        [TOKEN],
    )


def filter_eligible(candidates: DataFrame) -> DataFrame:
    """Return the candidates with no exclusion reasons."""
    return candidates.filter("reasons IS NULL").drop("reasons")


def compute_cohort_conversion(candidates: DataFrame) -> DataFrame:
    """Compute the qualified lead count, activated card count and activation rate of each cohort."""
    counts = _count_eligible(candidates, ["lead_month", "billing_month"])
    return counts.withColumn(
        "activation_rate", safe_divide("cards_activated", "qualified_leads")
    )


def count_by_activation_month(candidates: DataFrame) -> DataFrame:
    """Break down the counts of :func:`compute_cohort_conversion` by activation month."""
    activation_month = F.coalesce(
        format_month("card_active_date"), F.lit(NOT_ACTIVATED)
    ).alias("activation_month")
    return _count_eligible(
        candidates, ["lead_month", "billing_month", activation_month]
    )


def recon_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = None,
    terms: CardTerms = TERMS,
) -> DataFrame:
    """Settle the cohorts due in ``months``, publish their members and summaries, and return the activation rates."""
    lake = Lake(spark, data_dir)
    settlement_dates = _filter_cohort_carrier(lake["applications"], terms).select(
        _settlement_date(terms).alias("settled_on")
    )
    months = resolve_months(months, "settled_on", settlement_dates)
    lead_months = shift_months(months, -terms.review_months)
    candidates = apply_exclusions(lake["applications"], lake.rules, lead_months, terms)
    cohort_applications = filter_by_months(
        _filter_cohort_carrier(lake["applications"], terms),
        "lead_created_at",
        lead_months,
    )
    enriched = with_carrier_id(candidates, lake, among=cohort_applications)
    candidates = stage(enriched.withColumnRenamed("bridged_id", "telco_lead_id"))

    summary = compute_cohort_conversion(candidates)
    excluded_but_activated = candidates.filter("reasons IS NOT NULL AND is_actived = 1")
    tables = {
        "summary": summary,
        "by_activation_month": count_by_activation_month(candidates),
        "members": filter_eligible(candidates),
        "excluded_but_activated": excluded_but_activated.withColumn(
            "reasons", F.array_join("reasons", " ")
        ),
    }
    reports = {name: Report(df, "billing_month") for name, df in tables.items()}
    publish_months(reports, f"{resolve_output_folder(spark, out_dir)}/cohort", months)
    return summary


def cohort_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicants excluded by the lender's eligibility rules, flagging those who activated a card anyway."""
    lake = Lake(spark, data_dir)
    return find_excluded_tokens(lake["applications"], lake.rules)


def cohort_by_activation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead cohort's counts by card activation month."""
    lake = Lake(spark, data_dir)
    return count_by_activation_month(
        apply_exclusions(lake["applications"], lake.rules)
    ).drop("billing_month")


def _filter_cohort_carrier(applications: DataFrame, terms: CardTerms) -> DataFrame:
    return applications.filter(F.col("lead_telco_code") == terms.gateway_carrier)


def _settlement_date(terms: CardTerms) -> Column:
    return F.add_months(utc_day("lead_created_at"), terms.review_months)


def _is_candidate(terms: CardTerms) -> Column:
    """Return a predicate matching offer applications, except those activated after their cohort was settled."""
    activated_in_time = (
        calendar_months_between("card_active_date", utc_day("lead_created_at"))
        <= terms.review_months
    )
    from_offer = F.col("sms_offer_check") == CARRIER_OFFER
    return (
        from_offer
        & F.isnotnull("lead_created_at")
        & (F.isnull("card_active_date") | activated_in_time)
    )


def _count_eligible(candidates: DataFrame, keys: list[Column | str]) -> DataFrame:
    return summarize(
        filter_eligible(candidates),
        keys,
        qualified_leads=F.count_distinct(TOKEN),
        cards_activated=F.sum(F.zeroifnull("is_actived")),
    )
