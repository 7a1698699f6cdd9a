"""Billing eligibility and pricing for the multichannel lender's leads and loans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import utc_day
from leadtally.functions.pricing import fee_rate, price_mixed
from leadtally.functions.rules import evaluate_rules, decode, apply_overrides
from leadtally.operators.conform import union_with_source
from leadtally.operators.deliveries import get_latest_delivery_lines
from leadtally.operators.joins import (
    anti_join,
    broadcast_if_small,
    hint_shuffle_join,
    flag_present,
    lookup,
    semi_join,
)
from leadtally.operators.periods import Months, shift_months
from leadtally.operators.summaries import summarize
from leadtally.plans.leads.index import read_leads_by_id
from leadtally.plans.leads.profile import (
    classify_channel,
    classify_sender,
    enrich_leads,
    one_per_lead,
)
from leadtally.plans.multichannel.terms import OTHER, TERMS, ChannelTerms
from leadtally.sources.lake import Lake

TABLES = ("lead_feedback", "channel_claims")
ACCEPTED, REJECTED = "Y", "N"
BILLABLE = "billable"
MONTH_LEAD_KEY = ("statement_month", "lead_id")
VERDICT_COLUMNS = ("qualify_flag", "reason", "submit_data")

# Lead columns needed for the exception and carrier reports, but not for pricing.
AUDIT_COLUMNS = ("phone_number", "nid", "qualified")


def sent_leads(leads: DataFrame, terms: ChannelTerms = TERMS) -> DataFrame:
    """Return the leads sent to the lender, enriched and deduplicated to one row per lead."""
    return one_per_lead(
        enrich_leads(
            leads.filter((F.col("bank_code") == terms.lender) & F.col("was_sent"))
        )
    )


def classify_leads(leads: DataFrame, terms: ChannelTerms = TERMS) -> DataFrame:
    """Classify the lender's sent leads by the channel, sender, score range and score group used in its price list."""
    return (
        sent_leads(leads, terms)
        .withColumn(
            "product_code", apply_overrides("bound_code", terms.product_overrides)
        )
        .withColumn("channel", classify_channel(terms.channels, "NOT_NULL"))
        .withColumn("sender", classify_sender(terms.senders, OTHER))
        .select(
            "lead_id",
            "telco_code",
            "sent_date",
            "product_code",
            "channel",
            "sender",
            evaluate_rules(terms.score_ranges, OTHER).alias("score_range"),
            decode("product_code", terms.score_groups, OTHER).alias("score_group"),
            *AUDIT_COLUMNS,
        )
    )


def verdict_lookback_months(terms: ChannelTerms = TERMS) -> Column:
    """Return the number of additional months a verdict remains valid, based on its ``telco``."""
    return F.when(
        F.col("telco").isin(list(terms.per_loan_carriers)), terms.lookback_months
    ).otherwise(0)


def get_verdicts_in_lookback(
    feedback: DataFrame, billing_months: DataFrame, terms: ChannelTerms = TERMS
) -> DataFrame:
    """Return the current verdicts that apply to each month in ``billing_months``, a DataFrame with one date column.

    A loan may be reported months after its lead, so verdicts for per-loan carriers apply across the lookback window.
    For the per-lead carrier, only leads accepted in the billing month itself are billed.
    """
    is_per_loan = F.col("telco").isin(list(terms.per_loan_carriers))
    is_accepted_per_lead = (F.col("telco") == terms.per_lead_carrier) & (
        F.col("qualify_flag") == ACCEPTED
    )
    exploded_verdicts = (
        get_latest_delivery_lines(feedback)
        .filter(F.isnotnull("lead_id") & (is_per_loan | is_accepted_per_lead))
        .withColumn(
            "months_back",
            F.explode(F.sequence(F.lit(0), verdict_lookback_months(terms))),
        )
        .withColumn(
            "calendar_month",
            F.add_months(F.trunc("statement_month", "month"), F.col("months_back")),
        )
    )
    calendar = billing_months.toDF("billing_month").withColumn(
        "calendar_month", F.trunc("billing_month", "month")
    )
    in_lookback = exploded_verdicts.join(
        broadcast_if_small(calendar.distinct()), "calendar_month"
    )
    return in_lookback.filter(
        is_per_loan | (F.col("billing_month") == F.col("statement_month"))
    ).select(
        "billing_month",
        "line_id",
        "statement_month",
        "months_back",
        "telco",
        "lead_id",
        *VERDICT_COLUMNS,
    )


def read_verdicts(
    lake: Lake, months: Months = None, terms: ChannelTerms = TERMS
) -> DataFrame:
    """Run :func:`get_verdicts_in_lookback` for the given months (default: all) with a verdict or loan statement."""
    verdict_months, loan_months = (
        lake.statements(table, months).select("statement_month") for table in TABLES
    )
    return get_verdicts_in_lookback(
        _read_lookback_feedback(lake, months, terms),
        verdict_months.union(loan_months),
        terms,
    )


def read_leads_with_verdicts(
    lake: Lake, months: Months = None, terms: ChannelTerms = TERMS
) -> DataFrame:
    """Run :func:`classify_leads` on only the leads referenced by the months' verdicts. No other lead is billable."""
    return classify_leads(
        read_leads_by_id(lake, _read_lookback_feedback(lake, months, terms)), terms
    )


def read_loans(lake: Lake, months: Months = None) -> DataFrame:
    """Read loan lines from the latest deliveries for the given months (default: all)."""
    return get_latest_delivery_lines(lake.statements("channel_claims", months))


def is_within_window(terms: ChannelTerms = TERMS) -> Column:
    """Check the lender-reported day count against the carrier's attribution window; null if it has no loan terms."""
    days = F.col("no_of_days")
    conditions = {
        carrier: loan_terms.to_whole_days(days) <= loan_terms.max_days
        for carrier, loan_terms in terms.per_loan_carriers.items()
    }
    return ~F.isnan(days) & decode("telco", conditions)


def add_loan_status(
    loans: DataFrame, verdicts: DataFrame, terms: ChannelTerms = TERMS
) -> DataFrame:
    """Add a ``status`` column with each loan line's first failed billing check, or ``billable`` if all pass."""
    status = (
        F.when(F.isnull("lead_id"), "no_lead_id")
        .when(~F.col("telco").isin(list(terms.per_loan_carriers)), "no_terms")
        .when(F.isnull("no_of_days") | F.isnan("no_of_days"), "no_days")
        .when(~is_within_window(terms), "too_late")
        .when(~F.col("has_verdict"), "no_feedback")
        .otherwise(BILLABLE)
    )
    flagged_loans = flag_present(
        loans, _use_billing_month(verdicts), MONTH_LEAD_KEY, "has_verdict"
    )
    return flagged_loans.withColumn("status", status).drop("has_verdict")


def filter_billable_loans(
    loans: DataFrame, verdicts: DataFrame, terms: ChannelTerms = TERMS
) -> DataFrame:
    """Return the lines that :func:`add_loan_status` marks billable, applying the window filter before the shuffle."""
    return semi_join(
        loans.filter(is_within_window(terms)),
        hint_shuffle_join(_use_billing_month(verdicts)),
        MONTH_LEAD_KEY,
    )


def price_entries(
    loans: DataFrame,
    verdicts: DataFrame,
    classified: DataFrame,
    terms: ChannelTerms = TERMS,
) -> DataFrame:
    """Compute net fees: one row per billable loan, plus one per month and accepted pay-per-lead lead without one."""
    loan_entries = filter_billable_loans(loans, verdicts, terms).select(
        "line_id",
        *MONTH_LEAD_KEY,
        F.col("loanamount").alias("loan_amount"),
        utc_day("disburse_date").alias("disbursed_date"),
        "fee_non_vat",
    )

    # These leads have a verdict, so any of their loans within the attribution window are already billed as loans.
    accepted = _use_billing_month(verdicts).filter(
        F.col("telco") == terms.per_lead_carrier
    )
    in_window = hint_shuffle_join(loans.filter(is_within_window(terms)))
    lead_entries = anti_join(
        summarize(accepted, MONTH_LEAD_KEY, line_id=F.max("line_id")),
        in_window,
        MONTH_LEAD_KEY,
    )
    return (
        lookup(
            union_with_source({"loan": loan_entries, "lead": lead_entries}, "basis"),
            hint_shuffle_join(classified),
            ["lead_id"],
        )
        .fillna({"score_range": OTHER})
        .withColumnRenamed("sent_date", "batch_date")
        .withColumn("fee_rate", fee_rate("telco_code", terms.rates))
        .withColumn("commission", price_mixed(terms.prices, "fee_non_vat"))
    )


def read_priced(
    lake: Lake, months: Months = None, terms: ChannelTerms = TERMS
) -> DataFrame:
    """Run :func:`price_entries` for the given months (default: all)."""
    classified = read_leads_with_verdicts(lake, months, terms)
    return price_entries(
        read_loans(lake, months), read_verdicts(lake, months, terms), classified, terms
    )


def channel_lead_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the lender's sent leads by channel, sender, score range and score group."""
    return classify_leads(Lake(spark, data_dir)["leads"]).drop(*AUDIT_COLUMNS)


def feedback_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rolling three-month window of verdicts per billing month, so late-arriving loans match their leads."""
    return read_verdicts(Lake(spark, data_dir)).drop("submit_data")


def channel_claim_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing status of each current loan line: billable, or the reason it is excluded."""
    lake = Lake(spark, data_dir)
    loans = add_loan_status(read_loans(lake), read_verdicts(lake))
    return loans.select(
        "line_id",
        "statement_month",
        "telco",
        "lead_id",
        "no_of_days",
        "fee_non_vat",
        "status",
    )


def _read_lookback_feedback(
    lake: Lake, months: Months, terms: ChannelTerms
) -> DataFrame:
    """Read feedback for the lookback window. Holds on earlier months are enforced only for per-loan carriers."""
    lookback = (
        None
        if months is None
        else shift_months(months, *range(-terms.lookback_months, 1))
    )
    lake.refuse_held(["lead_feedback"], months)
    lake.refuse_held(["lead_feedback"], lookback, carriers=terms.per_loan_carriers)
    return lake.as_delivered("lead_feedback", lookback)


def _use_billing_month(verdicts: DataFrame) -> DataFrame:
    return verdicts.withColumn("statement_month", F.col("billing_month"))
