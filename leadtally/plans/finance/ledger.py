"""Define the six billing jobs and map their output to a common ledger schema."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.functions.dates import format_month, utc_day
from leadtally.operators.conform import conform_to_schema, union_all
from leadtally.operators.joins import lookup_by_shuffle
from leadtally.operators.periods import Months, normalize_months, resolve_months
from leadtally.plans.cards import activation, dropoffs, issued
from leadtally.plans.cards.linking import own_leads, with_matched_lead
from leadtally.plans.commission import settlement as commission
from leadtally.plans.leads.marketing import lead_sources
from leadtally.plans.multichannel import settlement as multichannel
from leadtally.plans.partners import (
    CARD_LENDER,
    CHANNEL_LENDER,
    COMMISSION_LENDER,
    TIERED_LENDER,
)
from leadtally.plans.tiered import settlement as tiered
from leadtally.plans.tiered.terms import LOAN
from leadtally.scratch import stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake

# One row per billed conversion. Loans are keyed by statement line, and cards by application and card number. Columns
# from bank_code onward describe the lead; for cards, all except lead_source come from the application.
LEDGER_SCHEMA = """
    job string, billing_month string, direction string, partner string, line_id bigint, application_id bigint,
    lead_id bigint, contract_no string, card_no string, converted_on date, loan_amount decimal(20,4),
    net_fee decimal(20,4), fee_rate double, bank_code string, batch_date date, channel string, product_code string,
    telco_code string, lead_source string, statement_month date
"""
FEE_COLUMNS = (
    "partner",
    "billing_month",
    "line_id",
    "lead_id",
    "converted_on",
    "net_fee",
)
RECEIVABLE, PAYABLE = "receivable", "payable"


@dataclass(frozen=True)
class BillingJob:
    """A job that produces ledger entries.

    Billing months are derived from ``month_column`` in ``dated_tables``. The job also reads the leads and
    ``other_tables``. Each loan job bills a single ``partner``.
    """

    name: str
    rows: Callable[[Lake, list[str] | None], DataFrame]
    month_column: str
    dated_tables: Sequence[str]
    other_tables: Sequence[str] = ()
    direction: str = RECEIVABLE
    partner: str | None = None

    def months(self, lake: Lake, months: Months = None) -> list[str]:
        """Return the requested months, defaulting to all months in the job's input."""
        if self.month_column == "statement_month":
            return lake.statement_months(months, *self.dated_tables)
        return resolve_months(
            months, self.month_column, *(lake[table] for table in self.dated_tables)
        )

    def entries(self, lake: Lake, months: list[str] | None = None) -> DataFrame:
        """Return the job's rows for the given months (all by default), conformed to the ledger schema."""
        labelled = self.rows(lake, months).withColumns(
            {"job": F.lit(self.name), "direction": F.lit(self.direction)}
        )
        conformed = conform_to_schema(labelled, LEDGER_SCHEMA).drop("lead_source")
        return lookup_by_shuffle(conformed, lake.computed(lead_sources), ["lead_id"])

    @property
    def tables(self) -> set[str]:
        """Names of all tables that :meth:`entries` reads."""
        return {
            *self.dated_tables,
            *self.other_tables,
            "leads",
            "lead_trails",
            "rule_book",
        }


def _build_commission_entries(lake: Lake, months: list[str] | None) -> DataFrame:
    priced = commission.read_priced(lake, months).withColumnRenamed(
        "fee_level", "fee_rate"
    )
    return _to_loan_entries(
        priced.withColumn("bank_code", F.lit(COMMISSION_LENDER)), COMMISSION_LENDER
    )


def _build_multichannel_entries(lake: Lake, months: list[str] | None) -> DataFrame:
    priced = multichannel.read_priced(lake, months)
    return _to_loan_entries(
        priced.withColumn("bank_code", F.lit(CHANNEL_LENDER)), CHANNEL_LENDER
    )


def _build_tiered_entries(lake: Lake, months: list[str] | None) -> DataFrame:
    loan_only_columns = {
        name: F.when(F.col("product_type") == LOAN, F.col(name))
        for name in ("loan_amount", "fee_rate")
    }
    return _to_loan_entries(
        tiered.with_ledger_columns(tiered.read_matched(lake, months)).withColumns(
            loan_only_columns
        ),
        TIERED_LENDER,
    )


def _build_issued_entries(lake: Lake, months: list[str] | None) -> DataFrame:
    billing_columns = [
        "issue_month AS billing_month",
        "issued_date AS converted_on",
        "commission AS net_fee",
    ]
    cards = issued.price_issued_cards(lake, months).selectExpr(
        "application_id", "card_no", *billing_columns
    )
    return with_matched_lead(
        _to_card_entries(cards.withColumn("partner", F.lit(CARD_LENDER)), lake), lake
    )


def _build_dropoff_entries(lake: Lake, months: list[str] | None) -> DataFrame:
    billing_columns = [
        "billing_month",
        utc_day("smv_issued_at").alias("converted_on"),
        F.col("price").alias("net_fee"),
    ]
    cards = dropoffs.read_billed_dropoffs(lake, months).select(
        "application_id", "card_no", *billing_columns
    )
    return with_matched_lead(
        _to_card_entries(cards.withColumn("partner", F.lit(CARD_LENDER)), lake), lake
    )


def _build_activation_entries(lake: Lake, months: list[str] | None) -> DataFrame:
    billing_columns = [
        "billing_month",
        "telco_code AS partner",
        "card_active_date AS converted_on",
        "fee_no_vat AS net_fee",
    ]
    cards = activation.price_activations(lake, months).filter(
        F.col("status") == activation.BILLED
    )
    return _to_card_entries(
        cards.selectExpr("application_id", "lead_id", *billing_columns), lake
    )


def _to_loan_entries(priced: DataFrame, partner: str) -> DataFrame:
    renamed = priced.withColumnsRenamed(
        {"disbursed_date": "converted_on", "commission": "net_fee"}
    )
    return renamed.withColumns(
        {"partner": F.lit(partner), "billing_month": format_month("statement_month")}
    )


def _to_card_entries(cards: DataFrame, lake: Lake) -> DataFrame:
    lead_attributes = lake["applications"].select(
        "application_id",
        "lead_phone_number",
        F.lit(CARD_LENDER).alias("bank_code"),
        utc_day("lead_created_at").alias("batch_date"),
        F.col("mkt_channel").alias("channel"),
        F.col("lead_product_code").alias("product_code"),
        F.col("lead_telco_code").alias("telco_code"),
    )
    return cards.join(lead_attributes, "application_id")


_BRIDGE_TABLES = ("application_log", "gateway_requests")

LOAN_JOBS = (
    BillingJob(
        "commission",
        _build_commission_entries,
        "statement_month",
        ["commission_claims"],
        partner=COMMISSION_LENDER,
    ),
    BillingJob(
        "multichannel",
        _build_multichannel_entries,
        "statement_month",
        multichannel.TABLES,
        partner=CHANNEL_LENDER,
    ),
    BillingJob(
        "tiered",
        _build_tiered_entries,
        "statement_month",
        ["tiered_claims"],
        partner=TIERED_LENDER,
    ),
)
CARD_JOBS = (
    BillingJob(
        "issued",
        _build_issued_entries,
        "smv_issued_at",
        ["cards"],
        ["applications", *_BRIDGE_TABLES],
    ),
    BillingJob(
        "dropoff",
        _build_dropoff_entries,
        "first_card_issued_at",
        ["applications"],
        ["cards", *_BRIDGE_TABLES],
    ),
    BillingJob(
        "activation",
        _build_activation_entries,
        "card_active_date",
        ["applications"],
        _BRIDGE_TABLES,
        direction=PAYABLE,
    ),
)
BILLING_JOBS = {job.name: job for job in (*LOAN_JOBS, *CARD_JOBS)}


def get_billing_jobs(names: Iterable[str] | None = None) -> list[BillingJob]:
    """Return the named jobs without duplicates, or all jobs if ``names`` is None."""
    names = list(BILLING_JOBS if names is None else dict.fromkeys(names))
    if not names or set(names) - set(BILLING_JOBS):
        raise InputError(
            f"choose billing jobs from {', '.join(BILLING_JOBS)}; got {names}"
        )
    return [BILLING_JOBS[name] for name in names]


def build_shared_lake(lake: Lake, jobs: Collection[BillingJob]) -> Lake:
    """Return a lake for a single run of ``jobs`` that computes their shared dependencies only once."""
    consumer_counts = {
        lead_sources: len(jobs),
        own_leads: sum(job in CARD_JOBS for job in jobs),
    }
    return lake.sharing(
        builder for builder, count in consumer_counts.items() if count > 1
    )


def compute_loan_fees(lake: Lake, months: Months = None) -> DataFrame:
    """Return the fees billed by the three loan jobs, with partner and lead, for the given months (all by default)."""
    return _run_jobs_concurrently(
        lake,
        LOAN_JOBS,
        lambda job: job.rows(lake, normalize_months(months)).select(*FEE_COLUMNS),
    )


def consolidated_ledger(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Union the current loan, lead and card entries of all six billing jobs, without closing any month."""
    lake, months = build_shared_lake(
        Lake(spark, data_dir), BILLING_JOBS.values()
    ), normalize_months(months)
    return _run_jobs_concurrently(
        lake,
        BILLING_JOBS.values(),
        lambda job: job.entries(lake, months).drop("statement_month"),
    )


def _run_jobs_concurrently(
    lake: Lake,
    jobs: Iterable[BillingJob],
    build_rows: Callable[[BillingJob], DataFrame],
) -> DataFrame:
    def run_job(job: BillingJob) -> DataFrame:
        return stage(build_rows(job))

    return union_all(
        run_concurrently(lake.spark, (partial(run_job, job) for job in jobs))
    )
