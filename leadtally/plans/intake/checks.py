"""Data quality checks on statement deliveries, billing periods, join keys and loan amounts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtally.functions.dates import (
    billing_period,
    format_billing_cycle,
    format_month,
    utc_day,
)
from leadtally.functions.money import MONEY
from leadtally.functions.rules import decode
from leadtally.operators.audits import profile_keys
from leadtally.operators.conform import union_with_source
from leadtally.operators.deliveries import (
    is_blank,
    get_latest_delivery_lines,
    statement_keys,
)
from leadtally.operators.joins import broadcast_if_small
from leadtally.operators.summaries import summarize
from leadtally.plans.cards.terms import TERMS as CARD_TERMS
from leadtally.plans.partners import (
    CHANNEL_LENDER,
    COMMISSION_LENDER,
    RUN_DAY_OFFSETS,
    TIERED_LENDER,
)
from leadtally.plans.tiered.claims import read_claims
from leadtally.plans.tiered.terms import LOAN
from leadtally.plans.tiered.terms import TERMS as TIERED_TERMS
from leadtally.sources.lake import Lake
from leadtally.sources.schemas import STATEMENT_TABLES

# Each loan job's statement table.
JOB_TABLES = {
    "commission": "commission_claims",
    "tiered": "tiered_claims",
    "multichannel": "channel_claims",
}

# Join keys used by the settlements, per table.
JOIN_KEYS = {
    "leads": ("lead_id", "phone_number"),
    "commission_claims": ("lead_id", "contract_no"),
    "lead_feedback": ("lead_id",),
    "tiered_claims": ("app_id_c",),
    "applications": ("lead_unique_token", "lead_phone_number"),
    "cards": ("lead_unique_token", "cif"),
}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1000

# Amounts below this have at most 15 digits, so they round-trip through a double without precision loss.
EXACT_AS_DOUBLE = 10**11


def list_deliveries(statements: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per delivery in the given statement tables, with a version number within each statement."""
    line_metadata = {
        name: lines.select(
            *statement_keys(lines),
            "delivered_at",
            "line_id",
            is_blank(lines).alias("blank"),
        )
        for name, lines in statements.items()
    }
    key_columns = ["table_name", "statement_month", "telco"]
    deliveries = summarize(
        union_with_source(line_metadata, "table_name").fillna({"telco": "all"}),
        [*key_columns, "delivered_at"],
        lines=F.count("*"),
        blank_lines=F.count_if("blank"),
        first_line=F.min("line_id"),
    )
    version_window = Window.partitionBy(*key_columns).orderBy("delivered_at")
    min_later_line_id = F.min("first_line").over(
        version_window.rowsBetween(1, Window.unboundedFollowing)
    )
    return deliveries.select(
        *key_columns,
        "delivered_at",
        F.row_number().over(version_window).alias("version_no"),
        min_later_line_id.isNull().alias("is_current"),
        "lines",
        "blank_lines",
        (min_later_line_id < F.col("first_line")).eqNullSafe(True).alias("landed_late"),
    )


def build_run_day_calendar(
    statements: Mapping[str, DataFrame], offset_days: Mapping[str, int]
) -> DataFrame:
    """Derive billing periods per job and delivery day from a fixed day offset, and count lines from other months."""
    run_day = utc_day("delivered_at").alias("run_day")
    lines = union_with_source(
        {
            job: table.select("statement_month", run_day)
            for job, table in statements.items()
        },
        "job",
    )
    daily_counts = summarize(
        lines.withColumn(
            "first_day", billing_period("run_day", decode("job", offset_days))
        ),
        ["job", "run_day", "first_day"],
        lines=F.count("*"),
        lines_off_month=F.count_if(
            F.trunc("statement_month", "month") != F.col("first_day")
        ),
    )
    month_offsets = {
        "previous_month": 1,
        "second_previous_month": 2,
        "cohort_month": CARD_TERMS.review_months,
    }
    return daily_counts.select(
        "job",
        "run_day",
        format_month("first_day").alias("billing_month"),
        "first_day",
        F.last_day("first_day").alias("last_day"),
        *(
            format_month(F.add_months("first_day", -offset)).alias(name)
            for name, offset in month_offsets.items()
        ),
        format_billing_cycle("first_day").alias("cycle_label"),
        F.date_sub("run_day", TIERED_TERMS.lookback_days).alias("lookback_start"),
        "lines",
        "lines_off_month",
    )


def compute_amount_quantiles(loans: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact count, min and max and the approximate quantiles of positive ``amount`` values per group.

    Every quantile is an actual input amount. The approximation uses doubles, so if any amount could lose precision,
    a second pass recovers the exact decimal values.
    """
    amounts = loans.filter("amount > 0").withColumn(
        "rounded", F.col("amount").cast("double")
    )
    stats = summarize(
        amounts,
        keys,
        loans=F.count("*"),
        min_amount=F.min("amount"),
        max_amount=F.max("amount"),
        estimates=F.percentile_approx(
            "rounded", list(QUANTILES.values()), QUANTILE_ACCURACY
        ),
    )
    stats = broadcast_if_small(stats)
    estimates = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    if stats.filter(F.col("max_amount") >= EXACT_AS_DOUBLE).isEmpty():
        result = stats.withColumns(
            {name: estimate.cast(MONEY) for name, estimate in estimates.items()}
        )
    else:
        quantile_aggs = {
            name: F.min(F.when(F.col("rounded") == value, F.col("amount")))
            for name, value in estimates.items()
        }
        result = summarize(
            amounts.join(stats, keys),
            [*keys, "loans", "min_amount", "max_amount"],
            **quantile_aggs,
        )
    return result.select(*keys, "loans", "min_amount", *QUANTILES, "max_amount")


def delivery_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every statement delivery, flagging whether it is current and whether it landed after a newer one."""
    lake = Lake(spark, data_dir)
    return list_deliveries(
        {table: lake.as_delivered(table) for table in STATEMENT_TABLES}
    )


def billing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing month, lookback periods and cohort month for each run day.

    Also counts the lines that the day offset assigns to the wrong month.
    """
    lake = Lake(spark, data_dir)
    return build_run_day_calendar(
        {job: lake.as_delivered(table) for job, table in JOB_TABLES.items()},
        RUN_DAY_OFFSETS,
    )


def key_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and duplicates in the settlement join keys, using only the latest delivery of each statement."""
    lake = Lake(spark, data_dir)
    tables = {
        name: (
            get_latest_delivery_lines(lake.as_delivered(name))
            if name in STATEMENT_TABLES
            else lake[name]
        )
        for name in JOIN_KEYS
    }
    return profile_keys(
        {name: df.select(*JOIN_KEYS[name]) for name, df in tables.items()}
    )


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan amount quantiles per partner and month, to review price tiers and detect anomalous statements."""
    lake = Lake(spark, data_dir)
    loans = {
        COMMISSION_LENDER: get_latest_delivery_lines(lake["commission_claims"]),
        CHANNEL_LENDER: get_latest_delivery_lines(
            lake["channel_claims"]
        ).withColumnRenamed("loanamount", "loan_amount"),
        TIERED_LENDER: read_claims(lake).filter(F.col("product_type") == LOAN),
    }
    amounts = {
        partner: df.selectExpr("statement_month", "loan_amount AS amount")
        for partner, df in loans.items()
    }
    return compute_amount_quantiles(
        union_with_source(amounts, "partner"), ["partner", "statement_month"]
    )
