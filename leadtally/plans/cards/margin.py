"""Compute the card business's margin after carrier costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import utc_month
from leadtally.functions.money import total
from leadtally.operators.conform import union_all
from leadtally.operators.summaries import summarize
from leadtally.plans.cards.activation import price_activations
from leadtally.plans.cards.dropoffs import flag_dropoff, with_card_counts
from leadtally.plans.cards.issued import count_issued_cards
from leadtally.plans.cards.linking import get_first_cards
from leadtally.sources.lake import Lake

AMOUNTS = ("issue_fee", "dropoff_fee", "activation_cost")


def compute_carrier_margin(
    applications: DataFrame,
    issued: DataFrame,
    dropoffs: DataFrame,
    activations: DataFrame,
) -> DataFrame:
    """Compute fees minus costs per lead month and carrier. The three ledgers are unioned to avoid join fan-out."""
    entries = union_all(
        [
            issued.selectExpr("application_id", "commission AS issue_fee"),
            dropoffs.selectExpr("application_id", "fee AS dropoff_fee"),
            activations.selectExpr("application_id", "fee_no_vat AS activation_cost"),
        ]
    )
    totals = {amount: total(amount) for amount in AMOUNTS}
    dimensions = applications.select(
        "application_id",
        utc_month("lead_created_at").alias("lead_month"),
        F.col("lead_telco_code").alias("telco_code"),
    ).fillna("unknown")
    margin = F.expr("issue_fee + dropoff_fee - activation_cost")
    return summarize(
        dimensions.join(
            summarize(entries, ["application_id"], **totals), "application_id", "left"
        ),
        ["lead_month", "telco_code"],
        applications=F.count("*"),
        **totals,
        margin=total(margin),
        loss_making=F.count_if(margin < 0),
    )


def card_margin_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lender's issue and drop-off fees with carrier activation costs, per lead month and carrier."""
    lake = Lake(spark, data_dir)
    dropoffs = with_card_counts(
        flag_dropoff(lake).filter("dropped_off"), get_first_cards(lake["cards"])
    )
    return compute_carrier_margin(
        lake["applications"],
        count_issued_cards(lake),
        dropoffs,
        price_activations(lake),
    )
