"""Predict activation of issued cards so that carrier fees can be accrued before they are due."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.pricing import price_flat
from leadtally.plans.cards.terms import CARRIER_OFFER, TERMS, CardTerms
from leadtally.plans.forecasts.classifier import (
    train_and_score,
    next_version_path,
    report_quality,
)
from leadtally.scratch import stage
from leadtally.sources.lake import Lake

CATEGORICAL_COLUMNS = (
    "career",
    "salary_payment_type",
    "lead_telco_code",
    "mkt_channel_group",
    "sms_offer_check",
)

# Ages outside these bounds are data entry errors and are treated as missing.
YOUNGEST, TYPICAL_AGE, OLDEST = 15, 38, 100


def application_features() -> dict[str, Column]:
    """Return features from the application form and marketing tags, excluding post-issuance data to avoid leakage."""
    age = F.col("age")
    return {
        "age": F.when(
            age.between(YOUNGEST, OLDEST), (age - TYPICAL_AGE) / 10
        ).otherwise(0.0),
        **{name: F.coalesce(name, F.lit("unknown")) for name in CATEGORICAL_COLUMNS},
    }


def expected_cost(terms: CardTerms = TERMS) -> Column:
    """Return the carrier fee weighted by activation probability. Only cards from carrier offers incur a fee."""
    offering_carrier = F.when(
        F.col("sms_offer_check") == CARRIER_OFFER, F.col("lead_telco_code")
    )
    return F.col("probability") * price_flat(offering_carrier, terms.activation_fees)


def card_activation_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: date = date(2023, 5, 1),
) -> DataFrame:
    """Train on applications created before ``learn_before``, then predict activation and cost for later ones."""
    folder = next_version_path(spark, out_dir, "card_activation")
    issued = Lake(spark, data_dir)["applications"].filter("has_card_issued = 1")
    cards = issued.withColumn("activated", F.col("is_actived").eqNullSafe(1))
    scored = train_and_score(
        cards, application_features(), "activated", "created_at", learn_before, folder
    )
    scored = stage(
        scored.select(
            "application_id",
            "activated",
            "probability",
            expected_cost().alias("expected_cost"),
        )
    )
    report_quality(scored, "activated", folder)
    return scored
