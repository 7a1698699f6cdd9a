"""Predict lead-to-loan conversion. Models and their reports are written to ``<out_dir>/models``."""

from datetime import date
from functools import partial

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.money import safe_divide
from leadtally.operators.conform import union_with_source, union_all
from leadtally.operators.deliveries import get_latest_delivery_lines
from leadtally.operators.joins import flag_present
from leadtally.operators.summaries import summarize
from leadtally.plans.forecasts.classifier import (
    train_and_score,
    next_version_path,
    report_quality,
)
from leadtally.plans.leads.profile import enrich_leads, one_per_lead
from leadtally.plans.partners import CHANNEL_LENDER, COMMISSION_LENDER
from leadtally.scratch import stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake

# Claim table for each lender whose statements include a lead ID.
CLAIM_TABLES = {
    COMMISSION_LENDER: "commission_claims",
    CHANNEL_LENDER: "channel_claims",
}

# Scores are clamped to the range of the scoring models so that an outlier cannot distort the fit.
LOWEST_SCORE = 300
TYPICAL_SCORE = 620
HIGHEST_SCORE = 900


def label_lead_conversions(lake: Lake, lenders: list[str]) -> DataFrame:
    """Return one enriched row per lead sent to ``lenders``, labelled ``converted`` if in its lender's latest claims."""
    sent_leads = one_per_lead(
        enrich_leads(
            lake["leads"].filter(F.col("bank_code").isin(lenders) & F.col("was_sent"))
        )
    )
    claims = {
        lender: get_latest_delivery_lines(lake[CLAIM_TABLES[lender]]).select("lead_id")
        for lender in lenders
    }
    return flag_present(
        sent_leads,
        union_with_source(claims, "bank_code"),
        ["bank_code", "lead_id"],
        "converted",
    )


def lead_features() -> dict[str, Column]:
    """Return the features of an enriched lead that are available at send time, excluding identifiers."""
    score = F.col("effective_score")
    clamped = F.least(F.greatest(score, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE))
    return {
        "score": F.when(score >= 0, (clamped - TYPICAL_SCORE) / 100).otherwise(0.0),
        "scoring": F.when(score >= 0, "scored")
        .when(score < 0, "unscored")
        .otherwise("unknown"),
        "sender": F.col("logged_sender"),
        "channel": F.col("logged_channel"),
        "carrier": F.col("telco_code"),
        "qualified": F.col("qualified"),
        "recycled": F.col("recycled"),
    }


def rising_curve(points: DataFrame) -> DataFrame:
    """Add ``fitted_rate`` to one lender's scores using non-decreasing isotonic regression weighted by lead count."""
    rates = points.withColumns(
        {
            "score": F.col("effective_score").cast("double"),
            "rate": safe_divide("converted", "leads"),
        }
    )
    model = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="leads",
        predictionCol="fitted_rate",
    )
    return model.fit(rates).transform(rates).drop("score", "rate")


def lead_conversion_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: date = date(2023, 5, 1),
) -> DataFrame:
    """Train a conversion model on the commission lender's leads sent before ``learn_before``, and score later ones."""
    folder = next_version_path(spark, out_dir, "lead_conversion")
    leads = label_lead_conversions(Lake(spark, data_dir), [COMMISSION_LENDER])
    scored = train_and_score(
        leads, lead_features(), "converted", "sent_at", learn_before, folder
    )
    scored = stage(scored.select("lead_id", "converted", "probability"))
    report_quality(scored, "converted", folder)
    return scored


def score_conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit conversion rate against credit score for each lender, to evaluate the pricing band boundaries."""
    scored_leads = label_lead_conversions(
        Lake(spark, data_dir), list(CLAIM_TABLES)
    ).filter("effective_score >= 0")
    points = stage(
        summarize(
            scored_leads,
            ["bank_code", "effective_score"],
            leads=F.count("*"),
            converted=F.count_if("converted"),
        )
    )
    lenders = [lender for (lender,) in points.select("bank_code").distinct().collect()]
    fit_tasks = (
        partial(rising_curve, points.filter(F.col("bank_code") == lender))
        for lender in lenders
    )
    empty_result = points.limit(0).withColumn("fitted_rate", F.lit(None).cast("double"))
    return union_all([empty_result, *run_concurrently(spark, fit_tasks)])
