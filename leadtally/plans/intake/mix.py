"""Break down the leads behind each month's statements for review before billing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import format_month
from leadtally.operators.conform import union_with_source, conform_to_schema
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.plans.multichannel.settlement import classify_leads, read_verdicts
from leadtally.plans.tiered.settlement import read_candidates
from leadtally.plans.tiered.terms import TERMS as TIERED_TERMS
from leadtally.scratch import stage
from leadtally.sources.lake import Lake

LEAD_MIX = ("batch_month", "sender", "telco_code", "product_code")
MIX_SCHEMA = """
    check_name string, billing_month string, batch_month string, sender string, telco_code string, product_code string,
    submit_data string, offer_product string, receiver string, entries bigint
"""


def lead_mix_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grouped counts of sent leads, reported leads, daily verdicts and the tiered lender's candidates.

    The candidates are each phone's latest leads regardless of age, so leads outside the lookback window are visible.
    """
    lake = Lake(spark, data_dir)
    classified = classify_leads(lake["leads"]).withColumn(
        "batch_month", format_month("sent_date")
    )
    sent = stage(classified.select("lead_id", *LEAD_MIX))
    verdicts = read_verdicts(lake).withColumn(
        "billing_month", format_month("billing_month")
    )
    submitted = verdicts.filter("months_back = 0").withColumnRenamed(
        "telco", "telco_code"
    )
    candidates = read_candidates(lake, terms=replace(TIERED_TERMS, lookback_days=None))
    candidates = candidates.withColumn("month", F.explode("months")).withColumn(
        "billing_month", format_month("month")
    )
    checks = {
        "sent": (sent, LEAD_MIX),
        "reported": (lookup(verdicts, sent, ["lead_id"]), ["billing_month", *LEAD_MIX]),
        "submitted": (submitted, ["billing_month", "telco_code", "submit_data"]),
        "candidates": (candidates, ["billing_month", "offer_product", "receiver"]),
    }
    counts = {
        name: summarize(df, keys, entries=F.count("*"))
        for name, (df, keys) in checks.items()
    }
    return conform_to_schema(union_with_source(counts, "check_name"), MIX_SCHEMA)
