"""Approximate aggregates over the full lead log, using fixed-size sketches to avoid shuffling phones and ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import utc_month
from leadtally.functions.rules import decode
from leadtally.operators.summaries import summarize
from leadtally.plans.leads.profile import enrich_leads
from leadtally.sources.lake import Lake

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Minimum share of rows for an identity to count as frequent. This many counters keeps the error under 0.025%.
FREQUENT_SHARE = 0.001
SKETCH_COUNTERS = 12_000

# Pre-aggregate sketches into this many groups before the final merge, so no task receives one per input split.
MERGE_GROUPS = 256


def estimate_borrower_reach(leads: DataFrame) -> DataFrame:
    """Estimate distinct phones and national ids per lender and month, per lender, and overall, in a single pass."""
    sent_leads = enrich_leads(
        leads.filter("was_sent AND bank_code IS NOT NULL AND sent_at IS NOT NULL")
    )
    monthly_sketches = summarize(
        sent_leads,
        ["bank_code", utc_month("sent_at").alias("sent_month")],
        phones=_distinct_sketch("phone_number"),
        nids=_distinct_sketch("nid"),
        first_sent=F.min("sent_at"),
        last_sent=F.max("sent_at"),
    )
    estimates = monthly_sketches.rollup("bank_code", "sent_month").agg(
        F.grouping_id().alias("rolled_up"),
        F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("phones"),
        F.hll_sketch_estimate(F.hll_union_agg("nids")).alias("nids"),
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
    )
    level = decode("rolled_up", {0: "lender_month", 1: "lender"}, "all")
    return estimates.select(level.alias("level"), *monthly_sketches.columns).fillna(
        "ALL", ["bank_code", "sent_month"]
    )


def find_frequent_identities(leads: DataFrame) -> DataFrame:
    """Find phones and national ids on at least :data:`FREQUENT_SHARE` of rows; none below half that is returned."""
    identity_map = F.create_map(F.lit("phone"), "phone_number", F.lit("nid"), "nid")
    identities = (
        enrich_leads(leads)
        .select(F.explode(identity_map).alias("kind", "value"))
        .dropna()
    )
    partials = summarize(
        identities.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS),
        ["kind", "merge_group"],
        sketch=F.expr(f"approx_top_k_accumulate(value, {SKETCH_COUNTERS})"),
        rows=F.count("*"),
    )
    merged = summarize(
        partials,
        ["kind"],
        sketch=F.expr(f"approx_top_k_combine(sketch, {SKETCH_COUNTERS})"),
        total_rows=F.sum("rows"),
    )

    # A threshold of 75% of the target share allows for sketch error in either direction.
    threshold = 0.75 * FREQUENT_SHARE
    top_k = F.expr(f"approx_top_k_estimate(sketch, {int(2 / FREQUENT_SHARE)})")
    candidates = merged.select(
        "kind", F.inline(top_k).alias("identity_value", "estimated_rows"), "total_rows"
    )
    return candidates.filter(F.col("estimated_rows") >= F.col("total_rows") * threshold)


def approx_borrower_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct phones and national ids sent to each lender, per month and overall."""
    return estimate_borrower_reach(Lake(spark, data_dir)["leads"])


def approx_frequent_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the lead log, such as broker phones and placeholder national ids."""
    return find_frequent_identities(Lake(spark, data_dir)["leads"])


def _distinct_sketch(col_name: str) -> Column:
    # Hash the value first: the sketch ignores empty strings, which must count as a distinct value here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), HLL_PRECISION
    )
