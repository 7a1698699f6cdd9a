"""Tracing of carrier lead ids that are missing from the lead log.

The gateway carrier's leads are sometimes logged under the id of the request that forwarded them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.dates import utc_day
from leadtally.operators.joins import skew_safe_left_join, semi_join
from leadtally.plans.cards.linking import (
    get_forwarded_leads,
    filter_offer_applications,
    with_matched_lead,
)
from leadtally.plans.cards.terms import TERMS, CardTerms
from leadtally.scratch import stage
from leadtally.sources.lake import Lake

LEAD_DETAILS = ("phone_number", "was_sent", "sent_date")


def find_disputed_ids(lake: Lake, terms: CardTerms = TERMS) -> DataFrame:
    """Return the carrier ids of the gateway carrier's offer applications that have no matching lead."""
    applications = filter_offer_applications(lake["applications"]).filter(
        F.col("lead_telco_code") == terms.gateway_carrier
    )
    return (
        with_matched_lead(applications, lake, terms)
        .filter("lead_id IS NULL")
        .select("bridged_id")
    )


def trace_leads(
    ids: DataFrame,
    forwarded_leads: DataFrame,
    leads: DataFrame,
    terms: CardTerms = TERMS,
) -> DataFrame:
    """Join each id in a single-column DataFrame to its forwarding requests, then to the leads logged under them."""
    disputed_ids = stage(
        ids.toDF("id").selectExpr("bigint(id) AS disputed_id").dropna().distinct()
    )
    forwarded_leads = forwarded_leads.selectExpr(
        "telco_lead_id AS disputed_id", "request_id", "created_at AS requested_at"
    )
    logged_leads = (
        leads.filter(
            (F.col("bank_code") == terms.lender)
            & (F.col("telco_code") == terms.gateway_carrier)
        )
        .withColumn("sent_date", utc_day("sent_at"))
        .selectExpr("telco_lead_id AS request_id", "lead_id", *LEAD_DETAILS)
    )

    # There are few disputed ids, so prefilter both large tables with semi joins before the left joins.
    forwarded_leads = stage(semi_join(forwarded_leads, disputed_ids, ["disputed_id"]))
    logged_leads = semi_join(logged_leads, forwarded_leads, ["request_id"]).distinct()

    outcome = (
        F.when(F.isnull("request_id"), "no_request")
        .when(F.isnull("lead_id"), "no_lead")
        .otherwise("found")
    )
    traces = skew_safe_left_join(
        skew_safe_left_join(disputed_ids, forwarded_leads, ["disputed_id"]),
        logged_leads,
        ["request_id"],
    ).withColumn("outcome", outcome)
    return traces.select(
        "disputed_id", "request_id", "lead_id", "outcome", "requested_at", *LEAD_DETAILS
    )


def trace_disputed_leads(
    spark: SparkSession, data_dir: str, ids: DataFrame | None = None
) -> DataFrame:
    """Trace the given disputed ids or, if ``ids`` is ``None``, all ids that failed lead matching."""
    lake = Lake(spark, data_dir)
    return trace_leads(
        find_disputed_ids(lake) if ids is None else ids,
        get_forwarded_leads(lake),
        lake["leads"],
    )
