"""Parse the raw lead log into the typed columns that every settlement uses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName
from leadtally.functions.dates import utc_day
from leadtally.functions.documents import json_fields, json_flag
from leadtally.functions.rules import Between, Rule, evaluate_rules, rule
from leadtally.session import repartition_if_small
from leadtally.sources.lake import Lake

# A lead's channel, derived from the sender and channel fields of its JSON details.
CHANNELS = (
    rule("sms", sender=None, channel=None),
    rule("sms", sender="sms"),
    rule("web", sender="web"),
    rule("agent", sender="agent"),
)

# Who sent the offer: our own site, or a carrier by SMS.
SENDERS = (
    rule("WEB", channel="web"),
    rule("RUBY", channel="sms", telco_code="ruby"),
    rule("JADE", channel="sms", telco_code="jade"),
)

# Scoring model version by lead creation date.
MODEL_VERSIONS = (
    rule("V2", created=Between(high=date(2020, 1, 9))),
    rule("V3", created=Between(date(2020, 1, 10), date(2022, 5, 11))),
    rule("V4", created=Between(low=date(2022, 5, 12))),
)


def effective_score() -> Column:
    """Return the lead's score, falling back to the three leading digits of its score range."""
    return F.coalesce(
        "score", F.regexp_extract("score_range", "^[0-9]{3}", 0).try_cast("int")
    )


def model_version(
    created_at: ColumnOrName, versions: Sequence[Rule] = MODEL_VERSIONS
) -> Column:
    """Return the scoring model version in effect at ``created_at``, or ``NA`` if there is none."""
    return evaluate_rules(versions, "NA", created=utc_day(created_at))


def classify_channel(
    rules: Sequence[Rule] = CHANNELS, default: str | None = None
) -> Column:
    """Classify an enriched lead's channel. Lenders name channels differently, so the rules are a parameter."""
    return evaluate_rules(
        rules, default, sender="logged_sender", channel="logged_channel"
    )


def classify_sender(
    rules: Sequence[Rule] = SENDERS, default: str = "re-check"
) -> Column:
    """Classify a lead's sender from its ``channel`` and ``telco_code``."""
    return evaluate_rules(rules, default)


def enrich_leads(leads: DataFrame) -> DataFrame:
    """Add the profile columns to rows of the lead log. Each JSON string is parsed once, and only if needed.

    Rows that are already enriched, such as those from the lead index, are returned unchanged.
    """
    if "effective_score" in leads.columns:
        return leads
    details = json_fields(
        "other", "sender", "channel", "province", "id_card_number", "recycled"
    )
    derived_cols = {
        "effective_score": effective_score(),
        "province": F.col("_details.province"),
        "nid": F.col("_details.id_card_number"),
        "recycled": json_flag("_details.recycled"),
        "qualified": json_flag(
            json_fields("pre_scoring_data", "is_qualified")["is_qualified"]
        ),
        "forwarded": F.expr("was_sent IS TRUE AND send_info IS NOT NULL"),
        "logged_sender": F.col("_details.sender"),
        "logged_channel": F.col("_details.channel"),
        "model_version": model_version("created_at"),
        "sent_date": utc_day("sent_at"),
    }
    return (
        leads.withColumn("_details", details)
        .withColumns(derived_cols)
        .withColumn("channel", classify_channel())
        .withColumn("sender", classify_sender())
        .drop("_details")
    )


def one_per_lead(leads: DataFrame) -> DataFrame:
    """Deduplicate leads by ``lead_id``."""
    return leads.dropDuplicates(["lead_id"])


def lead_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lead with its effective score, JSON fields, channel, sender and scoring model version."""
    profiles = enrich_leads(
        repartition_if_small(Lake(spark, data_dir)["leads"])
    ).select(
        "lead_id",
        "effective_score",
        "province",
        "nid",
        "recycled",
        "qualified",
        "forwarded",
        "channel",
        "sender",
        "model_version",
        "sent_date",
    )
    return profiles.distinct()
