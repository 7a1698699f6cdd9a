"""Identity resolution: normalize phone variants and cluster leads that share phones or national ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtally.operators.graph import connected_components
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.plans.leads.profile import enrich_leads
from leadtally.scratch import stage
from leadtally.sources.lake import Lake
from leadtally.sources.rule_book import RuleBook


def map_phone_variants(phones: DataFrame, rules: RuleBook) -> DataFrame:
    """Map each distinct ``phone_number`` to its normalized form, the rule applied and that form's variant count."""
    normalized = rules.with_normal_phone(phones.dropna().distinct())

    # A normalized phone has at most one variant per prefix rule, so these window partitions are tiny.
    variant_count = F.count("*").over(Window.partitionBy("normal_phone"))
    return normalized.withColumnRenamed("phone_rule_id", "rule_id").withColumn(
        "spellings", variant_count
    )


def cluster_identities(leads: DataFrame, rules: RuleBook) -> DataFrame:
    """Cluster leads that are transitively connected by shared phones and national ids.

    Leads are never linked pairwise. Each phone and national id is represented by its lowest lead id, its anchor, and a
    lead that has both adds an edge between two anchors. A million leads sharing a broker's phone thus add one node, and
    connected components run only on the anchor graph.
    """
    identities = stage(
        rules.with_normal_phone(enrich_leads(leads))
        .select(
            "lead_id",
            F.nullif("normal_phone", F.lit("")).alias("phone"),
            F.nullif("nid", F.lit("")).alias("nid"),
        )
        .distinct()
    )
    phone_anchors, nid_anchors = (
        summarize(identities.filter(F.isnotnull(key)), [key], anchor=F.min("lead_id"))
        for key in ("phone", "nid")
    )
    lead_anchors = lookup(
        identities, phone_anchors.withColumnRenamed("anchor", "phone_anchor"), ["phone"]
    )
    lead_anchors = lookup(
        lead_anchors, nid_anchors.withColumnRenamed("anchor", "nid_anchor"), ["nid"]
    )
    lead_anchors = stage(lead_anchors.select("lead_id", "phone_anchor", "nid_anchor"))

    components = connected_components(
        lead_anchors.select("phone_anchor", "nid_anchor").dropna()
    )
    lead_nodes = lead_anchors.withColumn(
        "node", F.coalesce("phone_anchor", "nid_anchor", "lead_id")
    )
    members = lookup(lead_nodes, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )

    # Every phone and id has exactly one anchor, so counting anchors counts distinct values.
    clusters = summarize(
        members,
        ["component"],
        cluster_id=F.min("lead_id"),
        cluster_leads=F.count("*"),
        cluster_phones=F.count_if(F.col("lead_id") == F.col("phone_anchor")),
        cluster_nids=F.count_if(F.col("lead_id") == F.col("nid_anchor")),
    )
    return lookup(members.select("lead_id", "component"), clusters, ["component"]).drop(
        "component"
    )


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every phone number in the lead log and the tiered statements."""
    lake = Lake(spark, data_dir)
    phones = (
        lake["leads"]
        .select("phone_number")
        .union(lake.as_delivered("tiered_claims").select("phone_number"))
    )
    return map_phone_variants(phones, lake.rules)


def borrower_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead with its identity cluster and that cluster's lead, phone and national id counts."""
    lake = Lake(spark, data_dir)
    return cluster_identities(lake["leads"], lake.rules)
