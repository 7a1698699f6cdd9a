"""Attribute leads to marketing sources using their sign-up tags and an ordered list of rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.functions.rules import first_match
from leadtally.operators.conform import values_to_df
from leadtally.operators.dedup import keep_last_by_key
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.sources.lake import Lake
from leadtally.sources.rule_book import RuleBook, TextRule

RULE_SET = "lead_source"
TAGS = ("signup_source", "utm_source", "utm_campaign")
DEFAULT_SOURCE = "Others"


def get_latest_trails(trails: DataFrame) -> DataFrame:
    """Return each lead's latest loan request, whose tags are used for attribution."""
    tagged = trails.filter("lead_id IS NOT NULL").select("lead_id", "loan_id", *TAGS)
    return keep_last_by_key(tagged, ["lead_id"], ["loan_id"])


def attribute_source(trails: DataFrame, rules: RuleBook) -> DataFrame:
    """Label each lead by the first rule that its tags match. A rule without an outcome uses the tag value itself."""
    cases = [
        (
            rule.matches(),
            F.struct(
                F.lit(rule.rule_id).alias("rule_id"),
                (
                    F.col(rule.field_name)
                    if rule.outcome is None
                    else F.lit(rule.outcome)
                ).alias("lead_source"),
            ),
        )
        for rule in _tag_rules(rules)
    ]
    default = F.struct(
        F.lit(None).cast("bigint").alias("rule_id"),
        F.lit(DEFAULT_SOURCE).alias("lead_source"),
    )
    labelled = get_latest_trails(trails).withColumn(
        "verdict", first_match(cases, default)
    )
    return labelled.select("lead_id", "loan_id", "verdict.*")


def lead_sources(lake: Lake) -> DataFrame:
    """Return the ``lead_source`` of every ``lead_id`` that has a trail."""
    return attribute_source(lake["lead_trails"], lake.rules).select(
        "lead_id", "lead_source"
    )


def attach_source(ledger: DataFrame, trails: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``lead_source`` to ledger rows; it is null for a lead without a trail."""
    return lookup(
        ledger,
        attribute_source(trails, rules).select("lead_id", "lead_source"),
        ["lead_id"],
    )


def compute_rule_coverage(trails: DataFrame, rules: RuleBook) -> DataFrame:
    """Count each rule's matches and first matches, and find the earlier rule that shadows it most often."""
    hits = F.array(
        *(F.when(rule.matches(), rule.rule_id) for rule in _tag_rules(rules))
    ).cast("array<bigint>")
    combinations = summarize(
        get_latest_trails(trails),
        [F.array_compact(hits).alias("hits")],
        leads=F.count("*"),
    )
    match_counts = summarize(
        combinations.withColumn("rule_id", F.explode("hits")),
        ["rule_id", F.array_min("hits").alias("winner")],
        leads=F.sum("leads"),
    )
    is_shadowed = F.col("winner") != F.col("rule_id")
    coverage = summarize(
        match_counts,
        ["rule_id"],
        matched=F.sum("leads"),
        won=F.sum(F.when(~is_shadowed, F.col("leads"))),
        shadowed_by=F.min_by(
            "winner", F.when(is_shadowed, F.struct(F.negative("leads"), "winner"))
        ),
    )
    all_rules = values_to_df(
        trails.sparkSession,
        (rule.rule_id for rule in rules.rule_set(RULE_SET)),
        "rule_id bigint",
    )
    status = (
        F.when(F.col("matched") == 0, "unused")
        .when(F.col("won") == 0, "shadowed")
        .otherwise("live")
    )
    return (
        all_rules.join(coverage, "rule_id", "left")
        .fillna(0, ["matched", "won"])
        .withColumn("verdict", status)
    )


def lead_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketing source and matching rule for each lead with a sign-up trail."""
    lake = Lake(spark, data_dir)
    return attribute_source(lake["lead_trails"], lake.rules)


def source_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which marketing rules apply to real traffic, which are shadowed by earlier ones, and which never match."""
    lake = Lake(spark, data_dir)
    return compute_rule_coverage(lake["lead_trails"], lake.rules)


def _tag_rules(rules: RuleBook) -> list[TextRule]:
    return [rule for rule in rules.rule_set(RULE_SET) if rule.field_name in TAGS]
