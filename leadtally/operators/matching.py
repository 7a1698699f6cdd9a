"""Operators that match claims and applications to leads.

Phone numbers and national ids are not unique, and join fan-out would corrupt monetary amounts. Every operator here
deduplicates the leads by join key before joining, so claims are never duplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtally.functions.identities import strip_leading_zeros
from leadtally.functions.rules import decode
from leadtally.operators.bloom import filter_by_keys
from leadtally.operators.dedup import keep_last_by_key
from leadtally.operators.joins import (
    Join,
    hint_shuffle_join,
    flag_present,
    lookup,
    lookup_by_shuffle,
)

LATEST_SENT = ("sent_date", "lead_id")
AVAILABLE_KEY = "available_key"

# Fuzzy match types, ordered from weakest to strongest evidence.
NEAR_BY_PHONE, NEAR_BY_NID, NEAR_BY_BOTH = 1, 2, 3


def match_exact(
    claims: DataFrame,
    leads: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    join: Join = lookup,
) -> DataFrame:
    """Join each claim to its lead. ``keys`` start with ``lead_id``; leads that share an id are exact duplicates."""
    return join(claims, leads.dropDuplicates(["lead_id"]), keys, how)


def match_against_full_log(
    claims: DataFrame, leads: DataFrame, how: str = "left"
) -> DataFrame:
    """Run :func:`match_exact` on ``lead_id`` for few claims and a large lead log, dropping unreferenced leads first."""
    return match_exact(
        claims, filter_by_keys(leads, claims, ["lead_id"]), ["lead_id"], how
    )


def rematch_latest(
    claims: DataFrame,
    leads: DataFrame,
    key: str,
    condition: Column,
    join: Join = lookup,
) -> DataFrame:
    """Reassign the claims that satisfy ``condition`` to the latest sent lead with the same ``key``, such as a phone.

    Every other column of ``leads`` overwrites the claim's column of the same name. Unmatched claims are unchanged.
    """
    update_columns = [name for name in leads.columns if name != key]
    latest = keep_last_by_key(leads, [key], LATEST_SENT)
    joined = join(
        claims,
        latest.withColumnsRenamed({name: f"_new_{name}" for name in update_columns}),
        [key],
        "left",
    )
    should_update = condition & F.isnotnull("_new_lead_id")
    updates = {
        name: F.when(should_update, F.col(f"_new_{name}")).otherwise(F.col(name))
        for name in update_columns
    }
    return joined.withColumns(updates).select(*claims.columns)


def expand_lead_join_keys(leads: DataFrame, key: str, optional_key: str) -> DataFrame:
    """Explode each lead into one row per :data:`AVAILABLE_KEY`, built with and without ``optional_key``.

    This lets both match types share one join. Leads with a null ``key`` are dropped. Input that is already expanded,
    such as the lead index, is returned unchanged.
    """
    if AVAILABLE_KEY in leads.columns:
        return leads
    key_variants = F.array(
        _available_key(key, F.col(optional_key)), _available_key(key, F.lit(None))
    )
    return leads.filter(F.isnotnull(key)).withColumn(
        AVAILABLE_KEY, F.explode(F.array_distinct(key_variants))
    )


def match_by_available_key(
    df: DataFrame,
    leads: DataFrame,
    key: str,
    optional_key: str,
    order: Sequence[str],
    join: Join = lookup,
) -> DataFrame:
    """Match on both keys where the integer column ``optional_key`` is non-null, and on ``key`` alone otherwise.

    A failed two-key match does not fall back to ``key``. Each row gains the columns of the last matching lead by
    ``order``, and a null ``optional_key`` is filled from that lead.
    """
    candidates = expand_lead_join_keys(leads, key, optional_key).drop(key)
    best_leads = keep_last_by_key(candidates, [AVAILABLE_KEY], order).withColumnRenamed(
        optional_key, "_found"
    )
    keyed = df.withColumn(AVAILABLE_KEY, _available_key(key, F.col(optional_key)))
    matched = join(keyed, best_leads, [AVAILABLE_KEY], "left")
    return matched.withColumn(optional_key, F.coalesce(optional_key, "_found")).drop(
        AVAILABLE_KEY, "_found"
    )


def _available_key(key: str, optional_key: Column) -> Column:
    """Build a composite join key. Integers never contain the colon separator, so distinct pairs cannot collide."""
    return F.concat(
        F.coalesce(optional_key.cast("string"), F.lit("")),
        F.lit(":"),
        F.col(key).cast("string"),
    )


def match_waterfall(
    claims: DataFrame, leads: DataFrame, tiers: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Match each statement line using the first tier that yields a lead.

    ``tiers`` maps each tier name to a (claim column, lead column) pair, in priority order. A lead is eligible for the
    statement months listed in its ``months``. Each line gains ``match_tier`` (``none`` if unmatched), the number of
    ``candidates`` in that tier, and the columns of the latest sent candidate, except those the line already has.
    """
    claim_columns, lead_columns = zip(*tiers.values(), strict=True)
    join_keys = ["_tier", "_value"]
    claim_keys = claims.select(
        "line_id",
        "statement_month",
        F.posexplode(F.array(*claim_columns)).alias(*join_keys),
    )
    candidates = leads.select(
        "*", F.posexplode(F.array(*lead_columns)).alias(*join_keys)
    ).drop(*claims.columns)

    # Only the claim keys are joined. A line has at most one match per tier, so the window partitions are tiny.
    rank = F.row_number().over(Window.partitionBy("line_id").orderBy("_tier"))
    best_matches = (
        _match_latest_leads(claim_keys, candidates, join_keys)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("statement_month")
    )
    match_columns = {
        "match_tier": decode("_tier", dict(enumerate(tiers)), "none"),
        "candidates": F.zeroifnull("candidates"),
    }
    return (
        claims.join(hint_shuffle_join(best_matches), "line_id", "left")
        .withColumns(match_columns)
        .drop("_rank", *join_keys)
    )


def match_near(claims: DataFrame, leads: DataFrame) -> DataFrame:
    """Suggest a fuzzy match for statement lines whose ``normal_phone`` matches no lead eligible for their month.

    A lead is a candidate if its phone differs in one character, or its ``nid`` only in leading zeros. To avoid pairwise
    comparison, both sides are keyed by the phone with one character removed, by the id, and by the two combined, and
    leads are counted per key. By inclusion-exclusion, the number of candidates is ``phone + nid - both``.
    """
    normalized_nid = F.nullif(strip_leading_zeros("nid"), F.lit(""))
    claims = claims.select(
        "line_id", "statement_month", "normal_phone", normalized_nid.alias("nid")
    )
    leads = leads.select(
        "months", *LATEST_SENT, "normal_phone", normalized_nid.alias("nid")
    )

    # Nulling the ids that appear in no claim halves the number of keys for nearly every lead.
    leads = flag_present(leads, claims, ["nid"], "_asked_for")
    leads = leads.withColumn("nid", F.when(F.col("_asked_for"), F.col("nid"))).drop(
        "_asked_for"
    )

    matches = _match_latest_leads(
        _explode_fuzzy_keys(claims),
        _explode_fuzzy_keys(leads),
        ["_kind", "_gap", "_rest", "_nid"],
    )
    weight = F.when(F.col("_kind") == NEAR_BY_BOTH, -1).otherwise(1)
    suggestions = matches.groupBy("line_id").agg(
        F.sum(weight * F.col("candidates")).alias("near_leads"),
        F.max(F.struct("_kind", *LATEST_SENT)).alias("best"),
    )
    evidence_labels = {NEAR_BY_PHONE: "phone", NEAR_BY_NID: "nid", NEAR_BY_BOTH: "both"}
    return claims.join(suggestions, "line_id", "left").select(
        "line_id",
        "statement_month",
        F.zeroifnull("near_leads").alias("near_leads"),
        "best.lead_id",
        decode("best._kind", evidence_labels, "none").alias("evidence"),
    )


def _explode_fuzzy_keys(df: DataFrame) -> DataFrame:
    """Explode phone and id into one row per fuzzy key. ``_gap`` is the removed phone position, or 0 for the id key."""
    removed_position = F.col("_gap")
    match_types = F.array(
        F.when(removed_position > 0, NEAR_BY_PHONE),
        F.when(
            F.isnotnull("nid"),
            F.when(removed_position > 0, NEAR_BY_BOTH).otherwise(NEAR_BY_NID),
        ),
    )
    return (
        df.withColumn(
            "_gap",
            F.explode(F.sequence(F.lit(0), F.zeroifnull(F.length("normal_phone")))),
        )
        .withColumn("_kind", F.explode(match_types))
        .filter("_kind IS NOT NULL")
        .withColumn(
            "_rest",
            F.when(
                removed_position > 0,
                F.overlay("normal_phone", F.lit(""), removed_position, 1),
            ).otherwise(""),
        )
        .withColumn(
            "_nid", F.when(F.col("_kind") != NEAR_BY_PHONE, F.col("nid")).otherwise("")
        )
        .drop("normal_phone", "nid")
    )


def _match_latest_leads(
    claims: DataFrame, leads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join claims to the latest sent lead for their keys and month, adding the ``candidates`` count.

    A lead is eligible for about six months, so it is exploded only into the months in which a claim has its key.
    """
    claim_months = claims.groupBy(*keys).agg(
        F.collect_set("statement_month").alias("_asked")
    )
    eligible_leads = (
        lookup_by_shuffle(leads, claim_months, keys, "inner")
        .withColumn("statement_month", F.explode(F.array_intersect("months", "_asked")))
        .drop("months", "_asked")
    )
    latest_leads = keep_last_by_key(
        eligible_leads, [*keys, "statement_month"], LATEST_SENT, candidates=F.count("*")
    )
    return lookup_by_shuffle(claims, latest_leads, [*keys, "statement_month"], "inner")
