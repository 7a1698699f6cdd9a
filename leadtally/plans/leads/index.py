"""Look up the few leads a statement references in a log that contains every lender's full history.

The index consists of three derived tables: all lead profiles bucketed by id, the latest lead sent to each lender
bucketed by phone, and the latest logged lead bucketed by contact (a phone with or without a carrier id). A broker's
phone is deduplicated to one row per lender and key, which avoids bucket skew. Without an up-to-date index, the same
results come from the log itself, filtered before it is parsed or shuffled.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.operators.dedup import keep_last_by_key
from leadtally.operators.joins import Join, lookup, lookup_by_shuffle, lookup_in_buckets
from leadtally.operators.matching import (
    AVAILABLE_KEY,
    LATEST_SENT,
    expand_lead_join_keys,
)
from leadtally.plans.leads.profile import enrich_leads, one_per_lead
from leadtally.scratch import resolve_output_folder
from leadtally.session import run_concurrently
from leadtally.sources.derived import Derivation, DerivedTable
from leadtally.sources.lake import Lake

PHONE_AT_LENDER = ("phone_number", "bank_code")
NEWEST_LOGGED = ("logged_at", "lead_id")


class Leads(NamedTuple):
    """Enriched ``rows`` that include the requested leads, and the ``join`` strategy suited to their physical layout."""

    rows: DataFrame
    join: Join


def _build_profiles(leads: DataFrame) -> DataFrame:
    return enrich_leads(leads).drop("send_info", "other", "pre_scoring_data")


def _build_sent_profiles(leads: DataFrame) -> DataFrame:
    return _build_profiles(
        leads.filter("phone_number IS NOT NULL AND sent_at IS NOT NULL")
    )


def _keep_latest_sent(profiles: DataFrame) -> DataFrame:
    return keep_last_by_key(profiles, PHONE_AT_LENDER, LATEST_SENT)


def _build_contacts(leads: DataFrame) -> DataFrame:
    contacts = leads.selectExpr(
        "bank_code",
        "phone_number",
        "telco_lead_id",
        "created_at AS logged_at",
        "lead_id",
    )
    return expand_lead_join_keys(contacts, "phone_number", "telco_lead_id")


def _keep_latest_logged(contacts: DataFrame) -> DataFrame:
    return keep_last_by_key(contacts, [AVAILABLE_KEY, "bank_code"], NEWEST_LOGGED)


BY_ID = Derivation("leads_by_id", "leads", "lead_id", _build_profiles, one_per_lead)
BY_PHONE = Derivation(
    "leads_by_phone", "leads", "phone_number", _build_sent_profiles, _keep_latest_sent
)
BY_CONTACT = Derivation(
    "leads_by_contact", "leads", AVAILABLE_KEY, _build_contacts, _keep_latest_logged
)


def get_lead_lookup(lake: Lake, derivation: Derivation, keys_df: DataFrame) -> Leads:
    """Return the lookup that joins ``keys_df`` to leads :data:`BY_ID`, or to the latest leads :data:`BY_PHONE`."""
    table = DerivedTable(derivation, lake)
    if table.is_current:
        return Leads(table.rows(), lookup_in_buckets)
    return Leads(table.rows_for(keys_df, derivation.key), lookup_by_shuffle)


def get_contact_lookup(lake: Lake, phones: DataFrame | None = None) -> Leads:
    """Return the :data:`BY_CONTACT` lookup for applications, covering all phones or each given ``phone_number``."""
    table = DerivedTable(BY_CONTACT, lake)
    if table.is_current:
        return Leads(table.rows(), lookup_in_buckets)
    return Leads(
        table.rows() if phones is None else table.rows_for(phones, "phone_number"),
        lookup,
    )


def read_leads_covering_dates(
    lake: Lake, start_date: date, end_date: date
) -> DataFrame:
    """Return a superset of the leads sent between two dates, as raw or enriched rows.

    Month partitions are preferred, as they prune the rest of the history. Without them, the index avoids reparsing.
    """
    profiles = DerivedTable(BY_ID, lake)
    if lake.has_lead_months or not profiles.is_usable:
        return lake.leads_around(start_date, end_date)
    return profiles.rows()


def read_leads_by_id(lake: Lake, lead_ids: DataFrame) -> DataFrame:
    """Return enriched rows for exactly the leads whose ``lead_id`` is in ``lead_ids``. May contain duplicates."""
    return DerivedTable(BY_ID, lake).rows_for(lead_ids, BY_ID.key)


def index_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the lead index from the log's new files, and return each lead with its phone's latest lead.

    A band repair would reassign a claim to that latest lead. Settlements use the index if ``out_dir`` is the lake.
    """
    lake = Lake(spark, data_dir)
    index_dir = resolve_output_folder(spark, out_dir)
    refreshes = (
        DerivedTable(derivation, lake, index_dir).refreshed
        for derivation in (BY_ID, BY_PHONE, BY_CONTACT)
    )
    by_id, by_phone, _ = run_concurrently(spark, refreshes)
    leads = one_per_lead(by_id.rows()).select(
        "lead_id", *PHONE_AT_LENDER, "sent_date", "effective_score", "channel"
    )
    latest_cols = (
        F.col(name).alias(f"latest_{name}")
        for name in ("lead_id", "sent_date", "effective_score")
    )
    return lookup(
        leads,
        _keep_latest_sent(by_phone.rows()).select(*PHONE_AT_LENDER, *latest_cols),
        PHONE_AT_LENDER,
    )
