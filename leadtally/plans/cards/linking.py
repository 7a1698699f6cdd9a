"""Link card applications to carrier lead IDs, internal leads and first-issued cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.operators.audits import measure_completeness
from leadtally.operators.dedup import first_per_key
from leadtally.operators.joins import lookup, lookup_by_shuffle
from leadtally.operators.matching import match_by_available_key
from leadtally.operators.summaries import summarize
from leadtally.plans.cards.gateway import FORWARDS, OFFERS, SERVICE_CALLS
from leadtally.plans.cards.terms import CARRIER_OFFER, TERMS, CardTerms
from leadtally.plans.leads.index import NEWEST_LOGGED, get_contact_lookup
from leadtally.scratch import stage
from leadtally.sources.derived import DerivedTable
from leadtally.sources.lake import Lake

TOKEN = "lead_unique_token"


def filter_offer_applications(applications: DataFrame) -> DataFrame:
    """Return applications that originated from a carrier offer."""
    return applications.filter(F.col("sms_offer_check") == CARRIER_OFFER)


def bridge_ids(lake: Lake, among: DataFrame | None = None) -> DataFrame:
    """Map applications to carrier lead IDs by joining their service calls to gateway requests.

    Billing uses the highest ID, ``telco_lead_id``. The full ID list is computed only if it is selected. If ``among``
    is given, only the calls and offers of those applications are parsed and shuffled.
    """
    calls_table = DerivedTable(SERVICE_CALLS, lake)
    offers_table = DerivedTable(OFFERS, lake)
    calls = (
        calls_table.rows()
        if among is None
        else stage(calls_table.rows_for(among, "application_id"))
    )
    offers = (
        offers_table.rows()
        if among is None
        else offers_table.rows_for(calls, "request_id")
    )
    return summarize(
        lookup_by_shuffle(calls, offers, ["request_id"], "inner"),
        ["application_id"],
        telco_lead_id=F.max("telco_lead_id"),
        telco_lead_ids=F.sort_array(F.collect_set("telco_lead_id")),
    )


def with_carrier_id(
    rows: DataFrame, lake: Lake, among: DataFrame | None = None
) -> DataFrame:
    """Add each application's ``bridged_id`` from :func:`bridge_ids`, or null if there is no match."""
    bridge = bridge_ids(lake, among).selectExpr(
        "application_id", "telco_lead_id AS bridged_id"
    )
    return lookup(rows, bridge, ["application_id"])


def with_matched_lead(
    rows: DataFrame,
    lake: Lake,
    terms: CardTerms = TERMS,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``bridged_id`` and each application's latest ``lead_id``, matched on carrier ID and phone number.

    Applications without a carrier ID are matched on phone number alone and take ``telco_lead_id`` from the lead.
    ``among`` is an optional, cheap-to-read superset of the applications in ``rows`` that limits which calls and leads
    are joined. Jobs that share :func:`own_leads` reuse its precomputed matches.
    """
    if lake.shares(own_leads) and terms == TERMS:
        # Wrap the phone number in an array to make the join key null-safe.
        phone_key = F.array("lead_phone_number")
        keyed_rows, matches = (
            df.withColumn("_phone", phone_key)
            for df in (rows, lake.computed(own_leads))
        )
        return lookup_by_shuffle(
            keyed_rows, matches.drop("lead_phone_number"), ["application_id", "_phone"]
        ).drop("_phone")
    return _match_application_lead(rows, lake, terms, among)


def own_leads(lake: Lake) -> DataFrame:
    """Compute the :func:`with_matched_lead` result for every distinct application ID and phone number."""
    return _match_application_lead(
        lake["applications"].select("application_id", "lead_phone_number").distinct(),
        lake,
        TERMS,
    )


def _match_application_lead(
    rows: DataFrame, lake: Lake, terms: CardTerms, among: DataFrame | None = None
) -> DataFrame:
    leads = get_contact_lookup(
        lake,
        (
            None
            if among is None
            else among.selectExpr("lead_phone_number AS phone_number")
        ),
    )
    lender_leads = leads.rows.filter(F.col("bank_code") == terms.lender).drop(
        "bank_code"
    )
    return match_by_available_key(
        with_carrier_id(rows, lake, among).withColumn(
            "telco_lead_id", F.col("bridged_id")
        ),
        lender_leads.withColumnRenamed("phone_number", "lead_phone_number"),
        key="lead_phone_number",
        optional_key="telco_lead_id",
        order=NEWEST_LOGGED,
        join=leads.join,
    ).drop("logged_at")


def filter_applications_with_card(applications: DataFrame) -> DataFrame:
    """Return applications for which the funnel reports an issued card."""
    return applications.filter("has_card_issued = 1")


def get_first_cards(cards: DataFrame) -> DataFrame:
    """Return the earliest-issued cards per token, keeping ties and dropping exact duplicates."""
    return first_per_key(cards, [TOKEN], "smv_issued_at").distinct()


def get_forwarded_leads(lake: Lake, terms: CardTerms = TERMS) -> DataFrame:
    """Return gateway requests that forwarded a lead to the lender, each with its ``telco_lead_id``."""
    return (
        DerivedTable(FORWARDS, lake).rows().filter(F.col("client_code") == terms.lender)
    )


def carrier_id_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map card applications to carrier lead IDs using JSON payloads from the application log and the gateway."""
    return bridge_ids(Lake(spark, data_dir))


def application_lead_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match card applications to internal leads on carrier ID and phone, or phone alone if the ID is missing."""
    lake = Lake(spark, data_dir)
    match_key = F.when(F.isnull("bridged_id"), "phone").otherwise("id_and_phone")
    matched = with_matched_lead(lake["applications"], lake)
    return matched.select(
        "application_id", match_key.alias("match_key"), "telco_lead_id", "lead_id"
    )


def join_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offer applications with each identifier populated after every join stage, per carrier."""
    lake = Lake(spark, data_dir)
    matched = with_matched_lead(filter_offer_applications(lake["applications"]), lake)
    raw_columns = {TOKEN: TOKEN, "lead_phone_number": "lead_phone_number"}
    stages = {
        "raw": raw_columns,
        "bridged": {**raw_columns, "telco_lead_id": "bridged_id"},
        "matched": {
            **raw_columns,
            "telco_lead_id": "telco_lead_id",
            "lead_id": "lead_id",
        },
    }
    carrier = F.coalesce("lead_telco_code", F.lit("unknown"))
    return measure_completeness(
        matched.withColumn("telco_code", carrier), ["telco_code"], stages
    )
