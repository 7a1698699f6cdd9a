"""Derived tables of IDs extracted from JSON payloads in the application log and gateway requests.

Once the tables are built, a card job parses only payloads ingested since the last refresh. Without them, it parses
the payloads it needs on every run.
"""

from pyspark.sql import DataFrame, SparkSession

from leadtally.functions.documents import with_json_id
from leadtally.operators.conform import union_with_source
from leadtally.scratch import resolve_output_folder
from leadtally.session import run_concurrently
from leadtally.sources.derived import Derivation, DerivedTable
from leadtally.sources.lake import Lake


def _extract_service_calls(log: DataFrame) -> DataFrame:
    calls = log.filter("kind = 'service' AND application_id IS NOT NULL")
    return with_json_id(calls, "request_id", "result_data", "id").select(
        "log_id", "application_id", "request_id"
    )


def _extract_offers(requests: DataFrame) -> DataFrame:
    offers = with_json_id(
        requests.filter("offer_result IS NOT NULL"),
        "telco_lead_id",
        "offer_result",
        "other.lead_id",
    )
    return offers.select("request_id", "telco_lead_id")


def _extract_forwards(requests: DataFrame) -> DataFrame:
    forwards = with_json_id(
        requests.filter("request_type = 'forward_lead'"),
        "telco_lead_id",
        "downstream_param",
        "lead_id",
    )
    return forwards.select("request_id", "telco_lead_id", "client_code", "created_at")


SERVICE_CALLS = Derivation(
    "service_calls", "application_log", "log_id", _extract_service_calls
)
OFFERS = Derivation("gateway_offers", "gateway_requests", "request_id", _extract_offers)
FORWARDS = Derivation(
    "gateway_forwards", "gateway_requests", "request_id", _extract_forwards
)


def index_gateway_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally extract IDs from new service calls, offers and forwards, and return all stored IDs.

    The card jobs use these tables if ``out_dir`` is the lake directory.
    """
    lake = Lake(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    derivations = (SERVICE_CALLS, OFFERS, FORWARDS)
    tables = run_concurrently(
        spark, (DerivedTable(d, lake, output_folder).refreshed for d in derivations)
    )
    return union_with_source(
        {
            d.name: d.reduce(table.rows())
            for d, table in zip(derivations, tables, strict=True)
        },
        "kind",
    )
