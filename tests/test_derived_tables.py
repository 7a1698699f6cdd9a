"""Tests for the lead index and parsed gateway IDs: result parity, no lead shuffles and incremental refresh."""

from datetime import date
from itertools import takewhile
from pathlib import Path
from shutil import copyfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadtally.catalog import JOBS
from leadtally.definitions import build_definition_sql
from leadtally.operators.joins import lookup, lookup_in_buckets
from leadtally.plans.cards.gateway import OFFERS, index_gateway_ids
from leadtally.plans.cards.linking import (
    application_lead_match,
    bridge_ids,
    with_matched_lead,
)
from leadtally.plans.commission.settlement import read_priced
from leadtally.plans.leads.index import (
    BY_CONTACT,
    BY_ID,
    BY_PHONE,
    index_leads,
    read_leads_covering_dates,
)
from leadtally.plans.tiered.settlement import filter_eligible_leads
from leadtally.sources import derived
from leadtally.sources.bucketed import read_bucketed, write_bucketed
from leadtally.sources.derived import DerivedTable
from leadtally.sources.lake import Lake
from leadtally.sources.schemas import SCHEMAS
from tests.support.landings import stopping_at
from tests.support.plans import (
    NO_BROADCAST_SETTINGS,
    get_physical_plan,
    collect_plan_paths,
)
from tests.support.tables import (
    make_arrow_table,
    assert_same_table,
    read_data_files,
    make_df,
    run_sql,
    values,
)

INCREMENTAL_TABLES = ("leads", "application_log", "gateway_requests")


def land_half(data_dir, target_dir, offset):
    """Write every other row of each incremental table to a new part file, and copy the other tables in full."""
    for table in SCHEMAS:
        source = Path(data_dir, f"{table}.parquet")
        target = target_dir / f"{table}.parquet"
        if table in INCREMENTAL_TABLES:
            target.mkdir(exist_ok=True)
            pq.write_table(
                pq.read_table(source)[offset::2],
                target / f"it's part [{offset}].parquet",
            )
        else:
            copyfile(source, target)
    return str(target_dir)


def land_offers(target_dir, file_name, *request_ids):
    rows = [
        {
            "request_id": request_id,
            "offer_result": f'{{"other": {{"lead_id": {10 * request_id}}}}}',
        }
        for request_id in request_ids
    ]
    (target_dir / "gateway_requests.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS["gateway_requests"], rows),
        target_dir / "gateway_requests.parquet" / file_name,
    )


def find_scans(df, location_substring):
    scan_paths = (
        path
        for path in collect_plan_paths(df)
        if path[0].nodeName().startswith("Scan parquet")
    )
    return [
        path
        for path in scan_paths
        if location_substring in path[0].relation().location().rootPaths().toString()
    ]


def assert_matches_reference_sql(spark, job, data_dir, reference_dir):
    assert_same_table(
        JOBS[job](spark, data_dir).toArrow(),
        run_sql(build_definition_sql(job), reference_dir),
    )


def test_indexed_leads_avoid_shuffle_and_match_reference_sql(
    spark, hostile_dir, tmp_path, configure
):
    configure(NO_BROADCAST_SETTINGS)
    lake = land_half(hostile_dir, tmp_path, 0)
    index_leads(spark, lake, lake)
    land_half(hostile_dir, tmp_path, 1)
    assert not DerivedTable(BY_ID, Lake(spark, lake)).is_current
    assert_matches_reference_sql(spark, "commission_band_repairs", lake, hostile_dir)

    assert_same_table(
        index_leads(spark, lake, lake).toArrow(),
        run_sql(build_definition_sql("index_leads"), hostile_dir),
    )
    for job in (
        "commission_band_repairs",
        "commission_unmatched_claims",
        "channel_fee_summaries",
    ):
        assert_matches_reference_sql(spark, job, lake, hostile_dir)

    priced_df = read_priced(Lake(spark, lake))
    scans = find_scans(priced_df, "derived/leads_by_")
    assert len(scans) == 2
    for path in scans:
        assert "Exchange" not in takewhile(
            lambda name: "Join" not in name, (node.nodeName() for node in path)
        )
    assert "leads.parquet" not in get_physical_plan(priced_df)
    assert not spark.catalog.listTables()


def test_card_and_tiered_jobs_use_index_and_match_reference_sql(
    spark, hostile_dir, tmp_path, configure
):
    configure(NO_BROADCAST_SETTINGS)
    lake = land_half(hostile_dir, tmp_path, 0)
    index_leads(spark, lake, lake)
    land_half(hostile_dir, tmp_path, 1)
    for job in ("application_lead_match", "tiered_candidate_leads"):
        assert_matches_reference_sql(spark, job, lake, hostile_dir)

    index_leads(spark, lake, lake)
    for job in (
        "application_lead_match",
        "activation_cycle_cost",
        "tiered_waterfall_match",
    ):
        assert_matches_reference_sql(spark, job, lake, hostile_dir)

    matched_df = application_lead_match(spark, lake)
    (path,) = find_scans(matched_df, "derived/leads_by_")
    assert "Exchange" not in takewhile(
        lambda name: "Join" not in name, (node.nodeName() for node in path)
    )
    date_range = date(2023, 1, 1), date(2023, 6, 30)
    eligible_plan = get_physical_plan(
        filter_eligible_leads(
            read_leads_covering_dates(Lake(spark, lake), *date_range), *date_range
        )
    )
    assert (
        "from_json" not in eligible_plan
        and "leads.parquet" not in eligible_plan + get_physical_plan(matched_df)
    )


def test_unindexed_leads_are_filtered_by_phone_before_shuffle(
    spark, make_lake, configure
):
    configure(NO_BROADCAST_SETTINGS)
    leads = [
        {"lead_id": n, "phone_number": str(n), "bank_code": "elm"} for n in range(5000)
    ]
    applications = [
        {"application_id": n, "lead_phone_number": str(50 * n)} for n in range(100)
    ]
    lake = Lake(spark, make_lake(leads=leads, applications=applications))
    matched_df = with_matched_lead(
        lake["applications"], lake, among=lake["applications"]
    )
    assert values(matched_df, "lead_id") == list(range(0, 5000, 50))
    (path,) = find_scans(matched_df, "leads.parquet")
    shuffle = next(node for node in path if node.nodeName() == "Exchange")
    assert 100 <= shuffle.metrics().apply("shuffleRecordsWritten").value() < 200


def test_contact_index_distributes_skewed_phone_across_buckets(spark, make_lake):
    leads = [
        {"lead_id": n, "telco_lead_id": n // 2, "phone_number": "1", "bank_code": "elm"}
        for n in range(800)
    ]
    contacts_df = (
        DerivedTable(BY_CONTACT, Lake(spark, make_lake(leads=leads))).refreshed().rows()
    )
    bucket_sizes = values(contacts_df.groupBy(F.input_file_name()).count(), "count")
    assert sum(bucket_sizes) == 401 and max(bucket_sizes) < 100


def test_phone_index_deduplicates_skewed_phone_to_one_row(spark, make_lake):
    leads = [
        {
            "lead_id": n,
            "phone_number": "1",
            "bank_code": "alder",
            "sent_at": "2023-05-01",
        }
        for n in range(500)
    ]
    assert values(
        DerivedTable(BY_PHONE, Lake(spark, make_lake(leads=leads))).refreshed().rows(),
        "lead_id",
    ) == [499]


def test_hot_and_null_keys_bypass_bucketed_join(
    spark, tmp_path, configure, monkeypatch
):
    configure(NO_BROADCAST_SETTINGS)
    monkeypatch.setattr("leadtally.operators.joins.HOT_KEY_ROWS", 100)
    lookup_df = spark.range(400).selectExpr("id AS k", "id % 2 AS day", "-id AS found")
    write_bucketed(lookup_df, str(tmp_path / "it's here"), "k", 4)
    bucketed_df = read_bucketed(
        spark, str(tmp_path / "it's here"), lookup_df.schema, "k", 4
    )
    facts_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 9 WHEN 1 THEN id END AS k", "id % 4 AS day"
    )

    actual_df = lookup_in_buckets(facts_df, bucketed_df, ["k", "day"])
    assert_same_table(
        actual_df.toArrow(), lookup(facts_df, lookup_df, ["k", "day"]).toArrow()
    )
    joins = (
        node
        for node, *_ in collect_plan_paths(actual_df)
        if "Join" in node.nodeName() and "_their_" in node.simpleString(99)
    )
    assert [join.metrics().apply("numOutputRows").value() for join in joins] == [300]


def test_card_jobs_use_parsed_ids_and_match_full_recompute(
    spark, hostile_dir, tmp_path
):
    lake = land_half(hostile_dir, tmp_path, 0)
    index_gateway_ids(spark, lake, lake)
    land_half(hostile_dir, tmp_path, 1)
    assert_matches_reference_sql(spark, "activation_cycle_cost", lake, hostile_dir)

    index_gateway_ids(spark, lake, lake)
    for job in ("carrier_id_bridge", "activation_cycle_cost", "trace_disputed_leads"):
        assert_matches_reference_sql(spark, job, lake, hostile_dir)
    assert "from_json" not in get_physical_plan(bridge_ids(Lake(spark, lake)))


def test_unindexed_offers_are_filtered_before_parsing(spark, sample_dir):
    lake = Lake(spark, sample_dir)
    bridged_df = bridge_ids(
        lake, among=lake["applications"].filter("application_id % 20 = 0")
    )
    (path,) = find_scans(bridged_df, "gateway_requests")
    scan_node = path[0]
    parse_node = next(node for node in path if node.nodeName() == "Generate")
    assert (
        0
        < parse_node.metrics().apply("numOutputRows").value()
        < scan_node.metrics().apply("numOutputRows").value() / 10
    )


def test_refresh_reads_only_new_files_and_handles_interruptions_compaction_and_rewrites(
    spark, tmp_path, monkeypatch
):
    def get_offers_table():
        return DerivedTable(OFFERS, Lake(spark, str(tmp_path)))

    def count_files_and_write(df, *args):
        scanned_file_counts.append(
            sum(
                path[0].metrics().apply("numFiles").value()
                for path in find_scans(df, "gateway_requests")
            )
        )
        write_bucketed(df, *args)

    scanned_file_counts = []
    monkeypatch.setattr(derived, "write_bucketed", count_files_and_write)
    monkeypatch.setattr(derived, "MAX_BATCHES", 2)
    land_offers(tmp_path, "a.parquet", 1, 2)
    get_offers_table().refreshed()
    land_offers(tmp_path, "b.parquet", 3)
    with stopping_at("covered"):
        get_offers_table().refreshed()
    assert values(get_offers_table().rows(), "telco_lead_id") == [10, 20, 30]
    get_offers_table().refreshed()

    land_offers(tmp_path, "c.parquet", 4)
    compacted_table = get_offers_table().refreshed()
    assert {Path(file).parent.name for file in compacted_table.rows().inputFiles()} == {
        "batch=3"
    }
    files_before_refresh = read_data_files(tmp_path / "derived")
    assert values(get_offers_table().refreshed().rows(), "telco_lead_id") == [
        10,
        20,
        30,
        40,
    ]
    assert (scanned_file_counts, read_data_files(tmp_path / "derived")) == (
        [1, 1, 1, 1],
        files_before_refresh,
    )

    land_offers(tmp_path, "a.parquet", 5)
    request_ids_df = make_df(spark, "request_id bigint", [(1,), (3,), (5,), (None,)])
    assert values(
        get_offers_table().rows_for(request_ids_df, "request_id"), "telco_lead_id"
    ) == [30, 50]
    assert values(get_offers_table().refreshed().rows(), "telco_lead_id") == [
        30,
        40,
        50,
    ]
    assert get_offers_table().is_current
