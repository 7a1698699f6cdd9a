"""Tests that monthly partition pruning and Bloom filters before exact joins limit the data scanned and shuffled."""

import re

import pytest
from pyspark.sql import functions as F

from leadtally.catalog import JOBS
from leadtally.definitions import build_definition_sql
from leadtally.errors import InputError
from leadtally.operators.bloom import might_contain, filter_by_keys
from leadtally.plans.intake.loads import StatementStore
from leadtally.plans.intake.partitioning import partition_lake
from leadtally.plans.leads.index import read_leads_by_id
from leadtally.plans.multichannel.settlement import read_verdicts
from leadtally.plans.tiered.settlement import get_lookback_windows, read_candidates
from leadtally.sources.lake import Lake
from tests.support.landings import make_landing_df, make_verdicts_workbook
from tests.support.plans import (
    NO_BROADCAST_SETTINGS,
    get_physical_plan,
    collect_plan_paths,
    measure_shuffle_bytes,
)
from tests.support.tables import assert_same_table, make_df, run_sql, values


@pytest.fixture(scope="module")
def monthly_dir(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("monthly"))
    partition_lake(spark, sample_dir, output_dir)
    return output_dir


def get_scanned_months(df, table):
    scans = (
        node
        for node, *_ in collect_plan_paths(df)
        if node.nodeName().startswith("Scan parquet")
    )
    partitions_by_scan = [scan.inputRDD().filePartitions() for scan in scans]
    files = (
        file.toString()
        for parts in partitions_by_scan
        for i in range(parts.size())
        for file in parts.apply(i).files()
    )
    return sorted(
        {
            month
            for file in files
            for month in re.findall(rf"{table}.parquet/.*_month=(\d+-\d+)", file)
        }
    )


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(10**6, 0.01), (10_000, 0.3), (8, 1.0)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_strangers
):
    filtered_df = spark.range(200_000).filter(
        might_contain(spark.range(0, 200_000, 10), max_bytes)
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count_if(F.col("id") % 10 > 0)
    ).first()
    assert true_positives == 20_000
    assert false_positives <= most_strangers * 180_000


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_filter_by_keys_is_an_exact_semi_join(spark, max_broadcast_rows):
    facts_df = make_df(
        spark,
        "v int, a bigint, b string",
        [(1, 1, "x"), (1, 1, "x"), (2, 1, "y"), (3, None, "x")],
    )
    for key_rows, expected in (
        ([(1, "x"), (1, "x"), (None, "x"), (2, "y")], [1, 1]),
        ([], []),
    ):
        keys_df = make_df(spark, "a int, b string", key_rows)
        filtered_df = filter_by_keys(
            facts_df, keys_df, ["a", "b"], max_broadcast_rows=max_broadcast_rows
        )
        assert (filtered_df.columns, values(filtered_df, "v")) == (
            facts_df.columns,
            expected,
        )


def test_shuffle_bytes_scale_with_match_count_not_lead_log_size(
    spark, make_lake, configure
):
    def measure_lookup_shuffle(lead_count, key_count):
        leads = [
            {"lead_id": n, "other": f'{{"sender": "web", "note": "{"x" * 1000}"}}'}
            for n in range(lead_count)
        ]
        matched_df = read_leads_by_id(
            Lake(spark, make_lake(leads=leads)), spark.range(key_count).toDF("lead_id")
        )
        assert matched_df.filter("channel = 'web'").count() == key_count
        return measure_shuffle_bytes(matched_df.select("lead_id", "channel"))

    configure(NO_BROADCAST_SETTINGS)
    baseline_bytes = measure_lookup_shuffle(2000, 500)
    assert baseline_bytes < 500 * 100
    assert measure_lookup_shuffle(20_000, 500) < 1.25 * baseline_bytes
    assert measure_lookup_shuffle(2000, 1500) > 2.5 * baseline_bytes


@pytest.mark.parametrize(
    "job", ["commission_band_repairs", "channel_fee_summaries", "activation_cycle_cost"]
)
def test_bloom_filters_do_not_change_results(spark, hostile_dir, configure, job):
    configure(NO_BROADCAST_SETTINGS)
    assert_same_table(
        JOBS[job](spark, hostile_dir).toArrow(),
        run_sql(build_definition_sql(job), hostile_dir),
    )


def test_single_month_scans_only_lookback_partitions(spark, monthly_dir, monkeypatch):
    monkeypatch.setattr("leadtally.plans.tiered.settlement.stage", lambda df: df)
    lake = Lake(spark, monthly_dir)
    assert get_scanned_months(
        lake.statements("commission_claims", "2023-06"), "commission_claims"
    ) == ["2023-06"]
    assert get_scanned_months(read_verdicts(lake, "2023-06"), "lead_feedback") == [
        "2023-04",
        "2023-05",
        "2023-06",
    ]
    candidates_df = read_candidates(lake, "2023-06")
    assert re.search(
        r"PartitionFilters: \[.*sent_month", get_physical_plan(candidates_df)
    )
    (window,) = get_lookback_windows(lake.statements("tiered_claims", "2023-06"))
    assert get_scanned_months(candidates_df, "leads") == [
        f"2023-0{month}" for month in range(window.first_day.month, 7)
    ]


def test_partitioned_and_unpartitioned_lakes_give_same_monthly_result(
    spark, sample_dir, monthly_dir
):
    june_sql = f"SELECT * FROM ({build_definition_sql('consolidated_ledger')}) WHERE billing_month = '2023-06'"
    assert_same_table(
        JOBS["consolidated_ledger"](spark, monthly_dir, "2023-06").toArrow(),
        run_sql(june_sql, sample_dir),
    )
    with pytest.raises(InputError, match="already holds"):
        partition_lake(spark, sample_dir, monthly_dir)


def test_loaded_statements_list_only_files_for_requested_month(spark, tmp_path):
    files = {
        f"birch-ruby_2023-0{month}_20230901T000000_1.xlsx": make_verdicts_workbook(
            month
        )
        for month in (5, 6, 7)
    }
    StatementStore(spark, str(tmp_path)).load(make_landing_df(spark, files))
    june_df = Lake(spark, str(tmp_path)).statements("lead_feedback", "2023-06")
    assert ["statement_month=2023-06-01" in file for file in june_df.inputFiles()] == [
        True
    ]
    assert re.search(
        r"PartitionFilters: \[.*statement_month", get_physical_plan(june_df)
    )
    assert values(june_df, "lead_id") == [6]
