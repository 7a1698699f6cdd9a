"""Tests for query plan properties that jobs need at scale: skew handling, bounded broadcasts and pushdown."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from leadtally.catalog import JOBS
from leadtally.operators import bloom, dedup, joins, matching
from leadtally.plans.commission.audits import commission_fee_variance
from leadtally.plans.finance.adjustments import SETTLEMENT_READERS
from leadtally.plans.tiered.settlement import read_matched
from leadtally.sources.lake import Lake
from leadtally.sources.schemas import STATEMENT_TABLES
from tests.support.plans import (
    NO_BROADCAST_SETTINGS,
    TINY_PARTITION_SETTINGS,
    get_physical_plan,
    collect_plan_paths,
)
from tests.support.tables import read_rows

HOT_KEY_OPERATIONS = {
    "first_per_key": lambda df: dedup.first_per_key(df, ["phone"], "sent_date"),
    "duplicates": lambda df: dedup.find_duplicates(df, ["phone"]),
    "flag_present": lambda df: joins.flag_present(df, df, ["phone"], "hit"),
    "expand": lambda df: joins.skew_safe_left_join(
        df.select("phone").distinct(), df, ["phone"]
    ),
    "rematch_latest": lambda df: matching.rematch_latest(
        df, df, "phone", F.col("lead_id") > 0
    ),
    "then_grouped": lambda df: dedup.find_duplicates(df, ["phone"])
    .groupBy("phone")
    .agg(F.max("lead_id")),
}


@pytest.mark.parametrize("operator", HOT_KEY_OPERATIONS)
def test_hot_key_triggers_skew_join_optimization(spark, configure, operator):
    configure(NO_BROADCAST_SETTINGS | TINY_PARTITION_SETTINGS)
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'broker', string(id % 500)) AS phone",
        "date_from_unix_date(int(id % 3)) AS sent_date",
        "xxhash64(id) AS lead_id",
    )
    result_df = HOT_KEY_OPERATIONS[operator](skewed_df)
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_broadcast_if_small_respects_row_limit(spark, configure):
    configure(NO_BROADCAST_SETTINGS)
    for max_rows, expect_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            joins.broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) is expect_broadcast
        assert joined_df.count() == 10


def broadcasts_file_scan(df):
    """Return whether a Parquet scan feeds a broadcast exchange, which is never the case for size-checked tables."""
    paths = (
        [node.nodeName() for node in path]
        for path in collect_plan_paths(df)
        if "Scan parquet" in path[0].nodeName()
    )
    return any("BroadcastExchange" in path for path in paths)


@pytest.mark.parametrize("partner", SETTLEMENT_READERS)
def test_settlement_does_not_broadcast_based_on_file_size(spark, data_root, partner):
    assert not broadcasts_file_scan(
        SETTLEMENT_READERS[partner](Lake(spark, str(data_root / "sf0.001")))
    )


def test_keys_over_row_limit_are_not_broadcast_after_staging(spark):
    assert not broadcasts_file_scan(
        bloom.filter_by_keys(
            spark.range(100_000), spark.range(11), ["id"], max_broadcast_rows=10
        )
    )


def test_single_month_pushes_lookback_filter_down_to_lead_log(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("leadtally.plans.tiered.settlement.stage", lambda df: df)
    plan = get_physical_plan(read_matched(Lake(spark, sample_dir), ["2023-06"]))
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert any("sent_at" in line for line in pushed_filters)
    assert all(
        "LessThan(sent_at" in line or "LessThan(statement_month" in line
        for line in pushed_filters
    )


def test_unused_json_column_is_pruned(spark, sample_dir):
    plan = get_physical_plan(commission_fee_variance(spark, sample_dir))
    assert "EqualTo(bank_code,alder)" in plan
    assert "other:string" not in plan
    assert "from_json" not in plan


@pytest.mark.parametrize("job", ["recon_commission", "recon_multichannel"])
def test_unrelated_old_leads_do_not_increase_staged_row_count(
    spark, data_root, make_lake, monkeypatch, job
):
    tables = {
        name: read_rows(str(data_root / "sf0.001"), name)
        for name in ("leads", *STATEMENT_TABLES)
    }
    lead_template = {
        "phone_number": "nobody's",
        "sent_at": "2021-01-01",
        "was_sent": True,
    }
    old_leads = [
        {**lead_template, "lead_id": -n, "bank_code": ("alder", "birch")[n % 2]}
        for n in range(1, 500)
    ]
    staged_counts = []
    write_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path):
        write_parquet(writer, path)
        staged_counts[-1] += spark.read.parquet(path).count()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    for leads in (tables["leads"], tables["leads"] + old_leads):
        staged_counts.append(0)
        JOBS[job](spark, make_lake(**tables | {"leads": leads}), months="2023-06")
    assert 0 < staged_counts[0] == staged_counts[1]
