"""Tests for reading and writing the lake, monthly reports, stored tables and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.scratch import (
    passing_stages,
    create_scratch_folder,
    shared_folder,
    stage,
    run_staged_steps,
)
from leadtally.sources import stored
from leadtally.sources.bucketed import BucketedTable
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months, scan_csv, scan_months
from leadtally.sources.rule_book import RuleBook
from leadtally.sources.stored import UpsertTable
from tests.support.plans import get_physical_plan
from tests.support.tables import (
    assert_same_table,
    read_csv_lines,
    read_data_files,
    make_df,
    values,
)

LINE_SCHEMA = "statement_month date, route string, id int"
MAY, JUNE = "2023-05-01", "2023-06-01"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(3)
    tokens = ['"', ",", "\n", "\r", "\r\n", " ", "\t", "\\", "#", "'", "0", "ệ", "null"]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1000)),
    ]
    schema = (
        "a string, statement_month date, amount decimal(20,4), at timestamp, b string"
    )
    df = make_df(
        spark,
        schema,
        [(text, JUNE, "-0.0001", "2023-06-01 23:59:59.000001", text) for text in texts],
    )
    publish_months({"report": Report(df)}, str(tmp_path), ["2023-06"])

    round_trip_df = scan_months(
        spark, str(tmp_path / "report"), schema, keep_empty_text=True
    )
    assert_same_table(round_trip_df.drop("month").toArrow(), df.toArrow())
    assert (
        scan_months(spark, str(tmp_path / "report"), schema).filter("a IS NULL").count()
        == 2
    )


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "ids.csv").write_bytes(b"\xef\xbb\xbfa,b\r\n007,x\r\n")
    assert values(scan_csv(spark, str(tmp_path), "a string, b string"), "a", "b") == [
        ("007", "x")
    ]


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan_csv(spark, str(tmp_path), "a int, b int").collect()


def test_republishing_overwrites_only_requested_month_partitions(spark, tmp_path):
    def publish(rows, months):
        report = Report(
            make_df(spark, LINE_SCHEMA, rows), split_by="route", sections=["always"]
        )
        return publish_months({"report": report}, str(tmp_path), months)

    report_dir = tmp_path / "report"
    assert publish(
        [(MAY, "a", 1), (JUNE, "a", 2), (JUNE, "b/c: 5%", 3)], ["2023-05", "2023-06"]
    ) == {"report": 3}
    may_files = read_data_files(report_dir / "month=2023-05")
    publish([(JUNE, "a", 4)], ["2023-06", "2023-07"])

    assert read_data_files(report_dir / "month=2023-05") == may_files
    assert values(scan_months(spark, str(report_dir), LINE_SCHEMA), "month", "id") == [
        ("2023-05", 1),
        ("2023-06", 4),
    ]
    assert values(
        scan_months(spark, str(report_dir), LINE_SCHEMA, ["2023-06", "2024-01"]), "id"
    ) == [4]
    assert read_csv_lines(report_dir / "month=2023-07" / "section=always") == [
        "statement_month,route,id"
    ]


def test_ordered_report_is_sorted_across_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_df(
        spark,
        LINE_SCHEMA,
        [(JUNE, "a", n) for n in random.Random(4).sample(range(2000), 2000)],
    )
    publish_months(
        {"report": Report(df, order_by=["id"], hidden=["route"])},
        str(tmp_path),
        ["2023-06"],
    )
    assert len(read_data_files(tmp_path)) > 1
    data_lines = [
        line for line in read_csv_lines(tmp_path) if line != "statement_month,id"
    ]
    assert data_lines == [f"{JUNE},{n}" for n in range(2000)]


@pytest.mark.parametrize(
    ("always_rewrite_bytes", "snapshots"), [(10**6, [3, 4]), (0, [2, 4])]
)
def test_upsert_is_idempotent_for_replayed_batches(
    spark, tmp_path, monkeypatch, always_rewrite_bytes, snapshots
):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    def merge(batch_id):
        return table.merge(
            make_df(spark, "k int, n bigint", [(1, 1), (2, batch_id)]), batch_id
        )

    monkeypatch.setattr(stored, "ALWAYS_REWRITE_BYTES", always_rewrite_bytes)
    table = UpsertTable(spark, str(tmp_path), "k int, n bigint", sum_by_key)
    assert table.read().isEmpty()
    assert [merge(batch_id) for batch_id in (0, 1, 1, 2, 2, 3, 4)] == [
        True,
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    assert values(table.read(), "k", "n") == [(1, 5), (2, 10)]
    assert (
        sorted(int(path.name[-1]) for path in tmp_path.glob("snapshots/batch=*"))
        == snapshots
    )
    with pytest.raises(InputError, match="checkpoint does not belong"):
        merge(0)

    (tmp_path / "snapshots" / "batch=4" / "_SUCCESS").unlink()
    assert values(table.read(), "k", "n") == [(1, 4), (2, 6)]
    assert merge(4)
    assert values(table.read(), "k", "n") == [(1, 5), (2, 10)]


def test_stage_writes_to_shared_folder(spark):
    staged_df = stage(spark.range(3))
    assert values(staged_df, "id") == [0, 1, 2]
    assert all(
        urlparse(shared_folder(spark)).path in path for path in staged_df.inputFiles()
    )


def test_local_session_uses_temp_folder_only_without_checkpoint_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert shared_folder(SimpleNamespace(conf={}, sparkContext=context)).startswith(
        "file:"
    )
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/a"}, sparkContext=context
            )
        )
        == "hdfs:/a"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_never_falls_back_to_local_folder(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="all executors can reach"):
        create_scratch_folder(stub_session, "stage")


def test_partitioned_table_has_only_declared_columns(spark, tmp_path):
    cards_df = make_df(spark, "cards", [{"cif": "1"}])
    cards_df.withColumn("day", F.lit("2023-06-01")).write.partitionBy("day").parquet(
        str(tmp_path / "cards.parquet")
    )
    assert_same_table(Lake(spark, str(tmp_path))["cards"].toArrow(), cards_df.toArrow())


def test_schema_check_reports_all_errors(spark, tmp_path):
    make_df(spark, "lead_unique_token int", []).write.parquet(
        str(tmp_path / "cards.parquet")
    )
    with pytest.raises(InputError) as exc_info:
        Lake(spark, str(tmp_path)).check_schemas(["cards", "leads"])
    for message in (
        "cards.lead_unique_token should be string but is int",
        "cards.cif",
        "leads cannot be read",
    ):
        assert message in str(exc_info.value)


def test_run_expires_only_its_own_snapshots(spark, tmp_path):
    for merge_count in (1, 4):
        table = UpsertTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
        for _ in range(merge_count):
            table.merge(spark.range(1))
    assert sorted(path.name for path in tmp_path.glob("snapshots/*")) == [
        "batch=1",
        "batch=4",
        "batch=5",
    ]


def test_key_lookup_scans_only_matching_buckets(spark):
    table = BucketedTable(spark.range(2000), "id", rows_per_bucket=100)
    pruned_df = table.around(spark.range(7, 9))
    assert {7, 8} <= set(values(pruned_df, "id")) and pruned_df.count() < 400
    assert "PartitionFilters: [bucket" in get_physical_plan(pruned_df)


@pytest.mark.parametrize("further_rules", [0, 60_000])
def test_rule_book_of_any_size_applies_first_rule_for_longest_prefix(
    spark, further_rules
):
    prefixes = [
        ("0", "999"),
        ("015", "9994"),
        ("9994", "8"),
        ("+", None),
        ("0", "ignored"),
    ]
    prefix_rules = [
        (n, "phone_prefix", "phone_number", "prefix", *prefix)
        for n, prefix in enumerate(prefixes)
    ]
    job_rules_df = spark.range(further_rules + 1).selectExpr(
        "id + 10", "'barred_job'", "''", "'equals'", "string(id)", "NULL"
    )
    rule_book = RuleBook(make_df(spark, "rule_book", prefix_rules).union(job_rules_df))

    expected = {
        " 021": " 021",
        "+021": "021",
        "0": "999",
        "0151": "99941",
        "021": "99921",
        None: None,
    }
    phones_df = make_df(spark, "phone_number string", [(phone,) for phone in expected])
    assert (
        dict(
            values(
                rule_book.with_normal_phone(phones_df), "phone_number", "normal_phone"
            )
        )
        == expected
    )
    assert values(
        rule_book.with_listed(phones_df, "phone_number", "barred_job").filter(
            "barred_job"
        ),
        "phone_number",
    ) == ["0"]


def test_temporary_staged_files_are_deleted_on_context_exit(spark):
    with passing_stages(spark) as stage_temporarily:
        intermediate_df = stage_temporarily(spark.range(5))
        result_df = stage(intermediate_df.filter("id > 2"))
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert values(result_df, "id") == [3, 4]


def test_run_staged_steps_retains_only_input_and_final_result(
    spark, tmp_path, monkeypatch
):
    def double_ids(df):
        dir_counts.append(len(list(tmp_path.iterdir())))
        return stage(df.selectExpr("2 * id AS id"))

    dir_counts = []
    monkeypatch.setattr("leadtally.scratch.shared_folder", lambda _: tmp_path.as_uri())
    source_df = stage(spark.range(3))
    result_df = run_staged_steps(source_df, [double_ids] * 3)
    assert (values(source_df, "id"), values(result_df, "id")) == ([0, 1, 2], [0, 8, 16])
    assert (dir_counts, len(list(tmp_path.iterdir()))) == ([1, 2, 2], 2)
