"""Tests for incremental loads of monthly lender workbooks. All files, valid or malformed, are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from leadtally.errors import InputError
from leadtally.functions.dates import format_utc_timestamp
from leadtally.operators.deliveries import get_latest_delivery_lines
from leadtally.plans.intake import loads
from leadtally.plans.intake.loads import StatementStore, ingest_lender_workbooks
from leadtally.plans.intake.workbooks import scan_lender_files, parse_statement_lines
from leadtally.scratch import stage
from leadtally.sources.lake import Lake
from leadtally.sources.manifest import Snapshot
from leadtally.sources.schemas import LINE_SCHEMA
from tests.support.landings import (
    COMMISSION_HEADER,
    LOAN_HEADER,
    TIERED_HEADER,
    VERDICT_HEADER,
    make_claims_workbook,
    make_landing_df,
    reference_read_files,
    stopping_at,
    make_verdicts_workbook,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import (
    make_arrow_table,
    assert_same_table,
    read_csv_lines,
    read_data_files,
    project_to_schema,
    values,
)
from tests.support.workbooks import make_workbook


def test_ingested_sample_workbooks_match_reference_reader(spark, sample_dir):
    expected = [
        line
        for file in reference_read_files(sample_dir)
        for line in file["lines"] or []
    ]
    assert {line["status"] for line in expected} == {"loaded", "rejected"}
    actual = ingest_lender_workbooks(spark, sample_dir).toArrow()
    assert_same_table(
        actual, make_arrow_table(LINE_SCHEMA, project_to_schema(LINE_SCHEMA, expected))
    )


def test_workbooks_are_routed_to_tables_by_sender(spark, tmp_path):
    commission_sheet = [
        ["Lead ID", "in the banner"],
        [*COMMISSION_HEADER, "No.", "Lead ID"],
        [7, 45078, "001", "LG37", 1000.5, 50],
    ]
    commission_sheet += [["n/a"], [*[None] * 8, 3, 99], [8]]
    card_sheet = [
        [*TIERED_HEADER, "Introducer fee", "Card limit"],
        ["C1", *[None] * 7, "#REF!"],
    ]
    files = {
        "alder_2023-06_20230705T031500_1.xlsx": {
            "Any name": commission_sheet,
            "Second": [COMMISSION_HEADER, [5]],
        },
        "birch-onyx_2023-06_20230706T000000_1.xlsx": {
            "Leads_ns": [VERDICT_HEADER[::-1], [None, None, None, "Y", " 9.0 "]],
            "Loans no score": [
                [],
                [None, None, *LOAN_HEADER],
                [None, None, 9, "012", 90.5, 100, 45078.25],
            ],
        },
        "cedar_2023-06_20230707T000000_1.xlsx": {
            "Inhouse_Card": card_sheet,
            "Inhouse_Loan": [[*TIERED_HEADER, "Introducer fee", "Disb amt"]],
        },
        "cedar_2023-07_20230807T000000_1.xlsx": {"Inhouse_Card": card_sheet},
        "cedar_2023-07_20230807T000000_2.xlsx": {
            "Inhouse_Card": card_sheet,
            "Inhouse_Loan": card_sheet,
        },
        "birch_2023-06_20230706T000000_1.xlsx": {"Sheet1": [VERDICT_HEADER, [1]]},
        "alder_2023-06_20230231T000000_1.xlsx": {"Sheet1": commission_sheet},
    }
    store = StatementStore(spark, str(tmp_path))
    store.load(
        make_landing_df(
            spark, {name: make_workbook(sheets) for name, sheets in files.items()}
        )
    )

    commission_df = store.lake["commission_claims"].withColumn(
        "at", format_utc_timestamp("delivered_at")
    )
    assert values(
        commission_df,
        "line_id",
        "statement_month",
        "at",
        "lead_id",
        "sent_date",
        "contract_no",
        "loan_amount",
    ) == [
        (
            1,
            date(2023, 6, 1),
            "2023-07-05 03:15:00",
            7,
            date(2023, 6, 1),
            "001",
            Decimal("1000.5"),
        ),
        (2, date(2023, 6, 1), "2023-07-05 03:15:00", 8, None, None, None),
    ]
    assert values(store.lake["lead_feedback"], "telco", "lead_id", "qualify_flag") == [
        ("onyx", 9, "Y")
    ]
    disbursed_df = store.lake["channel_claims"].withColumn(
        "at", format_utc_timestamp("disburse_date")
    )
    assert values(disbursed_df, "phone_number", "no_of_days", "at") == [
        ("012", 90.5, "2023-06-01 06:00:00")
    ]
    assert values(
        store.lines("tiered_claims"), "sheet", "row_no", "app_id_c", "card_limit"
    ) == [
        ("card", 2, "C1", "#REF!"),
        ("loan", 0, None, None),
    ]
    assert values(store.rejected_lines(), "row_no", "bad_columns") == [(4, "lead_id")]
    assert values(store.files().filter("problem IS NOT NULL"), "status") == [
        "no_header",
        "no_sheet",
    ]
    assert len(read_csv_lines(tmp_path / "intake" / "ignored_files")) == 1 + 2


def test_incremental_loads_append_supersede_and_hold_deliveries_after_interruption(
    spark, tmp_path, monkeypatch
):
    files = {
        f"birch-ruby_2023-0{month}_20230901T000000_1.xlsx": make_verdicts_workbook(
            month
        )
        for month in (5, 6, 7)
    }
    store = StatementStore(spark, str(tmp_path))
    store.load(make_landing_df(spark, files))
    initial_files = read_data_files(tmp_path / "lead_feedback.parquet")

    files["birch-ruby_2023-05_20230901T000000_2.xlsx"] = make_verdicts_workbook(50, 50)
    files["birch-ruby_2023-06_20230902T000000_1.xlsx"] = make_verdicts_workbook()
    files["birch-ruby_2023-07_20230902T000000_1.xlsx"] = make_verdicts_workbook(70)[
        :200
    ]
    with stopping_at("lead_feedback.parquet"):
        store.load(make_landing_df(spark, files))
    monkeypatch.setattr(loads, "scan_lender_files", None)
    for _ in range(2):
        store.load(make_landing_df(spark, files))

    lines_df = store.lake.as_delivered("lead_feedback")
    assert (
        initial_files.items()
        <= read_data_files(tmp_path / "lead_feedback.parquet").items()
    )
    assert values(lines_df, "line_id", "lead_id") == [
        (1, 5),
        (2, 6),
        (3, 7),
        (4, 50),
        (5, 50),
        (6, None),
    ]
    assert values(
        get_latest_delivery_lines(lines_df).filter("month(statement_month) = 6"),
        "lead_id",
    ) == [None]
    latest_deliveries_df = store.deliveries().filter("status != 'superseded'")
    assert values(
        latest_deliveries_df, "statement_month", "files", "bad_files", "lines", "status"
    ) == [
        (date(2023, 5, 1), 2, 0, 3, "current"),
        (date(2023, 6, 1), 1, 0, 0, "empty"),
        (date(2023, 7, 1), 1, 1, 0, "held"),
    ]
    assert store.lake.statement_months("2023-06", "lead_feedback") == ["2023-06"]
    assert store.lake.statement_months(None, "tiered_claims") == []
    with pytest.raises(InputError, match="birch-ruby 2023-07"):
        store.lake.statement_months(None, "lead_feedback")


def test_loads_are_atomic_for_readers(spark, tmp_path):
    def get_visible_lead_ids(lake):
        tables = ("commission_claims", "lead_feedback", "channel_claims")
        return [
            values(lake.statements(table, "2023-06"), "lead_id") for table in tables
        ]

    lake_dir = str(tmp_path)
    files = {"alder_2023-06_20230705T000000_1.xlsx": make_claims_workbook([1])}
    with stopping_at("manifest"):
        StatementStore(spark, lake_dir).load(make_landing_df(spark, files))
    assert read_data_files(tmp_path / "commission_claims.parquet")
    assert get_visible_lead_ids(Lake(spark, lake_dir)) == [[], [], []]

    sheets = {
        "Leads_jade": [VERDICT_HEADER, [3], ["junk"]],
        "Loans_jade": [LOAN_HEADER, [4]],
    }
    files["birch-jade_2023-06_20230705T000000_1.xlsx"] = make_workbook(sheets)
    files["alder_2023-06_20230705T000000_2.xlsx"] = make_claims_workbook([2])
    files["alder_2023-07_20230805T000000_1.xlsx"] = b"cut off"
    for failure_point in (
        "intake/parsed",
        "channel_claims.parquet",
        "intake/files",
        "intake/manifest",
    ):
        with stopping_at(failure_point):
            StatementStore(spark, lake_dir).load(make_landing_df(spark, files))
        pre_commit_lake = Lake(spark, lake_dir)
        assert get_visible_lead_ids(pre_commit_lake) == [[1], [], []]
        assert pre_commit_lake.statement_months(None, "commission_claims") == [
            "2023-06"
        ]
        assert StatementStore(spark, lake_dir).rejected_lines().isEmpty()

    StatementStore(spark, lake_dir).resume()
    assert get_visible_lead_ids(Lake(spark, lake_dir)) == [[1, 2], [3], [4]]
    assert (
        get_visible_lead_ids(pre_commit_lake)
        == get_visible_lead_ids(
            Lake(spark, lake_dir, Snapshot.of(spark, lake_dir, load=1))
        )
        == [[1], [], []]
    )
    with pytest.raises(InputError, match="another writer"):
        pre_commit_lake.snapshot.commit({})
    with pytest.raises(InputError, match="no committed load 3"):
        Snapshot.of(spark, lake_dir, load=3)


def test_delivery_with_only_rejected_lines_supersedes_previous_delivery(
    spark, make_lake, tmp_path
):
    files = {
        "alder_2023-06_20230705T000000_1.xlsx": [1],
        "alder_2023-06_20230706T000000_1.xlsx": ["x", "03/06/2023"],
    }
    source_dir = make_lake(
        lender_files=[
            (name, "2023-09-01", make_claims_workbook(line))
            for name, line in files.items()
        ]
    )
    lines_df = ingest_lender_workbooks(spark, source_dir, str(tmp_path / "loaded"))
    assert values(lines_df, "status", "bad_columns") == [
        ("loaded", None),
        ("rejected", "lead_id,sent_date"),
    ]
    assert values(
        get_latest_delivery_lines(
            Lake(spark, str(tmp_path / "loaded"))["commission_claims"]
        ),
        "lead_id",
    ) == [None]


def test_load_fails_if_statement_tables_were_written_externally(spark, make_lake):
    with pytest.raises(InputError, match="already holds"):
        StatementStore(spark, make_lake()).load(make_landing_df(spark, {}))


def test_valid_lines_skip_file_name_parsing_and_omit_raw_cells(spark):
    files_df = make_landing_df(
        spark,
        {
            "alder_2023-06_20230705T080000_1.xlsx": make_claims_workbook(
                [1, "2023-06-02"], ["x", 45080]
            )
        },
    )
    lines_df = parse_statement_lines(stage(scan_lender_files(files_df)))
    assert "xlsx" not in get_physical_plan(lines_df)
    result_df = lines_df.selectExpr("*", "raw_cells.lead_id AS raw")
    assert values(result_df, "status", "statement_month", "sent_date", "raw") == [
        ("loaded", date(2023, 6, 1), date(2023, 6, 2), None),
        ("rejected", date(2023, 6, 1), date(2023, 6, 3), "x"),
    ]
