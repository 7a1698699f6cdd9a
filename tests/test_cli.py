"""Test the command-line interface."""

import json

import pytest

from leadtally import cli
from leadtally.catalog import JOBS
from leadtally.sources.lake import Lake
from tests.support.landings import make_claims_workbook
from tests.support.tables import read_csv_lines, make_df, values
from tests.support.workbooks import make_workbook


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def invoke_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return invoke_cli


def test_lists_all_jobs_with_descriptions(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert list(descriptions) == list(JOBS)


def test_run_day_selects_month_using_job_offset(run, sample_dir, tmp_path):
    output = run(
        "run",
        "recon_dropoff",
        "--data",
        sample_dir,
        "--out",
        tmp_path,
        "--run-day",
        "2023-07-20",
    )
    assert "2023-06" in output
    assert {path.name for path in tmp_path.rglob("month=*")} == {"month=2023-06"}


def test_traces_disputed_ids_from_file_and_saves_result(run, sample_dir, tmp_path):
    (tmp_path / "ids.csv").write_text("disputed_id\n42\n")
    arguments = [
        "run",
        "trace_disputed_leads",
        "--data",
        sample_dir,
        "--ids",
        tmp_path / "ids.csv",
    ]
    run(*arguments, "--save", tmp_path, "--format", "csv")
    assert read_csv_lines(tmp_path / "trace_disputed_leads")[1:] == [
        "42,,,no_request,,,,"
    ]
    assert "|disputed_id|outcome   |\n" in run(*arguments, "--hide-empty")


def test_stream_processes_available_files_and_stops(run, tmp_path):
    (tmp_path / "vendor_files").mkdir()
    (tmp_path / "vendor_files" / "esign_2023-06_1.xlsx").write_bytes(
        make_workbook({"Signings": [["Phone Number"], ["1"]]})
    )
    assert "2023-06" in run(
        "stream", "vendor_workbooks", "--landing", tmp_path, "--out", tmp_path / "out"
    )


def test_extracts_leads_using_connection_config_file(run, spark, tmp_path):
    url = "jdbc:derby:memory:command_line"
    sent = {"was_sent": True, "sent_at": "2023-06-02"}
    leads_df = make_df(
        spark,
        "leads",
        [{**sent, "lead_id": 1, "bank_code": "elm"}, {**sent, "lead_id": 2}],
    )
    leads_df.write.jdbc(f"{url};create=true", "leads")
    (tmp_path / "database.json").write_text(json.dumps({"url": url}))
    run(
        "extract-leads",
        "--connection",
        tmp_path / "database.json",
        "--family",
        "elm",
        "--out",
        tmp_path,
    )
    assert values(spark.read.parquet(str(tmp_path / "sent_leads")), "lead_id") == [1]


def test_loads_statement_workbooks_into_lake(run, tmp_path):
    (tmp_path / "archive").mkdir()
    workbook = make_workbook(
        {
            "Sheet1": [
                ["Mobile2", "Q", "DuplicateData", "Reason", "SubmitData"],
                [7, "Y"],
            ]
        }
    )
    (tmp_path / "archive" / "birch-ruby_2023-06_20230706T000000_1.xlsx").write_bytes(
        workbook
    )
    run("load-statements", tmp_path / "archive", "--out", tmp_path / "lake")
    assert "|lead_feedback|2023-06-01" in run(
        "run", "delivery_register", "--data", tmp_path / "lake"
    )


@pytest.mark.parametrize(
    "arguments",
    [("key_health", "--month", "2023-06"), ("recon_issued", "--month", "June")],
)
def test_invalid_option_exits_with_error_message(run, sample_dir, capsys, arguments):
    with pytest.raises(SystemExit):
        run("run", *arguments, "--data", sample_dir)
    assert "month" in capsys.readouterr().err.splitlines()[-1]


def test_rejects_table_with_missing_column(run, spark, tmp_path, capsys):
    make_df(spark, "leads", []).drop("sent_at").write.parquet(
        str(tmp_path / "leads.parquet")
    )
    with pytest.raises(SystemExit):
        run("run", "lead_profile", "--data", tmp_path)
    assert "leads.sent_at should be timestamp but is missing" in capsys.readouterr().err


def test_lists_unresolved_cells_and_applies_corrections(spark, run, tmp_path):
    (landing := tmp_path / "landing").mkdir()
    name = "alder_2023-06_20230705T000000_1.xlsx"
    lake = tmp_path / "lake"
    (landing / name).write_bytes(make_claims_workbook([7, "03/06/2023"], [8]))
    run("load-statements", landing, "--out", lake)
    run("correct-lines", "--data", lake)
    assert read_csv_lines(lake / "intake" / "open_cells")[1:] == [
        f"{name},Loans,2,sent_date,03/06/2023"
    ]

    corrections = [f"{name},Loans,{row_no},sent_date,2023-06-03" for row_no in (2, 9)]
    (tmp_path / "fixes.csv").write_text(
        "\n".join(["file_name,sheet_name,row_no,column_name,value", *corrections])
    )
    assert "no_rejected_cell" in run(
        "correct-lines", tmp_path / "fixes.csv", "--data", lake
    )
    assert read_csv_lines(lake / "intake" / "open_cells")[1:] == []
    assert values(Lake(spark, str(lake))["commission_claims"], "lead_id") == [7, 8]
