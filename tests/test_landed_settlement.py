"""Test monthly settlement from workbooks, including held months and rejected lines. The small files are synthetic."""

from collections import defaultdict
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from leadtally.catalog import JOBS
from leadtally.definitions import build_definition_sql, find_definition_files
from leadtally.errors import HeldMonthError, InputError
from leadtally.plans.finance.landed import settle_landed_statements
from leadtally.plans.intake.loads import StatementStore
from leadtally.plans.multichannel.settlement import read_verdicts
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.schemas import CELL_TYPES, SCHEMAS, STATEMENT_TABLES
from tests.support.landings import (
    make_claims_workbook,
    make_landing_df,
    reference_read_files,
    stopping_at,
    make_verdicts_workbook,
)
from tests.support.tables import (
    read_csv_lines,
    read_data_files,
    project_to_schema,
    run_sql,
    values,
    write_lake,
)

LEADS = [
    {"lead_id": n, "bank_code": "alder", "sent_at": "2023-05-01", "score": 700}
    for n in (1, 2)
]
LOAN = [1, "2023-05-01", "C1", "LG37", 1000, 50]
BAD_AMOUNT = [2, "2023-05-01", "C2", "LG37", "2,000", 100]

# These jobs read statement lines only to profile the delivered data.
INTAKE_CHECKS = {
    "delivery_register",
    "billing_calendar",
    "key_health",
    "normalize_phones",
}


def reference_statuses(data_dir, lake_dir):
    """Yield expected monthly statuses by parsing the latest deliveries in Python and running the SQL definitions."""
    files = sorted(
        reference_read_files(data_dir), key=lambda file: file["delivered_at"]
    )
    latest_times = {
        (file["sender"], file["statement_month"]): file["delivered_at"]
        for file in files
    }
    latest_files = [
        file
        for file in files
        if file["delivered_at"] == latest_times[file["sender"], file["statement_month"]]
    ]
    lines = [line for file in latest_files for line in file["lines"] or []]

    tables = defaultdict(list)
    rejects_by_month = defaultdict(list)
    held_months = set()
    for line_id, line in enumerate(lines):
        if line["status"] == "rejected":
            has_bad_amount = any(
                CELL_TYPES[column].startswith("decimal")
                for column in line["bad_columns"].split(",")
            )
            fee = line.get("commission") or line.get("fee_non_vat")
            rejects_by_month[line["sender"][:5], line["statement_month"]].append(
                (has_bad_amount, fee)
            )
            line = {
                name: value for name, value in line.items() if name not in CELL_TYPES
            }
        tables[line["table_name"]].append({**line, "line_id": line_id})
    for file in (file for file in latest_files if file["lines"] is None):
        month = file["statement_month"].year * 12 + file["statement_month"].month
        held_months |= {
            (file["sender"][:5], month + offset)
            for offset in range(3 if file["telco"] in ("jade", "onyx") else 1)
        }

    write_lake(
        lake_dir,
        **{
            table: project_to_schema(SCHEMAS[table], rows)
            for table, rows in tables.items()
        },
    )
    for table in ("leads", "lead_trails", "rule_book"):
        (lake_dir / f"{table}.parquet").write_bytes(
            Path(data_dir, f"{table}.parquet").read_bytes()
        )
    for claim in run_sql(
        build_definition_sql("ingest_tiered_claims"), str(lake_dir)
    ).to_pylist():
        if claim["status"].startswith("bad_"):
            rejects_by_month["cedar", claim["statement_month"]].append(
                (claim["status"] != "bad_date", claim["fee_no_vat"])
            )

    for partner, job in {
        "alder": "recon_commission",
        "birch": "recon_multichannel",
        "cedar": "recon_tiered",
    }.items():
        ledger = run_sql(build_definition_sql(job), str(lake_dir)).to_pylist()
        for month in sorted(
            {month for sender, month in latest_times if sender.startswith(partner)}
        ):
            fees = [
                row["commission"] or 0
                for row in ledger
                if row["statement_month"] == month
            ]
            rejects = rejects_by_month[partner, month]
            billed_outcome = ("review" if rejects else "clean", len(fees), sum(fees))
            outcome = (
                ("held", None, None)
                if (partner, month.year * 12 + month.month) in held_months
                else billed_outcome
            )
            yield partner, month, *outcome, len(rejects), sum(
                flag for flag, _ in rejects
            ), sum(amount or 0 for _, amount in rejects)


@pytest.fixture(scope="module")
def troubled_dir(spark, tmp_path_factory):
    """Build a lake with March on hold for every partner, a rejected line in June and an interrupted final load."""
    lake_dir = tmp_path_factory.mktemp("troubled")
    write_lake(lake_dir, leads=LEADS)
    for table in STATEMENT_TABLES:
        (lake_dir / f"{table}.parquet").unlink()
    files = {
        f"{sender}_2023-03_20230420T000000_1.xlsx": b"cut off"
        for sender in ("alder", "birch-jade", "cedar")
    }
    files["birch-ruby_2023-05_20230605T000000_1.xlsx"] = b"cut off"
    files["alder_2023-03_20230405T000000_1.xlsx"] = make_claims_workbook(LOAN)
    files["alder_2023-06_20230705T000000_1.xlsx"] = make_claims_workbook(
        LOAN, BAD_AMOUNT
    )
    StatementStore(spark, str(lake_dir)).load(make_landing_df(spark, files))
    with stopping_at("manifest"):
        StatementStore(spark, str(lake_dir)).load(
            make_landing_df(
                spark, {"alder_2023-06_20230720T000000_1.xlsx": make_claims_workbook()}
            )
        )
    return str(lake_dir)


def test_sample_month_statuses_match_reference(spark, sample_dir, tmp_path):
    expected = list(reference_statuses(sample_dir, tmp_path))
    assert {status for _, _, status, *_ in expected} == {"held", "review", "clean"}
    statuses_df = settle_landed_statements(spark, sample_dir)
    assert values(statuses_df, *statuses_df.columns) == expected


def test_statement_jobs_except_intake_checks_raise_on_held_month(spark, troubled_dir):
    def raises_held_month_error(name):
        try:
            JOBS[name](spark, troubled_dir).collect()
        except HeldMonthError:
            return True
        return False

    sql_by_job = {
        name: build_definition_sql(name)
        for name in JOBS
        if name in find_definition_files()
    }
    job_names = [
        name
        for name, sql in sql_by_job.items()
        if any(f"FROM {table}" in sql for table in STATEMENT_TABLES)
    ]
    job_names += [
        "restatement_adjustments",
        "channel_payment_requests",
        "approx_claim_quantiles",
    ]
    job_names += ["lead_conversion_model", "score_conversion_curve"]
    results = run_concurrently(
        spark, (partial(raises_held_month_error, name) for name in job_names)
    )
    assert len(job_names) > 50
    assert {
        name for name, raised in zip(job_names, results, strict=True) if not raised
    } == INTAKE_CHECKS


def test_hold_covers_carrier_verdict_lookback_window(spark, troubled_dir):
    lake = Lake(spark, troubled_dir)
    with pytest.raises(HeldMonthError, match="birch-jade 2023-03"):
        read_verdicts(lake, "2023-04")
    assert read_verdicts(lake, ["2023-02", "2023-06"]).isEmpty()


@pytest.mark.parametrize(
    ("job", "figure", "billed", "report"),
    [
        ("recon_commission", "commission", 50, "commission"),
        ("month_end_close", "net_fee", 50, "close/review/commission"),
        ("invoice_run", "total", 55, None),
    ],
)
def test_month_with_rejected_line_is_billed_with_warning(
    spark, troubled_dir, tmp_path, caplog, job, figure, billed, report
):
    options = {"jobs": ["commission"]} if job == "month_end_close" else {}
    assert values(
        JOBS[job](spark, troubled_dir, str(tmp_path), "2023-06", **options), figure
    ) == [billed]
    assert (
        "commission_claims 2023-06: 1 unreadable lines go unbilled, 1 for a money cell"
        in caplog.text
    )
    if report:
        (line,) = read_csv_lines(tmp_path / report / "rejected_lines")[1:]
        assert (
            "alder_2023-06_20230705T000000_1.xlsx,Loans,3,loan_amount,true,100.0000,"
            in line
        )
        assert '""loan_amount"":""2,000""' in line


def test_held_months_are_skipped_and_rerun_overwrites_only_selected_months(
    spark, make_lake, tmp_path
):
    def run_settlement(**options):
        data_dir = make_lake(
            leads=LEADS,
            lender_files=[
                (name, "2023-09-01", content) for name, content in files.items()
            ],
        )
        statuses_df = settle_landed_statements(
            spark, data_dir, str(tmp_path), **options
        )
        return values(
            statuses_df,
            "partner",
            "statement_month",
            "status",
            "entries",
            "net_fee",
            "rejected_fee",
        )

    files = {
        "alder_2023-05_20230605T000000_1.xlsx": make_claims_workbook(LOAN, BAD_AMOUNT),
        "alder_2023-06_20230705T000000_1.xlsx": make_claims_workbook(LOAN, BAD_AMOUNT),
        "alder_2023-06_20230706T000000_1.xlsx": b"cut off",
        "birch-ruby_2023-06_20230705T000000_1.xlsx": make_verdicts_workbook(),
    }
    may = date(2023, 5, 1)
    june = date(2023, 6, 1)
    out_dir = tmp_path / "landed"
    with pytest.raises(InputError, match="money cell"):
        run_settlement(strict=True)
    assert [path.name for path in out_dir.iterdir()] == ["statements"]

    empty_month = ("birch", june, "clean", 0, 0, 0)
    assert run_settlement() == [
        ("alder", may, "review", 1, 50, 100),
        ("alder", june, "held", None, None, 0),
        empty_month,
    ]
    assert (
        "alder_2023-06_20230706T000000_1.xlsx"
        in read_csv_lines(out_dir / "holding_files")[1]
    )
    assert read_csv_lines(out_dir / "ledger" / "alder")[1].endswith(",review")
    assert not (out_dir / "ledger" / "alder" / "month=2023-06").exists()

    may_files = {
        name: content
        for name, content in read_data_files(out_dir).items()
        if "month=2023-05" in name
    }
    files["alder_2023-06_20230707T000000_1.xlsx"] = make_claims_workbook(LOAN)
    assert run_settlement(months="2023-06") == [
        ("alder", june, "clean", 1, 50, 0),
        empty_month,
    ]
    assert may_files.items() <= read_data_files(out_dir).items()
    assert read_csv_lines(out_dir / "holding_files")[1:] == []
