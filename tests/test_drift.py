"""Tests for drift between closed months and recomputed billing, using hand-calculated expected values."""

import csv
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from leadtally import cli
from leadtally.plans.cards import linking
from leadtally.plans.finance.close import MonthCloseStore, month_end_close
from leadtally.plans.finance.drift import (
    DRIFT_SCHEMA,
    compute_ledger_drift,
    find_misbilled_months,
)
from leadtally.plans.finance.ledger import (
    CARD_JOBS,
    LEDGER_SCHEMA,
    get_billing_jobs,
    build_shared_lake,
)
from leadtally.plans.leads import marketing
from leadtally.sources.lake import Lake
from tests.support.tables import (
    JUNE,
    assert_same_table,
    read_csv_lines,
    read_data_files,
    make_df,
    values,
)

MAY = {"statement_month": "2023-05-01", "delivered_at": "2023-06-05"}


def make_ledger_entry(line_id, **overrides):
    defaults = {
        "job": "tiered",
        "billing_month": f"2023-{line_id or 12:02}",
        "partner": "cedar",
        "net_fee": 10,
    }
    return {**defaults, "line_id": line_id, **overrides}


def test_classifies_each_kind_of_drift(spark):
    published = [
        make_ledger_entry(1),
        make_ledger_entry(2),
        make_ledger_entry(4),
        make_ledger_entry(5, lead_id=7),
        make_ledger_entry(6),
        make_ledger_entry(7),
        make_ledger_entry(8, net_fee=None),
    ]
    current = [
        make_ledger_entry(1),
        make_ledger_entry(3, net_fee=None),
        make_ledger_entry(4, net_fee="12.0001"),
        make_ledger_entry(5, channel=""),
        make_ledger_entry(6),
        make_ledger_entry(6),
    ]
    current += [make_ledger_entry(7, partner="fir"), make_ledger_entry(8, net_fee=0)]
    drift_df = compute_ledger_drift(
        *(
            make_df(spark, LEDGER_SCHEMA, [*rows, make_ledger_entry(None)])
            for rows in (published, current)
        )
    )

    assert drift_df.dtypes == make_df(spark, DRIFT_SCHEMA, []).dtypes
    actual_df = drift_df.selectExpr("*", "double(fee_change) AS fee")
    assert values(actual_df, "line_id", "change_kind", "changed_columns", "fee") == [
        (2, "withdrawn", None, -10),
        (3, "added", None, 0),
        (4, "repriced", "net_fee", 2.0001),
        (5, "relabelled", "lead_id,channel", 0),
        (6, "repriced", None, 10),
        (7, "repriced", "partner", 0),
        (8, "relabelled", "net_fee", 0),
    ]
    assert find_misbilled_months(drift_df) == {
        f"2023-0{month}" for month in (2, 3, 4, 6, 7)
    }


def test_verify_reopens_month_for_late_arriving_lead_but_not_returning_borrower(
    spark, make_lake, tmp_path
):
    def make_lead(lead_id, phone, sent_at):
        return {
            "lead_id": lead_id,
            "bank_code": "alder",
            "phone_number": phone,
            "sent_at": sent_at,
            "score": 560,
        }

    def run_close(data_dir, **options):
        totals_df = month_end_close(
            spark,
            data_dir,
            str(tmp_path),
            jobs=["commission"],
            reopen_stale=True,
            **options,
        )
        return values(totals_df, "billing_month", "entries", "net_fee")

    loan = {
        "sent_date": "2023-05-02",
        "product_name": "LG37",
        "loan_amount": 1000,
        "commission": 50,
    }
    claims = [
        {**MAY, **loan, "line_id": 1, "lead_id": 1},
        {**JUNE, **loan, "line_id": 2, "lead_id": 2},
    ]
    leads = [
        make_lead(1, "a", "2023-05-02"),
        make_lead(2, "b", "2023-05-02"),
        make_lead(3, "a", "2023-09-01"),
    ]
    initial_dir, updated_dir = (
        make_lake(leads=leads[:lead_count], commission_claims=claims)
        for lead_count in (1, 3)
    )

    assert run_close(initial_dir) == [("2023-05", 1, 50)]
    may_files = read_data_files(
        tmp_path / "close" / "ledger" / "commission" / "month=2023-05"
    )
    assert run_close(updated_dir, verify=True) == [
        ("2023-05", 1, 50),
        ("2023-06", 1, 50),
    ]
    assert (
        read_data_files(tmp_path / "close" / "ledger" / "commission" / "month=2023-05")
        == may_files
    )
    for month, expected_kind in (("2023-05", "relabelled"), ("2023-06", "added")):
        drift_rows = csv.DictReader(
            read_csv_lines(
                tmp_path
                / "close"
                / "drift"
                / "close=2"
                / "commission"
                / f"month={month}"
            )
        )
        assert [row["change_kind"] for row in drift_rows] == [expected_kind]


def test_audit_detects_superseded_first_card_without_modifying_published_files(
    spark, make_lake, tmp_path, monkeypatch
):
    issuance_fields = {
        "has_card_issued": 1,
        "first_card_issued_at": "2023-06-02",
        "created_at": "2023-04-01",
    }
    application = {
        **issuance_fields,
        "application_id": 1,
        "lead_unique_token": "t",
        "lead_created_at": "2023-04-01",
    }
    gold_card = {"lead_unique_token": "t", "smv_card_category": "VISA GOLD"}
    cards = [
        {**gold_card, "card_no": "2", "smv_issued_at": "2023-06-02"},
        {**gold_card, "smv_issued_at": "2023-05-30"},
    ]
    initial_dir, updated_dir = (
        make_lake(applications=[application], cards=cards[:card_count])
        for card_count in (1, 2)
    )
    output_dir = tmp_path / "out"
    audit_args = [
        "audit-books",
        str(output_dir),
        "--data",
        updated_dir,
        "--job",
        "issued",
        "--job",
        "tiered",
        "--save",
        str(tmp_path),
    ]

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    with pytest.raises(SystemExit):
        cli.main(audit_args)
    month_end_close(spark, initial_dir, str(output_dir), "2023-06", ["issued"])
    published_files = read_data_files(output_dir)
    cli.main(audit_args)

    assert read_csv_lines(tmp_path / "drift")[1:] == [
        "issued,2023-06,receivable,,1,2,withdrawn,,1,0,-900000.0000"
    ]
    assert (
        MonthCloseStore(spark, str(output_dir))
        .drift(Lake(spark, updated_dir), get_billing_jobs(["issued"]), "2023-05")
        .isEmpty()
    )
    assert read_data_files(output_dir) == published_files


def test_application_linking_and_source_attribution_are_computed_once_per_run(
    spark, data_root, tmp_path, monkeypatch
):
    bridge_spy = Mock(wraps=linking.bridge_ids)
    attribution_spy = Mock(wraps=marketing.attribute_source)
    monkeypatch.setattr(linking, "bridge_ids", bridge_spy)
    monkeypatch.setattr(marketing, "attribute_source", attribution_spy)
    store = MonthCloseStore(spark, str(tmp_path))
    lake = Lake(spark, str(data_root / "sf0.001"))

    assert not store.close(lake, CARD_JOBS, "2023-06").isEmpty()
    assert (bridge_spy.call_count, attribution_spy.call_count) == (1, 1)
    assert store.drift(lake, CARD_JOBS).isEmpty()
    assert (bridge_spy.call_count, attribution_spy.call_count) == (2, 2)


def test_shared_lake_matches_same_leads_as_standalone_job(spark, make_lake):
    phones = [(1, "a"), (1, "a"), (1, "b"), (2, None), (3, "c")]
    data_dir = make_lake(
        applications=[
            {"application_id": n, "lead_phone_number": phone} for n, phone in phones
        ],
        leads=[
            {"lead_id": n, "bank_code": "elm", "phone_number": phone}
            for n, phone in enumerate("aab")
        ],
        application_log=[
            {
                "log_id": 1,
                "application_id": 2,
                "kind": "service",
                "result_data": '{"id": 5}',
            }
        ],
        gateway_requests=[
            {"request_id": 5, "offer_result": '{"other": {"lead_id": 9}}'}
        ],
    )
    lake = Lake(spark, data_dir)
    standalone_df, shared_df = (
        linking.with_matched_lead(source_lake["applications"], source_lake)
        for source_lake in (lake, build_shared_lake(lake, CARD_JOBS))
    )
    assert_same_table(shared_df.toArrow(), standalone_df.toArrow())
    assert values(shared_df.filter("bridged_id = 9"), "application_id") == [2]


def test_file_added_during_shared_run_is_not_visible_until_next_run(
    spark, make_lake, tmp_path
):
    source_file = Path(make_lake(cards=[{"card_no": "a"}]), "cards.parquet")
    table_dir = tmp_path / "cards.parquet"
    table_dir.mkdir()
    shutil.copy(source_file, table_dir / "first.parquet")
    lake = Lake(spark, str(tmp_path))
    shared_lake = build_shared_lake(lake, CARD_JOBS)
    assert shared_lake["cards"].count() == 1
    shutil.copy(source_file, table_dir / "second.parquet")
    assert (
        shared_lake["cards"].count(),
        build_shared_lake(lake, CARD_JOBS)["cards"].count(),
    ) == (1, 2)
