"""Test single-month settlement and failure recovery in the month-end close."""

from dataclasses import replace

import pytest

from leadtally.catalog import JOBS
from leadtally.definitions import build_definition_sql
from leadtally.errors import InputError, ReconciliationError
from leadtally.plans.finance import close
from leadtally.plans.finance.invoices import read_published_ledgers
from leadtally.plans.finance.ledger import BILLING_JOBS
from tests.support.tables import (
    JUNE,
    assert_same_table,
    read_data_files,
    run_sql,
    values,
)


@pytest.mark.parametrize(
    ("name", "month_column"),
    [
        ("recon_commission", "statement_month"),
        ("recon_multichannel", "statement_month"),
        ("recon_tiered", "statement_month"),
        ("recon_issued", "issue_month"),
        ("recon_activation", "billing_month"),
        ("recon_cohort", "billing_month"),
        ("recon_dropoff", "billing_month"),
        ("invoice_run", "statement_month"),
    ],
)
def test_single_month_run_matches_filtered_full_run(
    spark, sample_dir, tmp_path, name, month_column
):
    actual = JOBS[name](spark, sample_dir, str(tmp_path), "2023-06").toArrow()
    june_sql = f"SELECT * FROM ({build_definition_sql(name)}) WHERE starts_with({month_column}::TEXT, '2023-06')"
    assert actual.num_rows
    assert_same_table(actual, run_sql(june_sql, sample_dir))
    assert {path.name for path in tmp_path.rglob("month=*")} == {"month=2023-06"}


def test_restarted_close_skips_completed_jobs_and_retries_failed_jobs(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run_close(months=None):
        return close.month_end_close(
            spark, sample_dir, str(tmp_path), months, jobs=["commission", "issued"]
        )

    original_publish = close.publish_months

    def publish_with_missing_rows(reports, *args):
        truncated = {
            name: replace(r, rows=r.rows.limit(5)) if name == "issued" else r
            for name, r in reports.items()
        }
        return original_publish(truncated, *args)

    run_close("2023-05")
    first_run_files = read_data_files(tmp_path / "close" / "ledger")
    with monkeypatch.context() as patch, pytest.raises(
        ReconciliationError, match="issued"
    ):
        patch.setattr(close, "publish_months", publish_with_missing_rows)
        run_close()

    monkeypatch.setitem(
        BILLING_JOBS, "commission", replace(BILLING_JOBS["commission"], rows=None)
    )
    expected_sql = f"SELECT * FROM ({build_definition_sql('month_end_close')}) WHERE job IN ('commission', 'issued')"
    assert_same_table(run_close().toArrow(), run_sql(expected_sql, sample_dir))
    assert (
        first_run_files.items()
        <= read_data_files(tmp_path / "close" / "ledger").items()
    )


def test_closed_month_changes_only_when_reopened(spark, make_lake, tmp_path):
    def run_close(card_count, **options):
        lines = [
            {**JUNE, "line_id": n, "sheet": "card", "app_id_c": str(n)}
            for n in range(card_count)
        ]
        totals_df = close.month_end_close(
            spark,
            make_lake(tiered_claims=lines),
            str(tmp_path),
            jobs=["tiered"],
            **options,
        )
        return values(totals_df, "entries", "gross_fee")

    assert run_close(1) == [(1, 495_000)]
    assert run_close(2) == [(1, 495_000)]
    assert run_close(2, reopen=True) == [(2, 990_000)]


def test_close_validates_inputs_before_writing(spark, sample_dir, tmp_path):
    with pytest.raises(InputError, match="cannot be read"):
        close.month_end_close(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    with pytest.raises(InputError, match="choose billing jobs"):
        close.month_end_close(
            spark, sample_dir, str(tmp_path / "out"), jobs=["comission"]
        )
    assert not (tmp_path / "out").exists()


def test_stale_ledger_blocks_payment_requests(spark, make_lake, tmp_path):
    lines = [
        {**JUNE, "line_id": n, "sheet": "card", "app_id_c": str(n)} for n in range(2)
    ]
    out_dir = str(tmp_path / "out")
    current_lake = make_lake(tiered_claims=lines)
    JOBS["recon_tiered"](spark, make_lake(tiered_claims=lines[:1]), out_dir)
    with pytest.raises(ReconciliationError, match="outdated"):
        JOBS["invoice_run"](spark, current_lake, out_dir)
    assert not (tmp_path / "out" / "payment_requests").exists()

    JOBS["recon_tiered"](spark, current_lake, out_dir)
    requests_df = JOBS["invoice_run"](spark, current_lake, out_dir)
    assert values(requests_df, "total_text", "total_words") == [
        ("990.000", "chín trăm chín mươi nghìn đồng")
    ]


def test_payment_requests_are_reconciled_against_all_published_ledgers(
    spark, hostile_dir, tmp_path
):
    for name in (
        "recon_commission",
        "recon_multichannel",
        "recon_tiered",
        "invoice_run",
    ):
        JOBS[name](spark, hostile_dir, str(tmp_path), "2023-06")
    assert not any(
        ledger_df.isEmpty()
        for ledger_df in read_published_ledgers(
            spark, str(tmp_path), ["2023-06"]
        ).values()
    )
