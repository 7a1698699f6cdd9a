"""Tests for detecting and reprocessing closed months whose input has changed."""

import csv
from datetime import date

from leadtally.plans.finance.close import MonthCloseStore, month_end_close
from leadtally.plans.finance.dependencies import diff_lineage, get_current_lineage
from leadtally.plans.finance.ledger import BILLING_JOBS
from leadtally.sources.lake import Lake
from tests.support.landings import stopping_at
from tests.support.tables import JUNE, read_csv_lines, read_data_files, values

LEAD = {
    "lead_id": 1,
    "bank_code": "birch",
    "was_sent": True,
    "sent_at": "2023-03-02",
    "telco_code": "jade",
}
MONTHS = [f"2023-0{month}" for month in range(2, 8)]


def make_line(line_id, month, carrier, delivered_at="2023-08-01", **cells):
    statement = {
        "statement_month": date(2023, month, 1),
        "telco": carrier,
        "delivered_at": delivered_at,
    }
    return {"line_id": line_id, **statement, **cells}


LOANS = [
    make_line(month, month, "jade", lead_id=1, no_of_days=5.0, fee_non_vat=55)
    for month in range(2, 8)
]
VERDICTS = [
    make_line(1, 3, "jade", lead_id=9),
    make_line(2, 3, "ruby", lead_id=8, reason="x"),
]


def test_input_change_invalidates_only_dependent_months(spark, make_lake):
    def build_lineage(verdicts=VERDICTS, loans=LOANS):
        lake = Lake(spark, make_lake(lead_feedback=verdicts, channel_claims=loans))
        return get_current_lineage(lake, BILLING_JOBS["multichannel"], MONTHS)

    baseline_df = build_lineage()

    def get_stale_months(**tables):
        return values(
            diff_lineage(baseline_df, build_lineage(**tables))
            .select("billing_month")
            .distinct(),
            "billing_month",
        )

    superseded_line = make_line(3, 3, "jade", "2023-07-01", lead_id=1)
    assert (
        get_stale_months(verdicts=[superseded_line, *VERDICTS[::-1]], loans=LOANS[::-1])
        == []
    )
    assert get_stale_months(
        verdicts=[*VERDICTS, make_line(3, 3, "jade", lead_id=1)]
    ) == ["2023-03", "2023-04", "2023-05"]
    assert get_stale_months(verdicts=[*VERDICTS, make_line(3, 1, "onyx")]) == [
        "2023-02",
        "2023-03",
    ]
    assert get_stale_months(
        verdicts=[VERDICTS[0], make_line(2, 3, "ruby", lead_id=8, submit_data="x")]
    ) == ["2023-03"]
    assert get_stale_months(
        loans=[*LOANS[:-1], make_line(9, 4, "jade", "2023-09-01")]
    ) == ["2023-04", "2023-07"]


def test_late_arriving_card_makes_its_month_stale(spark, make_lake):
    cards = [
        {"card_no": "1", "smv_issued_at": "2023-05-31 23:00:00"},
        {"card_no": "2", "smv_issued_at": "2023-06-01"},
    ]
    lakes = (Lake(spark, make_lake(cards=cards[:count])) for count in (1, 2))
    changes_df = diff_lineage(
        *(get_current_lineage(lake, BILLING_JOBS["issued"], MONTHS) for lake in lakes)
    )
    assert values(changes_df, "change", "billing_month", "table_name", "lines") == [
        ("new", "2023-06", "cards", 1)
    ]


def test_restated_verdicts_reopen_their_month_and_the_next_two(
    spark, make_lake, tmp_path
):
    def run_close(data_dir):
        month_end_close(
            spark, data_dir, str(tmp_path), jobs=["multichannel"], reopen_stale=True
        )

    def read_ledger_files():
        return read_data_files(tmp_path / "close" / "ledger" / "multichannel")

    run_close(make_lake(leads=[LEAD], lead_feedback=VERDICTS, channel_claims=LOANS))
    initial_files = read_ledger_files()
    restated_verdicts = [*VERDICTS, make_line(3, 3, "jade", "2023-09-09", lead_id=1)]
    restated_dir = make_lake(
        leads=[LEAD], lead_feedback=restated_verdicts, channel_claims=LOANS
    )
    with stopping_at("basis/multichannel"):
        run_close(restated_dir)
    run_close(restated_dir)
    restated_files = read_ledger_files()
    run_close(restated_dir)

    assert read_ledger_files() == restated_files
    assert {name[6:13] for name in initial_files.keys() & restated_files.keys()} == {
        "2023-02",
        "2023-06",
        "2023-07",
    }
    loan_months_df = MonthCloseStore(spark, str(tmp_path)).loan_months()
    assert values(
        loan_months_df, "statement_month", "changes", "close_no", "entries", "net_fee"
    ) == [
        (date(2023, month, 1), *((1, 2, 1, 55) if month in (3, 4, 5) else (0, 1, 0, 0)))
        for month in range(2, 8)
    ]
    reasons = csv.DictReader(
        read_csv_lines(
            tmp_path / "close" / "stale" / "close=2" / "multichannel" / "month=2023-05"
        )
    )
    assert {
        (row["change"], row["telco"], row["statement_month"], row["delivered_at"][:10])
        for row in reasons
    } == {
        ("new", "jade", "2023-03-01", "2023-09-09"),
        ("gone", "jade", "2023-03-01", "2023-08-01"),
    }


def test_default_close_warns_about_stale_month_without_reopening(
    spark, make_lake, tmp_path, caplog
):
    for lines in ([], [{**JUNE, "line_id": 1, "sheet": "card", "app_id_c": "1"}]):
        assert month_end_close(
            spark, make_lake(tiered_claims=lines), str(tmp_path), "2023-06", ["tiered"]
        ).isEmpty()
    assert "tiered: input has changed since 2023-06" in caplog.text
