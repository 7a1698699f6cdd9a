"""Test the multichannel lender's settlement against hand-computed results; includes archived report repair fixtures."""

from datetime import date

import pytest
from leadtally.plans.multichannel.jobs import (
    channel_payment_requests,
    invoice_lines,
    recon_multichannel,
)
from leadtally.plans.multichannel.settlement import (
    channel_claim_screening,
    channel_lead_ranges,
    feedback_lookback,
)
from leadtally.sources.reports import publish_months
from tests.support.tables import JUNE, read_csv_lines, values

WEB_SENDER_JSON = '{"sender": "web"}'


def make_lead(lead_id, carrier, score, **overrides):
    defaults = {"bank_code": "birch", "was_sent": True, "sent_at": "2023-05-02"}
    return {
        **defaults,
        "lead_id": lead_id,
        "telco_code": carrier,
        "score": score,
        **overrides,
    }


def make_verdict(line_id, lead_id, carrier, flag="Y", month=6):
    statement = {**JUNE, "statement_month": date(2023, month, 1), "telco": carrier}
    return {**statement, "line_id": line_id, "lead_id": lead_id, "qualify_flag": flag}


def make_loan(line_id, lead_id, carrier, days=10.0):
    amounts = {"loanamount": 1000, "fee_non_vat": 55}
    return {
        **JUNE,
        **amounts,
        "line_id": line_id,
        "lead_id": lead_id,
        "telco": carrier,
        "no_of_days": days,
    }


def test_score_ranges_depend_on_sender(spark, make_lake):
    cases = [
        (make_lead(1, "jade", 600), "other"),
        (make_lead(2, "jade", 630), "[601-630]"),
        (make_lead(3, "jade", 650, bound_code="BR01"), "[650+]"),
        (make_lead(4, "ruby", 599, other=WEB_SENDER_JSON), "[581-600]"),
        (make_lead(5, "ruby", 600, other=WEB_SENDER_JSON), "[600-629]"),
        (
            make_lead(6, "onyx", 580, other=WEB_SENDER_JSON, bound_code="BR00"),
            "no_score",
        ),
        (make_lead(7, "ruby", 500, bound_code="BR02"), "[630+]"),
    ]
    classified_df = channel_lead_ranges(
        spark, make_lake(leads=[row for row, _ in cases])
    )
    assert values(classified_df, "lead_id", "score_range") == [
        (row["lead_id"], label) for row, label in cases
    ]
    assert values(
        classified_df.filter("lead_id = 3"), "product_code", "score_group"
    ) == [("BR02", "High score")]


def test_claim_window_rounds_days_for_jade_and_truncates_for_onyx(spark, make_lake):
    cases = [
        (make_loan(1, 1, "jade", 90.5), "billable"),
        (make_loan(2, 1, "jade", 90.6), "too_late"),
        (make_loan(3, 1, "onyx", 60.9), "billable"),
        (make_loan(4, 1, "onyx", 61.0), "too_late"),
        (make_loan(5, 1, "onyx", -2.0), "billable"),
        (make_loan(6, 1, "onyx", float("nan")), "no_days"),
        (make_loan(7, 1, "ruby"), "no_terms"),
        (make_loan(8, None, "jade"), "no_lead_id"),
        (make_loan(9, 2, "jade"), "no_feedback"),
    ]
    verdicts = [
        make_verdict(1, 1, "jade", "N", month=4),
        make_verdict(2, 2, "jade", month=3),
        make_verdict(3, 2, "ruby", month=5),
    ]
    lake = make_lake(channel_claims=[row for row, _ in cases], lead_feedback=verdicts)
    screened_df = channel_claim_screening(spark, lake)
    assert values(screened_df, "line_id", "status") == [
        (row["line_id"], status) for row, status in cases
    ]


@pytest.fixture
def june_lake(make_lake):
    return make_lake(
        leads=[
            make_lead(1, "jade", 640, bound_code="BR01"),
            make_lead(2, "ruby", 610, other=WEB_SENDER_JSON),
            make_lead(3, "ruby", 590, other=WEB_SENDER_JSON),
        ],
        lead_feedback=[
            make_verdict(1, 1, "jade", "N", month=4),
            *(make_verdict(line_id, 2, "ruby") for line_id in (2, 3)),
            make_verdict(4, 3, "ruby"),
            make_verdict(5, 4, "ruby"),
            make_verdict(6, 5, "ruby", "y"),
        ],
        channel_claims=[make_loan(1, 1, "jade"), make_loan(2, 3, "onyx")],
    )


def test_lead_is_billed_once_on_lead_or_loan_basis(spark, june_lake, tmp_path):
    ledger_df = recon_multichannel(spark, june_lake, str(tmp_path), "2023-06")
    assert values(ledger_df, "lead_id", "basis", "line_id", "commission") == [
        (1, "loan", 1, 55),
        (2, "lead", 3, 168_000),
        (3, "loan", 2, 140_000),
        (4, "lead", 5, 0),
    ]

    def count_rows_by_section(report):
        section_dirs = tmp_path.glob(f"multichannel/{report}/*/section=*")
        return {
            path.name.removeprefix("section="): len(read_csv_lines(path)) - 1
            for path in section_dirs
        }

    assert count_rows_by_section("detail") == {
        "jade_sms": 1,
        "web_ruby": 2,
        "web_onyx": 0,
        "unrouted": 1,
    }
    assert count_rows_by_section("exceptions") == {
        "dup_id": 2,
        "dup_phone": 0,
        "dup_nid": 0,
        "not_our_lead": 1,
    }
    assert read_csv_lines(tmp_path / "multichannel" / "carrier_report")[1].startswith(
        "2023-06-30,1,2023-05-02,[631-649]"
    )


def test_invoice_lines_sum_to_totals(spark, june_lake):
    assert values(
        invoice_lines(spark, june_lake), "item", "quantity", "unit_price", "fee"
    ) == [
        ("SUBTOTAL", None, None, 308_000),
        ("TOTAL", None, None, 338_800),
        ("VAT", None, None, 30_800),
        ("[581-600]", 1, 140_000, 140_000),
        ("[600-629]", 1, 168_000, 168_000),
    ]


HEADER = (
    "line_id,report_date,phone_number,received_date,lead_id,loan_amount,disbursed_date"
)
REPAIRED_LINES = [
    HEADER.upper(),
    "1,2023-05-31,7,2023-05-02,7,-1000,",
    HEADER.upper(),
    "2,2023-06-30,8,,8,,2023-06-03",
]


@pytest.fixture
def archive(tmp_path):
    lines = {
        "2023-05": "1,2023-05-31 00:00:00,0123,2023-05-02 23:59:59,7,-1000.9000,",
        "2023-06": "2,2023-06-30 00:00:00,,,8,,2023-06-03 00:00:01",
    }
    for month, line in lines.items():
        (tmp_path / f"month={month}").mkdir()
        (tmp_path / f"month={month}" / "part-0.csv").write_text(f"{HEADER}\n{line}\n")
    return tmp_path


def read_archived_lines(archive_dir):
    return [
        line
        for month_dir in sorted(archive_dir.glob("month=*"))
        for line in read_csv_lines(month_dir)
    ]


def test_verdict_lookback_is_two_calendar_months_except_for_ruby(spark, make_lake):
    verdicts = [
        make_verdict(1, 1, "jade", month=3),
        make_verdict(2, 1, "onyx", "N", month=4),
        make_verdict(3, 2, "ruby", month=4),
    ]
    verdicts += [
        make_verdict(4, 2, "ruby", "y", month=4),
        make_verdict(5, None, "onyx", month=4),
        make_verdict(6, 3, "opal", month=4),
    ]
    verdicts += [{**make_verdict(7, 4, "onyx", month=4), "delivered_at": "2023-05-05"}]
    lookback_df = feedback_lookback(
        spark,
        make_lake(lead_feedback=verdicts, channel_claims=[make_loan(1, 1, "jade")]),
    )
    actual = [
        (month.month, *rest)
        for month, *rest in values(
            lookback_df, "billing_month", "line_id", "months_back"
        )
    ]
    assert actual == [(3, 1, 0), (4, 1, 1), (4, 2, 0), (4, 3, 0), (6, 2, 2)]


def test_rerun_overwrites_payment_requests(spark, june_lake, make_lake, tmp_path):
    def read_report(report):
        return spark.read.csv(
            str(tmp_path / "multichannel" / report),
            header=True,
            recursiveFileLookup=True,
        )

    requests = values(
        channel_payment_requests(spark, june_lake, str(tmp_path), "2023-06"),
        "total_text",
        "total_words",
    )
    assert (
        requests
        and values(read_report("payment_requests"), "total_text", "total_words")
        == requests
    )
    assert read_report("invoices").count() > len(requests)

    channel_payment_requests(spark, make_lake(), str(tmp_path), "2023-06")
    assert (
        read_report("payment_requests").count() == read_report("invoices").count() == 0
    )
