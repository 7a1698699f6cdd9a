"""Tests for commission lender settlement, using hand-calculated expected values."""

from decimal import Decimal
from itertools import permutations

import pytest

from leadtally.plans.commission.audits import (
    commission_band_repairs,
    commission_unmatched_claims,
)
from leadtally.plans.commission.jobs import commission_statement, recon_commission
from leadtally.plans.commission.register import ContractRegister
from leadtally.plans.commission.restatements import publish_months_replace
from leadtally.plans.commission.settlement import score_band
from leadtally.plans.finance.adjustments import restatement_adjustments
from tests.support.tables import JUNE, read_csv_lines, read_data_files, make_df, values

MAY = {"statement_month": "2023-05-01", "delivered_at": "2023-06-05"}
JUNE_REDELIVERY = {**JUNE, "delivered_at": "2023-07-20"}
RULES = [(1, "product_route", "product_name", "equals", "LG37", "scored")]


def make_lead(lead_id, day, score, **cells):
    defaults = {
        "bank_code": "alder",
        "phone_number": "1",
        "sent_at": day and f"2023-05-{day:02} 23:30:00",
    }
    return {**defaults, "lead_id": lead_id, "score": score, **cells}


def make_claim(line_id, lead_id, day, **cells):
    loan = {
        "contract_no": f"00{line_id}",
        "product_name": "LG37",
        "loan_amount": 1000,
        "commission": 50,
    }
    return {
        **JUNE,
        **loan,
        "line_id": line_id,
        "lead_id": lead_id,
        "sent_date": day and f"2023-05-{day:02}",
        **cells,
    }


def test_score_band_boundaries(spark):
    expected_bands = {
        -1: "NO-SCORE",
        0: "re-check",
        549: "re-check",
        550: "VT60",
        585: "VT60",
        586: "VT47",
        625: "VT47",
    }
    expected_bands |= {626: "VT37", None: None}
    scores_df = make_df(spark, "score int", [(score,) for score in expected_bands])
    assert (
        dict(scores_df.select("score", score_band("score")).collect()) == expected_bands
    )


def test_band_mismatches_are_reassigned_to_latest_sent_lead_for_phone(spark, make_lake):
    leads = [
        make_lead(1, 1, -1),
        make_lead(1, 1, -1),
        make_lead(2, 9, 560),
        make_lead(3, 9, None, score_range="640-644"),
    ]
    leads += [
        make_lead(4, None, 700),
        make_lead(5, 20, 700, bank_code="fir"),
        make_lead(6, 1, -1, phone_number=None),
    ]
    claims = [
        make_claim(1, 1, 1, disbursed_date="2023-05-08"),
        make_claim(2, 1, 1),
        make_claim(3, 1, 1, product_name="FLEX"),
    ]
    claims += [make_claim(4, 6, 1), make_claim(5, 6, 1, contract_no="004")]
    lake = make_lake(leads=leads, commission_claims=claims)

    assert values(
        recon_commission(spark, lake),
        "line_id",
        "lead_id",
        "product_code",
        "price",
        "commission",
    ) == [
        (1, 3, "VT37", 50, 50),
        (2, 3, "VT37", 50, 50),
        (3, 1, "NO-SCORE", 12, 50),
        (4, 6, "NO-SCORE", 12, 50),
    ]
    repairs_df = commission_band_repairs(spark, lake)
    assert values(
        repairs_df, "line_id", "still_differs", "lead_after_loan", "price_change"
    ) == [
        (1, False, True, 38),
        (2, False, False, 38),
        (4, True, False, 0),
    ]


def test_unmatched_claims_report_reason(spark, make_lake):
    leads = [
        make_lead(1, 5, 600),
        make_lead(2, 5, 600, bank_code="Alder"),
        make_lead(3, None, 600),
    ]
    claims = [
        make_claim(1, None, 5),
        make_claim(2, 9, 5),
        make_claim(3, 2, 6),
        make_claim(4, 3, 5),
        make_claim(5, 1, None),
        make_claim(6, 1, 4),
    ]
    lake = make_lake(
        leads=leads,
        commission_claims=[*claims, make_claim(7, 1, 5), {**JUNE, "line_id": 8}],
    )
    assert values(
        commission_unmatched_claims(spark, lake), "line_id", "reason", "days_off"
    ) == [
        (1, "no_lead_id", None),
        (2, "unknown_lead", None),
        (3, "other_lender", None),
        (4, "no_send_time", None),
        (5, "no_sent_date", None),
        (6, "date_differs", -1),
    ]


def test_settling_restated_month_clears_its_exceptions_and_preserves_other_months(
    spark, make_lake, tmp_path
):
    tables = {"leads": [make_lead(1, 1, 700)], "rule_book": RULES}
    claims = [
        make_claim(1, 1, 1, **MAY),
        make_claim(2, 9, 1),
        make_claim(3, 1, 1, product_name="NEW"),
    ]
    output_dir = tmp_path / "out" / "commission"
    recon_commission(
        spark, make_lake(commission_claims=claims, **tables), str(output_dir.parent)
    )
    assert len(read_csv_lines(output_dir / "unmatched" / "month=2023-06")) == 2
    may_files = {
        path: content
        for path, content in read_data_files(output_dir).items()
        if "2023-05" in path
    }

    restated_lake = make_lake(
        commission_claims=[*claims, make_claim(4, 1, 1, **JUNE_REDELIVERY)], **tables
    )
    assert values(
        recon_commission(spark, restated_lake, str(output_dir.parent), "2023-06"),
        "line_id",
    ) == [4]
    assert {
        path: content
        for path, content in read_data_files(output_dir).items()
        if "2023-05" in path
    } == may_files
    assert len(read_csv_lines(output_dir / "unmatched" / "month=2023-06")) == 1
    section_counts = {
        path.name: len(read_csv_lines(path)) - 1
        for path in output_dir.glob("detail/month=2023-06/section=*")
    }
    assert section_counts == {
        "section=scored": 1,
        "section=unscored": 0,
        "section=unrouted": 0,
    }


def test_statement_preserves_leading_zeros_and_rounds_footers_independently(
    spark, make_lake, tmp_path
):
    claims = [
        make_claim(2, 1, 1, commission="14.4"),
        make_claim(1, 1, 1, commission=None),
    ]
    lake = make_lake(
        leads=[make_lead(1, 1, 700)], commission_claims=claims, rule_book=RULES
    )
    statement_df = commission_statement(spark, lake, str(tmp_path))
    assert values(statement_df, "row_no", "row_type", "contract_no", "amount") == [
        (1, "DETAIL", "001", None),
        (2, "DETAIL", "002", Decimal("14.4")),
        (3, "TOTAL", None, 14),
        (4, "VAT", None, 1),
        (5, "TOTAL AFTER VAT", None, 16),
    ]
    csv_lines = read_csv_lines(tmp_path / "commission" / "statement")
    assert [line.split(",")[2] for line in csv_lines] == [
        "row_no",
        "1",
        "2",
        "3",
        "4",
        "5",
    ]


def test_empty_restatement_publishes_header_only_csv(spark, make_lake, tmp_path):
    lake = make_lake(
        commission_claims=[
            make_claim(1, 1, 1, **MAY),
            make_claim(2, 1, 1),
            {**JUNE_REDELIVERY, "line_id": 3},
        ]
    )
    assert values(
        publish_months_replace(spark, lake, str(tmp_path)), "line_id", "publish_round"
    ) == [(1, 1)]
    output_dir = tmp_path / "commission" / "received"
    assert len(read_csv_lines(output_dir / "detail" / "month=2023-06")) == 1
    assert (
        read_csv_lines(output_dir / "summary" / "month=2023-06")[1]
        == "2023-06-01,0,0.0000"
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_register_merge_is_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [make_claim(1, 1, 1, contract_no="A", **MAY)],
        [
            make_claim(2, 1, 1, contract_no="A", commission=None),
            make_claim(3, 1, 1, contract_no="B"),
        ],
        [make_claim(4, 1, 1, contract_no=None, **JUNE_REDELIVERY)],
    ]
    register = ContractRegister(spark, str(tmp_path))
    for batch_index in (*order, order[0]):
        register.merge(make_df(spark, "commission_claims", batches[batch_index]))
    actual = values(
        register.contracts(), "contract_no", "line_id", "commission", "withdrawn"
    )
    assert actual == [("A", 2, None, False), ("B", 3, 50, True)]
    assert values(register.set_aside(), "line_id") == [4]


def test_adjustments_are_published_then_cleared_when_restatement_is_reverted(
    spark, make_lake, tmp_path
):
    def publish_adjustments(*claims):
        restatement_adjustments(
            spark,
            make_lake(leads=[make_lead(1, 1, 700)], commission_claims=claims),
            str(tmp_path),
        )
        reader = spark.read.options(header=True, recursiveFileLookup=True)
        lines_df, totals_df = (
            reader.csv(str(tmp_path / "adjustments" / report))
            for report in ("lines", "totals")
        )
        return values(lines_df, "lead_id", "net_change"), values(
            totals_df, "net_total", "gross_total"
        )

    original_claim = make_claim(1, 1, 1)
    increased_claim = make_claim(
        2, 1, 1, **JUNE_REDELIVERY, loan_amount=3000, commission=150
    )
    assert publish_adjustments(original_claim, increased_claim) == (
        [("1", "100.0000")],
        [("100.0000", "110.0000")],
    )
    assert publish_adjustments(
        original_claim, increased_claim, make_claim(3, 1, 1, delivered_at="2023-07-25")
    ) == ([], [])
