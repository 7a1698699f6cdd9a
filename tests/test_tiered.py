"""Tests for the tiered lender's settlement, using hand-calculated expected values."""

import json
from dataclasses import replace

from leadtally.plans.tiered.audits import (
    tiered_band_violations,
    tiered_unmatched_rate,
    unmatched_claim_near_misses,
)
from leadtally.plans.tiered.claims import conform_claims, price_claims
from leadtally.plans.tiered.jobs import (
    ingest_tiered_claims,
    recon_tiered,
    tiered_statement,
)
from leadtally.plans.tiered.settlement import (
    tiered_candidate_leads,
    tiered_waterfall_match,
)
from leadtally.plans.tiered.terms import TERMS
from tests.support.tables import JUNE, read_csv_lines, make_df, values

QUALIFIED_JSON = '{"is_qualified": true}'
PREFIX_RULES = [(1, "phone_prefix", "phone_number", "prefix", "0", "999")]


def make_lead(lead_id, phone, sent_at="2023-06-10", nid=None, **cells):
    defaults = {
        "bank_code": "cedar",
        "was_sent": True,
        "send_info": "ok",
        "pre_scoring_data": QUALIFIED_JSON,
    }
    identifiers = {
        "lead_id": lead_id,
        "phone_number": phone,
        "other": json.dumps({"id_card_number": nid}),
    }
    return {**defaults, **identifiers, "sent_at": sent_at, **cells}


def make_line(line_id, phone=None, **cells):
    return {
        **JUNE,
        "line_id": line_id,
        "sheet": "loan",
        "phone_number": phone,
        "score_band": "B03",
        **cells,
    }


def test_price_tiers(spark):
    cases = [
        (make_line(1), 1_000_000),
        (make_line(2, score_band="B04", disb_amt="43000000"), 1_400_000),
        (make_line(3, score_band="B04", disb_amt="43000000.0001"), 1_600_000),
        (make_line(4, score_band="B05", disb_amt=" 65000000.0 "), 1_800_000),
        (make_line(5, score_band="B05", disb_amt="65000001"), 2_000_000),
        (make_line(6, score_band="B05"), 0),
        (make_line(7, score_band="b03"), 0),
        (make_line(8, sheet="card", introducer_fee="#REF!"), 495_000),
    ]
    priced_df = price_claims(
        conform_claims(make_df(spark, "tiered_claims", [row for row, _ in cases]))
    )
    assert values(priced_df, "line_id", "fee_gross") == [
        (row["line_id"], fee) for row, fee in cases
    ]
    assert values(priced_df.filter("sheet = 'card'"), "commission") == [450_000]


def test_invalid_lines_are_quarantined_with_raw_values(spark, make_lake, tmp_path):
    lines = [
        make_line(1),
        make_line(2, dist_date="31/06/2023", disb_amt="x"),
        make_line(3, disb_amt="45,000"),
        make_line(4, sheet="Loan"),
    ]
    lines += [make_line(5, introducer_fee="N/A"), make_line(6, score_band=None)]
    line_statuses = values(
        ingest_tiered_claims(spark, make_lake(tiered_claims=lines), str(tmp_path)),
        "line_id",
        "status",
    )
    assert [status for _, status in line_statuses] == [
        "ok",
        "bad_date",
        "bad_amount",
        "bad_sheet",
        "bad_fee",
        "blank",
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "tiered" / "claims")), "line_id"
    ) == [1]
    quarantine_df = spark.read.csv(str(tmp_path / "tiered" / "quarantine"), header=True)
    assert values(quarantine_df, "line_id", "disb_amt") == [
        ("2", "x"),
        ("3", "45,000"),
        ("4", None),
        ("5", None),
    ]


def test_lookback_window_starts_relative_to_delivery_and_ends_at_month_end(
    spark, make_lake
):
    leads = [
        make_lead(1, "a", "2023-01-05 23:59:59"),
        make_lead(2, "b", "2023-01-06"),
        make_lead(3, "c", "2023-06-30 23:59:59"),
        make_lead(4, "c", "2023-07-01"),
        make_lead(5, "d", send_info=None),
        make_lead(6, "e", pre_scoring_data='{"is_qualified": false}'),
        make_lead(7, "f", bank_code="CEDAR"),
    ]
    assert values(
        tiered_candidate_leads(
            spark, make_lake(leads=leads, tiered_claims=[make_line(1)])
        ),
        "lead_id",
    ) == [2, 3]


def test_phone_match_takes_precedence_over_national_id(spark, make_lake):
    leads = [
        make_lead(1, "011"),
        make_lead(2, "99911"),
        make_lead(2, "99911"),
        make_lead(3, "22", "2023-06-20", nid="N"),
    ]
    leads += [
        make_lead(4, "22", "2023-06-19", nid="superseded"),
        make_lead(5, None, nid="no phone"),
    ]
    lines = [
        make_line(1, "011", national_id="N"),
        make_line(2, "33", national_id="N"),
        make_line(3, national_id="superseded"),
    ]
    lines += [make_line(4, national_id="no phone"), make_line(5)]
    matched_df = tiered_waterfall_match(
        spark, make_lake(leads=leads, tiered_claims=lines, rule_book=PREFIX_RULES)
    )
    assert values(matched_df, "line_id", "match_tier", "lead_id", "candidates") == [
        (1, "phone", 2, 2),
        (2, "nid", 3, 1),
        *((line_id, "none", None, 0) for line_id in (3, 4, 5)),
    ]


def test_band_check_uses_model_version_at_lead_creation(spark, make_lake):
    creation_times = [
        "2020-01-09 23:59:59",
        "2020-01-10",
        "2022-05-11 23:59:59",
        "2022-05-12",
        None,
    ]
    leads = [
        make_lead(n, str(n), created_at=timestamp, score=650)
        for n, timestamp in enumerate(creation_times)
    ]
    lines = [
        make_line(10 * n + band, str(n), score_band=f"B0{band}")
        for n in range(len(creation_times))
        for band in (4, 5)
    ]
    violations_df = tiered_band_violations(
        spark, make_lake(leads=leads, tiered_claims=lines)
    )
    assert values(violations_df, "line_id", "model_version", "direction") == [
        (4, "V2", "above"),
        (35, "V4", "below"),
    ]


def test_exactly_five_percent_unmatched_fails(spark, make_lake):
    lake = make_lake(
        leads=[make_lead(1, "a")],
        tiered_claims=[make_line(n, "a" if n else "stranger") for n in range(20)],
    )
    assert values(
        tiered_unmatched_rate(spark, lake), "unmatched_pct", "passes", "unmatched_fee"
    ) == [(5, False, 10**6)]


def test_ledger_bills_unmatched_claims_and_warns_on_duplicate_contracts(
    spark, make_lake, tmp_path, caplog
):
    lines = [
        make_line(1, "a", sheet="card", card_limit="1000000", app_id_c="X"),
        make_line(2, "a", app_id_c="X"),
        make_line(3),
    ]
    lake = make_lake(
        leads=[make_lead(1, "a", bound_code="CC_ONE", bank_code="cedar_hq")],
        tiered_claims=lines,
    )
    ledger_df = recon_tiered(
        spark, lake, str(tmp_path), terms=replace(TERMS, card_fee=550_000)
    )
    assert values(
        ledger_df,
        "line_id",
        "bank_code",
        "product_code",
        "loan_amount",
        "fee_rate",
        "sale_type",
    ) == [
        (1, "cedar_hq", "CC_ONE", 0, -0.5, "direct_sale"),
        (2, "cedar_hq", "CC_ONE", None, None, "cross_sale"),
        (3, "cedar", "B03", None, None, "lead_not_found"),
    ]
    assert len(read_csv_lines(tmp_path / "tiered" / "unmatched")) == 2
    assert "2 billed lines share a contract number" in caplog.text
    assert (
        len(
            read_csv_lines(
                tmp_path / "tiered" / "detail" / "month=2023-06" / "section=CC"
            )
        )
        == 2
    )


def test_statement_uses_locale_formatting_and_excludes_pii(spark, make_lake, tmp_path):
    customer_fields = {
        "customer_name": "Made Up",
        "national_id": "000111",
        "dist_date": "2023-06-02",
    }
    tiered_statement(
        spark,
        make_lake(
            tiered_claims=[make_line(n, "555", **customer_fields) for n in (1, 2)]
        ),
        str(tmp_path),
    )
    assert read_csv_lines(tmp_path / "tiered" / "statement")[2:] == [
        '2023-06-01,UPL,2,DETAIL,,,02-06-2023,"1.000.000,00","909.090,91"',
        '2023-06-01,UPL,3,TOTAL,,,,"2.000.000,00","1.818.181,82"',
    ]


def test_fee_summary_csv_ends_with_total_row(spark, make_lake, tmp_path):
    recon_tiered(
        spark,
        make_lake(tiered_claims=[make_line(1), make_line(2, sheet="card")]),
        str(tmp_path),
    )
    csv_lines = read_csv_lines(tmp_path / "tiered" / "fee_summary")
    assert [row.split(",")[1] for row in csv_lines] == [
        "product_type",
        "CC",
        "UPL",
        "TOTAL",
    ]


def test_near_misses_are_ranked_by_evidence_before_recency(spark, make_lake):
    leads = [
        make_lead(1, "5551", "2023-06-01", nid="0042"),
        make_lead(2, "5552", "2023-06-20"),
        make_lead(3, "9000", nid="042"),
    ]
    leads += [make_lead(4, "1234", nid="000")]
    lines = [
        make_line(1, "5550", national_id="42"),
        make_line(2, "7777", national_id="42"),
        make_line(3, "5553"),
    ]
    lines += [
        make_line(4, "555", national_id="0"),
        make_line(5, "2134"),
        make_line(6, "5551"),
    ]
    near_misses_df = unmatched_claim_near_misses(
        spark, make_lake(leads=leads, tiered_claims=lines)
    )
    assert values(near_misses_df, "line_id", "near_leads", "lead_id", "evidence") == [
        (1, 3, 1, "both"),
        (2, 2, 3, "nid"),
        (3, 2, 2, "phone"),
        (4, 0, None, "none"),
        (5, 0, None, "none"),
    ]
