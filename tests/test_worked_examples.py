"""Tests that compare report output on a small synthetic data lake with hand-calculated rows."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from leadtally.catalog import JOBS
from tests.support.tables import JUNE, write_lake

MAY = {"statement_month": "2023-05-01", "delivered_at": "2023-06-26"}
JUNE_FIRST_DELIVERY = {"statement_month": "2023-06-01", "delivered_at": "2023-07-01"}


def table(columns, rows, **defaults):
    """Build row dicts from tuples and space-separated column names. A trailing dict in a tuple overrides the defaults."""
    column_names = columns.split()
    return [
        defaults
        | dict(zip(column_names, row, strict=False))
        | dict(*row[len(column_names) :])
        for row in rows
    ]


def make_details_json(nid=None, **fields):
    return json.dumps({"id_card_number": nid, **fields})


LEADS = table(
    "lead_id bank_code phone_number score telco_code sent_at other",
    [
        (1, "alder", "91", 585, "ruby", "2023-05-01", None),
        (
            2,
            "alder",
            "92",
            586,
            "ruby",
            "2023-05-31 23:59:59",
            make_details_json(sender="web"),
        ),
        (3, "alder", "92", 700, "ruby", "2023-06-02 09:00:00", None),
        (4, "alder", "92", -1, "ruby", "2023-06-02 08:00:00", None),
        (11, "birch", "91", 640, "jade", "2023-04-30", make_details_json("7")),
        (
            12,
            "birch",
            "93",
            600,
            "ruby",
            "2023-06-01",
            make_details_json("7", sender="web"),
        ),
        (
            13,
            "birch",
            "94",
            None,
            "onyx",
            "2023-06-01",
            make_details_json("8", sender="web"),
            {"bound_code": "BR00"},
        ),
        (21, "cedar", "01", 684, "jade", "2023-06-01", make_details_json("007")),
        (
            22,
            "cedar_hq",
            "91",
            685,
            "jade",
            "2023-06-01",
            make_details_json("007"),
            {"bound_code": "HQ_B5"},
        ),
        (
            23,
            "cedar",
            "95",
            None,
            None,
            "2022-12-01",
            '{"sender":"web"},"x":1',
            {"score_range": "600-604"},
        ),
    ],
    was_sent=True,
    send_info="ok",
    created_at="2022-05-12",
    pre_scoring_data='{"is_qualified": true}',
)
COMMISSION = table(
    "line_id lead_id sent_date contract_no product_name loan_amount commission",
    [
        (1, 1, "2023-05-01", "A", "LG60", 1000, 50, MAY),
        (2, 1, "2023-05-01", "A", "LG60", 1000, 45),
        (3, 1, "2023-05-01", "A", "LG60", 1000, 45),
        (4, 2, "2023-05-31", "B", None, 2000, None),
        (5, 1, "2023-05-02", "C", "LG60", 3000, 150),
        (6, None, None, None, None, None, None),
        (7, 1, "2023-05-01", "A", "LG60", 1000, 40, JUNE_FIRST_DELIVERY),
        (8, 3, "2023-06-02", "D", "LG37", 200, 10, JUNE_FIRST_DELIVERY),
    ],
    **JUNE,
)
VERDICTS = table(
    "line_id telco lead_id qualify_flag reason",
    [
        (1, "jade", 11, "N", "Seen before"),
        (2, "ruby", 12, "Y"),
        (3, "ruby", 12, "Y"),
        (4, "onyx", 13, "y"),
    ],
    **JUNE,
    submit_data="1/6",
)
CHANNEL_LOANS = table(
    "line_id telco lead_id no_of_days loanamount disburse_date fee_non_vat fee_vat",
    [
        (1, "jade", 11, 11.0, 1000, "2023-05-10", 56, "61.6"),
        (2, "onyx", 13, 9.0, 1000, None, 35, None),
    ],
    **JUNE,
)
TIERED = table(
    "line_id sheet app_id_c phone_number national_id score_band disb_amt introducer_fee dist_date",
    [
        (1, "loan", "L1", "01", "7", "B04", "43000000", "1400000.0", "2023-06-09"),
        (2, "loan", "L1", "91", "7", "B04", "43000001", "1400000", "2023-06-10"),
        (
            3,
            "card",
            "K1",
            "91",
            None,
            None,
            None,
            " 400000 ",
            None,
            {"product_detail": "Gold"},
        ),
        (
            4,
            "card",
            None,
            "95",
            "9",
            None,
            None,
            "#REF!",
            None,
            {"product_detail": "Gold"},
        ),
        (5, "loan", "L2", "91", "7", "B03", "#REF!", None, None),
    ],
    **JUNE,
)
APPLICATIONS = table(
    "application_id lead_unique_token lead_telco_code lead_phone_number is_actived card_active_date uw_approved_date",
    [
        (1, "t1", "jade", "96", 1, "2023-06-30", None),
        (2, "t1", "onyx", None, 0, None, "2023-03-31"),
        (3, "t3", "onyx", "97", 1, "2023-06-01", None, {"has_card_issued": 0}),
        (
            4,
            None,
            "ruby",
            "96",
            1,
            "2023-06-15",
            None,
            {"has_card_issued": 0, "lead_created_at": None},
        ),
    ],
    sms_offer_check="GET_SMS_OFFER",
    lead_client_code="elm",
    mkt_channel="SMS WITH OFFER",
    lead_created_at="2023-03-01",
    has_card_issued=1,
    first_card_issued_at="2023-06-01",
)
LOG = table(
    "log_id application_id kind status",
    [
        (1, 1, "service", None, {"result_data": '{"id": 5}'}),
        (2, 1, "push", "success", {"push_type": "push_app", "transaction_id": "tx"}),
        (3, 1, "esign", "signed"),
        (4, 2, "esign", "signed"),
        (5, 4, "esign", "expired"),
        (6, 3, "service", None, {"result_data": '{"id": 5}'}),
    ],
    created_at="2023-05-20",
)
REQUESTS = [
    {"request_id": 5, "offer_result": '{"other": {"lead_id": 70}}'},
    {
        "request_id": 6,
        "client_code": "elm",
        "request_type": "forward_lead",
        "downstream_param": '{"lead_id":70},"z":1',
    },
]
RULES = [
    (1, "lead_source", "utm_source", "prefix", "face", "Social"),
    (2, "lead_source", "utm_source", "equals", "facebook", "Never"),
    (3, "lead_source", "utm_campaign", "contains", "promo", None),
    (4, "lead_source", "utm_source", "equals", "Face", "Unused"),
    (5, "phone_prefix", "phone_number", "prefix", "0", "9"),
]
UTM_RECORDS = table(
    "loan_id lead_id utm_source utm_campaign",
    [
        (1, 1, None, "promo0"),
        (2, 1, "facebook", "promo1"),
        (3, 31, None, "promo2"),
        (4, 22, None, None),
    ],
)

# Expected output per query: a header of selected columns, then the rows. A dash represents null.
EXPECTED = {
    "commission_fee_variance": """
        statement_month|row_type|product_code|product_name|claims|fee_recomputed|fee_claimed|fee_claimed_gross|variance
        2023-05-01|GROUP|VT60|LG60|1|50|50|55|0
        2023-05-01|TOTAL|-|-|1|50|50|55|0
        2023-06-01|GROUP|VT60|LG60|1|50|45|49.5|5
        2023-06-01|GROUP|NO-SCORE|-|1|24|0|0|24
        2023-06-01|TOTAL|-|-|2|74|45|49.5|29""",
    "commission_band_summary": """
        row_type|product_code|entries|loan_amount|fee_w_vat
        GROUP|VT60|1|1000|55
        TOTAL|-|1|1000|55
        GROUP|VT60|1|1000|49.5
        GROUP|NO-SCORE|1|2000|0
        TOTAL|-|2|3000|49.5""",
    "delivery_restatements": """
        contract_no|change_kind|old_commission|new_commission|commission_change
        A|changed|40|45|5
        B|added|-|-|0
        C|added|-|150|150
        D|withdrawn|10|-|-10""",
    "restatement_adjustments": """
        partner|statement_month|lead_id|first_entries|current_entries|first_fee|current_fee|net_change|gross_change
        alder|2023-06-01|1|1|1|40|45|5|5.5
        alder|2023-06-01|3|1|0|10|0|-10|-11
        alder|2023-06-01|4|0|1|0|0|0|0""",
    "contracts_billed_twice": """
        partner|contract_no|entries|months|first_month|last_month|first_line_id|excess_commission
        alder|A|2|2|2023-05-01|2023-06-01|1|45
        cedar|L1|2|1|2023-06-01|2023-06-01|1|1454545.4545""",
    "statement_line_accounting": """
        table_name|statement_month|fate|lines
        commission_claims|2023-05-01|billed|1
        commission_claims|2023-06-01|billed|2
        commission_claims|2023-06-01|repeat|1
        commission_claims|2023-06-01|unmatched|1
        commission_claims|2023-06-01|blank|1
        commission_claims|2023-06-01|superseded|2
        channel_claims|2023-06-01|billed|2
        tiered_claims|2023-06-01|billed|3
        tiered_claims|2023-06-01|billed_without_lead|1
        tiered_claims|2023-06-01|bad_amount|1""",
    "revenue_by_marketing_source": """
        billing_month|lead_source|entries|leads|net_fee|fee_rank|fee_to_date
        2023-05|Social|1|1|50|1|50
        2023-06|Social|1|1|45|3|95
        2023-06|Others|3|1|3177272.7272|1|3177272.7272
        2023-06|No trail|5|4|618091|2|618091""",
    "lead_conversion_funnel": """
        sent_month|bank_code|telco_code|channel|sent|billed|net_fee|billed_rate
        2023-05|alder|ruby|sms|1|1|95|1
        2023-05|alder|ruby|web|1|0|0|0
        2023-06|alder|ruby|sms|2|1|0|0.5
        2023-04|birch|jade|sms|1|1|56|1
        2023-06|birch|ruby|web|1|1|168000|1
        2023-06|birch|onyx|web|1|1|35|1
        2023-06|cedar|jade|sms|1|0|0|0
        2023-06|cedar_hq|jade|sms|1|1|3177272.7272|1
        2022-12|cedar|unknown|sms|1|0|0|0""",
    "cross_lender_conversions": """
        partner|line_id|lead_id|normal_phone|neighbours|other_partners|days_since_nearest
        cedar|1|22|91|1|1|30""",
    "consolidated_ledger": """
        job|line_id|application_id|card_no|lead_id|bank_code|batch_date|product_code|telco_code|lead_source
        commission|1|-|-|1|alder|2023-05-01|VT60|ruby|Social
        commission|2|-|-|1|alder|2023-05-01|VT60|ruby|Social
        commission|4|-|-|4|alder|2023-06-02|NO-SCORE|ruby|-
        multichannel|1|-|-|11|birch|2023-04-30|-|jade|-
        multichannel|2|-|-|13|birch|2023-06-01|BR00|onyx|-
        multichannel|3|-|-|12|birch|2023-06-01|-|ruby|-
        tiered|1|-|-|22|cedar_hq|2023-06-01|HQ_B5|jade|Others
        tiered|2|-|-|22|cedar_hq|2023-06-01|HQ_B5|jade|Others
        tiered|3|-|-|22|cedar_hq|2023-06-01|HQ_B5|jade|Others
        tiered|4|-|-|-|cedar|-|-|-|-
        issued|-|1|c1|31|elm|2023-03-01|-|jade|promo2
        issued|-|2|c1|-|elm|2023-03-01|-|onyx|-
        dropoff|-|1|c1|31|elm|2023-03-01|-|jade|promo2
        activation|-|1|-|31|elm|2023-03-01|-|jade|promo2
        activation|-|4|-|31|elm|-|-|ruby|promo2""",
    "same_day_lead_ties": """
        partner|statement_month|phone|lead_id|chosen|claims|group_size
        alder|2023-06-01|92|3|False|1|2
        alder|2023-06-01|92|4|True|1|2
        cedar|2023-06-01|91|21|False|3|2
        cedar|2023-06-01|91|22|True|3|2""",
    "channel_statement": """
        route|row_no|row_type|lead_id|loan_amount|fee_no_vat|fee_with_vat
        jade_sms|1|DETAIL|11|1000|56|61.6
        jade_sms|2|TOTAL|-|1000|56|62
        web_ruby|1|DETAIL|12|-|168000|184800
        web_ruby|2|TOTAL|-|0|168000|184800
        web_onyx|1|DETAIL|13|1000|35|38.5
        web_onyx|2|TOTAL|-|1000|35|38""",
    "channel_payment_requests": """
        statement_month|scheme|period_text|entries|subtotal|vat|total|total_text|total_words
        2023-06-01|per_lead|06-2023|1|168000|16800|184800|184,800|một trăm tám mươi bốn nghìn tám trăm đồng
        2023-06-01|per_amount|06-2023|1|35|3.5|38|38|ba mươi tám đồng""",
    "channel_claim_audit": """
        line_id|expected_fee|fee_differs|vat_differs|own_days|days_differ
        1|55|True|False|10|False
        2|35|False|True|-|True""",
    "channel_fee_summaries": """
        summary|row_type|group_value|entries|fee_no_vat
        all|GROUP|[631-649]|1|56
        all|GROUP|[600-629]|1|168000
        all|GROUP|no_score|1|35
        all|TOTAL|-|3|168091
        jade|GROUP|2023-04|1|56
        jade|TOTAL|-|1|56
        web_ruby|GROUP|[600-629]|1|168000
        web_ruby|TOTAL|-|1|168000
        web_onyx|GROUP|no_score|1|35
        web_onyx|TOTAL|-|1|35""",
    "channel_billed_verdicts": """
        line_id|qualify_flag|settled_flag|verdict_code|overruled|undecided
        1|N|Y|0|True|False
        2|Y|Y|1|False|False
        3|Y|Y|1|False|False
        4|y|Y|2|False|True""",
    "feedback_verdicts_by_channel": """
        telco|channel|lines|leads|accepted|rejected|undecided|seen_before|acceptance_rate
        jade|SMS|1|1|0|1|0|1|0
        ruby|WEB|2|1|2|0|0|0|1
        onyx|WEB|1|1|0|0|1|0|-""",
    "repeat_borrower_profile": """
        nid|num_sent|sent_times|month_diff
        7|2|2023-04-30 00:00:00,2023-06-01 00:00:00|2""",
    "lead_mix_checks": """
        check_name|billing_month|batch_month|sender|telco_code|product_code|submit_data|offer_product|receiver|entries
        sent|-|2023-04|JADE|jade|-|-|-|-|1
        sent|-|2023-06|WEB|ruby|-|-|-|-|1
        sent|-|2023-06|WEB|onyx|BR00|-|-|-|1
        reported|2023-06|2023-04|JADE|jade|-|-|-|-|1
        reported|2023-06|2023-06|WEB|ruby|-|-|-|-|2
        reported|2023-06|2023-06|WEB|onyx|BR00|-|-|-|1
        submitted|2023-06|-|-|jade|-|1/6|-|-|1
        submitted|2023-06|-|-|ruby|-|1/6|-|-|2
        submitted|2023-06|-|-|onyx|-|1/6|-|-|1
        candidates|2023-06|-|-|-|-|-|UPL|TP|2
        candidates|2023-06|-|-|-|-|-|UPL|HQ|1""",
    "tiered_price_mismatches": """
        line_id|fee_w_vat|fee_gross|difference
        2|1400000|1600000|200000""",
    "tiered_identity_mismatches": """
        line_id|lead_id|claim_nid|lead_nid|kind
        1|22|7|007|leading_zeros
        2|22|7|007|leading_zeros
        3|22|-|007|claim_missing
        4|-|9|-|no_lead""",
    "tiered_fee_summary": """
        product_type|claims|fee_gross|fee_net|claimed_gross|claimed_net|mean_fee_gross
        UPL|2|3000000|2727272.7273|2800000|2545454.5455|1500000
        CC|2|990000|900000|990000|900000|495000
        TOTAL|4|3990000|3627272.7273|3790000|3445454.5455|997500""",
    "tiered_cards_by_product": """
        statement_month|product_detail|cards|mean_claimed_fee|mean_fee_gross|mean_written_fee
        2023-06-01|Gold|2|495000|495000|400000""",
    "cross_sell_rate": """
        claims|people|repeated_claims|cross_sales|cross_sell_pct
        3|2|2|1|33.3333""",
    "tiered_repricing_by_true_band": """
        claimed_band|true_band|loans|billed_gross|repriced_gross|difference
        B04|B05|2|3000000|3600000|600000""",
    "tiered_fee_by_receiver": """
        row_type|receiver|product_type|claims|fee_gross
        GROUP|HQ|UPL|2|3000000
        GROUP|HQ|CC|1|495000
        GROUP|-|CC|1|495000
        TOTAL|-|-|4|3990000""",
    "tiered_sale_mix": """
        sale_type|channel|product_type|claims|commission
        direct_sale|sms|UPL|2|2727272.7272
        cross_sale|sms|CC|1|450000
        lead_not_found|sms|CC|1|450000""",
    "tiered_repeated_products": """
        line_id|normal_phone|product_type|group_size
        1|91|UPL|2
        2|91|UPL|2""",
    "issued_card_ledger": """
        issue_month|application_id|telco_lead_id|lead_id|phone_number|channel|card_class|commission
        2023-06|1|70|31|96|esms|GOLD|900000
        2023-06|2|-|-|-|esms|GOLD|900000""",
    "recon_activation": """
        application_id|telco_lead_id|lead_id|status|fee_no_vat
        1|70|31|billed|300000
        3|70|-|unconfirmed|0
        4|70|31|billed|450000""",
    "card_population": """
        billing_month|application_id|by_activation|by_approval
        2023-06|1|True|False
        2023-06|2|False|True
        2023-06|3|True|False
        2023-06|4|True|False""",
    "activation_cycle_cost": """
        telco_code|lead_month|cycle_active|total_cards|fee_w_vat
        jade|2023-03|01.06.2023 - 30.06.2023|1|330000
        jade|TOTAL|01.06.2023 - 30.06.2023|1|330000
        ruby|unknown|01.06.2023 - 30.06.2023|1|495000
        ruby|TOTAL|01.06.2023 - 30.06.2023|1|495000""",
    "cohort_by_activation_month": """
        lead_month|activation_month|qualified_leads|cards_activated
        2023-03|No-activate|1|0
        2023-03|2023-06|1|1""",
    "dropoff_duplicate_cards": """
        check_name|lead_unique_token|cif|card_no|pairs|applications|billed_pairs
        token|t1|-|-|2|2|1
        customer|-|f1|-|2|2|1
        card|t1|f1|c1|2|2|1""",
    "dropoff_monthly_summary": """
        billing_month|cards|active_cards|dropoffs|active_dropoffs|fee
        2023-06|2|0|1|0|240000""",
    "join_completeness where telco_code = 'ruby'": """
        stage|column_name|total_rows|filled
        raw|lead_unique_token|1|0
        raw|lead_phone_number|1|1
        bridged|lead_unique_token|1|0
        bridged|lead_phone_number|1|1
        bridged|telco_lead_id|1|0
        matched|lead_unique_token|1|0
        matched|lead_phone_number|1|1
        matched|telco_lead_id|1|1
        matched|lead_id|1|1""",
    "card_margin_by_carrier": """
        lead_month|telco_code|applications|issue_fee|dropoff_fee|activation_cost|margin|loss_making
        2023-03|jade|1|900000|240000|300000|840000|0
        2023-03|onyx|2|900000|0|0|900000|0
        unknown|ruby|1|0|0|450000|-450000|1""",
    "lead_profile where lead_id IN (1, 2, 21, 23)": """
        lead_id|effective_score|nid|qualified|forwarded|channel|sender|model_version|sent_date
        1|585|-|True|True|sms|RUBY|V4|2023-05-01
        2|586|-|True|True|web|WEB|V4|2023-05-31
        21|684|007|True|True|sms|JADE|V4|2023-06-01
        23|600|-|True|True|sms|re-check|V4|2022-12-01""",
    "lead_source_attribution": """
        lead_id|loan_id|rule_id|lead_source
        1|2|1|Social
        31|3|3|promo2
        22|4|-|Others""",
    "source_rule_coverage": """
        rule_id|matched|won|shadowed_by|verdict
        1|1|1|-|live
        2|1|0|1|shadowed
        3|2|1|1|live
        4|0|0|-|unused""",
    "key_health where key_name RLIKE '^(leads|commission|cards)'": """
        key_name|total_rows|null_rows|distinct_keys|repeated_keys|repeated_rows|largest_group
        leads.lead_id|12|0|11|1|2|2
        leads.phone_number|12|0|7|2|7|4
        commission_claims.lead_id|6|1|2|1|4|4
        commission_claims.contract_no|6|1|3|1|3|3
        cards.lead_unique_token|2|0|1|1|2|2
        cards.cif|2|1|1|0|0|1""",
    "delivery_register where table_name = 'commission_claims'": """
        delivered_at|version_no|is_current|lines|blank_lines|landed_late
        2023-06-26|1|True|1|0|False
        2023-07-01|1|False|2|0|True
        2023-07-05|2|True|5|1|False""",
    "billing_calendar": """
        job|run_day|billing_month|cohort_month|lookback_start|lines|lines_off_month
        commission|2023-06-26|2023-06|2023-03|2022-12-28|1|1
        commission|2023-07-01|2023-06|2023-03|2023-01-02|2|0
        commission|2023-07-05|2023-06|2023-03|2023-01-06|5|0
        tiered|2023-07-05|2023-05|2023-02|2023-01-06|5|5
        multichannel|2023-07-05|2023-05|2023-02|2023-01-06|2|2""",
    "esign_activity_by_month": """
        signed_month|status|signings|tokens|repeated_tokens
        2023-05|signed|2|1|1
        2023-05|expired|1|0|0""",
}


@pytest.fixture(scope="module")
def small_lake(tmp_path_factory):
    card_lead = {
        "lead_id": 31,
        "bank_code": "elm",
        "phone_number": "96",
        "telco_lead_id": 70,
    }
    return write_lake(
        tmp_path_factory.mktemp("small"),
        leads=[*LEADS, LEADS[0], card_lead],
        lead_trails=UTM_RECORDS,
        commission_claims=COMMISSION,
        lead_feedback=VERDICTS,
        channel_claims=CHANNEL_LOANS,
        tiered_claims=TIERED,
        applications=APPLICATIONS,
        cards=[
            ("t1", "f1", "c1", "GOLD", "2023-06-01", None),
            ("t1", None, "c2", "GOLD", "2023-06-02", None),
        ],
        application_log=LOG,
        gateway_requests=REQUESTS,
        rule_book=RULES,
    )


def shown(value):
    if isinstance(value, Decimal | float):
        return f"{value:.4f}".rstrip("0").rstrip(".")
    return (
        "-"
        if value is None
        else str(value.date() if isinstance(value, datetime) else value)
    )


@pytest.mark.parametrize("case", EXPECTED)
def test_report_matches_expected_rows(spark, small_lake, case):
    job_name, _, condition = case.partition(" where ")
    header, *expected = map(str.strip, EXPECTED[case].strip().splitlines())
    actual = (
        JOBS[job_name](spark, small_lake)
        .filter(condition or "true")
        .select(header.split("|"))
        .toArrow()
        .to_pylist()
    )
    assert sorted("|".join(map(shown, row.values())) for row in actual) == sorted(
        expected
    )


def test_waterfall_match_handles_sentinel_statement_month(spark, make_lake):
    lake = make_lake(
        leads=LEADS,
        tiered_claims=[TIERED[1], TIERED[2] | {"statement_month": "9999-12-01"}],
    )
    matched_df = JOBS["tiered_waterfall_match"](spark, lake).select(
        "statement_month", "lead_id"
    )
    assert sorted(map(tuple, matched_df.collect())) == [
        (date(2023, 6, 1), 22),
        (date(9999, 12, 1), 22),
    ]
