"""Test card billing against hand-calculated results."""

import json

from leadtally.plans.cards.activation import recon_activation
from leadtally.plans.cards.cohorts import cohort_exclusions, recon_cohort
from leadtally.plans.cards.disputes import trace_disputed_leads
from leadtally.plans.cards.dropoffs import open_history, recon_dropoff
from leadtally.plans.cards.issued import recon_issued
from tests.support.tables import read_csv_lines, make_df, values


def application(number, **cells):
    offer = {
        "sms_offer_check": "GET_SMS_OFFER",
        "lead_telco_code": "onyx",
        "lead_created_at": "2023-03-31 23:00:00",
    }
    issued = {
        "has_card_issued": 1,
        "first_card_issued_at": "2023-06-02",
        "created_at": "2023-04-01",
    }
    return {
        **offer,
        **issued,
        "application_id": number,
        "lead_unique_token": f"t{number}",
        **cells,
    }


def card(number, issued_at="2023-06-02", category="VISA GOLD", **cells):
    return {
        "lead_unique_token": f"t{number}",
        "smv_issued_at": issued_at,
        "smv_card_category": category,
        **cells,
    }


def make_push_event(log_id, number, **cells):
    defaults = {
        "kind": "push",
        "push_type": "push_app",
        "status": "success",
        "transaction_id": "tx",
    }
    return {
        **defaults,
        "log_id": log_id,
        "application_id": number,
        "created_at": "2022-10-01",
        **cells,
    }


def make_forward_request(request_id, carrier_id):
    defaults = {"client_code": "elm", "request_type": "forward_lead"}
    return {
        **defaults,
        "request_id": request_id,
        "downstream_param": json.dumps({"lead_id": carrier_id}),
    }


def test_only_first_cards_are_billed(spark, make_lake, tmp_path):
    cards = [card(1), card(1), card(1, card_no="tied"), card(1, "2023-06-03")]
    cards += [
        card(2, category="CLASSIC"),
        card(2, "2023-06-03"),
        card(3, None),
        card(3),
        card(4),
    ]
    cards += [card(5, "2023-05-31 23:59:59"), card(5)]
    applications = [
        application(1),
        application(2),
        application(3),
        application(4, utm_campaign="referral01"),
    ]
    lake = make_lake(applications=[*applications, application(5)], cards=cards)
    detail_df = recon_issued(spark, lake, str(tmp_path), "2023-06")
    assert values(detail_df, "application_id", "card_no", "commission") == [
        (1, "tied", 900_000),
        (1, None, 900_000),
    ]
    lender_summary = read_csv_lines(
        tmp_path / "issued" / "summaries" / "month=2023-06" / "section=by_source"
    )
    assert lender_summary[1:] == ["by_source,2023-06,,GOLD,,2,0,1800000.0000"]


def test_gateway_carrier_is_paid_only_for_confirmed_leads(spark, make_lake, tmp_path):
    active = {"is_actived": 1, "card_active_date": "2023-06-30"}
    lake = make_lake(
        applications=[
            application(1, **active),
            application(2, **active, lead_phone_number="phone"),
            application(3, **active),
            application(4, **active, lead_telco_code="jade", lead_phone_number="phone"),
            application(5, **active, lead_telco_code="opal"),
            application(
                6,
                lead_telco_code="ruby",
                card_active_date="2023-06-01",
                uw_approved_date="2023-03-31",
            ),
            application(
                7,
                lead_telco_code="ruby",
                card_active_date="2023-06-01",
                uw_approved_date="2023-04-01",
            ),
        ],
        application_log=[
            {
                "log_id": 1,
                "application_id": 1,
                "kind": "service",
                "result_data": '{"id": "50"}',
            }
        ],
        gateway_requests=[
            {"request_id": 50, "offer_result": '{"other": {"lead_id": 70}}'},
            *(
                make_forward_request(request_id, carrier_id)
                for request_id, carrier_id in enumerate([70, "70", 71])
            ),
        ],
        leads=[
            {
                "lead_id": 1,
                "bank_code": "elm",
                "phone_number": "phone",
                "telco_lead_id": 71,
            }
        ],
    )
    assert values(
        recon_activation(spark, lake, str(tmp_path)),
        "application_id",
        "status",
        "fee_w_vat",
    ) == [
        (1, "billed", 495_000),
        (2, "billed", 495_000),
        (3, "unconfirmed", 0),
        (4, "billed", 330_000),
        (5, "unrouted", 0),
        (6, "billed", 0),
    ]
    assert len(read_csv_lines(tmp_path / "activation" / "set_aside")) == 1 + 2
    assert read_csv_lines(tmp_path / "activation" / "carrier_extract")[1].startswith(
        "71,t4,jade,2023-03-31"
    )
    assert (
        read_csv_lines(tmp_path / "activation" / "identifier_checks")[1]
        == "2023-06,6,5,3,1,2"
    )


def test_cohort_excludes_ineligible_leads_and_late_activations(
    spark, make_lake, tmp_path
):
    activated = {"is_actived": 1, "card_active_date": "2023-06-30"}
    lake = make_lake(
        applications=[
            application(1, **activated, age=21, current_province="Far"),
            application(
                2, age=64, current_job="Stall keeper", salary_payment_type="cash"
            ),
            application(3, is_actived=1, card_active_date="2023-07-01"),
            application(4, **activated, age=20),
            application(
                5,
                lead_unique_token="t4",
                current_job="Stall keeper",
                salary_payment_type="Cash",
            ),
            application(6, current_province="Far", current_district="Farther"),
            application(7, age=70, created_at="2022-08-31 23:59:59"),
            application(8, age=70, lead_unique_token=None),
        ],
        rule_book=[(1, "cash_job", "current_job", "equals", "Stall keeper", None)],
    )
    excluded = values(
        cohort_exclusions(spark, lake), "lead_unique_token", "reasons", "activated"
    )
    assert excluded == [("t4", ["age", "cash"], True), ("t6", ["area"], False)]
    rates_df = recon_cohort(spark, lake, str(tmp_path), "2023-06")
    assert values(rates_df, "lead_month", "qualified_leads", "cards_activated") == [
        ("2023-03", 3, 1)
    ]
    assert len(read_csv_lines(tmp_path / "cohort" / "excluded_but_activated")) == 2


def test_cohort_handles_sentinel_date(spark, make_lake):
    lake = make_lake(
        applications=[application(1), application(2, lead_created_at="9999-12-31")]
    )
    assert values(recon_cohort(spark, lake), "lead_month") == ["2023-03", "9999-12"]


def test_dropoff_billing_deduplicates_pushes_and_is_idempotent(
    spark, make_lake, tmp_path
):
    pushes = [
        make_push_event(1, 1),
        make_push_event(2, 1, created_at="2023-01-01"),
        make_push_event(3, 2, transaction_id=None),
    ]
    pushes += [
        make_push_event(4, 3, transaction_id="failure:1"),
        make_push_event(5, 4, created_at="2022-09-30 23:59:59"),
    ]
    app_ids = range(1, 5)
    lake = make_lake(
        applications=[*map(application, app_ids)],
        cards=[*map(card, app_ids)],
        application_log=pushes,
    )
    for months in (None, "2023-06"):
        detail_df = recon_dropoff(spark, lake, str(tmp_path), months)
        assert values(detail_df, "application_id", "mkt_channel", "price") == [
            (1, "DIGITAL", 240_000)
        ]
        assert values(
            open_history(spark, str(tmp_path)).read(), "application_id", "load_no"
        ) == [(1, 1)]


def test_traces_disputed_leads_from_any_id_dataframe(spark, make_lake):
    lead = {"bank_code": "elm", "telco_code": "onyx", "telco_lead_id": 1, "lead_id": 9}
    lake = make_lake(
        gateway_requests=[make_forward_request(1, 70), make_forward_request(2, 70)],
        leads=[lead, lead],
    )
    traces_df = trace_disputed_leads(
        spark, lake, make_df(spark, "id int", [(70,), (70,), (71,), (None,)])
    )
    assert values(traces_df, "disputed_id", "request_id", "lead_id", "outcome") == [
        (70, 1, 9, "found"),
        (70, 2, None, "no_lead"),
        (71, None, None, "no_request"),
    ]
