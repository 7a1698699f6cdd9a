"""Test matching applications to carrier IDs and leads against hand-computed results."""

import pytest

from leadtally.plans.cards.linking import application_lead_match, carrier_id_bridge
from tests.support.tables import values


def make_service_call(log_id, application_id, request_id_json, kind="service"):
    return {
        "log_id": log_id,
        "application_id": application_id,
        "kind": kind,
        "result_data": f'{{"id": {request_id_json}}}',
    }


def make_offer(request_id, carrier_id_json):
    return {
        "request_id": request_id,
        "offer_result": f'{{"other": {{"lead_id": {carrier_id_json}}}}}',
    }


def make_lead(lead_id, phone, carrier_id=None, created_at="2023-05-01", lender="elm"):
    contact = {"phone_number": phone, "telco_lead_id": carrier_id}
    return {
        **contact,
        "lead_id": lead_id,
        "created_at": created_at,
        "bank_code": lender,
    }


@pytest.fixture
def lake(make_lake):
    calls = [
        make_service_call(1, 1, 10),
        make_service_call(2, 1, '"11"'),
        make_service_call(3, 1, 10),
        make_service_call(4, 2, 10),
        make_service_call(5, 3, 10, kind="push"),
    ]
    calls += [
        make_service_call(6, 4, "10.0"),
        make_service_call(7, 5, 12),
        make_service_call(8, None, 10),
        make_service_call(9, 99, 11),
        make_service_call(10, 6, '10, "cut": "of'),
    ]
    leads = [
        make_lead(1, "1", 80),
        make_lead(2, "1", 80),
        make_lead(3, "1", 80, None),
        make_lead(4, "1", 7, "2023-06-01"),
    ]
    leads += [
        make_lead(5, "2"),
        make_lead(6, "1", 80, "2023-07-01", "fir"),
        make_lead(7, None),
    ]
    phones = {1: "1", 2: "2", 3: "1", 4: "2", 5: None, 6: " 1", 7: "80:1"}
    return make_lake(
        applications=[
            {"application_id": app_id, "lead_phone_number": phone}
            for app_id, phone in phones.items()
        ],
        application_log=calls,
        gateway_requests=[
            make_offer(10, 9),
            make_offer(11, '"80"'),
            make_offer(12, '"n/a"'),
        ],
        leads=leads,
    )


def test_bridge_links_only_integer_ids_from_valid_service_calls(spark, lake):
    bridge_df = carrier_id_bridge(spark, lake)
    assert values(bridge_df, *bridge_df.columns) == [
        (1, 80, [9, 80]),
        (2, 9, [9]),
        (99, 80, [80]),
    ]


def test_application_with_carrier_id_does_not_fall_back_to_phone_match(spark, lake):
    matched_df = application_lead_match(spark, lake)
    assert values(matched_df, *matched_df.columns) == [
        (1, "id_and_phone", 80, 2),
        (2, "id_and_phone", 9, None),
        (3, "phone", 7, 4),
        (4, "phone", None, 5),
        (5, "phone", None, None),
        (6, "phone", None, None),
        (7, "phone", None, None),
    ]
