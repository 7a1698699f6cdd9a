"""Test identity clusters, sketches and models against exact results or holdout labels."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from leadtally.definitions import build_definition_sql
from leadtally.operators.conform import conform_to_schema
from leadtally.plans.forecasts.activation import card_activation_model
from leadtally.plans.forecasts.classifier import train_and_score, next_version_path
from leadtally.plans.forecasts.conversion import (
    lead_conversion_model,
    label_lead_conversions,
    score_conversion_curve,
)
from leadtally.plans.intake.checks import approx_claim_quantiles
from leadtally.plans.leads.identities import borrower_identity_clusters
from leadtally.plans.leads.reach import (
    approx_borrower_reach,
    approx_frequent_identities,
    find_frequent_identities,
)
from leadtally.sources.lake import Lake
from leadtally.sources.schemas import SCHEMAS
from tests.support.brute_force import (
    find_connected_components,
    reference_isotonic_fit,
    roc_auc,
)
from tests.support.tables import JUNE, make_df, read_rows, run_sql, values, write_lake


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def handmade_dir(tmp_path_factory):
    """Write a small lake of edge cases.

    Covers leads linked transitively through two formats of one phone number, a phone number equal to a
    national ID, empty strings, nulls, duplicates and malformed JSON.
    """
    identities = [
        ("01", "a"),
        ("9991", "b"),
        ("2", "b"),
        ("2", "c"),
        ("c", None),
        ("", ""),
        ("", ""),
        (None, None),
    ]
    leads = [
        {
            "lead_id": 100 - n,
            "bank_code": ("alder", "birch")[n % 2],
            "was_sent": True,
            "sent_at": f"2023-0{1 + n % 3}-01",
            "score": (600, 610, 620, None, -1)[n % 5],
            "phone_number": phone,
            "other": json.dumps({"id_card_number": nid}),
        }
        for n, (phone, nid) in enumerate(identities)
    ]
    amounts = [5, 5, None, -1, 0, "999999999999999.9999", 7]
    return write_lake(
        tmp_path_factory.mktemp("handmade"),
        leads=[
            *leads,
            leads[0],
            {**leads[1], "lead_id": 1, "other": '{"id_card_number": "a"'},
        ],
        commission_claims=[
            {**JUNE, "line_id": n, "lead_id": 100, "loan_amount": amount}
            for n, amount in enumerate(amounts)
        ],
        channel_claims=[
            {**JUNE, "line_id": 1, "telco": "jade", "lead_id": 99, "loanamount": 1}
        ],
        rule_book=[(1, "phone_prefix", "phone_number", "prefix", "0", "999")],
    )


@pytest.fixture(params=["handmade_dir", "large_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_reference_rows(name, data_dir):
    return run_sql(build_definition_sql(name), data_dir).to_pylist()


def national_id(lead):
    try:
        value = json.loads(lead["other"])["id_card_number"]
    except (TypeError, KeyError, ValueError):
        return None
    return None if value is None else str(value)


def test_identity_clusters_match_connected_components(spark, data_dir):
    normalized_phones = {
        row["phone_number"]: row["normal_phone"]
        for row in get_reference_rows("normalize_phones", data_dir)
    }
    edges = []
    for lead in read_rows(data_dir, "leads"):
        lead_node = ("lead", lead["lead_id"])
        identities = [
            ("phone", normalized_phones.get(lead["phone_number"])),
            ("nid", national_id(lead)),
        ]
        edges += [
            (lead_node, lead_node),
            *((lead_node, identity) for identity in identities if identity[1]),
        ]
    expected = []
    for cluster in find_connected_components(edges):
        counts = Counter(kind for kind, _ in cluster)
        lead_ids = sorted(value for kind, value in cluster if kind == "lead")
        expected += [
            (lead_id, lead_ids[0], counts["lead"], counts["phone"], counts["nid"])
            for lead_id in lead_ids
        ]
    clusters_df = borrower_identity_clusters(spark, data_dir)
    assert values(clusters_df, *clusters_df.columns) == sorted(expected)


def test_approx_reach_is_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for lead in read_rows(data_dir, "leads"):
        if lead["was_sent"] and lead["bank_code"] is not None and lead["sent_at"]:
            groups[
                "lender_month", lead["bank_code"], f"{lead['sent_at']:%Y-%m}"
            ].append(lead)
            groups["lender", lead["bank_code"], "ALL"].append(lead)
            groups["all", "ALL", "ALL"].append(lead)
    actual = approx_borrower_reach(spark, data_dir).toArrow().to_pylist()
    assert len(actual) == len(groups)
    for row in actual:
        leads = groups[row["level"], row["bank_code"], row["sent_month"]]
        assert row["phones"] == pytest.approx(
            len({lead["phone_number"] for lead in leads} - {None}), rel=0.05, abs=3
        )
        assert row["nids"] == pytest.approx(
            len(set(map(national_id, leads)) - {None}), rel=0.05, abs=3
        )
        sent_times = [lead["sent_at"].timestamp() for lead in leads]
        assert (row["first_sent"].timestamp(), row["last_sent"].timestamp()) == (
            min(sent_times),
            max(sent_times),
        )


def test_frequent_identities_include_all_heavy_hitters_and_no_rare_values(
    spark, data_dir
):
    leads = read_rows(data_dir, "leads")
    actual = approx_frequent_identities(spark, data_dir).collect()
    for kind, identities in (
        ("phone", [lead["phone_number"] for lead in leads]),
        ("nid", map(national_id, leads)),
    ):
        counts = Counter(value for value in identities if value is not None)
        total_rows = counts.total()
        estimates = {row.identity_value: row for row in actual if row.kind == kind}
        assert estimates.keys() >= {
            value for value, count in counts.items() if count >= 0.001 * total_rows
        }
        for value, row in estimates.items():
            assert counts[value] >= 0.0005 * total_rows
            assert abs(row.estimated_rows - counts[value]) <= 0.0005 * total_rows
            assert row.total_rows == total_rows


def test_frequent_identities_are_detected_when_sketch_is_at_capacity(spark):
    total_rows = 400_000
    phone_expr = "CASE WHEN id % 1000 = 0 THEN 'at the share' WHEN id % 2001 = 1 THEN 'under half' ELSE string(id) END"
    leads_df = conform_to_schema(
        spark.range(0, total_rows, 1, 4).selectExpr(f"{phone_expr} AS phone_number"),
        SCHEMAS["leads"],
    )
    (actual,) = find_frequent_identities(leads_df).collect()
    assert (actual.identity_value, actual.total_rows) == ("at the share", total_rows)
    assert actual.estimated_rows == pytest.approx(
        0.001 * total_rows, abs=0.0005 * total_rows
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for partner, definition, column in (
        ("alder", "current_commission_lines", "loan_amount"),
        ("birch", "current_channel_lines", "loanamount"),
        ("cedar", "priced_tiered_claims", "loan_amount"),
    ):
        for line in get_reference_rows(definition, data_dir):
            if (line[column] or 0) > 0 and line.get("product_type") != "CC":
                groups[partner, line["statement_month"]].append(line[column])
    actual = approx_claim_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        amounts = sorted(groups[row.partner, row.statement_month])
        assert (row.loans, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.01 * row.loans + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.loans <= max_rank + tolerance


@pytest.mark.parametrize("tables", ["handmade_dir", "sample_dir", "hostile_dir"])
def test_conversion_curve_matches_isotonic_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    curve_df = score_conversion_curve(spark, data_dir)
    leads = read_rows(data_dir, "leads")
    scores = {
        row["lead_id"]: row["effective_score"]
        for row in get_reference_rows("lead_profile", data_dir)
    }
    for lender, definition in (
        ("alder", "current_commission_lines"),
        ("birch", "current_channel_lines"),
    ):
        sent_ids = {
            row["lead_id"]
            for row in leads
            if row["bank_code"] == lender and row["was_sent"]
        }
        claimed_ids = {
            row["lead_id"] for row in get_reference_rows(definition, data_dir)
        }
        scored_ids = {
            lead_id
            for lead_id in sent_ids
            if scores[lead_id] is not None and scores[lead_id] >= 0
        }
        lead_counts = Counter(scores[lead_id] for lead_id in scored_ids)
        conversions = Counter(scores[lead_id] for lead_id in scored_ids & claimed_ids)
        expected = reference_isotonic_fit(
            [conversions[score] for score in sorted(lead_counts)],
            [lead_counts[score] for score in sorted(lead_counts)],
        )

        actual = values(
            curve_df.filter(F.col("bank_code") == lender), *curve_df.columns[1:]
        )
        assert [row[:3] for row in actual] == [
            (score, lead_counts[score], conversions[score])
            for score in sorted(lead_counts)
        ]
        assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-12)


def test_conversion_model_meets_holdout_auc_threshold(spark, large_dir, tmp_path):
    predictions = values(
        lead_conversion_model(spark, large_dir, str(tmp_path)),
        "converted",
        "probability",
    )
    assert roc_auc(predictions) >= 0.73
    train_df = label_lead_conversions(Lake(spark, large_dir), ["alder"]).filter(
        "sent_at < TIMESTAMP '2023-05-01 00:00:00Z'"
    )
    train_conversion_rate = fmean(values(train_df, "converted"))
    assert fmean(probability for _, probability in predictions) == pytest.approx(
        train_conversion_rate, abs=0.05
    )
    metrics = spark.read.csv(
        str(tmp_path / "models/lead_conversion/version=1/quality"), header=True
    ).first()
    assert float(metrics.roc_auc) == pytest.approx(roc_auc(predictions), abs=1e-3)


def test_activation_model_meets_holdout_auc_threshold_and_computes_expected_cost(
    spark, large_dir
):
    predictions = card_activation_model(spark, large_dir).collect()
    assert roc_auc((row.activated, row.probability) for row in predictions) >= 0.65
    carrier_fees = {"jade": 300_000, "ruby": 450_000, "onyx": 450_000}
    offers = (
        row
        for row in read_rows(large_dir, "applications")
        if row["sms_offer_check"] == "GET_SMS_OFFER"
    )
    application_fees = {
        row["application_id"]: carrier_fees.get(row["lead_telco_code"], 0)
        for row in offers
    }
    assert all(
        row.expected_cost
        == row.probability * application_fees.get(row.application_id, 0)
        for row in predictions
    )


@pytest.mark.parametrize("model", [lead_conversion_model, card_activation_model])
def test_models_score_malformed_rows(spark, hostile_dir, model):
    probabilities = values(model(spark, hostile_dir), "probability")
    assert probabilities
    assert all(0 <= probability <= 1 for probability in probabilities)


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    rng = random.Random(5)
    train_rows = [
        (n, "2023-04-30 23:59:59", f"kind{n % 3}", rng.random() < n % 3 / 2)
        for n in range(90)
    ]

    def score_holdout(label):
        holdout_rows = [
            (100 + n, "2023-05-01", kind, label)
            for n, kind in enumerate(["kind0", "kind2", "new", None])
        ]
        df = make_df(
            spark,
            "id int, at timestamp, kind string, hit boolean",
            train_rows + holdout_rows,
        )
        model_path = next_version_path(spark, str(tmp_path), "kinds")
        scored_df = train_and_score(
            df, {"kind": F.col("kind")}, "hit", "at", date(2023, 5, 1), model_path
        )
        return [
            probability for _, probability in values(scored_df, "id", "probability")
        ]

    p_negative, p_positive, p_unseen, p_null = score_holdout(True)
    assert p_negative < min(p_unseen, p_null) <= max(p_unseen, p_null) < p_positive
    assert score_holdout(False) == pytest.approx(
        [p_negative, p_positive, p_unseen, p_null]
    )
