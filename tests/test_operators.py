"""Tests for the generic operators, using small DataFrames with nulls, ties and duplicates."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.functions.dates import parse_day
from leadtally.functions.money import parse_money
from leadtally.operators import (
    audits,
    conform,
    dedup,
    deliveries,
    joins,
    matching,
    periods,
)
from leadtally.operators.graph import connected_components
from leadtally.operators.statements import number_rows
from leadtally.operators.summaries import summarize_with_totals
from tests.support.brute_force import find_connected_components
from tests.support.tables import make_df, values

KEYED_SCHEMA = "k string, t int, id int"


def test_null_keys_never_match_and_duplicate_keys_do_not_fan_out(spark):
    facts_df = make_df(spark, "k string, id int", [("a", 1), ("b", 2), (None, 3)])
    lookup_df = make_df(spark, "k string", [("a",), ("a",), (None,)])
    assert values(joins.semi_join(facts_df, lookup_df, ["k"]), "id") == [1]
    assert values(joins.anti_join(facts_df, lookup_df, ["k"]), "id") == [2, 3]
    assert values(
        joins.flag_present(facts_df, lookup_df, ["k"], "hit"), "id", "hit"
    ) == [(1, True), (2, False), (3, False)]
    assert values(
        joins.semi_join_or_filter(facts_df, lookup_df, ["k"], F.col("id") != 2), "id"
    ) == [1, 3]


def test_skew_safe_left_join_keeps_unmatched_left_rows(spark):
    parents_df = make_df(spark, "k string", [("a",), ("b",), (None,)])
    children_df = make_df(spark, "k string, child int", [("a", 1), ("a", 2), (None, 3)])
    joined_df = joins.skew_safe_left_join(parents_df, children_df, ["k"])
    assert values(joined_df, "k", "child") == [
        ("a", 1),
        ("a", 2),
        ("b", None),
        (None, None),
    ]


def test_diff_by_key_uses_null_safe_equality(spark):
    old_df = make_df(spark, "k int, v int", [(1, None), (2, None), (3, None)])
    new_df = make_df(spark, "k int, v int", [(2, None), (3, 0), (4, None)])
    actual = values(joins.diff_by_key(old_df, new_df, ["k"], ["v"]), "k", "change_kind")
    assert actual == [(1, "withdrawn"), (3, "changed"), (4, "added")]


def test_earliest_and_latest_rows_per_key_keep_ties(spark):
    df = make_df(
        spark,
        KEYED_SCHEMA,
        [
            ("a", 1, 1),
            ("a", 1, 2),
            ("a", 2, 3),
            ("b", None, 4),
            ("b", 5, 5),
            (None, 1, 6),
        ],
    )
    assert values(dedup.first_per_key(df, ["k"], "t"), "id") == [1, 2, 4]
    assert values(dedup.latest_rows_per_key(df, ["k"], "t"), "id") == [3, 5]


def test_keep_last_by_key_returns_whole_row_including_nulls(spark):
    df = make_df(
        spark,
        f"{KEYED_SCHEMA}, v string",
        [("a", 2, 1, "x"), ("a", 2, 2, None), ("a", None, 3, "y")],
    )
    last_df = dedup.keep_last_by_key(df, ["k"], ["t", "id"], rows_seen=F.count("*"))
    assert values(last_df, "id", "v", "rows_seen") == [(2, None, 3)]


def test_null_keys_are_not_duplicates(spark):
    df = make_df(
        spark,
        KEYED_SCHEMA,
        [("a", 2, 1), ("a", 1, 2), ("b", 1, 3), (None, 1, 4), (None, 1, 5)],
    )
    assert values(dedup.dedupe(df, ["k"], ["t", "id"]), "id") == [2, 3, 4, 5]
    assert values(dedup.find_duplicates(df, ["k"]), "id", "group_size") == [
        (1, 2),
        (2, 2),
    ]


def test_selects_latest_delivery_per_carrier_regardless_of_load_order(spark):
    lines_df = make_df(
        spark,
        "line_id bigint, statement_month date, delivered_at timestamp, telco string",
        [
            (1, "2023-06-01", "2023-07-09", "a"),
            (2, "2023-06-01", "2023-07-05", "a"),
            (3, "2023-06-01", "2023-07-05", "b"),
        ],
    )
    assert values(deliveries.get_latest_delivery_lines(lines_df), "line_id") == [1, 3]
    assert values(deliveries.get_superseded_lines(lines_df), "line_id") == [2]


def test_failed_composite_key_match_does_not_fall_back(spark):
    df = make_df(
        spark,
        "id int, phone string, ref bigint",
        [(1, "p", 10), (2, "p", 99), (3, "p", None), (4, "p", 0)],
    )
    leads_df = make_df(
        spark,
        "phone string, ref bigint, lead_id int",
        [("p", 10, 1), ("p", None, 2), ("p", 11, 3)],
    )
    matched_df = matching.match_by_available_key(
        df, leads_df, "phone", "ref", ["lead_id"]
    )
    assert values(matched_df, "id", "ref", "lead_id") == [
        (1, 10, 1),
        (2, 99, None),
        (3, 11, 3),
        (4, 0, None),
    ]


def test_fuzzy_matching_agrees_with_brute_force(spark):
    rng = random.Random(1)
    months = [date(2023, 5, 1), date(2023, 6, 1)]

    def generate_phone_and_nid():
        phone = "".join(rng.choices("123", k=rng.choice([0, 1, 4, 4, 4, 5])))
        return rng.choice([phone] * 9 + [None]), rng.choice(
            ["7", "007", "70", "000", "", None, "8"]
        )

    leads = [
        (
            n,
            date(2023, 4, 1 + n % 3),
            rng.sample(months, 1 + n % 2),
            *generate_phone_and_nid(),
        )
        for n in range(60)
    ]
    claims = [(n, rng.choice(months), *generate_phone_and_nid()) for n in range(150)]
    claims = [
        c
        for c in claims
        if not any(
            c[1] in lead[2] and c[2] is not None and c[2] == lead[3] for lead in leads
        )
    ]

    expected = []
    for line_id, month, phone, nid in claims:
        candidates = []
        for lead_id, sent_date, lead_months, lead_phone, lead_nid in leads:
            same_length = bool(phone and lead_phone) and len(phone) == len(lead_phone)
            phone_match = (
                same_length
                and sum(a != b for a, b in zip(phone, lead_phone, strict=True)) == 1
            )
            nid_match = bool(nid and lead_nid and nid.lstrip("0")) and nid.lstrip(
                "0"
            ) == lead_nid.lstrip("0")
            if month in lead_months and (phone_match or nid_match):
                candidates.append((phone_match + 2 * nid_match, sent_date, lead_id))
        score, _, best_lead_id = max(candidates, default=(0, None, None))
        expected.append(
            (
                line_id,
                len(candidates),
                best_lead_id,
                ["none", "phone", "nid", "both"][score],
            )
        )

    matched_df = matching.match_near(
        make_df(
            spark,
            "line_id bigint, statement_month date, normal_phone string, nid string",
            claims,
        ),
        make_df(
            spark,
            "lead_id bigint, sent_date date, months array<date>, normal_phone string, nid string",
            leads,
        ),
    )
    assert (
        values(matched_df, "line_id", "near_leads", "lead_id", "evidence") == expected
    )
    assert {row[3] for row in expected} == {"none", "phone", "nid", "both"}


def test_total_row_is_distinct_from_null_group(spark):
    df = make_df(spark, "m int, k string", [(1, "a"), (1, None), (1, None)])
    actual = values(
        summarize_with_totals(df, ["m"], ["k"], n=F.count("*")), "row_type", "k", "n"
    )
    assert actual == [("GROUP", "a", 1), ("GROUP", None, 2), ("TOTAL", None, 3)]


def test_row_numbers_continue_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        ("large" if n % 10 else f"small{n % 30}", 0 if n % 3 else -n, n)
        for n in range(3000)
    ]
    expected, counts_by_key = [], {}
    for key, _, row_id in sorted(rows):
        counts_by_key[key] = counts_by_key.get(key, 0) + 1
        expected.append((row_id, counts_by_key[key]))
    assert values(
        number_rows(make_df(spark, KEYED_SCHEMA, rows), ["k"], ["t", "id"]),
        "id",
        "row_no",
    ) == sorted(expected)


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-(2**40), 2**40), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((7, leaf) for leaf in range(100, 300)),
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]

    labels_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    actual = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        sorted(c) for c in find_connected_components(edges) if len(c) > 1
    )
    assert all(component in nodes for component, nodes in actual)


def test_clean_names_normalizes_column_names(spark):
    df = (
        spark.range(1)
        .select("id", "id", "id")
        .toDF(" Địa điểm (ký) ", "No. of days", "PHONE  NUMBER")
    )
    assert conform.clean_names(df).columns == [
        "dia_diem_ky",
        "no_of_days",
        "phone__number",
    ]
    assert conform.clean_names(df, upper=True).columns[0] == "DIA_DIEM_KY"


def test_coerce_types_reports_first_unparseable_column(spark):
    df = make_df(
        spark,
        "id int, d string, m string",
        [(1, " 2023-06-01", " "), (2, "soon", "x"), (3, None, "x")],
    )
    actual = values(
        conform.coerce_types(df, {"d": parse_day, "m": parse_money}),
        "id",
        "d",
        "m",
        "unreadable",
    )
    assert actual == [
        (1, date(2023, 6, 1), None, None),
        (2, None, None, "d"),
        (3, None, None, "m"),
    ]


def test_drops_only_all_null_columns(spark):
    assert conform.drop_empty_columns(
        make_df(spark, KEYED_SCHEMA, [("", None, None), (None, None, 0)])
    ).columns == ["k", "id"]


def test_periods_are_whole_utc_months(spark):
    timestamps = [
        "2022-12-31 23:59:59",
        "2023-01-01",
        "2023-02-28 23:59:59",
        "2023-03-01",
        "2023-04-15",
        None,
    ]
    df = make_df(spark, "id int, at timestamp", list(enumerate(timestamps)))
    assert values(
        periods.filter_by_months(df, "at", ["2023-01", "2023-02", "2023-04"]), "id"
    ) == [1, 2, 4]
    assert periods.filter_by_months(df, "at", []).isEmpty()
    assert periods.resolve_months(None, "at", df) == [
        "2022-12",
        "2023-01",
        "2023-02",
        "2023-03",
        "2023-04",
    ]
    assert periods.shift_months(["2023-01"], -2, 0) == ["2022-11", "2023-01"]
    assert periods.get_settlement_month(date(2023, 7, 10), 45) == "2023-05"
    with pytest.raises(InputError, match="yyyy-MM"):
        periods.resolve_months("2023-13", "at", df)


def test_audits_find_one_sided_keys_and_duplicates(spark):
    left_df = make_df(
        spark,
        "k string",
        [("both",), ("both",), ("ours",), ("ours",), ("twice",), (None,), (None,)],
    )
    right_df = make_df(
        spark,
        "k string",
        [("both",), ("both",), ("both",), ("theirs",), ("twice",), ("twice",)],
    )
    unmatched_df = audits.find_one_sided_keys(left_df, right_df, "k")
    explained_df = audits.explain_unmatched(unmatched_df, "k", {"known": left_df})
    assert values(explained_df, *explained_df.columns) == [
        ("ours", 2, 0, True),
        ("theirs", 0, 1, False),
    ]
    assert values(audits.find_one_sided_duplicates(left_df, right_df, "k"), "k") == [
        "ours",
        "twice",
    ]
