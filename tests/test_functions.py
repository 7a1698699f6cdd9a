"""Test boundary and edge cases of the column expressions."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadtally.functions import cells, dates, money
from leadtally.functions.documents import (
    json_fields,
    json_flag,
    json_text,
    with_json_id,
)
from leadtally.functions.rules import (
    Above,
    Between,
    Contains,
    StartsWith,
    evaluate_rules,
    apply_overrides,
    rule,
)
from leadtally.functions.words import amount_in_words
from tests.support.tables import make_df

X = "x"


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(data_type, expression, cases):
        input_df = make_df(
            spark, f"position int, x {data_type}", list(enumerate(cases))
        )
        actual = dict(input_df.select("position", expression).collect())
        assert {
            case: actual.get(position) for position, case in enumerate(cases)
        } == cases

    return assert_cases


def test_first_matching_rule_wins(check):
    rules = [
        rule("null", x=None),
        rule("low", x=Between(high=5)),
        rule("few", x=(5, 6)),
        rule("high", x=Above(7)),
    ]
    check(
        "int",
        evaluate_rules(rules, "other"),
        {None: "null", 5: "low", 6: "few", 7: "other", 8: "high"},
    )


def test_string_predicates_treat_wildcards_as_literals(check):
    rules = [rule("prefix", x=StartsWith("a_")), rule("inside", x=Contains("%"))]
    check(
        "string",
        apply_overrides(X, rules),
        {"a_b": "prefix", "ab": "ab", "A_b": "A_b", "5% off": "inside", None: None},
    )


def test_between_rejects_empty_range():
    with pytest.raises(ValueError, match="empty"):
        Between(2, 1)


def test_timestamp_conversions_use_utc(check):
    cases = {
        "2023-05-31 23:59:59.999999": date(2023, 5, 31),
        "2023-06-01 00:00:00": date(2023, 6, 1),
        "1969-12-31 23:59:59.500000": date(1969, 12, 31),
        None: None,
    }
    check("timestamp", dates.utc_day(X), cases)
    check(
        "timestamp",
        dates.format_utc_timestamp(X),
        {"2023-03-12 10:30:00.900000": "2023-03-12 10:30:00"},
    )


def test_billing_periods(check):
    check(
        "date", dates.format_billing_cycle(X), {"2024-02-10": "01.02.2024 - 29.02.2024"}
    )
    check(
        "date",
        dates.billing_period(X, 25),
        {"2023-07-25": date(2023, 6, 1), "2023-07-26": date(2023, 7, 1)},
    )
    check(
        "date",
        dates.calendar_months_between(X, F.lit(date(2022, 12, 31))),
        {"2023-01-01": 1, "2022-12-01": 0},
    )


def test_parse_day_accepts_only_valid_iso_dates(check):
    invalid_cases = dict.fromkeys(
        ["2023-02-30", "2023-6-1", "01/06/2023", "0000-01-01", "pending", ""]
    )
    check(
        "string",
        dates.parse_day(X),
        {"2023-06-01 10:00:00": date(2023, 6, 1), **invalid_cases},
    )


def test_json_fields_returns_null_for_truncated_json(check):
    document = json.dumps(
        {
            "a": "x",
            "n": {"a": "nested", "list": [1, {"b": '}]\\"'}]},
            "b": 12,
            "c": True,
        }
    )
    truncated_cases = dict.fromkeys(
        document[:length] for length in range(len(document))
    )
    check("string", json_fields(X, "a", "b")["a"], {document: "x", **truncated_cases})


def test_json_fields_requires_single_valid_object(check):
    invalid = [
        '{"a": "x"} y',
        '{"a": "x"}}',
        '{"a": "x"},{"a": "y"}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        '{"a": "x",}',
        None,
    ]
    check(
        "string",
        json_fields(X, "a")["a"],
        {' {"a": 7} ': "7", '{"a": false}': "false", **dict.fromkeys(invalid)},
    )


def test_json_fields_rejects_injection_into_parser_wrapper(check):
    suffixes = [
        ',"x":1',
        "}] junk",
        "]}",
        ',{"_seal":1}]}',
        ',{"_seal":null}]} junk',
        '],"items":[{"a":"y"}',
        ",",
    ]
    check(
        "string",
        json_fields(X, "a")["a"],
        dict.fromkeys(f'{{"a":"x"}}{suffix}' for suffix in suffixes),
    )


def test_json_extraction_preserves_numeric_literals(check):
    numeric_cases = {
        f'{{"b": 0.10, "a" : {literal}}}': literal
        for literal in ("1.50", "123456789012.0", "1E+3", "-0", "-0.0")
    }
    non_numeric_cases = {
        '{"a": ",\\"a\\":1.50"}': ',"a":1.50',
        **dict.fromkeys(['{"a": 01.5}', '{"a": 1.5.5}', '{"a": -01}']),
    }
    check("string", json_fields(X, "a")["a"], numeric_cases | non_numeric_cases)
    check("string", json_text(X, "$.a"), numeric_cases)


def test_json_flag_accepts_only_lowercase_true(check):
    false_cases = dict.fromkeys(
        ['{"a": "True"}', '{"a": 1}', '{"a": null}', "{}", None], False
    )
    check(
        "string",
        json_flag(json_fields(X, "a")["a"]),
        {'{"a": true}': True, '{"a": "true"}': True, **false_cases},
    )


def test_json_id_accepts_only_integers_or_digit_strings(spark):
    valid_ids = {"5": 5, "-5": -5, '"007"': 7, str(2**63 - 1): 2**63 - 1}
    invalid_ids = [
        '"-5"',
        '" 5"',
        '"5\\n"',
        "5.0",
        "-5.0",
        "5e0",
        '""',
        "true",
        "[5]",
        str(2**63),
    ]
    df = make_df(
        spark,
        "text string, x string",
        [(text, f'{{"a": {{"id": {text}}}}}') for text in [*valid_ids, *invalid_ids]],
    )
    assert (
        dict(with_json_id(df, "id", X, "a.id").select("text", "id").collect())
        == valid_ids
    )


def test_json_text_supports_array_paths(check):
    null_cases = dict.fromkeys(
        ['{"s": []}', '{"s": [{}, {"at": "b"}]}', '{"s": [{"at": "a"}]} junk']
    )
    check(
        "string",
        json_text(X, "$.s[0].at"),
        {'{"s": [{"at": "a"}, 3]}': "a", **null_cases},
    )


def test_vat_is_exact_and_rounds_half_even(check):
    check(
        money.MONEY,
        money.remove_vat(X),
        {495_000: 450_000, 1_000_000: Decimal("909090.9091"), None: None},
    )
    check(
        money.MONEY,
        money.add_vat(X),
        {"0.0005": Decimal("0.0006"), "0.0015": Decimal("0.0016")},
    )
    check(money.MONEY, money.vat(X, decimals=0), {5: 0, 15: 2, 25: 2, -15: -2})
    check(money.MONEY, money.truncate_amount(X), {"2.9999": 2, "-2.9999": -2})


def test_parse_money_accepts_only_plain_decimals(check):
    invalid_cases = dict.fromkeys(
        ["45,000,000", "#REF!", "4.5E7", "1.", "1.00000", "9" * 17, "1\n"]
    )
    check(
        "string",
        money.parse_money(X),
        {"45000000.0": 45_000_000, "-0.5": Decimal("-0.5"), **invalid_cases},
    )


def test_money_formats(check):
    check(money.MONEY, money.format_money(X, 0), {-1234567: "-1,234,567", "-0.4": "0"})
    check(
        money.MONEY,
        money.format_money(X, 2, decimal_comma=True),
        {"1234.505": "1.234,50", 0: "0,00"},
    )


def test_amounts_in_words(check):
    words = {
        0: "không",
        10: "mười",
        11: "mười một",
        15: "mười lăm",
        21: "hai mươi mốt",
        24: "hai mươi bốn",
        105: "một trăm lẻ năm",
        1_005: "một nghìn không trăm năm",
        1_500: "một nghìn năm trăm",
        1_050_000: "một triệu năm mươi nghìn",
        58_200_000: "năm mươi tám triệu hai trăm nghìn",
        172_001_500: "một trăm bảy mươi hai triệu không trăm lẻ một nghìn năm trăm",
        2_000_003_000_000: "hai nghìn tỷ ba triệu",
    }
    expected = {amount: f"{text} đồng" for amount, text in words.items()}
    check(
        "decimal(38,0)",
        amount_in_words(X),
        {**expected, **dict.fromkeys([-1, 10**15, 10**30, None])},
    )


def test_text_cells_require_plain_decimals_or_iso_dates(check):
    cell = (F.col(X), F.lit(False))
    check(
        "string",
        cells.cell_id(*cell),
        {"123.0": 123, " 007 ": 7, "1.5": None, "9" * 19: None, " ": None},
    )
    check(
        "string",
        cells.cell_money(*cell),
        {"0.00025": Decimal("0.0002"), "#REF!": None, "1E3": None, "+1": None},
    )
    date_cases = {
        "45078": None,
        "2023-06-01 23:59:59": date(2023, 6, 1),
        "2023-06-01x": None,
    }
    check("string", cells.cell_day(*cell), date_cases)
    timestamp_cases = {
        " 2023-06-01": "2023-06-01 00:00:00",
        "2023-06-01 18:00:00": "2023-06-01 18:00:00",
        "2023-06-31": None,
    }
    check(
        "string", dates.format_utc_timestamp(cells.cell_instant(*cell)), timestamp_cases
    )


def test_numeric_cells_support_serial_dates_and_scientific_notation(check):
    cell = (F.col(X), F.lit(True))
    check(
        "string",
        cells.cell_money(*cell),
        {"449999.99999999994": 450_000, "1.25E1": Decimal("12.5"), "1e30": None},
    )
    check("string", cells.cell_number(*cell), {"9.05E1": 90.5, "1E999": None})
    date_cases = {
        "45078": date(2023, 6, 1),
        "45077.999999": date(2023, 6, 1),
        "2958465": date.max,
        "20230601": None,
    }
    check("string", cells.cell_day(*cell), date_cases)
    check(
        "string",
        dates.format_utc_timestamp(cells.cell_instant(*cell)),
        {"45078.75": "2023-06-01 18:00:00", "1E300": None},
    )
