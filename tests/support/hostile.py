"""Build a copy of the sample tables with synthetic bad data injected wherever their key constraints allow."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from leadtally.sources.schemas import SCHEMAS, STATEMENT_TABLES
from tests.support.tables import read_rows, write_lake

NON_NULL_COLUMNS = {
    "line_id",
    "statement_month",
    "delivered_at",
    "telco",
    "sheet",
    "loan_id",
    "log_id",
    "kind",
}
PRIMARY_KEYS = {
    "leads": "lead_id",
    "applications": "application_id",
    "gateway_requests": "request_id",
}

# Simulate data skew: in each of these columns, about a third of the rows get the same value.
HOT_KEY_VALUES = {
    "phone_number": "9998000000000",
    "lead_phone_number": "9998000000000",
    "national_id": "000000000007",
    "contract_no": "0007",
    "cif": "7",
    "lead_unique_token": "shared",
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "unknown",
    "TOTAL",
    'a "quoted",\r\nline ',
    "ĐÀ NẴNG",
    "%_",
    "\\",
    "0",
    "000",
]
EDGE_CASE_AMOUNTS = [
    Decimal(text)
    for text in ("0", "-1250000.5", "0.0001", "0.001", "2.5", "987654321098765.4321")
]
EDGE_CASES_BY_TYPE = {
    str: EDGE_CASE_STRINGS,
    int: [0, -1, 2, 650, 2**31 - 1],
    float: [
        float("nan"),
        float("inf"),
        float("-inf"),
        90.5,
        90.6,
        60.9,
        61.0,
        -3.0,
        1e300,
    ],
    Decimal: EDGE_CASE_AMOUNTS,
    date: [date(2024, 2, 29), date(1999, 12, 31), date(2023, 1, 31)],
    datetime: [
        datetime(2023, 5, 31, 23, 59, 59, 999999, timezone.utc),
        datetime(2023, 6, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc),
    ],
}
EDGE_CASES_BY_COLUMN = {
    "other": [
        '{"id_card_number": "000000000007", "sender": "web"}',
        '{"id_card_number": "7"}',
        '{"id_card_number": 7, "sender": true, "recycled": "true"}',
        '{"id_card_number": "", "recycled": 1, "channel": "sms"}',
        '{"sender": "web"} trailing',
        '{"sender": "web"}, "x": 1',
        '{"sender": "web"}}] junk',
        '{"sender": "web"',
        '[{"sender": "web"}]',
        "{'sender': 'web'}",
        "null",
    ],
    "result_data": [
        '{"id": -5}',
        '{"id": "-5"}',
        '{"id": 1.0}',
        '{"id": 99999999999999999999}',
        '{"id": " 1"}',
    ],
    "offer_result": [
        '{"other": {"lead_id": 0}}',
        '{"other": {"lead_id": -7}}',
        '{"other": "{\\"lead_id\\": 1}"}',
    ],
    "downstream_param": [
        '{"lead_id": 0}',
        '{"lead_id": -7}',
        '{"lead_id": "007"}',
        '{"lead_id": [1]}',
    ],
    "state_info": [
        '{"state_track": [{"at": 5}, 3]}',
        '{"state_track": {"at": "x"}}',
        '{"state_track": [null]}',
    ],
    "dist_date": [
        "2023-02-30",
        "2023-6-1",
        "0000-01-01",
        "2023-06-01T10",
        "\t2023-06-01",
    ],
    "disb_amt": [
        "43000000",
        "43000000.0001",
        "65000000",
        "-5",
        "1.",
        ".5",
        "1.00000",
        "1\n",
        "9" * 16,
        "9" * 17,
    ],
    "score_band": ["CC", "B06"],
    "sheet": ["Loan", "other"],
    "telco": ["opal", "Jade"],
}
EDGE_CASE_RULES = [
    (1, "lead_source", "reg_id", "equals", "1", "Unknown field"),
    (2, "lead_source", "utm_source", "regex", ".*", "Unknown kind"),
    (3, "lead_source", "utm_campaign", "contains", '"quoted"', None),
    (4, "phone_prefix", "anything", "equals", "000", None),
    (5, "phone_prefix", "phone_number", "prefix", "014", "9993"),
    (6, "product_route", "product_name", "equals", "LG47", None),
    (7, "product_route", "product_name", "equals", "LG60", "new/route: 50%"),
    (8, "product_route", "product_name", "equals", "", ""),
]


def write_corrupted_lake(sample_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Write a corrupted copy of the sample tables to ``output_dir``."""
    rng = random.Random(seed)
    tables = {name: read_rows(sample_dir, name) for name in SCHEMAS}
    tables["leads"] = list({lead["lead_id"]: lead for lead in tables["leads"]}.values())
    for name in sorted(set(tables) - {"vendor_files", "lender_files", "rule_book"}):
        for row in tables[name]:
            _corrupt_row(row, PRIMARY_KEYS.get(name), tables[name], rng)

    for name in STATEMENT_TABLES:
        lines = tables[name]
        for line in lines:
            if line["statement_month"].month in (3, 4, 5) and rng.random() < 0.2:
                line["statement_month"] += timedelta(days=14)
        lines += [
            {**line, "line_id": -line["line_id"]} for line in rng.sample(lines, 8)
        ]
    tables["leads"] += rng.sample(tables["leads"], 30) + [tables["leads"][5]] * 400
    tables["cards"] += rng.sample(tables["cards"], 10)
    tables["cards"] += [
        {**card, "card_no": "tied"} for card in rng.sample(tables["cards"], 10)
    ]
    tables["rule_book"] += EDGE_CASE_RULES
    return write_lake(output_dir, **tables)


def _corrupt_row(
    row: dict, primary_key: str | None, table: list[dict], rng: random.Random
) -> None:
    for column, value in row.items():
        draw = rng.random()
        if column in EDGE_CASES_BY_COLUMN and draw < 0.1:
            row[column] = rng.choice(EDGE_CASES_BY_COLUMN[column])
        elif column in NON_NULL_COLUMNS or column == primary_key:
            continue
        elif column in HOT_KEY_VALUES and draw < 0.33:
            row[column] = HOT_KEY_VALUES[column]
        elif draw > 0.96:
            row[column] = None
        elif draw > 0.92 and type(value) in EDGE_CASES_BY_TYPE:
            row[column] = rng.choice(EDGE_CASES_BY_TYPE[type(value)])
        elif draw > 0.88:
            row[column] = rng.choice(table)[column]
