"""Tests for vendor workbook ingestion. The malformed files are synthetic test data."""

import pytest

from leadtally.plans.esign.vendor import (
    ingest_vendor_workbooks,
    workbook_column_profile,
)
from tests.support.tables import read_csv_lines, values
from tests.support.workbooks import make_workbook

ROWS_WITH_BANNER = [
    ["Signing desk report"],
    [],
    [
        None,
        "Địa điểm (ký)",
        " PHONE NUMBER ",
        "Last Time Signing",
        "Phone Number",
        "Unused",
    ],
    [None, "Hall", 9991234567890, "2023-06-02 10:00:00", "second column"],
    [],
    ["stray", " ", None, ""],
    [None, None, " 0123 ", "soon"],
]
RAW_XML = """
    <row><c t="inlineStr"><is><r><t>Phone </t></r><r><t>Number</t></r><rPh><t>guide</t></rPh></is></c></row>
    <row><c><v>9.9958E+12</v></c></row>
    <row r="7"><c t="str"><f>A1</f><v>007</v></c></row>
    <row><c t="inlineStr"><is><t>a_x000D_b</t></is></c></row>
"""
TRUNCATED_XML = '<row><c t="inlineStr"><is><t>Phone Number</t></is></c></row><row><c><v>1</v></c></row><row><c>'


@pytest.fixture
def vendor_lake(make_lake):
    valid_workbook = make_workbook({"Signings": [["Phone Number"], ["1"]]})
    files = {
        "esign_2023-06_1.xlsx": make_workbook(
            {"Signings": ROWS_WITH_BANNER, "Notes": [["Phone Number"], ["help line"]]}
        ),
        "esign_2023-07_2.xlsx": make_workbook({"Sheet": RAW_XML}),
        "esign_2023-08_3.xlsx": make_workbook({"Signings": [["Phone Number"]]}),
        "esign_2023-08_4.xlsx": make_workbook(
            {"Signings": [["no header"]], "Notes": [["Phone Number"], ["1"]]}
        ),
        "esign_2023-08_5.xlsx": valid_workbook[:200],
        "esign_2023-08_6.xlsx": make_workbook({"Signings": TRUNCATED_XML}),
        "copy of esign_2023-06_1.xlsx": valid_workbook,
        "esign_2023-06_1.XLSX": valid_workbook,
    }
    return make_lake(
        vendor_files=[(name, "2023-09-01", content) for name, content in files.items()]
    )


def test_extracts_vendor_rows_regardless_of_sheet_layout(spark, vendor_lake, tmp_path):
    signings_df = ingest_vendor_workbooks(spark, vendor_lake, str(tmp_path))
    assert values(
        signings_df,
        "file_month",
        "row_no",
        "phone_number",
        "last_time_signing",
        "signed_month",
    ) == [
        ("2023-06", 4, "9991234567890", "2023-06-02 10:00:00", "2023-06"),
        ("2023-06", 6, None, None, None),
        ("2023-06", 7, " 0123 ", "soon", "soon"),
        ("2023-07", 2, "9995800000000", None, None),
        ("2023-07", 7, "007", None, None),
        ("2023-07", 8, "a\rb", None, None),
    ]


def test_invalid_vendor_files_are_quarantined_and_rerun_is_idempotent(
    spark, vendor_lake, tmp_path
):
    for _ in range(2):
        ingest_vendor_workbooks(spark, vendor_lake, str(tmp_path))
    output_dir = tmp_path / "esign"
    quarantine_df = spark.read.csv(str(output_dir / "quarantined_files"), header=True)
    assert values(quarantine_df, "file_name", "status") == [
        ("esign_2023-08_4.xlsx", "no_header"),
        ("esign_2023-08_5.xlsx", "unreadable"),
        ("esign_2023-08_6.xlsx", "unreadable"),
    ]
    assert len(read_csv_lines(output_dir / "ignored_files")) == 1 + 2
    assert spark.read.parquet(str(output_dir / "vendor_signings")).count() == 6


def test_ingests_from_landing_directory_instead_of_table(spark, tmp_path):
    landing_dir = tmp_path / "vendor_files" / "desk 1"
    landing_dir.mkdir(parents=True)
    (landing_dir / "esign_2023-06_1.xlsx").write_bytes(
        make_workbook({"Signings": [["Phone Number"], ["007"]]})
    )
    assert values(
        ingest_vendor_workbooks(spark, str(tmp_path)), "file_month", "phone_number"
    ) == [("2023-06", "007")]


def test_profile_lists_non_empty_columns_with_headers(spark, vendor_lake):
    profile_df = workbook_column_profile(spark, vendor_lake)
    assert values(
        profile_df,
        "file_name",
        "column_no",
        "raw_name",
        "clean_name",
        "filled",
        "data_rows",
    ) == [
        ("esign_2023-06_1.xlsx", 2, "Địa điểm (ký)", "dia_diem_ky", 2, 3),
        ("esign_2023-06_1.xlsx", 3, " PHONE NUMBER ", "phone_number", 2, 3),
        ("esign_2023-06_1.xlsx", 4, "Last Time Signing", "last_time_signing", 2, 3),
        ("esign_2023-06_1.xlsx", 5, "Phone Number", "phone_number", 1, 3),
        ("esign_2023-07_2.xlsx", 1, "Phone Number", "phone_number", 3, 3),
    ]
