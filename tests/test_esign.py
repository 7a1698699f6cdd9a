"""Check e-signature reconciliation against expected counts computed in plain Python."""

from collections import Counter
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest

from leadtally.definitions import build_definition_sql
from leadtally.plans.esign.comparison import (
    esign_duplicate_asymmetry,
    esign_gaps_by_month,
    recon_esign,
)
from leadtally.plans.esign.vendor import ingest_vendor_workbooks
from tests.support.tables import read_csv_lines, read_rows, run_sql, values, write_lake
from tests.support.workbooks import make_workbook


@pytest.fixture(scope="module")
def handmade_dir(tmp_path_factory):
    """Build a lake with duplicates on each side, null phones, a signing before the start date and an empty latest month."""
    phones = ["both", "ours twice", "expired", None, "too early"]
    events = [
        (application_id, "signed", "2023-06-01")
        for application_id in (0, 1, 1, 3, 3, 9)
    ]
    events += [(2, "expired", "2023-06-01"), (4, "signed", "2023-05-19 23:59:59")]
    vendor_phones = {
        "05": ["ours twice"],
        "06": ["both", "both", "expired", "too early", " both", None],
        "07": [],
    }
    sheets = {
        month: [
            ["Phone Number", "Last Time Signing"],
            *([phone, f"2023-{month}-09"] for phone in vendor_phones[month]),
        ]
        for month in vendor_phones
    }
    return write_lake(
        tmp_path_factory.mktemp("handmade"),
        applications=[
            {
                "application_id": n,
                "lead_unique_token": str(n),
                "lead_phone_number": phone,
                "lead_client_code": "elm",
            }
            for n, phone in enumerate(phones)
        ],
        application_log=[
            {
                "log_id": n,
                "kind": "esign",
                "application_id": application_id,
                "status": status,
                "created_at": created_at,
            }
            for n, (application_id, status, created_at) in enumerate(events)
        ],
        vendor_files=[
            (
                f"esign_2023-{month}_1.xlsx",
                "2023-09-01",
                make_workbook({"S": sheets[month]}),
            )
            for month in sheets
        ],
    )


@pytest.fixture(scope="module", params=["handmade_dir", "sample_dir", "hostile_dir"])
def sides(spark, request):
    data_dir = request.getfixturevalue(request.param)
    applications = read_rows(data_dir, "applications")
    lender_applications = (
        row for row in applications if row["lead_client_code"] == "elm"
    )
    phone_by_application = {
        row["application_id"]: row["lead_phone_number"] for row in lender_applications
    }
    start_time = datetime(2023, 5, 20, tzinfo=timezone.utc)
    signing_counts = Counter(
        (phone_by_application.get(row["application_id"]), row["status"])
        for row in read_rows(data_dir, "application_log")
        if row["kind"] == "esign"
        and row["created_at"]
        and row["created_at"] >= start_time
    )
    vendor_rows = ingest_vendor_workbooks(spark, data_dir).toArrow().to_pylist()
    latest_month = max(row["file_month"] for row in vendor_rows)
    return SimpleNamespace(
        data_dir=data_dir,
        applicants={row["lead_phone_number"] for row in applications},
        signings=signing_counts,
        register=run_sql(build_definition_sql("esign_register"), data_dir).to_pylist(),
        vendor=vendor_rows,
        newest=[row for row in vendor_rows if row["file_month"] == latest_month],
        earlier={
            row["phone_number"]
            for row in vendor_rows
            if row["file_month"] < latest_month
        },
    )


def count_phones(rows):
    return Counter(
        row["phone_number"] for row in rows if row["phone_number"] is not None
    )


def test_reports_unmatched_phones_with_diagnostic_flags(spark, sides, tmp_path):
    expected = []
    internal_rows = sides.register
    vendor_rows = sides.newest
    for side, side_rows, other_rows in (
        ("ours_only", internal_rows, vendor_rows),
        ("vendor_only", vendor_rows, internal_rows),
    ):
        for phone in count_phones(side_rows).keys() - count_phones(other_rows).keys():
            months = [
                row["signed_month"] for row in side_rows if row["phone_number"] == phone
            ]
            flags = (
                phone in sides.earlier,
                phone in sides.applicants,
                (phone, "expired") in sides.signings,
            )
            expected.append(
                (
                    phone,
                    side,
                    len(months),
                    min(filter(None, months), default=None),
                    *flags,
                )
            )

    actual_df = recon_esign(spark, sides.data_dir, str(tmp_path))
    assert values(actual_df, *actual_df.columns) == sorted(expected)
    null_phone_count = sum(row["phone_number"] is None for row in sides.vendor)
    assert (
        len(read_csv_lines(tmp_path / "esign" / "vendor_rows_without_phone"))
        == 1 + null_phone_count
    )


def test_gaps_by_month(spark, sides):
    expected = []
    for month in {row["signed_month"] for row in sides.register} | {
        row["file_month"] for row in sides.vendor
    }:
        internal_rows = [row for row in sides.register if row["signed_month"] == month]
        vendor_rows = [row for row in sides.vendor if row["file_month"] == month]
        matched_phones = (
            count_phones(internal_rows).keys() & count_phones(vendor_rows).keys()
        )
        unmatched_counts = (
            sum(row["phone_number"] not in matched_phones for row in side_rows)
            for side_rows in (internal_rows, vendor_rows)
        )
        expected.append(
            (
                month,
                len(internal_rows),
                len(vendor_rows),
                *unmatched_counts,
                len(matched_phones),
            )
        )
    actual_df = esign_gaps_by_month(spark, sides.data_dir)
    assert values(actual_df, *actual_df.columns) == sorted(expected)


def test_reports_phones_duplicated_on_only_one_side(spark, sides):
    internal_counts = Counter(
        {
            phone: n
            for (phone, status), n in sides.signings.items()
            if status == "signed"
        }
    )
    vendor_counts = count_phones(sides.newest)
    expected = [
        (
            phone,
            "ours" if internal_counts[phone] > 1 else "vendor",
            internal_counts[phone],
            vendor_counts[phone],
        )
        for phone in (internal_counts.keys() | vendor_counts.keys()) - {None}
        if (internal_counts[phone] > 1) != (vendor_counts[phone] > 1)
    ]
    actual_df = esign_duplicate_asymmetry(spark, sides.data_dir)
    assert values(actual_df, *actual_df.columns) == sorted(expected)
