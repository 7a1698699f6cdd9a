"""Tests for the streaming jobs, covering restarts and late or out-of-order data."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadtally.functions.dates import utc_day
from leadtally.sources.schemas import SCHEMAS
from leadtally.streaming import keyed_ids
from leadtally.streaming.commission import CommissionTotals
from leadtally.streaming.dropoffs import DropoffAccruals
from leadtally.streaming.job import read_file_stream, read_table_stream
from leadtally.streaming.leads import LatestLead, LeadVolume
from leadtally.streaming.vendor import VendorIngestJob
from tests.support.tables import JUNE, make_arrow_table, make_df, values
from tests.support.workbooks import make_workbook


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends a Parquet file to a table and returns its streaming DataFrame."""
    file_counter = count()

    def append_file(table_name, *rows):
        (tmp_path / table_name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            tmp_path / table_name / f"{next(file_counter)}.parquet",
        )
        return read_table_stream(
            spark, str(tmp_path / table_name), table_name, files_per_batch=1
        )

    return append_file


@pytest.fixture
def stop_after_storing(monkeypatch):
    """Provide a helper that fails a job after it writes one micro-batch, before the checkpoint commit."""

    def run_until_failure(job, *streams):
        original_store = job.store

        def store_and_fail(batch_df, number):
            original_store(batch_df, number)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(job, "store", store_and_fail)
            job.catch_up(*streams)

    return run_until_failure


def make_lead(lead_id, sent_at, **overrides):
    return {
        "lead_id": lead_id,
        "sent_at": sent_at,
        "was_sent": True,
        "bank_code": "elm",
        "phone_number": "1",
        **overrides,
    }


def test_lead_volume_deduplicates_late_arrivals(
    spark, tmp_path, land, stop_after_storing
):
    job = LeadVolume(spark, str(tmp_path / "job"))
    old_lead = make_lead(1, "2020-01-01", send_info="ok", other='{"cut": "of')
    job.catch_up(land("leads", old_lead, make_lead(2, "2023-06-01", bank_code=None)))
    stop_after_storing(
        job,
        land(
            "leads", old_lead, make_lead(3, "2020-01-01 23:59:59"), make_lead(4, None)
        ),
    )
    counts_df = job.catch_up(
        land("leads", old_lead, make_lead(5, "2020-01-01", was_sent=False))
    )
    assert values(counts_df, "sent_date", "bank_code", "leads", "forwarded") == [
        (date(2020, 1, 1), "elm", 2, 1),
        (date(2023, 6, 1), "unknown", 1, 0),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
    )


def test_older_lead_does_not_overwrite_newer_lead(
    spark, tmp_path, land, stop_after_storing
):
    job = LatestLead(spark, str(tmp_path / "job"))
    stop_after_storing(
        job,
        land(
            "leads",
            make_lead(2, "2023-06-02 01:00:00"),
            make_lead(7, "2023-07-01", phone_number=None),
        ),
    )
    latest_df = job.catch_up(
        land(
            "leads",
            make_lead(1, "2023-06-02 23:00:00", score=600),
            make_lead(9, "2023-01-01", score=700),
        )
    )
    assert values(latest_df, "lead_id", "score", "first_sent_date") == [
        (2, None, date(2023, 1, 1))
    ]


def test_commission_totals_use_latest_delivery_across_batches(
    spark, tmp_path, land, stop_after_storing
):
    def make_claim(line_id, lead_id, **overrides):
        return {
            **JUNE,
            "line_id": line_id,
            "lead_id": lead_id,
            "sent_date": "2023-05-01",
            "commission": 10,
            **overrides,
        }

    leads_df = make_df(
        spark, "leads", [make_lead(1, "2023-05-01", bank_code="alder")] * 2
    )
    job = CommissionTotals(spark, str(tmp_path / "job"), leads_df)
    stop_after_storing(
        job,
        land(
            "commission_claims",
            make_claim(1, 1),
            make_claim(2, 2),
            {**JUNE, "line_id": 3},
        ),
    )
    totals_df = job.catch_up(
        land(
            "commission_claims",
            make_claim(4, 1),
            make_claim(5, 1, delivered_at="2023-07-01"),
        )
    )
    assert values(
        totals_df, "deliveries", "lines", "matched_lines", "claimed_fee", "matched_fee"
    ) == [(2, 3, 2, 30, 20)]


def push(number, created_at="2023-03-01"):
    successful_push = {
        "kind": "push",
        "push_type": "push_app",
        "status": "success",
        "transaction_id": "tx",
    }
    return {**successful_push, "application_id": number, "created_at": created_at}


def make_card(number, **overrides):
    return {"lead_unique_token": f"t{number}", **overrides}


def make_accruals_job(spark, base_dir, token_numbers):
    """Create a DropoffAccruals job with one application per entry in token_numbers, with IDs starting at 0."""
    rows = [
        make_card(token, application_id=n, has_card_issued=1)
        for n, token in enumerate(token_numbers)
    ]
    return DropoffAccruals(
        spark, str(base_dir / "job"), make_df(spark, "applications", rows)
    )


def test_dropoff_accrues_regardless_of_arrival_order(
    spark, tmp_path, land, stop_after_storing
):
    applications = [
        {**make_card(n), "application_id": n, "has_card_issued": int(n < 4)}
        for n in (1, 2, 3, 4)
    ]
    job = DropoffAccruals(
        spark, str(tmp_path / "job"), make_df(spark, "applications", applications)
    )
    stop_after_storing(
        job,
        land("application_log", push(1), push(3), push(4)),
        land("cards", make_card(2), make_card(4)),
    )
    assert job.result().isEmpty()

    accruals_df = job.catch_up(
        land("application_log", push(2), push(1, "2023-01-01")),
        land("cards", make_card(1), make_card(1)),
    )
    assert values(
        accruals_df.withColumn("day", utc_day("first_push_at")),
        "application_id",
        "day",
        "price",
    ) == [
        (1, date(2023, 1, 1), 240_000),
        (2, date(2023, 3, 1), 240_000),
    ]


def test_updates_state_only_for_tokens_in_batch(spark, tmp_path, land):
    make_accruals_job(spark, tmp_path, range(500)).catch_up(
        land("application_log", push(7), push(8)), land("cards")
    )

    job = make_accruals_job(spark, tmp_path, range(500))
    query = job.start(
        land("application_log"),
        land("cards", make_card(7), make_card(7), make_card(9), {}),
    )
    query.awaitTermination()
    ((rows_read, (state_metrics,)),) = [
        (progress.numInputRows, progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert rows_read <= 4 and (
        state_metrics.numRowsUpdated,
        state_metrics.numRowsTotal,
    ) == (2, 500)
    assert values(job.result(), "application_id") == [7]


def test_accruals_include_tokens_over_state_limit_and_late_applications(
    spark, tmp_path, land, monkeypatch
):
    monkeypatch.setattr(keyed_ids, "MAX_IDS_IN_STATE", 2)
    cards_stream = land(
        "cards",
        *[make_card(1, smv_issued_at="2023-05-01")] * 50,
        make_card(2),
        make_card(3),
    )
    first_run = make_accruals_job(spark, tmp_path, [1, 1, 1, 2, 2, 4])
    accruals_df = first_run.catch_up(
        land("application_log", *map(push, range(9))), cards_stream
    )
    assert values(accruals_df, "application_id") == [0, 1, 2, 3, 4]
    assert values(spark.read.parquet(str(tmp_path / "job" / "tokens")), "ids") == [
        [],
        [3, 4],
        [5],
    ]

    second_run = make_accruals_job(spark, tmp_path, [1, 1, 1, 2, 2, 4, 1, 2, 3])
    accruals_df = second_run.catch_up(
        land("application_log"), land("cards", make_card(2, smv_issued_at="2023-04-01"))
    )
    may, april = date(2023, 5, 1), date(2023, 4, 1)
    first_card_dates = dict(
        values(
            accruals_df.withColumn("day", utc_day("first_card_at")),
            "application_id",
            "day",
        )
    )
    assert first_card_dates == {
        0: may,
        1: may,
        2: may,
        3: april,
        4: april,
        6: may,
        7: april,
        8: None,
    }


def test_each_workbook_is_ingested_exactly_once(spark, tmp_path, stop_after_storing):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    workbook_bytes = make_workbook(
        {"Signings": [["Phone Number", "Note"], ["1"], ["1"], [None, "no phone"]]}
    )
    job = VendorIngestJob(spark, str(tmp_path / "job"))
    (landing_dir / "esign_2023-06_1.xlsx").write_bytes(workbook_bytes)
    stop_after_storing(job, read_file_stream(spark, str(landing_dir)))

    (landing_dir / "esign_2023-06_2.xlsx").write_bytes(workbook_bytes)
    (landing_dir / "esign_2023-06_3.xlsx").write_bytes(
        make_workbook({"Signings": [["Phone Number"]]})
    )
    (landing_dir / "esign_2023-05_4.xlsx").write_bytes(workbook_bytes[:100])
    (landing_dir / "copy of esign_2023-06_1.xlsx").write_bytes(workbook_bytes)
    summary_df = job.catch_up(
        read_file_stream(spark, str(landing_dir), files_per_batch=2)
    )

    assert values(summary_df, *summary_df.columns[:-1]) == [
        ("2023-05", 1, 1, 0, 0, 0),
        ("2023-06", 3, 0, 1, 6, 1),
    ]
    assert values(job.quarantine(), "file_name", "status") == [
        ("esign_2023-05_4.xlsx", "unreadable")
    ]
    assert job.signings().count() == 6
