"""Tests for correcting quarantined cells. The workbooks and their errors are synthetic."""

from datetime import date

import pytest

from leadtally.errors import InputError
from leadtally.functions.dates import format_utc_timestamp
from leadtally.operators.deliveries import get_latest_delivery_lines
from leadtally.plans.intake.corrections import (
    get_correction_outcomes,
    get_rejected_cells,
    replay_corrections,
)
from leadtally.plans.intake.loads import StatementStore
from leadtally.sources.schemas import CORRECTION_SCHEMA
from tests.support.landings import (
    LOAN_HEADER,
    VERDICT_HEADER,
    make_claims_workbook,
    make_landing_df,
    stopping_at,
)
from tests.support.tables import read_data_files, make_df, values
from tests.support.workbooks import make_workbook

JUNE = "alder_2023-06_20230705T000000_1.xlsx"
JUNE_AGAIN = "alder_2023-06_20230720T000000_1.xlsx"
JADE_FILE_NAME = "birch-jade_2023-06_20230705T000000_1.xlsx"


def corrections(spark, *cells, file_name=JUNE, sheet_name="Loans"):
    return make_df(
        spark, CORRECTION_SCHEMA, [(file_name, sheet_name, *cell) for cell in cells]
    )


def test_line_is_loaded_exactly_once_after_all_rejected_cells_are_corrected(
    spark, tmp_path
):
    store = StatementStore(spark, str(tmp_path))
    lines = [[1], [2, "03/06/2023", "C2", None, "1,000"], [3, " "], ["x"], ["y"]]
    store.load(make_landing_df(spark, {JUNE: make_claims_workbook(*lines)}))
    initial_files = read_data_files(tmp_path / "commission_claims.parquet")

    first_batch_df = corrections(
        spark,
        (3, "sent_date", "2023-06-03"),
        (3, "sent_date", "2023-06-03"),
        (3, "sent_date", "2023-06-31"),
        (4, "sent_date", ""),
        (5, "lead_id", "5"),
        (5, "lead_id", "6"),
        (6, "lead_id", "6.5"),
        (2, "lead_id", "9"),
        (3, "contract_no", "other"),
        (None, None, None),
    )
    replay_corrections(store, first_batch_df)
    assert values(store.corrections(), "row_no", "value", "raw_cell", "outcome") == [
        (2, "9", None, "no_rejected_cell"),
        (3, "2023-06-03", "03/06/2023", "applied"),
        (3, "2023-06-31", "03/06/2023", "unreadable"),
        (3, "other", None, "no_rejected_cell"),
        (4, None, " ", "applied"),
        (5, "5", "x", "conflicting"),
        (5, "6", "x", "conflicting"),
        (6, "6.5", "y", "unreadable"),
        (None, None, None, "no_rejected_cell"),
    ]
    assert values(get_rejected_cells(store), "row_no", "raw_cell") == [
        (3, "1,000"),
        (5, "x"),
        (6, "y"),
    ]

    second_batch_df = corrections(
        spark,
        (3, "loan_amount", "1000"),
        (5, "lead_id", "5"),
        (4, "sent_date", "2023-01-01"),
    )
    with stopping_at("manifest"):
        replay_corrections(store, second_batch_df)
    assert values(
        StatementStore(spark, str(tmp_path)).lines("commission_claims"), "lead_id"
    ) == [1, 3]
    replay_corrections(store, second_batch_df)
    files_before_rerun = read_data_files(tmp_path)
    replay_corrections(store, first_batch_df.union(second_batch_df))

    assert read_data_files(tmp_path) == files_before_rerun
    assert (
        initial_files.items()
        <= read_data_files(tmp_path / "commission_claims.parquet").items()
    )
    assert values(store.corrections().filter("load_no = 3"), "outcome") == [
        "already_corrected",
        "applied",
        "applied",
    ]
    assert values(
        store.lake["commission_claims"],
        "line_id",
        "lead_id",
        "sent_date",
        "contract_no",
        "loan_amount",
    ) == [
        (1, 1, None, None, None),
        (2, 3, None, None, None),
        (3, 2, date(2023, 6, 3), "C2", 1000),
        (4, 5, None, None, None),
    ]
    assert values(
        get_correction_outcomes(store),
        "row_no",
        "status",
        "stored_copies",
        "corrected",
        "bad_columns",
    ) == [
        (3, "loaded", 1, 2, None),
        (4, "loaded", 1, 1, None),
        (5, "loaded", 1, 1, None),
        (6, "rejected", 0, 0, "lead_id"),
    ]


def test_early_correction_applies_on_replay_without_restoring_superseded_delivery(
    spark, tmp_path
):
    store = StatementStore(spark, str(tmp_path))
    disbursement_correction_df = corrections(
        spark,
        (2, "disburse_date", "2023-06-03"),
        file_name=JADE_FILE_NAME,
        sheet_name="Loans_jade",
    )
    corrections_df = corrections(spark, (2, "lead_id", "1")).union(
        disbursement_correction_df
    )
    replay_corrections(store, corrections_df)

    sheets = {
        "Leads_jade": [VERDICT_HEADER],
        "Loans_jade": [LOAN_HEADER, [4, None, 1, 1, "03/06/2023"]],
    }
    store.load(
        make_landing_df(
            spark,
            {
                JUNE: make_claims_workbook(["one"]),
                JUNE_AGAIN: make_claims_workbook([2]),
                JADE_FILE_NAME: make_workbook(sheets),
            },
        )
    )
    replay_corrections(store, corrections_df)

    assert values(store.lake["commission_claims"], "lead_id") == [1, 2, None]
    assert values(
        get_latest_delivery_lines(store.lake["commission_claims"]), "lead_id"
    ) == [2]
    loans_df = (
        store.lake["channel_claims"]
        .filter("lead_id = 4")
        .withColumn("at", format_utc_timestamp("disburse_date"))
    )
    assert values(loans_df, "telco", "at") == [("jade", "2023-06-03 00:00:00")]


def test_corrections_missing_value_column_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="lack value"):
        replay_corrections(
            StatementStore(spark, str(tmp_path)), corrections(spark).drop("value")
        )
