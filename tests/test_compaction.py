"""Tests for small-file compaction across loads. All workbooks are synthetic."""

from leadtally.plans.intake.loads import StatementStore
from leadtally.sources.manifest import Snapshot
from tests.support.landings import make_claims_workbook, make_landing_df, stopping_at
from tests.support.tables import make_df, values

CLAIMS = "commission_claims"
VERDICTS = "lead_feedback"


def test_compaction_merges_only_small_segments_and_loses_no_data_if_interrupted(
    spark, tmp_path
):
    def get_snapshot(load_no=None):
        return Snapshot.of(spark, str(tmp_path), load_no)

    def make_lines_df(table, *line_ids):
        return make_df(
            spark,
            table,
            [
                {"line_id": n, "statement_month": f"2023-0{5 + n % 2}-01"}
                for n in line_ids
            ],
        )

    get_snapshot().commit(
        {CLAIMS: make_lines_df(CLAIMS, 1, 2, 3), VERDICTS: make_lines_df(VERDICTS, 1)}
    )
    get_snapshot().commit(
        {CLAIMS: make_lines_df(CLAIMS, 4, 5), VERDICTS: make_lines_df(VERDICTS)}
    )
    get_snapshot().commit({CLAIMS: make_lines_df(CLAIMS, 6)})
    for failing_dir in (f"{CLAIMS}.parquet", "manifest"):
        with stopping_at(failing_dir):
            get_snapshot().compact(full_rows=3)
        assert get_snapshot().load == 3
    for _ in range(2):
        get_snapshot().compact(full_rows=3)

    non_empty_segments = sorted(
        segment[:3] for segment in get_snapshot().shares if segment.rows
    )
    assert non_empty_segments == [(CLAIMS, 1, 3), (CLAIMS, 4, 3), (VERDICTS, 1, 1)]
    assert (
        values(get_snapshot().read(CLAIMS), "line_id")
        == values(get_snapshot(3).read(CLAIMS), "line_id")
        == [1, 2, 3, 4, 5, 6]
    )
    may_df = get_snapshot().read(CLAIMS, ["2023-05"])
    assert values(may_df, "line_id") == [2, 4, 6] and len(may_df.inputFiles()) == 2


def test_incremental_load_continues_after_compaction(spark, tmp_path):
    files = {
        f"alder_2023-06_20230705T000000_{branch}.xlsx": make_claims_workbook(
            [branch * 10]
        )
        for branch in (1, 2, 3)
    }
    store = StatementStore(spark, str(tmp_path))
    for name in list(files)[:2]:
        store.load(make_landing_df(spark, {name: files[name]}))
    store.compact()
    assert len(store.lines(CLAIMS).inputFiles()) == len(store.files().inputFiles()) == 1

    store.load(make_landing_df(spark, files))
    assert values(store.lake[CLAIMS], "line_id", "lead_id") == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]
    assert values(store.deliveries(), "files", "lines", "status") == [(3, 3, "current")]
