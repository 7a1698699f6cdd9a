"""Test the append-only history table: overlapping loads, interrupted writes, compaction and file pruning."""

from pathlib import Path

from leadtally.sources import history as history_module
from leadtally.sources.history import HistoryTable
from tests.support.landings import stopping_at
from tests.support.tables import read_data_files, make_df, values


def open_history(spark, path):
    return HistoryTable(
        spark, str(path), "month int, k bigint, load_no int", ["month", "k"]
    )


def make_month_df(spark, month, size=10):
    return spark.range(size).selectExpr(f"{month} AS month", "id AS k")


def test_history_ignores_and_rewrites_uncommitted_load(spark, tmp_path, configure):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    history = HistoryTable(
        spark, str(tmp_path / "history"), "k int, load_no int", ["k"]
    )
    assert history.append(make_df(spark, "k int", [(1,), (1,)])) == (1, 2, 0)
    incoming_df = make_df(spark, "k int", [(1,), (2,), (2,)])
    history.append(incoming_df)
    (tmp_path / "history" / "load=2" / "_SUCCESS").unlink()
    first_load_files = read_data_files(tmp_path / "history" / "load=1")

    assert values(history.read(), "k") == [1, 1]
    assert history.append(incoming_df) == (2, 2, 1)
    assert history.append(incoming_df) == (3, 0, 3)
    assert values(history.read(), "k", "load_no") == [(1, 1), (1, 1), (2, 2), (2, 2)]
    assert read_data_files(tmp_path / "history" / "load=1") == first_load_files


def test_compaction_sizes_files_by_row_count_and_append_prunes_by_key_range(
    spark, tmp_path, monkeypatch
):
    history = open_history(spark, tmp_path)
    for month in range(8):
        history.append(make_month_df(spark, month))
        history.compact(min_loads=2, rows_per_file=50)
    assert len(history.read().inputFiles()) == 2
    assert len(read_data_files(tmp_path)) == 2 + 1

    scanned_file_counts = []
    original_flag_present = history_module.flag_present

    def spy_flag_present(incoming_df, existing_df, *args):
        scanned_file_counts.append(len(existing_df.inputFiles()))
        return original_flag_present(incoming_df, existing_df, *args)

    monkeypatch.setattr(history_module, "flag_present", spy_flag_present)
    assert open_history(spark, tmp_path).append(make_month_df(spark, 1, size=12)) == (
        9,
        2,
        10,
    )
    assert scanned_file_counts == [1]
    expected = [(month, k, month + 1) for month in range(8) for k in range(10)] + [
        (1, 10, 9),
        (1, 11, 9),
    ]
    assert values(history.read(), "month", "k", "load_no") == sorted(expected)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    edge_cases_df = make_df(
        spark, "month int, k bigint", [(1, None), (None, 1), (2, 5), (2, 5)]
    )
    for incoming_df in (make_month_df(spark, 1), edge_cases_df, edge_cases_df.limit(0)):
        open_history(spark, tmp_path).append(incoming_df)
    expected = values(open_history(spark, tmp_path).read(), "month", "k", "load_no")

    for failure_point in ("sorted/", "index/"):
        with stopping_at(failure_point):
            open_history(spark, tmp_path).compact(min_loads=1)
        assert (
            values(open_history(spark, tmp_path).read(), "month", "k", "load_no")
            == expected
        )

    history = open_history(spark, tmp_path)
    history.compact(min_loads=1)
    expired_paths = [
        str(Path(path).relative_to(tmp_path)) for path in history.expired()
    ]
    assert expired_paths == ["load=1", "load=2", "load=3", "sorted/batch=1"]
    assert {Path(file).parent.name for file in history.read().inputFiles()} == {
        "batch=2"
    }
    assert values(history.read(), "month", "k", "load_no") == expected
    assert history.append(make_month_df(spark, 2)) == (4, 9, 1)
