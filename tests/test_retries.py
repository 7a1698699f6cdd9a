"""Tests that results and counts stay correct when tasks fail midway and are retried, as on executor loss."""

from pyspark import TaskContext

from leadtally.operators.statements import number_rows
from leadtally.sources.history import HistoryTable
from leadtally.sources.reports import Report, publish_months, scan_months
from tests.support.tables import values

ROW_COUNT = 2000


def make_flaky_df(spark):
    """Return a DataFrame whose tasks each emit some rows and then fail on their first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise InterruptedError
            yield batch

    df = spark.range(0, ROW_COUNT, 1, 2).selectExpr("id", "'2023-06' AS billing_month")
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_row_numbers_have_no_gaps_or_duplicates(spark):
    numbered_df = number_rows(make_flaky_df(spark), ["billing_month"], ["id"])
    assert values(numbered_df, "id", "row_no") == [(n, n + 1) for n in range(ROW_COUNT)]


def test_rows_are_published_and_counted_exactly_once(spark, tmp_path):
    report = Report(make_flaky_df(spark), "billing_month", hidden=["billing_month"])
    assert publish_months({"report": report}, str(tmp_path), ["2023-06"]) == {
        "report": ROW_COUNT
    }
    assert values(
        scan_months(spark, str(tmp_path / "report"), "id bigint"), "id"
    ) == list(range(ROW_COUNT))


def test_rows_are_appended_to_history_exactly_once(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), "id bigint, load_no int", ["id"])
    assert history.append(make_flaky_df(spark)) == (1, ROW_COUNT, 0)
    assert values(history.read(), "id") == list(range(ROW_COUNT))
