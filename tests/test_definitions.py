"""Check each query against its reference SQL definition on sample, corrupted and empty tables."""

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrameWriter

from leadtally.catalog import JOBS
from leadtally.definitions import build_definition_sql, find_definition_files
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_table, run_sql

JOBS_WITH_SQL = [name for name in JOBS if name in find_definition_files()]


class JobResult(NamedTuple):
    plans: list[str]
    table: pa.Table


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a single small query uses few cores.

    Each case captures the physical plans of its intermediate Parquet writes and its final result.
    """
    write_plans = defaultdict(list)
    original_write_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        write_plans[spark.sparkContext.getLocalProperty("case")].append(
            get_physical_plan(writer._df)
        )
        original_write_parquet(writer, *args, **kwargs)

    @inheritable_thread_target(spark)
    def run_job(name: str, data_dir: str) -> JobResult:
        spark.sparkContext.setLocalProperty("case", name + data_dir)
        result_df = JOBS[name](spark, data_dir)
        return JobResult(
            [*write_plans[name + data_dir], get_physical_plan(result_df)],
            result_df.toArrow(),
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["name"], params["tables"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield {
            (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, tables):
    actual = results[name, tables].result().table
    assert_same_table(
        actual, run_sql(build_definition_sql(name), request.getfixturevalue(tables))
    )
    assert actual.num_rows or tables != "sample_dir"


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result().table.num_rows == 0


@pytest.mark.parametrize("tables", ["sample_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    results, name, tables
):
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
        "EvalPython",
    ):
        assert not any(
            operator in plan for plan in results[name, tables].result().plans
        )
