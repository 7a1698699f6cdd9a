"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadtally.errors import InputError
from leadtally.folders import Folder
from leadtally.session import unless_configured

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]

_STEP_STAGING_FOLDERS: ContextVar[list[Folder]] = ContextVar("staged_by_step")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is accessible to all executors for the lifetime of the Spark application."""
    return _create_temp_folder(spark, purpose).path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch folder for a trial run if it is ``None``."""
    return create_scratch_folder(spark, "trial") if out_dir is None else str(out_dir)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back.

    This truncates the lineage of a result used by several outputs. Unlike a cache, it survives executor loss, and each
    reader scans only the columns it needs.
    """
    folder = _create_temp_folder(rows.sparkSession, "stage")
    _STEP_STAGING_FOLDERS.get([]).append(folder)
    return _materialize(rows, folder.path)


def run_staged_steps(rows: DataFrame, steps: Iterable[Stage]) -> DataFrame:
    """Apply each step to the materialized result of the previous one, and return the final result.

    Once a step's result is materialized, the previous result and the step's intermediate staged tables are deleted.
    Storage use therefore scales with the largest step rather than the sum of all steps. A step must not retain a staged
    table for later use.
    """
    previous_folders: list[Folder] = []
    for step in steps:
        token = _STEP_STAGING_FOLDERS.set(step_folders := [])
        try:
            rows = stage(step(rows))
        finally:
            _STEP_STAGING_FOLDERS.reset(token)
        for folder in previous_folders + step_folders[:-1]:
            folder.discard()
        previous_folders = step_folders[-1:]
    return rows


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a variant of :func:`stage` for large intermediate results, which are deleted when the context exits.

    Within the context, shuffle files are cleaned up as soon as each action completes. Any result needed afterwards must
    be materialized with :func:`stage` before the context exits.
    """
    folders: list[Folder] = []

    def stage_intermediate(rows: DataFrame) -> DataFrame:
        folder = _create_temp_folder(spark, "stage")
        folders.append(folder)
        return _materialize(rows, folder.path)

    try:
        with unless_configured(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
            yield stage_intermediate
    finally:
        for folder in folders:
            folder.discard()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local mode, which runs on one machine, falls back to the system temp folder."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _create_temp_folder(spark: SparkSession, purpose: str) -> Folder:
    folder = Folder(spark, f"{shared_folder(spark)}/leadtally-{purpose}-{uuid4().hex}")
    folder.create_temporary()
    return folder


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
