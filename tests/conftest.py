"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leadtally.session import build_session
from tests.support.hostile import write_corrupted_lake
from tests.support.tables import Rows, write_lake


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    """Provide a session with task retries and a time zone far from UTC, to expose time zone dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the directory of the sample tables with about ten thousand leads."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small, heavily corrupted copy of the sample tables and return its directory."""
    return write_corrupted_lake(
        str(data_root / "sf0.001"), tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write all input tables with no rows and return their directory."""
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_lake(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows for each input table to a new directory."""
    lake_ids = count()

    def create_lake(**tables: Rows) -> str:
        return write_lake(tmp_path / f"lake{next(lake_ids)}", **tables)

    return create_lake
