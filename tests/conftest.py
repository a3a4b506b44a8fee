"""Shared fixtures for the Spark session and shop datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmart.session import build_session
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to catch unintended conversions of the source's local timestamps.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("reelmart tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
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
def samples() -> Path:
    """The folder that holds the sample shops sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def make_shop(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a shop dataset to a new directory and returns its path.

    Tables that are not provided are written empty.
    """
    return lambda **tables: shops.write_shop(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="session")
def corner_shop(make_shop: Callable[..., str]) -> str:
    return make_shop(**shops.make_minimal_shop())


@pytest.fixture(scope="session")
def awkward_shop(make_shop: Callable[..., str]) -> str:
    return make_shop(**shops.awkward_shop(seed=1))


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")
