from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from rxledger import Store, Tables, build_session
from tests.builders import generate_dirty_rows, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory) -> Callable[..., Tables]:
    """Return a factory that builds `Tables` from rows keyed by table name."""

    def build_tables(**rows_by_table) -> Tables:
        return Tables.from_folder(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
        )

    return build_tables


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_dirty_rows(seed=1))


@pytest.fixture(scope="session")
def messy(spark, messy_folder) -> Tables:
    return Tables.from_folder(spark, messy_folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
