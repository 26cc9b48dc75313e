"""Shared pytest fixtures."""

import os
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from reelmark import Lake, build_session
from reelmark.runtime.session import local_frame
from tests.odd_tables import generate_edge_case_tables, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001,made-up-1",
        help="the tables to compare every query on: folders in TEST_DATA_DIR, made-up-<seed>, "
        "no-ledger or empty, separated by commas",
    )


@pytest.fixture(scope="session")
def spark_settings(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        # Tests are too short to benefit from the optimising JIT compiler.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Dderby.stream.error.file={spark_dir}/derby.log",
    ]
    return {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.sql.shuffle.partitions": "8",
        # The DST transition on 1998-04-05 exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": f"{spark_dir}/warehouse",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }


@pytest.fixture(scope="module")
def spark(spark_settings: dict[str, str]) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(spark_settings)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, f"{tmp_path}/lake")


@pytest.fixture(scope="session")
def table_folder(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Resolve a ``--tables`` name to its input directory, generating the tables if needed."""

    @cache
    def resolve_table_dir(name: str) -> str:
        if name == "empty":
            return write_tables(tmp_path_factory.mktemp(name), {})
        if name == "no-ledger":
            return write_tables(
                tmp_path_factory.mktemp(name),
                generate_edge_case_tables(0) | {"load_ledger": []},
            )
        if name.startswith("made-up-"):
            seed = int(name.removeprefix("made-up-"))
            return write_tables(
                tmp_path_factory.mktemp(name), generate_edge_case_tables(seed)
            )
        return f"{os.environ['TEST_DATA_DIR']}/{name}"

    return resolve_table_dir
