"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from storecast.models.family import History, cached_history
from storecast.queries.chain import RetailChain
from storecast.sources.workspace import Workspace
from tests import samples


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Local Spark session with a large UTC offset, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> RetailChain:
    """Small raw tables covering data quality edge cases."""
    return RetailChain(
        spark,
        samples.write_tables(
            tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
        ),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> RetailChain:
    """Empty raw tables."""
    return RetailChain(spark, samples.write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def planted(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> RetailChain:
    """Synthetic raw tables with known weekly seasonality and promotion effect, plus some hard-to-model stores."""
    return RetailChain(
        spark,
        samples.write_tables(
            tmp_path_factory.mktemp("planted"), **samples.make_synthetic_tables()
        ),
    )


@pytest.fixture(scope="session")
def history(planted: RetailChain) -> Iterator[History]:
    with cached_history(
        planted.panel(), planted.stores(), samples.FAST_SETTINGS
    ) as cached:
        yield cached
