"""Shared Spark session and sample data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from beatbook.feeds import ARREST, CRIME, ERAS
from tests.awkward import write_fuzzed_tables
from tests.rows import arrest, crime, write_csv


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with daylight saving, which must not affect results.

    Artifact isolation is disabled so that derived sessions share their compiled code.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.driver.memory", "6g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic sample dataset with about 15,000 crimes."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a 10x larger sample, for estimates and models that need more rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a fuzzed dataset of skewed and corrupted rows and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    write_fuzzed_tables(folder)
    return str(folder)


@pytest.fixture
def downloads(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write four single-row CSV downloads: report 1 in the archives and 2 in the current files."""
    folder = tmp_path_factory.mktemp("downloads")
    for report_id, era in enumerate(ERAS, start=1):
        write_csv(folder / f"crime_{era}.csv", CRIME, [crime(report_id)])
        write_csv(folder / f"arrest_{era}.csv", ARREST, [arrest(report_id)])
    return folder
