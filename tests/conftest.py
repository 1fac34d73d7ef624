"""Shared fixtures for the Spark session and landing directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterlake.lake import Lake
from meterlake.session import build_session
from meterlake.storage import scratch
from tests import awkward, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    scratch.release(session)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Create an empty lake at an explicit path, as in a real deployment."""
    return Lake(spark, tmp_path / "lake")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a landing directory containing the smallest generated dataset plus edge-case rows."""
    return samples.write_landing(
        tmp_path_factory.mktemp("awkward"),
        on_top_of=data_dir / "sf0.001",
        **awkward.TABLES,
    )
