import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from patientflow.sources.schemas import Table
from patientflow.spark_session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import Rows, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={temp_dir}",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the path to a small, realistic sample of all source tables."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_source(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def source(
    tmp_path_factory: pytest.TempPathFactory,
) -> Callable[[Mapping[Table, Rows]], Path]:
    """Return a factory that writes the given rows to a new source directory, leaving other tables empty."""
    return lambda rows_by_table: write_source(
        tmp_path_factory.mktemp("source"), rows_by_table
    )


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")
