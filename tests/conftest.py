"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from glyphtide.schemas import Schema, to_ddl
from glyphtide.session import build_session, local_settings
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = local_settings(4) | {
        "spark.driver.memory": "4g",
        # The suite runs many short jobs, which are faster with only the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Keep small inputs in multiple partitions to mimic large ones.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Return a function that writes rows to a multi-file Parquet table and reads it back."""

    def write_and_read(schema: Schema, rows: made_up.Rows, files: int = 3) -> DataFrame:
        folder = tmp_path_factory.mktemp("table")
        for index in range(files):
            made_up.write_parquet(
                folder / f"{index}.parquet", schema, rows[index::files]
            )
        return spark.read.schema(to_ddl(schema)).parquet(str(folder))

    return write_and_read


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Path to exported tables with about 1,500 stored rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Path to exported tables with about 15,000 stored rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small edge-case tables with many ties, boundary values, hot keys and invalid rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.awkward_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
