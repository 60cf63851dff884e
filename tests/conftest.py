from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeprep.catalog.client import Catalog
from lakeprep.session import build_session
from lakeprep.sources.store import ObjectStore
from tests.support import write_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to catch date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
    }
    session = build_session("lakeprep tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a medium-sized snapshot."""
    return _get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the path to a snapshot large enough for meaningful samples and held-out scores."""
    return _get_snapshot_path("sf0.1")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Callable[..., ObjectStore]:
    """Return a factory that writes the given files to ``tmp_path / name`` and creates an object store there."""

    def make_store(name: str, files: dict | None = None) -> ObjectStore:
        write_files(tmp_path / name, files or {})
        return ObjectStore(spark, str(tmp_path / name))

    return make_store


@pytest.fixture
def catalog(store: Callable[..., ObjectStore]) -> Catalog:
    """Return an empty catalog backed by the ``lake`` object store."""
    return Catalog(store("lake"), prefix=f"test_{uuid.uuid4().hex[:8]}_")


def _get_snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the snapshot {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
