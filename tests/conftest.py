from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from lotwatch.features.table import labelled_features
from lotwatch.session import create_session
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import Study
from tests.helpers import write_sources
from tests.messy_town import generate_dirty_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session(local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the root directory of the sample datasets, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city(data_dir: Path) -> str:
    """Return the path to the sample city dataset (2,500 parcels)."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def features(spark: SparkSession, city: str) -> DataFrame:
    """Build the labelled feature table for the sample city."""
    return labelled_features(SourceFolder(spark, city), Study())


@pytest.fixture(scope="session")
def town(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic, deliberately dirty town dataset and return its path."""
    return write_sources(tmp_path_factory.mktemp("town"), **generate_dirty_sources())


@pytest.fixture(scope="session")
def town_features(spark: SparkSession, town: str) -> DataFrame:
    return labelled_features(SourceFolder(spark, town), Study())


@pytest.fixture(params=["city", "town"])
def either_place(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings: Callable[[dict[str, str]], None]) -> None:
    """Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def collected_bytes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the pickled size, in bytes, of every ``RDD.collect`` result."""
    original_collect, sizes = RDD.collect, []

    def collect_and_measure(rdd: RDD) -> list:
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_measure)
    return sizes
