from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward_tables
from tests.support import get_test_data_dir
from wattshape.session import build_session, local_frame
from wattshape.sources import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        # The test tables are tiny, so favor fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Use four cores and allow two attempts per task.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory, small: str) -> str:
    return awkward_tables.write(small, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    return lambda schema, rows: local_frame(spark, rows, schema)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a single failure between writing an output version and writing its commit marker."""
    original_create = files.create

    def inject_failure(output: str, after: int = 0) -> None:
        commit_paths = []

        def create_or_fail(
            spark: SparkSession, path: str, content: bytes = b""
        ) -> None:
            if f"/{output}/_commits/" in path:
                commit_paths.append(path)
                if len(commit_paths) == after + 1:
                    raise InterruptedError("stopped by the test")
            original_create(spark, path, content)

        monkeypatch.setattr(files, "create", create_or_fail)

    return inject_failure
