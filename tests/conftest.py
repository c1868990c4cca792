"""Shared fixtures: a local SparkSession and the input datasets for the jobs."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from faunaflow.lake import Lake
from faunaflow.plans.workspace import create_lake
from faunaflow.session import build_session
from faunaflow.storage.folder import Folder
from tests.catalogues import make_edge_case_tables, write_dataset
from tests.support import Stopped, configured


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Start the SQL comparisons first and check them last, so they run alongside other tests."""
    comparison_tests = [item for item in items if "comparisons" in item.fixturenames]
    other_tests = [item for item in items if "comparisons" not in item.fixturenames]
    items[:] = [*comparison_tests[:1], *other_tests, *comparison_tests[1:]]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        # Full JIT compilation and detailed plan output cost too much for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return dataset paths: regular data at two scale factors, edge cases and an empty dataset."""
    data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{data_dir}/sf0.001",
        "medium": f"{data_dir}/sf0.01",
        "odd": write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def lake(spark) -> Lake:
    return create_lake(spark)


@pytest.fixture
def many_slices(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles have many partitions, like large ones."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def stop_at(spark, monkeypatch):
    """Inject a one-time failure into the next publish or text write to a path with a substring."""
    original_publish = Folder.publish_as
    original_write_text = Folder.write_text
    failpoints = []

    def maybe_fail(target: Folder) -> None:
        if target.spark is spark and failpoints and failpoints[0] in target.path:
            raise Stopped(failpoints.pop())

    def patched_publish(draft: Folder, target: Folder) -> None:
        maybe_fail(target)
        original_publish(draft, target)

    def patched_write_text(folder: Folder, name: str, text: str) -> None:
        maybe_fail(folder / name)
        original_write_text(folder, name, text)

    monkeypatch.setattr(Folder, "publish_as", patched_publish)
    monkeypatch.setattr(Folder, "write_text", patched_write_text)
    return failpoints.append
