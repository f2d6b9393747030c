"""Shared fixtures for the Spark session and the input tables."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from holdfast.ml.training import ensure_trained_warehouse
from holdfast.session import build_session
from holdfast.sources.versions import Versions
from tests.inputs import make_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.comparing")

# The tests run thousands of tiny jobs, for which the optimizing JIT compiler never pays off.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session(
        "holdfast tests", "local[*]", TEST_SPARK_CONF | catalog_conf
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def source() -> str:
    """Path to realistic input tables with about 1,500 customers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small input tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def warehouse(spark, source, tmp_path_factory) -> str:
    """Path to the mart built from ``source`` and a model trained on it with default settings."""
    return ensure_trained_warehouse(
        spark, source, str(tmp_path_factory.mktemp("warehouse"))
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Context manager that fails a job between writing and committing the named table's files."""
    original_advance = Versions.advance

    @contextmanager
    def fail_before_commit(name: str):
        def advance_or_fail(self, previous, **changes):
            if self.name == name:
                raise RuntimeError("stopped by the test")
            original_advance(self, previous, **changes)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Versions, "advance", advance_or_fail)
            yield

    return fail_before_commit
