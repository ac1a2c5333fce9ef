"""Shared pytest fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from starspan.session import build_session
from tests.awkward_extracts import generate_edge_case_tables
from tests.support import lower_skew_thresholds, write_extracts

# The tests run many tiny queries, for which the JVM's optimising compiler never pays off.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    """Return the sample directory with the smallest scale factor."""
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case source tables and return their directory."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture
def for_each(subtests):
    """Provide a decorator that runs a check on several cases concurrently, each as a subtest.

    On tables this small, run time is dominated by Spark's scheduling overhead.
    """

    def run(cases, check):
        with ThreadPoolExecutor(max_workers=6) as executor:
            futures = {case: executor.submit(check, case) for case in cases}
        for case, future in futures.items():
            with subtests.test(str(case)):
                future.result()

    return lambda cases: partial(run, cases)


@pytest.fixture
def run_cases(spark, tmp_path, for_each):
    """Run functions that take a session and a directory concurrently, each as a named subtest."""

    def run(*cases):
        cases_by_name = {case.__name__: case for case in cases}
        for_each(cases_by_name)(
            lambda name: cases_by_name[name](spark, tmp_path / name)
        )

    return run


@pytest.fixture
def eager_splitting(monkeypatch):
    """Lower the skew thresholds so that small tables exercise the skew-handling code paths."""
    lower_skew_thresholds(monkeypatch)
