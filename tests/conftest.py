from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest

from switchyard import build_session
from switchyard.operators.skew import SLICE_ROWS_SETTING
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST exposes unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_export_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_export() -> str:
    return get_sample_export_path("sf0.001")


@pytest.fixture(scope="session")
def medium_export() -> str:
    return get_sample_export_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_export(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def export(spark, tmp_path_factory):
    """Return a factory that writes tables passed as keywords to a new folder; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("export"), tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@contextmanager
def treated_as_large(spark):
    """Force the large-input code paths on small data: disable broadcast joins and split hot keys."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", SLICE_ROWS_SETTING: "12"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield


@pytest.fixture(
    scope="module", params=["small", "awkward", "awkward as if large", "empty"]
)
def run_checks(request, spark):
    """Return a runner that calls ``check(job, folder)`` concurrently for many jobs, per dataset variant.

    On tiny data a job mostly waits for Spark, so concurrency greatly reduces run time. The runner
    returns a future per job, whose ``result()`` re-raises any exception from the check.
    """
    folder = request.getfixturevalue(f"{request.param.split()[0]}_export")

    def run(check, jobs):
        config_context = (
            treated_as_large(spark) if "large" in request.param else nullcontext()
        )
        with config_context, ThreadPoolExecutor(6) as pool:
            return {job: pool.submit(check, job, folder) for job in jobs}

    return run
