import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from onblocks.catalog import QUERIES
from onblocks.session import build_session
from tests import made_up
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC time zone with daylight saving to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("onblocks tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name)
                if value is not None:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample data folder, which has about 10,000 flights."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on synthetic records, lines or other datasets and collects sorted rows."""

    def run_query(query: str, records=(), lines=(), **datasets) -> list[tuple]:
        rows_by_dataset = {
            "flight_records": made_up.make_record_rows(records),
            "flight_lines": made_up.make_line_rows(lines),
            **datasets,
        }
        return collect_sorted_rows(
            QUERIES[query](spark, made_up.write_datasets(tmp_path, **rows_by_dataset))
        )

    return run_query


@pytest.fixture(scope="session")
def awkward():
    """Generate small edge-case datasets with many key collisions, boundary values and malformed rows."""
    return made_up.generate_edge_case_datasets(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return made_up.write_datasets(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_datasets(tmp_path_factory.mktemp("empty"))
