import os
from pathlib import Path

import pytest

from runledger.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    """A Spark session with partition coalescing and codegen fallback disabled, in a time zone with DST."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.codegen.fallback": "false",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def run(spark, tmp_path):
    """Run a job against source tables populated with the given rows."""
    return lambda job, **tables: job(spark, awkward_tables.write(tables, tmp_path))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Root directory of the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Sample data directory with six months of recorded launches."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Data directory of small edge-case tables with many ties, duplicates, nulls and unusual strings."""
    return awkward_tables.write(
        awkward_tables.generate_tables(seed=1), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory in which every table is empty."""
    return awkward_tables.write({}, tmp_path_factory.mktemp("empty"))
