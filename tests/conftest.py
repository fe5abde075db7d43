import os
from pathlib import Path

import pytest

from rowtide.plans.catalog import discover_all_jobs
from rowtide.session import start_session
from tests.support import to_multiset, write_dataset


@pytest.fixture(scope="session")
def spark():
    """Create a session in a DST time zone, to catch results that depend on the session zone."""
    session = start_session(
        "rowtide tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "400",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Create a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory that contains the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a job on the given tables and returns the selected columns."""

    def run_job(job_name, columns, *args, **tables):
        data_dir = write_dataset(tmp_path_factory.mktemp("data"), **tables)
        return to_multiset(
            discover_all_jobs()[job_name](spark, data_dir, *args).select(
                *columns.split()
            )
        )

    return run_job
