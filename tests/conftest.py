"""Shared Spark session for the tests: local mode, eight shuffle partitions, no UI."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # tests run locally, where no shared checkpoint folder is configured
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-test-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for the files one test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
