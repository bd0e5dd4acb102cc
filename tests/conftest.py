"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from cinemill.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("cinemill-tests", cores="*")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="cinemill-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(params=["merged", "split"])
def partition_layout(request, spark):
    """Runs a test twice: once with adaptive merging of small partitions, and once with it
    off so that even small inputs are cut into many range partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true" if request.param == "merged" else "false")
    yield request.param
    spark.conf.set(key, before)
