"""Shared fixtures for the Spark session and the test input and output directories."""

import os
from pathlib import Path

import pytest

from feedmill.folders import Folder
from feedmill.session import build_session
from tests.awkward_tables import write_awkward_tables, write_empty_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="what the plans are run on: 'awkward', 'empty', or a data set below TEST_DATA_DIR such as 'sf0.01'",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Use four cores and retry failed tasks once.
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # On a local filesystem, the default manager spawns several processes per file rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            # Checksum files would double the number of files that the tests create.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            # This time zone has a DST transition in the week the data covers, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, request, pytestconfig, tmp_path_factory):
    name = pytestconfig.getoption("--tables")
    writer = {"awkward": write_awkward_tables, "empty": write_empty_tables}.get(name)
    return (
        writer(tmp_path_factory.mktemp(name))
        if writer
        else str(request.getfixturevalue("data_root") / name)
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def job_folders(folder):
    return folder / "output", folder / "checkpoint"
