import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

from eventarc.config import Settings


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _session(checkpoint_dir: str | None) -> SparkSession:
    builder = (SparkSession.builder.master("local[8]").appName("eventarc-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = _session(None)
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only where the cluster names no shared folder do tests pick their own.
        session.stop()
        session = _session(tempfile.mkdtemp(prefix="eventarc-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark) -> Settings:
    """Default settings with a work folder of this test session's own."""
    root = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    return Settings(work_root=f"{root}/eventarc-tests/{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
