import os

import pytest
from pyspark.sql import SparkSession

from tablecraft.session import ensure_checkpoint_dir


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tablecraft-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, prefix="tablecraft-test-")
    yield session


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(data_root(), "odd")
