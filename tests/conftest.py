import os

import pytest
from pyspark.sql import SparkSession

from isotherm.runtime.session import SESSION_SETTINGS
from isotherm.streaming.runner import StreamSetup
from tests.archives import make_dirty_archive, make_empty_archive
from tests.building import Inbox


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with non-UTC session and JVM time zones, to catch code that assumes either is UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.extraJavaOptions", "-Duser.timezone=America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the archives sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def archive(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_archive(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return make_dirty_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return make_empty_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def setup(tmp_path) -> StreamSetup:
    return StreamSetup(str(tmp_path / "job"))
