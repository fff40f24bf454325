import pytest
from pyspark.sql import SparkSession

from stockroom.operators.ordering import SLICE_ROWS_SETTING
from stockroom.session import configure
from stockroom.storage import SHARED_ROOT_SETTING
from tests import awkward
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # The tests run many short queries, so the optimizing JIT compiler isn't worth its overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_ROOT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return configure(session)


@pytest.fixture(scope="session")
def sliced_spark(spark) -> SparkSession:
    """A session that exercises large-data code paths: tiny slices for hot keys and no automatic broadcast joins."""
    session = configure(spark.newSession())
    session.conf.set(SLICE_ROWS_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def shop() -> str:
    """Path to the shop tables, at a scale factor large enough to evaluate estimates and models."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.rows())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})
