import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.replies import decode_replies
from chargeflow.plans.workspace import ship_package


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("chargeflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chargeflow-tests-"))
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def decode_reply(spark):
    """Decodes one reply text of a kind to a dictionary."""
    def decode(text, kind):
        row = spark.createDataFrame([(text, kind)], "reply string, kind string")
        return row.select(decode_replies(F.col("reply"), F.col("kind")).alias("d")).first().d.asDict()

    return decode


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="chargeflow-test-run-")
