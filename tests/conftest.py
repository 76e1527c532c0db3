import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def lexicon(spark):
    """A tiny made-up lexicon for the tests; its weights mean nothing."""
    rows = [
        ("great", 3.1, 0.8, 0.75),
        ("good", 1.9, 0.7, 0.6),
        ("bad", -2.5, -0.7, 0.67),
        ("awful", -2.0, -1.0, 1.0),
        (":)", 2.0, 0.5, 1.0),
    ]
    return spark.createDataFrame(rows, "token string, valence double, polarity double, subjectivity double")


@pytest.fixture(scope="session")
def modifiers(spark):
    """Made-up modifier words for the tests."""
    rows = [
        ("not", "negator", -0.74),
        ("very", "degree", 0.293),
        ("slightly", "degree", -0.293),
        ("but", "contrast", 1.5),
    ]
    return spark.createDataFrame(rows, "token string, kind string, weight double")
