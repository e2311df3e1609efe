"""Shared fixtures for the Spark session and test tables."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.builders import LEXICON, STOP_WORDS, create_df, write_tables
from tests.odd_rows import build_edge_case_tables
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.operators.stop_words import StopWords
from tonewatch.sources.tables import TABLE_SCHEMAS
from tonewatch.sources.topics import FolderTopics
from tonewatch.streaming.applications import Site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a fractional-hour UTC offset, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        # Tests run many small jobs, so tune the JVM for fast JIT compilation.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.driver.memory": "4g",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.log.level": "ERROR",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    yield session
    session.stop()


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables at the smallest scale factor."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def training_dir():
    """Directory of sample tables with enough labelled texts for training."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of small tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def scorer(spark):
    return SentimentScorer(create_df(spark, "lexicon", LEXICON))


@pytest.fixture(scope="session")
def stop_words(spark):
    return StopWords(create_df(spark, "stop_words", STOP_WORDS))


@pytest.fixture
def site(tmp_path):
    return Site(str(tmp_path / "site"))


@pytest.fixture
def inbox(tmp_path):
    """File-based topic source that reads one file per micro-batch."""
    return FolderTopics(str(tmp_path / "inbox"), {"maxFilesPerTrigger": "1"})
