import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("feedloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="feedloom-test-warehouse-"))
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="feedloom-test-")


def docs_frame(spark, *xml_texts, feed=None):
    """A raw document table from XML strings (source_file is made up per document)."""
    rows = [(f"TEST/2021/03/01/doc_{i}.xml", x) if feed is None else (f"TEST/2021/03/01/doc_{i}.xml", feed, x)
            for i, x in enumerate(xml_texts)]
    schema = "source_file string, xml string" if feed is None else "source_file string, feed string, xml string"
    return spark.createDataFrame(rows, schema)
