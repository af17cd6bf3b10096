"""Physical plan shape: a plain shred parses once and shuffles nothing."""

import re

import pytest
from conftest import docs_frame
from fixture_docs import FINANCIAL_DOC, GENERAL_INFO_DOC

from feedloom.operators.xmltree import parse_documents, well_formed
from feedloom.plans import financials as FIN
from feedloom.plans import general_info as G


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_exchange(plan):
    return re.search(r"Exchange (hash|round|single|range)", plan, re.IGNORECASE) is not None


def many_partitions(spark, scratch, *docs, feed=None):
    path = f"{scratch}/raw"
    docs_frame(spark, *docs, feed=feed).repartition(8).write.parquet(path)
    raw = spark.read.parquet(path)
    assert raw.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    return raw


@pytest.fixture()
def small_splits(spark):
    """Read small files as separate partitions, as large files would be."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_plain_shred_has_one_parse_and_no_exchange(spark, scratch, small_splits):
    raw = many_partitions(spark, scratch, *([GENERAL_INFO_DOC] * 8))
    plan = plan_of(G.auditors(well_formed(parse_documents(raw))))
    assert plan.count("MapInArrow") == 1
    assert not has_exchange(plan)


def test_feed_filter_reaches_the_scan(spark, scratch, small_splits):
    raw = many_partitions(spark, scratch, *([FINANCIAL_DOC] * 8), feed="ANN")
    docs = well_formed(parse_documents(raw.filter("feed = 'ANN'").select("source_file", "feed", "xml")))
    plan = plan_of(FIN.std_values(docs))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,ANN)]" in plan
    assert not has_exchange(plan)
