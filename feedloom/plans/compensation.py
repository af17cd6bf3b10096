"""The lasting compensation table: the newest word on every officer and pay period, from all deliveries so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import casts as C
from feedloom.functions import xml as X
from feedloom.operators.latest import latest_per_key
from feedloom.operators.shred import Field, Step, shred
from feedloom.plans.officers import COMPENSATION_CODES, OFFICER, compensation_pairs
from feedloom.plans.publish_jobs import publishing
from feedloom.sources.publish import current_path, read_published

TABLE = "compensation"
PERIOD = ["RepNo", "OfficerPermID", "CompensationPeriodEndDate"]
#: Which of two documents with the same period is newer; at equal times a pay update ('pay') beats an officer document ('officer').
DELIVERY = ["ProductionDate", "source", "source_file"]
VALUES = ["CompensationCurrency", *COMPENSATION_CODES]


def pay_periods(docs: DataFrame, source: str) -> DataFrame:
    """Each document's word on each standardized pay period that it holds; ``source`` is 'officer' or 'pay'.

    A period that a document lists several times is one row with the greatest value of each column. Periods
    without a company, an officer or an end date are left out.
    """
    rows = shred(docs, [OFFICER, Step("cp", "CompensationPeriod")], [
        Field("RepNo", None, "/RepNo"),
        Field("ProductionDate", None, "/Production/@Date", C.to_timestamp_ntz),
        Field("OfficerPermID", "off", "@OfficerPermID"),
        Field("CompensationPeriodEndDate", "cp", "@EndDate", C.to_date),
        Field("CompensationCurrency", "cp", "CompensationCurrency"),
        Field("amounts", "cp", expr=compensation_pairs("StandardizedCompensation")),
    ], keep=["source_file"])
    held = rows.filter((F.size("amounts") > 0) & (F.length("RepNo") > 0) & (F.length("OfficerPermID") > 0)
                       & F.col("CompensationPeriodEndDate").isNotNull())
    amounts = {code: X.greatest_of_type(F.col("amounts"), code) for code in COMPENSATION_CODES}
    return held.withColumns(amounts | {"source": F.lit(source)}).groupBy(*PERIOD, *DELIVERY).agg(
        *(F.max(name).alias(name) for name in VALUES))


def merge_periods(spark: SparkSession, periods: DataFrame, root: str) -> None:
    """Merge ``periods`` into the compensation table under ``root``.

    The newest document with a period replaces it whole. Merging the same documents again, or older ones
    late, changes nothing, so a merge that was stopped is simply repeated. One merge at a time may write to a table.
    """
    if current_path(spark, root, TABLE):
        periods = periods.unionByName(read_published(spark, root, TABLE))
    with publishing(spark, root) as run:
        run.write(TABLE, latest_per_key(periods, PERIOD, DELIVERY, VALUES))


def read_compensation(spark: SparkSession, root: str) -> DataFrame:
    """The merged table; ProductionDate and source tell which document counted."""
    return read_published(spark, root, TABLE).select(*PERIOD, *VALUES, "ProductionDate", "source")
