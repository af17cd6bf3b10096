"""Reading the raw tables of a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_TABLES = ("company_docs", "officer_docs", "competitor_docs", "customer_docs",
                   "std_fin_docs", "csf_fin_docs")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_xml_files(spark: SparkSession, root: str, glob: str = "*.xml") -> DataFrame:
    """A raw document table from a folder tree of XML files: (source_file, xml), one file per row.

    Files are read whole and recursively; a malformed file is still a row, to be quarantined after
    parsing rather than failing the load.
    """
    files = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
             .text(root, wholetext=True))
    return files.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("xml"))
