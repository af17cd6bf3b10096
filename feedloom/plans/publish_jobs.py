"""Whole publishing jobs: parse each feed once, shred every table, make all tables of the run current together.

Each job parses its raw feeds once into nested work tables under a run folder (cutting lineage back to
the XML text and sharing the parse between all tables), writes malformed rows aside with their
source_file, writes a new version of every table, and only then makes the versions current (see
``feedloom.sources.publish``). It returns one row per published table with its row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import casts as C
from feedloom.operators.xmltree import malformed, parse_documents, well_formed
from feedloom.plans import financials as FIN
from feedloom.plans import relationships as REL
from feedloom.plans.general_info import GENERAL_INFO_TABLES
from feedloom.plans.officers import OFFICER_TABLES
from feedloom.session import work_dir
from feedloom.sources import landing as L
from feedloom.sources.publish import current_versions, finish_run, new_run_id, published_root, read_published, remove_run_folder, write_version
from feedloom.sources.tables import read_table

RESULT_SCHEMA = "table_name string, row_count bigint"

# Tables written at the same time by one publishing job; each write is its own Spark job.
CONCURRENT_WRITES = 8


def _run_all(tasks: list) -> list:
    """Run independent write tasks from a few driver threads so their Spark jobs overlap."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        return list(pool.map(lambda task: task(), tasks))


class Run:
    """One run of a publishing job: its work folder, its load time, and the tables that it writes."""

    def __init__(self, spark: SparkSession, root: str, at: dt.datetime | None):
        self.spark, self.root, self.id = spark, root, new_run_id()
        self.at = at or dt.datetime.now(dt.timezone.utc)
        self.folder = f"{work_dir(spark)}/run-{self.id}"

    def parse(self, raw: DataFrame, name: str) -> DataFrame:
        """The parsed documents of a feed, stored for the time of the run."""
        path = f"{self.folder}/nested_{name}"
        parse_documents(raw).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def write(self, name: str, table: DataFrame) -> tuple[str, int]:
        """Write the new version of a table, its load time being that of the run."""
        stamps = {column: C.insert_time(self.at) for column in table.columns if column.lower() == "datawarehouseinserttime"}
        return name, write_version(table.withColumns(stamps) if stamps else table, self.root, name, self.id)

    def write_all(self, docs: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]]) -> list[tuple[str, int]]:
        return _run_all([lambda name=name, build=build: self.write(name, build(docs)) for name, build in tables.items()])


@contextmanager
def publishing(spark: SparkSession, root: str, at: dt.datetime | None = None) -> Iterator[Run]:
    """A run whose tables become current together when the block ends, and not at all if it fails."""
    run = Run(spark, root, at)
    try:
        yield run
        finish_run(spark, root, run.id)
    finally:
        remove_run_folder(spark, run.folder)


def _rejected(parsed: DataFrame) -> DataFrame:
    return malformed(parsed).select("source_file", F.col("parse_error").alias("reason"))


def publish_tables(spark: SparkSession, raw: DataFrame, tables: dict, root: str, quarantine_name: str,
                   at: dt.datetime | None = None) -> DataFrame:
    """Parse ``raw`` once, publish every table of ``tables`` (name -> shredding function)."""
    with publishing(spark, root, at) as run:
        parsed = run.parse(raw, quarantine_name)
        counts = run.write_all(well_formed(parsed), tables)
        counts.append(("quarantine", run.write(quarantine_name, _rejected(parsed))[1]))
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def run_publish_general_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_tables(spark, read_table(spark, tables_dir, "company_docs"), GENERAL_INFO_TABLES,
                          published_root(spark, tables_dir), "quarantine_company_docs")


def run_publish_officers_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_tables(spark, read_table(spark, tables_dir, "officer_docs"), OFFICER_TABLES,
                          published_root(spark, tables_dir), "quarantine_officer_docs")


REJECTED_VALUES = "rejected_values"
#: Columns typed only when values that don't cast are set aside.
FURTHER_CASTS = {"gi_companies": {"IncorporationDate": C.to_date}}


def publish_past_bad_values(spark: SparkSession, feeds: dict[str, tuple[DataFrame, dict]], root: str,
                            casts: dict[str, dict[str, C.Cast]] | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Publish the tables of ``feeds`` (feed -> raw rows, tables) with NULL where a date or number doesn't cast.

    Each such value behind a published row becomes a row of the table ``rejected_values``, which is returned: table_name,
    column_name, source_file and value. ``casts`` types further columns, by table. Malformed documents go to ``quarantine_<feed>``.
    """
    casts = FURTHER_CASTS if casts is None else casts
    with publishing(spark, root, at) as run:
        for feed, (raw, tables) in feeds.items():
            parsed = run.parse(raw, feed)

            def publish(name: str, build: Callable[[DataFrame], DataFrame]) -> None:
                with C.tolerant(casts.get(name)) as rejected:
                    table = C.set_aside(build(well_formed(parsed)))
                run.write(name, table)
                values = reduce(DataFrame.unionByName, rejected).select(F.lit(name).alias("table_name"), "column_name", "source_file", "value")
                values.distinct().write.parquet(f"{run.folder}/rejected/{name}")

            _run_all([lambda name=name, build=build: publish(name, build) for name, build in tables.items()])
            run.write(f"quarantine_{feed}", _rejected(parsed))
        run.write(REJECTED_VALUES, spark.read.parquet(f"{run.folder}/rejected/*"))
    return read_published(spark, root, REJECTED_VALUES)


def run_publish_past_bad_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all company and officer tables, and report the values that had to be left out."""
    feeds = {"company_docs": GENERAL_INFO_TABLES, "officer_docs": OFFICER_TABLES}
    return publish_past_bad_values(spark, {feed: (read_table(spark, tables_dir, feed), tables) for feed, tables in feeds.items()},
                                   f"{published_root(spark, tables_dir)}/past_bad_values")


def _digested(raw: DataFrame) -> DataFrame:
    return raw.withColumn("doc_key", F.sha2(F.col("xml"), 256))


def publish_relationships(spark: SparkSession, tables_dir: str, root: str, at: dt.datetime | None = None) -> DataFrame:
    """Publish competitors and major_customers; count each feed's malformed rows."""
    counts = []
    with publishing(spark, root, at) as run:
        for table, feed, build in (("competitors", "competitor_docs", REL.competitors),
                                   ("major_customers", "customer_docs", REL.major_customers)):
            parsed = run.parse(_digested(read_table(spark, tables_dir, feed)), feed)
            counts += [run.write(table, build(well_formed(parsed))), run.write(f"quarantine_{feed}", _rejected(parsed))]
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def run_publish_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_relationships(spark, tables_dir, published_root(spark, tables_dir))


FINANCIAL_TABLES = [("std_financials_annual", "std", "ANN"), ("std_financials_interim", "std", "INT"),
                    ("csf_financials_annual", "csf", "ANN"), ("csf_financials_interim", "csf", "INT")]


def publish_financial_statements(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Refresh the four published statement tables from the STD and CSF raw feeds.

    Per family the feed is parsed once; per family and feed, layout and value work tables are
    written, joined into the published table, and removed at the end of the run.
    """
    families = {"std": (FIN.std_values, FIN.std_layout_rows, FIN.std_financials),
                "csf": (FIN.csf_values, FIN.csf_layout_rows, FIN.csf_financials)}
    with publishing(spark, root) as run:
        parsed = dict(zip(families, _run_all([
            lambda family=family: run.parse(FIN.raw_financials(spark, tables_dir, family), family)
            for family in families])))

        def statements(table: str, family: str, feed: str) -> tuple[str, int]:
            docs = well_formed(parsed[family]).filter(F.col("feed") == F.lit(feed))
            values, layout, join = families[family]
            work = f"{run.folder}/{family}_{feed}"
            values(docs, keep=()).write.parquet(f"{work}_values")
            layout(docs, dated=True).write.parquet(f"{work}_layout")
            return run.write(table, join(spark.read.parquet(f"{work}_values"), spark.read.parquet(f"{work}_layout")))

        counts = _run_all([lambda spec=spec: statements(*spec) for spec in FINANCIAL_TABLES])
        bad = [_rejected(parsed[family]).withColumn("table_name", F.lit(f"{family}_fin_docs")) for family in families]
        counts.append(("quarantine", run.write("quarantine_fin_docs", bad[0].unionByName(bad[1]))[1]))
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def run_publish_financial_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_financial_statements(spark, tables_dir, published_root(spark, tables_dir))


#: How the file name of an archive member begins, by the raw feed that it belongs to.
FEED_PREFIXES = {"company_docs": "GI_", "officer_docs": "OD_", "competitor_docs": "COMP_"}
ARCHIVED = "archived_documents"


def refresh_warehouse(spark: SparkSession, landing: DataFrame, raw: dict[str, DataFrame], root: str,
                      at: dt.datetime | None = None) -> DataFrame:
    """Load new ZIP deliveries, then republish all company and officer tables and the competitors.

    ``raw`` has the raw rows of each feed of ``FEED_PREFIXES``. Documents from archives are kept in a table
    to which each run adds those of archives that no finished run has loaded, so every archive is unpacked once. Malformed
    documents and those of no known feed go to the table ``quarantine``, unreadable archives to ``unreadable_archives``.
    """
    with publishing(spark, root, at) as run:
        paths = [f"{root}/{ARCHIVED}/version={version}" for version in current_versions(spark, root, ARCHIVED)]
        if paths:
            loaded = spark.read.schema(L.XML_MEMBER_SCHEMA).parquet(*paths).select(F.col("archive").alias("path")).distinct()
            landing = landing.join(loaded, "path", "left_anti")
        run.write(ARCHIVED, L.delivered_documents(landing))
        archived = spark.read.schema(L.XML_MEMBER_SCHEMA).parquet(*paths, f"{root}/{ARCHIVED}/version={run.id}")
        documents, name = archived.filter(~F.col("unreadable")), L.file_name(F.col("source_file"))
        known, parsed = F.lit(False), {}
        tables = dict(zip(FEED_PREFIXES, (GENERAL_INFO_TABLES, OFFICER_TABLES, {"competitors": REL.competitors})))
        for feed, prefix in FEED_PREFIXES.items():
            known = known | name.startswith(prefix)
            members = documents.filter(name.startswith(prefix) & F.col("reason").isNull()).select("source_file", "xml")
            parsed[feed] = run.parse(_digested(raw[feed].select("source_file", "xml").unionByName(members)), feed)
        counts = [count for feed in FEED_PREFIXES for count in run.write_all(well_formed(parsed[feed]), tables[feed])]
        rejected = documents.filter(F.col("reason").isNotNull() | ~known).select(
            "source_file", F.coalesce("reason", F.lit("of no known feed")).alias("reason"))
        for rows in parsed.values():
            rejected = rejected.unionByName(_rejected(rows))
        counts.append(run.write("quarantine", rejected))
        run.write("unreadable_archives", archived.filter("unreadable").select(F.col("source_file").alias("path"), "reason"))
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def run_refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archives of the landing area and republish the tables made from the deliveries in ``tables_dir``."""
    raw = {feed: read_table(spark, tables_dir, feed) for feed in FEED_PREFIXES}
    return refresh_warehouse(spark, read_table(spark, tables_dir, "landing_files"), raw,
                             f"{published_root(spark, tables_dir)}/warehouse")
