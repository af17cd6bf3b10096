"""Erase officers from raw documents, as privacy requests demand."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedloom.functions import xml as X
from feedloom.operators.latest import latest_per_key
from feedloom.operators.shred import Field, shred
from feedloom.operators.xmlcut import cut_elements
from feedloom.operators.xmltree import parse_documents, shred_documents
from feedloom.plans.analytics import DOC_KEY
from feedloom.plans.company_reports import filled
from feedloom.plans.officers import OFFICER
from feedloom.plans.publish_jobs import publishing
from feedloom.session import stored
from feedloom.sources.publish import published_root, read_published
from feedloom.sources.tables import read_table

TABLES = ("company_docs", "officer_docs", "pay_docs")
REPORT = "erased_officers"


@F.pandas_udf(StringType())
def _without_officers(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, officers in batches:
        yield pd.Series([None if text is None else cut_elements(text, "Officer", "OfficerPermID", set(ids))
                         for text, ids in zip(texts, officers)], dtype=object)


def inactive_officers(docs: DataFrame) -> DataFrame:
    """officer: the ids of those whom any company's latest officer delivery marks as not active."""
    def inactive(at: Column) -> Column:
        officers = X.descendants(F.col("tree"), at, "Officer", OFFICER.depth)
        return F.transform(F.filter(officers, lambda n: X.own_value(n, "@Active") == "0"), lambda n: X.own_value(n, "@OfficerPermID"))

    rows = shred(docs, [], DOC_KEY + [Field("officers", None, expr=inactive)], keep=["source_file"]).dropna(subset=["RepNo"])
    latest = latest_per_key(rows, ["RepNo"], ["ProductionDate", "source_file"], ["officers"])
    return latest.select(F.explode("officers").alias("officer")).distinct()


def documents_to_clean(raw: DataFrame, officers: DataFrame) -> DataFrame:
    """source_file, officers and removed of each document that holds any of ``officers``, and of malformed ones.

    ``removed`` counts the elements of these officers, at any depth; it is NULL for malformed documents. Copies of a
    document count once.
    """
    only = X.Reads({"Officer"}, {"OfficerPermID"})
    ids = F.transform(X.descendants(F.col("tree"), X.root(), "Officer"), lambda n: filled(X.own_value(n, "@OfficerPermID")))
    held = stored(parse_documents(raw.select("source_file", "xml"), only=only).select("source_file", ids.alias("held")), "officers-held")
    each = held.select("source_file", F.posexplode("held").alias("place", "officer")).distinct()
    listed = officers.select(filled("officer").alias("officer")).dropna().distinct()
    found = each.join(listed, "officer").groupBy("source_file").agg(
        F.collect_set("officer").alias("officers"), F.count("*").alias("removed"))
    malformed = held.filter(F.col("held").isNull()).select("source_file").distinct()
    return found.unionByName(malformed, allowMissingColumns=True)


def cleaned(raw: DataFrame, to_clean: DataFrame) -> DataFrame:
    """All rows of ``raw`` without the officers that :func:`documents_to_clean` found; malformed documents are left out.

    Only the documents to clean are parsed again. Where these are few they are broadcast; otherwise the texts are shuffled once.
    """
    marked = raw.join(to_clean.withColumn("marked", F.lit(True)), "source_file", "left")
    kept = marked.filter(F.col("marked").isNull() | F.col("removed").isNotNull())
    text = F.coalesce(_without_officers(F.when(F.col("marked"), F.col("xml")), "officers"), F.col("xml"))
    return kept.withColumn("xml", text).select(*raw.columns)


def forget_officers(spark: SparkSession, tables: dict[str, DataFrame], officers: DataFrame, root: str) -> DataFrame:
    """Publish copies of raw document tables under ``root`` that no longer hold the given officers.

    ``officers`` has a column ``officer`` of OfficerPermIDs. All copies become current together. Returns
    table_name, source_file and removed for every document that was cleaned or left out. Copies of earlier runs
    stay until they are deleted by hand.
    """
    officers = stored(officers, "officers-to-forget")
    to_clean = {name: stored(documents_to_clean(raw, officers), "documents-to-clean") for name, raw in tables.items()}
    report = [rows.select(F.lit(name).alias("table_name"), "source_file", "removed") for name, rows in to_clean.items()]
    with publishing(spark, root) as run:
        for name, raw in tables.items():
            run.write(name, cleaned(raw, to_clean[name]))
        run.write(REPORT, reduce(DataFrame.unionByName, report))
    return read_published(spark, root, REPORT)


def run_forget_officers(spark: SparkSession, tables_dir: str, officers: DataFrame | None = None) -> DataFrame:
    """Erase ``officers`` from all documents that name officers; by default those no longer active."""
    tables = {name: read_table(spark, tables_dir, name) for name in TABLES}
    if officers is None:
        officers = shred_documents(tables["officer_docs"], inactive_officers)
    return forget_officers(spark, tables, officers, f"{published_root(spark, tables_dir)}/without_officers")
