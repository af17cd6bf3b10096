"""Whole-table replacement: all tables of a run change together, or none does."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import docs_frame
from feedloom.plans import publish_jobs as P
from feedloom.sources.publish import current_versions, published_root, read_published, register_published


def company(number, name="Acme"):
    return f"<Doc><RepNo>{number}</RepNo><CompanyName>{name}</CompanyName></Doc>"


def test_failed_run_leaves_every_table_as_it_was(spark, scratch):
    def names(docs):
        return docs.select("source_file")

    def broken(docs):
        return docs.select(F.expr("cast(source_file as int)").alias("source_file"))

    P.publish_tables(spark, docs_frame(spark, company("A"), company("B")), {"one": names, "two": names}, scratch, "bad")
    with pytest.raises(Exception):
        P.publish_tables(spark, docs_frame(spark, company("C")), {"one": names, "two": broken}, scratch, "bad")
    assert [read_published(spark, scratch, name).count() for name in ("one", "two")] == [2, 2]
    P.publish_tables(spark.newSession(), docs_frame(spark, company("C")), {"one": names, "two": names}, scratch, "bad")
    assert [read_published(spark, scratch, name).count() for name in ("one", "two")] == [1, 1]
    assert len(current_versions(spark, scratch, "one")) == 2
    assert published_root(spark, "/a/") == published_root(spark.newSession(), "/a") != published_root(spark, "/b")


def test_later_sessions_find_tables_by_name(spark, scratch):
    def rows(docs):
        return docs.select("source_file")

    def broken(docs):
        return docs.select(F.expr("cast(source_file as int)").alias("source_file"))

    P.publish_tables(spark, docs_frame(spark, company("A")), {"companies_seen": rows}, scratch, "bad_seen")
    later = spark.newSession()
    assert register_published(later, scratch, "v_") == ["v_bad_seen", "v_companies_seen"]
    with pytest.raises(Exception):
        P.publish_tables(spark, docs_frame(spark, company("B"), company("C")), {"companies_seen": rows, "other": broken}, scratch, "bad_seen")
    assert register_published(later, scratch, "v_") == ["v_bad_seen", "v_companies_seen"]
    assert later.sql("select count(*) from v_companies_seen").first()[0] == later.table("v_companies_seen").count() == 1


def archive(**members):
    """A ZIP archive made up for the test."""
    with zipfile.ZipFile(data := io.BytesIO(), "w") as file:
        for name, text in members.items():
            file.writestr(f"{name}.xml", text)
    return data.getvalue()


def test_refresh_loads_each_archive_once(spark, scratch):
    raw = {feed: docs_frame(spark, company("A"), "<Doc>") for feed in P.FEED_PREFIXES}
    files = [("in/1.zip", archive(GI_1=company("B"), GI_2="<Doc>", XX_1=company("C"))), ("in/2.zip", b"no archive")]

    def refresh(files):
        landing = spark.createDataFrame(files, "path string, content binary")
        return {row.table_name: row.row_count for row in P.refresh_warehouse(spark, landing, raw, scratch).collect()}

    first = refresh(files)
    assert (len(first), first["gi_companies"], first["quarantine"]) == (26, 2, 5)
    assert [row.path for row in read_published(spark, scratch, "unreadable_archives").collect()] == ["in/2.zip"]
    assert refresh(files) == first
    assert refresh([*files, ("in/3.zip", archive(GI_3=company("D")))])["gi_companies"] == 3


def test_publish_financial_statements_counts(spark, data_dir):
    from feedloom.plans import financials as FIN

    folder = f"{data_dir}/sf0.01"
    counts = {r.table_name: r.row_count for r in P.run_publish_financial_statements(spark, folder).collect()}
    assert counts["std_financials_annual"] == FIN.run_std_financials_annual(spark, folder).count()
    assert counts["csf_financials_interim"] == FIN.run_csf_financials_interim(spark, folder).count()
    assert "quarantine" in counts


def test_publish_general_info_and_officers_counts(spark, data_dir):
    from feedloom.operators.xmltree import parse_documents, well_formed
    from feedloom.plans import general_info as G
    from feedloom.plans import officers as O
    from feedloom.sources.tables import read_table

    folder = f"{data_dir}/sf0.01"
    for run, tables, raw_name in ((P.run_publish_general_info, G.GENERAL_INFO_TABLES, "company_docs"),
                                  (P.run_publish_officers_directors, O.OFFICER_TABLES, "officer_docs")):
        counts = {r.table_name: r.row_count for r in run(spark, folder).collect()}
        docs = well_formed(parse_documents(read_table(spark, folder, raw_name)))
        for name, build in tables.items():
            assert counts[name] == build(docs).count(), name
        assert counts["quarantine"] == parse_documents(read_table(spark, folder, raw_name)).filter(
            "tree is null").count()
