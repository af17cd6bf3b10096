"""Publishing past dates and numbers that don't cast (all documents made up, bad values on purpose)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import docs_frame
from feedloom.functions import casts as C
from feedloom.plans import publish_jobs as P
from feedloom.plans.general_info import GENERAL_INFO_TABLES
from feedloom.plans.officers import OFFICER_TABLES
from feedloom.sources.publish import read_published
from feedloom.sources.tables import read_table

COMPANY = """<Doc><RepNo>A1</RepNo><OrganizationPermID>4</OrganizationPermID><Production Date="2021-02-30T10:00:00"/>
<CompanyGeneralInfo><Employees LastUpdated="2021"> 12.5 </Employees><TotalSharesOut Date=" 2021-03-04 " TotalFloat="1e5">&#1633;2</TotalSharesOut>
<CommonShareholders Date=""> </CommonShareholders><IncorporatedIn Date="1893" Country="X"/></CompanyGeneralInfo>
<IssueInformation><Issue ID="1" Type="C" Order="1"><IssueXref Type="QuotePermID">7</IssueXref><IssueDetails ShsOut="many" ShsOutDate="2021-01-01"/></Issue>
<Issue ID="2" Type="C" Order="2"><IssueDetails ShsOut="lost with its issue"/></Issue></IssueInformation></Doc>"""
OFFICER = """<Doc><RepNo>A1</RepNo><Production Date="2021-03-04 10:00:00+02:00"/><OfficerList><Officer OfficerPermID="5">
<PersonInformation><Info Type="LastName">Alder</Info><Info Type="Age">4x</Info><Info Type="Age">41</Info><Info Type="Age">9</Info></PersonInformation>
<CompensationPeriod EndDate="soon"><StandardizedCompensation><Compensation COA="SAL">n/a</Compensation><Compensation COA="SAL">9</Compensation>
<Compensation COA="SAL">10.5</Compensation><Compensation COA="BON">-</Compensation><Compensation COA="XXX">ignored</Compensation></StandardizedCompensation></CompensationPeriod>
<CompensationPeriod EndDate="no amounts, no row"/></Officer></OfficerList></Doc>"""


def test_bad_values_cost_a_cell_and_give_a_row(spark, scratch):
    feeds = {"company_docs": (docs_frame(spark, COMPANY, COMPANY, "<Doc>").union(docs_frame(spark, COMPANY)), GENERAL_INFO_TABLES),
             "officer_docs": (docs_frame(spark, OFFICER), OFFICER_TABLES)}
    found = P.publish_past_bad_values(spark, feeds, scratch, {**P.FURTHER_CASTS, "od_persons": {"Age": C.to_bigint}}).collect()
    first = {(r.table_name, r.column_name, r.value) for r in found if r.source_file.endswith("doc_0.xml")}
    assert len(found) == len(set(found))
    assert first == {
        ("gi_companies", "ProductionDate", "2021-02-30T10:00:00"), ("gi_companies", "EmployeesLastUpdated", "2021"), ("gi_companies", "TotalFloat", "1e5"),
        ("gi_companies", "TotalSharesOutstanding", "١2"), ("gi_companies", "IncorporationDate", "1893"),
        ("gi_issues", "ProductionDate", "2021-02-30T10:00:00"), ("gi_issues", "SharesOutstanding", "many"), ("od_persons", "Age", "4x"),
        ("od_std_compensation", "CompensationPeriodEndDate", "soon"), ("od_std_compensation", "SAL", "n/a"), ("od_std_compensation", "BON", "-")}
    companies = read_published(spark, scratch, "gi_companies")
    row = companies.first()
    assert (companies.count(), row.Employees, row.TotalSharesOutstandingDate, row.TotalFloat, row.ProductionDate, row.CommonShareholders) == \
        (3, Decimal(13), dt.date(2021, 3, 4), None, None, None)
    pay = read_published(spark, scratch, "od_std_compensation").collect()
    assert [(r.CompensationPeriodEndDate, r.SAL, r.BON, r.ProductionDate) for r in pay] == [(None, Decimal(11), None, dt.datetime(2021, 3, 4, 10))]
    assert [r.Age for r in read_published(spark, scratch, "od_persons").collect()] == [41]
    assert read_published(spark, scratch, "quarantine_company_docs").count() == 1


def test_casts_stay_strict_outside(spark):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        GENERAL_INFO_TABLES["gi_companies"](P.well_formed(P.parse_documents(docs_frame(spark, COMPANY)))).collect()


def test_tables_without_bad_values_are_the_strict_ones(spark, data_dir, scratch):
    folder, stamp = f"{data_dir}/sf0.001", {c: F.lit(1) for c in ("DataWarehouseInsertTime",)}
    feeds = {"company_docs": GENERAL_INFO_TABLES, "officer_docs": OFFICER_TABLES}
    P.publish_past_bad_values(spark, {feed: (read_table(spark, folder, feed), tables) for feed, tables in feeds.items()}, scratch, {})
    for feed, tables in feeds.items():
        docs = P.well_formed(P.parse_documents(read_table(spark, folder, feed))).persist()
        for name, build in tables.items():
            strict, published = (t.drop(*stamp) for t in (build(docs), read_published(spark, scratch, name)))
            assert strict.dtypes == published.dtypes
            assert strict.exceptAll(published).isEmpty() and published.exceptAll(strict).isEmpty(), name
        docs.unpersist()
