"""Spark shreds against independent plain-Python shreds of the same raw tables."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from feedloom.operators.xmltree import parse_documents, well_formed
from feedloom.plans import financials as FIN
from feedloom.plans import general_info as G
from feedloom.plans import officers as O
from feedloom.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def raw_rows(data_dir, folder, table, feed=None):
    if not os.path.isdir(f"{data_dir}/{folder}"):
        pytest.skip(f"no {folder} tables")
    t = pq.read_table(f"{data_dir}/{folder}/{table}.parquet").to_pandas()
    if feed is not None:
        t = t[t.feed == feed]
    return list(zip(t.source_file, t.xml))


def spark_docs(spark, data_dir, folder, table):
    if not os.path.isdir(f"{data_dir}/{folder}"):
        pytest.skip(f"no {folder} tables")
    return well_formed(parse_documents(read_table(spark, f"{data_dir}/{folder}", table)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_auditors(spark, data_dir, folder):
    got = G.auditors(spark_docs(spark, data_dir, folder, "company_docs")).select(
        "RepNo", "OrganizationPermID", "CompanyName", "CompanyNameType", "AuditorCode", "AuditorName").collect()
    assert Counter(map(tuple, got)) == Counter(brute.auditors(raw_rows(data_dir, folder, "company_docs")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_officer_tenure_through_wrappers(spark, data_dir, folder):
    cols = ["RepNo", "ID", "OfficerPermID"] + [name for name, _ in G.TENURE_PARTS]
    got = G.officer_tenure(spark_docs(spark, data_dir, folder, "company_docs")).select(*cols).collect()
    assert Counter(map(tuple, got)) == Counter(brute.officer_tenure(raw_rows(data_dir, folder, "company_docs")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_education_outer_degrees(spark, data_dir, folder):
    got = O.education(spark_docs(spark, data_dir, folder, "officer_docs")).select(
        "RepNo", "OfficerPermID", "LastModified", "DegreeOrder", "College", "DegreeID", "Degree", "Major").collect()
    assert Counter(map(tuple, got)) == Counter(brute.od_education(raw_rows(data_dir, folder, "officer_docs")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_std_compensation_merge(spark, data_dir, folder):
    df = O.std_compensation(spark_docs(spark, data_dir, folder, "officer_docs"))
    got = df.select("RepNo", "OrganizationPermID", "OfficerPermID", df.CompensationPeriodEndDate.cast("string"),
                    "CompensationSubmissionType", "CompensationCurrency", *O.COMPENSATION_CODES).collect()
    expected = brute.std_compensation(raw_rows(data_dir, folder, "officer_docs"))
    # Rows that differ only in the production time merge in the brute force key; compare as sets.
    assert set(map(tuple, got)) == set(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_std_values_count(spark, data_dir, folder):
    got = FIN.std_values(spark_docs(spark, data_dir, folder, "std_fin_docs")).count()
    assert got == brute.std_values_count(raw_rows(data_dir, folder, "std_fin_docs"))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("feed", ["ANN", "INT"])
def test_std_financials_join(spark, data_dir, folder, feed):
    docs = spark_docs(spark, data_dir, folder, "std_fin_docs").filter(f"feed = '{feed}'")
    got = FIN.std_statements(docs).select("RepNo", "StatementType", "COA", "Amount", "FilingPeriodType",
                                          "StatementDate2", "LineID").collect()
    assert Counter(map(tuple, got)) == Counter(brute.std_financials(raw_rows(data_dir, folder, "std_fin_docs", feed)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_company_contacts(spark, data_dir, folder):
    got = G.company_contacts(spark_docs(spark, data_dir, folder, "company_docs")).select(
        "RepNo", "EMail", "StreetAddressLine1", "StreetAddressLine2", "StreetAddressLine3", "City", "Country",
        "CountryCode", "AddressText").collect()
    assert Counter(map(tuple, got)) == Counter(brute.company_contacts(raw_rows(data_dir, folder, "company_docs")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_csf_financials_line_match(spark, data_dir, folder):
    docs = spark_docs(spark, data_dir, folder, "csf_fin_docs").filter("feed = 'ANN'")
    got = FIN.csf_statements(docs).select("RepNo", "StatementType", "LineID", "Amount", "COA", "STDLineID").collect()
    want = brute.csf_financials(raw_rows(data_dir, folder, "csf_fin_docs", "ANN"))
    assert Counter(map(tuple, got)) == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_issues(spark, data_dir, folder):
    got = G.issues(spark_docs(spark, data_dir, folder, "company_docs")).select(
        "RepNo", "IssueID", "IssueType", "IssueOrder", "SharesIssued", "InstrumentPermID", "QuotePermID").collect()
    assert Counter(map(tuple, got)) == Counter(brute.issues(raw_rows(data_dir, folder, "company_docs")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_restated_amounts(spark, data_dir, folder):
    import datetime as dt
    from feedloom.plans import analytics as A
    t = pq.read_table(f"{data_dir}/{folder}/std_fin_docs.parquet").to_pandas()
    groups = brute.statement_amounts(list(zip(t.source_file, t.feed, t.xml)))
    want = set()
    for key, by_date in groups.items():
        dated = {dt.date.fromisoformat(d[:10]): a for d, a in by_date.items() if d is not None}
        if len(dated) >= 2:
            first, last = min(dated), max(dated)
            if dated[first] != dated[last]:
                want.add(key + (first, dated[first], last, dated[last]))
    got = {tuple(r) for r in A.run_restated_amounts(spark, f"{data_dir}/{folder}").collect()}
    assert got == want


def _strip_time(rows):
    """Compare production times as wall-clock text (the delivered text may carry an offset)."""
    return Counter(tuple(str(v).replace(" ", "T")[:19] if i == 1 and v is not None else v for i, v in enumerate(r))
                   for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_gi_officer_names_merge(spark, data_dir, folder):
    df = G.officer_names(spark_docs(spark, data_dir, folder, "company_docs"))
    got = df.select("RepNo", "ProductionDate", "ID", "OfficerPermID", "SubmissionType", "SubmissionYear",
                    *[G.name_column(t) for t in G.GI_NAME_TYPES]).collect()
    want = brute.gi_officer_names(raw_rows(data_dir, folder, "company_docs"))
    assert len(got) == len(want)
    assert _strip_time(got) == _strip_time(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_od_persons_merge(spark, data_dir, folder):
    df = O.persons(spark_docs(spark, data_dir, folder, "officer_docs"))
    got = df.select("RepNo", "ProductionDate", "OfficerPermID", "PersonID", "LastModified", "BirthYear",
                    *[G.name_column(t) for t in O.PERSON_NAME_TYPES]).collect()
    want = brute.od_persons(raw_rows(data_dir, folder, "officer_docs"))
    assert len(got) == len(want)
    assert _strip_time(got) == _strip_time(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unmapped_values(spark, data_dir, folder):
    from feedloom.plans import analytics as A
    want = Counter()
    for family in ("std", "csf"):
        t = pq.read_table(f"{data_dir}/{folder}/{family}_fin_docs.parquet").to_pandas()
        want += brute.unmapped(list(zip(t.source_file, t.feed, t.xml)), family)
    got = {tuple(r[:5]): r[5] for r in A.run_unmapped_financial_values(spark, f"{data_dir}/{folder}").collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_statement_amounts(spark, data_dir, folder):
    from feedloom.plans import analytics as A
    t = pq.read_table(f"{data_dir}/{folder}/std_fin_docs.parquet").to_pandas()
    groups = brute.statement_amounts(list(zip(t.source_file, t.feed, t.xml)))
    want = {}
    for key, by_date in groups.items():
        dates = [d for d in by_date if d is not None]
        best = max(dates) if dates else None
        want[key] = by_date[best]
    got = {tuple(r[:5]): r[5] for r in A.run_latest_statement_amounts(spark, f"{data_dir}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_officer_contacts_submissions_titles(spark, data_dir, folder):
    docs = spark_docs(spark, data_dir, folder, "officer_docs")
    rows = raw_rows(data_dir, folder, "officer_docs")
    contacts = O.contacts(docs).select("RepNo", "OfficerPermID", "EMail", "Website", "PhoneType", "Number")
    assert Counter(map(tuple, contacts.collect())) == Counter(brute.od_contacts(rows))
    subs = O.submissions(docs).select("RepNo", "OfficerPermID", "SubmissionType", "SubmissionDay",
                                      "SubmissionMonth", "SubmissionYear")
    assert Counter(map(tuple, subs.collect())) == Counter(brute.od_submissions(rows))
    titles = O.titles(docs).select("RepNo", "OfficerPermID", "DesignationStartYear", "LongTitle", "TitleID", "Title")
    assert Counter(map(tuple, titles.collect())) == Counter(brute.od_titles(rows))


def _gi_root(root):
    return [root]


def _gi_officers(root):
    return [o for ois in brute.below(root, "OfficersInfo") for o in brute.below(ois, "Officer")]


def _od_officers(root):
    return brute.top_officers(root)


SIMPLE = [
    ("company_docs", G.officer_titles, _gi_officers, ["Designation", "Title"],
     ["DesignationStartDay", "LongTitle", "TitleID", "Title"], [(1, "Start/@Day"), (1, "LongTitle"), (2, "@ID"), (2, "")]),
    ("company_docs", G.phone_numbers, _gi_root, ["ContactInfo", "PhoneNumbers", "Phone"],
     ["PhoneType", "CountryPhoneCode", "Number"], [(3, "@Type"), (3, "CountryPhoneCode"), (3, "Number")]),
    ("company_docs", G.web_links, _gi_root, ["WebLinksInfo", "WebSite"], ["WebSiteType", "WebSite"],
     [(2, "@Type"), (2, "")]),
    ("company_docs", G.company_texts, _gi_root, ["TextInfo", "Text"], ["TextType", "TextLanguage", "Text"],
     [(2, "@Type"), (2, "@Lang"), (2, "")]),
    ("company_docs", G.industry_classes, _gi_root, ["IndustryClassification", "Taxonomy", "Detail"],
     ["IndustrialClassificationTaxonomyType", "Code", "Order"], [(2, "@Type"), (3, "@Code"), (3, "@Order")]),
    ("company_docs", G.index_memberships, _gi_root, ["IndexMemberships", "ConstituentOf"], ["IndexRIC", "Index"],
     [(2, "@IndexRIC"), (2, "")]),
    ("officer_docs", O.committees, _od_officers, ["Committee"], ["OfficerPermID", "CommitteeID", "CommitteePositionTitle"],
     [(0, "@OfficerPermID"), (1, "CommitteeName/@ID"), (1, "Title")]),
    ("officer_docs", O.certifications, _od_officers, ["PersonInformation", "Certifications", "Certificate"],
     ["OfficerPermID", "LastModified", "Certificate"], [(0, "@OfficerPermID"), (1, "LastModified/@Date"), (3, "")]),
    ("officer_docs", O.affiliations, _od_officers, ["Affiliation"],
     ["OfficerPermID", "AffiliatedRepNo", "AffiliatedOfficerTitle"],
     [(0, "@OfficerPermID"), (1, "Company/@RepNo"), (1, "Officer/@Title")]),
    ("officer_docs", O.biographies, _od_officers, ["Text"], ["OfficerPermID", "TextType", "Text"],
     [(0, "@OfficerPermID"), (1, "@Type"), (1, "")]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("case", SIMPLE, ids=[c[1].__name__ for c in SIMPLE])
def test_simple_shreds(spark, data_dir, folder, case):
    table, build, start, tags, names, columns = case
    got = build(spark_docs(spark, data_dir, folder, table)).select("RepNo", *names).collect()
    want = brute.simple_shred(raw_rows(data_dir, folder, table), start, tags, columns)
    assert Counter(map(tuple, got)) == Counter(want)


MORE = [
    ("officer_docs", O.tenure, _od_officers, [], ["OfficerPermID", "OfficerStartDay", "DirectorEndYear"],
     [(0, "@OfficerPermID"), (0, "PositionInformation/TenureDates/OfficerStart/@Day"),
      (0, "PositionInformation/TenureDates/DirectorEnd/@Year")]),
    ("company_docs", G.companies, _gi_root, [], ["OrganizationPermID", "IncorporationDate", "PublicSince"],
     [(0, "OrganizationPermID"), (0, "CompanyGeneralInfo/IncorporatedIn/@Date"), (0, "CompanyGeneralInfo/PublicSince")]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("case", MORE, ids=[c[1].__name__ for c in MORE])
def test_more_shreds(spark, data_dir, folder, case):
    table, build, start, tags, names, columns = case
    got = build(spark_docs(spark, data_dir, folder, table)).select("RepNo", *names).collect()
    want = brute.simple_shred(raw_rows(data_dir, folder, table), start, tags, columns)
    assert Counter(map(tuple, got)) == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cs_compensation_merge(spark, data_dir, folder):
    df = O.cs_compensation(spark_docs(spark, data_dir, folder, "officer_docs"))
    got = df.select("RepNo", "OrganizationPermID", "OfficerPermID", df.CompensationPeriodEndDate.cast("string"),
                    "CompensationSubmissionType", "CompensationCurrency", *O.COMPENSATION_CODES).collect()
    expected = brute.std_compensation(raw_rows(data_dir, folder, "officer_docs"), "CompanySpecificCompensation")
    assert set(map(tuple, got)) == set(expected)
