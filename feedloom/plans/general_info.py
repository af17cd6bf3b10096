"""General-information feed: twelve company tables shredded from ``company_docs``.

Every table starts with the company header (RepNo, OrganizationPermID, CompanyName, its @Type and
the production time). ``//`` in the docstrings means any depth; other steps take the first matching
child. Empty text is '', absent is NULL; casts read '' as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import casts as C
from feedloom.functions import xml as X
from feedloom.functions.address import format_address
from feedloom.operators.keys import merge_keyed_pairs, pivot_max
from feedloom.operators.shred import Field, Step, shred
from feedloom.operators.xmltree import parse_documents, shred_documents, well_formed
from feedloom.sources.tables import read_table

COMPANY_HEADER = [
    Field("RepNo", None, "/RepNo"),
    Field("OrganizationPermID", None, "/OrganizationPermID"),
    Field("CompanyName", None, "/CompanyName"),
    Field("CompanyNameType", None, "/CompanyName/@Type"),
    Field("ProductionDate", None, "/Production/@Date", C.to_timestamp_ntz),
]


def officer_header(level: str) -> list[Field]:
    """Company header plus the officer's identifying attributes."""
    return COMPANY_HEADER + [
        Field("Language", level, "@lang"),
        Field("ID", level, "@ID"),
        Field("PersonPermID", level, "@PersonPermID"),
        Field("OfficerPermID", level, "@OfficerPermID"),
        Field("Rank", level, "@Rank"),
        Field("Status", level, "@Status"),
        Field("PersonID", level, "@PersonID"),
    ]


OFFICERS = [Step("ois", "OfficersInfo"), Step("off", "Officer")]

TENURE_PARTS = [(f"{role}{edge}{part}", f"{role}{edge}/@{part}")
                for role in ("Officer", "Director") for edge in ("Start", "End")
                for part in ("Day", "Month", "Year")]

# Name parts pivoted from Info/@Type, in output order; 'Middle/Initial' is stored as Middle_Or_Initial.
GI_NAME_TYPES = ["LastName", "FirstName", "Suffix", "Prefix", "PreferredName", "Middle/Initial", "Sex", "Age"]


def name_column(info_type: str) -> str:
    return "Middle_Or_Initial" if info_type == "Middle/Initial" else info_type


def company_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed general-information documents, parsed."""
    return well_formed(parse_documents(read_table(spark, tables_dir, "company_docs")))


def companies(docs: DataFrame, at=None) -> DataFrame:
    """One row per document: employees, shares outstanding, float, shareholders, incorporation."""
    g = "/CompanyGeneralInfo/"
    return shred(docs, [], COMPANY_HEADER + [
        Field("Employees", None, g + "Employees", C.to_decimal),
        Field("EmployeesLastUpdated", None, g + "Employees/@LastUpdated", C.to_date),
        Field("TotalSharesOutstanding", None, g + "TotalSharesOut", C.to_decimal),
        Field("TotalSharesOutstandingDate", None, g + "TotalSharesOut/@Date", C.to_date),
        Field("TotalFloat", None, g + "TotalSharesOut/@TotalFloat", C.to_decimal),
        Field("CommonShareholders", None, g + "CommonShareholders", C.to_decimal),
        Field("CommonShareholdersDate", None, g + "CommonShareholders/@Date", C.to_date),
        Field("IncorporationDate", None, g + "IncorporatedIn/@Date"),
        Field("CountryIncorporatedIn", None, g + "IncorporatedIn/@Country"),
        Field("PublicSince", None, g + "PublicSince"),
    ], tail=[C.insert_time(at).alias("DataWarehouseInsertTime")])


def auditors(docs: DataFrame, at=None) -> DataFrame:
    """One row per //Advisors//Auditor: auditor code and name."""
    return shred(docs, [Step("adv", "Advisors"), Step("aud", "Auditor")], COMPANY_HEADER + [
        Field("AuditorCode", "aud", "@Code"),
        Field("AuditorName", "aud", "@Name"),
    ], tail=[C.insert_time(at).alias("DataWarehouseInsertTime")])


def company_contacts(docs: DataFrame) -> DataFrame:
    """One row per //ContactInfo//Address, joined on the company to its pivoted street lines.

    Street line n is the greatest StreetAddress text with @Line n over all of the company's
    documents. Companies without street lines drop; AddressText is the formatted postal address.
    """
    addresses = shred(docs, [Step("ci", "ContactInfo"), Step("adr", "Address")], COMPANY_HEADER + [
        Field("ContactName", "ci", "ContactPerson/ContactName"),
        Field("ContactTitle", "ci", "ContactPerson/ContactTitle"),
        Field("EMail", "ci", "EMail"),
        Field("City", "adr", "City", C.blank_null),
        Field("StateOrRegion", "adr", "StateOrRegion", C.blank_null),
        Field("PostalCode", "adr", "PostalCode", C.blank_null),
        Field("_CountryText", "adr", "Country"),
        Field("CountryCode", "adr", "Country/@Code", C.blank_null),
        Field("_CodeText", "adr", "Country/@Code"),
    ])
    lines = shred(docs, [Step("ci", "ContactInfo"), Step("sa", "StreetAddress")], [
        Field("RepNo", None, "/RepNo"),
        Field("OrganizationPermID", None, "/OrganizationPermID"),
        Field("Line", "sa", "@Line"),
        Field("Street", "sa", ""),
    ])
    streets = pivot_max(lines, ["RepNo", "OrganizationPermID"], "Line", "Street",
                        {"1": "StreetAddressLine1", "2": "StreetAddressLine2", "3": "StreetAddressLine3"})
    joined = addresses.join(streets, ["RepNo", "OrganizationPermID"], "inner")
    street_cols = [C.blank_null(F.col(f"StreetAddressLine{n}")).alias(f"StreetAddressLine{n}") for n in (1, 2, 3)]
    return joined.select(
        *[F.col(c) for c in ("RepNo", "OrganizationPermID", "CompanyName", "CompanyNameType", "ProductionDate",
                             "ContactName", "ContactTitle", "EMail")],
        *street_cols,
        "City", "StateOrRegion", "PostalCode",
        C.blank_null(F.col("_CountryText")).alias("Country"),
        "CountryCode",
        format_address([C.blank_null(F.col(f"StreetAddressLine{n}")) for n in (1, 2, 3)],
                       F.col("City"), F.col("StateOrRegion"), F.col("PostalCode"),
                       F.col("_CountryText"), F.col("_CodeText")).alias("AddressText"),
        *C.carried(joined),
    )


def index_memberships(docs: DataFrame, at=None) -> DataFrame:
    """One row per //IndexMemberships//ConstituentOf: index code and name."""
    return shred(docs, [Step("im", "IndexMemberships"), Step("co", "ConstituentOf")], COMPANY_HEADER + [
        Field("IndexRIC", "co", "@IndexRIC"),
        Field("Index", "co", ""),
    ], tail=[C.insert_time(at).alias("DataWarehouseInsertTime")])


def industry_classes(docs: DataFrame, at=None) -> DataFrame:
    """One row per //IndustryClassification//Taxonomy//Detail: scheme, code, description, order."""
    return shred(docs, [Step("ic", "IndustryClassification"), Step("tx", "Taxonomy"), Step("dt", "Detail")],
                 COMPANY_HEADER + [
                     Field("IndustrialClassificationTaxonomyType", "tx", "@Type"),
                     Field("Code", "dt", "@Code"),
                     Field("Description", "dt", "@Description"),
                     Field("Order", "dt", "@Order"),
                 ], tail=[C.insert_time(at).alias("DataWarehouseInsertTime")])


ISSUE_KEYS = ["RepNo", "OrganizationPermID", "IssueID", "IssueType", "IssueOrder"]


def issues(docs: DataFrame, at=None) -> DataFrame:
    """One row per //IssueInformation//Issue//IssueDetails, joined to the issue's cross-reference ids.

    InstrumentPermID and QuotePermID are the greatest //IssueXref text of that @Type over all of the
    company's documents for the same issue; issues without any IssueXref drop.
    """
    issue_steps = [Step("ii", "IssueInformation"), Step("iss", "Issue")]
    issue_fields = [Field("IssueType", "iss", "@Type"), Field("IssueOrder", "iss", "@Order"),
                    Field("IssueID", "iss", "@ID")]
    details = shred(docs, issue_steps + [Step("det", "IssueDetails")], COMPANY_HEADER + issue_fields + [
        Field("ParCurrency", "det", "@ParCurrency"),
        Field("ParValue", "det", "@ParValue"),
        Field("ConversionFactor", "det", "@ConversionFactor"),
        Field("Votes", "det", "@Votes"),
        Field("TreasurySharesDate", "det", "@ShsTreasDate", C.to_date),
        Field("TreasuryShares", "det", "@ShsTreas"),
        Field("SharesIssuedDate", "det", "@ShsIssuedDate", C.to_date),
        Field("SharesIssued", "det", "@ShsIssued", C.to_decimal),
        Field("FloatDate", "det", "@FloatDate", C.to_date),
        Field("Float", "det", "@Float", C.to_decimal),
        Field("SharesOutstandingDate", "det", "@ShsOutDate", C.to_date),
        Field("SharesOutstanding", "det", "@ShsOut", C.to_decimal),
        Field("SharesAuthorizedDate", "det", "@ShsAuthorizedDate", C.to_date),
        Field("SharesAuthorized", "det", "@ShsAuthorized", C.to_decimal),
    ])
    xrefs = shred(docs, issue_steps + [Step("xr", "IssueXref")], [
        Field("RepNo", None, "/RepNo"), Field("OrganizationPermID", None, "/OrganizationPermID"),
        *issue_fields, Field("XrefType", "xr", "@Type"), Field("Xref", "xr", ""),
    ])
    ids = pivot_max(xrefs, ISSUE_KEYS, "XrefType", "Xref",
                    {"InstrumentPermID": "InstrumentPermID", "QuotePermID": "QuotePermID"})
    joined = details.join(ids, ISSUE_KEYS, "inner")
    head = [f.name for f in COMPANY_HEADER] + ["IssueType", "IssueOrder", "IssueID"]
    rest = [c for c in details.columns if c not in head]
    return joined.select(*head, *rest, "InstrumentPermID", "QuotePermID",
                         C.insert_time(at).alias("DataWarehouseInsertTime"))


def officer_names(docs: DataFrame) -> DataFrame:
    """One row per //OfficersInfo//Officer having an //Info; name parts are the greatest Info text per @Type.

    Officers equal in every other column merge into one row, also across documents.
    """
    officers = shred(docs, OFFICERS, officer_header("off") + [
        Field("SubmissionType", "off", "Submission/@Type"),
        Field("SubmissionDay", "off", "Submission/@Day"),
        Field("SubmissionMonth", "off", "Submission/@Month"),
        Field("SubmissionYear", "off", "Submission/@Year"),
        Field("_infos", "off", expr=lambda at: X.keyed_texts(F.col("tree"), at, "Info")),
    ])
    return merge_keyed_pairs(officers.filter(F.size("_infos") > 0), "_infos",
                             {t: name_column(t) for t in GI_NAME_TYPES})


def officer_tenure(docs: DataFrame) -> DataFrame:
    """One row per //OfficersInfo//Officer with the 12 tenure date parts (strings, as delivered)."""
    return shred(docs, OFFICERS, officer_header("off") + [
        Field(name, "off", "NameAndTitle/TenureDates/" + path) for name, path in TENURE_PARTS])


def officer_titles(docs: DataFrame) -> DataFrame:
    """One row per //OfficersInfo//Officer//Designation//Title, with the designation's dates."""
    return shred(docs, OFFICERS + [Step("des", "Designation"), Step("ttl", "Title")],
                 officer_header("off") + designation_fields("des", "ttl"))


def designation_fields(des: str, ttl: str) -> list[Field]:
    return [
        Field("DesignationStartDay", des, "Start/@Day"),
        Field("DesignationStartMonth", des, "Start/@Month"),
        Field("DesignationStartYear", des, "Start/@Year"),
        Field("DesignationEndDay", des, "End/@Day"),
        Field("DesignationEndMonth", des, "End/@Month"),
        Field("DesignationEndYear", des, "End/@Year"),
        Field("LongTitle", des, "LongTitle"),
        Field("TitleOrder", ttl, "@Order"),
        Field("TitleID", ttl, "@ID"),
        Field("Title", ttl, ""),
    ]


def phone_numbers(docs: DataFrame) -> DataFrame:
    """One row per //ContactInfo//PhoneNumbers//Phone: type and number parts."""
    return shred(docs, [Step("ci", "ContactInfo"), Step("pn", "PhoneNumbers"), Step("ph", "Phone")],
                 COMPANY_HEADER + [
                     Field("PhoneType", "ph", "@Type"),
                     Field("CountryPhoneCode", "ph", "CountryPhoneCode"),
                     Field("CityAreaCode", "ph", "CityAreaCode"),
                     Field("Number", "ph", "Number"),
                 ])


def company_texts(docs: DataFrame, at=None) -> DataFrame:
    """One row per //TextInfo//Text: body, type, language and source filing."""
    return shred(docs, [Step("ti", "TextInfo"), Step("tx", "Text")], COMPANY_HEADER + [
        Field("TextType", "tx", "@Type"),
        Field("TextLastUpdated", "tx", "@LastUpdated"),
        Field("TextLanguage", "tx", "@Lang"),
        Field("TextSourceFilingType", "tx", "@SourceFilingType"),
        Field("SourceFilingDate", "tx", "@SourceFilingDate", C.to_timestamp_ntz),
        Field("Text", "tx", ""),
    ], tail=[C.insert_time(at).alias("DataWarehouseInsertTime")])


def web_links(docs: DataFrame, at=None) -> DataFrame:
    """One row per //WebLinksInfo//WebSite, with the link block's last-updated time."""
    return shred(docs, [Step("wl", "WebLinksInfo"), Step("ws", "WebSite")], COMPANY_HEADER + [
        Field("WebLinkInfoLastUpdated", "wl", "@LastUpdated", C.to_timestamp_ntz),
        Field("WebSiteType", "ws", "@Type"),
        Field("WebSite", "ws", ""),
    ], tail=[C.insert_time(at).alias("DataWarehouseInsertTime")])


# Published table name -> shredding function, in publishing order.
GENERAL_INFO_TABLES = {
    "gi_companies": companies,
    "gi_auditors": auditors,
    "gi_company_contacts": company_contacts,
    "gi_index_memberships": index_memberships,
    "gi_industry_classes": industry_classes,
    "gi_issues": issues,
    "gi_officer_names": officer_names,
    "gi_officer_tenure": officer_tenure,
    "gi_officer_titles": officer_titles,
    "gi_phone_numbers": phone_numbers,
    "gi_company_texts": company_texts,
    "gi_web_links": web_links,
}


def run_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), companies)


def run_auditors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), auditors)


def run_company_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), company_contacts, store=True)


def run_index_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), index_memberships)


def run_industry_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), industry_classes)


def run_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), issues, store=True)


def run_officer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), officer_names)


def run_officer_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), officer_tenure)


def run_officer_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), officer_titles)


def run_phone_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), phone_numbers)


def run_company_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), company_texts)


def run_web_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), web_links)
