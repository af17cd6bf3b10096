"""Officers-and-directors feed: twelve officer tables shredded from ``officer_docs``.

An officer is an ``Officer`` element exactly two levels below the document root; the ``Officer``
inside an ``Affiliation`` is a different person and never makes rows of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import casts as C
from feedloom.functions import xml as X
from feedloom.operators.shred import Field, Step, shred
from feedloom.operators.xmltree import parse_documents, shred_documents, well_formed
from feedloom.operators.keys import merge_keyed_pairs
from feedloom.plans.general_info import TENURE_PARTS, designation_fields, name_column
from feedloom.sources.tables import read_table

OFFICER = Step("off", "Officer", depth=2)

COMPANY_HEADER = [
    Field("RepNo", None, "/RepNo"),
    Field("OrganizationPermID", None, "/OrganizationPermID"),
    Field("CompanyName", None, "/CompanyName"),
    Field("CompanyNameType", None, "/CompanyName/@Type"),
    Field("ProductionDate", None, "/Production/@Date", C.to_timestamp_ntz),
]


def person_header(production: str = "Production") -> list[Field]:
    """Company and officer header of the person-oriented tables."""
    return [
        Field("RepNo", None, "/RepNo"),
        Field("OrganizationPermID", None, "/OrganizationPermID"),
        Field("CompanyName", None, "/CompanyName"),
        Field(production, None, "/Production/@Date", C.to_timestamp_ntz),
        Field("OfficerPermID", "off", "@OfficerPermID"),
        Field("Active", "off", "@Active"),
        Field("Status", "off", "@Status"),
        Field("Rank", "off", "@Rank"),
        Field("ID", "off", "@ID"),
        Field("PersonID", "off", "Person/@ID"),
        Field("PersonPermID", "off", "Person/@PersonPermID"),
        Field("PersonActive", "off", "Person/@Active"),
    ]


OFFICER_PERM_ID = Field("OfficerPermID", "off", "@OfficerPermID")

# Compensation account codes, in output order.
COMPENSATION_CODES = ["SAL", "BON", "OAC", "TAC", "RSA", "LTP", "AOC", "TLC", "NEC", "FYT"]

# Name parts pivoted from Info/@Type, in output order; 'Middle/Initial' is stored as Middle_Or_Initial.
PERSON_NAME_TYPES = ["Prefix", "FirstName", "Middle/Initial", "LastName", "Suffix", "PreferredName", "Age", "Sex"]


def _stamp(at) -> list[Column]:
    return [C.insert_time(at).alias("DataWareHouseInsertTime")]


def officer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed officer documents, parsed."""
    return well_formed(parse_documents(read_table(spark, tables_dir, "officer_docs")))


def affiliations(docs: DataFrame, at=None) -> DataFrame:
    """One row per Officer//Affiliation: the other company and the officer's role there."""
    return shred(docs, [OFFICER, Step("aff", "Affiliation")], COMPANY_HEADER + [
        OFFICER_PERM_ID,
        Field("AffiliatedRepNo", "aff", "Company/@RepNo"),
        Field("AffiliatedOrganizationPermID", "aff", "Company/@OrganizationPermID"),
        Field("AffiliatedCompanyName", "aff", "Company/@Name"),
        Field("AffiliatedOfficerID", "aff", "Officer/@ID"),
        Field("AffiliatedOfficerPermID", "aff", "Officer/@OfficerPermID"),
        Field("AffiliatedOfficerTitle", "aff", "Officer/@Title"),
        Field("AffiliatedOfficerActiveStatus", "aff", "Officer/@Active"),
    ], tail=_stamp(at))


def biographies(docs: DataFrame, at=None) -> DataFrame:
    """One row per Officer//Text under any parent: text type and body."""
    return shred(docs, [OFFICER, Step("txt", "Text")], person_header() + [
        Field("TextType", "txt", "@Type"),
        Field("Text", "txt", ""),
    ], tail=_stamp(at))


def certifications(docs: DataFrame, at=None) -> DataFrame:
    """One row per Officer//PersonInformation//Certifications//Certificate."""
    return shred(docs, [OFFICER, Step("pi", "PersonInformation"), Step("crs", "Certifications"),
                        Step("crt", "Certificate")], person_header() + [
        Field("LastModified", "pi", "LastModified/@Date"),
        Field("CertificateID", "crt", "@ID"),
        Field("Certificate", "crt", ""),
    ], tail=_stamp(at))


def committees(docs: DataFrame, at=None) -> DataFrame:
    """One row per Officer//Committee: committee, position title and date parts."""
    return shred(docs, [OFFICER, Step("com", "Committee")], COMPANY_HEADER + [
        OFFICER_PERM_ID,
        Field("CommitteeID", "com", "CommitteeName/@ID"),
        Field("CommitteeName", "com", "CommitteeName"),
        Field("CommitteePositionTitle", "com", "Title"),
        Field("CommitteePositionStartYear", "com", "Start/@Year"),
        Field("CommitteePositionStartMonth", "com", "Start/@Month"),
        Field("CommitteePositionStartDay", "com", "Start/@Day"),
        Field("CommitteePositionEndYear", "com", "End/@Year"),
        Field("CommitteePositionEndMonth", "com", "End/@Month"),
        Field("CommitteePositionEndDay", "com", "End/@Day"),
    ], tail=_stamp(at))


def compensation_pairs(block_tag: str, convert: C.Cast | None = C.to_decimal):
    """(code, amount) pairs of every //block//Compensation below a compensation period; amounts stay text without ``convert``."""
    def pairs(period: Column) -> Column:
        tree = F.col("tree")
        blocks = X.descendants(tree, period, block_tag)
        return F.flatten(F.transform(blocks, lambda b: X.keyed_texts(tree, b["i"], "Compensation", "COA", convert)))
    return pairs


def compensation(docs: DataFrame, block_tag: str, at=None) -> DataFrame:
    """One row per Officer//CompensationPeriod holding //block_tag//Compensation elements.

    Each code column is the numeric maximum of that @COA's amounts; other codes are ignored and no
    totals are computed. Periods equal in all other columns merge, also across documents.
    """
    periods = shred(docs, [OFFICER, Step("cp", "CompensationPeriod")], COMPANY_HEADER + [
        OFFICER_PERM_ID,
        Field("CompensationPeriodEndDate", "cp", "@EndDate", C.to_date),
        Field("CompensationSubmissionType", "cp", "Submission/@Type"),
        Field("CompensationSubmissionYear", "cp", "Submission/@Year"),
        Field("CompensationSubmissionMonth", "cp", "Submission/@Month"),
        Field("CompensationSubmissionDay", "cp", "Submission/@Day"),
        Field("CompensationCurrency", "cp", "CompensationCurrency"),
        Field("_pairs", "cp", expr=compensation_pairs(block_tag, None)),
    ]).filter(F.size("_pairs") > 0)
    return merge_keyed_pairs(periods, "_pairs", {code: code for code in COMPENSATION_CODES}, _stamp(at), C.to_decimal)


def std_compensation(docs: DataFrame, at=None) -> DataFrame:
    """Standardized compensation per officer and period, pivoted on the ten account codes."""
    return compensation(docs, "StandardizedCompensation", at)


def cs_compensation(docs: DataFrame, at=None) -> DataFrame:
    """Company-specific compensation per officer and period, pivoted on the same ten codes."""
    return compensation(docs, "CompanySpecificCompensation", at)


def education(docs: DataFrame, at=None) -> DataFrame:
    """One row per outer Degree directly under Officer//PersonInformation//EducationHistory.

    The inner Degree element supplies DegreeID and Degree and makes no row itself.
    """
    return shred(docs, [OFFICER, Step("pi", "PersonInformation"), Step("eh", "EducationHistory"),
                        Step("deg", "Degree", direct=True)], person_header() + [
        Field("LastModified", "pi", "LastModified/@Date"),
        Field("DegreeOrder", "deg", "@Order"),
        Field("CollegeID", "deg", "College/@ID"),
        Field("College", "deg", "College"),
        Field("GraduationYear", "deg", "Graduation/@Year"),
        Field("DegreeID", "deg", "Degree/@ID"),
        Field("Degree", "deg", "Degree"),
        Field("MajorID", "deg", "Major/@ID"),
        Field("Major", "deg", "Major"),
    ], tail=_stamp(at))


def persons(docs: DataFrame, at=None) -> DataFrame:
    """One row per Officer//PersonInformation having an //Info: birth date parts and name parts.

    Name parts are the greatest Info text per @Type; rows equal in all other columns merge, also
    across documents.
    """
    rows = shred(docs, [OFFICER, Step("pi", "PersonInformation")], person_header("ProductionDate") + [
        Field("LastModified", "pi", "LastModified/@Date"),
        Field("BirthYear", "pi", "Name/Birth/@Year"),
        Field("BirthMonth", "pi", "Name/Birth/@Month"),
        Field("BirthDay", "pi", "Name/Birth/@Day"),
        Field("_infos", "pi", expr=lambda at: X.keyed_texts(F.col("tree"), at, "Info")),
    ]).filter(F.size("_infos") > 0)
    return merge_keyed_pairs(rows, "_infos", {t: name_column(t) for t in PERSON_NAME_TYPES}, _stamp(at))


def submissions(docs: DataFrame, at=None) -> DataFrame:
    """One row per Submission that is a direct child of an officer (not those of compensation periods)."""
    return shred(docs, [OFFICER, Step("sub", "Submission", direct=True)], person_header() + [
        Field("SubmissionType", "sub", "@Type"),
        Field("SubmissionDay", "sub", "@Day"),
        Field("SubmissionMonth", "sub", "@Month"),
        Field("SubmissionYear", "sub", "@Year"),
    ], tail=_stamp(at))


def tenure(docs: DataFrame, at=None) -> DataFrame:
    """One row per officer with the 12 tenure date parts; officers without dates have NULLs."""
    return shred(docs, [OFFICER], person_header() + [
        Field(name, "off", "PositionInformation/TenureDates/" + path) for name, path in TENURE_PARTS],
        tail=_stamp(at))


def titles(docs: DataFrame, at=None) -> DataFrame:
    """One row per Officer//PositionInformation//Titles//Designation//Title."""
    return shred(docs, [OFFICER, Step("pos", "PositionInformation"), Step("tts", "Titles"),
                        Step("des", "Designation"), Step("ttl", "Title")],
                 person_header() + designation_fields("des", "ttl"), tail=_stamp(at))


def contacts(docs: DataFrame, at=None) -> DataFrame:
    """One row per Officer//ContactInformation//PhoneNumbers: e-mail, web site and the first Phone."""
    return shred(docs, [OFFICER, Step("ci", "ContactInformation"), Step("pn", "PhoneNumbers")],
                 COMPANY_HEADER + [
                     OFFICER_PERM_ID,
                     Field("EMail", "ci", "EMail"),
                     Field("Website", "ci", "Website"),
                     Field("PhoneType", "pn", "Phone/@Type"),
                     Field("CountryPhoneCode", "pn", "Phone/CountryPhoneCode"),
                     Field("CityAreaCode", "pn", "Phone/CityAreaCode"),
                     Field("Number", "pn", "Phone/Number"),
                 ], tail=_stamp(at))


# Published table name -> shredding function, in publishing order.
OFFICER_TABLES = {
    "od_affiliations": affiliations,
    "od_biographies": biographies,
    "od_certifications": certifications,
    "od_committees": committees,
    "od_std_compensation": std_compensation,
    "od_cs_compensation": cs_compensation,
    "od_education": education,
    "od_persons": persons,
    "od_submissions": submissions,
    "od_tenure": tenure,
    "od_titles": titles,
    "od_contacts": contacts,
}


def run_affiliations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), affiliations)


def run_biographies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), biographies)


def run_certifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), certifications)


def run_committees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), committees)


def run_std_compensation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), std_compensation)


def run_cs_compensation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), cs_compensation)


def run_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), education)


def run_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), persons)


def run_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), submissions)


def run_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), tenure)


def run_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), titles)


def run_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), contacts)
