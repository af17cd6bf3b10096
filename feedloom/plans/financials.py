"""Financial statements: layouts, reported values and the published statement tables.

Two families share one document shape. Standardized (STD) values carry an account code ``FV/@COA``
and join their layout on it; company-specific (CSF) values carry a line id ``FV/@LineID`` (text,
so '010' is delivered as such) and join the layout's integer line id. Values are found along
``//FinancialStatements//Period//PeriodFilings//PeriodFiling//Statement//FV`` and carry 68 company,
period, filing and statement columns. The filing type, end date and statement date of a value
come from its period's first filing; the other filing columns from its own filing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import casts as C
from feedloom.operators.latest import latest_per_key
from feedloom.operators.shred import Field, Step, shred
from feedloom.operators.xmltree import parse_documents, shred_documents, well_formed
from feedloom.session import stored
from feedloom.sources.tables import read_table

_CI = "/ReferenceInformation/CompanyInformation/"
_SI = "/ReferenceInformation/StatementInfo/"
_AV = "/FinancialInformation/Availability/"
_PFH = "PeriodFilingHeader/"
_SH = "StatementHeader/"

FINANCIAL_HEADER = [
    Field("RepNo", None, "/RepNo"),
    Field("CompanyName", None, _CI + "Company/@Name"),
    Field("CompanyType", None, _CI + "Company/@Type"),
    Field("ActiveStatus", None, _CI + "Company/@ActiveStatus"),
    Field("OtherLastModified", None, _CI + "LastModified/@Other", C.to_date),
    Field("FinancialsLastModified", None, _CI + "LastModified/@Financials", C.to_date),
    Field("LastInterimFinancialsDate", None, _CI + "LatestFinancials/@Interim", C.to_date),
    Field("LastAnnualFinancialsDate", None, _CI + "LatestFinancials/@Annual", C.to_date),
    Field("ReportingCurrency", None, _CI + "ReportingCurrency"),
    Field("ExchangeRateDate", None, _CI + "ReportingCurrency/@ExRateDate", C.to_date),
    Field("USDToReportingCurrencyExchangeRate", None, _CI + "ReportingCurrency/@USDToRepExRate", C.to_double),
    Field("CurrentAuditorName", None, _CI + "CurrentAuditor/@Name"),
    Field("CurrentAuditorCode", None, _CI + "CurrentAuditor/@Code"),
    Field("COAType", None, _SI + "COAType"),
    Field("BalanceSheetDisplay", None, _SI + "BalanceSheetDisplay"),
    Field("CashFlowMethod", None, _SI + "CashFlowMethod"),
    Field("AnnualCASCode", None, _AV + "AnnualCAS/@Code"),
    Field("InterimsCode", None, _AV + "Interims/@Code"),
    Field("InterimINCCode", None, _AV + "InterimINC/@Code"),
    Field("InterimBALCode", None, _AV + "InterimBAL/@Code"),
    Field("InterimCASCode", None, _AV + "InterimCAS/@Code"),
    Field("PeriodType", "per", "@PeriodType"),
    Field("PeriodEndDate", "per", "@PeriodEndDate"),
    Field("InterimNumber", "per", "PeriodHeader/FiscalPeriod/@InterimNumber", C.to_bigint),
    Field("InterimType", "per", "PeriodHeader/FiscalPeriod/@InterimType"),
    Field("IsHybrid", "per", "PeriodHeader/FiscalPeriod/@IsHybrid"),
    Field("FiscalMonth", "per", "PeriodHeader/FiscalPeriod/@FiscalMonth", C.to_bigint),
    Field("Year", "per", "PeriodHeader/FiscalPeriod/@Year", C.to_bigint),
    Field("FilingPeriodType", "per", "PeriodFilings/PeriodFiling/@PeriodType"),
    Field("FilingPeriodEndDate", "per", "PeriodFilings/PeriodFiling/@PeriodEndDate"),
    Field("StatementDate2", "per", "PeriodFilings/PeriodFiling/@StatementDate"),
    Field("FinalFiling", "pf", _PFH + "FinalFiling", C.to_bigint),
    Field("OriginalAnnouncement", "pf", _PFH + "OriginalAnnouncement", C.to_timestamp_ntz),
    Field("FilingCurRepToConvExRate", "pf", _PFH + "Currencies/@RepToConvExRate", C.to_double),
    Field("FilingCurReported", "pf", _PFH + "Currencies/@Reported"),
    Field("FilingCurConvertedTo", "pf", _PFH + "Currencies/@ConvertedTo"),
    Field("UnitsReported", "pf", _PFH + "Units/@Reported"),
    Field("UnitsConvertedTo", "pf", _PFH + "Units/@ConvertedTo"),
    Field("AuditorName", "pf", _PFH + "Auditor/@Name"),
    Field("AuditorCode", "pf", _PFH + "Auditor/@Code"),
    Field("AuditorOpinion", "pf", _PFH + "Auditor/@Opinion"),
    Field("AuditorOpinionCode", "pf", _PFH + "Auditor/@OpinionCode"),
    Field("InterimDetailsType", "pf", _PFH + "InterimDetails/@Type"),
    Field("InterimDetailsNumber", "pf", _PFH + "InterimDetails/@Number"),
    Field("StatementType", "st", "@Type"),
    Field("StatementPeriodType", "st", "@PeriodType"),
    Field("StatementPeriodEndDate", "st", "@PeriodEndDate", C.to_date),
    Field("StatementDate", "st", "@StatementDate", C.to_date),
    Field("CompleteStatement", "st", _SH + "CompleteStatement"),
    Field("Flash", "st", _SH + "Flash"),
    Field("PeriodLength", "st", _SH + "PeriodLength"),
    Field("PeriodLengthType", "st", _SH + "PeriodLength/@Type"),
    Field("PeriodLengthCode", "st", _SH + "PeriodLength/@Code"),
    Field("UpdateType", "st", _SH + "UpdateType"),
    Field("UpdateTypeCode", "st", _SH + "UpdateType/@Code"),
    Field("Source", "st", _SH + "Source"),
    Field("SourceDate", "st", _SH + "Source/@Date", C.to_date),
    Field("SourceFilingID", "st", _SH + "SourceFiling/@ID"),
    Field("IsInternal", "st", _SH + "SourceFiling/@IsInternal"),
    Field("StatementOriginalAnnouncement", "st", _SH + "OriginalAnnouncement"),
    Field("DocumentID", "st", _SH + "Document/@ID"),
    Field("DocumentIsInternal", "st", _SH + "Document/@IsInternal"),
    Field("SystemDate", "st", _SH + "SystemDate"),
    Field("StatementLastUpdated", "st", _SH + "StatementLastUpdated"),
    Field("ReportedAccountingStandard", "st", _SH + "ReportedAccountingStandard"),
    Field("Consolidated", "st", _SH + "Consolidated"),
    Field("RestatementReason", "st", _SH + "RestatementReason"),
    Field("RestatementReasonType", "st", _SH + "RestatementReason/@Type"),
]
HEADER_NAMES = [f.name for f in FINANCIAL_HEADER]

VALUE_CHAIN = [Step("fs", "FinancialStatements"), Step("per", "Period"), Step("pfs", "PeriodFilings"),
               Step("pf", "PeriodFiling"), Step("st", "Statement"), Step("fv", "FV")]
LAYOUT_CHAIN = [Step("fi", "FinancialInformation", direct=True), Step("fl", "FinancialsLayout", direct=True),
                Step("lay", "Layout"), Step("mi", "MapItem")]

STD_LAYOUT_COLUMNS = ["RepNo", "LayoutType", "Agg", "COA", "Display", "Level", "LineID", "Precision", "Description"]
CSF_LAYOUT_COLUMNS = ["RepNo", "LayoutType", "LineID", "STDLineID", "COA", "Display", "Description"]


def raw_financials(spark: SparkSession, tables_dir: str, family: str, feed: str | None = None) -> DataFrame:
    """Raw documents of one family ('std' or 'csf'), optionally of one feed ('ANN' or 'INT')."""
    raw = read_table(spark, tables_dir, f"{family}_fin_docs")
    return raw if feed is None else raw.filter(F.col("feed") == F.lit(feed))


def financial_documents(spark: SparkSession, tables_dir: str, family: str, feed: str | None = None) -> DataFrame:
    """Well-formed documents of :func:`raw_financials`, parsed."""
    return well_formed(parse_documents(raw_financials(spark, tables_dir, family, feed)))


def std_values(docs: DataFrame, keep=("feed",)) -> DataFrame:
    """Every standardized value: the 68 header columns, COA and Amount (and the ``keep`` columns first)."""
    return shred(docs, VALUE_CHAIN, FINANCIAL_HEADER + [
        Field("COA", "fv", "@COA"), Field("Amount", "fv", "", C.to_double)], keep=list(keep))


def csf_values(docs: DataFrame, keep=("feed",)) -> DataFrame:
    """Every company-specific value: the 68 header columns, LineID (as delivered) and Amount."""
    return shred(docs, VALUE_CHAIN, FINANCIAL_HEADER + [
        Field("LineID", "fv", "@LineID"), Field("Amount", "fv", "", C.to_double)], keep=list(keep))


def _layout_rows(docs: DataFrame, fields: list[Field], keep=()) -> DataFrame:
    return shred(docs, LAYOUT_CHAIN, [Field("RepNo", None, "/RepNo"), Field("ProductionDate", None, "/Production/@Date", C.to_timestamp_ntz),
                                      Field("LayoutType", "lay", "@Type")] + fields,
                 keep=list(keep))


def std_layout_rows(docs: DataFrame, keep=(), dated: bool = False) -> DataFrame:
    """Unsorted standardized layout lines, one per /FinancialInformation/FinancialsLayout//Layout//MapItem."""
    rows = _layout_rows(docs, [
        Field("Agg", "mi", "@Agg"), Field("COA", "mi", "@COA"), Field("Display", "mi", "@Display"),
        Field("Level", "mi", "@Level"), Field("LineID", "mi", "@LineID", C.to_bigint),
        Field("Precision", "mi", "@Precision"), Field("Description", "mi", "")], keep)
    return rows.select(*keep, *["ProductionDate"][:dated], *STD_LAYOUT_COLUMNS)


def csf_layout_rows(docs: DataFrame, keep=(), dated: bool = False) -> DataFrame:
    """Unsorted company-specific layout lines with their integer LineID and standardized mapping."""
    rows = _layout_rows(docs, [
        Field("LineID", "mi", "@LineID", C.to_bigint), Field("STDLineID", "mi", "@STDLineID"),
        Field("COA", "mi", "@COA"), Field("Display", "mi", "@Display"), Field("Description", "mi", "")], keep)
    return rows.select(*keep, *["ProductionDate"][:dated], *CSF_LAYOUT_COLUMNS)


def sort_layout(layout: DataFrame) -> DataFrame:
    """Layout order: RepNo, LayoutType, LineID ascending, NULLs last (a global sort; only for output)."""
    return layout.orderBy(F.asc_nulls_last("RepNo"), F.asc_nulls_last("LayoutType"), F.asc_nulls_last("LineID"))


def one_line_each(layout: DataFrame, key: list[str]) -> DataFrame:
    """One layout line for each key, however often a company's layout is delivered.

    The newest delivery that has the line decides, and between lines of one delivery the greatest by their columns.
    """
    rest = [c for c in layout.columns if c not in (*key, "ProductionDate")]
    return latest_per_key(layout, key, ["ProductionDate"], rest)


def std_financials(values: DataFrame, layout: DataFrame) -> DataFrame:
    """Values joined to layout lines on RepNo, StatementType = LayoutType and COA (77 columns).

    An inner equi-join: values without a layout line drop, and each other value has one.
    Neither side is broadcast, since both grow with the number of companies; AQE may still pick a
    broadcast at run time from measured sizes.
    """
    v = values.alias("v")
    lay = one_line_each(layout, ["RepNo", "LayoutType", "COA"]).alias("l")
    joined = v.join(lay, (F.col("v.RepNo") == F.col("l.RepNo")) & (F.col("v.StatementType") == F.col("l.LayoutType"))
                    & (F.col("v.COA") == F.col("l.COA")), "inner")
    return joined.select(*[F.col(f"v.{c}") for c in HEADER_NAMES], F.col("v.COA"), F.col("v.Amount"),
                         *[F.col(f"l.{c}") for c in ["Description", "LayoutType", "Agg", "Display", "Level",
                                                      "LineID", "Precision"]])


def line_number(text_col):
    """A delivered line id as an integer for matching ('010' is 10); non-numeric text never matches."""
    return F.expr(f"try_cast(nullif({text_col}, '') as bigint)")


def csf_financials(values: DataFrame, layout: DataFrame) -> DataFrame:
    """Values joined to layout lines on RepNo, StatementType = LayoutType and integer LineID (75 columns).

    The output keeps the value's LineID text as delivered.
    """
    v = values.withColumn("_line", line_number("LineID")).alias("v")
    lay = one_line_each(layout, ["RepNo", "LayoutType", "LineID"]).alias("l")
    joined = v.join(lay, (F.col("v.RepNo") == F.col("l.RepNo")) & (F.col("v.StatementType") == F.col("l.LayoutType"))
                    & (F.col("v._line") == F.col("l.LineID")), "inner")
    return joined.select(*[F.col(f"v.{c}") for c in HEADER_NAMES], F.col("v.LineID"), F.col("v.Amount"),
                         *[F.col(f"l.{c}") for c in ["Description", "LayoutType", "STDLineID", "COA", "Display"]])


def std_statements(docs: DataFrame) -> DataFrame:
    """Published standardized statements of the given documents."""
    return std_financials(std_values(docs, keep=()), std_layout_rows(docs, dated=True))


def csf_statements(docs: DataFrame) -> DataFrame:
    """Published company-specific statements of the given documents."""
    return csf_financials(csf_values(docs, keep=()), csf_layout_rows(docs, dated=True))


def run_std_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_layout(stored(shred_documents(raw_financials(spark, tables_dir, "std"), std_layout_rows), "layout"))


def run_csf_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_layout(stored(shred_documents(raw_financials(spark, tables_dir, "csf"), csf_layout_rows), "layout"))


def run_std_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(raw_financials(spark, tables_dir, "std"), std_values)


def run_csf_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(raw_financials(spark, tables_dir, "csf"), csf_values)


def run_std_financials_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(raw_financials(spark, tables_dir, "std", "ANN"), std_statements, store=True)


def run_std_financials_interim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(raw_financials(spark, tables_dir, "std", "INT"), std_statements, store=True)


def run_csf_financials_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(raw_financials(spark, tables_dir, "csf", "ANN"), csf_statements, store=True)


def run_csf_financials_interim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(raw_financials(spark, tables_dir, "csf", "INT"), csf_statements, store=True)
