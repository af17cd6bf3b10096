"""Reports on companies and those they compete with: shared officers and profit margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import xml as X
from feedloom.operators.latest import latest_per_key
from feedloom.operators.shred import Field, shred
from feedloom.operators.xmltree import shred_documents
from feedloom.plans import financials as FIN
from feedloom.plans.analytics import DOC_KEY, STATEMENT_KEY, competitor_pairs, latest_statement_amounts
from feedloom.plans.company_reports import is_day
from feedloom.plans.officers import OFFICER
from feedloom.session import stored
from feedloom.sources.tables import read_table

INTERLOCK = ["RepNo", "OfficerPermID", "AffiliatedRepNo"]


def current_roles(docs: DataFrame) -> DataFrame:
    """RepNo, OfficerPermID, AffiliatedRepNo, title: the affiliations in each company's latest officer delivery."""
    def roles(at: Column) -> Column:
        tree = F.col("tree")

        def of_officer(officer: Column) -> Column:
            return F.transform(X.descendants(tree, officer["i"], "Affiliation"), lambda held: F.struct(
                X.own_value(officer, "@OfficerPermID").alias("OfficerPermID"),
                X.value(tree, held["i"], "Company/@RepNo").alias("AffiliatedRepNo"),
                X.value(tree, held["i"], "Officer/@Title").alias("title")))

        return F.flatten(F.transform(X.descendants(tree, at, "Officer", OFFICER.depth), of_officer))

    rows = shred(docs, [], DOC_KEY + [Field("roles", None, expr=roles)], keep=["source_file"])
    return latest_per_key(rows, ["RepNo"], ["ProductionDate", "source_file"], ["roles"]).select("RepNo", F.inline("roles"))


def interlocks(roles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Officers of a company who also hold a role at one that competes with it.

    ``roles`` is as in :func:`current_roles`; ``pairs`` has a company and one that it names as its competitor
    (RepNo, CompetitorRepNo). Two companies compete if either names the other. Ids compare exactly; roles with a
    missing or empty id are left out. ``titles`` are the distinct titles held, in order.
    """
    named = pairs.select("RepNo", F.col("CompetitorRepNo").alias("AffiliatedRepNo"), F.lit(True).alias("names"), F.lit(False).alias("named"))
    back = pairs.select(F.col("CompetitorRepNo").alias("RepNo"), F.col("RepNo").alias("AffiliatedRepNo"), F.lit(False), F.lit(True))
    competing = named.union(back).groupBy("RepNo", "AffiliatedRepNo").agg(
        F.bool_or("names").alias("names_rival"), F.bool_or("named").alias("named_by_rival"))
    elsewhere = roles.filter((F.col("RepNo") != F.col("AffiliatedRepNo")) & (F.least(*map(F.length, INTERLOCK)) > 0)).dropna(subset=INTERLOCK)
    held = elsewhere.groupBy(*INTERLOCK).agg(F.array_sort(F.collect_set(F.nullif("title", F.lit("")))).alias("titles"))
    return held.join(competing, ["RepNo", "AffiliatedRepNo"]).select(
        *INTERLOCK, "names_rival", "named_by_rival", F.when(F.size("titles") > 0, F.array_join("titles", "; ")).alias("titles"))


def run_competitor_interlocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Officers with a role at a competitor, by the latest officer deliveries."""
    roles = shred_documents(read_table(spark, tables_dir, "officer_docs"), current_roles)
    return interlocks(roles, competitor_pairs(spark, tables_dir))


def peer_margins(amounts: DataFrame, pairs: DataFrame, profit: str = "QNET", revenue: str = "QREV") -> DataFrame:
    """Each company's net margin by calendar year, beside those of the competitors that it names.

    ``amounts`` has one amount for each RepNo, PeriodEndDate and account code (COA); ``pairs`` is as in :func:`interlocks`. A year's
    margin is that of its latest period with a profit and a revenue above 0. ``rank`` is 1 plus the number of rivals
    with a greater margin.
    """
    def amount(code: str) -> Column:
        return F.max(F.when(F.col("COA") == code, F.col("Amount")))

    dated = amounts.filter((F.length("RepNo") > 0) & F.col("COA").isin(profit, revenue) & is_day("PeriodEndDate"))
    periods = dated.groupBy("RepNo", "PeriodEndDate").agg(amount(profit).alias("profit"), amount(revenue).alias("revenue"))
    margins = periods.filter(F.col("profit").isNotNull() & (F.col("revenue") > 0)).select(
        "RepNo", F.year(F.col("PeriodEndDate").cast("date")).cast("bigint").alias("year"), "PeriodEndDate",
        (F.col("profit") / F.col("revenue")).alias("margin"))
    yearly = stored(latest_per_key(margins, ["RepNo", "year"], ["PeriodEndDate"], ["margin"]).drop("PeriodEndDate"), "margins")
    theirs = yearly.select(F.col("RepNo").alias("CompetitorRepNo"), "year", F.col("margin").alias("rival_margin"))
    others = pairs.filter(F.col("RepNo") != F.col("CompetitorRepNo")).distinct()
    compared = yearly.join(others, "RepNo").join(theirs, ["CompetitorRepNo", "year"]).groupBy("RepNo", "year").agg(
        F.count("*").alias("rivals"), F.median("rival_margin").alias("rivals_median"),
        F.count_if(F.col("rival_margin") > F.col("margin")).alias("above"))
    return yearly.join(compared, ["RepNo", "year"], "left").select(
        "RepNo", "year", "margin", F.coalesce("rivals", F.lit(0)).cast("bigint").alias("rivals"), "rivals_median",
        (F.coalesce("above", F.lit(0)) + 1).cast("bigint").alias("rank"))


def run_competitor_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margins from the annual income statements."""
    values = shred_documents(FIN.raw_financials(spark, tables_dir, "std", "ANN"), FIN.std_values)
    income = values.filter(F.col("StatementType") == "INC").select(*STATEMENT_KEY, "StatementDate", "Amount")
    return peer_margins(latest_statement_amounts(income), competitor_pairs(spark, tables_dir))
