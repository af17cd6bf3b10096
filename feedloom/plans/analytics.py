"""Reports built on the published shapes: current deliveries, rosters, profiles, restatements,
unmapped values, competitor graphs, customer concentration and volume estimates.

A company's latest delivery in a feed is its well-formed document with the greatest
Production/@Date (NULL lowest), ties broken by the greatest source_file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import casts as C
from feedloom.functions import xml as X
from feedloom.operators.graph import connected_groups
from feedloom.operators.latest import latest_per_key
from feedloom.operators.shred import Field, Step, shred
from feedloom.operators.xmltree import shred_documents
from feedloom.plans import financials as FIN
from feedloom.plans import relationships as REL
from feedloom.plans.feeds import delivery_day
from feedloom.plans.general_info import company_documents
from feedloom.plans.officers import OFFICER, affiliations, officer_documents
from feedloom.sources.tables import read_table

DOC_KEY = [Field("RepNo", None, "/RepNo"), Field("ProductionDate", None, "/Production/@Date", C.to_timestamp_ntz)]


def _tree() -> Column:
    return F.col("tree")


def latest_deliveries(docs: DataFrame) -> DataFrame:
    """(RepNo, ProductionDate, source_file, deliveries) of each company's latest delivery."""
    rows = shred(docs, [], DOC_KEY, keep=["source_file"])
    return latest_per_key(rows, ["RepNo"], ["ProductionDate", "source_file"], [], count_as="deliveries")


def run_latest_company_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = shred_documents(read_table(spark, tables_dir, "company_docs"), latest_deliveries)
    return latest.select("RepNo", "source_file", "ProductionDate", "deliveries")


def _in_latest(rows: DataFrame, latest: DataFrame, position: list[str]) -> DataFrame:
    """Rows of each company's latest delivery; copies of that file count once."""
    keys = latest.select("RepNo", "source_file")
    return rows.join(keys, ["RepNo", "source_file"], "inner").dropDuplicates(["RepNo", "source_file", *position])


def current_officers(docs: DataFrame) -> DataFrame:
    """Top-level officers of each company's latest officer delivery, with names and title counts."""
    def name_of(info_type: str):
        def expr(at: Column) -> Column:
            pis = X.descendants(_tree(), at, "PersonInformation")
            infos = F.flatten(F.transform(pis, lambda p: X.descendants(_tree(), p["i"], "Info")))
            texts = F.transform(F.filter(infos, lambda n: X.own_value(n, "@Type") == F.lit(info_type)),
                                lambda n: n["text"])
            return F.array_max(texts)
        return expr

    def title_count(at: Column) -> Column:
        positions = X.descendants(_tree(), at, "PositionInformation")
        titles = F.flatten(F.transform(positions, lambda p: F.flatten(F.transform(
            X.descendants(_tree(), p["i"], "Titles"), lambda t: X.descendants(_tree(), t["i"], "Title")))))
        return F.size(F.array_distinct(F.transform(titles, lambda n: n["i"]))).cast("bigint")

    officers = shred(docs, [OFFICER], DOC_KEY + [
        Field("_pos", "off", expr=lambda at: at),
        Field("OfficerPermID", "off", "@OfficerPermID"),
        Field("Status", "off", "@Status"),
        Field("Rank", "off", "@Rank"),
        Field("FirstName", "off", expr=name_of("FirstName")),
        Field("LastName", "off", expr=name_of("LastName")),
        Field("titles", "off", expr=title_count),
    ], keep=["source_file"])
    current = _in_latest(officers, latest_deliveries(docs), ["_pos"])
    return current.select("RepNo", "OfficerPermID", "Status", "Rank", "FirstName", "LastName", "titles")


def run_current_officers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), current_officers, store=True)


def auditor_names(at: Column) -> Column:
    """Distinct auditor names in order, joined by '; '; NULL if there is none."""
    names = F.transform(X.descendants(_tree(), at, "Auditor"), lambda n: X.own_value(n, "@Name"))
    return F.nullif(F.array_join(F.array_sort(F.array_distinct(F.array_compact(names))), "; "), F.lit(""))


def company_profile(docs: DataFrame) -> DataFrame:
    """One current row per company: name, employees, auditor names, home page, index count."""
    def home_page(at: Column) -> Column:
        sites = F.filter(X.descendants(_tree(), at, "WebSite"),
                         lambda n: X.own_value(n, "@Type") == F.lit("Home"))
        return F.get(sites, 0)["text"]

    rows = shred(docs, [], DOC_KEY + [
        Field("CompanyName", None, "/CompanyName"),
        Field("Employees", None, "/CompanyGeneralInfo/Employees", C.to_decimal),
        Field("auditors", None, expr=auditor_names),
        Field("home_page", None, expr=home_page),
        Field("indexes", None, expr=lambda at: F.size(X.descendants(_tree(), at, "ConstituentOf")).cast("bigint")),
    ], keep=["source_file"])
    latest = latest_per_key(rows, ["RepNo"], ["ProductionDate", "source_file"],
                            ["CompanyName", "Employees", "auditors", "home_page", "indexes"])
    return latest.select("RepNo", "CompanyName", "Employees", "auditors", "home_page", "indexes")


def run_company_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), company_profile)


def index_constituents(docs: DataFrame) -> DataFrame:
    """Per index code: distinct companies listing it in their latest delivery, and its greatest name."""
    def memberships(at: Column) -> Column:
        return F.transform(X.descendants(_tree(), at, "ConstituentOf"), lambda n: F.named_struct(
            F.lit("ric"), X.own_value(n, "@IndexRIC"), F.lit("name"), n["text"]))

    rows = shred(docs, [], DOC_KEY + [Field("members", None, expr=memberships)], keep=["source_file"])
    latest = latest_per_key(rows, ["RepNo"], ["ProductionDate", "source_file"], ["members"])
    listed = latest.select("RepNo", F.explode("members").alias("m")).filter(F.col("m.ric").isNotNull())
    return listed.groupBy(F.col("m.ric").alias("IndexRIC")).agg(
        F.count_distinct("RepNo").alias("companies"), F.max("m.name").alias("index_name"))


def run_index_constituents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "company_docs"), index_constituents)


STATEMENT_KEY = ["RepNo", "feed", "PeriodEndDate", "StatementType", "COA"]


def _std_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = shred_documents(FIN.raw_financials(spark, tables_dir, "std"), FIN.std_values)
    return values.select(*STATEMENT_KEY, "StatementDate", "Amount")


def latest_statement_amounts(values: DataFrame) -> DataFrame:
    """Per company, feed, period, statement and account: the amount of the latest statement date."""
    best = values.groupBy(*STATEMENT_KEY).agg(F.max(F.struct("StatementDate", "Amount")).alias("b"))
    return best.select(*STATEMENT_KEY, F.col("b.Amount").alias("Amount"))


def run_latest_statement_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_statement_amounts(_std_amounts(spark, tables_dir))


def restated_amounts(values: DataFrame) -> DataFrame:
    """Accounts whose amount changed between the first and the last statement date of a period."""
    per_date = (values.filter(F.col("StatementDate").isNotNull())
                .groupBy(*STATEMENT_KEY, "StatementDate").agg(F.max("Amount").alias("Amount")))
    span = per_date.groupBy(*STATEMENT_KEY).agg(
        F.min(F.struct("StatementDate", "Amount")).alias("first"),
        F.max(F.struct("StatementDate", "Amount")).alias("last"),
        F.count(F.lit(1)).alias("dates"))
    changed = span.filter((F.col("dates") >= 2) & ~F.col("first.Amount").eqNullSafe(F.col("last.Amount")))
    return changed.select(*STATEMENT_KEY,
                          F.col("first.StatementDate").alias("original_date"),
                          F.col("first.Amount").alias("original_amount"),
                          F.col("last.StatementDate").alias("restated_date"),
                          F.col("last.Amount").alias("restated_amount"))


def run_restated_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restated_amounts(_std_amounts(spark, tables_dir))


def unmapped_values(docs: DataFrame, family: str) -> DataFrame:
    """Values of a family ('std' or 'csf') with no matching layout line in the same table and feed, counted per account."""
    key = ["feed", "RepNo", "StatementType", "line"]
    if family == "std":
        values = FIN.std_values(docs).withColumns({"account": F.col("COA"), "line": F.col("COA")})
        layout = FIN.std_layout_rows(docs, keep=["feed"]).withColumn("line", F.col("COA"))
    else:
        values = FIN.csf_values(docs).withColumns({"account": F.col("LineID"), "line": FIN.line_number("LineID")})
        layout = FIN.csf_layout_rows(docs, keep=["feed"]).withColumn("line", F.col("LineID"))
    mapped = layout.withColumnRenamed("LayoutType", "StatementType").select(*key).distinct()
    unmapped = values.select(*key, "account").join(mapped, key, "left_anti")
    return unmapped.groupBy(F.lit(family).alias("family"), "feed", "RepNo", "StatementType", "account").agg(
        F.count(F.lit(1)).alias("values"))


def run_unmapped_financial_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    std, csf = (shred_documents(FIN.raw_financials(spark, tables_dir, family), lambda docs, family=family: unmapped_values(docs, family), store=True)
                for family in ("std", "csf"))
    return std.unionByName(csf)


def competitor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    comps = REL.competitors(REL.digest_documents(read_table(spark, tables_dir, "competitor_docs")))
    return comps.filter(F.col("CompetitorRepNo").isNotNull()).select("RepNo", "CompetitorRepNo").distinct()


def run_competitor_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    known = shred(company_documents(spark, tables_dir), [], [Field("CompetitorRepNo", None, "/RepNo")]) \
        .filter(F.col("CompetitorRepNo").isNotNull()).distinct().withColumn("known", F.lit(True))
    pairs = competitor_pairs(spark, tables_dir)
    return pairs.join(known, "CompetitorRepNo", "left").select(
        "RepNo", "CompetitorRepNo", F.coalesce("known", F.lit(False)).alias("known"))


def mutual_pairs(pairs: DataFrame) -> DataFrame:
    """Unordered pairs {a, b}, a < b, where a lists b and b lists a."""
    back = pairs.select(F.col("CompetitorRepNo").alias("RepNo"), F.col("RepNo").alias("CompetitorRepNo"))
    both = pairs.join(back, ["RepNo", "CompetitorRepNo"], "left_semi")
    return both.filter(F.col("RepNo") < F.col("CompetitorRepNo")).select(
        F.col("RepNo").alias("company_a"), F.col("CompetitorRepNo").alias("company_b"))


def run_mutual_competitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mutual_pairs(competitor_pairs(spark, tables_dir))


def customer_concentration(customers: DataFrame) -> DataFrame:
    """Per company and fiscal year: distinct customers, top share, and the summed share per customer."""
    per_name = customers.groupBy("RepNo", "FiscalYear", "Name").agg(F.max("Percent").alias("p"))
    return per_name.groupBy("RepNo", "FiscalYear").agg(
        F.count("Name").alias("customers"),
        F.max("p").alias("top_percent"),
        F.sum(F.when(F.col("Name").isNotNull(), F.col("p"))).alias("total_percent"))


def run_customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = REL.major_customers(REL.digest_documents(read_table(spark, tables_dir, "customer_docs")))
    return customer_concentration(rows)


def run_affiliation_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = affiliations(officer_documents(spark, tables_dir)).select(
        F.col("RepNo").alias("a"), F.col("AffiliatedRepNo").alias("b"))
    groups = connected_groups(links.filter(F.col("a").isNotNull() & F.col("b").isNotNull()))
    return groups.select(F.col("node").alias("RepNo"), F.col("group").alias("group_id"))


def run_approx_officers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct officers per delivery day (HyperLogLog++, 1% relative standard deviation)."""
    rows = shred(officer_documents(spark, tables_dir), [OFFICER], [Field("OfficerPermID", "off", "@OfficerPermID")],
                 keep=["source_file"])
    return rows.groupBy(delivery_day(F.col("source_file")).alias("day")).agg(
        F.approx_count_distinct("OfficerPermID", rsd=0.01).alias("officers"))


def run_approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement type and account: value count and approximate median and 90th percentile."""
    values = shred_documents(FIN.raw_financials(spark, tables_dir, "std"), FIN.std_values).filter(F.col("Amount").isNotNull())
    q = F.percentile_approx("Amount", [0.5, 0.9], 10000)
    return values.groupBy("StatementType", "COA").agg(F.count("Amount").alias("values"), q.alias("q")).select(
        "StatementType", "COA", "values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def latest_officer_ids(docs: DataFrame, steps: list[Step]) -> DataFrame:
    """Distinct (RepNo, OfficerPermID) of the top-level officers of each company's latest delivery."""
    rows = shred(docs, steps, DOC_KEY + [Field("OfficerPermID", steps[-1].alias, "@OfficerPermID")],
                 keep=["source_file"])
    keys = latest_deliveries(docs).select("RepNo", "source_file")
    return (rows.filter(F.col("OfficerPermID").isNotNull()).join(keys, ["RepNo", "source_file"], "inner")
            .select("RepNo", "OfficerPermID").distinct())


def run_officer_feed_crosscheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    def latest(table: str, steps: list[Step]) -> DataFrame:
        return shred_documents(read_table(spark, tables_dir, table), lambda docs: latest_officer_ids(docs, steps), store=True)

    general = latest("company_docs", [Step("ois", "OfficersInfo"), Step("off", "Officer")]).withColumn("g", F.lit(True))
    officer = latest("officer_docs", [OFFICER]).withColumn("o", F.lit(True))
    both = general.join(officer, ["RepNo", "OfficerPermID"], "full_outer")
    return both.filter(F.col("g").isNull() | F.col("o").isNull()).select(
        "RepNo", "OfficerPermID", F.coalesce("g", F.lit(False)).alias("in_general"),
        F.coalesce("o", F.lit(False)).alias("in_officers"))


def two_latest_deliveries(docs: DataFrame) -> DataFrame:
    """(RepNo, source_file, rank) of each company's latest (rank 1) and previous (rank 2) delivery.

    Both are max aggregates (the second after removing the first), so no company is ever gathered
    into one task.
    """
    rows = shred(docs, [], DOC_KEY, keep=["source_file"]).dropDuplicates(["RepNo", "source_file", "ProductionDate"])
    first = latest_per_key(rows, ["RepNo"], ["ProductionDate", "source_file"], [])
    rest = rows.join(first.select("RepNo", "source_file"), ["RepNo", "source_file"], "left_anti")
    second = latest_per_key(rest, ["RepNo"], ["ProductionDate", "source_file"], [])
    return (first.select("RepNo", "source_file", F.lit(1).alias("rank"))
            .unionByName(second.select("RepNo", "source_file", F.lit(2).alias("rank"))))


def roster_changes(docs: DataFrame) -> DataFrame:
    """Officers added or removed between each company's previous and latest officer delivery.

    One row per (RepNo, OfficerPermID) present in exactly one of the two deliveries: change is
    'added' when only the latest lists the officer, 'removed' when only the previous one does.
    Companies with a single delivery have nothing to compare and give no rows.
    """
    deliveries = two_latest_deliveries(docs)
    officers = shred(docs, [OFFICER], [Field("RepNo", None, "/RepNo"),
                                       Field("OfficerPermID", "off", "@OfficerPermID")], keep=["source_file"])
    listed = (officers.filter(F.col("OfficerPermID").isNotNull())
              .join(deliveries, ["RepNo", "source_file"], "inner")
              .groupBy("RepNo", "OfficerPermID").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi")))
    compared = deliveries.filter(F.col("rank") == 2).select("RepNo").distinct()
    changed = listed.join(compared, "RepNo", "left_semi").filter(F.col("lo") == F.col("hi"))
    return changed.select("RepNo", "OfficerPermID",
                          F.when(F.col("lo") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def run_officer_roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_documents(read_table(spark, tables_dir, "officer_docs"), roster_changes, store=True)
