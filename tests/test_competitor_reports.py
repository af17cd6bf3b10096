"""Interlocks and margins of competitors, on small tables made up for the tests."""

import pytest

from conftest import docs_frame
from feedloom.operators.xmltree import parse_documents, well_formed
from feedloom.plans import competitor_reports as R


def officer_doc(number, date, *officers):
    return f'<Doc><RepNo>{number}</RepNo><Production Date="{date}"/><OfficerList>{"".join(officers)}</OfficerList></Doc>'


def officer(number, *roles):
    held = "".join(f'<Affiliation><Company RepNo="{company}"/><Officer OfficerPermID="9" Title="{title}"/></Affiliation>' for company, title in roles)
    return f'<Officer OfficerPermID="{number}"><Affiliations>{held}</Affiliations></Officer>'


def test_roles_come_from_the_latest_delivery(spark):
    docs = docs_frame(spark, officer_doc("A", "2021-01-02", officer("1", ("B", "Chair"), ("C", ""))), officer_doc("A", "2021-01-01", officer("2", ("D", "x"))),
                      officer_doc("E", "2021-01-01", officer("3")))
    rows = R.current_roles(well_formed(parse_documents(docs.unionByName(docs)))).collect()
    assert sorted(map(tuple, rows)) == [("A", "1", "B", "Chair"), ("A", "1", "C", "")]


def test_interlocks_in_both_directions(spark):
    roles = spark.createDataFrame([
        ("A", "1", "B", "Chair"), ("A", "1", "B", "Adviser"), ("A", "1", "B", "Chair"), ("B", "2", "A", None), ("A", "1", "A", "Chair"), ("A", "1", "C", "x"),
        ("D", "3", "E", ""), ("E", "4", "D", "x"), ("A", "", "B", "x"), ("A", None, "B", "x"), ("a", "5", "B", "x")],
        "RepNo string, OfficerPermID string, AffiliatedRepNo string, title string")
    pairs = spark.createDataFrame([("A", "B"), ("A", "A"), ("D", "E"), ("E", "D"), ("D", "E")], "RepNo string, CompetitorRepNo string")
    assert sorted(map(tuple, R.interlocks(roles, pairs).collect())) == [
        ("A", "1", "B", True, False, "Adviser; Chair"), ("B", "2", "A", False, True, None), ("D", "3", "E", True, True, None), ("E", "4", "D", True, True, "x")]


def test_margins_beside_those_of_named_rivals(spark):
    def year(company, profit, revenue, day="2021-12-31"):
        return [(company, day, "QNET", profit), (company, day, "QREV", revenue)]

    rows = [*year("A", 1.0, 10.0), *year("A", 9.0, 10.0, "2021-06-30"), *year("A", None, 10.0, "2021-12-32"), *year("B", 2.0, 10.0), *year("C", 4.0, 10.0),
            *year("D", 5.0, 0.0), *year("", 5.0, 10.0), *year(None, 5.0, 10.0), *year("B", 1.0, 2.0, "2022-12-31"), ("A", "2022-12-31", "QNET", 1.0)]
    amounts = spark.createDataFrame(rows, "RepNo string, PeriodEndDate string, COA string, Amount double")
    pairs = spark.createDataFrame([("A", "B"), ("A", "B"), ("A", "C"), ("A", "D"), ("A", "A"), ("C", "B"), ("X", "A")], "RepNo string, CompetitorRepNo string")
    found = {(r.RepNo, r.year): (r.margin, r.rivals, r.rivals_median, r.rank) for r in R.peer_margins(amounts, pairs).collect()}
    assert found == {("A", 2021): (0.1, 2, pytest.approx(0.3), 3), ("B", 2021): (0.2, 0, None, 1), ("C", 2021): (0.4, 1, 0.2, 1), ("B", 2022): (0.5, 0, None, 1)}
