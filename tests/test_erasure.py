"""Officers erased from raw documents; all documents and ids are made up for the tests."""

import xml.etree.ElementTree as ET

from hypothesis import given
from hypothesis import strategies as st

from conftest import docs_frame
from feedloom.operators.xmlcut import cut_elements
from feedloom.operators.xmltree import parse_documents, well_formed
from feedloom.plans import erasure as E
from feedloom.sources.publish import read_published

NESTED = ('<?xml version="1.0"?>\r\n<Doc><!-- é --><L>\n <Officer OfficerPermID=" 1 " n="/>"><a/></Officer > <Officer OfficerPermID="2">x/><Aff><Officer OfficerPermID="1"/></Aff>'
          '</Officer><Officer OfficerPermID="1"><Officer OfficerPermID="1"/></Officer></L>&amp;<b>青</b></Doc>')


def test_elements_are_cut_and_the_rest_stays():
    assert cut_elements(NESTED, "Officer", "OfficerPermID", {"1"}) == (
        '<?xml version="1.0"?>\r\n<Doc><!-- é --><L>\n  <Officer OfficerPermID="2">x/><Aff></Aff></Officer></L>&amp;<b>青</b></Doc>')
    assert cut_elements(NESTED, "Officer", "OfficerPermID", {"3"}) == NESTED


trees = st.recursive(st.sampled_from(['<o i="1"/>', '<o i="2"></o>', "<p/>", "ß/>", " "]), lambda inner: st.tuples(
    st.sampled_from(['<o i="1">{}</o>', '<o i=\'2\' >{}</o >', "<p>{}</p>"]), st.lists(inner, max_size=4)).map(lambda t: t[0].format("".join(t[1]))), max_leaves=12)


@given(st.lists(trees, max_size=5))
def test_cut_equals_removal_from_a_tree(parts):
    def without(element):
        return element.tag, dict(element.attrib), [without(child) for child in element if child.get("i") != "1"]

    text = f"<d>{''.join(parts)}</d>"
    assert without(ET.fromstring(text)) == without(ET.fromstring(cut := cut_elements(text, "o", "i", {"1"})))
    assert 'i="1"' not in cut


def test_copies_no_longer_hold_the_officers(spark, scratch):
    docs = docs_frame(spark, NESTED, "<Doc><Officer OfficerPermID='2'/></Doc>", "<Doc><Officer OfficerPermID='1'>")
    docs = docs.unionByName(docs)
    officers = spark.createDataFrame([("1 ",), ("1",), (None,), ("",), ("7",)], "officer string")
    report = E.forget_officers(spark, {"first": docs, "none": docs.limit(0)}, officers, scratch)
    assert sorted((r.table_name, r.source_file[-5], r.removed) for r in report.collect()) == [("first", "0", 4), ("first", "2", None)]
    copy = read_published(spark, scratch, "first")
    texts = [r.xml for r in copy.orderBy("source_file").collect()]
    assert texts == [cut_elements(NESTED, "Officer", "OfficerPermID", {"1"})] * 2 + ["<Doc><Officer OfficerPermID='2'/></Doc>"] * 2
    assert E.forget_officers(spark, {"first": copy}, officers, f"{scratch}/again").count() == 0
    assert read_published(spark, scratch, "none").columns == docs.columns


def test_inactive_officers_of_latest_deliveries(spark):
    def delivery(company, date, *officers):
        listed = "".join(f'<Officer OfficerPermID="{number}" Active="{active}"><Affiliation><Officer OfficerPermID="9" Active="0"/></Affiliation></Officer>' for number, active in officers)
        return f'<Doc>{company}<Production Date="{date}"/><OfficerList>{listed}</OfficerList></Doc>'

    docs = docs_frame(spark, delivery("<RepNo>A</RepNo>", "2021-01-02", (1, 0), (2, 1)), delivery("<RepNo>A</RepNo>", "2021-01-01", (3, 0)), delivery("", "2021-01-01", (4, 0)))
    assert [r.officer for r in E.inactive_officers(well_formed(parse_documents(docs))).collect()] == ["1"]
