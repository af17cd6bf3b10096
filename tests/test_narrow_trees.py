"""Trees that hold only what a table looks for (the small documents are made up)."""

import os

from pyspark.sql import functions as F

from feedloom.operators.shred import Field, Step, shred
from feedloom.operators.xmltree import parse_documents, reads_of, shred_documents, well_formed
from feedloom.plans import analytics, financials, general_info
from feedloom.session import stored

WRAPPED = """<Doc A="1" B="2"><Skip C="3">lost<Wrap><Item K="x" Z="y">one<!-- c --></Item></Wrap></Skip><Item K="z">with<b/>child</Item>
<Wrap><Item K="deep"><Item K="inner">two</Item></Item></Wrap></Doc>"""


def test_trees_of_asked_elements_answer_as_whole_ones(spark):
    raw = spark.createDataFrame([("f", WRAPPED), ("g", "<Doc>")], "source_file string, xml string")

    def items(docs):
        return shred(docs, [Step("i", "Item")], [Field("B", None, "/@B"), Field("K", "i", "@K"), Field("text", "i", ""), Field("inner", "i", "Item/@K"),
                                                 Field("first", None, "/Item/@K")], keep=["source_file"])

    def third_level(docs):
        return shred(docs, [Step("i", "Item", depth=3)], [Field("K", "i", "@K")])

    for build in (items, third_level):
        whole = build(well_formed(parse_documents(raw))).collect()
        assert whole and shred_documents(raw, build).collect() == whole == shred_documents(raw, build, store=True).collect()
    (tree,) = parse_documents(raw, only=reads_of(raw, [items])).filter("source_file = 'f'").select("tree").first()
    assert [(n.tag, n.p, n.d, n.attrs) for n in tree] == [("Doc", -1, 0, {"B": "2"}), ("Item", 0, 3, {"K": "x"}), ("Item", 0, 1, {"K": "z"}),
                                                          ("Item", 0, 2, {"K": "deep"}), ("Item", 3, 3, {"K": "inner"})]


def test_stored_trees_are_smaller_than_their_documents(spark, data_dir):
    for table, build in (("company_docs", general_info.company_contacts), ("company_docs", general_info.issues), ("officer_docs", analytics.current_officers),
                         ("std_fin_docs", financials.std_statements), ("csf_fin_docs", financials.csf_statements), ("officer_docs", analytics.roster_changes)):
        raw = spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet")
        trees = stored(well_formed(parse_documents(raw, only=reads_of(raw, [build]))))
        size = sum(os.path.getsize(file.removeprefix("file:")) for file in trees.inputFiles())
        assert size < raw.agg(F.sum(F.octet_length("xml"))).first()[0], build.__name__
