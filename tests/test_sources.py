"""Raw document loading from a folder of XML files (documents made up for the test)."""

import os

from feedloom.operators.xmltree import malformed, parse_documents, well_formed
from feedloom.sources.tables import read_xml_files


def test_read_xml_files_keeps_malformed_rows(spark, scratch):
    os.makedirs(f"{scratch}/GI/2021/03/01")
    with open(f"{scratch}/GI/2021/03/01/a.xml", "w") as fh:
        fh.write("<Doc>\n  <RepNo>00042</RepNo>\n</Doc>\n")
    with open(f"{scratch}/GI/2021/03/01/b.xml", "w") as fh:
        fh.write("<Doc><RepNo>00043</Repno></Doc>")
    raw = read_xml_files(spark, scratch)
    assert raw.count() == 2
    parsed = parse_documents(raw)
    assert well_formed(parsed).count() == 1
    assert [r.source_file.endswith("b.xml") for r in malformed(parsed).collect()] == [True]
