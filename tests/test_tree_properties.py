"""Random element trees: tree navigation on Spark against xml.etree on the same documents."""

import xml.etree.ElementTree as ET
from xml.sax.saxutils import escape, quoteattr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from conftest import docs_frame
from feedloom.functions import xml as X
from feedloom.operators.xmltree import element_rows, parse_documents, well_formed

TAGS = ["a", "b", "c", "Doc"]
PATHS = ["a", "a/b", "b/@k", "a/b/@k", "c/a", "b[1]", "a[1]/c/@k"]


def element(depth):
    leaf = st.tuples(st.sampled_from(TAGS), st.dictionaries(st.sampled_from(["k", "m"]), st.text("xy &<", max_size=3),
                                                               max_size=2),
                     st.text("pq &<", max_size=4), st.just([]))
    if depth == 0:
        return leaf
    return st.one_of(leaf, st.tuples(st.sampled_from(TAGS), st.dictionaries(st.sampled_from(["k"]),
                                                                             st.text("xy", max_size=2), max_size=1),
                                     st.just(""), st.lists(element(depth - 1), max_size=3)))


def render(node):
    tag, attrs, text, kids = node
    attr_text = "".join(f" {k}={quoteattr(v)}" for k, v in attrs.items())
    inner = "".join(render(k) for k in kids) if kids else escape(text)
    return f"<{tag}{attr_text}>{inner}</{tag}>"


documents = st.lists(element(3).map(lambda n: render(("Doc", {}, "", [n]))),
                     min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                  HealthCheck.function_scoped_fixture])
@given(documents, st.sampled_from(TAGS[:3]), st.sampled_from(PATHS))
def test_navigation_matches_etree(spark, docs, tag, path):
    parsed = well_formed(parse_documents(docs_frame(spark, *docs)))
    tree = F.col("tree")
    rows = parsed.select("source_file", F.size(X.descendants(tree, X.root(), tag)).alias("n"),
                         X.value(tree, X.root(), path).alias("v"),
                         F.transform(X.descendants(tree, X.root(), tag), lambda n: n["text"]).alias("texts")).collect()
    got = {r.source_file: (r.n, r.v, list(r.texts)) for r in rows}
    want = {}
    for i, text in enumerate(docs):
        root = ET.fromstring(text)
        found = brute.below(root, tag)
        want[f"TEST/2021/03/01/doc_{i}.xml"] = (len(found), nth_path(root, path), [brute.text(e) for e in found])
    assert got == want


def nth_path(e, path):
    steps = path.split("/")
    attr = steps.pop()[1:] if steps[-1].startswith("@") else None
    for s in steps:
        tag, _, n = s.partition("[")
        n = int(n[:-1]) if n else 0
        kids = [c for c in e if c.tag == tag] if e is not None else []
        e = kids[n] if len(kids) > n else None
    if e is None:
        return None
    return e.get(attr) if attr else brute.text(e)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(documents)
def test_node_table_matches_etree(spark, docs):
    got = sorted((r.path, r.depth, r.tag, tuple(sorted(r.attrs.items())), r.text)
                 for r in element_rows(docs_frame(spark, *docs), keep=["source_file"]).collect())
    want = []
    for text in docs:
        def walk(e, path, depth):
            want.append((path, depth, e.tag, tuple(sorted(e.attrib.items())), brute.text(e)))
            for c in e:
                walk(c, f"{path}/{c.tag}", depth + 1)
        root = ET.fromstring(text)
        walk(root, root.tag, 0)
    assert got == sorted(want)
