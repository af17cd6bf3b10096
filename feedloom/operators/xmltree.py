"""Parse raw XML documents once into an element tree column that Spark can navigate.

Each well-formed document becomes ``tree: array<node>`` with its elements in document (preorder)
order. A node carries its own index ``i``, its parent ``p`` (-1 for the root), ``e`` the index of its
last descendant (so its subtree is ``tree[i+1 .. e]``), its depth ``d`` (root 0), ``tag``, ``attrs``,
``text`` (own text with the ends trimmed; '' when empty or when the element has children) and ``kids``,
a map from child tag to the child indices in document order.

Parsing is the only step that runs in Python: documents stream through Arrow batches into the C expat
parser. Everything after it -- descendant search, first-child lookup, attributes, casts, joins and
aggregates -- is expressed with built-in column functions on the JVM (see ``feedloom.functions.xml``).
A document that is not well-formed XML gets a NULL tree and its parser message in ``parse_error``.
"""

from __future__ import annotations

from xml.parsers import expat
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, MapType, StringType, StructField, StructType)

from feedloom.functions.xml import Reads, noting_reads
from feedloom.operators.partitioning import pieces, spread
from feedloom.session import stored

NODE_TYPE = StructType([
    StructField("i", IntegerType()),
    StructField("p", IntegerType()),
    StructField("e", IntegerType()),
    StructField("d", IntegerType()),
    StructField("tag", StringType()),
    StructField("attrs", MapType(StringType(), StringType())),
    StructField("text", StringType()),
    StructField("kids", MapType(StringType(), ArrayType(IntegerType()))),
])
TREE_TYPE = ArrayType(NODE_TYPE)

_ARROW_NODE = pa.struct([
    ("i", pa.int32()), ("p", pa.int32()), ("e", pa.int32()), ("d", pa.int32()),
    ("tag", pa.string()),
    ("attrs", pa.map_(pa.string(), pa.string())),
    ("text", pa.string()),
    ("kids", pa.map_(pa.string(), pa.list_(pa.int32()))),
])
_ARROW_TREE = pa.list_(_ARROW_NODE)

# XML white space, trimmed from both ends of element text.
_XML_SPACE = " \t\r\n"


class _Columns:
    """Flat, columnar node lists for one Arrow batch of documents."""

    def __init__(self) -> None:
        self.i, self.p, self.e, self.d, self.tag, self.text = [], [], [], [], [], []
        self.attr_keys, self.attr_values, self.attr_offsets = [], [], [0]
        self.kid_keys, self.kid_offsets = [], [0]
        self.kid_index, self.kid_index_offsets = [], [0]
        self.tree_offsets, self.valid = [0], []


def _parse_one(xml_text: str, out: _Columns, only: Reads | None = None) -> None:
    """Parse one document with expat straight into ``out``; raises ``ExpatError`` if malformed.

    Nothing is appended to ``out`` unless the whole document parses. With ``only``, elements and attributes of other
    names are left out; depths and texts stay those of the whole document, and the root is always kept.
    """
    i, p, e, d, tags, texts = [], [], [], [], [], []
    attrs: list[dict] = []
    kids: list[dict] = []
    chunks: list[list[str]] = []
    stack: list[int] = []  # of open elements; -1 for one that is left out
    above = [-1]  # nearest kept element around each open one
    inner: set[int] = set()  # elements with children

    def start(tag, attributes):
        index = len(i)
        parent = stack[-1] if stack else -1
        inner.add(parent)
        if only is not None:
            if stack and tag not in only.tags:
                stack.append(-1)
                above.append(above[-1])
                return
            attributes = {name: value for name, value in attributes.items() if name in only.attributes}
        i.append(index)
        p.append(above[-1])
        e.append(index)
        d.append(len(stack))
        tags.append(tag)
        texts.append("")
        attrs.append(attributes)
        kids.append({})
        chunks.append([])
        if parent >= 0:
            kids[parent].setdefault(tag, []).append(index)
        stack.append(index)
        above.append(index)

    def end(_tag):
        index = stack.pop()
        above.pop()
        if index < 0:
            return
        e[index] = len(i) - 1
        if index not in inner:
            texts[index] = "".join(chunks[index]).strip(_XML_SPACE)
        chunks[index] = None

    def data(text):
        if stack and stack[-1] >= 0:
            chunks[stack[-1]].append(text)

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = data
    parser.Parse(xml_text, True)

    out.i += i
    out.p += p
    out.e += e
    out.d += d
    out.tag += tags
    out.text += texts
    for a, k in zip(attrs, kids):
        out.attr_keys += a.keys()
        out.attr_values += a.values()
        out.attr_offsets.append(len(out.attr_keys))
        for tag, positions in k.items():
            out.kid_keys.append(tag)
            out.kid_index += positions
            out.kid_index_offsets.append(len(out.kid_index))
        out.kid_offsets.append(len(out.kid_keys))
    out.tree_offsets.append(len(out.i))
    out.valid.append(True)


def malformation(xml_text: str | None) -> str | None:
    """Why a text is not a well-formed XML document, or None if it is (a bare expat pass, no tree)."""
    if xml_text is None:
        return "no document"
    parser = expat.ParserCreate()
    try:
        parser.Parse(xml_text, True)
    except expat.ExpatError as exc:
        return str(exc)
    return None


def _parse_batch(xml_column: pa.Array, only: Reads | None = None) -> tuple[pa.Array, pa.Array]:
    out = _Columns()
    errors = []
    for xml_text in xml_column.to_pylist():
        try:
            if xml_text is None:
                raise ValueError("no document")
            _parse_one(xml_text, out, only)
            errors.append(None)
        except (expat.ExpatError, ValueError) as exc:
            out.tree_offsets.append(len(out.i))
            out.valid.append(False)
            errors.append(str(exc))
    int32 = pa.int32()
    attrs = pa.MapArray.from_arrays(pa.array(out.attr_offsets, int32), pa.array(out.attr_keys, pa.string()),
                                    pa.array(out.attr_values, pa.string()))
    kid_lists = pa.ListArray.from_arrays(pa.array(out.kid_index_offsets, int32), pa.array(out.kid_index, int32))
    kids = pa.MapArray.from_arrays(pa.array(out.kid_offsets, int32), pa.array(out.kid_keys, pa.string()), kid_lists)
    nodes = pa.StructArray.from_arrays(
        [pa.array(out.i, int32), pa.array(out.p, int32), pa.array(out.e, int32), pa.array(out.d, int32),
         pa.array(out.tag, pa.string()), attrs, pa.array(out.text, pa.string()), kids],
        fields=list(_ARROW_NODE))
    invalid = pa.array([not v for v in out.valid], pa.bool_())
    tree = pa.ListArray.from_arrays(pa.array(out.tree_offsets, int32), nodes, type=_ARROW_TREE, mask=invalid)
    return tree, pa.array(errors, pa.string())


def document_nodes(xml_text: str) -> list[dict]:
    """The preorder node list of one document as dictionaries (for inspection and tests)."""
    tree, errors = _parse_batch(pa.array([xml_text], pa.string()))
    if errors[0].as_py() is not None:
        raise ValueError(errors[0].as_py())
    return tree.to_pylist()[0]


def parse_documents(raw: DataFrame, xml_col: str = "xml", only: Reads | None = None) -> DataFrame:
    """Replace the XML text column with ``tree`` and ``parse_error``; other columns pass through.

    ``only`` names the elements and attributes that trees need to hold (default: all).

    Runs as one ``mapInArrow`` stage with no shuffle, so it scales with the number of input
    partitions. Malformed documents keep their row (tree NULL) so callers can quarantine them.
    """
    keep = [f for f in raw.schema.fields if f.name != xml_col]
    out_schema = StructType(keep + [StructField("tree", TREE_TYPE), StructField("parse_error", StringType())])
    keep_names = [f.name for f in keep]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, xml_col):
            tree, error = _parse_batch(batch.column(xml_col), only)
            columns = [batch.column(name) for name in keep_names] + [tree, error]
            yield pa.RecordBatch.from_arrays(columns, names=keep_names + ["tree", "parse_error"])

    return spread(raw).mapInArrow(parse, out_schema)


def well_formed(parsed: DataFrame) -> DataFrame:
    """Rows whose document parsed."""
    return parsed.filter(F.col("tree").isNotNull())


def reads_of(raw: DataFrame, builds: Iterable[Callable[[DataFrame], DataFrame]]) -> Reads:
    """What tables built from the documents of ``raw`` look for in them, seen by building them on no rows."""
    fields = [f for f in raw.schema.fields if f.name != "xml"] + [StructField("tree", TREE_TYPE), StructField("parse_error", StringType())]
    nothing = raw.sparkSession.createDataFrame([], StructType(fields))
    with noting_reads() as reads:
        for build in builds:
            build(nothing)
    return reads


def shred_documents(raw: DataFrame, build: Callable[[DataFrame], DataFrame], store: bool = False) -> DataFrame:
    """The table that ``build`` makes of the well-formed documents, whose trees hold only what it looks for.

    ``store`` keeps the trees in the work folder: for tables that read the documents twice, which is cheaper than parsing
    them twice. ``build`` must only plan, not compute.
    """
    docs = well_formed(parse_documents(raw, only=reads_of(raw, [build])))
    return build(stored(docs, "documents") if store else docs)


def malformed(parsed: DataFrame) -> DataFrame:
    """Rows whose document is not well-formed XML."""
    return parsed.filter(F.col("tree").isNull())


ELEMENT_FIELDS = [
    StructField("path", StringType()), StructField("depth", IntegerType()), StructField("tag", StringType()),
    StructField("attrs", MapType(StringType(), StringType())), StructField("text", StringType()),
]


def _elements_with_paths(xml_text: str):
    """(path, depth, tag, attrs, own text) of every element in document order; raises if malformed."""
    out = []
    stack: list[tuple[int, str]] = []
    has_kids: list[bool] = []
    chunks: list[list[str]] = []

    def start(tag, attributes):
        path = f"{stack[-1][1]}/{tag}" if stack else tag
        if has_kids:
            has_kids[-1] = True
        stack.append((len(out), path))
        out.append([path, len(stack) - 1, tag, list(attributes.items()), ""])
        has_kids.append(False)
        chunks.append([])

    def end(_tag):
        index, _path = stack.pop()
        parts = chunks.pop()
        if not has_kids.pop():
            out[index][4] = "".join(parts).strip(_XML_SPACE)

    def data(text):
        if chunks:
            chunks[-1].append(text)

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = data
    parser.Parse(xml_text, True)
    return out


def _rows_of(xml_text):
    if xml_text is None:
        return None
    try:
        return _elements_with_paths(xml_text)
    except expat.ExpatError:
        return None


def element_rows(raw: DataFrame, keep: list[str], xml_col: str = "xml", tag: str | None = None) -> DataFrame:
    """One row per element of every well-formed document: the ``keep`` columns, then path (tags from
    the root joined by '/'), depth (root 0), tag, attrs and own text. ``tag`` keeps only that tag.
    """
    fields = [f for f in raw.schema.fields if f.name in keep]
    schema = StructType(fields + ELEMENT_FIELDS)
    names = [f.name for f in fields]
    arrow_schema = pa.schema([(f.name, pa.string()) for f in fields] + [
        ("path", pa.string()), ("depth", pa.int32()), ("tag", pa.string()),
        ("attrs", pa.map_(pa.string(), pa.string())), ("text", pa.string())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, xml_col):
            out: dict[str, list] = {n: [] for n in arrow_schema.names}
            kept = {n: batch.column(n).to_pylist() for n in names}
            for row, xml_text in enumerate(batch.column(xml_col).to_pylist()):
                for path, depth, elem_tag, attrs, text in _rows_of(xml_text) or ():
                    if tag is not None and elem_tag != tag:
                        continue
                    for n in names:
                        out[n].append(kept[n][row])
                    out["path"].append(path)
                    out["depth"].append(depth)
                    out["tag"].append(elem_tag)
                    out["attrs"].append(attrs)
                    out["text"].append(text)
            yield pa.RecordBatch.from_arrays([pa.array(out[n], arrow_schema.field(n).type) for n in arrow_schema.names],
                                             schema=arrow_schema)

    return spread(raw.select(*names, xml_col)).mapInArrow(emit, schema)


def path_counts(raw: DataFrame, keep: list[str], xml_col: str = "xml") -> DataFrame:
    """Per well-formed document and element path: the number of elements with that path.

    One row per (document row, distinct path), so documents can be counted without row ids.
    """
    fields = [f for f in raw.schema.fields if f.name in keep]
    names = [f.name for f in fields]
    schema = StructType(fields + [StructField("path", StringType()), StructField("elements", IntegerType())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, xml_col):
            out: dict[str, list] = {n: [] for n in names + ["path", "elements"]}
            kept = {n: batch.column(n).to_pylist() for n in names}
            for row, xml_text in enumerate(batch.column(xml_col).to_pylist()):
                counts: dict[str, int] = {}
                for element in _rows_of(xml_text) or ():
                    counts[element[0]] = counts.get(element[0], 0) + 1
                for path, n in counts.items():
                    for k in names:
                        out[k].append(kept[k][row])
                    out["path"].append(path)
                    out["elements"].append(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[k], pa.string()) for k in names]
                + [pa.array(out["path"], pa.string()), pa.array(out["elements"], pa.int32())],
                names=names + ["path", "elements"])

    return spread(raw.select(*names, xml_col)).mapInArrow(emit, schema)


def check_well_formed(raw: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Replace the XML column by ``parse_error`` (NULL when the document is well-formed XML)."""
    keep = [f for f in raw.schema.fields if f.name != xml_col]
    names = [f.name for f in keep]
    schema = StructType(keep + [StructField("parse_error", StringType())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, xml_col):
            errors = [malformation(x) for x in batch.column(xml_col).to_pylist()]
            cols = [batch.column(n) for n in names] + [pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=names + ["parse_error"])

    return spread(raw).mapInArrow(check, schema)
