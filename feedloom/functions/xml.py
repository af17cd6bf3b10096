"""Column expressions that navigate a parsed element tree (see ``feedloom.operators.xmltree``).

All of these are built-in Spark expressions, so they run on the JVM inside whole-stage code
generation wherever Spark allows it:

* ``child(tree, at, "Tag", n)``    -- index of the n-th direct child with that tag (NULL if absent)
* ``value(tree, at, "A/B/@x")``     -- text or attribute at a path of first children; a leading
                                     '/' starts at the root. ``Tag[n]`` takes the n-th such child.
* ``descendants(tree, at, "Tag")``  -- all elements with that tag below ``at`` at any depth
                                     (XPath ``//Tag``), as node structs in document order.

Indices are document positions. ``off`` is the document position of ``tree[0]`` when ``tree`` holds
only a subtree of the document (NULL or omitted: the whole document).
Empty text is '', an absent element or attribute is NULL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Reads:
    """The element tags and attribute names that some expressions look for."""
    tags: set[str] = field(default_factory=set)
    attributes: set[str] = field(default_factory=set)


_READS: ContextVar[Reads | None] = ContextVar("reads", default=None)


@contextmanager
def noting_reads() -> Iterator[Reads]:
    """Gives what the expressions built in this block look for, so that a parser can leave out the rest."""
    token = _READS.set(Reads())
    try:
        yield _READS.get()
    finally:
        _READS.reset(token)


def note_path(path: str) -> bool:
    """In a noting block, note what ``path`` looks for without building an expression; False outside."""
    if (reads := _READS.get()) is None:
        return False
    _, steps, attribute = split_path(path)
    reads.tags.update(tag for tag, _ in steps)
    reads.attributes.update([attribute] if attribute else [])
    return True


def _tag(name: str) -> Column:
    if (reads := _READS.get()) is not None:
        reads.tags.add(name)
    return F.lit(name)


def _attribute(of: Column, name: str) -> Column:
    if (reads := _READS.get()) is not None:
        reads.attributes.add(name)
    return F.try_element_at(of["attrs"], F.lit(name))


_STEP = re.compile(r"^([^\[\]@]+)(?:\[(\d+)\])?$")


def root() -> Column:
    """Index of the document root."""
    return F.lit(0)


def node(tree: Column, at: Column, off: Column | None = None) -> Column:
    """The node struct at document position ``at``."""
    return F.get(tree, at if off is None else at - off)


def child(tree: Column, at: Column, tag: str, n: int = 0, off: Column | None = None) -> Column:
    """Index of the n-th (from 0) direct child of ``at`` with ``tag``."""
    return F.get(F.try_element_at(node(tree, at, off)["kids"], _tag(tag)), n)


def children(tree: Column, at: Column, tag: str, off: Column | None = None) -> Column:
    """Indices of all direct children of ``at`` with ``tag`` (NULL if none)."""
    return F.try_element_at(node(tree, at, off)["kids"], _tag(tag))


def text(tree: Column, at: Column, off: Column | None = None) -> Column:
    return node(tree, at, off)["text"]


def attr(tree: Column, at: Column, name: str, off: Column | None = None) -> Column:
    return _attribute(node(tree, at, off), name)


def split_path(path: str) -> tuple[bool, list[tuple[str, int]], str | None]:
    """(from root, element steps as (tag, n), trailing attribute or None)."""
    from_root = path.startswith("/")
    steps = [s for s in path.lstrip("/").split("/") if s]
    attribute = steps.pop()[1:] if steps and steps[-1].startswith("@") else None
    parsed = []
    for step in steps:
        match = _STEP.match(step)
        if not match:
            raise ValueError(f"bad path step {step!r} in {path!r}")
        parsed.append((match.group(1), int(match.group(2) or 0)))
    return from_root, parsed, attribute


def value(tree: Column, at: Column, path: str, off: Column | None = None) -> Column:
    """Text or attribute value at ``path`` from ``at``."""
    from_root, steps, attribute = split_path(path)
    if from_root:
        at = root()
    for tag, n in steps:
        at = child(tree, at, tag, n, off)
    if attribute is not None:
        return attr(tree, at, attribute, off)
    return text(tree, at, off)


def value_sql(level: str | None, path: str) -> str:
    """:func:`value` as SQL text, for the column ``tree`` and a node column ``level`` (None: the root).

    A table of 70 columns is planned several times as fast from text as from nested column calls.
    """
    def quoted(name: str) -> str:
        return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"

    from_root, steps, attribute = split_path(path)
    here = f"`{level}`" if level is not None and not from_root else "get(tree, 0)"
    for tag, n in steps:
        here = f"get(tree, get(try_element_at({here}.kids, {quoted(tag)}), {n}))"
    return f"{here}.text" if attribute is None else f"try_element_at({here}.attrs, {quoted(attribute)})"


def own_value(node_struct: Column, path: str) -> Column:
    """Value of a path that names the node itself ('' for its text, '@x' for an attribute)."""
    if path == "":
        return node_struct["text"]
    return _attribute(node_struct, path[1:])


def descendants(tree: Column, at: Column, tag: str, depth: int | None = None, off: Column | None = None) -> Column:
    """Nodes with ``tag`` in the subtree below ``at``; ``depth`` keeps only those that many levels down."""
    here, wanted = node(tree, at, off), _tag(tag)
    start = here["i"] + 2 if off is None else here["i"] - off + 2
    below = F.slice(tree, start, here["e"] - here["i"])
    if depth is None:
        return F.filter(below, lambda n: n["tag"] == wanted)
    return F.filter(below, lambda n: (n["tag"] == wanted) & (n["d"] == here["d"] + F.lit(depth)))


def child_nodes(tree: Column, at: Column, tag: str, off: Column | None = None) -> Column:
    """Direct children of ``at`` with ``tag`` as node structs."""
    return F.transform(F.coalesce(children(tree, at, tag, off), F.array().cast("array<int>")),
                       lambda k: node(tree, k, off))


def subtree(tree: Column, at: Column, off: Column | None = None) -> Column:
    """The nodes of ``at`` and all its descendants (for use with ``off`` = ``at``)."""
    here = node(tree, at, off)
    start = here["i"] + 1 if off is None else here["i"] - off + 1
    return F.slice(tree, start, here["e"] - here["i"] + 1)


def keyed_texts(tree: Column, at: Column, tag: str, key: str = "Type", convert=None) -> Column:
    """(t, v) pairs of every ``tag`` element below ``at``: its ``@key`` and its text (optionally converted)."""
    def pair(n: Column) -> Column:
        v = n["text"] if convert is None else convert(n["text"])
        return F.named_struct(F.lit("t"), _attribute(n, key), F.lit("v"), v)
    return F.transform(descendants(tree, at, tag), pair)


def greatest_of_type(pairs: Column, key_value: str, convert=None) -> Column:
    """Greatest value (optionally converted) among (t, v) pairs whose key is ``key_value``; NULL if none."""
    def v(p: Column) -> Column:
        return p["v"] if convert is None else convert(p["v"])
    return F.array_max(F.transform(F.filter(pairs, lambda p: p["t"] == F.lit(key_value)), v))
