"""Turn parsed documents into flat rows: a chain of element searches, then columns read at each level.

A shred is declared as a list of ``Step``s (which elements become rows, level by level) and a list
of ``Field``s (which value each output column reads, from which level). It compiles to alternating
``select`` and ``explode`` calls over the tree column; each level's columns are computed right
after that level is reached, so nothing is looked up twice; values of an element's own text and
attributes are read from the exploded node itself. There is no shuffle in a shred.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import casts as C
from feedloom.functions import xml as X


def tree() -> Column:
    return F.col("tree")


@dataclass(frozen=True)
class Step:
    """Elements that become the rows of one level.

    ``tag`` is searched below ``base`` (a previous step's alias; default the previous step, or the
    root for the first step): at any depth, at exactly ``depth`` levels down, or only among direct
    children when ``direct`` is set.
    """
    alias: str
    tag: str
    base: str | None = None
    depth: int | None = None
    direct: bool = False


@dataclass(frozen=True)
class Field:
    """An output column: the value at ``path`` from the node of step ``level`` (None: the root).

    ``path`` follows first children ('A/B/@x'); '' is the node's own text; a leading '/' starts at
    the root. ``cast`` converts the text; ``expr`` replaces the path with any column expression of
    the level's index (``lambda at: ...``), which may read the ``tree`` column.
    """
    name: str
    level: str | None
    path: str = ""
    cast: Callable[[Column], Column] | None = None
    expr: Callable[[Column], Column] | None = None


def level_index(level: str | None) -> Column:
    return X.root() if level is None else F.col(level)["i"]


def field_column(f: Field) -> Column:
    c = F.expr(X.value_sql(f.level, f.path)) if f.expr is None else f.expr(level_index(f.level))
    return C.convert(c, C.cast_of(f.name, f.cast)).alias(f.name)


_TEXT = "_text_"


def _typed_texts(fields: Sequence[Field]) -> tuple[list[Field], list[Column]]:
    """In a tolerant build, a field with the text of every typed field, and the columns that carry those that don't cast."""
    casts = {f: C.cast_of(f.name, f.cast) for f in fields if f.expr is None} if C.is_tolerant() else {}
    texts = [replace(f, name=_TEXT + f.name, cast=None) for f, cast in casts.items() if C.is_typed(cast)]
    pairs = [(F.array(F.struct(F.lit(f.name).alias("column_name"), F.col(_TEXT + f.name).alias("value"))), cast)
             for f, cast in casts.items() if C.is_typed(cast)]
    return texts, [F.col(C.SOURCE), C.misfits(pairs).alias(C.REJECTED)] if texts else []


def _noted(docs: DataFrame, fields: Sequence[Field], keep: Sequence[str], tail: Sequence[Column]) -> DataFrame:
    """The columns of a shred whose reads are noted, not computed: NULL wherever a path would be looked up."""
    missing = F.lit(None).cast("string")
    return docs.select(*keep, *(missing.alias(f.name) if f.expr is None and X.note_path(f.path) else f.expr(X.root()).alias(f.name)
                                for f in fields), *tail)


def shred(docs: DataFrame, steps: Sequence[Step], fields: Sequence[Field],
          keep: Sequence[str] = (), tail: Sequence[Column] = ()) -> DataFrame:
    """Rows of ``docs`` (with a ``tree`` column) expanded along ``steps`` with ``fields`` as columns.

    ``keep`` names input columns to carry through; ``tail`` adds trailing columns that do not read
    the tree (such as the insert time). In a tolerant build (``casts.tolerant``) rows also carry the
    values that don't cast; ``docs`` needs its source_file then.
    """
    names = [f.name for f in fields]
    if X.note_path("/".join(step.tag for step in steps)):
        return _noted(docs, fields, keep, tail)
    wanted, (texts, carry) = list(keep), _typed_texts(fields)
    if texts:
        fields, tail = [*fields, *texts], [*tail, *carry]
        docs, keep = docs.withColumn(C.SOURCE, F.col("source_file")), [*keep, C.SOURCE]
    done: list[str] = []
    levels: list[str] = []
    df = docs.select(*keep, tree())
    previous = None
    for step in steps:
        new = [field_column(f) for f in fields if f.level == previous]
        base = step.base if step.base is not None else previous
        if step.direct:
            gen = X.child_nodes(tree(), level_index(base), step.tag)
        else:
            gen = X.descendants(tree(), level_index(base), step.tag, step.depth)
        # This level's columns get their own projection: in a select that also holds the generator,
        # Spark would evaluate them above the Generate, once per generated row.
        if new:
            df = df.select(*keep, *done, *new, *levels, tree())
        done += [f.name for f in fields if f.level == previous]
        df = df.select(*keep, *done, *levels, tree(), F.explode(gen).alias(step.alias))
        levels.append(step.alias)
        previous = step.alias
    last = [field_column(f) for f in fields if f.level == previous]
    # The tree is not carried past the last level when its columns read only the element itself.
    df = df.select(*keep, *done, *last)
    return df.select(*wanted, *names, *tail)
