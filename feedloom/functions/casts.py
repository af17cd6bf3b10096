"""Casts of delivered text: '' reads as NULL, numbers round half up, timestamp offsets are dropped.

Casts are ANSI (strict): a value that is neither empty nor valid fails the job instead of turning
into a silent NULL. Tables built inside a :func:`tolerant` block take such values as missing and set them aside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cast = Callable[[Column], Column]


def blank_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def to_decimal(c: Column) -> Column:
    """decimal(38,0); '12.5' becomes 13."""
    return blank_null(c).cast("decimal(38,0)")


def to_bigint(c: Column) -> Column:
    """Integer through decimal(38,0), so a fraction rounds half up instead of failing."""
    return to_decimal(c).cast("bigint")


def to_double(c: Column) -> Column:
    return blank_null(c).cast("double")


def to_date(c: Column) -> Column:
    return blank_null(c).cast("date")


def to_timestamp_ntz(c: Column) -> Column:
    """Wall-clock timestamp; an offset such as '+02:00' is dropped, not applied."""
    return blank_null(c).cast("timestamp_ntz")


def insert_time(at=None) -> Column:
    """Load time stamped on published rows: a fixed time if given, else the statement time."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

#: What a text must look like for each cast, and the casts it must pass one after another.
_FORMS: dict[Cast, tuple[str, tuple[str, ...]]] = {
    to_decimal: (_NUMBER, ("decimal(38,0)",)),
    to_bigint: (_NUMBER, ("decimal(38,0)", "bigint")),
    to_double: (_NUMBER, ("double",)),
    to_date: (_DAY, ("timestamp_ntz",)),
    to_timestamp_ntz: (_DAY, ("timestamp_ntz",)),
}

#: Columns that rows of a tolerant build carry until :func:`set_aside` takes them off.
SOURCE, REJECTED = "_source_file", "_rejected"


@dataclass
class _Tolerance:
    columns: Mapping[str, Cast]
    rejected: list[DataFrame] = field(default_factory=list)


_TOLERANCE: ContextVar[_Tolerance | None] = ContextVar("tolerance", default=None)


@contextmanager
def tolerant(columns: Mapping[str, Cast] | None = None) -> Iterator[list[DataFrame]]:
    """Tables built in this block have NULL where a value doesn't cast.

    Gives a list that fills with the values set aside, as rows of source_file, column_name and value (the trimmed text).
    ``columns`` types further output columns. A date is a real day YYYY-MM-DD, alone or with a time; a number has ASCII
    digits with an optional sign and fraction. The block matters while a table is built, not when it is computed.
    """
    token = _TOLERANCE.set(_Tolerance(columns or {}))
    try:
        yield _TOLERANCE.get().rejected
    finally:
        _TOLERANCE.reset(token)


def is_tolerant() -> bool:
    return _TOLERANCE.get() is not None


def cast_of(name: str, default: Cast | None) -> Cast | None:
    """The cast of an output column: the default, unless the tolerant block types the column."""
    tolerance = _TOLERANCE.get()
    return default if tolerance is None else tolerance.columns.get(name, default)


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def _fits(text: Column, cast: Cast) -> Column:
    form, types = _FORMS[cast]
    value = text
    for kind in types:
        value = value.try_cast(kind)
    return text.rlike(form) & value.isNotNull()


def misfits(found: Sequence[tuple[Column, Cast | None]]) -> Column:
    """Those of ``found`` that are neither empty nor castable.

    Takes arrays of (column_name, value), each with the cast of its values, and gives one such array with trimmed values.
    """
    def kept(pairs: Column, cast: Cast) -> Column:
        trimmed = F.transform(pairs, lambda p: F.struct(p["column_name"].alias("column_name"), _trimmed(p["value"]).alias("value")))
        return F.filter(trimmed, lambda p: (p["value"] != "") & ~_fits(p["value"], cast))

    arrays = [kept(pairs, cast) for pairs, cast in found if cast in _FORMS]
    return F.concat(*arrays) if arrays else F.array().cast("array<struct<column_name:string,value:string>>")


def is_typed(cast: Cast | None) -> bool:
    return cast in _FORMS


def convert(text: Column, cast: Cast | None) -> Column:
    """``text`` cast as the block asks: strictly, or with NULL for what doesn't cast."""
    if cast is None:
        return text
    if not is_tolerant() or cast not in _FORMS:
        return cast(text)
    # In a lambda the text is looked up once, however often it is tested.
    return F.get(F.transform(F.array(_trimmed(text)), lambda t: cast(F.when(_fits(t, cast), t))), F.lit(0))


def carried(rows: DataFrame) -> list[str]:
    """The columns of ``rows`` that carry rejected values; a selection that names its columns must keep them."""
    return [c for c in (SOURCE, REJECTED) if c in rows.columns]


def set_aside(rows: DataFrame, more: Column | None = None) -> DataFrame:
    """``rows`` without the columns that carry rejected values, which go to the list of the tolerant block.

    Called once rows are final but for merging. ``more`` is a further array of (column_name, value).
    """
    if not carried(rows):
        return rows
    found = rows.select(F.col(SOURCE).alias("source_file"), F.explode(F.col(REJECTED) if more is None else F.concat(REJECTED, more)).alias("found"))
    _TOLERANCE.get().rejected.append(found.select("source_file", "found.column_name", "found.value"))
    return rows.drop(SOURCE, REJECTED)
