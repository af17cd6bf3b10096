"""What the text operators share: the word rule and the held-out split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs between ASCII white space, A-Z in lower case; NULL has none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def id_remainder(doc_id: Column | str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``; a missing id counts as an empty text (remainder 0)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")), F.lit(parts))
