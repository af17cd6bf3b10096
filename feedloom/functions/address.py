"""Title case with configurable word delimiters, and the multi-line postal address."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a new word starts when title-casing cities and countries.
DEFAULT_DELIMITERS = " .,/()-"


def title_case(c: Column, delimiters: str = DEFAULT_DELIMITERS) -> Column:
    """Lower-case the text, then upper-case the first character of every word.

    A word starts at the beginning and after any delimiter character, so 'WINSTON-SALEM' becomes
    'Winston-Salem'. NULL stays NULL.
    """
    pieces = F.split(F.lower(c), f"(?<=[{re.escape(delimiters)}])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def _block(parts: Sequence[Column], sep: str) -> Column:
    """Join the non-NULL parts; '' when all are NULL (empty strings are kept)."""
    return F.array_join(F.array_compact(F.array(*parts)), sep)


def format_address(street_lines: Sequence[Column], city: Column, region: Column, postal: Column,
                   country: Column, country_code: Column) -> Column:
    """Street block, city block and country block, each non-empty block on its own line.

    Street lines and city, region and postal code are expected with '' already made NULL; the city
    is title-cased. The country block joins the title-cased country name and its code as delivered,
    so an empty name with a code gives ', CODE'. An address that is street-only, or empty, has no
    text (NULL).
    """
    street = F.nullif(_block(street_lines, "\n"), F.lit(""))
    city_block = F.nullif(_block([title_case(city), region, postal], ", "), F.lit(""))
    country_block = F.nullif(_block([title_case(country), country_code], ", "), F.lit(""))
    has_city_or_country = city_block.isNotNull() | country_block.isNotNull()
    text = F.concat_ws("\n", street, city_block, country_block)
    return F.when(has_city_or_country, text)
