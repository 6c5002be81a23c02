"""Text cleaning and parsing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_literal(text: str) -> str:
    """Quote text for use inside a Java regular expression."""
    return r"\Q" + text + r"\E"


def split_address(col: Column | str, marker: str = "APT") -> tuple[Column, Column]:
    """Split an address into street and unit at the last ``marker`` followed by text.

    The street keeps its trailing blank; the unit is the rest from the marker
    on, with the marker and one following blank removed (``APT 2A`` becomes
    ``2A``, ``APT2A`` stays ``APT2A``). Matching is case-sensitive and has no
    word boundary. Without a split both parts are null.
    """
    c = _col(col)
    m = _java_literal(marker)
    pattern = f"(?s)^(.*)({m}.+)$"
    found = c.rlike(pattern)
    street = F.when(found, F.regexp_extract(c, pattern, 1))
    unit = F.when(
        found, F.regexp_replace(F.regexp_extract(c, pattern, 2), f"^{m} ", "")
    )
    return street, unit


def parse_number(col: Column | str) -> Column:
    """Read text as a double; anything that is not a plain decimal number is null."""
    c = _col(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_currency(col: Column | str) -> Column:
    """Remove every ``$``, ``,`` and blank, then read as a number (empty gives null)."""
    return parse_number(F.regexp_replace(_col(col), r"[\$,\s]", ""))


# Characters trimmed as white space: blank, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_text(col: Column | str) -> Column:
    """Trim surrounding white space (blanks, tabs and line breaks)."""
    return F.trim(_col(col), F.lit(WHITE_SPACE))


def nullify_tokens(col: Column | str, tokens: list[str] | tuple[str, ...]) -> Column:
    """Null the exact (case-sensitive) values in ``tokens``; other values pass through."""
    c = _col(col)
    return F.when(~c.isin(list(tokens)) | c.isNull(), c) if tokens else c
