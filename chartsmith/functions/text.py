"""Text helpers: white-space normalisation, URL encoding and nested element access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character, not only ASCII ones.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def trim_spaces(col: Column) -> Column:
    """Remove white space (spaces, tabs, Unicode spaces) at both ends."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def trim_lower(col: Column) -> Column:
    """Trim both ends and lower-case; inner spacing and Unicode form are kept."""
    return F.lower(trim_spaces(col))


def collapse_spaces(col: Column) -> Column:
    """Trim both ends, make each inner run of white space one space, lower-case."""
    return F.lower(F.regexp_replace(trim_spaces(col), _INNER_SPACE, " "))


def percent_encode(col: Column) -> Column:
    """Percent-encode the UTF-8 bytes of a string, keeping only A-Z a-z 0-9 - _ . ~.

    Spark's ``url_encode`` follows HTML form encoding, which differs from this in three
    places: it writes a space as ``+``, keeps ``*`` and escapes ``~``.  Those are fixed
    up afterwards; a literal ``+`` is already escaped as ``%2B`` by then.
    """
    encoded = F.url_encode(col)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def first_element(array_col: Column, field: str | None = None) -> Column:
    """First element of an array (or a field of it); NULL for an empty or NULL array.

    ``F.get`` is used instead of ``arr[0]`` because ANSI mode raises on an
    out-of-range index.
    """
    item = F.get(array_col, 0)
    return item.getField(field) if field else item
