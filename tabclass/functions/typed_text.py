"""Numbers, flags and dates that a table delivers as text, as typed columns.

Spaces around a text are ignored.  A text that cannot be read gives null, and so does a
missing one: null, blank or ``n-a``.  Digits are 0-9.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n-a"


def _read(text: Column, pattern: str, value: Column) -> Column:
    return F.when(F.trim(text).rlike(pattern), value)


def is_missing(text: Column) -> Column:
    """Whether there is nothing to read."""
    return text.isNull() | F.trim(text).isin("", MISSING)


def whole_number(text: Column) -> Column:
    """A 64-bit whole number, written without commas or with one before every three digits."""
    digits = F.regexp_replace(F.trim(text), ",", "").try_cast("bigint")
    return _read(text, r"\A-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z", digits)


def decimal_number(text: Column) -> Column:
    """A number with an optional fraction after a point or a comma."""
    return _read(text, r"\A-?[0-9]+([.,][0-9]+)?\z", F.translate(F.trim(text), ",", ".").try_cast("double"))


def flag(text: Column) -> Column:
    """true or false, in any case."""
    return _read(text, r"(?i)\A(true|false)\z", F.lower(F.trim(text)) == "true")


def year_of(text: Column) -> Column:
    """The year of YYYY, YYYY-MM or YYYY-MM-DD."""
    return _read(text, r"\A[0-9]{4}(-[0-9]{2}){0,2}\z", F.left(F.trim(text), F.lit(4)).try_cast("int"))
