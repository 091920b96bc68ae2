"""Text-to-number rules used by meter files, calculator forms, sensor posts and sheets.

Two rules exist:

- a *decimal* is the whole trimmed text: optional sign, digits with an optional
  fraction (or a fraction alone), optional exponent. Thousands separators,
  units, words, ``NaN`` and infinities are not decimals.
- a *leading number* is the longest decimal prefix after leading white space,
  so ``12.5kg`` is 12.5 and ``1,200`` is 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grammar of a decimal number: sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

FULL_DECIMAL_PATTERN = "^" + DECIMAL_PATTERN + "$"
_LEADING_DECIMAL = r"^\s*(" + DECIMAL_PATTERN + ")"
_INFINITY = float("inf")


# White space removed around values: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_decimal(c: Column) -> Column:
    """True when the trimmed text is a decimal number; false for null."""
    return F.coalesce(strip_ws(c).rlike(FULL_DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(c: Column) -> Column:
    """The finite value of a decimal text, else null (blank, words, NaN, overflow).

    The pattern admits only finite notation; a value too large for a double
    casts to infinity and is mapped to null by ``nullif``.
    """
    t = strip_ws(c)
    value = F.when(t.rlike(FULL_DECIMAL_PATTERN), t.try_cast("double"))
    return F.nullif(F.nullif(value, F.lit(_INFINITY)), F.lit(-_INFINITY))


def leading_number(c: Column, default: float | None = 0.0) -> Column:
    """The longest leading decimal after leading white space, else ``default``."""
    prefix = F.regexp_extract(c, _LEADING_DECIMAL, 1)
    value = F.when(prefix != "", prefix.try_cast("double"))
    return F.coalesce(value, F.lit(default)) if default is not None else value


def select_where(df: DataFrame, columns: list[Column], keep: Column) -> DataFrame:
    """``select(columns)`` restricted to rows where ``keep`` (over the output names) holds.

    A filter on computed columns is pushed below the projection by the
    optimizer, so an expensive parse would run twice: once to test the row and
    once to output it. Producing the row through a generator (``inline`` of a
    one-element array) stops that push-down: each column is computed once and the
    filter reads the generated values, all inside code generation.
    """
    return df.select(F.inline(F.array(F.struct(*columns)))).where(keep)
