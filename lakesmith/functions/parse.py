"""Strict parsers for loosely typed raw text.

Spark's own casts accept more than a data contract usually wants (for example
``'1.5d'`` as a double, ``'2024-1-5'`` or ``'2024-01-01 10:00'`` as a
timestamp, and ``'1.5'`` as an integer is NULL only under ``try_cast``).  These
helpers first check the text against an explicit grammar with a JVM regular
expression and only then cast, so a value is either read exactly or becomes
NULL.  A strict variant raises instead of returning NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammars for the accepted text forms.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


# ASCII white space removed around numbers: space, tab, LF, CR, VT, FF.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, LF, CR, VT, FF)."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def _checked(text: Column, grammar: str, target: str, strict: bool, what: str) -> Column:
    ok = text.rlike(grammar)
    parsed = text.try_cast(target)
    if not strict:
        return F.when(ok, parsed)
    # A strict read fails the job on the first text that does not parse.
    return (
        F.when(text.isNull(), F.lit(None).cast(target))
        .when(ok & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)).cast(target))
    )


def parse_integer(c: Column | str, target: str = "int", strict: bool = False) -> Column:
    """Base-10 integer with optional sign, surrounding white space ignored.

    Fractions, exponents, letters, empty text and values outside the target
    type's range give NULL (or raise when ``strict``).
    """
    return _checked(strip_whitespace(c), INTEGER_TEXT, target, strict, target)


def parse_decimal(c: Column | str, target: str = "double", strict: bool = False) -> Column:
    """Decimal number (optional sign, fraction, exponent), white space ignored."""
    return _checked(strip_whitespace(c), DECIMAL_TEXT, target, strict, target)


def iso_timestamp_sql(column: str) -> str:
    """:func:`parse_iso_timestamp` as a SQL expression, for derived-column steps."""
    return f"CASE WHEN {column} RLIKE r'{ISO_TIMESTAMP_TEXT}' THEN try_cast({column} AS TIMESTAMP) END"


def parse_iso_timestamp(c: Column | str, strict: bool = False) -> Column:
    """ISO ``YYYY-MM-DD[( |T)HH:MM:SS[.fraction]]`` read in the session time zone.

    Impossible dates and any other layout give NULL.  Jobs pin the session
    zone to UTC, so the text is read as a UTC instant.
    """
    return _checked(_col(c), ISO_TIMESTAMP_TEXT, "timestamp", strict, "timestamp")
