"""SQL fragments, in DuckDB's dialect, that state the parsers and the row hash.

Each job's reference query (a SQL constant next to the job) is built from
these fragments, so the Spark code and its independent SQL statement share
only the *definition* of a value, never the implementation.  Fragments take
column names and return SQL text.
"""

from __future__ import annotations

from collections.abc import Sequence

ISO_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?"
DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
INTEGER = r"[+-]?[0-9]+"


def stripped(col: str) -> str:
    """Text without surrounding ASCII white space."""
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def integer(col: str) -> str:
    """32-bit base-10 integer read from text, else NULL."""
    s = stripped(col)
    return f"(CASE WHEN regexp_full_match({s}, '{INTEGER}') THEN try_cast({s} AS INTEGER) END)"


def decimal(col: str) -> str:
    """Decimal number (sign, fraction, exponent) read from text as a double, else NULL."""
    s = stripped(col)
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL}') THEN try_cast({s} AS DOUBLE) END)"


def iso_utc(col: str) -> str:
    """ISO date or date-time text read as a UTC instant (TIMESTAMPTZ), else NULL."""
    naive = f"(CASE WHEN regexp_full_match({col}, '{ISO_TIMESTAMP}') THEN try_cast({col} AS TIMESTAMP) END)"
    return f"timezone('UTC', {naive})"


def utc_date(col: str) -> str:
    """Calendar date in UTC of a TIMESTAMPTZ."""
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def _fraction(us: str) -> str:
    return (
        f"(CASE WHEN {us} <> 0 THEN '.' || rtrim(lpad(CAST({us} AS VARCHAR), 6, '0'), '0') ELSE '' END)"
    )


def instant_text(col: str) -> str:
    """TIMESTAMPTZ as UTC text 'YYYY-MM-DD HH:MM:SS' plus any fraction without trailing zeros."""
    us = f"(((epoch_us({col}) % 1000000) + 1000000) % 1000000)"
    return f"(strftime(timezone('UTC', {col}), '%Y-%m-%d %H:%M:%S') || {_fraction(us)})"


def local_text(col: str) -> str:
    """Zone-less TIMESTAMP as text, same layout as :func:`instant_text`."""
    us = f"(((epoch_us({col}) % 1000000) + 1000000) % 1000000)"
    return f"(strftime({col}, '%Y-%m-%d %H:%M:%S') || {_fraction(us)})"


def row_hash(values: Sequence[str]) -> str:
    """Hex MD5 of value texts joined by '||', NULL as 'NULL'.

    ``values`` are SQL expressions already rendered as text (use
    :func:`instant_text` for instants; other types cast to VARCHAR).
    """
    parts = [f"coalesce(CAST({v} AS VARCHAR), 'NULL')" for v in values]
    return f"md5(concat_ws('||', {', '.join(parts)}))"


def value_order(columns: Sequence[str]) -> str:
    """Final tie-break on the values themselves, ascending with NULL last."""
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns)


def hash_order(columns: Sequence[str], instants: Sequence[str] = (), locals_: Sequence[str] = ()) -> str:
    """Smallest row hash, then :func:`value_order`."""
    return f"{hash_of(columns, instants, locals_)}, {value_order(columns)}"


def hash_of(columns: Sequence[str], instants: Sequence[str] = (), locals_: Sequence[str] = ()) -> str:
    """:func:`row_hash` of columns, rendering the named timestamp columns."""
    rendered = []
    for c in columns:
        if c in instants:
            rendered.append(instant_text(c))
        elif c in locals_:
            rendered.append(local_text(c))
        else:
            rendered.append(c)
    return row_hash(rendered)
