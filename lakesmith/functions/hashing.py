"""Row hash used for repeatable tie-breaks and change detection.

The hash is the lower-case hex MD5 of the values' text joined by ``'||'``,
with NULL written as the four letters ``NULL``.  Text forms are Spark's own
casts under a UTC session: integers in decimal, doubles in Java's shortest
form (``175.0``, ``1.0E7``), booleans ``true``/``false`` and timestamps as
``YYYY-MM-DD HH:MM:SS`` plus a fraction without trailing zeros.

Known collisions are part of the recipe and kept on purpose: NULL and the
text ``'NULL'`` hash alike, and values containing ``'||'`` can collide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"
NULL_TEXT = "NULL"


def hash_text(columns: Sequence[str | Column]) -> Column:
    """The text that is hashed: every value as text, joined by ``'||'``."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TEXT))
        for c in columns
    ]
    return F.concat_ws(SEPARATOR, *parts)


def value_order(columns: Sequence[str]) -> list[Column]:
    """The lengths of the columns' texts, NULL after all: the final tie-break.

    Rows whose hashes are equal have the same joined text; the lengths tell how it is made
    up, and so a NULL from the text ``'NULL'``. That fixes the winner for columns of any
    type, maps too, whatever the input order.
    """
    return [F.concat_ws(",", *[F.coalesce(F.length(F.col(c).cast("string")).cast("string"), F.lit("n")) for c in columns]).asc()]


def hash_order(columns: Sequence[str]) -> list[Column]:
    """Smallest row hash first, then :func:`value_order`."""
    return [row_hash(columns).asc(), *value_order(columns)]


def row_hash(columns: Sequence[str | Column]) -> Column:
    """Hex MD5 of :func:`hash_text` over ``columns`` in the given order."""
    if not columns:
        raise ValueError("row_hash needs at least one column")
    return F.md5(hash_text(columns))
