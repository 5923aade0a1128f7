"""Fingerprints of documents from mid-frequency terms, after the I-Match method.

Terms that are very rare or very common say little about a text, so only terms within a
band of inverse document frequency count. The distinct terms of a text are sorted and
hashed for several random parts of the lexicon: an edit changes the hashes of the parts that
hold its terms and leaves the others alone. Parts come in several sizes, so that short and
long texts both have parts that hold about one of their terms; those tell how alike two
texts are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.llm.words import mixed, text_slices

#: A term counts if at least so many texts hold it, at least this share of them and at most that one.
#: As the lower limit rises with the table, the lexicon stays bounded and rare terms stay out.
LEAST_TEXTS, LEAST_SHARE, MOST_SHARE = 2, 1e-5, 0.05
#: Terms are counted by hash in this many slots; the lexicon is one bit for each.
SLOT_BITS = 22
#: Of each deal of the lexicon, so many parts are hashed.
PARTS = 32
#: The numbers of parts, up to one for each term that a string of 2 GB can hold.
DEALS = tuple(PARTS << 2 * i for i in range(12))
#: Texts with fewer terms in the band are hashed over all their terms.
LEAST_TERMS = 4

_TERM = re.compile(r"\w+")


def distinct_terms(texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms as sorted hashes, with the place of their text."""
    terms = [np.fromiter(map(xxhash.xxh3_64_intdigest, set(_TERM.findall(x.lower())) if x else ()), np.uint64) for x in texts]
    flat = np.concatenate([np.zeros(0, np.uint64), *terms])
    text = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
    order = np.lexsort((flat, text))
    return flat[order], text[order]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


@dataclass
class Lexicon:
    """Which slots lie in the band, as bits of 64-bit numbers."""

    bits: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = _slots(hashes)
        return (self.bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) > 0


def fit_lexicon(docs: DataFrame) -> Lexicon:
    """The lexicon of all texts of ``docs``: terms by the number of texts that hold them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in text_slices(batches):
            np.add.at(total, _slots(distinct_terms(batch.column("text").to_pylist())[0]), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["slot", "texts"])

    count = docs.count()
    least = max(LEAST_TEXTS, LEAST_SHARE * count)
    most = max(least, MOST_SHARE * count)
    counts = docs.select("text").mapInArrow(counted, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    inside = counts.filter(F.col("texts").between(least, most))
    packed = inside.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toPandas()  # at most 2^16 rows
    bits = np.zeros(1 << SLOT_BITS - 6, np.int64)
    bits[packed["at"]] = packed["bits"]
    return Lexicon(bits.view(np.uint64))


def text_fingerprints(texts, lexicon: Lexicon) -> np.ndarray:
    """One 16-bit hash for each text, deal and part; 0 where a part holds no term of the text."""
    terms, text = distinct_terms(texts)
    telling = lexicon.holds(terms)
    few = np.bincount(text[telling], minlength=len(texts)) < LEAST_TERMS
    kept = telling | few[text]
    terms, text = terms[kept], text[kept]
    prints = np.zeros((len(texts), len(DEALS), PARTS), np.uint64)
    place, terms = mixed(terms + np.uint64(1)), mixed(terms)
    for deal, parts in enumerate(DEALS):
        # each deal splits the parts of the one before, so only the terms inside those are left to look at
        inside = place % np.uint64(parts) < PARTS
        place, terms, text = place[inside], terms[inside], text[inside]
        # adding the scrambled hashes of distinct terms is a hash of their set
        np.add.at(prints, (text, deal, (place % np.uint64(PARTS)).astype(np.int64)), terms)
    short = prints >> np.uint64(48)
    return np.where(prints > 0, np.maximum(short, 1), 0).astype(np.uint16)


def likeness(a: Sequence[bytes | None], b: Sequence[bytes | None]) -> np.ndarray:
    """How alike fingerprints are, from 0 to 1: the share of parts with equal hashes.

    Counts the smallest parts of which at least half hold a term of either text, as those
    mostly hold just one. Equal fingerprints give 1; a NULL fingerprint is like nothing.
    """
    known = np.array([x is not None and y is not None for x, y in zip(a, b)], bool)
    result = np.zeros(len(known))
    if known.any():
        x, y = (np.frombuffer(b"".join(p for p, use in zip(prints, known) if use), ">u2").reshape(-1, len(DEALS), PARTS) for prints in (a, b))
        used = (x > 0) | (y > 0)
        filled = used.sum(axis=2)
        equal = ((x == y) & used).sum(axis=2)
        deal = np.where(filled >= PARTS // 2, np.arange(len(DEALS)), 0).max(axis=1)
        rows = np.arange(len(x))
        share = equal[rows, deal] / np.maximum(filled[rows, deal], 1)
        result[known] = np.where((x == y).all(axis=(1, 2)), 1.0, share)
    return result


def with_fingerprints(rows: DataFrame, lexicon: Lexicon, texts: Mapping[str, str], like: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """``rows`` with a binary fingerprint in place of each text column that ``texts`` names.

    ``texts`` maps text columns to the new ones; a NULL text counts as empty. Equal texts have
    equal fingerprints, and a text without terms has only zeros. ``like`` maps further columns to
    pairs of fingerprints whose likeness they tell. All is done in one pass, in which a text
    that several places share is read once.
    """
    texts, like = dict(texts), dict(like or {})
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    kept = [f for f in rows.schema.fields if f.name not in {*texts, *texts.values(), *like}]
    schema = T.StructType([*kept, *[T.StructField(x, T.BinaryType()) for x in texts.values()], *[T.StructField(x, T.DoubleType()) for x in like]])

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, next(iter(texts))):
            columns = {name: [x or "" for x in batch.column(text).to_pylist()] for text, name in texts.items()}
            different = list(dict.fromkeys(x for column in columns.values() for x in column))
            known = dict(zip(different, (row.astype(">u2").tobytes() for row in text_fingerprints(different, shared.value))))
            prints = {name: [known[x] for x in column] for name, column in columns.items()}
            alike = [pa.array(likeness(prints[a], prints[b])) for a, b in like.values()]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], *[pa.array(x, pa.binary()) for x in prints.values()], *alike], schema.names)

    return rows.mapInArrow(printed, schema)
