"""Words as 64-bit codes in numpy arrays, and hashes of word sequences.

A word is a run of characters other than the six ASCII white-space characters, which is
what ``bytes.split()`` returns for UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


#: Bytes of text whose words a task holds at a time.
SLICE_BYTES = 1 << 21


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in parts of about SLICE_BYTES of text; a longer text comes alone.

    A batch may hold thousands of texts, and arrays over all its words take many times their size.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)] if len(sizes) else []
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


class WordCodes(dict):
    """Codes of the words seen so far by one task; emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of_texts(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words of ``texts`` one after another, and each text's bounds in them."""
        # text by text, so that the words of a whole batch are never held as objects
        codes = [np.fromiter(map(self.__getitem__, text.split() if text else ()), np.uint64) for text in texts]
        bounds = np.zeros(len(codes) + 1, np.int64)
        np.cumsum([len(x) for x in codes], out=bounds[1:])
        return np.concatenate([np.zeros(0, np.uint64), *codes]), bounds


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any bits of them can be compared."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive codes; equal runs have equal hashes."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    powers = np.full(len(codes), MULTIPLIER)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers, out=sums[1:])
    back = np.full(len(codes) - size + 1, INVERSE)
    back[0] = 1
    np.cumprod(back, out=back)
    return mixed((sums[size:] - sums[:-size]) * back)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(texts: Sequence[bytes | None], size: int, codes: WordCodes) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes, A-Z read as a-z.

    A text with fewer words gives one hash of all its words, a text without words none.
    """
    flat, bounds = codes.of_texts([text.lower() if text else text for text in texts])
    hashes = window_hashes(flat, size)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            sets.append(distinct(hashes[start : end - size + 1]))
        elif end > start:
            whole = window_hashes(flat[start:end], end - start)
            sets.append(mixed(whole + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
