"""Removal of passages that repeat across documents, by exact runs of words.

A window is SIZE consecutive words. A window that also starts in a document with a smaller
doc_id is a repeat, and all words that it covers go.

Windows are found again by an anchor: the smallest hash of the shorter word runs inside.
Equal windows have equal anchors, and neighbouring windows mostly share theirs, so there
are few anchors. A count-min sketch of anchors, merged from all partitions, tells which may
occur in more than one document; it can only overestimate, so no repeat is lost. A second
pass takes just the windows with such anchors, in runs of neighbours, and compares them by
their own hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.tables import read_table, written
from lakesmith.llm.words import WordCodes, mixed, text_slices, window_hashes

SIZE, ANCHOR_WORDS = 50, 16
#: Cells of each of the sketch's two rows: four for each anchor expected, between these powers of two.
LEAST_CELLS, MOST_CELLS = 16, 30
CHUNKS = 256
#: Anchors that a task holds before it passes on their counts.
HELD = 1_000_000
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def _sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    done = 1
    while 2 * done <= size:
        x, done = np.minimum(x[:-done], x[done:]), 2 * done
    return np.minimum(x[: len(x) - (size - done)], x[size - done :]) if done < size else x


def windows_of(texts: list[bytes | None], codes: WordCodes) -> tuple[np.ndarray, ...]:
    """For each window of each text: the text's place, the window's first word, its anchor and its hash."""
    flat, bounds = codes.of_texts(texts)
    counts = np.maximum(np.diff(bounds) - SIZE + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    if not len(text):
        return text, text, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = bounds[text] + start
    anchors = _sliding_least(window_hashes(flat, ANCHOR_WORDS), SIZE - ANCHOR_WORDS + 1)
    return text, start, anchors[at], window_hashes(flat, SIZE)[at]


def _cells(anchors: np.ndarray, power: int) -> np.ndarray:
    """The anchors' cells in the first row, then in the second, which follows the first."""
    scrambled = mixed(anchors)  # anchors are minima, so their own leading bits are mostly 0
    shift = np.uint64(64 - power)
    return np.stack((scrambled >> shift, (mixed(scrambled * _SECOND) >> shift) + np.uint64(1 << power))).astype(np.int64)


def _partial_sketch(power: int) -> Callable:
    width = (2 << power) // CHUNKS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, held = WordCodes(), []

        def packed() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(held), return_counts=True)
            counts = np.minimum(counts, 2).astype(np.uint8)
            chunks, starts = np.unique(cells // width, return_index=True)
            offsets = np.split((cells % width).astype(np.uint32), starts[1:])
            return pa.RecordBatch.from_arrays(
                [pa.array(chunks, pa.int64()), pa.array([x.tobytes() for x in offsets], pa.binary()), pa.array([x.tobytes() for x in np.split(counts, starts[1:])], pa.binary())],
                ["chunk", "cells", "counts"],
            )

        for batch in text_slices(batches):
            text, _, anchors, _ = windows_of(batch.column("text").to_pylist(), codes)
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])
            text, anchors = text[new], anchors[new]
            order = np.lexsort((anchors, text))  # a text counts once for each anchor
            text, anchors = text[order], anchors[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])
            held.append(_cells(anchors[new], power).ravel())
            if sum(map(len, held)) >= HELD:
                yield packed()
                held = []
        if sum(map(len, held)):
            yield packed()

    return counted


def repeated_cells(docs: DataFrame, power: int) -> np.ndarray:
    """The merged sketch as one bit for each cell: whether it counts two or more."""
    width = (2 << power) // CHUNKS

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, np.uint8)
        for cells, counts in zip(parts["cells"], parts["counts"]):
            at = np.frombuffer(cells, np.uint32)
            total[at] = np.minimum(total[at] + np.frombuffer(counts, np.uint8), 2)
        return pd.DataFrame({"chunk": parts["chunk"][:1], "bits": [np.packbits(total > 1).tobytes()]})

    parts = docs.mapInArrow(_partial_sketch(power), "chunk long, cells binary, counts binary")
    bits = np.zeros((CHUNKS, width // 8), np.uint8)
    for row in parts.groupBy("chunk").applyInPandas(merged, "chunk long, bits binary").toLocalIterator():
        bits[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _repeated_runs(shared, power: int) -> Callable:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bits = WordCodes(), shared.value
        for batch in text_slices(batches):
            text, start, anchors, hashes = windows_of(batch.column("text").to_pylist(), codes)
            cells = _cells(anchors, power)
            maybe = ((bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(axis=0)
            text, start, anchors, hashes = (x[maybe] for x in (text, start, anchors, hashes))
            if not len(text):
                continue
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1]) | (start[1:] != start[:-1] + 1)
            first = np.flatnonzero(new)
            edges = np.append(first, len(text))
            windows = hashes.view(np.int64)
            place = np.arange(len(text), dtype=np.uint64) - np.repeat(first, np.diff(edges)).astype(np.uint64)
            whole = np.add.reduceat(mixed(hashes + place * _SECOND), first).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text[first])), pa.array(start[first]), pa.array(np.diff(edges)), pa.array(windows[first]), pa.array(whole),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(windows)),
                ],
                ["doc_id", "start", "n", "head", "whole", "windows"],
            )

    return runs


def repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, passages``: for each document with repeats, the word ranges that they cover.

    Runs of windows that are equal word for word are first brought together: all documents
    but the smallest lose the whole run. Only that smallest one is then compared window by
    window with other runs. A run is known by its length, its first window and a hash over all
    its windows in order: a phrase that keeps returning makes runs of any length, which may
    differ only in the middle.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter("doc_id is not null")
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    power = int(np.clip(np.ceil(np.log2(max(1, 4 * letters / 100))), LEAST_CELLS, MOST_CELLS))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, power))  # at most 256 MB
    runs = written(docs.mapInArrow(_repeated_runs(shared, power), "doc_id long, start long, n long, head long, whole long, windows array<long>"), "runs")
    key = ["n", "head", "whole"]
    owned = written(runs.groupBy(*key).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most"), F.first("windows").alias("windows")), "owned-runs")
    windows = owned.select(*key, "owner", F.posexplode("windows").alias("at", "window"))
    several = windows.groupBy("window").agg(F.min("owner").alias("least"), F.max("owner").alias("last")).filter("least < last").select("window", "least")
    lost = windows.join(several, "window").filter("owner > least").groupBy(*key).agg(F.collect_list(F.col("at").cast("long")).alias("lost"))
    told = owned.select(*key, "owner", "most").join(lost, key, "left").filter("most > owner or lost is not null")
    whole = F.array(F.struct(F.col("start").alias("start"), (F.col("start") + F.col("n") + SIZE - 1).alias("end")))
    single = F.transform("lost", lambda i: F.struct((F.col("start") + i).alias("start"), (F.col("start") + i + SIZE).alias("end")))
    passages = runs.drop("windows").join(told, key).select("doc_id", F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(single).alias("found")).filter("found is not null")
    return passages.groupBy("doc_id").agg(F.flatten(F.collect_list("found")).alias("passages"))


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        n_words, n_removed, kept_text = [], [], []
        for text, passages in zip(batch.column("text").to_pylist(), batch.column("passages").to_pylist()):
            words = text.split() if text else []
            change = np.zeros(len(words) + 1, np.int64)
            for passage in passages or ():
                change[min(passage["start"], len(words))] += 1
                change[min(passage["end"], len(words))] -= 1
            gone = np.cumsum(change[:-1]) > 0
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept_text.append(b" ".join(words if not n_removed[-1] else [x for x, y in zip(words, gone.tolist()) if not y]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(n_removed), pa.array(kept_text, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each row: its words without repeated passages.

    ``kept`` holds the remaining words joined by one space. Repeats within one document
    stay. NULL, empty and short texts lose nothing; a row with a NULL doc_id neither loses
    words nor takes them from others. Rows that repeat a doc_id count as one document and
    should hold the same text. Other columns are ignored.
    """
    found = repeats(docs)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(found, "doc_id", "left").mapInArrow(_without_passages, "doc_id long, n_words long, n_removed long, kept binary")
    return rows.withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages, with a digest of what is left."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
