"""Near-duplicate documents by SetSketch registers, with exact confirmation.

Every document becomes its set of five-word shingles. Documents with the same set are
joined first, by a hash of the set. Each distinct set gets a sketch: per register the
smallest hash of the set, kept as a truncated logarithm. Sets that agree on any band of
registers are candidates; the registers and the set sizes then bound the likelihood that a
pair is similar enough, and what remains is compared on the full sets.

Candidates are compared in two steps, so that a group of thousands of near copies never
gives all its pairs: first each set with the centre of its bucket, which is the set that
shares most buckets and so tends to be the text that the others were copied from; then,
only in buckets whose sets are still in different components, the pairs across components,
in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.components import components
from lakesmith.llm.tables import read_table, with_likely_ids, written
from lakesmith.llm.words import WordCodes, mixed, shingle_sets, text_slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Sets with a similarity of 0.75 share no band with a probability of (1 - 0.75^3)^22 = 6e-6.
BAND_ROWS, BANDS = 3, 22
#: The bands take the first registers; all of them serve the estimate.
REGISTERS = 256
#: Registers hold floor(1 - log_BASE(x)) of the smallest exponential variate x at rate RATE.
BASE, RATE = 1.001, 20.0
#: A pair goes on unless the threshold is this much less likely (natural log) than the best fit.
LIKELIHOOD_SLACK = 10.0
#: Sets compared with each other, or with one centre, in a unit of work.
BLOCK = 512
UNIT_ROW = "node long, at long, band long, low long, high long, root long, block long, size long, set_key binary, registers binary"

_FACTORS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets of 64-bit hashes, one row for each set.

    The registers of a union are the larger of the registers of its parts.
    """
    flat = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(x) for x in sets])[:-1]))
    least = np.empty((len(sets), REGISTERS))
    for i, factor in enumerate(_FACTORS):
        least[:, i] = np.minimum.reduceat(flat * factor, starts)
    variate = -np.log1p(-np.minimum((least + 1) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(variate) / math.log(BASE)), 0, 65535).astype(np.uint16)


def _bands(regs: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of registers."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(regs), 1))
    for row in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x100000001B3) + regs[:, row : BAND_ROWS * BANDS : BAND_ROWS].astype(np.uint64))
    return keys.view(np.int64)


def _log_likelihood(larger, smaller, same, u, v, similarity):
    chance = lambda x: -np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / math.log(BASE)
    up, down = chance(u - v * similarity), chance(v - u * similarity)
    return larger * np.log(up) + smaller * np.log(down) + same * np.log(np.maximum(1 - up - down, 1e-9))


def may_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Positions of the pairs of sketches that leave the threshold possible.

    Sizes are exact, so the ratio of sizes decides exactly. The registers decide by the
    joint likelihood of how many are larger, smaller and equal.
    """
    threshold = SIMILARITY_PERCENT / 100
    at = np.flatnonzero(100 * np.minimum(size_a, size_b) >= SIMILARITY_PERCENT * np.maximum(size_a, size_b))
    same = np.count_nonzero(a[at] == b[at], axis=1)
    at, same = at[same >= a.shape[1] // 2], same[same >= a.shape[1] // 2]  # fewer are too unlikely at any size
    larger = np.count_nonzero(a[at] > b[at], axis=1)
    smaller = a.shape[1] - larger - same
    u = size_a[at] / (size_a[at] + size_b[at])
    likely = lambda s: _log_likelihood(larger, smaller, same, u, 1 - u, s)
    best = np.maximum.reduce([likely(s) for s in np.linspace(0.45, threshold, 13)])
    return at[(same >= threshold * a.shape[1]) | (likely(threshold) >= best - LIKELIHOOD_SLACK)]


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text").to_pylist(), SHINGLE_WORDS, codes)
        filled = [i for i, x in enumerate(sets) if len(x)]
        keys, regs, bands = ([None] * len(sets) for _ in range(3))
        if filled:
            rows = registers([sets[i] for i in filled])
            for i, row, band in zip(filled, rows, _bands(rows).tolist()):
                keys[i], regs[i], bands[i] = xxhash.xxh3_128_digest(sets[i].tobytes()), row.tobytes(), band
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(regs, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "registers", "bands"],
        )


def _plausible_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in ("registers_a", "registers_b"))
        fits = may_be_similar(a, b, batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy())
        yield batch.select(["a", "b"]).take(pa.array(fits))


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared)


def _confirmed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between a centre and the rows that follow it, by their full sets."""
    codes, centre, group = WordCodes(), None, None
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text").to_pylist(), SHINGLE_WORDS, codes)
        a, b = [], []
        for own, unit, node, key, first in zip(sets, zip(*(batch.column(x).to_pylist() for x in ("centre", "part"))), *(batch.column(x).to_pylist() for x in ("node", "set_key", "is_centre"))):
            if xxhash.xxh3_128_digest(own.tobytes()) != key:  # another row with this doc_id
                continue
            if first:
                centre, group = own, unit
            elif unit == group:
                if _similar(own, centre):
                    a.append(node)
                    b.append(unit[0])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _confirm(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough.

    The texts of a centre's partners go to units of at most about BLOCK rows, each with its
    own copy of the centre's text, so a centre with very many partners is spread out.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    partners = pairs.join(parts, "b").select(F.col("b").alias("centre"), F.pmod(F.xxhash64("a"), "parts").alias("part"), F.col("a").alias("node"), F.lit(False).alias("is_centre"))
    centres = parts.select(F.col("b").alias("centre"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("b").alias("node"), F.lit(True).alias("is_centre"))
    rows = written(partners.union(centres).join(sketches.select("node", "set_key"), "node"), "pairs")
    return (
        rows.join(with_likely_ids(docs.select(F.col("doc_id").alias("node"), "text"), "node", rows.select("node")), "node")
        .repartition("centre", "part").sortWithinPartitions("centre", "part", F.desc("is_centre"))
        .mapInArrow(_confirmed_links, "a long, b long")
    )


def _plausible_across(at: int, node, size, root, block, regs) -> tuple[np.ndarray, np.ndarray]:
    """Positions of plausible pairs of different components in one unit of work.

    A unit holds one block of a bucket, or two whose rows are compared with each other. A
    pair is taken only in the first band that it shares.
    """
    bands = _bands(regs)
    low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    found = [np.zeros((2, 0), np.int64)]
    for rows in np.array_split(low, len(low) // 16 + 1):
        open_pairs = (root[rows, None] != root[high]) & ((block[rows, None] != block[high]) | (node[rows, None] < node[high]))
        i, j = np.nonzero(open_pairs)
        i, j = rows[i], high[j]
        first = (bands[i] == bands[j]).argmax(axis=1) == at
        i, j = i[first], j[first]
        fits = may_be_similar(regs[i], regs[j], size[i], size[j])
        found.append(np.stack((i[fits], j[fits])))
    return tuple(np.concatenate(found, axis=1))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each unit of work with its band's place; the rows of a unit follow each other."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(x).to_numpy() for x in ("at", "band", "low", "high")], axis=1)
        if held and (key[0] != [held[-1].column(x)[-1].as_py() for x in ("at", "band", "low", "high")]).any():
            yield held[0].column("at")[0].as_py(), pa.concat_tables(held)
            held = []
        edges = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
        for start, end in zip(edges, edges[1:]):
            held.append(pa.Table.from_batches([batch.slice(start, end - start)]))
            if end < len(key):
                yield int(key[start, 0]), pa.concat_tables(held)
                held = []
    if held:
        yield held[0].column("at")[0].as_py(), pa.concat_tables(held)


def _unit_arrays(unit: pa.Table) -> list[np.ndarray]:
    regs = np.frombuffer(b"".join(unit.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
    return [*(unit.column(x).to_numpy() for x in ("node", "size", "root", "block")), regs]


def _rows_with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each unit that have a plausible partner in it."""
    for at, unit in _units(batches):
        if unit.num_rows > 1:
            pairs = _plausible_across(at, *_unit_arrays(unit))
            if len(pairs[0]):
                yield from unit.take(pa.array(np.unique(np.concatenate(pairs)))).combine_chunks().to_batches()


def _links_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed links between components, no more in a unit than join its rows."""
    codes = WordCodes()
    for at, unit in _units(batches):
        sets = [x for part in text_slices(unit.to_batches()) for x in shingle_sets(part.column("text").to_pylist(), SHINGLE_WORDS, codes)]
        true_key = [xxhash.xxh3_128_digest(x.tobytes()) == key for x, key in zip(sets, unit.column("set_key").to_pylist())]
        node, size, root, block, regs = _unit_arrays(unit)
        first, second = _plausible_across(at, node, size, root, block, regs)
        nearest = np.argsort(-np.count_nonzero(regs[first] == regs[second], axis=1), kind="stable")
        joined = {x: x for x in root.tolist()}

        def top(x: int) -> int:
            while joined[x] != x:
                joined[x] = x = joined[joined[x]]
            return x

        a, b = [], []
        for i, j in zip(first[nearest].tolist(), second[nearest].tolist()):
            if true_key[i] and true_key[j] and (x := top(int(root[i]))) != (y := top(int(root[j]))) and _similar(sets[i], sets[j]):
                joined[x] = y
                a.append(int(node[i]))
                b.append(int(node[j]))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of five-word shingles have a similarity
    (shared by united) of 0.75 or more; ``component_id`` is the smallest ``doc_id``
    reachable over links, and ``kept`` marks that document. NULL, empty and blank texts
    have an empty set and no links. A row with a NULL ``doc_id`` links nothing and gets a
    NULL component and ``kept`` true. Repeated rows get equal results; several texts under
    one ``doc_id`` count as one document. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = written(docs.mapInArrow(_sketch_rows, "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>"), "sketches")
    sketches = written(
        rows.filter("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers"), F.first("bands").alias("bands")),
        "sets",
    )
    members = sketches.select("node", F.posexplode("bands").alias("at", "band"))
    shared = written(members.join(members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band"), "buckets")
    central = shared.groupBy("node").agg(F.sum("n").alias("central"))
    centres = shared.join(central, "node").groupBy("band").agg(F.max_by("node", F.struct("central", "node")).alias("b"))
    pairs = shared.join(centres, "band").filter("node != b").select(F.col("node").alias("a"), "b").distinct()
    side = lambda x: sketches.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("registers").alias(f"registers_{x}"))
    tried = written(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_plausible_pairs, "a long, b long"), "tried")
    same_id = rows.filter("set_key is not null").join(sketches.select("set_key", "node"), "set_key").select("doc_id", "node")
    links = _confirm(tried, sketches, docs)
    roots = components(links)

    placed = shared.join(roots, "node", "left").select("at", "band", "node", F.coalesce("root", "node").alias("root"))
    open_bands = placed.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("least < most")
    spread = (
        placed.join(open_bands, "band")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.col("at").cast("long"), "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "root", "block")
    )
    order = ["at", "band", "low", "high"]
    across = written(
        spread.join(sketches.select("node", "size", "set_key", "registers"), "node")
        .repartition(*order).sortWithinPartitions(*order)
        .mapInArrow(_rows_with_partners, UNIT_ROW),
        "across",
    )
    more = (
        across.join(with_likely_ids(docs.select(F.col("doc_id").alias("node"), "text"), "node", across.select("node")), "node")
        .repartition(*order).sortWithinPartitions(*order)
        .mapInArrow(_links_across, "a long, b long")
    )
    joined = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)
    joined = joined.union(same_id.filter("doc_id != node"))
    final = components(joined)

    return (
        rows.select("doc_id", "n_shingles").join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document, and the one document kept of each."""
    return near_duplicate_components(read_table(spark, base_dir, "documents"))
