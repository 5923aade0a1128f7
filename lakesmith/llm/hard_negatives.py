"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are exact inner products of rounded vectors. To score few of them, every row stores its
angles to some reference directions. By the triangle inequality the angle between two rows
lies between the difference and the sum of their angles to a reference, so the cosine lies in
an interval, and with both norms the score does too. Only rows whose interval reaches into the
range asked for get scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.llm.tables import written

REFERENCES = 8
#: Rows that the reference directions are chosen from, at most about, and their size in bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 2_000, 1 << 24
#: Size of the vectors that one unit of work holds, and the anchors it compares with them.
BLOCK_BYTES, ANCHORS = 1 << 22, 2_000
#: What rounding may shift a bound, as a share of the product of both norms.
ROUNDING = 1e-6
_ROW = "id long, label long, vector binary, norm double, angles binary"


def rounded_vectors(rows: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id, label, v`` with each component times ``scale`` rounded down to an integer.

    Rows with a NULL id, label or vector, with a NULL or non-finite component, or with another
    number of components than most are left out. Of rows with one id, the least counts.
    """
    v = F.col(vector_column).cast("array<double>")
    known = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), v.alias("v")).filter("id is not null and label is not null and v is not null")
    finite = known.filter(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = finite.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = finite.filter(F.size("v") == (sizes["n"] if sizes else 0)).withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))
    return whole.groupBy("id").agg(F.min(F.struct("label", "v")).alias("x")).select("id", "x.label", "x.v")


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors far apart from each other among those of ``sample``."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.zeros((0, sample.shape[1]))
    chosen, near = [0], units @ units[0]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(np.argmin(near)))
        near = np.maximum(near, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def score_bounds(anchor_angles: np.ndarray, anchor_norm: float, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each row can have with the anchor."""
    size = norms * anchor_norm
    if not angles.shape[1]:
        return -size - 1, size + 1
    nearest = np.abs(angles - anchor_angles).max(axis=1)
    sums = angles + anchor_angles
    farthest = np.minimum(sums, 2 * np.pi - sums).min(axis=1)
    slack = ROUNDING * size + 1
    return size * np.cos(farthest) - slack, size * np.cos(nearest) + slack


class Block:
    """The rows of one unit of work as arrays."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels, self.norms = (rows[c].to_numpy() for c in ("id", "label", "norm"))
        self.vectors = np.frombuffer(b"".join(rows["vector"]), np.int64).reshape(len(rows), -1)
        self.angles = np.frombuffer(b"".join(rows["angles"])).reshape(len(rows), -1)
        self.doubles = self.vectors.astype(float)
        self.largest = float(np.abs(self.doubles).max(initial=0)) * self.vectors.shape[1]

    def scores(self, chosen: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products; in doubles where all sums stay below 2^53."""
        if self.largest * float(np.abs(anchor.astype(float)).max(initial=0)) < 2**53:
            return (self.doubles[chosen] @ anchor.astype(float)).astype(np.int64)
        return self.vectors[chosen] @ anchor

    def best(self, chosen: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Places in ``chosen`` of the ``count`` highest scores, ties to the smaller id."""
        if len(chosen) > count:
            least = np.partition(scores, len(scores) - count)[len(scores) - count]
            near = np.flatnonzero(scores >= least)
        else:
            near = np.arange(len(chosen))
        return near[np.lexsort((self.ids[chosen[near]], -scores[near]))][:count]


def _in_units(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, compare, schema: str) -> DataFrame:
    """``compare`` over every pair of a block of rows and a part of the anchors."""
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    dealt = rows.withColumns({"block": own(blocks), "part": every(parts)}).groupBy("block", "part")
    asked = anchors.withColumn("block", every(blocks)).withColumn("part", own(parts)).groupBy("block", "part")
    return dealt.cogroup(asked).applyInPandas(compare, schema)


def _first(found: DataFrame, group: list[str], score: str, row: str, count: int) -> DataFrame:
    """The best rows of each group; all but ``count`` of a task's own are left out before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), row))
    return found.withColumn("rank", place).filter(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
    positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` of other labels.

    A positive is another row of the anchor's label. A negative scores from ``least`` to
    ``most`` percent of the positive's score. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score. ``anchors`` are rows of the table, by id;
    see `rounded_vectors` for rows that take no part. All rows are searched, in blocks.
    """
    table = written(rounded_vectors(rows, id_column, label_column, vector_column, scale), "rounded-vectors")
    known = table.agg(F.count("*"), F.max(F.size("v"))).first()
    count, size = known[0], max(1, known[1] or 1)
    wanted = min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * size))
    sample = table.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, wanted / max(1, count)) * (1 << 30))).orderBy("id").select("v").toPandas()["v"]
    references = reference_directions(np.array([np.asarray(x, float) for x in sample]).reshape(-1, size))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["v"].to_list()).astype(np.int64)
                norms = np.linalg.norm(vectors.astype(float), axis=1)
                angles = angles_to(vectors.astype(float), norms, references)
                yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "vector": [x.tobytes() for x in vectors], "norm": norms, "angles": [x.tobytes() for x in angles]})

    stored = written(table.mapInPandas(measured, _ROW), "vector-angles")
    asked = written(stored.join(anchors.select(F.col(id_column).cast("long").alias("id")).distinct(), "id", "left_semi"), "anchors")
    blocks, parts = max(1, -(-count * 8 * size // BLOCK_BYTES)), max(1, -(-asked.count() // ANCHORS))

    def find_positives(block: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        own, found = Block(block), []
        for x in near.itertuples():
            chosen = np.flatnonzero((own.labels == x.label) & (own.ids != x.id))
            low, high = score_bounds(np.frombuffer(x.angles), x.norm, own.angles[chosen], own.norms[chosen])
            if len(chosen) > positives:
                chosen = chosen[high >= np.partition(low, len(low) - positives)[len(low) - positives]]
            scores = own.scores(chosen, np.frombuffer(x.vector, np.int64))
            top = own.best(chosen, scores, positives)
            found.append(pd.DataFrame({"anchor": x.id, "positive": own.ids[chosen[top]], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor": [], "positive": [], "score": []})

    def find_negatives(block: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        own, found = Block(block), []
        for x in near.itertuples():
            low, high = score_bounds(np.frombuffer(x.angles), x.norm, own.angles, own.norms)
            goals = np.asarray(x.scores, np.int64)
            reached = (100 * high >= least * goals.min()) & (100 * low <= most * goals.max())
            chosen = np.flatnonzero(reached & (own.labels != x.label))
            scores = own.scores(chosen, np.frombuffer(x.vector, np.int64))
            for positive, goal in zip(x.positives, goals.tolist()):
                inside = np.flatnonzero((100 * scores >= least * goal) & (100 * scores <= most * goal))
                top = inside[own.best(chosen[inside], scores[inside], negatives)]
                found.append(pd.DataFrame({"anchor_id": x.id, "positive_id": positive, "negative_id": own.ids[chosen[top]], "positive_score": goal, "negative_score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")})

    close = _first(_in_units(stored, asked, blocks, parts, find_positives, "anchor long, positive long, score long"), ["anchor"], "score", "positive", positives)
    goals = close.groupBy("anchor").agg(F.collect_list(F.struct("positive", "score")).alias("x"))  # at most ``positives`` each
    aimed = written(asked.join(goals, F.col("id") == F.col("anchor")).select(*asked.columns, F.col("x.positive").alias("positives"), F.col("x.score").alias("scores")), "positives")
    found = _in_units(stored, aimed, blocks, parts, find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
