"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then filed in one leaf of each
tree. A query searches all trees through one priority queue, nearest splits first, until
the leaves it has reached hold enough vectors, and its candidates are compared exactly.
How many are enough is measured on the sample against a full comparison: a small share of
the rows where vectors form groups, most of them where they have no structure.

Equal vectors are filed once, with the smallest ids among them, so a vector that a large
part of the rows share is one candidate.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.llm.tables import read_table, written

TREES = 4
#: Vectors that the trees are fitted on, at most about; their number bounds the size of the forest.
SAMPLE_ROWS = 100_000
#: Leaves hold about this share of the table, and this many vectors at least.
LEAF_SHARE, LEAF_ROWS = 1 / 512, 500
#: The search goes as far as finds this share of the true neighbours of TRIALS sample vectors.
RECALL, TRIALS = 0.97, 200
#: Vectors of a leaf compared in one unit of work; a larger leaf is dealt out over several.
BLOCK = 20_000
#: Queries compared with a block in one unit of work; more of them are dealt out as well.
QUERY_BLOCK = 5_000
NEIGHBOURS = 10


@dataclass
class Tree:
    """Splits as rows: a plane's normal and offset, and the two nodes below; leaves are negative."""

    normals: list[np.ndarray] = field(default_factory=list)
    offsets: list[float] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    leaf_rows: list[int] = field(default_factory=list)

    def grow(self, points: np.ndarray, leaf_size: int, random: np.random.Generator) -> int:
        """Add the node for ``points`` and all below it; returns its number, or ~leaf."""
        if len(points) > leaf_size:
            a, b = points[random.choice(len(points), 2, replace=False)]
            normal = a - b
            if not normal.any():
                normal = random.standard_normal(points.shape[1])
            heights = points @ normal
            offset = float(np.median(heights))
            low = heights < offset
            if low.any():
                node = len(self.normals)
                self.normals.append(normal / np.linalg.norm(normal))
                self.offsets.append(offset / float(np.linalg.norm(normal)))
                self.below.append([0, 0])
                self.below[node] = [self.grow(points[low], leaf_size, random), self.grow(points[~low], leaf_size, random)]
                return node
        self.leaf_rows.append(len(points))
        return ~(len(self.leaf_rows) - 1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        if not self.normals:
            return np.zeros(len(vectors), np.int64)
        normals, offsets, below = np.array(self.normals), np.array(self.offsets), np.array(self.below)
        node = np.zeros(len(vectors), np.int64)
        while len(inner := np.flatnonzero(node >= 0)):
            at = node[inner]
            high = np.einsum("ij,ij->i", vectors[inner], normals[at]) >= offsets[at]
            node[inner] = below[at, high.astype(int)]
        return ~node


@dataclass
class Forest:
    trees: list[Tree]
    enough: float = float("inf")  # vectors of the sample in the leaves of one search

    def search(self, vector: np.ndarray) -> list[tuple[int, int]]:
        """``tree, leaf`` of the leaves nearest to ``vector`` over all trees together, nearest first."""
        queue = [(0.0, tree, 0 if self.trees[tree].normals else ~0) for tree in range(len(self.trees))]
        found, rows = [], 0.0
        while queue and rows < self.enough:
            far, tree, node = heapq.heappop(queue)
            while node >= 0:
                own = self.trees[tree]
                height = float(vector @ own.normals[node]) - own.offsets[node]
                near = int(height >= 0)
                heapq.heappush(queue, (max(far, abs(height)), tree, own.below[node][1 - near]))
                node = own.below[node][near]
            found.append((tree, ~node))
            rows += self.trees[tree].leaf_rows[~node]
        return found

    def measure(self, points: np.ndarray, random: np.random.Generator) -> None:
        """Set how far a search goes by the true neighbours of some of the fitted points."""
        leaves = [tree.leaves(points) for tree in self.trees]
        needed = []
        for i in random.choice(len(points), min(TRIALS, len(points)), replace=False):
            distance = ((points - points[i]) ** 2).sum(axis=1)
            distance[i] = np.inf
            true = np.argsort(distance)[:NEIGHBOURS]
            reached, rows = np.full(len(true), np.inf), 0
            for tree, leaf in self.search(points[i]):
                rows += self.trees[tree].leaf_rows[leaf]
                reached[leaves[tree][true] == leaf] = np.minimum(reached[leaves[tree][true] == leaf], rows)
            needed.append(reached)
        self.enough = float(np.quantile(np.concatenate(needed), RECALL, method="higher"))


def fit_forest(vectors: DataFrame, seed: int = 7) -> Forest:
    """A forest over a hash sample of about SAMPLE_ROWS of ``vectors`` (vector: binary of doubles)."""
    count = vectors.count()
    share = min(1.0, SAMPLE_ROWS / max(1, count))
    chosen = vectors.filter(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toPandas()["vector"]
    scale, random = max(1.0, count / max(1, len(chosen))), np.random.default_rng(seed)
    points = np.array([np.frombuffer(x) for x in sorted(map(bytes, chosen))])
    forest = Forest([Tree() for _ in range(TREES)])
    for tree in forest.trees:
        tree.grow(points, max(8, int(max(LEAF_ROWS, LEAF_SHARE * count) / scale)), random)
    if len(points) > 1:
        forest.measure(points, random)
    return forest


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` (as binary of doubles) of the rows that can be compared.

    NULL and zero vectors, those with NULL or non-finite components, and those of another
    length than most, are left out, and so are rows with a NULL id.
    """
    doubles = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v")).filter("id is not null and v is not null")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = doubles.filter(finite & F.exists("v", lambda x: x != 0))
    sizes = kept.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # + 0.0 makes -0.0 equal to 0.0
            yield pd.DataFrame({"id": batch["id"], "vector": [(np.asarray(v, float) + 0.0).tobytes() for v in batch["v"]]})

    return kept.filter(F.size("v") == (sizes["n"] if sizes else 0)).mapInPandas(packed, "id long, vector binary")


def _nearest(query: np.ndarray, vectors: np.ndarray, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the nearest rows, one more than asked for, as one may be the query's own."""
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    most = NEIGHBOURS + 1
    close = np.flatnonzero(distance <= np.partition(distance, most - 1)[most - 1]) if len(distance) > most else np.arange(len(distance))
    flat = np.concatenate([ids[i] for i in close])
    far = np.repeat(distance[close], [len(ids[i]) for i in close])
    order = np.lexsort((flat, far))[:most]
    return flat[order], far[order]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The nearest rows of each row of ``queries``: query_id, rank, vec_id and score.

    ``score`` is the Euclidean distance in double precision, ties go to the smaller id, and a
    row is no neighbour of itself. Rows that `usable_vectors` leaves out take no part;
    repeated rows count once. Other columns are ignored.
    """
    table = written(usable_vectors(rows, id_column, vector_column), "vectors")
    asked = written(usable_vectors(queries, id_column, vector_column).distinct(), "queries")
    # row_number up to a constant is limited before the shuffle, also for a very common vector
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    filed = written(table.distinct().withColumn("_at", first).filter(F.col("_at") <= NEIGHBOURS + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    forest = rows.sparkSession.sparkContext.broadcast(fit_forest(filed))

    def file_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.frombuffer(b"".join(batch["vector"])).reshape(len(batch), -1)
                for number, tree in enumerate(forest.value.trees):
                    yield batch.assign(tree=number, leaf=tree.leaves(vectors))

    def find_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(vector, *place) for vector in batch["vector"] for place in forest.value.search(np.frombuffer(vector))]
            yield pd.DataFrame(found, columns=["vector", "tree", "leaf"])

    def compare(block: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(near):
            return pd.DataFrame({"vector": [], "vec_id": [], "score": []})
        vectors = np.frombuffer(b"".join(block["vector"])).reshape(len(block), -1)
        ids = [np.asarray(x, np.int64) for x in block["ids"]]
        found = [(query, *_nearest(np.frombuffer(query), vectors, ids)) for query in near["vector"]]
        return pd.DataFrame({"vector": np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(object), "vec_id": np.concatenate([x[1] for x in found]), "score": np.concatenate([x[2] for x in found])})

    leaves = written(filed.mapInPandas(file_rows, "vector binary, ids array<long>, tree long, leaf long"), "leaves")
    sent = written(asked.select("vector").distinct().mapInPandas(find_leaves, "vector binary, tree long, leaf long"), "searches")
    counted = lambda table, size, name: table.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / size).alias(name))
    # leaves that no query reaches have no units
    units = counted(leaves, BLOCK, "blocks").join(counted(sent, QUERY_BLOCK, "parts"), ["tree", "leaf"])
    unit = ["tree", "leaf", "block", "part"]
    own = lambda count: F.pmod(F.xxhash64("vector"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    dealt = leaves.join(units, ["tree", "leaf"]).select("vector", "ids", "tree", "leaf", own("blocks").alias("block"), every("parts").alias("part"))
    sent = sent.join(units, ["tree", "leaf"]).select("vector", "tree", "leaf", every("blocks").alias("block"), own("parts").alias("part"))
    found = dealt.alias("dealt").groupBy(*unit).cogroup(sent.groupBy(*unit)).applyInPandas(compare, "vector binary, vec_id long, score double").distinct()
    nearest = F.row_number().over(Window.partitionBy("vector").orderBy("score", "vec_id"))
    closest = found.withColumn("_at", nearest).filter(F.col("_at") <= NEIGHBOURS + 1).groupBy("vector").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x.vec_id != F.col("id")), 1, NEIGHBOURS)
    return asked.join(closest, "vector").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "x")).select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one by id, searched in all of them."""
    rows = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(rows, rows.filter("vec_id % 100 = 0"))
