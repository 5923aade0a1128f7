"""A Merkle manifest of a table: one digest per row, per group of rows and for all of it.

Rows of a group are leaves in a given order, and so are the groups of the table. Every two
consecutive nodes make the one above. A node is labelled by the interval of leaf ranks that
it covers: the node above covers both intervals, and what its interval has beyond a node's own
is that node's sibling.

Levels are worked on ten at a time. A run of up to 1024 nodes gives the ancestors within these
levels, and its top goes on to the next ten. A leaf then finds its higher ancestors by
containment: the run whose interval holds its rank, looked up by the bucket of that rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.llm.tables import written

LEVELS = 10
RUN = 1 << LEVELS
#: A step of a path: where the sibling stands, and its digest in hexadecimal digits.
LEFT, RIGHT, NONE = "l", "r", "n"
_DIGITS = 64


def row_digest(*fields: Column) -> Column:
    """The digest of a row: of each field ``-`` if NULL, else its size in bytes, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def group_label(column: str) -> Column:
    """Group names as texts that sort as the names do, bytewise and NULL first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def joined_digest(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``low`` (the rank within ``tree``, from 0) and ``leaves`` (how many the tree has).

    Rows are sorted over all tasks by ranges, so a tree with most of the rows takes as many
    tasks as its share. A tree's ranks continue from task to task by a table of their counts.
    """
    by = ["tree", *order]
    ranges = leaves.repartitionByRange(*[F.col(c).asc_nulls_first() for c in by]).sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in by])
    placed = written(ranges.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)), "ranked-leaves")
    parts = placed.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("leaves"))
    return placed.join(parts, ["tree", "_part"]).withColumn("low", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def run_paths(digests: Sequence[str], lows: Sequence[int], high: int, levels: int | None) -> tuple[list[str], str]:
    """For each node of a run the siblings met on the way to the run's top, and the top's digest.

    ``lows`` are the first ranks that the nodes cover and ``high`` is the end of the last one.
    Without ``levels`` the run is a whole tree and ends with its root.
    """
    nodes = [(low, end, digest) for low, end, digest in zip(lows, [*lows[1:], high], digests)]
    paths, inside, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], 0
    while level < levels if levels is not None else len(nodes) > 1:
        above, members = [], []
        for at in range(0, len(nodes), 2):
            below = nodes[at : at + 2]
            parent = (below[0][0], below[-1][1])
            for i, (low, end, _) in enumerate(below):
                # what the parent's interval has beyond the node's own
                if parent[0] < low:
                    step = LEFT + below[0][2]
                elif end < parent[1]:
                    step = RIGHT + below[1][2]
                else:
                    step = NONE
                for leaf in inside[at + i]:
                    paths[leaf].append(step)
            above.append((*parent, joined_digest([x[2] for x in below])))
            members.append([leaf for group in inside[at : at + 2] for leaf in group])
        nodes, inside, level = above, members, level + 1
    return ["".join(x) for x in paths], nodes[0][2]


def _runs(nodes: DataFrame, band: int) -> DataFrame:
    """Each node's path through one band of levels, with the interval and digest of the run's top."""

    def climb(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("low")
        whole = run["leaves"].iloc[0] <= RUN ** (band + 1)
        paths, top = run_paths(list(run["digest"]), run["low"].tolist(), int(run["high"].max()), None if whole else LEVELS)
        return pd.DataFrame({"tree": run["tree"], "low": run["low"], "leaves": run["leaves"], "path": paths, "top": top, "top_low": run["low"].min(), "top_high": run["high"].max()})

    run = F.shiftright("low", LEVELS * (band + 1)).alias("run")
    schema = "tree string, low long, leaves long, path string, top string, top_low long, top_high long"
    return nodes.select("tree", "low", "high", "leaves", "digest", run).groupBy("tree", "run").applyInPandas(climb, schema)


def tree_paths(leaves: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (tree, digest and more) with ``path`` to their tree's root, and the roots (tree, digest).

    Leaves of a tree stand in the order of ``order``; rows equal there should be equal in
    ``digest`` too, or be told apart by it.
    """
    placed = ranked(leaves, order)
    nodes = placed.select("tree", "low", (F.col("low") + 1).alias("high"), "leaves", "digest")
    most = placed.agg(F.max("leaves")).first()[0] or 0
    found, roots, band = placed.withColumn("path", F.lit("")), [], 0
    while True:
        runs = written(_runs(nodes, band), "merkle-runs")
        bucket = F.shiftright("low", LEVELS * band)
        above = runs.select(F.col("tree").alias("_tree"), F.col("low").alias("_low"), F.shiftright("low", LEVELS * band).alias("_bucket"), F.col("path").alias("_path"))
        held = (F.col("tree") == F.col("_tree")) & (bucket == F.col("_bucket")) & (F.col("_low") <= F.col("low"))
        found = found.join(above, held, "left").withColumn("path", F.concat("path", F.coalesce("_path", F.lit("")))).drop("_tree", "_low", "_bucket", "_path")
        tops = runs.filter("low = top_low").select("tree", F.col("top_low").alias("low"), F.col("top_high").alias("high"), "leaves", F.col("top").alias("digest"))
        done = F.col("leaves") <= RUN ** (band + 1)
        roots.append(tops.filter(done).select("tree", "digest"))
        if most <= RUN ** (band + 1):
            return found.drop("low", "leaves"), reduce(DataFrame.union, roots)
        nodes, band = tops.filter(~done), band + 1


def manifest(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings from the leaf up to the root.

    ``leaves`` has ``tree`` (a label from `group_label`) and ``digest`` (from `row_digest`);
    other columns stay. Repeated rows are leaves of their own. An empty table gives none.
    """
    rows, subroots = tree_paths(leaves, [*order, "digest"])
    groups, root = tree_paths(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    top = root.first()  # one row
    above = groups.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("_above"))
    return rows.join(above, "tree").withColumns({"path": F.concat("path", "_above"), "root": F.lit(top["digest"] if top else None).cast("string")}).drop("_above")


def steps(path: str) -> Iterator[tuple[str, str]]:
    """The steps of a path: where the sibling stands and its digest (empty if there is none)."""
    at = 0
    while at < len(path):
        end = at + 1 + (0 if path[at] == NONE else _DIGITS)
        yield path[at], path[at + 1 : end]
        at = end


@F.pandas_udf(T.StructType([T.StructField("proof", T.StringType()), T.StructField("folded", T.StringType())]))
def proof_and_fold(leaf: pd.Series, path: pd.Series) -> pd.DataFrame:
    """The digest of all siblings on a path, and the root that ``leaf`` leads to along it."""
    found = []
    for now, way in zip(leaf, path):
        siblings = []
        for side, digest in steps(way):
            siblings.append(digest)
            now = joined_digest([digest, now] if side == LEFT else [now, digest])
        found.append((joined_digest(siblings), now))
    return pd.DataFrame(found, columns=["proof", "folded"])
