"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.tables import written


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node around it."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return (
        both.filter("root > node").join(least, "node")
        .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root``: the smallest node reachable from each node that has a link.

    ``a`` and ``b`` hold 64-bit ids; links have no direction, and repeats, self links and
    links with a NULL end are ignored. Alternates the large-star and small-star steps,
    whose number grows with the logarithm of the longest path; each round is written out,
    so no lineage builds up. A node with very many links is pre-aggregated before the
    shuffle, and its join has a single row on the other side. Roots themselves are not
    listed.
    """
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    now = written(ends.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") > F.col("root"))).distinct(), "links")
    seen = _fingerprint(now)
    while seen[0]:
        now = written(_small_star(_large_star(now)), "links")
        if (found := _fingerprint(now)) == seen:
            break
        seen = found
    return now
