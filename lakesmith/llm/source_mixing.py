"""Mixing sources of documents to target weights, in words, with built-in Spark functions.

Each source's words are summed in a histogram over hashes of its documents. The budget of a
source falls into one bucket of that histogram; only that bucket is split again, until it
holds single documents. What lies below the threshold is taken, so nothing is sorted and
the choice is the same in every run. A budget above the source's size takes every document
once or more, and the threshold decides who comes once more, so a larger budget always
takes all that a smaller one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.llm.tables import read_table, written

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Each level splits a bucket in 2^16; three levels leave single documents even in a trillion.
BUCKET_BITS, LEVELS = 16, 3


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; NULL counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target``: the words each source should give.

    The sources share the size of all of them by weight. None gets more than MOST_COPIES
    times its own size; the others share what it leaves, again by weight. There is one row
    for each source here, so the windows over all of them are small.
    """
    totals = written(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")))
    # Sources fill up in the order of most / weight. With those before it full, each would leave
    # this level to the rest; the highest is the one at which the shares come out.
    most = F.col("source_size") * MOST_COPIES
    by_level = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    return levels.select("source", "source_size", F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def take_words(docs: DataFrame) -> DataFrame:
    """``docs`` with size, source_size, target and copies, the times each document is taken.

    ``docs`` needs doc_id, text and source; columns of the four names are replaced. NULL is a
    source of its own. A source comes as near its target as whole documents allow. Rows equal
    in doc_id and text are taken together. Texts without words, NULL ones too, have size 0
    and are taken with their neighbours.
    """
    places = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BUCKET_BITS * LEVELS)
    # columns of the input travel inside a struct, so that none of their names can clash
    kept = docs.drop("size", "source_size", "target", "copies")
    docs = kept.select(F.struct("*").alias("row"), "source", word_count("text").alias("size"), places.alias("place"))
    sizes = written(docs.select("source", "size", "place"), "sizes")
    targets = written(source_targets(sizes), "targets")
    empty = F.col("source_size") == 0
    full = F.when(empty, 0).otherwise(F.floor(F.col("target") / F.col("source_size")))
    now = targets.select(F.col("source").alias("of"), full.alias("full"), (F.col("target") - full * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("bucket"))
    for level in range(1, LEVELS + 1):
        bits = BUCKET_BITS * (LEVELS - level)
        inside = sizes.join(now, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", bits + BUCKET_BITS) == F.col("bucket")))
        sums = inside.groupBy("of", "full", "budget", F.shiftright("place", bits).alias("bucket")).agg(F.sum("size").alias("words"))
        # at most 2^16 rows for each source
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket")).alias("upto")
        crossed = sums.select("*", upto).filter("upto >= budget").groupBy("of").agg(F.min_by(F.struct("full", F.expr("budget - (upto - words)").alias("budget"), "bucket", "words"), "bucket").alias("at"))
        now = written(crossed.select("of", "at.*"), "thresholds")
    nearest = F.col("bucket") + (F.col("budget") * 2 > F.col("words")).cast("long")
    chosen = written(targets.join(now.select("of", "full", nearest.alias("below")), F.col("source").eqNullSafe(F.col("of")), "left").select(F.col("source").alias("of"), "source_size", "target", F.coalesce("full", F.lit(0)).alias("full"), F.coalesce("below", F.lit(0)).alias("below")), "chosen")
    copies = (F.col("full") + (F.col("place") < F.col("below")).cast("long")).cast("int")
    rows = docs.withColumnRenamed("source", "from")
    mixed = rows.join(chosen, F.col("from").eqNullSafe(F.col("of")), "left").withColumn("copies", F.least(copies, F.lit(MOST_COPIES)))
    return mixed.select("row.*", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    taken = take_words(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"))
    return taken.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    taken = take_words(read_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
