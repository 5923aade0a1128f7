"""Outputs of incremental jobs on ordinary Parquet tables.

* Append-style outputs (raw copy, staging, metrics, change rows) live in
  ``<dataset>/batch_id=<n>/``; a replayed batch overwrites only its own
  folder, so nothing is written twice.
* Tables of current rows are partitioned Parquet tables that Spark updates in
  place: a batch overwrites the partitions it touches
  (``partitionOverwriteMode=dynamic``) and leaves the others alone.
* A version history only grows: a batch appends the versions that it changes.

Folders are listed through Hadoop's FileSystem API, so this works on any
Hadoop-compatible store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.operators.changes import CHANGE_TYPE, INSERT, POSTIMAGE, PREIMAGE, history_ranges
from lakesmith.operators.dedup import top_one
from lakesmith.operators.joins import with_likely_key
from lakesmith.session import list_children, path_exists
from lakesmith.sources.tables import create_table, write_partitioned

BATCH_COLUMN = "batch_id"


def batch_path(dataset: str, batch_id: int) -> str:
    return f"{dataset}/{BATCH_COLUMN}={int(batch_id)}"


def next_batch_id(spark: SparkSession, root: str) -> int:
    """The first number above those of all batches begun under ``root``."""
    return max((int(x) for x in list_children(spark, f"{root}/_batches") if x.isdigit()), default=-1) + 1


def write_batch(
    df: DataFrame, dataset: str, batch_id: int, partition_by: Sequence[str] = (), cluster: bool = True
) -> str:
    """Write one batch's rows, replacing that batch's earlier output if any.

    With ``cluster=False`` partition folders are written straight from the
    input tasks (no shuffle), for splits into a handful of folders.
    """
    path = batch_path(dataset, batch_id)
    if partition_by and cluster:
        write_partitioned(df, path, partition_by, mode="overwrite")
    elif partition_by:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def read_batches(
    spark: SparkSession, dataset: str, schema: T.StructType, with_batch_id: bool = False
) -> DataFrame:
    """All batches of an append-style dataset, read with the declared schema."""
    fields = list(schema.fields)
    if with_batch_id or BATCH_COLUMN not in schema.fieldNames():
        fields = [f for f in fields if f.name != BATCH_COLUMN] + [T.StructField(BATCH_COLUMN, T.LongType())]
    full = T.StructType(fields)
    if not path_exists(spark, dataset):
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).option("basePath", dataset).parquet(dataset)
    cols = [f.name for f in schema.fields if f.name != BATCH_COLUMN]
    return df.select(*cols, BATCH_COLUMN) if with_batch_id else df.select(*cols)


#: Types that come back from a partition folder's name as they were written.
FOLDER_TYPES = (T.DateType, T.IntegerType, T.LongType)
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
FOLDER = "__folder"
DIFFERS = "__differs"


def null_safe(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [left[c].eqNullSafe(right[c]) for c in columns])


def _text_label(column: str) -> Column:
    """A folder name for a text: a readable part and a digest, as '' and NULL would share a folder."""
    shown = F.regexp_replace(F.substring(F.col(column).cast("string"), 1, 40), "[^A-Za-z0-9]", "_")
    return F.coalesce(F.concat(shown, F.lit("-"), F.substring(F.md5(F.col(column).cast("string")), 1, 12)), F.lit("null"))


class PartitionedTable:
    """A Parquet table partitioned by columns or, without those, by a hash of its key.

    Dates and integers are partition columns themselves, and so are texts named in ``plain``,
    which must not be empty. Any other column stays in the files
    and a label made from it (``<column>_partition``) names the folder, so every value comes
    back as it was. Keys are dealt over as many buckets as the session has shuffle
    partitions when the table is first written; the folders record that number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], partition_by: Sequence[str] = (), plain: Sequence[str] = ()):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, tuple(keys)
        self.partition_by, self.plain = tuple(partition_by), tuple(plain)
        self._buckets: int | None = None
        # Spark lists each of many folders in a task of its own otherwise
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def buckets(self) -> int:
        if self._buckets is None:
            known = [int(x.split("=")[1]) for x in list_children(self.spark, self.path) if x.startswith("buckets=")]
            self._buckets = known[0] if known else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self._buckets

    def partitions(self) -> dict[str, Column]:
        """The partition columns and how they follow from a row."""
        if not self.partition_by:
            return {"buckets": F.lit(self.buckets()), "key_bucket": F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets())).cast("int")}
        direct = lambda c: c in self.plain or isinstance(self.schema[c].dataType, FOLDER_TYPES)
        return {c if direct(c) else f"{c}_partition": F.col(c) if direct(c) else _text_label(c) for c in self.partition_by}

    def folder(self) -> Column:
        """The folder of a row below the table's path."""
        return F.concat_ws("/", *[F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(NULL_FOLDER))) for name, value in self.partitions().items()])

    def stored_schema(self) -> T.StructType:
        """The table's columns, with the partition columns last."""
        names = self.partitions()
        kinds = {n: self.schema[n].dataType if n in self.schema.names else T.StringType() if self.partition_by else T.IntegerType() for n in names}
        return T.StructType([f for f in self.schema.fields if f.name not in names] + [T.StructField(n, kind) for n, kind in kinds.items()])

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """All rows, or those in some folders; the other folders aren't even listed."""
        paths = [self.path] if self.exists() else []
        if folders is not None:
            above = {x.rpartition("/")[0] for x in folders}
            there = {f"{x}/{name}".lstrip("/") for x in above for name in list_children(self.spark, f"{self.path}/{x}")}
            paths = [f"{self.path}/{x}" for x in folders if x in there]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.stored_schema()).option("basePath", self.path).parquet(*paths).select(*self.schema.names)

    def folders_of(self, rows: DataFrame) -> list[str]:
        """The folders that ``rows`` belong to: at most as many as the table has partitions."""
        return [x[0] for x in rows.select(self.folder()).distinct().collect()]

    def overwrite(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Replace the partitions that ``rows`` has rows for; ``rows`` may come from this table."""
        parts = self.partitions()
        named = rows.select(*self.schema.names).withColumns({n: value for n, value in parts.items() if n not in self.schema.names})
        write_partitioned(named, self.path, list(parts), mode, dynamic=True)

    def append(self, rows: DataFrame) -> None:
        self.overwrite(rows, "append")

    def replace(self, gone: DataFrame, on: Sequence[str], added: DataFrame, folders: Sequence[str]) -> None:
        """In ``folders``, remove the rows that match ``gone`` in the columns ``on`` and add the rows ``added``.

        Doing it again changes nothing, so a half-written replacement is mended by a rerun.
        """
        files = lambda folder: [x for x in list_children(self.spark, f"{self.path}/{folder}") if not x.startswith((".", "_"))]
        before = {x: there for x in folders if (there := files(x))}
        added = added.select(*self.schema.names)
        if before:
            stored, gone = self.read(list(before)), gone.select(*on)
            added = stored.join(gone, null_safe(stored, gone, on), "left_anti").unionByName(added)
        self.overwrite(added)
        # a partition that lost all its rows had none to be overwritten with, and still has its old files
        self._empty([x for x, there in before.items() if set(there) & set(files(x))])

    def _empty(self, folders: Sequence[str]) -> None:
        """Leave these partitions without rows."""
        files = T.StructType([f for f in self.stored_schema().fields if f.name not in self.partitions()])
        for folder in folders:
            self.spark.createDataFrame([], files).write.mode("overwrite").parquet(f"{self.path}/{folder}")

    def erase(self, covered: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Remove the rows for which ``covered`` adds a true ``_covered``; returns the folders rewritten.

        Only partitions that hold such rows are rewritten. Erasing again finds nothing.
        """
        doomed = lambda rows: covered(rows).filter("_covered")
        folders = self.folders_of(doomed(self.read()))
        if folders:
            self.overwrite(covered(self.read(folders)).filter("not _covered"))
            self._empty(self.folders_of(doomed(self.read(folders))))
        return folders

    def publish(self, name: str, comment: str = "", properties: dict[str, str] | None = None) -> None:
        """Make the table readable as ``name`` in the catalog, with all partitions it has now."""
        create_table(self.spark, name, self.stored_schema(), self.path, list(self.partitions()), comment, properties)
        self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)


class KeyedTable:
    """The best row of each key, kept current batch by batch.

    "Best row of each key" under a total order is associative and idempotent, so the table
    doesn't depend on how rows were split into batches, in what order the batches came or
    whether one was replayed. No lateness bound is needed.

    A batch first writes the rows that it changes to ``changes/batch_id=<n>`` and then
    applies them to the table. A replay finds them there and applies them again. Where the
    table is partitioned by columns, ``places`` remembers in which folders each key has been,
    by buckets of keys, so a batch reads the places of its own buckets, not the whole table.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
        orders: Callable[[], Sequence[Column]], partition_by: Sequence[str] = (),
        compare: Sequence[str] | None = None, record_changes: bool = False,
    ):
        self.spark, self.root, self.schema, self.keys, self.orders = spark, root.rstrip("/"), schema, tuple(keys), orders
        self.table = PartitionedTable(spark, f"{self.root}/table", schema, keys, partition_by)
        place = T.StructType([*[schema[k] for k in keys], T.StructField(FOLDER, T.StringType())])
        self.places = PartitionedTable(spark, f"{self.root}/places", place, keys)
        self.compare = [c for c in schema.names if c not in keys] if compare is None else list(compare)
        self.record_changes = record_changes
        self.change_schema = T.StructType([*schema.fields, T.StructField(CHANGE_TYPE, T.StringType()), T.StructField(DIFFERS, T.BooleanType())])

    def current(self) -> DataFrame:
        return self.table.read()

    def changes(self) -> DataFrame:
        """The change rows of each batch (``batch_id``), for batches written with ``record_changes``."""
        rows = read_batches(self.spark, f"{self.root}/changes", self.change_schema, with_batch_id=True)
        return rows.filter(DIFFERS).select(*self.keys, *self.compare, CHANGE_TYPE, BATCH_COLUMN)

    def _folders_with(self, keys: DataFrame) -> list[str]:
        """The folders that may hold a stored row of ``keys``."""
        if not self.table.partition_by:
            return self.table.folders_of(keys)
        if not path_exists(self.spark, f"{self.places.path}/_SUCCESS"):
            places = self.table.read().select(*self.keys, self.table.folder().alias(FOLDER))
            self.places.overwrite(places)
        near = self.places.read(self.places.folders_of(keys))
        return [x[0] for x in near.join(keys, null_safe(near, keys, self.keys), "left_semi").select(FOLDER).distinct().collect()]

    def _changed_by(self, incoming: DataFrame) -> DataFrame:
        """The stored row and the new row of each key for which ``incoming`` has a better one."""
        best = top_one(incoming.select(*self.schema.names), self.keys, self.orders())
        if not self.table.exists():
            return best.withColumns({CHANGE_TYPE: F.lit(INSERT), DIFFERS: F.lit(True)})
        keys = incoming.select(*self.keys).distinct()
        stored = self.table.read(self._folders_with(keys))
        stored = stored.join(keys, null_safe(stored, keys, self.keys), "left_semi")
        rows = best.withColumn("__stored", F.lit(False)).unionByName(stored.withColumn("__stored", F.lit(True)))
        # at most two rows a key, so the one before or after a row is the other image
        own = Window.partitionBy(*self.keys).orderBy(*self.orders(), F.col("__stored").desc())
        values = F.struct(*self.compare)
        ranked = rows.withColumns({
            "__new": ~F.first("__stored").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "__other": F.coalesce(F.lag(values).over(own), F.lead(values).over(own)),
        })
        alone = F.col("__other").isNull()
        return ranked.filter("__new").withColumns({
            CHANGE_TYPE: F.when(F.col("__stored"), PREIMAGE).when(alone, INSERT).otherwise(POSTIMAGE),
            DIFFERS: alone | ~values.eqNullSafe(F.col("__other")),
        }).select(*self.change_schema.names)

    def change_stream(self) -> DataFrame:
        """The change rows as a stream, each read once; for tables written with ``record_changes``."""
        schema = T.StructType([*self.change_schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        return self.spark.readStream.schema(schema).parquet(f"{self.root}/changes").filter(DIFFERS).drop(DIFFERS)

    def erase(self, covered: Callable[[DataFrame], DataFrame]) -> None:
        """Remove current rows, those in the written changes, and the places of keys that are gone.

        Rewritten changes look new to a `change_stream`, so let its readers catch up first and
        give them a new checkpoint afterwards.
        """
        self.table.erase(covered)
        if path_exists(self.spark, f"{self.root}/changes"):
            schema = T.StructType([*self.change_schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
            PartitionedTable(self.spark, f"{self.root}/changes", schema, self.keys, [BATCH_COLUMN]).erase(covered)
        if self.places.exists():
            held = self.table.read().select(*self.keys, F.lit(True).alias("_held"))
            gone = lambda rows: rows.join(held, null_safe(rows, held, self.keys), "left").select(*[rows[c] for c in rows.columns], F.col("_held").isNull().alias("_covered"))
            self.places.erase(gone)

    def upsert(self, incoming: DataFrame, batch_id: int) -> list[str]:
        """Merge a batch; returns the folders of the table that it wrote."""
        if not self.record_changes and not self.table.exists():
            self.table.overwrite(top_one(incoming.select(*self.schema.names), self.keys, self.orders()))
            return [""]
        log = batch_path(f"{self.root}/changes", batch_id)
        if not path_exists(self.spark, f"{log}/_SUCCESS"):
            write_batch(self._changed_by(incoming), f"{self.root}/changes", batch_id)
        changes = self.spark.read.schema(self.change_schema).parquet(log)
        folders = self.table.folders_of(changes)
        if folders:
            new = changes.filter(F.col(CHANGE_TYPE) != PREIMAGE)
            if self.table.partition_by and self.places.exists():
                self.places.append(new.select(*self.keys, self.table.folder().alias(FOLDER)))
            self.table.replace(changes, self.keys, new, folders)
        return folders


class HistoryTable:
    """Type 2 history kept incrementally: only the keys that a batch touches are recomputed.

    A version is one row per (key, sequence). Each batch's versions are ranked with the stored
    versions of the same keys (``tie_orders`` pick one row per key and sequence) and their
    ranges rebuilt, so a late version splits the range it falls in.

    A batch appends the versions that are new or got another range, with its number; the newest
    row of a version counts. Stored rows are never rewritten, so what a batch writes grows with
    the batch and not with the history. Batch numbers must ascend; a replay sees only earlier ones.
    """

    def __init__(self, spark: SparkSession, root: str, version_schema: T.StructType, keys: Sequence[str], sequence_by: str, tie_orders: Callable[[], Sequence[Column]]):
        self.root, self.keys, self.sequence_by, self.tie_orders, self.version_schema = root.rstrip("/"), tuple(keys), sequence_by, tie_orders, version_schema
        time = version_schema[sequence_by].dataType
        ranges = [T.StructField("valid_from", time), T.StructField("valid_to", time), T.StructField("is_current", T.BooleanType())]
        schema = T.StructType([f for f in version_schema.fields if f.name != sequence_by] + ranges + [T.StructField(BATCH_COLUMN, T.LongType())])
        self.table = PartitionedTable(spark, f"{self.root}/table", schema, keys)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_one(rows, [*self.keys, "valid_from"], [F.col(BATCH_COLUMN).desc()]).drop(BATCH_COLUMN)

    def upsert(self, versions: DataFrame, batch_id: int) -> None:
        incoming = versions.select(*self.version_schema.names).filter(F.col(self.sequence_by).isNotNull()).dropna(subset=list(self.keys))
        keys = incoming.select(*self.keys).distinct()
        folders = self.table.folders_of(keys)
        if folders:
            stored = with_likely_key(self.table.read(folders).filter(F.col(BATCH_COLUMN) < batch_id), keys, self.keys)
            stored = stored.join(keys, list(self.keys), "left_semi")
            known = self._newest(stored).withColumnsRenamed({"valid_from": self.sequence_by, "valid_to": "__valid_to", "is_current": "__known"})
            known = known.withColumn("__known", F.lit(True))
            rows = known.unionByName(incoming.withColumns({"__valid_to": F.lit(None).cast(known.schema["__valid_to"].dataType), "__known": F.lit(False)}))
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # read twice for the ranges
            try:
                rebuilt = history_ranges(rows, self.keys, self.sequence_by, [*self.tie_orders(), F.col("__known").desc()])
                changed = rebuilt.filter(~F.col("__known") | ~F.col("valid_to").eqNullSafe(F.col("__valid_to")))
                self.table.append(changed.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")))
            finally:
                rows.unpersist()

    def current(self) -> DataFrame:
        return self._newest(self.table.read())
