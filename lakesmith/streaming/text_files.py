"""Text files arriving in a folder, with every line kept: in the raw table or in quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.streaming.jobs import foreach_batch
from lakesmith.streaming.store import read_batches, write_batch

BAD_LINE = "bad_line"
#: The only form in which a time is read.
TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the text files in ``folder`` as a stream, each with its file's name and time.

    Only line feeds end lines; quotes and backslashes are ordinary characters.
    """
    lines = spark.readStream.option("lineSep", "\n").text(folder)
    return lines.select("value", F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_modification_time").alias("file_time"))


def parse_lines(lines: DataFrame, schema: T.StructType, separator: str = ",") -> DataFrame:
    """Columns of ``schema`` (texts and times) from ``value``; malformed lines whole in ``bad_line``.

    A line is malformed if it has another number of fields or a time that isn't one. Empty
    fields of texts are NULL.
    """
    fields = F.split("value", f"\\Q{separator}\\E", -1)
    times = [i for i, f in enumerate(schema.fields) if isinstance(f.dataType, T.TimestampType)]
    time = lambda i: F.when(fields[i].rlike(TIME_FORM), F.try_to_timestamp(fields[i], F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")))
    good = F.size(fields) == len(schema)
    for i in times:
        good = F.when(good, time(i).isNotNull()).otherwise(False)
    value = lambda i: time(i) if i in times else F.nullif(fields[i], F.lit(""))
    columns = [F.when(F.col("__good"), value(i)).alias(f.name) for i, f in enumerate(schema.fields)]
    return lines.withColumn("__good", good).select(*columns, F.when(~F.col("__good"), F.col("value")).alias(BAD_LINE), "source_file", "file_time")


class TextFiles:
    """The raw table and the quarantine of text files, both written in one pass over each batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        texts = [T.StructField(BAD_LINE, T.StringType()), T.StructField("source_file", T.StringType())]
        self.stored = T.StructType([*schema.fields, *texts, T.StructField("file_time", T.TimestampType()), T.StructField("_table", T.StringType())])

    def load(self, folder: str, checkpoint: str) -> None:
        """Take in the files that have arrived; each is read once, also after a restart."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            table = F.when(F.col(BAD_LINE).isNull(), "raw").otherwise("quarantine")
            write_batch(parse_lines(batch, self.schema).withColumn("_table", table), f"{self.root}/lines", batch_id, ["_table"], cluster=False)

        foreach_batch(read_lines(self.spark, folder), checkpoint, self.root, handle)

    def lines(self) -> DataFrame:
        """Every line taken in, good or not."""
        return read_batches(self.spark, f"{self.root}/lines", self.stored).drop("_table")

    def raw(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/lines", self.stored).filter("_table = 'raw'").drop("_table", BAD_LINE)

    def quarantine(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/lines", self.stored).filter("_table = 'quarantine'").select(BAD_LINE, "source_file", "file_time")
