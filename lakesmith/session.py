"""Session settings and storage locations shared by every job.

Jobs write intermediate and output tables under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path.
Only when that setting is absent, as in local tests, a private folder is
created and registered as the session's checkpoint directory.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Raw timestamps are UTC instants, timestamp text is read as UTC and the row
    hash renders timestamps in UTC, so every job runs under this zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set up if absent."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="lakesmith-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/lakesmith/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_clock() -> _dt.datetime:
    """The run's ingestion time: one UTC instant shared by every row of a run."""
    return _dt.datetime.now(_dt.timezone.utc)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def bytes_under(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return 0
    return int(fs.getContentSummary(jpath).getLength())


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a path the caller created itself in this run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def move_files(spark: SparkSession, source: str, target: str, prefix: str = "") -> None:
    """Move the files that a job wrote directly inside ``source`` into ``target``, with ``prefix`` before their names."""
    fs, jtarget = _fs(spark, target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(jtarget)
    for name in list_children(spark, source):
        if not name.startswith((".", "_")) and not fs.rename(path(f"{source}/{name}"), path(f"{target}/{prefix}{name}")):
            raise OSError(f"could not move {source}/{name}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a temporary name, then rename."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
