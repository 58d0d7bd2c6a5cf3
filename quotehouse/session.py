"""Table loading, work folders and file-system helpers.

Every job that writes keeps its files under one work folder per run, placed below the
folder the cluster names in `spark.checkpoint.dir` (a shared file system on a cluster).
A job removes only folders it created itself in the same run.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding `<name>.parquet` files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staging and work tables: the session's checkpoint folder.

    When no checkpoint folder is configured and Spark runs in local mode, a private
    temporary folder is made and set as the checkpoint folder; on a cluster the setting
    is required, since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotehouse-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """A short random id naming one run's staging and work folders."""
    return uuid.uuid4().hex[:12]


def work_dir(spark: SparkSession, label: str, run_id: str | None = None) -> str:
    """A fresh folder path for one run of a job (not yet created)."""
    return f"{shared_root(spark)}/quotehouse/{label}-{run_id or new_run_id()}"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """An instant given on the UTC clock."""
    return dt.datetime(year, month, day, hour, minute, tzinfo=dt.timezone.utc)


def timestamp_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    if value.tzinfo is None:
        raise ValueError("run timestamps must carry a time zone")
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def now_utc() -> dt.datetime:
    """The run time, read once per run and passed on as a literal."""
    return dt.datetime.now(dt.timezone.utc)


# File-system access goes through Hadoop's FileSystem so that the same calls work on
# local disks, HDFS and object stores.


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    # All names in one text: a call to the JVM for each entry would take longer than the listing.
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    joined = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in joined.split("\n") if path)


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Name and length of every entry directly under an existing folder."""
    fs, p = _fs(spark, path)
    return {str(s.getPath().getName()): int(s.getLen()) for s in fs.listStatus(p)}


def file_stamps(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Modification time and length of every file below a folder."""
    fs, p = _fs(spark, path)
    stamps: dict[str, tuple[int, int]] = {}
    if not fs.exists(p):
        return stamps
    base = str(fs.makeQualified(p).toString()).rstrip("/")
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        full = str(status.getPath().toString())
        stamps[full[len(base) + 1:]] = (int(status.getModificationTime()), int(status.getLen()))
    return stamps


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that doesn't exist yet; missing parents are made."""
    fs, p = _fs(spark, target)
    fs.mkdirs(p.getParent())
    if fs.exists(p) or not fs.rename(_fs(spark, source)[1], p):
        raise OSError(f"can't move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder and its missing parents."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging, scratch). Never pass a caller's path."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def replace_folder(spark: SparkSession, finished: str, target: str) -> None:
    """Put a finished folder in the place of a stored one, which is dropped."""
    aside = f"{finished}-replaced"
    if path_exists(spark, target):
        move(spark, target, aside)
    move(spark, finished, target)
    remove_own(spark, aside)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local Python workers (data sources).

    In local mode the package is zipped once per Spark context and handed to
    `addPyFile`. On a cluster the package is shipped the usual way, with `--py-files`
    or an installed wheel, so nothing is done here.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="quotehouse-pkg-"), "quotehouse.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
