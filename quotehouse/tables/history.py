"""The stored quote history: Parquet partitioned by business date.

Layout. One folder per `basDt` (null dates in Spark's default-partition folder), rows
ordered by market then name inside each date, so that series reads of a market or an
instrument skip row groups. Rows are rebalanced by date before writing (the REBALANCE
hint under adaptive execution): each date goes to few tasks and files, a date too
large for one task is split, and small dates are packed together.

Upsert. A batch touches a set of business dates. Only those date folders are opened
(by path, after one listing of the table root), merged with the batch under the
newest-row rule, written to a staging folder unique to the run, and then published by moving
the finished date folders into place: rows pass through Spark once, and every other date's
files are left alone. The cost of an upsert follows the dates it touches, not the size of the
history. Files of merged dates are named `merged-*`: they hold one row per key. When few rows arrive
late for such a date, only its rows of the same keys are merged anew, and the others are copied
without a shuffle; late rows go to one more file, until the date is merged as a whole again.
For a moment a date's old folder is away and the new one not yet there; if a run stops
then, the next merge puts the old one back first. A table takes one writer at a time.

A run that stops after staging resumes: calling `upsert` again with the same `run_id`
merges what the stopped attempt staged, and the batch, with the target as it is now. The
staged rows complete the dates that it didn't publish, and rows that other runs published in
the meantime stay. A call removes only the folder it staged itself; a stopped
attempt's folder stays, renamed once its rows are in the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quotehouse.operators.latest import latest_per_key
from quotehouse.schema import DETAIL_COLUMNS, DETAIL_SCHEMA, KEY_COLUMNS, PARTITION_COLUMN
from quotehouse.session import file_sizes, list_children, make_folder, move, new_run_id, path_exists, remove_own

CLUSTER_COLUMNS = ("mrktCtg", "itmsNm")
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Lets a read of one instrument skip row groups whose names merely surround it. Parquet writes
# the filter where a column has too many values for a dictionary.
WRITE_OPTIONS = {"parquet.bloom.filter.enabled#itmsNm": "true", "parquet.bloom.filter.expected.ndv#itmsNm": "100000",
                 "compression": "zstd"}
# Data files of dates that hold one row per key start with this name.
MERGED = "merged"
# Late rows that one merge broadcasts at most, files that a date gathers before it is merged as a whole,
# and the stored bytes from which copying rows is cheaper than shuffling them.
LATE_ROWS = 200_000
LATE_FILES = 16
LATE_BYTES = 16 * 1024 * 1024
# Rows of one date that a merge gives to one task; a larger date is divided by key.
TASK_ROWS = 1_000_000


def _spread(df: DataFrame, partition_by: str, cluster_by: Sequence[str]) -> DataFrame:
    """Rows grouped by date into well-sized tasks.

    Under adaptive execution the REBALANCE hint splits an oversized date and packs small
    ones without an extra pass. Without it, range partitioning on the full sort order
    splits large dates instead (at the price of a sampling pass).
    """
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true") == "true"
    return df.hint("rebalance", partition_by) if adaptive else df.repartitionByRange(partition_by, *cluster_by)


def write_history(df: DataFrame, path: str, partition_by: str = PARTITION_COLUMN,
                  cluster_by: Sequence[str] = CLUSTER_COLUMNS, mode: str = "overwrite",
                  dynamic: bool = False) -> None:
    """Store rows partitioned by business date, clustered by market and name."""
    rows = _spread(df.select(*DETAIL_COLUMNS), partition_by, cluster_by).sortWithinPartitions(partition_by, *cluster_by)
    writer = rows.write.mode(mode).options(**WRITE_OPTIONS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(path)


def read_history(spark: SparkSession, path: str, start: dt.date | None = None,
                 end: dt.date | None = None, markets: Sequence[str] | None = None,
                 items: Sequence[str] | None = None) -> DataFrame:
    """Stored history, optionally one slice of it, in warehouse column order.

    Date bounds are inclusive and become partition filters; market and name filters are
    pushed into the Parquet scan. A missing table reads as empty.
    """
    try:
        df = spark.read.schema(DETAIL_SCHEMA).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DETAIL_SCHEMA)
    if start is not None:
        df = df.where(F.col(PARTITION_COLUMN) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(PARTITION_COLUMN) <= F.lit(end))
    if markets is not None:
        df = df.where(F.col("mrktCtg").isin(list(markets)))
    if items is not None:
        df = df.where(F.col("itmsNm").isin(list(items)))
    return df.select(*DETAIL_COLUMNS)


def dates_filter(dates: Sequence[dt.date | None], column: str = PARTITION_COLUMN) -> Column:
    """Partition predicate for a list of dates; `isin` never matches null, so a null
    date is matched explicitly."""
    present = [d for d in dates if d is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(column).isNull()
    return cond


def _partition_text(value) -> str:
    """A partition value as its folder name spells it; null and empty text share one folder."""
    return DEFAULT_PARTITION if value is None or value == "" else str(value)


def read_partitions(spark: SparkSession, target: str, values: Sequence,
                    schema: StructType = DETAIL_SCHEMA,
                    column: str = PARTITION_COLUMN) -> DataFrame:
    """Stored rows of just the given partition values, opening only those folders.

    The table root is listed once. Folder names escape special characters as %XX, so they
    are compared unescaped.
    """
    existing = [f"{target.rstrip('/')}/{name}" for name in folder_names(spark, target, values, column)]
    if not existing:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", target)
            .parquet(*existing).select(*schema.fieldNames()))


def touched_dates(batch: DataFrame) -> list[dt.date | None]:
    """The business dates a batch carries: at most one value per calendar day."""
    return [r[0] for r in batch.select(PARTITION_COLUMN).distinct().collect()]


def rows_by_date(batch: DataFrame) -> dict[dt.date | None, int]:
    """A batch's rows on each business date it carries: at most one count per calendar day."""
    return {r[0]: r[1] for r in batch.groupBy(PARTITION_COLUMN).count().collect()}


def late_dates(spark: SparkSession, target: str, rows: Mapping[dt.date | None, int]) -> list[dt.date | None]:
    """Dates that get few rows and whose stored rows are merged already, one row per key.

    None when their files are so small together that merging them as a whole is as cheap.
    """
    few, left = {}, LATE_ROWS
    for date, n in sorted(rows.items(), key=lambda item: item[1]):
        left -= n
        if left < 0:
            break
        few[f"{PARTITION_COLUMN}={_partition_text(date)}"] = date
    found, size = [], 0
    for name in folder_names(spark, target, list(few.values())):
        files = {f: n for f, n in file_sizes(spark, f"{target.rstrip('/')}/{name}").items() if f[0] not in "._"}
        if len(files) < LATE_FILES and all(f.startswith(f"{MERGED}-") for f in files):
            found.append(few[unquote(name)])
            size += sum(files.values())
    return found if size >= LATE_BYTES else []


def merge_late(stored: DataFrame, late: DataFrame) -> DataFrame:
    """Few late rows merged into rows that hold each key once: only rows of their keys are shuffled."""
    keys = F.broadcast(late.select(*[F.col(k).alias(f"late_{k}") for k in KEY_COLUMNS]).distinct())
    same = [F.col(k).eqNullSafe(F.col(f"late_{k}")) for k in KEY_COLUMNS]
    contested = stored.join(keys, same, "left_semi").unionByName(late)
    return stored.join(keys, same, "left_anti").unionByName(latest_per_key(contested))


def merge_whole(stored: DataFrame, batch: DataFrame, rows: Mapping[dt.date | None, int]) -> DataFrame:
    """Newest row per key of stored and new rows, with each date in one task or a few, in one shuffle.

    `rows` are the new rows on each date. Rows are dealt by date, so that the result can be written
    as it is; a large date is divided by the hash of its keys.
    """
    found = stored.groupBy(PARTITION_COLUMN).count().agg(F.max("count")).first()[0] or 0
    tasks = (found + max(rows.values(), default=0)) // TASK_ROWS + 1
    share = F.pmod(F.xxhash64(*CLUSTER_COLUMNS), F.lit(tasks)).cast("int")
    dealt = stored.unionByName(batch).withColumn("share", share).repartition(PARTITION_COLUMN, "share")
    return latest_per_key(dealt, keys=[*KEY_COLUMNS, "share"]).drop("share")


@dataclass
class StagedUpsert:
    """A merged result written to staging, ready to publish into the target."""

    target: str
    staging: str
    run_id: str


def staging_path(target: str, run_id: str) -> str:
    """Staging folder of one run: beside the target, never inside it."""
    return f"{target.rstrip('/')}__staging/{run_id}"


def new_attempt(target: str, run_id: str) -> str:
    """A fresh folder for one attempt of a run, below the run's staging folder."""
    return f"{staging_path(target, run_id)}/attempt-{new_run_id()}"


def complete_attempts(spark: SparkSession, target: str, run_id: str) -> list[str]:
    """Folders of a run's attempts that were staged completely and aren't in the table yet."""
    root = staging_path(target, run_id)
    return [f"{root}/{name}" for name in list_children(spark, root)
            if name.startswith("attempt-") and path_exists(spark, f"{root}/{name}/_SUCCESS")]


def stopped_attempts(spark: SparkSession, target: str, run_id: str,
                     schema: StructType = DETAIL_SCHEMA) -> DataFrame | None:
    """Rows that stopped attempts of a run staged completely, or None when there are none.

    An attempt without its success marker never began publishing, so it is passed over.
    """
    rows = None
    for attempt in complete_attempts(spark, target, run_id):
        part = spark.read.schema(schema).parquet(attempt).select(*schema.fieldNames())
        rows = part if rows is None else rows.unionByName(part)
    return rows


def stage_upsert(spark: SparkSession, batch: DataFrame, target: str,
                 run_id: str | None = None,
                 dates: Mapping[dt.date | None, int] | None = None) -> StagedUpsert:
    """Merge a batch with the stored partitions of its dates and write it to staging.

    `dates`, when the caller already knows them, are the batch's rows on each business date.
    """
    run_id = run_id or new_run_id()
    batch = batch.select(*DETAIL_COLUMNS)
    if dates is None:
        dates = rows_by_date(batch)
    late = late_dates(spark, target, dates)
    others = [d for d in dates if d not in late]
    merged = None
    if others or not late:
        rows = batch.where(dates_filter(others)) if late else batch
        merged = merge_whole(read_partitions(spark, target, others), rows, {d: dates[d] for d in others})
    if late:
        joined = merge_late(read_partitions(spark, target, late), batch.where(dates_filter(late)))
        merged = joined if merged is None else merged.unionByName(joined)
    staging = new_attempt(target, run_id)
    (merged.sortWithinPartitions(PARTITION_COLUMN, *CLUSTER_COLUMNS).write.options(**WRITE_OPTIONS)
     .option("mapreduce.output.basename", MERGED).partitionBy(PARTITION_COLUMN).parquet(staging))
    return StagedUpsert(target=target, staging=staging, run_id=run_id)


def replaced_root(target: str) -> str:
    """Where the folders that merges replace are put: beside the target, never inside it."""
    return f"{target.rstrip('/')}__replaced"


def publish_folders(spark: SparkSession, staging: str, target: str, names: Sequence[str] | None = None,
                    keep_as: str | None = None) -> None:
    """Put the staged partition folders (or those in `names`) in the place of the stored ones.

    A name without a staged folder leaves the table. What was there before is dropped, or, with
    `keep_as`, kept under that name below `replaced_root`, with an empty folder for each
    partition that is new.
    """
    target, ready = target.rstrip("/"), {n for n in list_children(spark, staging) if "=" in n}
    stored = set(list_children(spark, target))
    aside = f"{replaced_root(target)}/unfinished-{new_run_id()}"
    make_folder(spark, aside)
    for name in sorted(ready if names is None else names):
        if name in stored:
            move(spark, f"{target}/{name}", f"{aside}/{name}")
        elif keep_as is not None:
            make_folder(spark, f"{aside}/{name}")
        if name in ready:
            move(spark, f"{staging}/{name}", f"{target}/{name}")
    if keep_as is None:
        remove_own(spark, aside)
    else:
        move(spark, aside, f"{replaced_root(target)}/{keep_as}")


def recover(spark: SparkSession, target: str) -> None:
    """Put back the partitions that a stopped run had moved away but not yet replaced."""
    root = replaced_root(target)
    for attempt in list_children(spark, root):
        if attempt.startswith("unfinished-"):
            stored = set(list_children(spark, target))
            for name in list_children(spark, f"{root}/{attempt}"):
                # An empty folder only notes that the partition was new.
                if name not in stored and list_children(spark, f"{root}/{attempt}/{name}"):
                    move(spark, f"{root}/{attempt}/{name}", f"{target.rstrip('/')}/{name}")
            move(spark, f"{root}/{attempt}", f"{root}/stopped-{attempt.partition('-')[2]}")


def folder_names(spark: SparkSession, folder: str, values: Sequence, column: str = PARTITION_COLUMN) -> list[str]:
    """The partition folders of the given values below a folder."""
    wanted = {f"{column}={_partition_text(v)}" for v in values}
    return [name for name in list_children(spark, folder) if unquote(name) in wanted]


def publish(spark: SparkSession, staged: StagedUpsert, dates: Sequence[dt.date | None] | None = None,
            keep_as: str | None = None) -> None:
    """Replace the target's partitions by the staged ones (or by those of `dates` among them)."""
    names = None if dates is None else folder_names(spark, staged.staging, dates)
    publish_folders(spark, staged.staging, staged.target, names, keep_as)


def upsert(spark: SparkSession, batch: DataFrame, target: str, run_id: str | None = None,
           dates: Mapping[dt.date | None, int] | None = None, keep_as: str | None = None) -> list[dt.date | None]:
    """Merge a batch into the stored history; rerunning it changes nothing.

    Dates the batch carries (null included) end with the newest row per key over their
    stored rows plus the batch; all other dates keep their files untouched. With the
    `run_id` of a stopped run, the rows it staged are merged as part of the batch. `dates`, when
    known, are the batch's rows on each date. `keep_as` names a folder that keeps what the merge
    replaced. Returns the dates rewritten.
    """
    recover(spark, target)
    batch = batch.select(*DETAIL_COLUMNS)
    attempts = complete_attempts(spark, target, run_id) if run_id is not None else []
    stopped = stopped_attempts(spark, target, run_id) if attempts else None
    if stopped is not None:
        batch = stopped.unionByName(batch)
        dates = None
    if dates is None:
        dates = rows_by_date(batch)
    if not dates:
        return []
    staged = stage_upsert(spark, batch, target, run_id, dates)
    publish(spark, staged, keep_as=keep_as)
    for attempt in attempts:
        folder, _, name = attempt.rpartition("/")
        move(spark, attempt, f"{folder}/published-{name}")
    remove_own(spark, staged.staging)
    return list(dates)


def replace_partitioned(spark: SparkSession, df: DataFrame, target: str,
                        run_id: str | None = None) -> None:
    """Replace a partitioned table's contents from a staged copy.

    The new contents are staged outside the target first, so a failure while computing
    them leaves the table as it was, and publishing swaps one finished date folder after
    another: readers never see an empty table or part of a date. The new
    contents must cover every stored date (a rebuild under the newest-row rule always
    does); otherwise the replace is refused before publishing, since dropping whole
    dates is not what a rebuild may do.
    """
    recover(spark, target)
    run_id = run_id or new_run_id()
    staging = new_attempt(target, run_id)
    write_history(df, staging)
    new_dates = set(list_children(spark, staging))
    lost = [n for n in list_children(spark, target)
            if n.startswith(f"{PARTITION_COLUMN}=") and n not in new_dates]
    if lost:
        remove_own(spark, staging)
        raise ValueError(f"replacement drops stored dates {lost[:5]}; refusing to publish")
    publish(spark, StagedUpsert(target, staging, run_id))
    remove_own(spark, staging)


def merge_latest(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str],
                 order: Sequence[str], partition_by: str, run_id: str | None = None) -> None:
    """The same partition-scoped merge for any keyed table: newest row per key wins.

    Reads only the target partitions the batch touches, keeps the preferred row per key
    over stored plus new rows, stages the result and moves it into place. A stopped run resumes as in `upsert`. Empty text in the partition
    column is stored as null, since both share a folder.
    """
    recover(spark, target)
    schema = batch.schema
    stopped = stopped_attempts(spark, target, run_id, schema) if run_id is not None else None
    if stopped is not None:
        batch = stopped.unionByName(batch)
    if isinstance(schema[partition_by].dataType, StringType):
        batch = batch.withColumn(partition_by, F.when(F.col(partition_by) != "", F.col(partition_by)))
    values = [r[0] for r in batch.select(partition_by).distinct().collect()]
    if not values:
        return
    stored = read_partitions(spark, target, values, schema, partition_by)
    merged = latest_per_key(stored.unionByName(batch), keys=keys, order=order)
    staging = new_attempt(target, run_id or new_run_id())
    # Grouped by partition value, so that each value's rows go to few files.
    (merged.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *keys)
     .write.partitionBy(partition_by).parquet(staging))
    publish_folders(spark, staging, target)
    remove_own(spark, staging)
