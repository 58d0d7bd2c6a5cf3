"""Jobs that store, copy, replace and merge warehouse tables.

Each job keeps its tables in a fresh work folder below the session's shared checkpoint
folder, runs the storage operation for real, and returns the stored result read back.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotehouse.operators.latest import latest_per_key
from quotehouse.schema import DETAIL_COLUMNS, DETAIL_SCHEMA
from quotehouse.session import new_run_id, read_table, timestamp_literal, work_dir
from quotehouse.sources.csv import load_csv, read_detail_csv, write_csv
from quotehouse.tables import catalog
from quotehouse.tables.compaction import append_rows, date_files, join_files
from quotehouse.tables.history import (
    read_history,
    replaced_root,
    replace_partitioned,
    upsert,
    write_history,
)
from quotehouse.tables.load_log import log_runs, read_log, runs_of_batches
from quotehouse.tables.versions import VersionedHistory, withdraw_run


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "quote_history").select(*DETAIL_COLUMNS),
            read_table(spark, tables_dir, "quote_batches").select(*DETAIL_COLUMNS))


def stored_history(spark: SparkSession, tables_dir: str, label: str) -> str:
    """Store the history table partitioned by date in a fresh work folder; its path."""
    history, _ = _tables(spark, tables_dir)
    target = f"{work_dir(spark, label)}/history"
    write_history(history, target)
    return target


def partitioned_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History stored by business date, clustered by market and name, read back whole."""
    target = stored_history(spark, tables_dir, "partitioned-write")
    return read_history(spark, target)


HISTORY_ROWS_SQL = "SELECT * FROM quote_history"

SLICE_MARKET = "KOSDAQ"
SLICE_START = dt.date(2024, 3, 1)
SLICE_END = dt.date(2024, 3, 31)


def history_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One market's rows for a date range, reading only that range's partitions."""
    target = stored_history(spark, tables_dir, "slice-scan")
    return read_history(spark, target, start=SLICE_START, end=SLICE_END, markets=[SLICE_MARKET])


HISTORY_SLICE_SQL = """
SELECT * FROM quote_history
WHERE mrktCtg = 'KOSDAQ' AND basDt BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def _catalog_name(label: str, run_id: str) -> str:
    return f"quote_{label}_{run_id}"


def history_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A staging copy of history that keeps its rows after the source is replaced."""
    history, batches = _tables(spark, tables_dir)
    run_id = new_run_id()
    root = work_dir(spark, "snapshot", run_id)
    source = _catalog_name("history", run_id)
    catalog.save_table(spark, history, source, f"{root}/{source}")
    staging = catalog.snapshot_table(spark, source, root, run_id)
    catalog.replace_table(spark, batches, source, root)
    return spark.table(staging).select(*DETAIL_COLUMNS)


def history_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored table whose history rows are replaced by the batches, through staging."""
    history, batches = _tables(spark, tables_dir)
    run_id = new_run_id()
    root = work_dir(spark, "replace", run_id)
    name = _catalog_name("table", run_id)
    catalog.save_table(spark, history, name, f"{root}/{name}")
    catalog.replace_table(spark, batches, name, root)
    return spark.table(name).select(*DETAIL_COLUMNS)


BATCH_ROWS_SQL = "SELECT * FROM quote_batches"


def csv_folder_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History written as CSV, then the batches over it: only the batches remain."""
    history, batches = _tables(spark, tables_dir)
    folder = f"{work_dir(spark, 'csv-overwrite')}/detail"
    write_csv(history, folder)
    write_csv(batches, folder)
    return read_detail_csv(spark, folder)


def upsert_batches_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batches merged into stored history, then merged again: the same table."""
    _, batches = _tables(spark, tables_dir)
    target = stored_history(spark, tables_dir, "upsert")
    upsert(spark, batches, target)
    upsert(spark, batches, target)
    return read_history(spark, target)


def upsert_result_sql(history: str, batch: str) -> str:
    """Reference SQL of a merge: dates the batch carries hold the newest row per key over
    stored plus new rows; other dates keep their stored rows as they are."""
    return f"""
WITH new_rows AS ({batch}),
touched AS (SELECT DISTINCT basDt FROM new_rows),
flag AS (SELECT coalesce(bool_or(basDt IS NULL), FALSE) AS null_touched FROM touched),
hist AS (
  SELECT h.*, CASE WHEN h.basDt IS NULL THEN f.null_touched
                   ELSE h.basDt IN (SELECT basDt FROM touched WHERE basDt IS NOT NULL) END AS hit
  FROM ({history}) h, flag f),
merged AS (
  SELECT * FROM (
    SELECT * EXCLUDE (hit) FROM hist WHERE hit
    UNION ALL SELECT * FROM new_rows)
  QUALIFY row_number() OVER (
    PARTITION BY basDt, itmsNm, mrktCtg
    ORDER BY "update" DESC NULLS LAST, clpr DESC NULLS LAST, vs DESC NULLS LAST,
             fltRt DESC NULLS LAST, mkp DESC NULLS LAST, hipr DESC NULLS LAST,
             lopr DESC NULLS LAST, trqu DESC NULLS LAST, trPrc DESC NULLS LAST,
             lstgStCnt DESC NULLS LAST, mrktTotAmt DESC NULLS LAST, modified DESC NULLS LAST) = 1)
SELECT * FROM merged
UNION ALL
SELECT * EXCLUDE (hit) FROM hist WHERE NOT hit
"""


UPSERT_RESULT_SQL = upsert_result_sql("SELECT * FROM quote_history", "SELECT * FROM quote_batches")


def runs_in_order(batches: DataFrame) -> list[tuple[int | None, dict[dt.date | None, int]]]:
    """Each run stamp with its rows on each business date it carries, oldest run first, null last.

    Stamps are microseconds since 1970, which no clock change can make ambiguous. One
    aggregation gives every run's counts; its size is runs times dates, bounded by the load
    schedule and calendar, not by the data volume.
    """
    runs: dict = {}
    for stamp, date, n in batches.groupBy(F.unix_micros("update"), "basDt").count().collect():
        runs.setdefault(stamp, {})[date] = n
    stamps = sorted(s for s in runs if s is not None) + [s for s in runs if s is None]
    return [(s, runs[s]) for s in stamps]


def stored_by_run(batches: DataFrame, path: str) -> DataFrame:
    """Batches stored once with one folder per run, so that a run's rows are read without the others."""
    (batches.select(*DETAIL_COLUMNS, F.unix_micros("update").alias("run")).hint("rebalance", "run")
     .write.option("compression", "zstd").partitionBy("run").parquet(path))
    schema = StructType([*DETAIL_SCHEMA.fields, StructField("run", LongType())])
    return batches.sparkSession.read.schema(schema).parquet(path)


def rows_of_run(batches: DataFrame, stamp: int | None) -> DataFrame:
    """The rows one run stamped; of batches stored by run, only its files are opened."""
    rows = batches.where(F.col("update").eqNullSafe(F.timestamp_micros(F.lit(stamp).cast("long"))))
    if "run" in batches.columns:
        rows = rows.where(F.col("run").eqNullSafe(F.lit(stamp).cast("long"))).drop("run")
    return rows


def sequential_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stamped run merged into stored history one at a time, oldest first."""
    _, batches = _tables(spark, tables_dir)
    target = stored_history(spark, tables_dir, "sequential")
    stored = stored_by_run(batches, f"{target}__runs")
    for stamp, dates in runs_in_order(batches):
        upsert(spark, rows_of_run(stored, stamp), target, dates=dates)
    return read_history(spark, target)


def rewrite_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates each run's merge rewrote, with their stored rows before and after it.

    Runs are merged one at a time, oldest first, and each merge keeps the date folders that it
    replaced. Their rows are what it found. What it left is what the next run on the date found,
    or what the table holds in the end. The report has one row per run and date, bounded by the
    load schedule and calendar.
    """
    _, batches = _tables(spark, tables_dir)
    target = stored_history(spark, tables_dir, "rewrite-audit")
    stored = stored_by_run(batches, f"{target}__runs")
    rewritten = []
    for merge, (stamp, dates) in enumerate(runs_in_order(batches)):
        rewritten += [(merge, stamp, d) for d in upsert(spark, rows_of_run(stored, stamp), target, dates=dates, keep_as=f"merge={merge}")]
    before = replaced_rows(spark, target) if rewritten else {}
    after = {r["basDt"]: r["count"] for r in read_history(spark, target).groupBy("basDt").count().collect()}
    audit = []
    for merge, stamp, date in reversed(rewritten):
        found = before.get((merge, date), 0)
        audit.append((stamp, date, found, after.get(date, 0)))
        after[date] = found
    counts = spark.createDataFrame(audit, "stamp long, basDt date, rows_before long, rows_after long")
    return counts.select(F.timestamp_micros("stamp").alias("run_ts"), "basDt", "rows_before", "rows_after")


def replaced_rows(spark: SparkSession, target: str) -> dict[tuple[int, dt.date | None], int]:
    """Rows that each merge, kept as `merge=<number>`, replaced on each date that had any."""
    kept = spark.read.schema("clpr long, merge int, basDt date").parquet(replaced_root(target))
    return {(r["merge"], r["basDt"]): r["count"] for r in kept.groupBy("merge", "basDt").count().collect()}


def rebuilt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rewritten once so that each key keeps only its newest row."""
    target = stored_history(spark, tables_dir, "rebuild")
    replace_partitioned(spark, latest_per_key(read_history(spark, target)), target)
    return read_history(spark, target)


REBUILT_HISTORY_SQL = """
SELECT * FROM quote_history
QUALIFY row_number() OVER (
  PARTITION BY basDt, itmsNm, mrktCtg
  ORDER BY "update" DESC NULLS LAST, clpr DESC NULLS LAST, vs DESC NULLS LAST,
           fltRt DESC NULLS LAST, mkp DESC NULLS LAST, hipr DESC NULLS LAST,
           lopr DESC NULLS LAST, trqu DESC NULLS LAST, trPrc DESC NULLS LAST,
           lstgStCnt DESC NULLS LAST, mrktTotAmt DESC NULLS LAST, modified DESC NULLS LAST) = 1
"""


def merge_load(spark: SparkSession, tables_dir: str, parts: int = 4) -> DataFrame:
    """Typed detail CSV parts loaded into staging with history, newest row kept, history replaced."""
    history, batches = _tables(spark, tables_dir)
    root = work_dir(spark, "merge-load")
    target = f"{root}/history"
    write_history(history, target)
    folder = f"{root}/detail"
    write_csv(batches.repartition(parts), folder)
    loaded = load_csv(spark, folder)
    merged = latest_per_key(read_history(spark, target).unionByName(loaded))
    replace_partitioned(spark, merged, target)
    return read_history(spark, target)


def batch_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log after one appended row per stamped run of the batches."""
    _, batches = _tables(spark, tables_dir)
    path = f"{work_dir(spark, 'load-log')}/load_log"
    log_runs(runs_of_batches(batches), path)
    return read_log(spark, path)


LOAD_LOG_SQL = """
SELECT CAST(year(timezone('Asia/Seoul', "update")) AS INTEGER) AS year, count(*) AS num_of_rows,
       "update" AS run_ts
FROM quote_batches WHERE "update" IS NOT NULL GROUP BY "update"
"""


VERSION_DAYS = 30


def kept_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run merged as a new version of the history, and what the readable versions hold.

    Versions are dropped 30 days after they were replaced; the last run's stamp is the time now.
    """
    _, batches = _tables(spark, tables_dir)
    history = VersionedHistory(spark, stored_history(spark, tables_dir, "versions"))
    runs = runs_in_order(batches)
    stamped = [run for run in runs if run[0] is not None]
    unstamped = Counter(dict(runs).get(None))
    now = None
    for stamp, dates in stamped:
        now = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=stamp)
        rows = rows_of_run(batches, stamp)
        if stamp == stamped[-1][0]:
            # Rows without a stamp came with the last run.
            rows, dates = rows.unionByName(rows_of_run(batches, None)), Counter(dates) + unstamped
        history.merge(rows, now, dates)
    if now is not None:
        history.expire(now, dt.timedelta(days=VERSION_DAYS))
    counted = None
    for version in history.versions():
        moments = [F.lit(None).cast("timestamp") if m is None else timestamp_literal(m)
                   for m in (version.made_at, version.replaced_at)]
        row = history.read(version).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("clpr").cast("decimal(38,0)").alias("total_clpr")).select(
            moments[0].alias("version_ts"), moments[1].alias("replaced_at"), "n_rows", "total_clpr")
        counted = row if counted is None else counted.unionByName(row)
    return counted


def largest_run(batches: DataFrame) -> dt.datetime | None:
    """The stamp of the run with the most rows, the later one of equals."""
    row = (batches.where(F.col("update").isNotNull()).groupBy("update").count()
           .agg(F.max(F.struct("count", F.unix_micros("update").alias("stamp"))).alias("w")).first())["w"]
    return row and dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=row["stamp"])


def withdrawn_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All batches merged, then the largest run withdrawn from the history again."""
    _, batches = _tables(spark, tables_dir)
    target = stored_history(spark, tables_dir, "withdrawal")
    arrivals = f"{target}__arrivals"
    write_history(batches, arrivals)
    upsert(spark, batches, target, keep_as="before-batches")
    originals = f"{replaced_root(target)}/before-batches"
    run = largest_run(batches)
    if run is not None:
        withdraw_run(spark, target, originals, arrivals, run)
    return read_history(spark, target)


WITHDRAWN_RUN_SQL = upsert_result_sql("SELECT * FROM quote_history", """
SELECT * FROM quote_batches WHERE "update" IS DISTINCT FROM (
  SELECT "update" FROM quote_batches WHERE "update" IS NOT NULL
  GROUP BY "update" ORDER BY count(*) DESC, "update" DESC LIMIT 1)""")


def joined_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run appended to the history by itself, then each date's small files joined."""
    _, batches = _tables(spark, tables_dir)
    target = stored_history(spark, tables_dir, "small-files")
    for stamp, _ in runs_in_order(batches):
        append_rows(rows_of_run(batches, stamp), target)
    # Stored, since joining the files changes what it reads.
    before = f"{target}__files_before"
    date_files(spark, target).select("basDt", F.col("files").alias("files_before")).write.parquet(before)
    join_files(spark, target)
    runs = batches.select("basDt", "update").distinct().groupBy("basDt").agg(F.count(F.lit(1)).alias("n_runs"))
    result = read_history(spark, target).groupBy("basDt").agg(F.sum("clpr").cast("decimal(38,0)").alias("total_clpr"))
    for part in (runs, spark.read.parquet(before), date_files(spark, target).withColumnRenamed("files", "files_after")):
        part = part.withColumnRenamed("basDt", "same_date")
        result = result.join(part, F.col("basDt").eqNullSafe(F.col("same_date")), "left").drop("same_date")
    return result.select("basDt", "n_rows", "total_clpr", F.coalesce("n_runs", F.lit(0).cast("long")).alias("n_runs"),
                         "files_before", "files_after")


JOINED_ROWS_SQL = """
WITH r AS (SELECT * FROM quote_history UNION ALL SELECT * FROM quote_batches)
SELECT basDt, count(*) AS n_rows, sum(clpr) AS total_clpr,
       (SELECT count(*) FROM (SELECT DISTINCT "update" FROM quote_batches b WHERE b.basDt IS NOT DISTINCT FROM r.basDt)) AS n_runs
FROM r GROUP BY basDt
"""
