"""Joining the small files that appends leave in the stored history.

Every append adds at least one file to each date it carries. Compaction rewrites only dates that
have more files than they need, sorted like the rest of the history, and changes no row: repeated
rows and older versions stay. The joined dates are moved into place one by one, and a date whose
old files a stopped run had moved away gets them back before anything else is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.schema import DETAIL_COLUMNS, DETAIL_SCHEMA, PARTITION_COLUMN
from quotehouse.session import new_run_id, remove_own
from quotehouse.tables.history import CLUSTER_COLUMNS, WRITE_OPTIONS, new_attempt, publish_folders, read_partitions, recover

ROWS_PER_FILE = 1_000_000


def append_rows(rows: DataFrame, target: str) -> None:
    """Add rows to the stored history as they are, in files of their own."""
    (rows.select(*DETAIL_COLUMNS).repartition(PARTITION_COLUMN).sortWithinPartitions(PARTITION_COLUMN, *CLUSTER_COLUMNS)
     .write.mode("append").options(**WRITE_OPTIONS).partitionBy(PARTITION_COLUMN).parquet(target))


def date_files(spark: SparkSession, target: str) -> DataFrame:
    """Rows and data files of each stored date: basDt, n_rows, files."""
    return (spark.read.schema(DETAIL_SCHEMA).parquet(target).groupBy(PARTITION_COLUMN, F.col("_metadata.file_path"))
            .agg(F.count(F.lit(1)).alias("rows")).groupBy(PARTITION_COLUMN)
            .agg(F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("files")))


def join_files(spark: SparkSession, target: str, rows_per_file: int = ROWS_PER_FILE) -> list:
    """Join the files of every date that has more than one for each `rows_per_file` rows.

    Returns the dates rewritten. A date of more rows is dealt to several tasks by market and name.
    """
    recover(spark, target)
    parts = F.floor(F.col("n_rows") / rows_per_file).cast("int") + 1
    # At most one row per calendar day.
    crowded = date_files(spark, target).select(PARTITION_COLUMN, "files", parts.alias("parts")).where("files > parts")
    found = {r[PARTITION_COLUMN]: r["parts"] for r in crowded.collect()}
    if not found:
        return []
    sizes = spark.createDataFrame([(d, n) for d, n in found.items()], "joined_date date, parts int")
    rows = read_partitions(spark, target, list(found))
    dealt = (rows.join(F.broadcast(sizes), F.col(PARTITION_COLUMN).eqNullSafe(F.col("joined_date")))
             .withColumn("part", F.pmod(F.xxhash64(*CLUSTER_COLUMNS), F.col("parts"))).drop("joined_date", "parts"))
    staging = new_attempt(target, new_run_id())
    (dealt.repartition(PARTITION_COLUMN, "part").sortWithinPartitions(PARTITION_COLUMN, *CLUSTER_COLUMNS).drop("part")
     .write.options(**WRITE_OPTIONS).partitionBy(PARTITION_COLUMN).parquet(staging))
    publish_folders(spark, staging, target)
    remove_own(spark, staging)
    return list(found)
