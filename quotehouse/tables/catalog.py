"""Whole-table copies and replacements through the session catalog.

A catalog table points at a folder of Parquet files. Replacing its contents writes the
new rows to a fresh folder under a staging table named for the run, then moves the
table's pointer there with `ALTER TABLE ... SET LOCATION`, a single catalog update:
readers see the old rows or the new rows, never an empty or half-written table, and a
failure before the switch leaves the old rows in place. The staging table's name is
dropped after the switch; its files now serve the table. Earlier versions' folders are
left for readers still scanning them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse.session import new_run_id


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def save_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> None:
    """Store rows as a new catalog table backed by Parquet at `location`."""
    df.write.format("parquet").option("path", location).mode("errorifexists").saveAsTable(name)


def snapshot_table(spark: SparkSession, source: str, root: str,
                   run_id: str | None = None) -> str:
    """Copy a table into a staging table named uniquely for the run; returns its name.

    The copy is a physical one, so later changes to the source do not reach it.
    """
    run_id = run_id or new_run_id()
    staging = f"{source}__snapshot_{run_id}"
    save_table(spark, spark.table(source), staging, f"{root}/{staging}")
    return staging


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                  run_id: str | None = None) -> None:
    """Replace a table's whole contents with `df`, switching atomically for readers."""
    run_id = run_id or new_run_id()
    staging = f"{name}__staging_{run_id}"
    location = f"{root}/{staging}"
    save_table(spark, df, staging, location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quoted(name)}")
    else:
        spark.sql(f"CREATE TABLE {_quoted(name)} USING parquet LOCATION '{location}'")
    spark.sql(f"DROP TABLE {_quoted(staging)}")
