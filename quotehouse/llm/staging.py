"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse.session import ship_package, work_dir

__all__ = ["ship_package", "stage", "stage_path"]


def stage_path(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint folder."""
    return work_dir(spark, label)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    Later steps then read the stored rows instead of repeating the work, also after
    executors are lost.
    """
    path = stage_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
