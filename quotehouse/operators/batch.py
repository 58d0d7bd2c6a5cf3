"""Batch-level operators of the transform job: counting, guarding, totals, appending."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.operators.conform import typed_value, with_audit_columns


class EmptyBatchError(RuntimeError):
    """A run's batch holds no rows; nothing may be written."""


def row_count(df: DataFrame) -> DataFrame:
    """One row, `CNT`: the number of rows, 0 when the batch is empty."""
    return df.agg(F.count(F.lit(1)).alias("CNT"))


def require_rows(df: DataFrame, label: str) -> DataFrame:
    """Pass the batch through untouched, or raise naming `label` when it is empty.

    `isEmpty` stops at the first row found, so a non-empty batch is not scanned whole.
    """
    if df.isEmpty():
        raise EmptyBatchError(f"no rows to load for {label}")
    return df


def run_sql(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Name each DataFrame as a temporary view and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def count_via_sql(spark: SparkSession, df: DataFrame, view: str = "stock_dataset") -> DataFrame:
    """Name a batch as a view and count it in SQL: the guard's row count.

    The guard wants the count when positive and 0 otherwise; a count is never negative,
    so that is the plain count, 0 for an empty batch.
    """
    return run_sql(spark, f"SELECT count(1) AS CNT FROM {view}", **{view: df})


def market_totals(raw: DataFrame, run_ts: dt.datetime, include_market: bool = True) -> DataFrame:
    """Sums of close, open, high and low per market and business date of a raw batch.

    Numbers are typed as in the detail projection first (malformed ones null), so the
    sums are exact 64-bit sums. Repeated raw rows count each time: the totals precede
    any deduplication. With `include_market=False` the market column and the date
    parsing are left out: the raw-text output shape, at the same grain.
    """
    prices = ["clpr", "mkp", "hipr", "lopr"]
    if include_market:
        # Market text is grouped as given (empty text joins the null group, as it is
        # null in the detail rows); the date is parsed.
        typed = raw.select(typed_value("mrktCtg"), typed_value("basDt"),
                           *[typed_value(c) for c in prices])
    else:
        typed = raw.select(F.col("mrktCtg"), F.col("basDt"), *[typed_value(c) for c in prices])
    sums = typed.groupBy("mrktCtg", "basDt").agg(*[F.sum(c).alias(c) for c in prices])
    stamped = with_audit_columns(sums, run_ts)
    if include_market:
        return stamped.select("mrktCtg", "basDt", *prices, "update", "modified")
    return stamped.select("basDt", *prices, "update", "modified")


def append_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Staged rows plus the batch, matched by column name, every row kept (UNION ALL)."""
    return history.unionByName(batch)


# Reference SQL: sums per market and business date of the typed raw batch.
MARKET_TOTALS_SQL = r"""
WITH typed AS (
  SELECT mrktCtg, basDt,
         CASE WHEN regexp_full_match(trim(clpr), '[+-]?[0-9]+') THEN TRY_CAST(trim(clpr) AS BIGINT) END AS clpr,
         CASE WHEN regexp_full_match(trim(mkp), '[+-]?[0-9]+') THEN TRY_CAST(trim(mkp) AS BIGINT) END AS mkp,
         CASE WHEN regexp_full_match(trim(hipr), '[+-]?[0-9]+') THEN TRY_CAST(trim(hipr) AS BIGINT) END AS hipr,
         CASE WHEN regexp_full_match(trim(lopr), '[+-]?[0-9]+') THEN TRY_CAST(trim(lopr) AS BIGINT) END AS lopr
  FROM raw_quotes)
SELECT CASE WHEN mrktCtg <> '' THEN mrktCtg END AS mrktCtg,
       CASE WHEN regexp_full_match(basDt, '[0-9]{8}') THEN CAST(try_strptime(basDt, '%Y%m%d') AS DATE) END AS basDt,
       CAST(sum(clpr) AS BIGINT) AS clpr, CAST(sum(mkp) AS BIGINT) AS mkp,
       CAST(sum(hipr) AS BIGINT) AS hipr, CAST(sum(lopr) AS BIGINT) AS lopr,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS "update", CAST(NULL AS TIMESTAMPTZ) AS modified
FROM typed
GROUP BY 1, 2
"""

# Reference SQL: the same sums grouped by raw market and date text, market not output.
MARKET_TOTALS_RAW_SHAPE_SQL = r"""
WITH typed AS (
  SELECT mrktCtg, basDt,
         CASE WHEN regexp_full_match(trim(clpr), '[+-]?[0-9]+') THEN TRY_CAST(trim(clpr) AS BIGINT) END AS clpr,
         CASE WHEN regexp_full_match(trim(mkp), '[+-]?[0-9]+') THEN TRY_CAST(trim(mkp) AS BIGINT) END AS mkp,
         CASE WHEN regexp_full_match(trim(hipr), '[+-]?[0-9]+') THEN TRY_CAST(trim(hipr) AS BIGINT) END AS hipr,
         CASE WHEN regexp_full_match(trim(lopr), '[+-]?[0-9]+') THEN TRY_CAST(trim(lopr) AS BIGINT) END AS lopr
  FROM raw_quotes)
SELECT basDt, CAST(sum(clpr) AS BIGINT) AS clpr, CAST(sum(mkp) AS BIGINT) AS mkp,
       CAST(sum(hipr) AS BIGINT) AS hipr, CAST(sum(lopr) AS BIGINT) AS lopr,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS "update", CAST(NULL AS TIMESTAMPTZ) AS modified
FROM typed
GROUP BY mrktCtg, basDt
"""
