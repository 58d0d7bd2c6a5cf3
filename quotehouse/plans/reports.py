"""Reports over stamped batches and the merged quote history.

Each job reads the stored tables from a folder and returns a DataFrame. "Merged rows"
means the warehouse rule applied to history plus every batch: the newest row per key.
Filters on key columns are applied before the rule, where they commute with it, so they
reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.operators.batch import append_batch, row_count
from quotehouse.operators.instruments import adjusted_closes, code_names, risk_profile
from quotehouse.operators.latest import latest_per_key, latest_sql_over
from quotehouse.operators.profiles import (
    approx_names_per_market_day,
    batch_date_profile,
    capitalisation_index,
    change_report,
    key_duplicates,
    latest_snapshot,
    market_series,
    monthly_bars,
    partition_profile,
    price_change_breaks,
    sanity_violations,
    series_gaps,
    version_timeline,
)
from quotehouse.plans.envelopes import ENVELOPE_ROWS_SQL
from quotehouse.session import read_table, timestamp_literal, utc
from quotehouse.sources.envelope import unnest_responses


def history_and_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history plus every waiting batch row, nothing merged yet."""
    history = read_table(spark, tables_dir, "quote_history")
    batches = read_table(spark, tables_dir, "quote_batches")
    return append_batch(history, batches)


def merged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row per key over history plus every batch."""
    return latest_per_key(history_and_batches(spark, tables_dir))


MERGED_ROWS_SQL = latest_sql_over(
    "SELECT * FROM quote_history UNION ALL SELECT * FROM quote_batches")


# ---------------------------------------------------------------- newest row per key

def latest_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole newest row of each key of the waiting batches."""
    return latest_per_key(read_table(spark, tables_dir, "quote_batches"))


LATEST_BATCH_ROWS_SQL = latest_sql_over("SELECT * FROM quote_batches")


def history_as_of(spark: SparkSession, tables_dir: str,
                  as_of: dt.datetime = utc(2024, 9, 1)) -> DataFrame:
    """History as it stood at `as_of`: the newest of the versions loaded by then."""
    cutoff = timestamp_literal(as_of)
    loaded = history_and_batches(spark, tables_dir).where(F.col("update") <= cutoff)
    return latest_per_key(loaded)


HISTORY_AS_OF_SQL = latest_sql_over(
    "SELECT * FROM (SELECT * FROM quote_history UNION ALL SELECT * FROM quote_batches) "
    "WHERE \"update\" <= TIMESTAMPTZ '2024-09-01 00:00:00+00'")


# ---------------------------------------------------------------- batch profiles

def batch_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows waiting in the batches, zero when there are none."""
    return row_count(read_table(spark, tables_dir, "quote_batches"))


BATCH_ROW_COUNT_SQL = "SELECT count(*) AS CNT FROM quote_batches"


def batch_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with every batch row added, nothing merged."""
    return history_and_batches(spark, tables_dir)


BATCH_APPEND_SQL = "SELECT * FROM quote_history UNION ALL SELECT * FROM quote_batches"


def batch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per loading run and business date, with the run's lateness in days."""
    return batch_date_profile(read_table(spark, tables_dir, "quote_batches"))


BATCH_DATES_SQL = """
SELECT "update", basDt, count(*) AS n_rows,
       CAST(date_diff('day', basDt, CAST(timezone('Asia/Seoul', "update") AS DATE)) AS INTEGER) AS lag_days
FROM quote_batches GROUP BY "update", basDt
"""


def names_per_market_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct instruments per market and business date over all batches."""
    return approx_names_per_market_day(read_table(spark, tables_dir, "quote_batches"))


NAMES_PER_MARKET_DAY_SQL = """
SELECT mrktCtg, basDt, CAST(count(DISTINCT itmsNm) AS DOUBLE) AS n_names_est
FROM quote_batches WHERE mrktCtg IS NOT NULL AND basDt IS NOT NULL
GROUP BY mrktCtg, basDt
"""


# ---------------------------------------------------------------- history checks

def history_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored more than once in history."""
    return key_duplicates(read_table(spark, tables_dir, "quote_history"))


HISTORY_DUPLICATE_KEYS_SQL = """
SELECT basDt, itmsNm, mrktCtg, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM (SELECT basDt, itmsNm, mrktCtg, count(*) AS n
      FROM quote_history
      GROUP BY itmsNm, mrktCtg, clpr, vs, fltRt, mkp, hipr, lopr, trqu, trPrc, lstgStCnt,
               mrktTotAmt, "update", modified, basDt)
GROUP BY basDt, itmsNm, mrktCtg
HAVING sum(n) > 1
"""


def partition_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, instruments and newest load per business date of the merged history."""
    return partition_profile(merged_rows(spark, tables_dir))


PARTITION_PROFILES_SQL = f"""
WITH m AS ({MERGED_ROWS_SQL})
SELECT basDt, count(*) AS n_rows, count(DISTINCT itmsNm) AS n_names, max("update") AS max_update
FROM m GROUP BY basDt
"""


def market_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and date of the merged history: instruments, price sums, traded value."""
    return market_series(merged_rows(spark, tables_dir))


MARKET_DAILY_SERIES_SQL = f"""
WITH m AS ({MERGED_ROWS_SQL})
SELECT mrktCtg, basDt, count(*) AS n_rows,
       CAST(sum(clpr) AS BIGINT) AS clpr, CAST(sum(mkp) AS BIGINT) AS mkp,
       CAST(sum(hipr) AS BIGINT) AS hipr, CAST(sum(lopr) AS BIGINT) AS lopr,
       CAST(sum(CAST(trPrc AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS trPrc
FROM m GROUP BY mrktCtg, basDt
"""


def latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument's most recent merged quote."""
    return latest_snapshot(merged_rows(spark, tables_dir))


LATEST_QUOTES_SQL = f"""
WITH m AS ({MERGED_ROWS_SQL})
SELECT * FROM m WHERE basDt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY itmsNm, mrktCtg ORDER BY basDt DESC) = 1
"""

SERIES_INSTRUMENT = "한누리 신주인수권"


def instrument_series(spark: SparkSession, tables_dir: str,
                      name: str = SERIES_INSTRUMENT) -> DataFrame:
    """One instrument's merged daily series across its markets, by exact name.

    The name filter is a key filter, so it is applied before the newest-row rule and
    pushed into the Parquet scans.
    """
    rows = history_and_batches(spark, tables_dir).where(F.col("itmsNm") == F.lit(name))
    return latest_per_key(rows).select(
        "basDt", "mrktCtg", "clpr", "vs", "fltRt", "mkp", "hipr", "lopr", "trqu", "trPrc")


INSTRUMENT_SERIES_SQL = f"""
WITH m AS ({MERGED_ROWS_SQL})
SELECT basDt, mrktCtg, clpr, vs, fltRt, mkp, hipr, lopr, trqu, trPrc
FROM m WHERE itmsNm = '{SERIES_INSTRUMENT}'
"""


def quote_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged quotes whose price fields contradict each other, one row per broken rule."""
    return sanity_violations(merged_rows(spark, tables_dir))


QUOTE_SANITY_SQL = f"""
WITH m AS ({MERGED_ROWS_SQL})
SELECT basDt, itmsNm, mrktCtg, 'low_above_high' AS rule FROM m WHERE lopr > hipr
UNION ALL
SELECT basDt, itmsNm, mrktCtg, 'close_outside_range' FROM m
WHERE clpr IS NOT NULL AND lopr IS NOT NULL AND hipr IS NOT NULL AND (clpr < lopr OR clpr > hipr)
UNION ALL
SELECT basDt, itmsNm, mrktCtg, 'open_outside_range' FROM m
WHERE mkp IS NOT NULL AND lopr IS NOT NULL AND hipr IS NOT NULL AND (mkp < lopr OR mkp > hipr)
UNION ALL
SELECT basDt, itmsNm, mrktCtg, 'non_positive_price' FROM m WHERE clpr <= 0
"""


def price_change_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes whose change disagrees with close minus the previous stored close."""
    return price_change_breaks(merged_rows(spark, tables_dir))


PRICE_CHANGE_CHECKS_SQL = f"""
WITH m AS ({MERGED_ROWS_SQL}),
s AS (
  SELECT itmsNm, mrktCtg, basDt, clpr, vs,
         lag(basDt) OVER w AS prev_basDt, lag(clpr) OVER w AS prev_clpr
  FROM m WHERE basDt IS NOT NULL AND itmsNm IS NOT NULL AND mrktCtg IS NOT NULL
  WINDOW w AS (PARTITION BY itmsNm, mrktCtg ORDER BY basDt))
SELECT * FROM s
WHERE prev_basDt IS NOT NULL AND clpr IS NOT NULL AND vs IS NOT NULL
  AND prev_clpr IS NOT NULL AND vs <> clpr - prev_clpr
"""


def missing_series_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business dates missing inside each instrument's merged series."""
    return series_gaps(merged_rows(spark, tables_dir))


MISSING_SERIES_DATES_SQL = f"""
WITH m AS ({MERGED_ROWS_SQL}),
s AS (SELECT itmsNm, mrktCtg, basDt FROM m
      WHERE basDt IS NOT NULL AND itmsNm IS NOT NULL AND mrktCtg IS NOT NULL),
cal AS (SELECT DISTINCT basDt FROM s),
span AS (SELECT itmsNm, mrktCtg, min(basDt) AS f, max(basDt) AS l FROM s GROUP BY ALL)
SELECT span.itmsNm, span.mrktCtg, cal.basDt
FROM span JOIN cal ON cal.basDt > span.f AND cal.basDt < span.l
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.itmsNm = span.itmsNm AND s.mrktCtg = span.mrktCtg
                  AND s.basDt = cal.basDt)
"""


def upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each batch key: new, replay, correction, or a stale version history keeps."""
    history = read_table(spark, tables_dir, "quote_history")
    batches = read_table(spark, tables_dir, "quote_batches")
    return change_report(history, batches)


UPSERT_CHANGES_SQL = f"""
WITH b AS ({latest_sql_over("SELECT * FROM quote_batches")}),
h AS ({latest_sql_over("SELECT * FROM quote_history")}),
j AS (
  SELECT b.*, h.itmsNm AS h_itmsNm, h.mrktCtg AS h_mrktCtg, h.clpr AS h_clpr, h.vs AS h_vs,
         h.fltRt AS h_fltRt, h.mkp AS h_mkp, h.hipr AS h_hipr, h.lopr AS h_lopr,
         h.trqu AS h_trqu, h.trPrc AS h_trPrc, h.lstgStCnt AS h_lstgStCnt,
         h.mrktTotAmt AS h_mrktTotAmt, h."update" AS h_update, h.modified AS h_modified,
         h.basDt AS h_basDt, h._present IS NOT NULL AS present
  FROM b LEFT JOIN (SELECT *, TRUE AS _present FROM h) h
    ON b.basDt IS NOT DISTINCT FROM h.basDt AND b.itmsNm IS NOT DISTINCT FROM h.itmsNm
   AND b.mrktCtg IS NOT DISTINCT FROM h.mrktCtg),
c AS (
  SELECT *,
    (clpr IS NOT DISTINCT FROM h_clpr AND vs IS NOT DISTINCT FROM h_vs
     AND fltRt IS NOT DISTINCT FROM h_fltRt AND mkp IS NOT DISTINCT FROM h_mkp
     AND hipr IS NOT DISTINCT FROM h_hipr AND lopr IS NOT DISTINCT FROM h_lopr
     AND trqu IS NOT DISTINCT FROM h_trqu AND trPrc IS NOT DISTINCT FROM h_trPrc
     AND lstgStCnt IS NOT DISTINCT FROM h_lstgStCnt
     AND mrktTotAmt IS NOT DISTINCT FROM h_mrktTotAmt) AS same_values,
    ("update" IS NOT DISTINCT FROM h_update AND modified IS NOT DISTINCT FROM h_modified) AS same_stamp,
    -- history wins when its preference tuple is greater, nulls lowest
    (CASE
      WHEN h_update IS DISTINCT FROM "update" THEN coalesce(h_update > "update", h_update IS NOT NULL)
      WHEN h_clpr IS DISTINCT FROM clpr THEN coalesce(h_clpr > clpr, h_clpr IS NOT NULL)
      WHEN h_vs IS DISTINCT FROM vs THEN coalesce(h_vs > vs, h_vs IS NOT NULL)
      WHEN h_fltRt IS DISTINCT FROM fltRt THEN coalesce(h_fltRt > fltRt, h_fltRt IS NOT NULL)
      WHEN h_mkp IS DISTINCT FROM mkp THEN coalesce(h_mkp > mkp, h_mkp IS NOT NULL)
      WHEN h_hipr IS DISTINCT FROM hipr THEN coalesce(h_hipr > hipr, h_hipr IS NOT NULL)
      WHEN h_lopr IS DISTINCT FROM lopr THEN coalesce(h_lopr > lopr, h_lopr IS NOT NULL)
      WHEN h_trqu IS DISTINCT FROM trqu THEN coalesce(h_trqu > trqu, h_trqu IS NOT NULL)
      WHEN h_trPrc IS DISTINCT FROM trPrc THEN coalesce(h_trPrc > trPrc, h_trPrc IS NOT NULL)
      WHEN h_lstgStCnt IS DISTINCT FROM lstgStCnt THEN coalesce(h_lstgStCnt > lstgStCnt, h_lstgStCnt IS NOT NULL)
      WHEN h_mrktTotAmt IS DISTINCT FROM mrktTotAmt THEN coalesce(h_mrktTotAmt > mrktTotAmt, h_mrktTotAmt IS NOT NULL)
      WHEN h_modified IS DISTINCT FROM modified THEN coalesce(h_modified > modified, h_modified IS NOT NULL)
      ELSE FALSE END) AS history_wins
  FROM j)
SELECT basDt, itmsNm, mrktCtg,
       CASE WHEN present IS NOT TRUE THEN 'new'
            WHEN same_values AND same_stamp THEN 'replay'
            WHEN history_wins THEN 'stale'
            WHEN same_values THEN 'replay'
            ELSE 'correction' END AS change,
       h_update AS history_update, "update" AS batch_update
FROM c
"""


# ---------------------------------------------------------------- longer horizons

def instrument_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price bars of every instrument of the merged history."""
    return monthly_bars(merged_rows(spark, tables_dir))


INSTRUMENT_MONTHS_SQL = f"""
WITH m AS ({MERGED_ROWS_SQL})
SELECT itmsNm, mrktCtg, CAST(date_trunc('month', basDt) AS DATE) AS month,
       arg_min(mkp, basDt) FILTER (WHERE mkp IS NOT NULL) AS mkp, max(hipr) AS hipr, min(lopr) AS lopr,
       arg_max(clpr, basDt) FILTER (WHERE clpr IS NOT NULL) AS clpr,
       sum(trqu) AS trqu, sum(trPrc) AS trPrc, count(*) AS n_days
FROM m WHERE basDt IS NOT NULL AND itmsNm IS NOT NULL AND mrktCtg IS NOT NULL
GROUP BY ALL
"""


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily capitalisation index of every market of the merged history."""
    return capitalisation_index(merged_rows(spark, tables_dir))


MARKET_INDEX_SQL = f"""
WITH m AS (SELECT mrktCtg, itmsNm, basDt, CAST(mrktTotAmt AS HUGEINT) AS amt FROM ({MERGED_ROWS_SQL})
           WHERE basDt IS NOT NULL AND itmsNm IS NOT NULL AND mrktCtg IS NOT NULL AND mrktTotAmt > 0),
d AS (SELECT mrktCtg, basDt, lag(basDt) OVER (PARTITION BY mrktCtg ORDER BY basDt) AS prev
      FROM (SELECT DISTINCT mrktCtg, basDt FROM m)),
g AS (SELECT d.mrktCtg, d.basDt, count(b.itmsNm) AS n_common,
             CASE WHEN count(b.itmsNm) > 0 THEN CAST(sum(a.amt) FILTER (WHERE b.itmsNm IS NOT NULL) AS DOUBLE)
                  / CAST(sum(b.amt) AS DOUBLE) ELSE 1 END AS ratio
      FROM d JOIN m a USING (mrktCtg, basDt)
      LEFT JOIN m b ON b.mrktCtg = d.mrktCtg AND b.itmsNm = a.itmsNm AND b.basDt = d.prev
      GROUP BY d.mrktCtg, d.basDt)
SELECT mrktCtg, basDt, 100 * product(ratio) OVER (PARTITION BY mrktCtg ORDER BY basDt) AS index_level, n_common
FROM g
"""


def quote_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored or waiting version of each quote with the period it was current."""
    return version_timeline(history_and_batches(spark, tables_dir))


_VALUES = "(clpr, vs, fltRt, mkp, hipr, lopr, trqu, trPrc, lstgStCnt, mrktTotAmt)"
QUOTE_VERSIONS_SQL = f"""
WITH v AS (
  SELECT * FROM (SELECT * FROM quote_history UNION ALL SELECT * FROM quote_batches) WHERE "update" IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY basDt, itmsNm, mrktCtg, "update"
    ORDER BY clpr DESC NULLS LAST, vs DESC NULLS LAST, fltRt DESC NULLS LAST, mkp DESC NULLS LAST,
             hipr DESC NULLS LAST, lopr DESC NULLS LAST, trqu DESC NULLS LAST, trPrc DESC NULLS LAST,
             lstgStCnt DESC NULLS LAST, mrktTotAmt DESC NULLS LAST, modified DESC NULLS LAST) = 1)
SELECT *, lead("update") OVER w AS valid_to,
       CASE WHEN lag("update") OVER w IS NOT NULL
            THEN CAST({_VALUES} AS VARCHAR) <> lag(CAST({_VALUES} AS VARCHAR)) OVER w END AS changed
FROM v WINDOW w AS (PARTITION BY basDt, itmsNm, mrktCtg ORDER BY "update")
"""


# ---------------------------------------------------------------- instruments

def adjusted_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes of the merged history, adjusted for splits and similar events."""
    return adjusted_closes(merged_rows(spark, tables_dir))


_PRICED = f"""SELECT * FROM ({MERGED_ROWS_SQL})
WHERE basDt IS NOT NULL AND itmsNm IS NOT NULL AND mrktCtg IS NOT NULL AND clpr > 0"""

ADJUSTED_SERIES_SQL = f"""
WITH m AS ({_PRICED}),
cal AS (SELECT basDt, lag(basDt) OVER (ORDER BY basDt) AS date_before FROM (SELECT DISTINCT basDt FROM m)),
f AS (SELECT m.*, CASE WHEN clpr - vs > 0 AND lag(basDt) OVER w = date_before
                       THEN (clpr - vs) / CAST(lag(clpr) OVER w AS DOUBLE) ELSE 1 END AS factor
      FROM m JOIN cal USING (basDt) WINDOW w AS (PARTITION BY itmsNm, mrktCtg ORDER BY basDt))
SELECT itmsNm, mrktCtg, basDt, clpr, clpr * coalesce(product(factor) OVER (
  PARTITION BY itmsNm, mrktCtg ORDER BY basDt ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adj_clpr
FROM f
"""


def instrument_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, market sensitivity and deepest fall of every instrument."""
    return risk_profile(merged_rows(spark, tables_dir))


INSTRUMENT_RISK_SQL = f"""
WITH r AS (SELECT itmsNm, mrktCtg, basDt, clpr / CAST(clpr - vs AS DOUBLE) AS ratio FROM ({_PRICED}) WHERE clpr - vs > 0),
k AS (SELECT *, ln(ratio) AS ret, avg(ln(ratio)) OVER (PARTITION BY mrktCtg, basDt) AS mkt,
             product(ratio) OVER (PARTITION BY itmsNm, mrktCtg ORDER BY basDt) AS level FROM r),
d AS (SELECT *, greatest(1, max(level) OVER (PARTITION BY itmsNm, mrktCtg ORDER BY basDt)) AS top FROM k)
SELECT itmsNm, mrktCtg, count(*) AS n_returns, stddev_samp(ret) AS volatility,
       CASE WHEN max(mkt) > min(mkt) THEN covar_samp(ret, mkt) / var_samp(mkt) END AS beta,
       max(1 - level / top) AS max_drawdown
FROM d GROUP BY itmsNm, mrktCtg
"""


def instrument_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and markets of each instrument code over landed and fetched records."""
    columns = ["srtnCd", "itmsNm", "mrktCtg", "basDt"]
    fetched = unnest_responses(read_table(spark, tables_dir, "quote_responses")).records
    return code_names(read_table(spark, tables_dir, "raw_quotes").select(*columns).unionByName(fetched.select(*columns)))


INSTRUMENT_CODES_SQL = f"""
WITH r AS (
  SELECT nullif(srtnCd, '') AS srtnCd, nullif(itmsNm, '') AS itmsNm, nullif(mrktCtg, '') AS mrktCtg,
         CASE WHEN regexp_full_match(basDt, '[0-9]{{8}}') THEN CAST(try_strptime(basDt, '%Y%m%d') AS DATE) END AS d
  FROM (SELECT srtnCd, itmsNm, mrktCtg, basDt FROM raw_quotes
        UNION ALL SELECT srtnCd, itmsNm, mrktCtg, basDt FROM ({ENVELOPE_ROWS_SQL}))),
g AS (SELECT srtnCd, itmsNm, mrktCtg, min(d) AS first_basDt, max(d) AS last_basDt, count(DISTINCT d) AS n_dates
      FROM r WHERE srtnCd IS NOT NULL AND d IS NOT NULL GROUP BY ALL)
SELECT *, last_basDt = max(last_basDt) OVER (PARTITION BY srtnCd) AS is_latest,
       count(*) OVER (PARTITION BY itmsNm, mrktCtg) AS n_codes
FROM g
"""
