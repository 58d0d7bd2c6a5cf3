"""Jobs over stored API responses: health, per-date states, and the records they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse.schema import RECORD_FIELDS
from quotehouse.session import read_table
from quotehouse.sources.envelope import health_report, request_date_states, unnest_responses


def envelope_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored response: ok, empty, malformed or error, and whether it was refetched."""
    return health_report(read_table(spark, tables_dir, "quote_responses"))


def request_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested run date: loadable, empty, malformed or missing, and its records."""
    return request_date_states(read_table(spark, tables_dir, "fetch_requests"),
                               read_table(spark, tables_dir, "quote_responses"))


def envelope_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every loadable request date, fields as sent."""
    return unnest_responses(read_table(spark, tables_dir, "quote_responses")).records


# Reference SQL: classification of each stored response.
RESPONSE_KINDS_SQL = """
SELECT response_id, request_date, page_no, fetched_at,
  CASE WHEN http_status <> 200 THEN 'error'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
       WHEN json_type(body, '$.response.body.items') = 'VARCHAR'
            AND json_extract_string(body, '$.response.body.items') = '' THEN 'empty'
       WHEN json_type(body, '$.response.body.items.item') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
       WHEN json_array_length(body, '$.response.body.items.item') = 0 THEN 'empty'
       ELSE 'ok' END AS kind,
  body
FROM quote_responses
"""

ENVELOPE_HEALTH_SQL = f"""
WITH k AS ({RESPONSE_KINDS_SQL})
SELECT response_id, request_date, page_no, kind,
       CAST(CASE WHEN kind = 'ok' THEN json_array_length(body, '$.response.body.items.item') ELSE 0 END AS INTEGER) AS n_records,
       EXISTS (SELECT 1 FROM k k2 WHERE k2.request_date = k.request_date AND k2.page_no = k.page_no
               AND (k2.fetched_at > k.fetched_at
                    OR (k2.fetched_at = k.fetched_at AND k2.response_id > k.response_id))) AS superseded
FROM k
"""

COUNTED_PAGES_SQL = f"""
WITH k AS ({RESPONSE_KINDS_SQL})
SELECT * FROM k
QUALIFY row_number() OVER (PARTITION BY request_date, page_no
                           ORDER BY fetched_at DESC, response_id DESC) = 1
"""

DATE_STATES_SQL = f"""
WITH c AS ({COUNTED_PAGES_SQL})
SELECT request_date,
  CASE WHEN count(*) FILTER (WHERE kind IN ('error', 'malformed')) > 0 THEN 'malformed'
       WHEN count(*) FILTER (WHERE kind = 'ok') = 0 THEN 'empty'
       ELSE 'loadable' END AS state,
  CAST(coalesce(sum(CASE WHEN kind = 'ok' THEN json_array_length(body, '$.response.body.items.item') END), 0) AS BIGINT) AS n_records
FROM c GROUP BY request_date
"""

REQUEST_STATES_SQL = f"""
WITH s AS ({DATE_STATES_SQL}),
r AS (SELECT request_date, count(*) AS n_requests FROM fetch_requests GROUP BY request_date)
SELECT r.request_date, r.n_requests, coalesce(s.state, 'missing') AS state,
       CAST(CASE WHEN s.state = 'loadable' THEN s.n_records ELSE 0 END AS BIGINT) AS n_records
FROM r LEFT JOIN s USING (request_date)
"""

_RECORD_STRUCT = "{" + ", ".join(f'"{f}": "VARCHAR"' for f in RECORD_FIELDS) + "}"

ENVELOPE_ROWS_SQL = f"""
WITH c AS ({COUNTED_PAGES_SQL}),
s AS ({DATE_STATES_SQL}),
rec AS (
  SELECT c.request_date,
         unnest(from_json(json_extract(c.body, '$.response.body.items.item'), '[{_RECORD_STRUCT}]')) AS r
  FROM c JOIN s USING (request_date)
  WHERE s.state = 'loadable' AND c.kind = 'ok')
SELECT request_date, {", ".join(f"r.{f} AS {f}" for f in RECORD_FIELDS)} FROM rec
"""
