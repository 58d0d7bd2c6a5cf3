"""quotehouse: a Spark-native warehouse of daily market quotes.

Raw API responses and CSV batches are conformed to a typed 15-column schema, totalled
per market and day, and merged into a date-partitioned Parquet history with an
idempotent newest-row-wins upsert, so that reruns and backfills never duplicate a key.
"""

__all__ = ["schema"]
