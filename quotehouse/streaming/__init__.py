"""Structured Streaming versions of the loads: micro-batch upserts, ingest, totals."""
