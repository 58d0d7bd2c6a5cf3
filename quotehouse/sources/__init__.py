"""Readers and writers at the warehouse's edges: the quote API, API envelopes, CSV."""
