"""Structured Streaming jobs: ingest with cross-batch dedup, running totals, alerts, joins."""
