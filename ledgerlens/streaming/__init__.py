"""Structured Streaming jobs: incremental cleaning, merges and aggregations."""
