"""Incremental versions of the running totals, built on Structured Streaming."""
