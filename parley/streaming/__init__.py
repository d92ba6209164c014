"""Structured Streaming over arriving drop records: the report as a speed layer,
hourly city counts, late-message alerts and per-file quality tallies."""
