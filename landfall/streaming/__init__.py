"""Streaming jobs: landing, streaming aggregations and the instruction listener."""
