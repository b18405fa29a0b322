"""Structured Streaming jobs: auction ingest, bid settlement, a live bid ticker."""
