"""Structured Streaming jobs: near-real-time ingest and continuously
maintained bronze, gold and hourly statistics."""
