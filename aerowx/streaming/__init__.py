"""Structured Streaming jobs: ingest, the stream-stream band join, windows, dedup and upserts."""
