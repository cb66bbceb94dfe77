"""Structured Streaming jobs: trailing-window counts, enrichment and a live snapshot table."""
