"""Structured Streaming jobs: request scoring and incremental RFM."""
