"""Structured Streaming jobs: chat replies and the latest-usage table."""
