"""Structured Streaming jobs that keep the stored factor tables, the raw history and fetch counts current."""
