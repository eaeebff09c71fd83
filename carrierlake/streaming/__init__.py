"""Structured Streaming jobs: change-log sync, event application and running aggregates."""
