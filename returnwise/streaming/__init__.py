"""Structured Streaming jobs: intake validation and scoring, request-log
windows, and incremental maintenance of the visits table."""
