"""Structured Streaming jobs: intake, scoring, moving averages and index loading."""
