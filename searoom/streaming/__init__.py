"""Structured Streaming jobs for the live feed. All are restartable with exactly-once semantics."""
