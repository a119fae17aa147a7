"""Parsing and filtering of raw messages into moving-ship pings, and data quality reports."""
