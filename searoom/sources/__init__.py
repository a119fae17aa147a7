"""Readers for the feed: Parquet tables, raw CSV files, zip archives and partially extracted data folders."""
