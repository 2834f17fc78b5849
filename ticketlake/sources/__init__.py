"""Readers for the landed input: Parquet exports and CSV landing folders."""
