"""Readers and writers for Parquet, directory trees, word lists, text output and stored tables."""
