"""Structured Streaming jobs that incrementally update corpus statistics as data arrives."""
