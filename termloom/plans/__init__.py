"""Skew-resistant, fault-tolerant query plan helpers: joins, row numbering and scratch storage."""
