"""Training data preparation for language models: filtering, deduplication, formatting and packing.

This package builds on the rest of termloom, and no other termloom package depends on it. It also
requires the ``tokenizers`` and ``xxhash`` libraries.
"""
