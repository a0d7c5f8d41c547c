"""Batch jobs that compose operators and write their results.

A job takes DataFrames and an output directory, and returns its main result. It fails if the
directory already exists. The main result is written at the top level, so the directory can be the
next job's input. Side outputs go in subdirectories prefixed with an underscore, which readers skip.
A ``_FINISHED`` marker file in the directory indicates that the output is complete.
"""
