"""Command-line interface: ``termloom <command> <input> <output> [options]``."""
