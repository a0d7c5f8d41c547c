"""Exceptions that callers can act on, as opposed to internal Spark failures."""


class TermloomError(Exception):
    """Base class of the errors raised by this library."""


class OutputExistsError(TermloomError):
    """A job's output path already exists."""


class UnfinishedInputError(TermloomError):
    """A job tried to read a directory that another job has not finished writing."""


class ConcurrentWriteError(TermloomError):
    """Two jobs wrote to the same table or directory concurrently. This job's result is invalid."""


class BadLinesError(TermloomError):
    """A job in strict mode found input lines that it cannot parse."""


class MissingWeightsError(TermloomError):
    """A job in strict mode found matrix cells with no saved weight."""


class ModelTooLargeError(TermloomError):
    """A classifier was given more distinct labels than it supports."""


class NotConvergedError(TermloomError):
    """An iterative job hit its iteration limit before converging to the requested tolerance."""
