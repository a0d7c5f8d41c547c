"""Memoised functions that can be sent to tasks."""

from collections.abc import Callable, Hashable
from functools import lru_cache


class Memoized:
    """Decorates a function like ``lru_cache``.

    That would be pickled by name, and executors need not have this package. This travels with its
    code instead, and arrives with nothing remembered.
    """

    def __init__(self, function: Callable):
        self.__doc__ = function.__doc__
        self._cached = lru_cache(maxsize=1 << 13)(function)

    def __call__(self, *arguments: Hashable):
        return self._cached(*arguments)

    def __reduce__(self):
        return Memoized, (self._cached.__wrapped__,)
