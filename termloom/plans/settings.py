"""Temporary overrides of the Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Apply ``settings`` to the session within the context and restore prior values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            # Do not restore a value equal to ours: it may have been another thread's override.
            elif value != str(settings[key]):
                spark.conf.set(key, value)
