"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of ``timestamp_col``."""
    micros = F.unix_micros(timestamp_col)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp_col``."""
    return F.trunc(utc_date(timestamp_col), "week")
