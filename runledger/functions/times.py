"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`timestamp_diff` and `unix_micros` convert through the session time zone, so they give wrong results
across daylight saving transitions. Subtracting the timestamps directly avoids this.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def hours_interval(hours: int) -> Column:
    """Return a day-time interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def to_decimal_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, as a decimal that can be summed without rounding error."""
    return interval.cast("decimal(20, 6)")


def to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, as a double."""
    return to_decimal_seconds(interval).cast("double")


def to_hours(interval: Column) -> Column:
    """Convert an interval to hours, as a double."""
    return to_seconds(interval) / SECONDS_PER_HOUR


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01, without time zone conversion."""
    since_epoch = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return (to_decimal_seconds(since_epoch) * 1_000_000).cast("bigint")
