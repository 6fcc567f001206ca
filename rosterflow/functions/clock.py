"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``timestamp_diff`` use the session time zone and give incorrect results around daylight saving
transitions. Interval arithmetic is not affected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round the timestamp down to the start of its clock-aligned window of ``minutes`` minutes."""
    origin = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    elapsed_minutes = (timestamp - origin).cast("interval minute").cast("bigint")
    return origin + (elapsed_minutes - elapsed_minutes % minutes).cast(
        "interval minute"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps as an exact decimal."""
    return (end - start).cast("decimal(19,6)")
