"""Integer time arithmetic on epoch values, safe at the BIGINT edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(value: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``value``; NULL if it leaves BIGINT."""
    return F.try_subtract(value, F.pmod(value, F.lit(step).cast("bigint")))


def epoch_seconds_floor(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp as BIGINT, rounded down."""
    micros = F.unix_micros(ts)
    return (floor_to(micros, 1_000_000) / 1_000_000).cast("bigint")


def epoch_millis_floor(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp as BIGINT, rounded down."""
    micros = F.unix_micros(ts)
    return (floor_to(micros, 1_000) / 1_000).cast("bigint")


def millis_event_time(millis: Column) -> Column:
    """Epoch milliseconds to a UTC instant; NULL outside years 0001 to 9999."""
    lo, hi = -62135596800 * 1000, 253402300799 * 1000 + 999
    return F.when((millis >= lo) & (millis <= hi), F.timestamp_millis(millis))
