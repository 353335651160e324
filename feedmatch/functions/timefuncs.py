"""Time columns: epoch seconds, export stamps, ISO strings and hour buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EDIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
STAMP_FORMAT = "yyyyMMddHHmmss"
#: Epoch seconds of the years 1 to 9999; anything beyond is no time but a fault of the sender.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_format(seconds: Column) -> Column:
    """Epoch seconds as a UTC ``yyyy-MM-dd HH:mm:ss`` string; a missing value counts as 0."""
    return F.date_format(epoch_to_timestamp(F.coalesce(seconds, F.lit(0))), EDIT_TIME_FORMAT)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; NULL, and seconds outside of the years 1 to 9999, give NULL."""
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def stamp_to_timestamp(stamp: Column) -> Column:
    """A 14-digit ``yyyyMMddHHmmss`` UTC stamp as a timestamp, else NULL."""
    return F.when(stamp.rlike(r"^[0-9]{14}$"),
                  F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)))


def iso_to_timestamp(text: Column) -> Column:
    """An ISO-8601 string such as ``2024-06-01T04:02:12Z`` as a timestamp, else NULL."""
    return F.try_to_timestamp(text)


def time_bucket(ts: Column, unit: str = "hour") -> Column:
    """Floor a timestamp to the start of its tumbling ``unit`` window."""
    return F.date_trunc(unit, ts)


def latency_ms(received: Column, seconds: Column) -> Column:
    """Milliseconds from a change (epoch seconds, however far off) to its capture, as a double."""
    exact = F.unix_millis(received) - seconds * 1000
    return F.when(seconds.between(-10**14, 10**14), exact.cast("double")).otherwise(
        F.unix_millis(received) - seconds.cast("double") * 1000)
