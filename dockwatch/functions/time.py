"""Time columns: epoch conversions and calendar attributes, all in UTC.

Poll times (``download_date``) are epoch seconds and station report times
(``last_update``) are epoch milliseconds.  Calendar attributes are derived
from the day number, not from a locale, so they are stable everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# French weekday names, Monday first: the labels the reports use by default.
WEEKDAY_NAMES_FR = ("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(_col(c))


def epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the fraction of a second."""
    return F.timestamp_millis(_col(c))


def parse_datetime(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Date-time text to a timestamp; text that does not parse gives null."""
    return F.try_to_timestamp(_col(c).cast("string"), F.lit(fmt))


def weekday_index(ts: Column | str) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def weekday_name(ts: Column | str, labels: Sequence[str] = WEEKDAY_NAMES_FR) -> Column:
    """Weekday label of a timestamp, Monday first in ``labels``."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), weekday_index(ts))


def weekday_order(label: Column | str, labels: Sequence[str] = WEEKDAY_NAMES_FR) -> Column:
    """Position 1 to 7 of a weekday label; an unknown label gives null."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), _col(label))
    return F.nullif(pos, F.lit(0)).cast("int")


def weekend_flag(ts: Column | str) -> Column:
    """1 on Saturday and Sunday, otherwise 0 (a null time gives 0)."""
    return F.when(F.weekday(_col(ts)) >= 5, 1).otherwise(0).cast("int")


def utc_day(epoch_s: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.to_date(F.timestamp_seconds(_col(epoch_s)))


def utc_hour(epoch_s: Column | str) -> Column:
    """UTC hour of day, 0 to 23, of an epoch-seconds value."""
    return F.hour(F.timestamp_seconds(_col(epoch_s))).cast("int")


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")
