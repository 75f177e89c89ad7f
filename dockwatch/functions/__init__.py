"""Column expressions used across the analyses."""

from dockwatch.functions.numbers import decimal_comma
from dockwatch.functions.position import split_position
from dockwatch.functions.time import (
    WEEKDAY_NAMES_FR,
    epoch_millis,
    epoch_seconds,
    month_start,
    parse_datetime,
    utc_day,
    utc_hour,
    weekday_index,
    weekday_name,
    weekday_order,
    weekend_flag,
)

__all__ = [
    "WEEKDAY_NAMES_FR",
    "decimal_comma",
    "epoch_millis",
    "epoch_seconds",
    "month_start",
    "parse_datetime",
    "split_position",
    "utc_day",
    "utc_hour",
    "weekday_index",
    "weekday_name",
    "weekday_order",
    "weekend_flag",
]
