"""The live export's ``position`` text, ``"lat, lng"``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_POSITION = rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*$"


def split_position(c: Column | str) -> tuple[Column, Column]:
    """Latitude and longitude from ``"48.8172253, 2.3749565"``.

    Exactly two numbers with a decimal point, one comma between them and
    optional spaces; anything else (null, empty, decimal commas, more parts)
    gives two nulls.
    """
    col = F.col(c) if isinstance(c, str) else c
    ok = col.rlike(_POSITION)
    lat = F.when(ok, F.regexp_extract(col, _POSITION, 1).cast("double"))
    lng = F.when(ok, F.regexp_extract(col, _POSITION, 2).cast("double"))
    return lat, lng
