"""Numbers written with a decimal comma, as in the station registry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_comma(c: Column | str, decimal: str = ",") -> Column:
    """Text such as ``48,857361`` to a double; text that is not a number is null.

    Surrounding spaces are ignored.  With ``decimal='.'`` the text is read as
    an ordinary number.
    """
    col = F.col(c) if isinstance(c, str) else c
    txt = F.trim(col.cast("string"))
    if decimal != ".":
        txt = F.replace(txt, F.lit(decimal), F.lit("."))
    ok = txt.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, txt.try_cast("double"))
