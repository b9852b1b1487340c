"""Compact ``yyyyMMdd`` date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollkit.functions._cols import as_col


def compact_date(col: Column | str) -> Column:
    """The text as a DATE when it is exactly eight digits naming a real
    calendar date (leap days only in leap years); NULL otherwise.

    Spaces, separators, seven-character texts and impossible dates such as
    ``20241340`` or ``20230229`` give NULL instead of failing the query.
    """
    c = as_col(col)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def timestamp_literal(value) -> Column:
    """A zone-less timestamp literal with the wall-clock time of ``value``.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
