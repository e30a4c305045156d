"""Calendar-month keys and bounds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(col: Column | str) -> Column:
    """The ``yyyy-MM`` month of a date; NULL for a NULL date."""
    return F.date_format(col, "yyyy-MM")


def month_start(month: str) -> _dt.date:
    """First day of a ``yyyy-MM`` month."""
    year, mon = month.split("-")
    return _dt.date(int(year), int(mon), 1)


def next_month_start(month: str) -> _dt.date:
    """First day of the month after a ``yyyy-MM`` month."""
    start = month_start(month)
    return _dt.date(start.year + start.month // 12, start.month % 12 + 1, 1)
