"""Time-step rules: map a ``timestamp_ntz`` to a one-based step number ``t``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

StepRule = Callable[[Column], Column]


def day_of_month(ts: Column) -> Column:
    """Day of month, 1..31; months fold onto each other."""
    return F.dayofmonth(ts)


def day_of_week(ts: Column) -> Column:
    """Day of week, Monday = 1 to Sunday = 7."""
    return F.weekday(ts) + F.lit(1)


def hour_of_month(ts: Column) -> Column:
    """Hour of the month, 1..744: ``(day - 1) * 24 + hour + 1``."""
    return (F.dayofmonth(ts) - F.lit(1)) * F.lit(24) + F.hour(ts) + F.lit(1)


def days_since(start: dt.date | str) -> StepRule:
    """Calendar-date steps: ``t = date - start + 1`` in days, so months stay apart."""
    start_lit = F.lit(start if isinstance(start, dt.date) else dt.date.fromisoformat(start))

    def rule(ts: Column) -> Column:
        return F.datediff(F.to_date(ts), start_lit) + F.lit(1)

    return rule
