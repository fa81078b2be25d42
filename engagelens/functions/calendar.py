"""Calendar parts of a publish instant, in the session zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagelens.schemas import WEEKDAY_NAMES


def publish_date(ts: Column) -> Column:
    return F.to_date(ts)


def weekday_sunday0(ts: Column) -> Column:
    """Day of week with Sunday 0, Monday 1, ..., Saturday 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def weekday_name(weekday: Column) -> Column:
    """0..6 to the weekday's name; NULL stays NULL."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday + 1)
