"""Engagement arithmetic with exact decimals.

Rates are computed as ``decimal(35,21)``: the numerator is cast to
``decimal(22,8)`` and the denominator to ``decimal(12,0)``, which Spark
divides with HALF_UP rounding at 21 places.  Doubles would misround values
such as 23 / 160 * 100 = 14.375 when rounded to two places.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagelens.schemas import PERIOD_END, PERIOD_START


def safe_ratio(num: Column, den: Column, multiplier: int = 1) -> Column:
    """num * multiplier / den as decimal(35,21); NULL when den is 0 or NULL."""
    scaled = (num * F.lit(multiplier)) if multiplier != 1 else num
    return F.try_divide(scaled.cast("decimal(22,8)"), den.cast("decimal(12,0)"))


def round_half_up(c: Column, places: int) -> Column:
    """Round a decimal half away from zero and widen to decimal(38, places)."""
    return F.round(c, places).cast(f"decimal(38,{places})")


def engagement_total(platform: Column, likes: Column, comments: Column, shares: Column,
                     saves_or_favorites: Column, profile_visits_or_profile_views: Column,
                     new_followers_or_follows: Column, total_interactions: Column) -> Column:
    """Engagement of one content.

    Instagram uses the reported ``total_interactions`` when present (0 is
    kept); otherwise both platforms use the six-term sum, which is NULL as a
    whole when any one term is NULL, and then fall back to 0.
    """
    six = (likes + comments + shares + saves_or_favorites
           + profile_visits_or_profile_views + new_followers_or_follows)
    return (
        F.when(platform == "instagram", F.coalesce(total_interactions, six, F.lit(0)))
        .when(platform == "tiktok", F.coalesce(six, F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
    )


def utc_instant(value: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of any zone setting."""
    aware = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = aware.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text + "+00:00").cast("timestamp")


def in_period(ts: Column, start: datetime = PERIOD_START, end: datetime = PERIOD_END) -> Column:
    """Half-open period test: start <= ts < end (NULL ts is outside)."""
    return (ts >= utc_instant(start)) & (ts < utc_instant(end))
