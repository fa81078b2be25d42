"""Column expressions: text cleaning, strict parsing, calendar parts and
the engagement arithmetic.  Each function returns a ``Column`` so callers
compose them inside one projection and Spark compiles them to JVM code."""

from engagelens.functions.calendar import publish_date, weekday_name, weekday_sunday0
from engagelens.functions.metrics import (
    engagement_total,
    in_period,
    round_half_up,
    safe_ratio,
    utc_instant,
)
from engagelens.functions.text import (
    clean_text,
    is_blank,
    lower_clean,
    parse_boolean,
    parse_decimal,
    parse_epoch_timestamp,
    parse_long,
    parse_text_timestamp,
    upper_clean,
)

__all__ = [
    "clean_text", "is_blank", "lower_clean", "upper_clean", "parse_boolean",
    "parse_decimal", "parse_epoch_timestamp", "parse_long", "parse_text_timestamp",
    "publish_date", "weekday_name", "weekday_sunday0", "engagement_total",
    "in_period", "round_half_up", "safe_ratio", "utc_instant",
]
