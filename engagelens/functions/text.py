"""Cleaning and strict parsing of raw export text.

Raw values are text exactly as exported.  ``clean_text`` removes leading
and trailing U+0020 spaces only (tabs and no-break spaces stay) and turns
the empty string into NULL; every typed column is parsed from that cleaned
text.  Casts run under ANSI mode, so a malformed number or timestamp fails
the job instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagelens.schemas import MEASURE_TYPE


FULL_DATE = r"^\d{4}-\d{1,2}-\d{1,2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim U+0020 spaces at both ends; empty becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-space text (a tab is not blank)."""
    return clean_text(c).isNull()


def lower_clean(c: Column | str) -> Column:
    return F.lower(clean_text(c))


def upper_clean(c: Column | str) -> Column:
    return F.upper(clean_text(c))


def parse_long(c: Column | str) -> Column:
    """Whole number of the cleaned text; blank is NULL, malformed raises."""
    return clean_text(c).cast("long")


def parse_decimal(c: Column | str) -> Column:
    """Exact decimal of the cleaned text; blank is NULL, malformed raises."""
    return clean_text(c).cast(MEASURE_TYPE)


def parse_boolean(c: Column | str) -> Column:
    """Only 'true' and 'false', in any case; anything else is NULL.

    A plain cast would also accept 'yes', '1' and similar spellings.
    """
    s = lower_clean(c)
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def parse_text_timestamp(c: Column | str) -> Column:
    """Instant named by text such as '2025-03-02 10:00:00 UTC'.

    A ' UTC' suffix means +00; ISO forms with 'T'/'Z' or an offset are also
    read; text without a zone is taken in the session zone (UTC).  Text without
    a full date raises: a cast alone would complete it from today's.
    """
    s = F.replace(clean_text(c), F.lit(" UTC"), F.lit("+00"))
    return F.when(s.rlike(FULL_DATE), s).otherwise(F.concat(F.lit("no full date: "), s)).cast("timestamp")


def parse_epoch_timestamp(c: Column | str) -> Column:
    """Unix seconds, possibly fractional, to an instant kept to the microsecond.

    The text goes through an exact decimal so fractions are not distorted
    by binary floating point.
    """
    return F.timestamp_seconds(clean_text(c).cast("decimal(38,6)"))
