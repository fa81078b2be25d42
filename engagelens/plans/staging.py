"""Staging models: typed, cleaned, one row per key.

Each model trims U+0020 spaces from every raw value, turns empty text into
NULL, drops rows with a blank key and keeps one row per key.  Among rows
sharing a key the greatest raw row wins, comparing raw values column by
column in table order (NULL lowest, binary text order); comment models
first prefer the latest comment time.  When raw tables carry a load id,
a later load wins before the raw values are compared.  Parsing uses ANSI
casts and covers every row with a key, so a malformed number fails the job
even in a row that another version replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.functions import (
    clean_text,
    lower_clean,
    parse_boolean,
    parse_decimal,
    parse_epoch_timestamp,
    parse_long,
    parse_text_timestamp,
    upper_clean,
)
from engagelens.operators import greatest_per_key
from engagelens.schemas import (
    INSIGHT_COUNTERS,
    LINEAGE_COLUMNS,
    LOAD_ID,
    STG_COMMENTS,
    STG_INSTAGRAM_INSIGHTS,
    STG_INSTAGRAM_MEDIA,
    STG_TIKTOK_POSTS,
    TIKTOK_CLICK_COLUMNS,
    TIKTOK_DECIMAL_COLUMNS,
    TIKTOK_LONG_COLUMNS,
)


def _data_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in LINEAGE_COLUMNS]


def _parses(parsed: dict[Callable[[Column], Column], Sequence[str]]) -> Column:
    """True for every row, unless a value is malformed: then parsing raises.

    The explicit trim keeps these expressions apart from the staged columns.  Spark
    would otherwise infer a constraint for each combination of the two forms.
    """
    values = [parse(F.trim(F.col(name), F.lit(" "))) for parse, names in parsed.items() for name in names]
    return F.xxhash64(*values) >= F.lit(-(2**63))


def _latest(raw: DataFrame, key: Column, parsed: dict[Callable[[Column], Column], Sequence[str]],
            order: list[Column] | None = None) -> DataFrame:
    """Winning raw row per clean key, with the load id ranked after ``order``.

    ``parsed`` names the columns each parser must accept in every keyed row.
    """
    raw = raw.where(key.isNull() | _parses(parsed))
    order = list(order or [])
    columns = _data_columns(raw)
    if LOAD_ID in raw.columns:
        order.append(F.col(LOAD_ID))
        columns.append(LOAD_ID)
    return greatest_per_key(raw, key, "__content_key", order, columns)


def _with_load_id(out: DataFrame, names: tuple[str, ...], keep: bool) -> DataFrame:
    if keep:
        return out.select(*names, LOAD_ID)
    return out.select(*names)


def stg_instagram_media(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Staged media; ``also`` names raw columns of the winning row to return as they are."""
    w = _latest(raw, clean_text("id"), {
        parse_text_timestamp: ["timestamp"], parse_long: ["like_count", "comments_count"]})
    out = w.select(
        F.lit("instagram").alias("platform"),
        F.col("__content_key").alias("content_id"),
        clean_text("username").alias("account_name"),
        parse_text_timestamp("timestamp").alias("published_at"),
        lower_clean("content_source").alias("content_source"),
        upper_clean("media_type").alias("media_type"),
        upper_clean("media_product_type").alias("content_format"),
        parse_long("like_count").alias("like_count"),
        parse_long("comments_count").alias("comments_count"),
        parse_boolean("is_comment_enabled").alias("is_comment_enabled"),
        *also,
    )
    return out.select(*STG_INSTAGRAM_MEDIA, *also)


def stg_instagram_insights(raw: DataFrame) -> DataFrame:
    w = _latest(raw, clean_text("id"), {parse_long: INSIGHT_COUNTERS})
    out = w.select(
        F.lit("instagram").alias("platform"),
        F.col("__content_key").alias("content_id"),
        lower_clean("content_source").alias("content_source"),
        *[parse_long(c).alias(c) for c in INSIGHT_COUNTERS],
    )
    return out.select(*STG_INSTAGRAM_INSIGHTS)


def stg_tiktok_posts(raw: DataFrame, keep_load_id: bool = False) -> DataFrame:
    """Staged posts; ``keep_load_id`` also returns the winning row's load id."""
    counts = TIKTOK_LONG_COLUMNS + TIKTOK_CLICK_COLUMNS
    w = _latest(raw, clean_text("item_id"), {
        parse_epoch_timestamp: ["create_time"], parse_long: counts, parse_decimal: TIKTOK_DECIMAL_COLUMNS})
    out = w.select(
        F.lit("tiktok").alias("platform"),
        F.col("__content_key").alias("content_id"),
        clean_text("business_username").alias("account_name"),
        parse_epoch_timestamp("create_time").alias("published_at"),
        F.lit("VIDEO").alias("content_format"),
        *[parse_long(c).alias(c) for c in counts],
        *[parse_decimal(c).alias(c) for c in TIKTOK_DECIMAL_COLUMNS],
        *([F.col(LOAD_ID)] if keep_load_id else []),
    )
    return _with_load_id(out, STG_TIKTOK_POSTS, keep_load_id)


def stg_comments(raw: DataFrame, platform: str, keep_load_id: bool = False) -> DataFrame:
    """Latest version of each comment: latest time (NULL earliest), then raw row.

    ``social_media`` is ignored; the platform is the table's.  Orphan
    comments, unknown labels and out-of-range confidences are kept.
    """
    time = parse_text_timestamp("comment_timestamp").alias("comment_timestamp")
    w = _latest(raw, clean_text("comment_id"), {parse_decimal: ["confidence_sentiment"]}, [time])
    out = w.select(
        F.lit(platform).alias("platform"),
        clean_text("post_id").alias("content_id"),
        F.col("__content_key").alias("comment_id"),
        time,
        lower_clean("predicted_sentiment").alias("sentiment"),
        parse_decimal("confidence_sentiment").alias("confidence_sentiment"),
        *([F.col(LOAD_ID)] if keep_load_id else []),
    )
    return _with_load_id(out, STG_COMMENTS, keep_load_id)


def stg_instagram_comments(raw: DataFrame) -> DataFrame:
    return stg_comments(raw, "instagram")


def stg_tiktok_comments(raw: DataFrame) -> DataFrame:
    return stg_comments(raw, "tiktok")
