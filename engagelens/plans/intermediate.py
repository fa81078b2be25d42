"""Intermediate models: platform metrics joined and unified.

``int_content_unified`` maps both platforms to one schema and computes the
engagement total and rate.  Instagram ``shares`` is always 0 and Instagram
``likes``/``comments`` come from insights likes and media comments_count
respectively: these choices define the published engagement figures and
are kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions import engagement_total, safe_ratio
from engagelens.schemas import (
    INSIGHT_COUNTERS,
    INT_CONTENT_UNIFIED,
    INT_INSTAGRAM_METRICS,
    MEASURE_TYPE,
    STG_COMMENTS,
    STG_TIKTOK_POSTS,
)


def int_instagram_metrics(media: DataFrame, insights: DataFrame) -> DataFrame:
    """Each staged media row with its insight counters; media without insights kept.

    Both inputs are one row per content_id and come out of an aggregate on
    that key, so the join reuses their hash partitioning.
    """
    counters = insights.select("content_id", *INSIGHT_COUNTERS)
    return media.join(counters, "content_id", "left").select(*INT_INSTAGRAM_METRICS)


def int_tiktok_metrics(posts: DataFrame) -> DataFrame:
    return posts.select(*STG_TIKTOK_POSTS)


def conform_instagram(m: DataFrame) -> DataFrame:
    return m.select(
        "platform", "content_id", "account_name", "published_at", "content_format",
        F.col("likes"),
        F.col("comments_count").alias("comments"),
        F.lit(0).cast("long").alias("shares"),
        F.col("views"),
        F.col("reach"),
        F.col("saved").alias("saves_or_favorites"),
        F.col("profile_visits").alias("profile_visits_or_profile_views"),
        F.col("follows").alias("new_followers_or_follows"),
        F.col("total_interactions"),
        F.lit(None).cast(MEASURE_TYPE).alias("video_duration"),
    )


def conform_tiktok(t: DataFrame) -> DataFrame:
    return t.select(
        "platform", "content_id", "account_name", "published_at", "content_format",
        F.col("likes"),
        F.col("comments"),
        F.col("shares"),
        F.col("video_views").alias("views"),
        F.col("reach"),
        F.col("favorites").alias("saves_or_favorites"),
        F.col("profile_views").alias("profile_visits_or_profile_views"),
        F.col("new_followers").alias("new_followers_or_follows"),
        F.lit(None).cast("long").alias("total_interactions"),
        F.col("video_duration"),
    )


def int_content_unified(instagram_metrics: DataFrame, tiktok_metrics: DataFrame) -> DataFrame:
    """Both platforms in one schema, with engagement_total and engagement_rate.

    engagement_rate = engagement_total * 100 / reach, exact to 21 places,
    NULL when reach is 0 or NULL; uncapped, negatives possible.
    """
    unified = conform_instagram(instagram_metrics).unionByName(conform_tiktok(tiktok_metrics))
    total = engagement_total(
        F.col("platform"), F.col("likes"), F.col("comments"), F.col("shares"),
        F.col("saves_or_favorites"), F.col("profile_visits_or_profile_views"),
        F.col("new_followers_or_follows"), F.col("total_interactions"),
    )
    return (
        unified.withColumn("engagement_total", total)
        .withColumn("engagement_rate", safe_ratio(F.col("engagement_total"), F.col("reach"), 100))
        .select(*INT_CONTENT_UNIFIED)
    )


def int_comments_unified(instagram_comments: DataFrame, tiktok_comments: DataFrame) -> DataFrame:
    """Both staged comment tables stacked; no cross-platform deduplication."""
    return instagram_comments.select(*STG_COMMENTS).unionByName(tiktok_comments.select(*STG_COMMENTS))
