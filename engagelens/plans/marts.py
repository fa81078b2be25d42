"""Mart models: the content fact table, the comment fact table and the
per-content sentiment counts.  The marts carry no period filter; reports
apply it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.functions import publish_date, safe_ratio, weekday_sunday0
from engagelens.schemas import (
    MART_CONTENT_PERFORMANCE,
    MART_CONTENT_WITH_SENTIMENT,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    STG_COMMENTS,
)


def mart_content_performance(unified: DataFrame) -> DataFrame:
    """One row per unified content, with UTC publish date and weekday (Sunday 0)."""
    return (
        unified.withColumn("publish_date", publish_date(F.col("published_at")))
        .withColumn("weekday", weekday_sunday0(F.col("published_at")))
        .select(*MART_CONTENT_PERFORMANCE)
    )


def mart_comment_sentiment(comments_unified: DataFrame) -> DataFrame:
    """One row per staged comment of either platform."""
    return comments_unified.select(*STG_COMMENTS)


def comment_counts(comments: DataFrame) -> DataFrame:
    """Per (platform, content_id): all comments and one count per label.

    Aggregated before any join, with map-side partial counts, so a viral
    post costs one row per input partition in the shuffle.  If there is a
    column ``times``, each row counts so often; -1 takes one out.
    """
    times = F.col("times") if "times" in comments.columns else F.lit(1)

    def labelled(label: str) -> Column:
        return F.sum(F.when(F.col("sentiment") == label, times).otherwise(0))

    return comments.groupBy("platform", "content_id").agg(
        F.sum(times).alias("total_comments_with_sentiment"),
        labelled(POSITIVE).alias("positive_comments"),
        labelled(NEUTRAL).alias("neutral_comments"),
        labelled(NEGATIVE).alias("negative_comments"),
    )


def content_sentiment_detail(performance: DataFrame, comments: DataFrame) -> DataFrame:
    """The sentiment mart's columns plus the content's publish time, engagement total and reach.

    Reports that filter sentiment counts by publish time read this directly
    instead of joining the sentiment mart back to the content mart.
    """
    counts = comment_counts(comments)
    joined = performance.select(
        "platform", "content_id", "account_name", "content_format", "engagement_rate", "published_at",
        "engagement_total", "reach",
    ).join(counts, ["platform", "content_id"], "left")
    count_cols = ["total_comments_with_sentiment", "positive_comments",
                  "neutral_comments", "negative_comments"]
    filled = joined.select(
        "platform", "content_id", "account_name", "content_format", "engagement_rate", "published_at",
        "engagement_total", "reach",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols],
    )
    return filled.withColumn(
        "negative_comment_rate",
        safe_ratio(F.col("negative_comments"), F.col("total_comments_with_sentiment")),
    )


def mart_content_with_sentiment(performance: DataFrame, comments: DataFrame) -> DataFrame:
    """Per content: comment totals by label and the negative share (0..1).

    Content with no comments gets zero counts and a NULL share; comments of
    unknown content do not appear.
    """
    return content_sentiment_detail(performance, comments).select(*MART_CONTENT_WITH_SENTIMENT)
