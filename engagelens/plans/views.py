"""Inspection views: one building block of the models applied to the whole tables.

Each view isolates one step the models compose (a projection, a filter, a
predicate, a join, an aggregate, a ranking or a parse) so its effect on the
real data can be examined and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions import (
    calendar,
    clean_text,
    is_blank,
    lower_clean,
    parse_boolean,
    parse_decimal,
    parse_epoch_timestamp,
    parse_long,
    parse_text_timestamp,
    round_half_up,
    safe_ratio,
    upper_clean,
)
from engagelens.operators import orphans, repeated_keys, union_all, unpivot
from engagelens.plans import audit, intermediate, marts, quality
from engagelens.plans.models import Models, models_from_dir
from engagelens.plans.reports import rated_in_period
from engagelens.schemas import INSIGHT_COUNTERS, RAW_KEYS, RAW_TABLES, SENTIMENT_LABELS


def _models(spark: SparkSession, raw_dir: str) -> Models:
    from engagelens.session import configure

    configure(spark)
    return models_from_dir(spark, raw_dir)




def table_scan_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw Instagram media table as stored, every column text."""
    return _models(spark, raw_dir).raw["instagram_media"]


def conformed_content_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Both platforms projected onto the unified metric columns, before engagement."""
    m = _models(spark, raw_dir)
    return intermediate.conform_instagram(m.int_instagram_metrics).unionByName(
        intermediate.conform_tiktok(m.int_tiktok_metrics))


def rated_content_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Content mart rows that have an engagement rate."""
    return _models(spark, raw_dir).mart_content_performance.where(F.col("engagement_rate").isNotNull())


def period_content_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Content mart rows published in the reporting period (start included, end excluded)."""
    from engagelens.functions import in_period

    return _models(spark, raw_dir).mart_content_performance.where(in_period(F.col("published_at")))


def blank_key_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows whose key or parent key is blank: (table_name, column_name, value)."""
    raw = _models(spark, raw_dir).raw
    return union_all([
        raw[t].where(is_blank(c)).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                         F.col(c).alias("value"))
        for t, c in audit.BLANK_KEY_CHECKS])


def out_of_range_comments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged comments whose label is unknown or whose confidence lies outside 0..1."""
    m = _models(spark, raw_dir)
    c, s = F.col("confidence_sentiment"), F.col("sentiment")
    return m.mart_comment_sentiment.where(~s.isin(*SENTIMENT_LABELS) | (c < 0) | (c > 1))


def malformed_date_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Non-blank raw date values that do not have the expected shape."""
    raw = _models(spark, raw_dir).raw
    parts = []
    for table, column, kind in audit.DATE_CHECKS:
        c = F.col(column)
        bad = raw[table].where(~is_blank(c) & ~audit.date_is_valid(c, kind))
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                F.lit(kind).alias("kind"), c.alias("value")))
    return union_all(parts)


def sentiment_with_publish_time_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sentiment mart rows joined to their content's publish time, engagement total and reach."""
    return _models(spark, raw_dir).sentiment_with_publish_time.select(
        "platform", "content_id", "account_name", "content_format", "engagement_rate", "published_at",
        "engagement_total", "reach", "total_comments_with_sentiment", "positive_comments",
        "neutral_comments", "negative_comments", "negative_comment_rate")


def raw_orphan_comment_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw Instagram comment rows whose untrimmed post id matches no raw media id."""
    raw = _models(spark, raw_dir).raw
    child = raw["instagram_comments"].where(~is_blank("post_id"))
    return orphans(child, F.col("post_id"), raw["instagram_media"], F.col("id"))


def raw_row_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and blank-key rows per raw table."""
    raw = _models(spark, raw_dir).raw
    return union_all([
        raw[t].agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_blank(RAW_KEYS[t])).alias("blank_key_rows"))
        .select(F.lit(t).alias("table_name"), "rows", "blank_key_rows")
        for t in RAW_TABLES])


def comment_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per (platform, content_id) of the comment mart: all comments and each label's count."""
    return marts.comment_counts(_models(spark, raw_dir).mart_comment_sentiment)


def weekday_means_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unrounded mean rate per account and weekday over rated in-period content."""
    perf = _models(spark, raw_dir).mart_content_performance
    return rated_in_period(perf).groupBy("account_name", "weekday").agg(
        F.count(F.lit(1)).alias("contents"), F.avg("engagement_rate").alias("mean_rate"))


def negative_share_sums_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per account and platform: summed comment totals and negatives, and their ratio."""
    from engagelens.functions import in_period

    rows = _models(spark, raw_dir).sentiment_with_publish_time.where(
        in_period(F.col("published_at")) & (F.col("total_comments_with_sentiment") > 0))
    sums = rows.groupBy("account_name", "platform").agg(
        F.sum("total_comments_with_sentiment").cast("long").alias("total_comments"),
        F.sum("negative_comments").cast("long").alias("negative_comments"))
    return sums.withColumn("negative_comment_rate", safe_ratio(F.col("negative_comments"), F.col("total_comments")))


def repeated_raw_keys_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw key values (untrimmed, non-blank) that occur in more than one row, per table."""
    raw = _models(spark, raw_dir).raw
    return union_all([
        repeated_keys(raw[t].where(~is_blank(RAW_KEYS[t])), F.col(RAW_KEYS[t])).select(
            F.lit(t).alias("table_name"), "key", "rows")
        for t in RAW_TABLES])


def metric_values_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven checked count metrics in long form: (source, content_id, metric, value)."""
    m = _models(spark, raw_dir)
    return union_all([
        unpivot(m.get(model).select("content_id", *metrics), ["content_id"], metrics).select(
            F.lit(source).alias("source"), "content_id", "metric", F.col("value").cast("long"))
        for model, source, metrics in quality.NON_NEGATIVE_METRICS])


def cleaned_media_text_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw media text next to its cleaned and case-normalised forms."""
    raw = _models(spark, raw_dir).raw["instagram_media"]
    return raw.select(
        "id", clean_text("id").alias("clean_id"), "username", clean_text("username").alias("clean_username"),
        "content_source", lower_clean("content_source").alias("clean_content_source"),
        "media_type", upper_clean("media_type").alias("clean_media_type"),
        "media_product_type", upper_clean("media_product_type").alias("clean_media_product_type"),
        "is_comment_enabled", parse_boolean("is_comment_enabled").alias("parsed_is_comment_enabled"),
        "timestamp", parse_text_timestamp("timestamp").alias("parsed_timestamp"),
        "like_count", parse_long("like_count").alias("parsed_like_count"),
    )


def parsed_insight_counters_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw insight counters parsed as whole numbers (malformed text fails the job)."""
    raw = _models(spark, raw_dir).raw["instagram_media_insights"]
    return raw.select("id", *[parse_long(c).alias(c) for c in INSIGHT_COUNTERS])


def parsed_post_values_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw TikTok epoch times and decimals next to their parsed values."""
    raw = _models(spark, raw_dir).raw["tiktok_posts"]
    return raw.select(
        "item_id", "create_time", parse_epoch_timestamp("create_time").alias("published_at"),
        parse_decimal("average_time_watched").alias("average_time_watched"),
        parse_decimal("full_video_watched_rate").alias("full_video_watched_rate"),
        parse_decimal("video_duration").alias("video_duration"))


def calendar_parts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish date, weekday (Sunday 0) and weekday name of every content."""
    perf = _models(spark, raw_dir).mart_content_performance
    return perf.select("platform", "content_id", "published_at",
                       calendar.publish_date(F.col("published_at")).alias("publish_date"),
                       calendar.weekday_sunday0(F.col("published_at")).alias("weekday"),
                       calendar.weekday_name(calendar.weekday_sunday0(F.col("published_at"))).alias("weekday_name"))


def engagement_arithmetic_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each content's engagement total and exact rate with the display roundings."""
    perf = _models(spark, raw_dir).mart_content_performance
    return perf.select("platform", "content_id", "engagement_total", "reach", "engagement_rate",
                       round_half_up(F.col("engagement_rate"), 2).alias("engagement_rate_2dp"),
                       round_half_up(safe_ratio(F.col("engagement_total"), F.col("reach")), 4)
                       .alias("engagement_fraction_4dp"))
