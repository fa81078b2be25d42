"""Analytical views over the marts, beyond the five headline reports.

Comment-heavy views aggregate comments per content before joining the
content mart, so a viral post reaches the join as one row; where a
per-comment join cannot be avoided (post-age buckets) the skew is left to
adaptive execution, which splits oversized join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.functions import clean_text, in_period, round_half_up, safe_ratio, utc_instant
from engagelens.operators import top_k
from engagelens.plans.models import Models
from engagelens.plans.reports import rated_in_period
from engagelens.schemas import NEGATIVE, NEUTRAL, PERIOD_END, PERIOD_START, POSITIVE, RAW_KEYS, RAW_TABLES


def _published(performance: DataFrame) -> DataFrame:
    return performance.select("platform", "content_id", "account_name", "published_at")


def account_platform_summary(detail: DataFrame) -> DataFrame:
    """Per account and platform in the period: volume, engagement, rate and negative share.

    ``detail`` is the sentiment mart joined to the content mart on (platform,
    content_id), carrying publish time, engagement total and reach.
    """
    joined = detail.where(in_period(F.col("published_at")))
    sums = joined.groupBy("account_name", "platform").agg(
        F.count(F.lit(1)).alias("contents"),
        F.coalesce(F.sum("engagement_total"), F.lit(0)).cast("long").alias("engagement_total"),
        F.coalesce(F.sum("reach"), F.lit(0)).cast("long").alias("reach"),
        F.avg("engagement_rate").alias("mean_rate"),
        F.sum("total_comments_with_sentiment").cast("long").alias("total_comments"),
        F.sum("negative_comments").cast("long").alias("negative_comments"),
    )
    return sums.select(
        "account_name", "platform", "contents", "engagement_total", "reach",
        round_half_up(F.col("mean_rate"), 2).alias("avg_engagement_rate"),
        "total_comments", "negative_comments",
        round_half_up(safe_ratio(F.col("negative_comments"), F.col("total_comments")), 4)
        .alias("negative_comment_rate"),
    )


def monthly_engagement_by_account(performance: DataFrame) -> DataFrame:
    """Monthly trend per account and platform over all published content."""
    dated = performance.where(F.col("published_at").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("published_at"), "month"))
    return dated.groupBy("account_name", "platform", "month").agg(
        F.count(F.lit(1)).alias("contents"),
        F.sum("engagement_total").cast("long").alias("engagement_total"),
        F.count("engagement_rate").alias("rated_contents"),
        round_half_up(F.avg("engagement_rate"), 2).alias("avg_engagement_rate"),
    )


def weekday_hour_engagement(performance: DataFrame) -> DataFrame:
    """Mean rate per account, weekday and UTC publishing hour in the period."""
    rated = rated_in_period(performance).withColumn("hour", F.hour("published_at").cast("int"))
    return rated.groupBy("account_name", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("contents"),
        round_half_up(F.avg("engagement_rate"), 2).alias("avg_engagement_rate"),
    )


def _label_counts(prefix: str = "") -> list:
    s = F.col("sentiment")
    return [
        F.count_if(s == POSITIVE).alias(f"{prefix}positive"),
        F.count_if(s == NEUTRAL).alias(f"{prefix}neutral"),
        F.count_if(s == NEGATIVE).alias(f"{prefix}negative"),
    ]


def daily_comment_sentiment(comments: DataFrame) -> DataFrame:
    """Daily comment counts by label per platform (UTC day of the comment)."""
    dated = comments.where(F.col("comment_timestamp").isNotNull()).withColumn(
        "day", F.to_date("comment_timestamp"))
    counts = dated.groupBy("platform", "day").agg(F.count(F.lit(1)).alias("comments"), *_label_counts())
    return counts.withColumn(
        "other", F.col("comments") - F.col("positive") - F.col("neutral") - F.col("negative"))


def first_comment_delay(performance: DataFrame, comments: DataFrame) -> DataFrame:
    """Per content with comments: comment count, first comment time and delay in seconds."""
    per_content = comments.groupBy("platform", "content_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.min("comment_timestamp").alias("first_comment_at"),
    )
    joined = _published(performance).join(per_content, ["platform", "content_id"], "inner")
    delay = F.expr("(unix_micros(first_comment_at) - unix_micros(published_at)) div 1000000")
    return joined.select(
        "platform", "content_id", "account_name", "published_at", "comments", "first_comment_at",
        delay.cast("long").alias("delay_seconds"),
    )


def comment_volume_by_post_age(performance: DataFrame, comments: DataFrame, cap_days: int = 31) -> DataFrame:
    """Comments per platform by whole days since publishing; ages from ``cap_days`` pooled."""
    posts = performance.where(F.col("published_at").isNotNull()).select(
        "platform", "content_id", "published_at")
    timed = comments.where(F.col("comment_timestamp").isNotNull()).groupBy(
        "platform", "content_id", "comment_timestamp").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(F.col("sentiment") == NEGATIVE).alias("negative"))
    joined = timed.join(posts, ["platform", "content_id"], "inner")
    micros = "(unix_micros(comment_timestamp) - unix_micros(published_at))"
    day = "86400000000"
    age = F.expr(f"({micros} - pmod({micros}, {day})) div {day}").cast("int")
    return joined.withColumn("age_days", F.least(age, F.lit(cap_days))).groupBy("platform", "age_days").agg(
        F.sum("comments").alias("comments"), F.sum("negative").alias("negative"))


def comments_outside_period(performance: DataFrame, comments: DataFrame) -> DataFrame:
    """Per account and platform: comments on in-period content, by when they were posted."""
    ts = F.col("comment_timestamp")
    start, end = utc_instant(PERIOD_START), utc_instant(PERIOD_END)
    per_content = comments.groupBy("platform", "content_id").agg(
        F.count_if(ts < start).alias("before"),
        F.count_if((ts >= start) & (ts < end)).alias("inside"),
        F.count_if(ts >= end).alias("after"),
        F.count_if(ts.isNull()).alias("no_time"),
    )
    content = _published(performance).where(in_period(F.col("published_at")))
    joined = content.join(per_content, ["platform", "content_id"], "inner")
    return joined.groupBy("account_name", "platform").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("before", "inside", "after", "no_time")])


def story_vs_feed_engagement(performance: DataFrame, media: DataFrame) -> DataFrame:
    """Per Instagram account and content source: mean rate of stories against feed media."""
    sources = media.select("content_id", "content_source")
    insta = performance.where((F.col("platform") == "instagram") & in_period(F.col("published_at")))
    joined = insta.join(sources, "content_id", "left")
    return joined.groupBy("account_name", "content_source").agg(
        F.count(F.lit(1)).alias("contents"),
        F.count("engagement_rate").alias("rated_contents"),
        round_half_up(F.avg("engagement_rate"), 2).alias("avg_engagement_rate"),
    )


def top_negative_content(sentiment: DataFrame, performance: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The k contents of the period with the most negative comments.

    As in the negative-platform report, ``sentiment`` rows either carry
    ``published_at`` or get it from ``performance``.
    """
    if performance is not None:
        dated = performance.select("platform", "content_id", "published_at")
        sentiment = sentiment.join(dated, ["platform", "content_id"], "inner")
    joined = sentiment.where(
        in_period(F.col("published_at")) & (F.col("negative_comments") > 0))
    order = [F.col("negative_comments").desc(), F.col("total_comments_with_sentiment").desc(),
             F.col("platform").asc(), F.col("content_id").asc()]
    return top_k(joined, order, k).select(
        "platform", "content_id", "account_name",
        F.col("total_comments_with_sentiment").alias("total_comments"),
        "negative_comments",
        round_half_up(F.col("negative_comment_rate"), 4).alias("negative_comment_rate"),
    )


def confidence_by_label(comments: DataFrame) -> DataFrame:
    """Confidence profile per platform and staged label."""
    c = F.col("confidence_sentiment")
    return comments.groupBy("platform", "sentiment").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(c).alias("with_confidence"),
        F.min(c).alias("min_confidence"),
        F.max(c).alias("max_confidence"),
        F.avg(c).cast("double").alias("avg_confidence"),
    )


CONTENT_METRICS = ("likes", "comments", "shares", "reach", "views", "engagement_total")


def unpivot_content_metrics(performance: DataFrame) -> DataFrame:
    """One row per content and metric, NULL values kept."""
    return performance.unpivot(["platform", "content_id"], list(CONTENT_METRICS), "metric", "value").select(
        "platform", "content_id", "metric", F.col("value").cast("long"))


def engagement_fallback_profile(unified: DataFrame, media: DataFrame) -> DataFrame:
    """How engagement totals were formed, per platform, content source and branch."""
    sources = media.select("platform", "content_id", "content_source")
    joined = unified.join(sources, ["platform", "content_id"], "left")
    terms = ["likes", "comments", "shares", "saves_or_favorites",
             "profile_visits_or_profile_views", "new_followers_or_follows"]
    all_terms = F.lit(True)
    for t in terms:
        all_terms = all_terms & F.col(t).isNotNull()
    branch = (F.when((F.col("platform") == "instagram") & F.col("total_interactions").isNotNull(), "reported")
              .when(all_terms, "sum").otherwise("zero"))
    return joined.withColumn("branch", branch).groupBy("platform", "content_source", "branch").agg(
        F.count(F.lit(1)).alias("contents"),
        F.sum("engagement_total").cast("long").alias("engagement_total"),
    )


def media_without_insights(media: DataFrame, insights: DataFrame) -> DataFrame:
    """Staged media with no staged insight row (their reach and rate are NULL)."""
    return media.join(insights.select("content_id"), "content_id", "left_anti").select(
        "content_id", "account_name", "published_at", "content_source", "content_format")


def account_platform_pivot(performance: DataFrame) -> DataFrame:
    """Per account: Instagram and TikTok content counts and mean rates side by side."""
    content = performance.where(in_period(F.col("published_at")))
    p, rate = F.col("platform"), F.col("engagement_rate")
    return content.groupBy("account_name").agg(
        F.count_if(p == "instagram").alias("instagram_contents"),
        F.count_if(p == "tiktok").alias("tiktok_contents"),
        round_half_up(F.avg(F.when(p == "instagram", rate)), 2).alias("instagram_avg_rate"),
        round_half_up(F.avg(F.when(p == "tiktok", rate)), 2).alias("tiktok_avg_rate"),
    )


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's values, NULLs included: equal rows, equal digests.

    Tables loaded with lineage already carry it as ``_row_id``.
    """
    from engagelens.schemas import LINEAGE_COLUMNS, ROW_ID

    if ROW_ID in df.columns:
        return F.col(ROW_ID)
    data = [F.col(f"`{c}`") for c in df.columns if c not in LINEAGE_COLUMNS]
    return F.sha2(F.to_json(F.struct(*data), {"ignoreNullFields": "false"}), 256)


def raw_duplicate_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, blank keys, exact duplicate rows and keys with several versions.

    Rows are identified by their SHA-256 digest, so the shuffle carries the
    key and a 64-character digest rather than whole rows with long captions.
    Exact copies collapse in a partial aggregate first, so a row repeated a
    million times costs one row per input partition in the shuffle.
    """
    parts = []
    for name in RAW_TABLES:
        if name not in raw:
            continue
        df = raw[name]
        keyed = df.select(clean_text(F.col(RAW_KEYS[name])).alias("__k"), row_digest(df).alias("__row"))
        copies = keyed.groupBy("__k", "__row").agg(F.count(F.lit(1)).alias("__n"))
        per_key = copies.groupBy("__k").agg(
            F.count(F.lit(1)).alias("__versions"), F.sum("__n").alias("__rows"))
        k = F.col("__k")
        stats = per_key.agg(
            F.sum("__rows").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(k.isNull(), F.col("__rows"))), F.lit(0)).cast("long").alias("blank_keys"),
            F.sum("__versions").cast("long").alias("distinct_rows"),
            F.count(k).alias("distinct_keys"),
            F.count_if(k.isNotNull() & (F.col("__versions") >= 2)).alias("versioned_keys"),
        )
        parts.append(stats.select(
            F.lit(name).alias("table_name"), "rows", "blank_keys", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            "distinct_keys", "versioned_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_comment_rows(comments: DataFrame, performance: DataFrame) -> DataFrame:
    """Staged comments whose (platform, content_id) has no content; NULL ids included."""
    keys = performance.select("platform", "content_id")
    cond = (comments["platform"] == keys["platform"]) & (comments["content_id"] == keys["content_id"])
    return comments.join(keys, cond, "left_anti").select(
        "platform", "comment_id", "content_id", "comment_timestamp", "sentiment")


def _models(spark, raw_dir: str) -> Models:
    from engagelens.plans.models import models_from_dir
    from engagelens.session import configure

    configure(spark)
    return models_from_dir(spark, raw_dir)


def account_platform_summary_job(spark, raw_dir: str) -> DataFrame:
    return account_platform_summary(_models(spark, raw_dir).sentiment_with_publish_time)


def monthly_engagement_by_account_job(spark, raw_dir: str) -> DataFrame:
    return monthly_engagement_by_account(_models(spark, raw_dir).mart_content_performance)


def weekday_hour_engagement_job(spark, raw_dir: str) -> DataFrame:
    return weekday_hour_engagement(_models(spark, raw_dir).mart_content_performance)


def daily_comment_sentiment_job(spark, raw_dir: str) -> DataFrame:
    return daily_comment_sentiment(_models(spark, raw_dir).mart_comment_sentiment)


def first_comment_delay_job(spark, raw_dir: str) -> DataFrame:
    m = _models(spark, raw_dir)
    return first_comment_delay(m.mart_content_performance, m.mart_comment_sentiment)


def comment_volume_by_post_age_job(spark, raw_dir: str) -> DataFrame:
    m = _models(spark, raw_dir)
    return comment_volume_by_post_age(m.mart_content_performance, m.mart_comment_sentiment)


def comments_outside_period_job(spark, raw_dir: str) -> DataFrame:
    m = _models(spark, raw_dir)
    return comments_outside_period(m.mart_content_performance, m.mart_comment_sentiment)


def story_vs_feed_engagement_job(spark, raw_dir: str) -> DataFrame:
    m = _models(spark, raw_dir)
    return story_vs_feed_engagement(m.mart_content_performance, m.stg_instagram_media)


def top_negative_content_job(spark, raw_dir: str) -> DataFrame:
    return top_negative_content(_models(spark, raw_dir).sentiment_with_publish_time)


def confidence_by_label_job(spark, raw_dir: str) -> DataFrame:
    return confidence_by_label(_models(spark, raw_dir).mart_comment_sentiment)


def unpivot_content_metrics_job(spark, raw_dir: str) -> DataFrame:
    return unpivot_content_metrics(_models(spark, raw_dir).mart_content_performance)


def engagement_fallback_profile_job(spark, raw_dir: str) -> DataFrame:
    m = _models(spark, raw_dir)
    return engagement_fallback_profile(m.int_content_unified, m.stg_instagram_media)


def media_without_insights_job(spark, raw_dir: str) -> DataFrame:
    m = _models(spark, raw_dir)
    return media_without_insights(m.stg_instagram_media, m.stg_instagram_insights)


def account_platform_pivot_job(spark, raw_dir: str) -> DataFrame:
    return account_platform_pivot(_models(spark, raw_dir).mart_content_performance)


def raw_duplicate_profile_job(spark, raw_dir: str) -> DataFrame:
    return raw_duplicate_profile(_models(spark, raw_dir).raw)


def orphan_comment_rows_job(spark, raw_dir: str) -> DataFrame:
    m = _models(spark, raw_dir)
    return orphan_comment_rows(m.mart_comment_sentiment, m.mart_content_performance)
