"""Approximate and heavy-hitter views for distribution charts at scale.

Quantiles use Spark's mergeable percentile sketch, distinct counts use
HyperLogLog++, both combined partially before the shuffle, so a hot
account or day costs one sketch per input partition.  Heavy hitters are
counted exactly with map-side partial counts: the shuffle carries one row
per post and partition, far less than the comment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions import clean_text, parse_text_timestamp
from engagelens.plans.models import Models
from engagelens.plans.reports import rated_in_period


QUANTILE_POINTS = 200


def approx_engagement_quantiles(performance: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per account: exact content count and approximate median and 90th percentile.

    Each value returned is a rate that some content of the account has.  One sketch per
    account is read at evenly spaced points, and the point nearest the middle of the wanted
    rank is taken, which is right for a few contents as for many.
    """
    points = [i / QUANTILE_POINTS for i in range(QUANTILE_POINTS + 1)]
    groups = rated_in_period(performance).groupBy("account_name").agg(
        F.count(F.lit(1)).alias("contents"),
        F.percentile_approx(F.col("engagement_rate").cast("double"), points, accuracy).alias("rates"))

    def nearest(q: float):
        rank = F.greatest(F.lit(1), F.round(F.col("contents") * F.lit(q)))
        return F.element_at("rates", F.round((rank - 0.5) / F.col("contents") * QUANTILE_POINTS).cast("int") + 1)

    return groups.select("account_name", "contents", nearest(0.5).alias("p50"), nearest(0.9).alias("p90"))


def _raw_comments(raw: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for platform, table in (("instagram", "instagram_comments"), ("tiktok", "tiktok_comments")):
        parts.append(raw[table].select(
            F.lit(platform).alias("platform"),
            clean_text("comment_id").alias("comment_id"),
            clean_text("comment_timestamp").alias("comment_time"),
            clean_text("post_id").alias("post_id"),
        ))
    return parts[0].unionByName(parts[1])


def approx_distinct_comments_per_day(raw: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct comment ids per platform and UTC day, before deduplication."""
    rows = _raw_comments(raw).where(F.col("comment_id").isNotNull() & F.col("comment_time").isNotNull())
    dated = rows.withColumn("day", F.to_date(parse_text_timestamp(F.col("comment_time"))))
    return dated.groupBy("platform", "day").agg(
        F.approx_count_distinct("comment_id", rsd).alias("distinct_comments"))


def approx_top_commented_posts(raw: dict[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Posts holding at least ``min_share`` of a platform's raw comment rows."""
    rows = _raw_comments(raw).where(F.col("post_id").isNotNull())
    per_post = rows.groupBy("platform", "post_id").agg(F.count(F.lit(1)).alias("comment_rows"))
    totals = per_post.groupBy("platform").agg(F.sum("comment_rows").alias("__n"))
    shares = per_post.join(totals, "platform").withColumn(
        "share_estimate", F.col("comment_rows") / F.col("__n"))
    return shares.where(F.col("share_estimate") >= min_share).select(
        "platform", "post_id", "comment_rows", "share_estimate")


def _models(spark, raw_dir: str) -> Models:
    from engagelens.plans.models import models_from_dir
    from engagelens.session import configure

    configure(spark)
    return models_from_dir(spark, raw_dir)


def approx_engagement_quantiles_job(spark, raw_dir: str) -> DataFrame:
    return approx_engagement_quantiles(_models(spark, raw_dir).mart_content_performance)


def approx_distinct_comments_per_day_job(spark, raw_dir: str) -> DataFrame:
    return approx_distinct_comments_per_day(_models(spark, raw_dir).raw)


def approx_top_commented_posts_job(spark, raw_dir: str) -> DataFrame:
    return approx_top_commented_posts(_models(spark, raw_dir).raw)
