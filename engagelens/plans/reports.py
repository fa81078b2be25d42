"""The five business reports over the content and sentiment marts.

All reports keep content published in the reporting period (half-open,
UTC).  Rankings use unrounded values; rounding is for display only, half
away from zero.  Ties are broken explicitly so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions import in_period, round_half_up, safe_ratio, weekday_name
from engagelens.operators import best_per_group, top_k, top_n_per_group
from engagelens.plans.models import Models

TOP_CONTENT_COLUMNS = (
    "platform", "content_id", "account_name", "content_format", "published_at",
    "engagement_total", "reach", "engagement_rate",
)


def content_order() -> list:
    """Rate descending, then newer first, then platform and id ascending."""
    return [
        F.col("engagement_rate").desc(), F.col("published_at").desc_nulls_last(),
        F.col("platform").asc(), F.col("content_id").asc(),
    ]


def rated_in_period(performance: DataFrame) -> DataFrame:
    """Content of the period that has an engagement rate."""
    return performance.where(in_period(F.col("published_at")) & F.col("engagement_rate").isNotNull())


def best_weekday_per_account(performance: DataFrame) -> DataFrame:
    """Per account, the weekday with the highest mean rate (ties: lower weekday)."""
    means = rated_in_period(performance).groupBy("account_name", "weekday").agg(
        F.avg("engagement_rate").alias("mean_rate"))
    best = best_per_group(means, ["account_name"], [F.col("mean_rate").desc(), F.col("weekday").asc()])
    return best.orderBy(F.col("account_name").asc_nulls_last()).select(
        "account_name",
        weekday_name(F.col("weekday")).alias("weekday_name"),
        "weekday",
        round_half_up(F.col("mean_rate"), 2).alias("avg_engagement_rate"),
    )


def most_negative_platform(sentiment: DataFrame, performance: DataFrame | None = None) -> DataFrame:
    """Per account, the platform with the highest negative share (ratio of sums).

    ``sentiment`` is the sentiment mart joined to the content mart on
    (platform, content_id); pass ``performance`` to have that join done
    here, or pass rows that already carry ``published_at``.
    """
    if performance is not None:
        dated = performance.select("platform", "content_id", "published_at")
        sentiment = sentiment.join(dated, ["platform", "content_id"], "inner")
    joined = sentiment.where(
        in_period(F.col("published_at")) & (F.col("total_comments_with_sentiment") > 0))
    sums = joined.groupBy("account_name", "platform").agg(
        F.sum("total_comments_with_sentiment").alias("total_comments"),
        F.sum("negative_comments").alias("negative_comments"),
    ).withColumn("rate", safe_ratio(F.col("negative_comments"), F.col("total_comments")))
    best = best_per_group(sums, ["account_name"], [F.col("rate").desc_nulls_last(), F.col("platform").asc()])
    return best.orderBy(F.col("account_name").asc_nulls_last()).select(
        "account_name", "platform",
        F.col("total_comments").cast("long").alias("total_comments"),
        F.col("negative_comments").cast("long").alias("negative_comments"),
        round_half_up(F.col("rate"), 4).alias("negative_comment_rate"),
    )


def _content_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *TOP_CONTENT_COLUMNS[:-1],
        round_half_up(F.col("engagement_rate"), 2).alias("engagement_rate"),
    )


def top_content(performance: DataFrame, k: int = 10) -> DataFrame:
    """The k contents of the period with the highest engagement rate."""
    return _content_columns(top_k(rated_in_period(performance), content_order(), k))


def top_content_per_account(performance: DataFrame, n: int = 3) -> DataFrame:
    """Per account, its n best contents across both platforms."""
    ranked = top_n_per_group(rated_in_period(performance), ["account_name"], content_order(), n,
                             rank_name="__pos")
    ordered = ranked.orderBy(F.col("account_name").asc_nulls_last(), F.col("__pos").asc())
    return _content_columns(ordered)


def best_format_per_account(performance: DataFrame) -> DataFrame:
    """Per account, the format with the highest mean rate, platforms pooled."""
    means = rated_in_period(performance).groupBy("account_name", "content_format").agg(
        F.avg("engagement_rate").alias("mean_rate"))
    best = best_per_group(means, ["account_name"],
                          [F.col("mean_rate").desc(), F.col("content_format").asc_nulls_last()])
    return best.orderBy(F.col("account_name").asc_nulls_last()).select(
        "account_name", "content_format",
        round_half_up(F.col("mean_rate"), 2).alias("avg_engagement_rate"),
    )


REPORTS: dict[str, Callable[[Models], DataFrame]] = {
    "best_weekday_per_account": lambda m: best_weekday_per_account(m.mart_content_performance),
    "most_negative_platform": lambda m: most_negative_platform(m.sentiment_with_publish_time),
    "top_content": lambda m: top_content(m.mart_content_performance),
    "top_content_per_account": lambda m: top_content_per_account(m.mart_content_performance),
    "best_format_per_account": lambda m: best_format_per_account(m.mart_content_performance),
}


def run_report(name: str, models: Models) -> DataFrame:
    """A named report over the (stored or lazy) marts; unknown names fail."""
    try:
        report = REPORTS[name]
    except KeyError:
        raise KeyError(f"unknown report {name!r}; known: {', '.join(REPORTS)}") from None
    return report(models)


def _lazy_models(spark, raw_dir: str) -> Models:
    from engagelens.plans.models import models_from_dir
    from engagelens.session import configure

    configure(spark)
    return models_from_dir(spark, raw_dir)


def best_weekday_per_account_job(spark, raw_dir: str) -> DataFrame:
    return run_report("best_weekday_per_account", _lazy_models(spark, raw_dir))


def most_negative_platform_job(spark, raw_dir: str) -> DataFrame:
    return run_report("most_negative_platform", _lazy_models(spark, raw_dir))


def top_content_job(spark, raw_dir: str) -> DataFrame:
    return run_report("top_content", _lazy_models(spark, raw_dir))


def top_content_per_account_job(spark, raw_dir: str) -> DataFrame:
    return run_report("top_content_per_account", _lazy_models(spark, raw_dir))


def best_format_per_account_job(spark, raw_dir: str) -> DataFrame:
    return run_report("best_format_per_account", _lazy_models(spark, raw_dir))
