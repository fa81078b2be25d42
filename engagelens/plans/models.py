"""The model graph: every staging, intermediate and mart model, built
lazily from the five raw tables as one Catalyst plan per model."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from engagelens.plans import intermediate, marts, staging
from engagelens.session import materialize
from engagelens.sources.raw import read_all_raw

# The staged models and their raw tables.
STAGED_FROM = {
    "stg_instagram_media": "instagram_media", "stg_instagram_insights": "instagram_media_insights",
    "stg_instagram_comments": "instagram_comments", "stg_tiktok_posts": "tiktok_posts",
    "stg_tiktok_comments": "tiktok_comments",
}
STAGING_MODELS = tuple(STAGED_FROM)
INTERMEDIATE_MODELS = (
    "int_instagram_metrics", "int_tiktok_metrics", "int_content_unified", "int_comments_unified",
)
MART_MODELS = ("mart_content_performance", "mart_comment_sentiment", "mart_content_with_sentiment")
MODEL_LAYERS = (
    [("staging", m) for m in STAGING_MODELS]
    + [("intermediate", m) for m in INTERMEDIATE_MODELS]
    + [("marts", m) for m in MART_MODELS]
)


def _store_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stored copies; the writes are submitted together so Spark runs their jobs side by side."""
    with ThreadPoolExecutor(max_workers=len(STAGING_MODELS)) as pool:
        futures = {n: pool.submit(materialize, df, n) for n, df in frames.items()}
        return {n: f.result() for n, f in futures.items()}


@dataclass
class Models:
    """Lazy models over a dict of raw DataFrames keyed by raw table name.

    Marts can be replaced by stored tables (``stored_marts``) so that reports
    read what was written instead of recomputing it.
    """

    raw: Mapping[str, DataFrame]
    stored_marts: dict[str, DataFrame] | None = None
    staged: dict[str, DataFrame] | None = None

    def get(self, name: str) -> DataFrame:
        if name not in STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)

    @cached_property
    def stg_instagram_media(self) -> DataFrame:
        if self.staged and "stg_instagram_media" in self.staged:
            return self.staged["stg_instagram_media"]
        return staging.stg_instagram_media(self.raw["instagram_media"])

    @cached_property
    def stg_instagram_insights(self) -> DataFrame:
        if self.staged and "stg_instagram_insights" in self.staged:
            return self.staged["stg_instagram_insights"]
        return staging.stg_instagram_insights(self.raw["instagram_media_insights"])

    @cached_property
    def stg_instagram_comments(self) -> DataFrame:
        if self.staged and "stg_instagram_comments" in self.staged:
            return self.staged["stg_instagram_comments"]
        return staging.stg_instagram_comments(self.raw["instagram_comments"])

    @cached_property
    def stg_tiktok_posts(self) -> DataFrame:
        if self.staged and "stg_tiktok_posts" in self.staged:
            return self.staged["stg_tiktok_posts"]
        return staging.stg_tiktok_posts(self.raw["tiktok_posts"])

    @cached_property
    def stg_tiktok_comments(self) -> DataFrame:
        if self.staged and "stg_tiktok_comments" in self.staged:
            return self.staged["stg_tiktok_comments"]
        return staging.stg_tiktok_comments(self.raw["tiktok_comments"])

    @cached_property
    def int_instagram_metrics(self) -> DataFrame:
        return intermediate.int_instagram_metrics(self.stg_instagram_media, self.stg_instagram_insights)

    @cached_property
    def int_tiktok_metrics(self) -> DataFrame:
        return intermediate.int_tiktok_metrics(self.stg_tiktok_posts)

    @cached_property
    def int_content_unified(self) -> DataFrame:
        if self.staged and "int_content_unified" in self.staged:
            return self.staged["int_content_unified"]
        return intermediate.int_content_unified(self.int_instagram_metrics, self.int_tiktok_metrics)

    @cached_property
    def int_comments_unified(self) -> DataFrame:
        return intermediate.int_comments_unified(self.stg_instagram_comments, self.stg_tiktok_comments)

    def _stored(self, name: str) -> DataFrame | None:
        return (self.stored_marts or {}).get(name)

    @cached_property
    def mart_content_performance(self) -> DataFrame:
        stored = self._stored("mart_content_performance")
        return stored if stored is not None else marts.mart_content_performance(self.int_content_unified)

    @cached_property
    def mart_comment_sentiment(self) -> DataFrame:
        stored = self._stored("mart_comment_sentiment")
        return stored if stored is not None else marts.mart_comment_sentiment(self.int_comments_unified)

    @cached_property
    def mart_content_with_sentiment(self) -> DataFrame:
        stored = self._stored("mart_content_with_sentiment")
        if stored is not None:
            return stored
        if self.staged and "mart_content_with_sentiment" in self.staged:
            return self.staged["mart_content_with_sentiment"]
        return marts.mart_content_with_sentiment(self.mart_content_performance, self.mart_comment_sentiment)

    @cached_property
    def sentiment_with_publish_time(self) -> DataFrame:
        """Sentiment mart rows with their content's publish time, engagement total and reach.

        Over stored marts this is the join of the two marts on (platform,
        content_id); over lazy models it is computed in one pass.
        """
        if self._stored("mart_content_with_sentiment") is not None:
            dated = self.mart_content_performance.select(
                "platform", "content_id", "published_at", "engagement_total", "reach")
            return self.mart_content_with_sentiment.join(dated, ["platform", "content_id"], "inner")
        return marts.content_sentiment_detail(self.mart_content_performance, self.mart_comment_sentiment)

    def with_stored_staging(self) -> "Models":
        """Models over copies of the five staged models, each written once with all its values.

        The copies are Parquet in the session's shared checkpoint folder.
        """
        staged = dict(self.staged or {})
        staged.update(_store_all({n: self.get(n) for n in STAGING_MODELS if n not in staged}))
        return Models(self.raw, stored_marts=self.stored_marts, staged=staged)

    def with_checkpointed_staging(self) -> "Models":
        """Models whose expensive steps are computed once and stored.

        Used where many queries read the same models (the model test suite):
        besides the staged models, the unified content and the sentiment mart
        are stored, and the cheap projections, joins and unions above them
        read those copies.
        """
        partial = self.with_stored_staging()
        later = {"int_content_unified": partial.int_content_unified}
        if partial._stored("mart_content_with_sentiment") is None:
            later["mart_content_with_sentiment"] = partial.mart_content_with_sentiment
        return Models(self.raw, stored_marts=self.stored_marts, staged={**partial.staged, **_store_all(later)})


def models_from_dir(spark: SparkSession, raw_dir: str) -> Models:
    """Models over the raw tables stored as ``<raw_dir>/<table>.parquet``."""
    return Models(read_all_raw(spark, raw_dir))


def _models(spark: SparkSession, raw_dir: str) -> Models:
    from engagelens.session import configure

    configure(spark)
    return models_from_dir(spark, raw_dir)


def stg_instagram_media_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged Instagram media from the raw tables in ``raw_dir``."""
    return _models(spark, raw_dir).stg_instagram_media


def stg_instagram_insights_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _models(spark, raw_dir).stg_instagram_insights


def stg_instagram_comments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _models(spark, raw_dir).stg_instagram_comments


def stg_tiktok_posts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _models(spark, raw_dir).stg_tiktok_posts


def stg_tiktok_comments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _models(spark, raw_dir).stg_tiktok_comments


def int_instagram_metrics_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _models(spark, raw_dir).int_instagram_metrics


def int_tiktok_metrics_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _models(spark, raw_dir).int_tiktok_metrics


def int_content_unified_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _models(spark, raw_dir).int_content_unified


def int_comments_unified_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _models(spark, raw_dir).int_comments_unified


def _store_mart(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    from engagelens.plans.refresh import store_marts
    from engagelens.session import warehouse_dir
    from engagelens.sources.warehouse import Warehouse

    stored = store_marts(_models(spark, raw_dir), Warehouse(spark, warehouse_dir(spark)), only=[name])
    return stored[name]


def mart_content_performance_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the content mart, replace its stored table, return the stored rows."""
    return _store_mart(spark, raw_dir, "mart_content_performance")


def mart_comment_sentiment_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store_mart(spark, raw_dir, "mart_comment_sentiment")


def mart_content_with_sentiment_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store_mart(spark, raw_dir, "mart_content_with_sentiment")
