"""Model tests on the cleaned models.

Every declared test is a query whose result is the failing rows or a
failure count; a test passes when it finds nothing.  Counts for one model
are computed in a single aggregate over that model and unpivoted, and the
suite is one union, so Spark reuses the shuffles shared by the models
(each staged model is deduplicated once, not once per test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.operators import union_all
from engagelens.plans.models import Models
from engagelens.schemas import PLATFORMS, SENTIMENT_LABELS

_CONTENT = ("platform", "content_id", "account_name", "published_at")
_COMMENT = ("platform", "content_id", "comment_id", "comment_timestamp", "sentiment")

NOT_NULL_TESTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stg_instagram_media", _CONTENT),
    ("stg_instagram_insights", ("platform", "content_id")),
    ("stg_instagram_comments", _COMMENT),
    ("stg_tiktok_posts", _CONTENT + ("content_format",)),
    ("stg_tiktok_comments", _COMMENT),
    ("int_instagram_metrics", _CONTENT),
    ("int_tiktok_metrics", _CONTENT),
    ("int_content_unified", _CONTENT + ("engagement_total",)),
    ("int_comments_unified", _COMMENT),
    ("mart_content_performance", _CONTENT + ("publish_date", "weekday", "engagement_total")),
    ("mart_comment_sentiment", _COMMENT),
    ("mart_content_with_sentiment",
     ("platform", "content_id", "account_name", "content_format", "total_comments_with_sentiment")),
)

UNIQUE_TESTS: tuple[tuple[str, str], ...] = (
    ("stg_instagram_media", "content_id"),
    ("stg_instagram_insights", "content_id"),
    ("stg_instagram_comments", "comment_id"),
    ("stg_tiktok_posts", "content_id"),
    ("stg_tiktok_comments", "comment_id"),
    ("int_instagram_metrics", "content_id"),
    ("int_tiktok_metrics", "content_id"),
    ("int_comments_unified", "comment_id"),
    ("mart_content_performance", "content_id"),
    ("mart_comment_sentiment", "comment_id"),
    ("mart_content_with_sentiment", "content_id"),
)

ACCEPTED_VALUES_TESTS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_instagram_media", "platform", ("instagram",)),
    ("stg_instagram_insights", "platform", ("instagram",)),
    ("stg_instagram_comments", "platform", ("instagram",)),
    ("stg_instagram_comments", "sentiment", SENTIMENT_LABELS),
    ("stg_tiktok_posts", "platform", ("tiktok",)),
    ("stg_tiktok_posts", "content_format", ("VIDEO",)),
    ("stg_tiktok_comments", "platform", ("tiktok",)),
    ("stg_tiktok_comments", "sentiment", SENTIMENT_LABELS),
    ("int_content_unified", "platform", PLATFORMS),
    ("int_comments_unified", "platform", PLATFORMS),
    ("int_comments_unified", "sentiment", SENTIMENT_LABELS),
    ("mart_content_performance", "platform", PLATFORMS),
    ("mart_comment_sentiment", "platform", PLATFORMS),
    ("mart_comment_sentiment", "sentiment", SENTIMENT_LABELS),
    ("mart_content_with_sentiment", "platform", PLATFORMS),
)

RELATIONSHIP_TESTS: tuple[tuple[str, str, str, str], ...] = (
    ("stg_instagram_insights", "content_id", "stg_instagram_media", "content_id"),
    ("stg_instagram_comments", "content_id", "stg_instagram_media", "content_id"),
    ("stg_tiktok_comments", "content_id", "stg_tiktok_posts", "content_id"),
)

NON_NEGATIVE_METRICS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_instagram_media", "stg_instagram__media", ("like_count", "comments_count")),
    ("stg_tiktok_posts", "stg_tiktok__posts", ("likes", "comments", "shares", "video_views", "reach")),
)


def check_not_null(models: Models) -> DataFrame:
    """(model, column_name, failures): rows where each declared column is NULL."""
    parts = []
    for model, columns in NOT_NULL_TESTS:
        counts = models.get(model).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(
            counts.unpivot([], list(columns), "column_name", "failures")
            .select(F.lit(model).alias("model"), "column_name", F.col("failures").cast("long"))
        )
    return union_all(parts)


def check_unique(models: Models) -> DataFrame:
    """(model, column_name, failures): non-NULL values occurring in two or more rows."""
    parts = []
    for model, column in UNIQUE_TESTS:
        repeated = (
            models.get(model).where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
        )
        parts.append(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures"))
    return union_all(parts)


def check_accepted_values(models: Models) -> DataFrame:
    """(model, column_name, value, rows): each non-NULL value outside its list."""
    parts = []
    for model, column, accepted in ACCEPTED_VALUES_TESTS:
        c = F.col(column)
        bad = models.get(model).where(c.isNotNull() & ~c.isin(*accepted))
        parts.append(bad.groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "rows"))
    return union_all(parts)


def check_relationships(models: Models) -> DataFrame:
    """(model, column_name, parent_model, failures): child rows with no parent."""
    parts = []
    for child, column, parent, parent_column in RELATIONSHIP_TESTS:
        child_df = models.get(child).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("k")).count()
        parent_keys = models.get(parent).select(F.col(parent_column).alias("k")).distinct()
        missing = child_df.join(parent_keys, "k", "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failures")).select(
            F.lit(child).alias("model"), F.lit(column).alias("column_name"),
            F.lit(parent).alias("parent_model"), "failures"))
    return union_all(parts)


def check_confidence_range(models: Models) -> DataFrame:
    """Staged comments whose confidence is below 0 or above 1 (NULL passes)."""
    both = models.stg_instagram_comments.unionByName(models.stg_tiktok_comments)
    c = F.col("confidence_sentiment")
    return both.where((c < 0) | (c > 1)).select("platform", "comment_id", "confidence_sentiment")


def check_non_negative(models: Models) -> DataFrame:
    """(source, content_id, metric, value) for each negative count metric value."""
    parts = []
    for model, source, metrics in NON_NEGATIVE_METRICS:
        long_form = models.get(model).unpivot(["content_id"], list(metrics), "metric", "value")
        parts.append(long_form.where(F.col("value") < 0).select(
            F.lit(source).alias("source"), "content_id", "metric", F.col("value").cast("long")))
    return union_all(parts)


def _model_failures(models: Models, model: str) -> DataFrame:
    """Everything that one pass over a model can count, as (test, column_name, failures)."""
    counts = {("not_null", c): F.count_if(F.col(c).isNull()) for name, columns in NOT_NULL_TESTS if name == model for c in columns}
    for name, column, accepted in ACCEPTED_VALUES_TESTS:
        if name == model:
            outside = F.when(~F.col(column).isin(*accepted), F.col(column))
            counts["accepted_values", column] = F.count_distinct(outside)
    if model in ("stg_instagram_comments", "stg_tiktok_comments"):
        confidence = F.col("confidence_sentiment")
        counts["confidence_range", None] = F.count_if((confidence < 0) | (confidence > 1))
    for name, _, metrics in NON_NEGATIVE_METRICS:
        if name == model:
            counts["non_negative", None] = sum((F.count_if(F.col(m) < 0) for m in metrics), F.lit(0))
    found = models.get(model).agg(*[
        F.struct(F.lit(test).alias("test"), F.lit(column).cast("string").alias("column_name"), n.cast("long").alias("failures"))
        .alias(f"c{i}") for i, ((test, column), n) in enumerate(counts.items())])
    return found.select(F.explode(F.array(*found.columns)).alias("c")).select("c.test", F.lit(model).alias("model"), "c.column_name",
                                                                            "c.failures")


def check_model_suite(models: Models) -> DataFrame:
    """All 87 declared tests: (test, model, column_name, failures).

    Each model is read once for all counts and once for its key; comments and insights once more for their parents.
    """
    counted = union_all([_model_failures(models, model) for model, _ in NOT_NULL_TESTS])
    per_column = counted.where(F.col("column_name").isNotNull())
    over_models = counted.where(F.col("column_name").isNull()).groupBy("test").agg(F.sum("failures").alias("failures")).select(
        "test", F.lit(None).cast("string").alias("model"), F.lit(None).cast("string").alias("column_name"), "failures")
    unique = check_unique(models).select(F.lit("unique").alias("test"), "model", "column_name", "failures")
    relationships = check_relationships(models).select(
        F.lit("relationships").alias("test"), "model", "column_name", "failures")
    return union_all([per_column, over_models, unique, relationships])


class ModelTestsFailed(RuntimeError):
    """Raised when any model test finds failing rows."""


def assert_suite_passes(results: list) -> None:
    """Fail when any collected suite row has failures above 0."""
    failed = [r for r in results if r["failures"] > 0]
    if failed:
        names = ", ".join(f"{r['test']}:{r['model']}.{r['column_name']}={r['failures']}" for r in failed)
        raise ModelTestsFailed(f"{len(failed)} model test(s) failed: {names}")


def _models(spark, raw_dir: str) -> Models:
    from engagelens.plans.models import models_from_dir
    from engagelens.session import configure

    configure(spark)
    return models_from_dir(spark, raw_dir)


def check_not_null_job(spark, raw_dir: str) -> DataFrame:
    return check_not_null(_models(spark, raw_dir))


def check_unique_job(spark, raw_dir: str) -> DataFrame:
    return check_unique(_models(spark, raw_dir))


def check_accepted_values_job(spark, raw_dir: str) -> DataFrame:
    return check_accepted_values(_models(spark, raw_dir))


def check_relationships_job(spark, raw_dir: str) -> DataFrame:
    return check_relationships(_models(spark, raw_dir))


def check_confidence_range_job(spark, raw_dir: str) -> DataFrame:
    return check_confidence_range(_models(spark, raw_dir))


def check_non_negative_job(spark, raw_dir: str) -> DataFrame:
    return check_non_negative(_models(spark, raw_dir))


def check_model_suite_job(spark, raw_dir: str) -> DataFrame:
    """The suite's 87 result rows; the step verdict is ``assert_suite_passes``."""
    return check_model_suite(_models(spark, raw_dir).with_checkpointed_staging())
