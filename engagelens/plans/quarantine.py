"""A refresh that sets failing rows aside instead of stopping at them.

Rows that would fail a model test are set aside with all their reasons, and the marts are built from
the rest:

``missing``     content without account, publish time or format; a comment without content, time or sentiment
``label``       a comment with an unknown sentiment
``confidence``  a comment with a confidence below 0 or above 1
``negative``    content with a negative count
``shared_id``   an id that both platforms use; both rows go
``orphan``      insights or a comment of content that is missing or was itself set aside
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.operators import union_all
from engagelens.plans.models import STAGING_MODELS, Models, models_from_dir
from engagelens.plans.quality import NON_NEGATIVE_METRICS, assert_suite_passes, check_model_suite
from engagelens.plans.refresh import report_preview, store_marts
from engagelens.schemas import SENTIMENT_LABELS
from engagelens.session import configure, materialize, warehouse_dir
from engagelens.sources.warehouse import Warehouse

REASONS = "reasons"
SET_ASIDE = "rows_set_aside"
CONTENT_MODELS = ("stg_instagram_media", "stg_tiktok_posts")
COMMENT_MODELS = ("stg_instagram_comments", "stg_tiktok_comments")
PARENTS = {"stg_instagram_insights": "stg_instagram_media", "stg_instagram_comments": "stg_instagram_media",
           "stg_tiktok_comments": "stg_tiktok_posts"}
# So many ids, some 100 bytes each, are sent to every task to mark their rows.
MOST_BROADCAST_IDS = 2_000_000


def _any_null(*columns: str) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in columns])


def _few(ids: DataFrame, name: str) -> DataFrame:
    """``ids`` computed once; unless there are very many, every task gets them, so that the rows they mark are not shuffled."""
    found = materialize(ids, name)
    return F.broadcast(found) if found.count() <= MOST_BROADCAST_IDS else found


def _marked(rows: DataFrame, key: str, shared: DataFrame | None, parents: DataFrame | None,
            checks: dict[str, Column]) -> DataFrame:
    """``rows`` with their reasons, ascending; none is an empty array.

    ``shared`` holds the ids of both platforms, ``parents`` the content that was kept.  Only ids that are
    shared or lack a parent are joined to the rows, so a viral post's comments find no partner.
    """
    checks = dict(checks)
    if shared is not None:
        rows = rows.join(shared.withColumn("_shared", F.lit(True)), key, "left")
        checks["shared_id"] = F.col("_shared").isNotNull()
    if parents is not None:
        lost = _few(rows.select("content_id").where("content_id IS NOT NULL").distinct()
                    .join(parents.select("content_id"), "content_id", "left_anti"), "lost-content")
        rows = rows.join(lost.withColumn("_orphan", F.lit(True)), "content_id", "left")
        checks["orphan"] = F.col("_orphan").isNotNull()
    found = F.array_compact(F.array(*[F.when(checks[name], name) for name in sorted(checks)]))
    return rows.withColumn(REASONS, found).drop("_shared", "_orphan")


def _shared_ids(models: Models, pair: tuple[str, str], key: str) -> DataFrame:
    first, second = (models.get(model).select(key) for model in pair)
    return _few(first.join(second, key, "left_semi"), "shared-ids")


def mark_rows(models: Models) -> dict[str, DataFrame]:
    """Every staged model with a column ``reasons``; content first, as the others depend on what is kept of it."""
    negative = {model: F.coalesce(F.least(*metrics) < 0, F.lit(False)) for model, _, metrics in NON_NEGATIVE_METRICS}
    marked = {}
    shared = _shared_ids(models, CONTENT_MODELS, "content_id")
    for model in CONTENT_MODELS:
        checks = {"missing": _any_null("account_name", "published_at", "content_format"), "negative": negative[model]}
        marked[model] = materialize(_marked(models.get(model), "content_id", shared, None, checks), model)
    confidence = F.col("confidence_sentiment")
    shared = _shared_ids(models, COMMENT_MODELS, "comment_id")
    for model, parent in PARENTS.items():
        checks, is_comment = {}, model in COMMENT_MODELS
        if is_comment:
            checks = {"missing": _any_null("content_id", "comment_timestamp", "sentiment"),
                      "label": ~F.col("sentiment").isin(*SENTIMENT_LABELS), "confidence": (confidence < 0) | (confidence > 1)}
        kept = marked[parent].where(F.size(REASONS) == 0)
        key = "comment_id" if is_comment else "content_id"
        marked[model] = materialize(_marked(models.get(model), key, shared if is_comment else None, kept, checks), model)
    return marked


def quarantine_refresh(models: Models, warehouse: Warehouse) -> DataFrame:
    """Build, test and report on the rows that pass; returns (model, row_id, reasons) of those set aside.

    The rows set aside are stored as ``staging.rows_set_aside``, each as JSON beside its reasons.
    """
    marked = mark_rows(models.with_stored_staging())
    parts = []
    for model in STAGING_MODELS:
        key = "comment_id" if model in COMMENT_MODELS else "content_id"
        parts.append(marked[model].where(F.size(REASONS) > 0).select(
            F.lit(model).alias("model"), F.col(key).alias("row_id"), F.array_join(REASONS, ", ").alias(REASONS),
            F.to_json(F.struct(*[c for c in marked[model].columns if c != REASONS])).alias("row")))
    set_aside = warehouse.write_table(union_all(parts), "staging", SET_ASIDE)
    kept = {m: df.where(F.size(REASONS) == 0).select(*models.get(m).columns) for m, df in marked.items()}
    stored = store_marts(Models(models.raw, staged=kept), warehouse)
    passing = Models(models.raw, stored_marts=stored, staged=kept)
    assert_suite_passes(check_model_suite(passing).collect())  # 87 results
    report_preview(warehouse.spark, passing)
    return set_aside.drop("row")


def quarantine_refresh_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return quarantine_refresh(models_from_dir(spark, raw_dir), Warehouse(spark, warehouse_dir(spark)))
