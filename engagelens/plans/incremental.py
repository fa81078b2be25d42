"""Bring the stored raw tables and marts up to date with a later load.

A later load is appended to the raw tables, and only the content it touches is computed again:
posts and media with a new row or new insights, and content that gained, lost or re-scored a comment.
Stored rows that turn out different are replaced by small change versions (see
``engagelens.sources.warehouse``), so a load writes in proportion to its own size.

The winning row of a key is the one that staging chooses over all loads: a row of a later load beats
any earlier one, and for comments the latest comment time comes first (NULL earliest).  Keys are never
deleted.  Applying the last load again changes nothing, also after a stop midway: changes are computed
against the stored comments, which are written last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.functions import parse_epoch_timestamp
from engagelens.operators import union_all
from engagelens.plans import intermediate, marts, staging
from engagelens.plans.models import Models
from engagelens.plans.refresh import COMMENT_MART, SENTIMENT_MART, store_marts
from engagelens.schemas import MODEL_KEYS, PLATFORMS, RAW_TABLES, STG_COMMENTS
from engagelens.session import materialize
from engagelens.sources.contract import assert_sources, check_sources
from engagelens.sources.csv import csv_path, read_csv_text
from engagelens.sources.load import add_lineage, latest_load_id, new_load_id
from engagelens.sources.warehouse import Warehouse, overlay

CONTENT = ["platform", "content_id"]
CONTENT_MART = "mart_content_performance"
# Staged content that is kept as stored copies, with the raw table of each.
STAGED_CONTENT = {"stg_instagram_media": "instagram_media", "stg_instagram_insights": "instagram_media_insights",
                  "stg_tiktok_posts": "tiktok_posts"}
# So many touched contents, some 50 bytes each, are sent to every task to pick out their comments.
MOST_BROADCAST = 500_000
NOT_NEWER = "a load must be newer than those stored, or the last one again"


def first_load(warehouse: Warehouse, exports: Mapping[str, DataFrame], load_id: str) -> None:
    """Store the five raw tables of a first load and build the marts from them.

    The content is staged once, as the copies that later loads build upon.
    """
    for name in RAW_TABLES:
        warehouse.write_table(add_lineage(exports[name], load_id), "raw", name)
    staged = {name: staged_copy(warehouse, name) for name in STAGED_CONTENT}
    store_marts(Models({n: warehouse.read_table("raw", n) for n in RAW_TABLES}, staged=staged), warehouse)


def append_raw(warehouse: Warehouse, exports: Mapping[str, DataFrame], load_id: str) -> None:
    """Add a later load to the stored raw tables, unless it is there already."""
    for name, rows in exports.items():
        last = latest_load_id(warehouse.spark, warehouse, name) or ""
        if load_id < last:
            raise ValueError(f"{name}: load {load_id} comes before {last}; {NOT_NEWER}")
        if load_id > last:
            warehouse.add_rows(add_lineage(rows, load_id), "raw", name)


def staged_copy(warehouse: Warehouse, name: str) -> DataFrame:
    """The stored copy of a staged model, built from the raw table if that was replaced since."""
    if warehouse.last_full("staging", name) < warehouse.last_full("raw", STAGED_CONTENT[name]):
        raw = warehouse.read_table("raw", STAGED_CONTENT[name])
        return warehouse.write_table(getattr(staging, name)(raw), "staging", name)
    return warehouse.read_table("staging", name)


def replacing_comments(stored: DataFrame, arrived: DataFrame, rank: list[str],
                       keys: Sequence[str] = MODEL_KEYS[COMMENT_MART]) -> DataFrame:
    """The ``arrived`` comments that are new or replace their stored version, which is given in ``_old``.

    ``arrived`` has one row for each comment.  It replaces one whose ``rank`` is not greater (NULL lowest).
    """
    keys = list(keys)
    old = stored.join(arrived.select(*keys), keys, "left_semi").select(*keys, F.struct(*arrived.columns).alias("_old"))
    new = F.struct(*arrived.columns)
    wins = F.struct(*rank) >= F.struct(*[F.col(f"_old.{c}").alias(c) for c in rank])
    return arrived.join(old, keys, "left").where(
        F.col("_old").isNull() | (wins & ~new.eqNullSafe(F.col("_old")))).select(*arrived.columns, "_old")


def _replacing_exports(stored: DataFrame, exports: Mapping[str, DataFrame]) -> DataFrame:
    """``replacing_comments`` for the comment exports among ``exports``.

    Each platform is merged by comment id alone, as staging has already shuffled its rows.
    """
    parts = [replacing_comments(stored.where(F.col("platform") == p), staging.stg_comments(exports[f"{p}_comments"], p),
                                ["comment_timestamp"], ["comment_id"])
             for p in PLATFORMS if f"{p}_comments" in exports]
    return union_all(parts or [replacing_comments(stored, stored.limit(0), ["comment_timestamp"])])


def _different(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` that ``stored`` lacks or holds with other values; ``_is_new`` tells which."""
    old = stored.join(rows.select(*CONTENT), CONTENT, "left_semi").select(*CONTENT, F.struct(*rows.columns).alias("_old"))
    return rows.join(old, CONTENT, "left").where(~F.struct(*rows.columns).eqNullSafe(F.col("_old"))).select(
        *rows.columns, F.col("_old").isNull().alias("_is_new"))


def _changed_content(warehouse: Warehouse, exports: Mapping[str, DataFrame], load_id: str) -> DataFrame:
    """The content mart's rows of all posts and media that have a row in ``exports``; updates the staged copies."""
    now = {}
    for name, raw_name in STAGED_CONTENT.items():
        now[name] = staged_copy(warehouse, name)
        if raw_name in exports:
            rows = materialize(getattr(staging, name)(exports[raw_name]), name)
            if not warehouse.has_label("staging", name, load_id):
                warehouse.change_rows(rows, "staging", name, load_id)
            now[name] = overlay(now[name], rows, MODEL_KEYS[name])
            now[f"{name}:touched"] = rows.select("content_id")
    media, insights, posts = (now.get(f"{name}:touched", now[name].select("content_id").limit(0)) for name in STAGED_CONTENT)
    touched = media.union(insights).distinct()
    instagram = intermediate.int_instagram_metrics(
        now["stg_instagram_media"].join(touched, "content_id", "left_semi"),
        now["stg_instagram_insights"].join(touched, "content_id", "left_semi"))
    tiktok = intermediate.int_tiktok_metrics(now["stg_tiktok_posts"].join(posts, "content_id", "left_semi"))
    return marts.mart_content_performance(intermediate.int_content_unified(instagram, tiktok))


def apply_load(warehouse: Warehouse, exports: Mapping[str, DataFrame], load_id: str) -> DataFrame:
    """Append a later load of some or all exports and update the three marts.

    Returns ``platform``, ``content_id`` and ``change`` ('new' or 'changed') of the content whose row in
    the content or sentiment mart is not what it was.
    """
    append_raw(warehouse, exports, load_id)
    performance, comments, sentiment = (warehouse.read_table("marts", n) for n in (CONTENT_MART, COMMENT_MART, SENTIMENT_MART))

    content = materialize(_changed_content(warehouse, exports, load_id), "touched-content")
    replacing = materialize(_replacing_exports(comments, exports), "replacing-comments")

    touched = (content.select(*CONTENT).union(replacing.select(*CONTENT))
               .union(replacing.where("_old IS NOT NULL").select("_old.platform", "_old.content_id")).distinct())
    touched = materialize(touched, "touched")
    # Replaced versions are counted out again, so stored comments need not be matched by their ids.
    counted = [*CONTENT, "sentiment"]
    comments_now = union_all([
        comments.select(*counted, F.lit(1).alias("times")), replacing.select(*counted, F.lit(1).alias("times")),
        replacing.where("_old IS NOT NULL").select(*[f"_old.{c}" for c in counted], F.lit(-1).alias("times"))])
    if touched.count() <= MOST_BROADCAST:  # otherwise comments meet the touched content after they are counted
        comments_now = comments_now.join(F.broadcast(touched), CONTENT, "left_semi")
    performance_now = overlay(performance, content, CONTENT).join(touched, CONTENT, "left_semi")
    changed_content = materialize(_different(content, performance), "changed-content")
    changed_sentiment = materialize(
        _different(marts.mart_content_with_sentiment(performance_now, comments_now), sentiment), "changed-sentiment")
    changes = materialize(
        changed_content.select(*CONTENT, "_is_new").union(changed_sentiment.select(*CONTENT, "_is_new"))
        .groupBy(*CONTENT).agg(F.when(F.bool_or("_is_new"), "new").otherwise("changed").alias("change")), "content-changes")

    if not (changes.isEmpty() and replacing.isEmpty()):
        warehouse.change_rows(changed_sentiment.drop("_is_new"), "marts", SENTIMENT_MART, load_id)
        warehouse.change_rows(changed_content.drop("_is_new"), "marts", CONTENT_MART, load_id)
        warehouse.change_rows(replacing.drop("_old"), "marts", COMMENT_MART, load_id)
    return changes


def append_exports(warehouse: Warehouse, csv_dir: str, load_id: str | None = None, multiline: bool = True) -> DataFrame:
    """Check the five export files and apply them as a later load; returns what ``apply_load`` does."""
    spark = warehouse.spark
    assert_sources(check_sources(spark, csv_dir, count_rows=False))
    last = max(latest_load_id(spark, warehouse, n) or "" for n in RAW_TABLES)
    exports = {n: read_csv_text(spark, csv_path(csv_dir, n), multiline=multiline) for n in RAW_TABLES}
    return apply_load(warehouse, exports, load_id or new_load_id(last))


def refreshed_content(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Engagement and comment counts of all content in the marts, with what a load changed."""
    performance = warehouse.read_table("marts", CONTENT_MART).select(*CONTENT, "engagement_total", "engagement_rate")
    sentiment = warehouse.read_table("marts", SENTIMENT_MART).select(*CONTENT, "total_comments_with_sentiment", "negative_comments")
    return performance.join(sentiment, CONTENT).join(changes, CONTENT, "left").fillna("unchanged", ["change"])


def _staged_comments(instagram: DataFrame, tiktok: DataFrame) -> DataFrame:
    return staging.stg_comments(instagram, "instagram").unionByName(staging.stg_comments(tiktok, "tiktok"))


def load_comment_mart(warehouse: Warehouse, instagram: DataFrame, tiktok: DataFrame) -> None:
    """Build the comment mart from a first load of both raw comment tables."""
    warehouse.write_table(_staged_comments(instagram, tiktok), "marts", COMMENT_MART)


def upsert_comments(warehouse: Warehouse, instagram: DataFrame, tiktok: DataFrame) -> DataFrame:
    """Merge a later comment load into the comment mart; per comment the latest time, then the later load wins."""
    stored = warehouse.read_table("marts", COMMENT_MART).select(*STG_COMMENTS)
    exports = {"instagram_comments": instagram, "tiktok_comments": tiktok}
    replacing = materialize(_replacing_exports(stored, exports), "comments")
    if not replacing.isEmpty():
        warehouse.change_rows(replacing.drop("_old"), "marts", COMMENT_MART)
    return warehouse.read_table("marts", COMMENT_MART).select(*STG_COMMENTS)


def load_posts(warehouse: Warehouse, raw: DataFrame) -> None:
    """Store the staged posts of a first load."""
    warehouse.write_table(staging.stg_tiktok_posts(raw), "staging", "stg_tiktok_posts")


def upsert_posts(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Merge a later TikTok post load into the stored staged posts; the later load wins."""
    warehouse.change_rows(staging.stg_tiktok_posts(raw), "staging", "stg_tiktok_posts")
    return warehouse.read_table("staging", "stg_tiktok_posts")


def epoch_before(create_time: Column, seconds: int) -> Column:
    """True when a raw epoch text names an instant before ``seconds``."""
    return F.unix_micros(parse_epoch_timestamp(create_time)) < F.lit(seconds * 1_000_000)
