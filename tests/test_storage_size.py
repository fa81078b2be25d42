"""Later loads and published layers store and shuffle each row no more often than they need.

The rows are made up for the test.
"""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from engagelens.plans import incremental, marts, quarantine
from engagelens.schemas import INSIGHT_COUNTERS, TIKTOK_CLICK_COLUMNS, TIKTOK_DECIMAL_COLUMNS, TIKTOK_LONG_COLUMNS
from engagelens.sources.warehouse import Warehouse

COMMENT = {"social_media": "x", "post_id": "p1", "comment_id": "c1", "comment_timestamp": "2025-05-01 10:00:00 UTC",
           "predicted_sentiment": "neutro", "confidence_sentiment": "0.9"}
ROWS = {
    "instagram_media": {
        "id": "p1", "username": "a", "timestamp": "2025-05-01 09:00:00 UTC", "content_source": "feed", "media_type": "image",
        "media_product_type": "feed", "like_count": "1", "comments_count": "1", "is_comment_enabled": "true"},
    "instagram_media_insights": {"id": "p1", "content_source": "feed", **dict.fromkeys(INSIGHT_COUNTERS, "2")},
    "instagram_comments": COMMENT,
    "tiktok_posts": {"item_id": "p2", "business_username": "a", "create_time": "1746090000", **dict.fromkeys(
        TIKTOK_LONG_COLUMNS + TIKTOK_CLICK_COLUMNS + TIKTOK_DECIMAL_COLUMNS, "3")},
    "tiktok_comments": {**COMMENT, "post_id": "p2", "comment_id": "c2"},
}


@pytest.fixture
def raw(spark):
    """Each raw table with one row, twice."""
    return {name: spark.createDataFrame([tuple(row.values())] * 2, ", ".join(f"{c} string" for c in row))
            for name, row in ROWS.items()}


def test_a_first_load_stages_content_once(spark, raw, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    incremental.first_load(wh, raw, "1")
    staged = {name: wh.versions("staging", name) for name in incremental.STAGED_CONTENT}
    assert all(len(found) == 1 for found in staged.values())
    for name in staged:
        incremental.staged_copy(wh, name)
    assert {name: wh.versions("staging", name) for name in staged} == staged


def test_rows_are_marked_without_a_shuffle(spark):
    content = spark.createDataFrame([("p1",)], "content_id string")
    comments = spark.createDataFrame([("c1", "p1"), ("c2", "p2"), ("c3", None)], "comment_id string, content_id string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = quarantine._marked(comments, "comment_id", None, content, {})
        assert {r["comment_id"]: r["reasons"] for r in marked.collect()} == {"c1": [], "c2": ["orphan"], "c3": []}
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_withdrawn_comments_are_counted_out(spark):
    rows = [("tiktok", "p1", "negativo", 1), ("tiktok", "p1", None, 1), ("tiktok", "p1", "negativo", -1), ("tiktok", "p1", "neutro", 1)]
    counts = marts.comment_counts(spark.createDataFrame(rows, "platform string, content_id string, sentiment string, times int"))
    assert [tuple(r) for r in counts.collect()] == [("tiktok", "p1", 2, 0, 1, 0)]


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).write_table(spark.range(100), "marts", "numbers")
    file = glob.glob(f"{tmp_path}/marts/numbers.parquet/*/*.parquet")[0]
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
