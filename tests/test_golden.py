"""A small hand-made export set with answers worked out by hand.

The rows are made up for the test; each one pins a rule: duplicate
insights, the latest comment version, the fallback engagement sum, the
constant zero Instagram shares, a NULL term forcing a zero total, period
bounds, a zero reach, a fractional epoch and the report tie-breaks.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from engagelens.plans import audit, quality, refresh, reports
from engagelens.plans.models import Models
from engagelens.schemas import RAW_TABLES
from engagelens.sources.csv import csv_path, read_csv_text
from engagelens.sources.warehouse import Warehouse

GOLDEN = os.path.join(os.path.dirname(__file__), "golden")


@pytest.fixture(scope="module")
def raw(spark):
    return {n: read_csv_text(spark, csv_path(GOLDEN, n)) for n in RAW_TABLES}


@pytest.fixture(scope="module")
def models(raw):
    return Models(raw)


def test_content_mart(models):
    rows = {r["content_id"]: r for r in models.mart_content_performance.collect()}
    expected = {
        "ig1": (0, 23, Decimal("14.375")), "ig2": (1, 30, Decimal("15")), "ig3": (0, 0, Decimal("0")),
        "ig4": (6, 10, Decimal("10")), "ig5": (3, 90, Decimal("90")), "ig6": (3, 0, None),
        "tt1": (2, 15, Decimal("15")), "tt2": (2, 10, Decimal("10")), "tt3": (4, 4, None),
        "tt4": (5, 0, Decimal("0")),
    }
    assert set(rows) == set(expected)
    for cid, (weekday, total, rate) in expected.items():
        r = rows[cid]
        assert (r["weekday"], r["engagement_total"]) == (weekday, total), cid
        assert r["engagement_rate"] == rate, cid
    assert rows["ig2"]["shares"] == 0
    assert rows["ig2"]["account_name"] == "ana"
    assert rows["ig2"]["content_format"] == "REELS"
    assert str(rows["tt3"]["published_at"]) == "2025-03-06 10:00:00.500000"


def test_sentiment_mart(models):
    rows = {r["content_id"]: r for r in models.mart_content_with_sentiment.collect()}
    counts = {cid: (r["total_comments_with_sentiment"], r["negative_comments"]) for cid, r in rows.items()}
    assert counts == {"ig1": (2, 1), "ig2": (1, 0), "ig3": (0, 0), "ig4": (1, 0), "ig5": (1, 1),
                      "ig6": (1, 1), "tt1": (3, 1), "tt2": (2, 1), "tt3": (1, 1), "tt4": (1, 0)}
    assert rows["ig3"]["negative_comment_rate"] is None
    assert rows["tt1"]["negative_comment_rate"] == Decimal("0.333333333333333333333")


def test_staging_rules(models):
    media = {r["content_id"]: r for r in models.stg_instagram_media.collect()}
    assert media["ig4"]["is_comment_enabled"] is None
    assert media["ig2"]["is_comment_enabled"] is True
    assert media["ig2"]["media_type"] == "VIDEO" and media["ig2"]["content_source"] == "media"
    comments = {r["comment_id"]: r for r in models.stg_instagram_comments.collect()}
    assert comments["c1"]["sentiment"] == "negativo"
    assert comments["c1"]["confidence_sentiment"] == Decimal("0.9")
    assert models.stg_instagram_insights.count() == 5


def _values(df):
    return [tuple(r) for r in df.collect()]


def test_reports(models):
    assert _values(reports.best_weekday_per_account(models.mart_content_performance)) == [
        ("ana", "segunda-feira", 1, Decimal("15.00")), ("bia", "terca-feira", 2, Decimal("10.00"))]
    assert _values(reports.most_negative_platform(
        models.mart_content_with_sentiment, models.mart_content_performance)) == [
        ("ana", "instagram", 3, 1, Decimal("0.3333")), ("bia", "tiktok", 3, 2, Decimal("0.6667"))]
    top = [(r["content_id"], r["engagement_rate"]) for r in reports.top_content(models.mart_content_performance).collect()]
    assert top == [("tt1", Decimal("15.00")), ("ig2", Decimal("15.00")), ("ig1", Decimal("14.38")),
                   ("tt2", Decimal("10.00")), ("ig4", Decimal("10.00")), ("ig3", Decimal("0.00")),
                   ("tt4", Decimal("0.00"))]
    per_account = [(r["account_name"], r["content_id"])
                   for r in reports.top_content_per_account(models.mart_content_performance).collect()]
    assert per_account == [("ana", "tt1"), ("ana", "ig2"), ("ana", "ig1"), ("bia", "tt2"), ("bia", "ig4")]
    assert _values(reports.best_format_per_account(models.mart_content_performance)) == [
        ("ana", "REELS", Decimal("15.00")), ("bia", "FEED", Decimal("10.00"))]


def test_model_suite_passes(models):
    results = quality.check_model_suite(models).collect()
    assert len(results) == 87
    quality.assert_suite_passes(results)


def test_raw_audit_warnings_only(spark, raw, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh.ingest_raw_exports(spark, GOLDEN, wh).collect()
    results = audit.audit_raw_report(spark, wh.layer_dir("raw"),
                                     refresh.export_record_counts(spark, GOLDEN)).collect()
    assert len(results) == 35
    assert audit.audit_verdict(results) == "pass"
    warned = {(r["check"], r["table_name"]): r["failures"] for r in results
              if r["severity"] == "warning" and r["failures"] > 0}
    assert warned == {("duplicate_keys", "instagram_media_insights"): 1,
                      ("duplicate_keys", "instagram_comments"): 1,
                      ("date_period", "instagram_media"): 1,
                      ("date_period", "instagram_comments"): 2}


def test_full_refresh_runs_reports(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    statuses = dict(tuple(r) for r in refresh.full_refresh(spark, GOLDEN, wh).collect())
    assert set(statuses.values()) == {"ok"} and len(statuses) == 8
    again = dict(tuple(r) for r in refresh.full_refresh(spark, GOLDEN, wh).collect())
    assert again == statuses
    assert wh.read_table("raw", "instagram_media").count() == 6
