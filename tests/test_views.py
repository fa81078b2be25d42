"""Inspection views over the hand-made exports, with answers worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from engagelens.plans import views
from engagelens.schemas import RAW_TABLES
from engagelens.sources.csv import csv_path, read_csv_text
from tests.test_golden import GOLDEN


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    for name in RAW_TABLES:
        read_csv_text(spark, csv_path(GOLDEN, name)).write.parquet(f"{path}/{name}.parquet")
    return path


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_cleaned_media_text(spark, raw_dir):
    rows = _by(views.cleaned_media_text_job(spark, raw_dir), "id")
    reel = rows["ig2"]
    assert (reel["username"], reel["clean_username"]) == (" ana ", "ana")
    assert (reel["clean_content_source"], reel["clean_media_type"], reel["clean_media_product_type"]) == (
        "media", "VIDEO", "REELS")
    assert reel["parsed_timestamp"] == datetime(2025, 3, 3, 10)
    assert reel["parsed_like_count"] == 77
    assert {i: r["parsed_is_comment_enabled"] for i, r in rows.items()} == {
        "ig1": True, "ig2": True, "ig3": None, "ig4": None, "ig5": False, "ig6": True}


def test_parsed_insight_counters(spark, raw_dir):
    story = _by(views.parsed_insight_counters_job(spark, raw_dir), "id")["ig3"]
    assert (story["likes"], story["reach"], story["replies"], story["total_interactions"]) == (None, 50, 2, None)


def test_parsed_post_values(spark, raw_dir):
    rows = _by(views.parsed_post_values_job(spark, raw_dir), "item_id")
    assert rows["tt3"]["published_at"] == datetime(2025, 3, 6, 10, 0, 0, 500000)
    assert rows["tt3"]["average_time_watched"] is None
    assert tuple(rows["tt1"])[-3:] == (Decimal(8), Decimal("0.25"), Decimal("30.5"))


def test_calendar_parts(spark, raw_dir):
    rows = _by(views.calendar_parts_job(spark, raw_dir), "content_id")
    found = {i: (rows[i]["publish_date"], rows[i]["weekday"], rows[i]["weekday_name"]) for i in ("ig2", "ig3", "ig4")}
    assert found == {"ig2": (date(2025, 3, 3), 1, "segunda-feira"), "ig3": (date(2025, 3, 9), 0, "domingo"),
                     "ig4": (date(2025, 3, 1), 6, "sabado")}


def test_engagement_arithmetic(spark, raw_dir):
    rows = _by(views.engagement_arithmetic_job(spark, raw_dir), "content_id")
    assert tuple(rows["ig1"])[2:] == (23, 160, Decimal("14.375"), Decimal("14.38"), Decimal("0.1438"))
    assert tuple(rows["tt3"])[2:] == (4, 0, None, None, None)


def test_weekday_means(spark, raw_dir):
    rows = _by(views.weekday_means_job(spark, raw_dir), "account_name", "weekday")
    assert {k: (r["contents"], float(r["mean_rate"])) for k, r in rows.items()} == {
        ("ana", 0): (2, 7.1875), ("ana", 1): (1, 15), ("ana", 2): (1, 15), ("ana", 5): (1, 0),
        ("bia", 2): (1, 10), ("bia", 6): (1, 10)}


def test_negative_share_sums(spark, raw_dir):
    rows = _by(views.negative_share_sums_job(spark, raw_dir), "account_name", "platform")
    assert {k: (r["total_comments"], r["negative_comments"], round(float(r["negative_comment_rate"]), 4))
            for k, r in rows.items()} == {
        ("ana", "instagram"): (3, 1, 0.3333), ("ana", "tiktok"): (4, 1, 0.25),
        ("bia", "instagram"): (2, 1, 0.5), ("bia", "tiktok"): (3, 2, 0.6667)}
