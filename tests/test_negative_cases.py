"""Each change to the hand-made exports makes the matching check fire.

All rows, including the corrupted values, are made up for the test.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.errors import PySparkException

from engagelens.plans import audit, quality, refresh
from engagelens.plans.models import Models
from engagelens.schemas import RAW_TABLES
from engagelens.sources.csv import csv_path, read_csv_text
from engagelens.sources.warehouse import Warehouse

GOLDEN = os.path.join(os.path.dirname(__file__), "golden")


def exports(tmp_path, table: str | None = None, old: str | None = None, new: str | None = None,
            append: str | None = None) -> str:
    folder = tmp_path / "exports"
    shutil.copytree(GOLDEN, folder)
    if table:
        path = folder / f"{table}.csv"
        text = path.read_text()
        if old is not None:
            assert old in text
            text = text.replace(old, new, 1)
        if append:
            text += append
        path.write_text(text)
    return str(folder)


def models_of(spark, folder: str) -> Models:
    return Models({n: read_csv_text(spark, csv_path(folder, n)) for n in RAW_TABLES})


def suite(models: Models) -> dict:
    return {(r["test"], r["model"], r["column_name"]): r["failures"]
            for r in quality.check_model_suite(models).collect()}


def raw_audit(spark, folder: str, tmp_path) -> dict:
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh.ingest_raw_exports(spark, folder, wh).collect()
    rows = audit.audit_raw_report(spark, wh.layer_dir("raw"), refresh.export_record_counts(spark, folder)).collect()
    return {(r["check"], r["table_name"], r["column_name"]): (r["severity"], r["failures"]) for r in rows}


def failing(results: dict) -> dict:
    return {k: v for k, v in results.items() if (v[1] if isinstance(v, tuple) else v) > 0}


def test_missing_raw_table_skips_its_checks(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    folder = exports(tmp_path)
    refresh.ingest_raw_exports(spark, folder, wh).collect()
    raw_dir = str(tmp_path / "partial_raw")
    shutil.copytree(wh.layer_dir("raw"), raw_dir)
    shutil.rmtree(os.path.join(raw_dir, "tiktok_posts.parquet"))
    rows = audit.audit_raw_report(spark, raw_dir, refresh.export_record_counts(spark, folder)).collect()
    exists = {r["table_name"]: r["failures"] for r in rows if r["check"] == "table_exists"}
    assert exists["tiktok_posts"] == 1 and sum(exists.values()) == 1
    others = [r for r in rows if r["check"] != "table_exists" and r["table_name"] == "tiktok_posts"]
    assert others == []
    with pytest.raises(audit.CriticalAuditFinding):
        audit.audit_verdict(rows)


def test_blank_media_key(spark, tmp_path):
    folder = exports(tmp_path, "instagram_media", append="media,   ,ana,2025-03-05 10:00:00 UTC,1,IMAGE,0,true,FEED\n")
    found = failing(raw_audit(spark, folder, tmp_path))
    assert found[("blank_keys", "instagram_media", "id")] == ("critical", 1)
    assert models_of(spark, folder).stg_instagram_media.count() == 6


def test_blank_username_fails_not_null(spark, tmp_path):
    folder = exports(tmp_path, "instagram_media", "media,ig6,bia,", "media,ig6, ,")
    found = failing(suite(models_of(spark, folder)))
    assert found[("not_null", "stg_instagram_media", "account_name")] == 1


def test_id_shared_across_platforms(spark, tmp_path):
    folder = exports(tmp_path, "tiktok_posts", "tt4,1741341600,", "ig1,1741341600,")
    m = models_of(spark, folder)
    found = failing(suite(m))
    assert found[("unique", "mart_content_performance", "content_id")] == 1
    assert found[("unique", "mart_content_with_sentiment", "content_id")] == 1
    rows = {(r["platform"], r["content_id"]): r["total_comments_with_sentiment"]
            for r in m.mart_content_with_sentiment.collect()}
    assert rows[("instagram", "ig1")] == 2 and rows[("tiktok", "ig1")] == 0


def test_unknown_sentiment(spark, tmp_path):
    folder = exports(tmp_path, "tiktok_comments", "tt4,t4,2025-03-07 11:00:00 UTC,positivo", "tt4,t4,2025-03-07 11:00:00 UTC,positive")
    found = failing(raw_audit(spark, folder, tmp_path))
    assert found[("invalid_sentiment", "tiktok_comments", "predicted_sentiment")] == ("critical", 1)
    m = models_of(spark, folder)
    assert failing(suite(m))[("accepted_values", "stg_tiktok_comments", "sentiment")] == 1
    tt4 = [r for r in m.mart_content_with_sentiment.collect() if r["content_id"] == "tt4"][0]
    assert (tt4["total_comments_with_sentiment"], tt4["positive_comments"]) == (1, 0)


def test_blank_sentiment(spark, tmp_path):
    folder = exports(tmp_path, "tiktok_comments", "tt4,t4,2025-03-07 11:00:00 UTC,positivo", "tt4,t4,2025-03-07 11:00:00 UTC,  ")
    assert failing(raw_audit(spark, folder, tmp_path))[("invalid_sentiment", "tiktok_comments", "predicted_sentiment")] == ("critical", 1)
    found = failing(suite(models_of(spark, folder)))
    assert found[("not_null", "stg_tiktok_comments", "sentiment")] == 1
    assert ("accepted_values", "stg_tiktok_comments", "sentiment") not in found


def test_comment_on_unknown_post(spark, tmp_path):
    folder = exports(tmp_path, "instagram_comments", append="instagram,ig99,c9,2025-03-04 10:00:00 UTC,neutro,0.5\n")
    assert failing(raw_audit(spark, folder, tmp_path))[("orphans", "instagram_comments", "post_id")] == ("warning", 1)
    assert failing(suite(models_of(spark, folder)))[("relationships", "stg_instagram_comments", "content_id")] == 1


def test_padded_post_id_warns_but_joins(spark, tmp_path):
    folder = exports(tmp_path, "instagram_comments", "instagram,ig4,c6,", "instagram, ig4 ,c6,")
    assert failing(raw_audit(spark, folder, tmp_path))[("orphans", "instagram_comments", "post_id")] == ("warning", 1)
    assert ("relationships", "stg_instagram_comments", "content_id") not in failing(suite(models_of(spark, folder)))


def test_iso_timestamp_warns_and_parses(spark, tmp_path):
    folder = exports(tmp_path, "instagram_media", "ig1,ana,2025-03-02 10:00:00 UTC", "ig1,ana,2025-03-02T10:00:00Z")
    assert failing(raw_audit(spark, folder, tmp_path))[("date_format", "instagram_media", "timestamp")] == ("warning", 1)
    ig1 = [r for r in models_of(spark, folder).stg_instagram_media.collect() if r["content_id"] == "ig1"][0]
    assert str(ig1["published_at"]) == "2025-03-02 10:00:00"


def test_impossible_timestamp_warns_and_fails_staging(spark, tmp_path):
    folder = exports(tmp_path, "instagram_media", "ig1,ana,2025-03-02 10:00:00 UTC", "ig1,ana,2025-13-45 10:00:00")
    assert failing(raw_audit(spark, folder, tmp_path))[("date_format", "instagram_media", "timestamp")] == ("warning", 1)
    with pytest.raises(PySparkException):
        models_of(spark, folder).stg_instagram_media.collect()


@pytest.mark.parametrize("value", ["1.01", "-0.01"])
def test_confidence_out_of_range(spark, tmp_path, value):
    folder = exports(tmp_path, "tiktok_comments", "neutro,0.5", f"neutro,{value}")
    assert failing(suite(models_of(spark, folder)))[("confidence_range", None, None)] == 1


def test_negative_metrics(spark, tmp_path):
    folder = exports(tmp_path, "tiktok_posts", "tt1,1741082400,ana,10,", "tt1,1741082400,ana,-1,")
    assert failing(suite(models_of(spark, folder)))[("non_negative", None, None)] == 1
    folder2 = str(tmp_path / "second")
    shutil.copytree(GOLDEN, folder2)
    path = os.path.join(folder2, "instagram_media_insights.csv")
    text = open(path).read().replace("media,ig4,7,100,", "media,ig4,7,-1,", 1)
    open(path, "w").write(text)
    assert ("non_negative", None, None) not in failing(suite(models_of(spark, folder2)))


def test_fractional_count_fails_the_build(spark, tmp_path):
    folder = exports(tmp_path, "tiktok_posts", "tt1,1741082400,ana,10,", "tt1,1741082400,ana,12.0,")
    with pytest.raises(PySparkException):
        models_of(spark, folder).mart_content_performance.collect()


def test_reported_zero_total_is_kept(spark, tmp_path):
    folder = exports(tmp_path, "instagram_media_insights", "media,ig2,20,200,2,300,50,1,9,,2,", "media,ig2,20,200,2,300,50,1,9,,2,0")
    ig2 = [r for r in models_of(spark, folder).mart_content_performance.collect() if r["content_id"] == "ig2"][0]
    assert ig2["engagement_total"] == 0


def test_extra_column_with_quotes_and_newlines(spark, tmp_path):
    folder = tmp_path / "exports"
    shutil.copytree(GOLDEN, folder)
    path = folder / "instagram_media.csv"
    lines = path.read_text().splitlines()
    # A made-up caption holding a comma, a doubled quote and a line break.
    lines[0] += ",caption"
    lines[1] += ',"hello, ""world""\nsecond line"'
    lines[2:] = [line + "," for line in lines[2:]]
    path.write_text("\n".join(lines) + "\n")
    raw = read_csv_text(spark, str(path))
    assert raw.count() == 6
    assert [r["caption"] for r in raw.collect() if r["id"] == "ig1"] == ['hello, "world"\nsecond line']
    m = Models({n: read_csv_text(spark, csv_path(str(folder), n)) for n in RAW_TABLES})
    assert m.stg_instagram_media.count() == 6
