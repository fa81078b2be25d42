"""Streams that stop and resume end with the tables a batch build gives.

The comments are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from engagelens.plans import staging
from engagelens.session import materialize
from engagelens.sources import warehouse
from engagelens.sources.warehouse import Warehouse
from engagelens.streaming import comments

EARLY = [
    ("instagram", "p1", "c1", "2025-05-01 10:00:00 UTC", "positivo", "0.9"),
    ("instagram", "p1", "c2", "2025-05-01 10:30:00 UTC", "negativo", "0.9"),
    ("instagram", None, "c3", None, "neutro", None),
    ("instagram", "p1", " ", "2025-05-01 10:00:00 UTC", "neutro", "0.5"),
]
LATE = [
    ("instagram", "p2", " c1", "2025-06-01 10:00:00 UTC", "negativo", "0.8"),
    ("instagram", "p1", "c2", "2025-04-01 10:30:00 UTC", "positivo", "0.9"),
    ("instagram", "p3", "c3", None, "neutro", None),
    ("instagram", "p1", "c2", "2025-05-01 10:30:00 UTC", "neutro", "0.9"),
]


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("sink", ["mart", "counts", "hourly"])
def test_resumed_stream_equals_batch(spark, tmp_path, sink):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    folders = [str(tmp_path / "instagram"), str(tmp_path / "tiktok")]
    for rows in (EARLY, LATE):
        arrived = spark.createDataFrame(rows, comments.RAW_COMMENT_SCHEMA)
        for folder in folders:
            arrived.coalesce(1).write.mode("append").parquet(folder)
        comments.run_comment_stream(spark, *folders, wh, str(tmp_path / "progress"), sink)
    # A batch that was merged before its progress was saved is merged again.
    comments.merge_batch(wh, arrived.withColumn("platform", F.lit("tiktok")), sink, "again")

    raw = spark.createDataFrame(EARLY + LATE, comments.RAW_COMMENT_SCHEMA)
    batch = staging.stg_instagram_comments(raw).unionByName(staging.stg_tiktok_comments(raw))
    if sink == "mart":
        assert _rows(comments.stream_mart(wh)) == _rows(batch)
    elif sink == "counts":
        label = F.col("sentiment")
        expected = batch.groupBy("platform", "content_id").agg(
            F.count("*").alias("total"), F.count_if(label == "positivo").alias("positive"),
            F.count_if(label == "neutro").alias("neutral"), F.count_if(label == "negativo").alias("negative"))
        assert _rows(comments.stream_counts(wh)) == _rows(expected)
    else:
        expected = batch.where("comment_timestamp is not null").groupBy(
            "platform", F.date_trunc("hour", "comment_timestamp").alias("hour_start")).agg(
            F.count("*").alias("comments"), F.count_if(F.col("sentiment") == "negativo").alias("negative"))
        assert _rows(comments.stream_hourly(wh)) == _rows(expected)


def test_only_replaced_comments_are_written_as_changes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for label, rows in (("first", EARLY), ("second", LATE)):
        raw = spark.createDataFrame(rows, comments.RAW_COMMENT_SCHEMA).withColumn("platform", F.lit("instagram"))
        comments.merge_batch(wh, raw, "mart", label)
    changes = [v for v in wh.versions("marts", "mart_comment_sentiment") if v.endswith("-change")]
    changed = [r.comment_id for v in changes for r in spark.read.parquet(v).collect()]
    assert sorted(changed) == ["c1", "c2", "c3"]


def test_new_comments_are_written_once(spark, tmp_path, monkeypatch):
    copies = []
    monkeypatch.setattr(comments, "materialize", lambda df, name: copies.append(materialize(df, name)) or copies[-1])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = spark.createDataFrame(EARLY, comments.RAW_COMMENT_SCHEMA).withColumn("platform", F.lit("instagram"))
    comments.merge_batch(wh, raw, "mart", "first")
    assert comments.stream_mart(wh).count() == 3
    assert [copy.count() for copy in copies] == [0, 0]


def test_batch_that_stops_before_its_new_comments_are_added(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = spark.createDataFrame(EARLY + LATE, comments.RAW_COMMENT_SCHEMA).withColumn("platform", F.lit("instagram"))
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "publish_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            comments.merge_batch(wh, raw, "counts", "first")
    assert comments.stream_mart(wh).count() == 0
    comments.merge_batch(wh, raw, "counts", "first")
    assert comments.stream_mart(wh).count() == 3
    assert sorted((r.content_id, r.total) for r in comments.stream_counts(wh).collect()) == [("p1", 1), ("p2", 1), ("p3", 1)]


def test_many_repeated_comments_are_picked_out_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_BROADCAST_KEYS", 1)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for label, rows in (("first", EARLY), ("second", LATE)):
        raw = spark.createDataFrame(rows, comments.RAW_COMMENT_SCHEMA).withColumn("platform", F.lit("instagram"))
        comments.merge_batch(wh, raw, "mart", label)
    assert len(wh.contested_keys(comments.comment_versions(raw), "marts", comments.COMMENT_MART)) == 4
    assert _rows(comments.stream_mart(wh)) == _rows(staging.stg_instagram_comments(
        spark.createDataFrame(EARLY + LATE, comments.RAW_COMMENT_SCHEMA)))
