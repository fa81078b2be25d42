"""Threads, waves and hashtags on small rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from engagelens.plans import hashtags, threads

COMMENTS = "platform string, comment_id string, content_id string, sentiment string"


def test_deep_chains_circles_and_replies_below_them(spark):
    chain = [(f"c{i:05}", f"c{i - 1:05}") for i in range(1, 10_001)]
    circle = [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("below", "x1"), ("below2", "below"), ("self", "self")]
    other = [("late", "a"), ("late", "gone"), ("late", "a"), (" r ", "a"), ("r2", "deleted"), ("unknown", "a"), (None, "a"), ("a", " ")]
    replies = spark.createDataFrame([("TikTok", c, p) for c, p in chain + circle + other],
                                    "social_media string, comment_id string, parent_comment_id string")
    ids = {"c00000", "a", "r", "r2", "late", *(c for c, _ in chain + circle)}
    comments = spark.createDataFrame([("tiktok", i, f"post-{i}", "negativo" if i in ("r", "c00001", "a") else None)
                                      for i in sorted(ids)] + [("instagram", "a", "p", None)], COMMENTS)
    found = {tuple(r) for r in threads.comment_threads(comments, replies).collect()}
    assert found == {
        ("tiktok", "c00000", "post-c00000", 10_000, 10_000, 1), ("tiktok", "a", "post-a", 1, 1, 1),
        ("tiktok", "r2", "post-r2", 0, 0, 0), ("tiktok", "late", "post-late", 0, 0, 0), ("instagram", "a", "p", 0, 0, 0)}
    assert threads.comment_threads(comments.limit(0), replies).count() == 0


def test_waves_end_after_six_quiet_hours(spark):
    start = datetime(2025, 5, 1, 5, 59, 59)
    exact = [start + timedelta(hours=6 * i) for i in range(10)]
    later = [exact[-1] + timedelta(hours=6, microseconds=1) + timedelta(minutes=i // 3) for i in range(12)]
    rows = [("tiktok", "p", t, "negativo") for t in exact + later]
    rows += [("tiktok", "p", t, "positivo") for t in (exact[0], exact[-1], exact[0] - timedelta(seconds=1),
                                                     exact[-1] + timedelta(seconds=1), exact[4])]
    rows += [("instagram", "p", t, "negativo") for t in exact[:9]] + [("tiktok", None, t, "negativo") for t in exact]
    comments = spark.createDataFrame(rows, "platform string, content_id string, comment_timestamp timestamp, sentiment string")
    accounts = spark.createDataFrame([("tiktok", "other", "ana")], "platform string, content_id string, account_name string")
    found = sorted(map(tuple, threads.negative_comment_waves(comments, accounts).collect()), key=str)
    assert [r[5:] for r in found] == [(10, 13, Decimal("0.7692")), (12, 12, Decimal("1.0000"))]
    assert [(r[2], r[3]) for r in found] == [(None, exact[0]), (None, later[0])]


def test_hashtags_follow_unicode_classes(spark):
    rows = [("ana", "#Verão #verão2025 #2025 #_ x#Promo#já!", "1.005"), ("ana", None, "3"), ("ana", "# no #PROMO", "2"),
            (None, "#só", "4"), ("bia", "#oi", "-1.005")]
    content = spark.createDataFrame(rows, "account_name string, caption string, rate string").selectExpr(
        "account_name", "caption", "CAST(rate AS decimal(35,21)) AS engagement_rate")
    found = {(r[0], r[1]): tuple(r[2:]) for r in hashtags.hashtag_engagement(content).collect()}
    one = (1, Decimal("1.01"), Decimal("2.50"))
    assert found == {("ana", "verão"): one, ("ana", "verão2025"): one, ("ana", "já"): one,
                     ("ana", "promo"): (2, Decimal("1.50"), Decimal("3.00")), (None, "só"): (1, Decimal("4.00"), None),
                     ("bia", "oi"): (1, Decimal("-1.01"), None)}
