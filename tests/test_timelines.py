"""Cross-posted pairs and comparisons with recent content, against brute force on rows made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext
from statistics import median

import pytest
from pyspark.sql import functions as F

from engagelens.functions import in_period
from engagelens.plans import breakouts, crossposts
from engagelens.plans.models import models_from_dir

POST = "account_name string, platform string, content_id string, published_at timestamp, content_format string, rate string"
START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _nearest_first(posts, limit):
    """Every possible pair in order; ``posts`` are (time, platform, id)."""
    possible = sorted((abs(a[0] - b[0]), a[2], b[2]) for a in posts if a[1] == "instagram" for b in posts
                      if b[1] == "tiktok" and abs(a[0] - b[0]) <= limit)
    used, pairs = set(), []
    for _, instagram, tiktok in possible:
        if ("i", instagram) not in used and ("t", tiktok) not in used:
            used |= {("i", instagram), ("t", tiktok)}
            pairs.append((instagram, tiktok))
    return sorted(pairs)


def test_cells_of_any_length_give_the_same_pairs():
    draw = random.Random(3)
    settled_early = 0
    for case in range(600):
        span, limit = draw.choice([15, 60, 400]), draw.choice([1, 5, 20])
        share = draw.choice([0.5, 0.9])
        posts = [(draw.randrange(span), "instagram" if draw.random() < share else "tiktok", f"{draw.randrange(10**6)}-{i}")
                 for i in range(draw.randrange(40))]
        left, pairs, width, origin = posts, [], draw.choice([3, 30, 100]), -limit - 1
        while left:
            cells: dict = {}
            for post in left:
                cells.setdefault((post[0] - origin) // width, []).append(post)
            left = []
            for cell, rows in cells.items():
                found, rest = crossposts.pair_cell(rows, origin + cell * width, origin + (cell + 1) * width, limit)
                pairs += found
                left += rest
            settled_early += len(pairs) if left else 0
            width *= 4
        assert sorted(pairs) == _nearest_first(posts, limit), case
    assert settled_early > 1000


def _content(spark, rows):
    return spark.createDataFrame(rows, POST).withColumn("engagement_rate", F.col("rate").cast("decimal(35,21)")).drop("rate")


def test_cross_posts_within_a_day(spark):
    day, tick = timedelta(days=1), timedelta(microseconds=1)
    rows = [("ana", "instagram", "i1", START, "IMAGE", "1.005"), ("ana", "tiktok", "t1", START + day, "VIDEO", "3"),
            ("ana", "instagram", "i2", START + 5 * day, None, None), ("ana", "tiktok", "t2", START + 4 * day, "VIDEO", "2"),
            ("ana", "instagram", "i3", START + 9 * day, "IMAGE", "1"), ("ana", "tiktok", "t3", START + 10 * day + tick, "VIDEO", "2"),
            ("bia", "instagram", "i4", START, "STORY", "1"), ("bia", "tiktok", "t4", START, "VIDEO", "2"),
            (None, "instagram", "i5", START, "IMAGE", "1"), (None, "tiktok", "t5", START, "VIDEO", "2")]
    found = sorted(tuple(r) for r in crossposts.cross_posted_content(_content(spark, rows)).collect())
    assert [(r[0], r[1], r[2], *r[5:]) for r in found] == [
        ("ana", "i1", "t1", Decimal("1.01"), Decimal("3.00"), Decimal("2.00")), ("ana", "i2", "t2", None, Decimal("2.00"), None)]
    assert crossposts.cross_posted_content(_content(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stored_content_against_brute_force(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    mart = models_from_dir(spark, raw_dir).mart_content_performance.where("account_name IS NOT NULL AND published_at IS NOT NULL").select(
        "platform", "content_id", "account_name", F.unix_micros("published_at").alias("at"), "engagement_rate", "content_format",
        in_period(F.col("published_at")).alias("wanted")).collect()
    accounts: dict = {}
    for r in mart:
        if r.wanted and r.content_format != "STORY":
            accounts.setdefault(r.account_name, []).append((r.at, r.platform, r.content_id))
    pairs = [(a, *pair) for a, posts in accounts.items() for pair in _nearest_first(posts, 24 * crossposts.HOUR)]
    assert pairs
    assert sorted(tuple(r[:3]) for r in crossposts.cross_posted_content_job(spark, raw_dir).collect()) == sorted(pairs)

    def cents(value):
        return None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)

    series: dict = {}
    for r in mart:
        if r.engagement_rate is not None:
            series.setdefault((r.platform, r.account_name), []).append(r)
    expected = {}
    with localcontext(prec=60):
        for rows in series.values():
            for r in rows:
                recent = [o.engagement_rate for o in rows if r.at - 28 * breakouts.DAY <= o.at < r.at]
                middle = median(recent) if recent else None
                if r.wanted:
                    expected[r.platform, r.content_id] = (cents(r.engagement_rate), len(recent), cents(middle),
                                                          None if middle is None else cents(r.engagement_rate - middle))
    found = breakouts.content_against_recent_job(spark, raw_dir).collect()
    assert len(found) == len(expected)
    assert {(r.platform, r.content_id): tuple(r[4:]) for r in found} == expected
