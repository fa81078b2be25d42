"""Approximate views stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb

from engagelens.plans import approx
from tests.conftest import duck_over


def test_quantiles_within_rank_tolerance(spark, sf_dir):
    from engagelens.plans.models import models_from_dir

    perf = models_from_dir(spark, sf_dir).mart_content_performance
    got = {r["account_name"]: r for r in approx.approx_engagement_quantiles(perf).collect()}
    rates = {}
    for r in approx.rated_in_period(perf).select("account_name", "engagement_rate").collect():
        rates.setdefault(r[0], []).append(float(r[1]))
    assert set(got) == set(rates)
    for account, values in rates.items():
        values.sort()
        n = len(values)
        assert got[account]["contents"] == n
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            v = got[account][field]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (account, field)
            # Small groups cannot always meet 1%: then the nearest attainable rank is required.
            best = min(abs(r / n - q) for r in range(1, n + 1))
            assert min(abs(p / n - q) for p in positions) <= max(0.01, best) + 1e-12


def test_distinct_comments_within_five_percent(spark, sf_dir):
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_comments_per_day_job(spark, sf_dir).collect()}
    con = duck_over(sf_dir)
    exact = {}
    for table, platform in (("instagram_comments", "instagram"), ("tiktok_comments", "tiktok")):
        rows = con.execute(f"""
            SELECT CAST(timezone('UTC', CAST(replace(nullif(trim(comment_timestamp, ' '), ''), ' UTC', '+00')
                        AS TIMESTAMPTZ)) AS DATE) AS day,
                   count(DISTINCT nullif(trim(comment_id, ' '), '')) AS n
            FROM {table}
            WHERE nullif(trim(comment_id, ' '), '') IS NOT NULL
              AND nullif(trim(comment_timestamp, ' '), '') IS NOT NULL
            GROUP BY day""").fetchall()
        exact.update({(platform, d): n for d, n in rows})
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_heavy_hitters(spark, sf_dir):
    got = {(r[0], r[1]): r for r in approx.approx_top_commented_posts_job(spark, sf_dir).collect()}
    con = duck_over(sf_dir)
    for table, platform in (("instagram_comments", "instagram"), ("tiktok_comments", "tiktok")):
        rows = con.execute(f"""
            SELECT nullif(trim(post_id, ' '), '') AS p, count(*) AS c, sum(count(*)) OVER () AS n
            FROM {table} WHERE nullif(trim(post_id, ' '), '') IS NOT NULL GROUP BY p""").fetchall()
        for post, c, n in rows:
            share = c / float(n)
            if share >= 0.01:
                r = got[(platform, post)]
                assert abs(r["comment_rows"] - c) <= 0.001 * float(n)
                assert math.isclose(r["share_estimate"], r["comment_rows"] / float(n))
            if share < 0.005:
                assert (platform, post) not in got
    assert isinstance(duckdb.__version__, str)
