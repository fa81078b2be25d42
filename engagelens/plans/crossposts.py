"""Posts that an account published on Instagram and TikTok at about the same time.

Pairs are formed from the smallest time gap up, each post used once, so whether two posts pair can depend on a
chain of others.  Each account's timeline is cut into cells.  A cell settles the posts that nothing outside it
can affect and leaves the others, mostly those near its borders, to the next round, whose cells are four times
as long.  An account's whole history meets in one task only if its posts depend on each other all along.
"""

from __future__ import annotations

import heapq
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions import in_period, round_half_up
from engagelens.plans.models import models_from_dir
from engagelens.session import configure, materialize

HOUR = 3_600_000_000
PAIR_HOURS = 24
CELL_HOURS = 16 * 24
SETTLED = pa.schema([("account_name", pa.string()), ("platform", pa.string()), ("content_id", pa.string()), ("at", pa.int64()),
                     ("partner_id", pa.string())])


def pair_cell(posts: list[tuple[int, str, str]], begin: int, end: int, limit: int):
    """Pair the posts of one cell, given as (time, platform, id), from the smallest gap up.

    Returns the pairs (Instagram id, TikTok id) that hold whatever lies before ``begin`` or from ``end`` on, and
    the posts that this may change.  The closest two posts of different platforms are always neighbours in
    time, so only neighbours are compared.  An unsettled neighbour unsettles a post as soon as its gap is due.
    """
    nodes = [(begin - 1, "", [])]
    for (time, platform), same in groupby(sorted(posts), key=lambda post: post[:2]):
        nodes.append((time, platform, [post[2] for post in same][::-1]))
    nodes.append((end, "", []))
    last = len(nodes) - 1
    before, after = list(range(-1, last)), list(range(1, last + 2))
    unsettled = {0, last}
    queue, pairs = [], []

    def offer(left: int) -> None:
        right = after[left]
        gap = nodes[right][0] - nodes[left][0]
        waiting = (left in unsettled) + (right in unsettled)
        if gap > limit or waiting == 2:
            return
        if waiting:
            heapq.heappush(queue, (gap, "", "", left, right))
        elif nodes[left][1] != nodes[right][1]:
            ids = [nodes[n][2][-1] for n in sorted((left, right), key=lambda n: nodes[n][1])]
            heapq.heappush(queue, (gap, *ids, left, right))

    for node in range(last):
        offer(node)
    while queue:
        _, instagram, tiktok, left, right = heapq.heappop(queue)
        if after[left] != right or {left, right} <= unsettled:
            continue
        first = before[left]
        if left in unsettled or right in unsettled:
            unsettled |= {left, right}
        elif instagram and {instagram, tiktok} == {nodes[left][2][-1], nodes[right][2][-1]}:
            pairs.append((instagram, tiktok))
            for node in (left, right):
                nodes[node][2].pop()
                if not nodes[node][2]:
                    after[before[node]], before[after[node]] = after[node], before[node]
                    after[node] = before[node] = None
        else:
            continue
        node = max(first, 0)
        for _ in range(3):
            if node < last:
                offer(node)
                node = after[node]
    return pairs, [(nodes[n][0], nodes[n][1], i) for n in sorted(unsettled) for i in nodes[n][2]]


def cross_posts(posts: DataFrame, limit_hours: int = PAIR_HOURS, cell_hours: int = CELL_HOURS) -> DataFrame:
    """``instagram_id`` and ``tiktok_id`` of each account's posts at most ``limit_hours`` apart, nearest first.

    ``posts`` has ``account_name``, ``platform``, ``content_id`` and ``published_at``, none of them NULL.  Equal
    gaps go by the Instagram id, then the TikTok id.
    """
    left = materialize(posts.select("account_name", "platform", "content_id", F.unix_micros("published_at").alias("at")), "posts")
    limit, width = limit_hours * HOUR, cell_hours * HOUR
    earliest = left.agg(F.min("at")).first()[0] or 0
    origin = earliest - limit - 1
    found = [left.limit(0).select(F.col("content_id").alias("instagram_id"), F.col("content_id").alias("tiktok_id"))]

    def settle(width: int):
        def cell(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            begin = origin + key[1].as_py() * width
            pairs, rest = pair_cell(list(zip(*(rows[c].to_pylist() for c in ("at", "platform", "content_id")))), begin, begin + width, limit)
            settled = [(key[0].as_py(), "instagram", i, None, t) for i, t in pairs]
            settled += [(key[0].as_py(), p, i, at, None) for at, p, i in rest]
            return pa.Table.from_pylist([dict(zip(SETTLED.names, row)) for row in settled], schema=SETTLED)
        return cell

    while not left.isEmpty():
        cells = left.withColumn("cell", F.expr(f"(at - {origin}L) div {width}L"))
        settled = materialize(cells.groupBy("account_name", "cell").applyInArrow(
            settle(width), "account_name string, platform string, content_id string, at long, partner_id string"), "posts")
        found.append(settled.where("partner_id IS NOT NULL").select(
            F.col("content_id").alias("instagram_id"), F.col("partner_id").alias("tiktok_id")))
        left = settled.where("partner_id IS NULL").drop("partner_id")
        width *= 4
    return reduce(DataFrame.union, found)


def cross_posted_content(performance: DataFrame) -> DataFrame:
    """Engagement rates of posts published on both platforms, over content of the content mart except stories."""
    content = materialize(performance.where(
        F.col("account_name").isNotNull() & F.col("published_at").isNotNull() & ~F.col("content_format").eqNullSafe("STORY")).select(
            "account_name", "platform", "content_id", "published_at", "engagement_rate"), "content")
    instagram, tiktok = [content.where(F.col("platform") == p).select(
        *(["account_name"] if p == "instagram" else []), F.col("content_id").alias(f"{p}_id"),
        F.col("published_at").alias(f"{p}_published_at"), F.col("engagement_rate").alias(f"{p}_raw")) for p in ("instagram", "tiktok")]
    return cross_posts(content).join(instagram, "instagram_id").join(tiktok, "tiktok_id").select(
        "account_name", "instagram_id", "tiktok_id", "instagram_published_at", "tiktok_published_at",
        round_half_up(F.col("instagram_raw"), 2).alias("instagram_rate"), round_half_up(F.col("tiktok_raw"), 2).alias("tiktok_rate"),
        round_half_up(F.col("tiktok_raw") - F.col("instagram_raw"), 2).alias("rate_difference"))


def cross_posted_content_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cross-posted content of the reporting period."""
    configure(spark)
    performance = models_from_dir(spark, raw_dir).mart_content_performance
    return cross_posted_content(performance.where(in_period(F.col("published_at"))))
