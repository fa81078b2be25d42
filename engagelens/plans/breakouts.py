"""How each content engaged against what its account had lately published on the platform.

Timelines are cut into cells as long as the span looked back on.  Content goes to its own cell and, as
history, to the next one, so a task holds at most two spans of one account.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from datetime import timedelta
from decimal import Decimal, localcontext

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions import in_period, round_half_up
from engagelens.plans.models import models_from_dir
from engagelens.schemas import PERIOD_END, PERIOD_START
from engagelens.session import configure

DAY = 86_400_000_000
RECENT_DAYS = 28
COMPARED = ("platform string, content_id string, account_name string, published_at timestamp, engagement_rate decimal(35,21), "
            "recent_contents long, median decimal(38,22), above decimal(38,22)")


def recent_medians(times: list[int], rates: list[Decimal], span: int) -> list[tuple[int, Decimal | None]]:
    """For each time, in ascending order: how many rates lie in the ``span`` before it, and their exact median."""
    window, found, begin, end = [], [], 0, 0
    for time in times:
        while times[end] < time:
            insort(window, rates[end])
            end += 1
        while times[begin] < time - span:
            del window[bisect_left(window, rates[begin])]
            begin += 1
        n = len(window)
        found.append((n, (window[(n - 1) // 2] + window[n // 2]) / 2 if n else None))
    return found


def content_against_recent(content: DataFrame, wanted, days: int = RECENT_DAYS) -> DataFrame:
    """Compare each content for which the condition ``wanted`` holds with its account's content of the ``days`` before it.

    ``content`` is the content mart; rows without account, publish time or rate take no part.  Content published
    at the same instant is not compared with each other.
    """
    span = days * DAY
    rated = content.dropna(subset=["account_name", "published_at", "engagement_rate"]).select(
        "platform", "content_id", "account_name", "published_at", "engagement_rate", wanted.alias("wanted"),
        F.unix_micros("published_at").alias("at"))
    home = F.floor(F.unix_seconds("published_at") / (days * 86_400))
    cells = rated.select("*", F.explode(F.array(F.struct(home.alias("cell"), F.lit(True).alias("own")),
                                                F.struct((home + 1).alias("cell"), F.lit(False).alias("own")))).alias("place"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        rates = rows["engagement_rate"].to_pylist()
        with localcontext(prec=60):
            found = recent_medians(rows["at"].to_pylist(), rates, span)
            above = [None if median is None else rate - median for rate, (_, median) in zip(rates, found)]
        compared = rows.select(["platform", "content_id", "account_name", "published_at", "engagement_rate"]).append_column(
            "recent_contents", pa.array([n for n, _ in found], pa.int64())).append_column(
            "median", pa.array([median for _, median in found], pa.decimal128(38, 22))).append_column(
            "above", pa.array(above, pa.decimal128(38, 22)))
        return compared.filter(pc.and_(rows["own"], rows["wanted"]))

    compared = cells.select("*", "place.cell", "place.own").drop("place").groupBy("platform", "account_name", "cell").applyInArrow(
        compare, COMPARED)
    return compared.select(
        "platform", "content_id", "account_name", "published_at", round_half_up(F.col("engagement_rate"), 2).alias("engagement_rate"),
        "recent_contents", round_half_up(F.col("median"), 2).alias("recent_median"), round_half_up(F.col("above"), 2).alias("difference"))


def content_against_recent_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Content of the reporting period; its first weeks are compared with content from before."""
    configure(spark)
    published = F.col("published_at")
    reach = in_period(published, PERIOD_START - timedelta(days=RECENT_DAYS), PERIOD_END)
    return content_against_recent(models_from_dir(spark, raw_dir).mart_content_performance.where(reach), in_period(published))
