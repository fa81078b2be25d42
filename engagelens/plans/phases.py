"""Weeks in which an account's usual engagement rate shifted for good.

Each account's content is first reduced to one row per week, so what is cut into phases is as long as the
calendar and not as the data.  The best cut is found by dynamic programming: it trades the squared distance
from each phase's mean against a price for every phase that grows with the week-to-week noise.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions import in_period
from engagelens.plans.models import models_from_dir
from engagelens.session import configure

PRICE = 3


def cut_into_phases(rates: np.ndarray, counts: np.ndarray) -> list[int]:
    """First places of the phases of a series of weekly rates, weighted by ``counts``.

    Least is the weighted squared distance from the phase means plus ``PRICE`` * noise * ln(weeks) for each
    phase; among equal cuts the one with the fewest phases.
    """
    n = len(rates)
    if n < 3:
        return [0]
    noise = np.sum(np.diff(rates) ** 2 / (1 / counts[1:] + 1 / counts[:-1])) / (n - 1)
    price = PRICE * noise * math.log(n)
    centred = rates - np.average(rates, weights=counts)  # smaller sums lose fewer digits
    weight, total, square = (np.concatenate([[0], np.cumsum(v)]) for v in (counts, counts * centred, counts * centred**2))
    best, start = [(0.0, 0)], [0]
    for end in range(1, n + 1):
        begins = np.arange(end)
        w, t = weight[end] - weight[begins], total[end] - total[begins]
        errors = np.maximum(square[end] - square[begins] - t * t / w, 0)
        options = [(best[b][0] + errors[b] + price, best[b][1] + 1, b) for b in begins]
        least = min(o[0] for o in options)
        cost, phases, begin = min((o for o in options if o[0] <= least + 1e-9 * max(1.0, abs(least))), key=lambda o: (o[1], o[0]))
        best.append((cost, phases))
        start.append(begin)
    found, at = [], n
    while at:
        at = start[at]
        found.append(at)
    return found[::-1]


def engagement_phases(content: DataFrame) -> DataFrame:
    """One row for each account and phase; ``account_name`` NULL is one group."""
    week = F.to_date(F.date_trunc("week", "published_at")).alias("week")
    weeks = content.groupBy("account_name", week).agg(
        F.count(F.lit(1)).alias("contents"), F.median(F.col("engagement_rate").cast("double")).alias("rate"))

    def phases(account: pd.DataFrame) -> pd.DataFrame:
        account = account.sort_values("week", ignore_index=True)
        rates, counts = account["rate"].to_numpy(float), account["contents"].to_numpy(float)
        starts = cut_into_phases(rates, counts)
        rows = []
        for begin, end in zip(starts, [*starts[1:], len(account)], strict=True):
            rows.append((account["account_name"][0], account["week"][begin], account["week"][end - 1], end - begin,
                         int(counts[begin:end].sum()), float(np.average(rates[begin:end], weights=counts[begin:end]))))
        return pd.DataFrame(rows, columns=["account_name", "first_week", "last_week", "weeks", "contents", "mean_rate"])

    return weeks.groupBy("account_name").applyInPandas(
        phases, "account_name string, first_week date, last_week date, weeks int, contents long, mean_rate double")


def engagement_change_points_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Phases of all accounts in the reporting period, both platforms together."""
    configure(spark)
    content = models_from_dir(spark, raw_dir).mart_content_performance
    return engagement_phases(content.where(F.col("engagement_rate").isNotNull() & in_period(F.col("published_at"))))
