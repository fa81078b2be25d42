"""Phases of engagement and distinct comments of periods, against exact answers on rows made up for the test."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from engagelens.functions import clean_text, parse_text_timestamp
from engagelens.plans import phases, sketches
from engagelens.sources.raw import read_raw
from engagelens.sources.warehouse import Warehouse


def _cost(rates, counts, starts):
    n = len(rates)
    noise = sum((rates[i] - rates[i - 1]) ** 2 / (1 / counts[i] + 1 / counts[i - 1]) for i in range(1, n)) / (n - 1)
    error = 0.0
    for begin, end in zip(starts, [*starts[1:], n], strict=True):
        mean = np.average(rates[begin:end], weights=counts[begin:end])
        error += sum(c * (x - mean) ** 2 for x, c in zip(rates[begin:end], counts[begin:end], strict=True))
    return error + 3 * noise * math.log(n) * len(starts)


def test_cut_is_the_best_of_all():
    draw = random.Random(1)
    for n in range(3, 10):
        for _ in range(12):
            rates = np.array([draw.choice([2.0, 2.5, 9.0]) + draw.random() for _ in range(n)])
            counts = np.array([draw.randint(1, 9) for _ in range(n)], float)
            every = [[0, *rest] for k in range(n) for rest in itertools.combinations(range(1, n), k)]
            assert phases.cut_into_phases(rates, counts) == min(every, key=lambda s: (_cost(rates, counts, s), len(s)))
    assert phases.cut_into_phases(np.full(20, 3.3), np.ones(20)) == [0]
    assert phases.cut_into_phases(np.array([1.0, 9.0]), np.ones(2)) == [0]


def test_planted_shift_is_found(spark):
    rows = [("ana" if i % 2 else None, i, (3.0 if i % 2 == 0 or i < 140 else 8.0) + (i * 7 % 5) / 10) for i in range(280)]
    content = spark.createDataFrame(rows, "account_name string, day int, rate double").select(
        "account_name", F.col("rate").cast("decimal(35,21)").alias("engagement_rate"),
        F.expr("timestamp'2025-03-03 12:00:00' + make_interval(0, 0, 0, day)").alias("published_at"))
    found = sorted(map(tuple, phases.engagement_phases(content).collect()), key=str)
    assert [(r[0], str(r[1]), str(r[2]), r[3], r[4]) for r in found] == [
        ("ana", "2025-03-03", "2025-07-14", 20, 70), ("ana", "2025-07-21", "2025-12-01", 20, 70),
        (None, "2025-03-03", "2025-12-01", 40, 140)]


def test_periods_are_answered_from_summaries_of_several_exports(spark, sf_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    raw = {p: read_raw(spark, sf_dir, f"{p}_comments") for p in ("instagram", "tiktok")}
    for part in (0, 1):
        sketches.add_export(wh, *[df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == part) for df in raw.values()])
    found = {tuple(r[:3]): r[3] for r in sketches.month_spans(wh).collect()}
    assert not [f for f in os.listdir(tmp_path) if f != "marts"]
    exact = {}
    for platform, df in raw.items():
        months: dict = {}
        dated = df.select(clean_text("comment_id"), F.to_date(F.trunc(F.to_date(parse_text_timestamp("comment_timestamp")), "month")))
        for comment, month in dated.dropna().distinct().collect():
            months.setdefault(month, set()).add(comment)
        for first, last in itertools.combinations_with_replacement(sorted(months), 2):
            exact[platform, first, last] = len(set().union(*(v for m, v in months.items() if first <= m <= last)))
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
