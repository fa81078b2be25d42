"""Distinct comments of any period from small daily summaries.

Each platform and day has one HyperLogLog sketch of its comment ids.  Sketches merge without loss, so a period
is answered by merging its days, and a comment that occurs on several of them counts once.  A later export is
summarised by itself and added; earlier exports are not read again.  With ``PRECISION`` 14 the standard error
is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions import clean_text, parse_text_timestamp
from engagelens.session import configure, warehouse_dir
from engagelens.sources.raw import read_raw
from engagelens.sources.warehouse import Warehouse

PRECISION = 14
SUMMARIES = "comment_day_sketches"


def daily_sketches(raw: DataFrame, platform: str) -> DataFrame:
    """One sketch for each day of a raw comment table; rows without an id or a time are left out."""
    dated = raw.select(clean_text("comment_id").alias("comment_id"),
                       F.to_date(parse_text_timestamp("comment_timestamp")).alias("day")).dropna()
    return dated.groupBy(F.lit(platform).alias("platform"), "day").agg(
        F.hll_sketch_agg("comment_id", PRECISION).alias("sketch"))


def add_export(warehouse: Warehouse, instagram: DataFrame, tiktok: DataFrame) -> None:
    """Summarise one export of both comment tables and add it to the stored summaries."""
    found = daily_sketches(instagram, "instagram").union(daily_sketches(tiktok, "tiktok"))
    if warehouse.exists("marts", SUMMARIES):
        warehouse.add_rows(found, "marts", SUMMARIES)
    else:
        warehouse.write_table(found, "marts", SUMMARIES)


def distinct_comments(warehouse: Warehouse, periods: DataFrame) -> DataFrame:
    """``periods`` (``platform``, ``first_day``, ``last_day`` and others) with ``distinct_comments``."""
    days = warehouse.read_table("marts", SUMMARIES).groupBy("platform", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    named = periods.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return named.join(days, ["platform", "day"]).groupBy(*periods.columns).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_comments"))


def month_spans(warehouse: Warehouse) -> DataFrame:
    """Distinct comments of every span of whole months from one with comments to another."""
    months = warehouse.read_table("marts", SUMMARIES).select(
        "platform", F.trunc("day", "month").alias("first_month")).distinct()
    spans = months.join(months.withColumnRenamed("first_month", "last_month"), "platform").where("first_month <= last_month")
    periods = spans.select("platform", "first_month", "last_month", F.col("first_month").alias("first_day"),
                           F.last_day("last_month").alias("last_day"))
    return distinct_comments(warehouse, periods).drop("first_day", "last_day")


def period_sketches_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarise both comment tables anew, then answer all spans of months from the summaries."""
    configure(spark)
    warehouse = Warehouse(spark, f"{warehouse_dir(spark)}/sketches")
    found = daily_sketches(read_raw(spark, raw_dir, "instagram_comments"), "instagram").union(
        daily_sketches(read_raw(spark, raw_dir, "tiktok_comments"), "tiktok"))
    warehouse.write_table(found, "marts", SUMMARIES)
    return month_spans(warehouse)
