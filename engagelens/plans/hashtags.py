"""How content with a hashtag in its caption engages, against the rest of its account.

An account's other content is not looked up for each hashtag: its mean follows from the account's total less
that of the content with the hashtag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions import in_period, round_half_up
from engagelens.plans import staging
from engagelens.plans.models import Models
from engagelens.session import configure, materialize
from engagelens.sources.raw import read_all_raw

# Letters, combining marks, decimal digits and underscores right after '#'.
HASHTAG = r"#([\p{L}\p{M}\p{Nd}_]+)"


def hashtags(caption: str):
    """The distinct hashtags of a caption in lower case; a run without a letter is none."""
    found = F.transform(F.regexp_extract_all(caption, F.lit(HASHTAG), 1), F.lower)
    return F.array_distinct(F.filter(found, lambda tag: tag.rlike(r"\p{L}")))


def hashtag_engagement(content: DataFrame) -> DataFrame:
    """Mean rate with and without each hashtag per account.

    ``content`` has ``account_name`` (NULL is one group), ``caption`` and ``engagement_rate``.
    """
    totals = content.groupBy("account_name").agg(F.count(F.lit(1)).alias("n"), F.sum("engagement_rate").alias("total"))
    tagged = content.select("account_name", "engagement_rate", F.explode(hashtags("caption")).alias("hashtag")).groupBy(
        "account_name", "hashtag").agg(F.count(F.lit(1)).alias("contents"), F.sum("engagement_rate").alias("tagged"))
    both = tagged.join(totals.withColumnRenamed("account_name", "account"), F.col("account_name").eqNullSafe(F.col("account")))
    return both.select(
        "account_name", "hashtag", "contents",
        round_half_up(F.try_divide("tagged", "contents"), 2).alias("avg_engagement_rate"),
        round_half_up(F.try_divide(F.col("total") - F.col("tagged"), F.col("n") - F.col("contents")), 2).alias("avg_rate_without"))


def hashtag_engagement_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hashtags of Instagram content published in the reporting period."""
    configure(spark)
    raw = read_all_raw(spark, raw_dir)
    media = materialize(staging.stg_instagram_media(raw["instagram_media"], ["caption"]), "media")
    performance = Models(raw, staged={"stg_instagram_media": media.drop("caption")}).mart_content_performance
    rated = performance.where((F.col("platform") == "instagram") & F.col("engagement_rate").isNotNull()
                              & in_period(F.col("published_at")))
    return hashtag_engagement(rated.join(media.select("content_id", "caption"), "content_id"))
