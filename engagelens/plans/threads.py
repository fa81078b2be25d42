"""Comment threads, waves of negative comments and changes of their labels.

Threads are followed by pointer doubling: each reply points to the comment it answers, and in every round
takes over where that comment points, so the distance covered doubles.  The number of rounds grows with the
logarithm of the deepest thread.  A round that settles no reply leaves only circles and what hangs below them.

Waves are found on time slots as long as the largest gap a wave may have.  Negative comments in one slot always
belong together, so each content is reduced to a row per slot before its slots are put in order, and all
comments of a wave are counted slot by slot.  A viral post never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelens.functions import clean_text, lower_clean, parse_text_timestamp, round_half_up, safe_ratio
from engagelens.plans.models import models_from_dir
from engagelens.schemas import NEGATIVE
from engagelens.session import configure, materialize
from engagelens.sources.raw import read_raw

KEY = ["platform", "comment_id"]
CONTENT = ["platform", "content_id"]
WAVE_GAP_HOURS = 6
WAVE_COMMENTS = 10


def reply_links(replies: DataFrame) -> DataFrame:
    """One parent for each reply of the raw table: of several, the greatest id."""
    links = replies.select(lower_clean("social_media").alias("platform"), clean_text("comment_id").alias("comment_id"),
                           clean_text("parent_comment_id").alias("parent_id")).dropna()
    return links.groupBy(*KEY).agg(F.max("parent_id").alias("parent_id"))


def thread_places(links: DataFrame) -> DataFrame:
    """``root_id`` and ``depth`` of every reply whose parents lead to a comment without a parent.

    Replies in a circle, or below one, have no place.
    """
    unsettled = materialize(links.select(*KEY, F.col("parent_id").alias("root_id"), F.lit(1).alias("depth")), "replies")
    settled = unsettled.limit(0)
    left, before = unsettled.count(), None
    while left and left != before:
        pointers = settled.withColumn("settled", F.lit(True)).union(unsettled.withColumn("settled", F.lit(False)))
        ahead = pointers.select("platform", F.col("comment_id").alias("root_id"), F.col("root_id").alias("next_id"),
                                F.col("depth").alias("farther"), "settled")
        moved = materialize(unsettled.join(ahead, ["platform", "root_id"], "left").select(
            *KEY, F.coalesce("next_id", "root_id").alias("root_id"),
            (F.col("depth") + F.coalesce("farther", F.lit(0))).alias("depth"),
            F.coalesce("settled", F.lit(True)).alias("settled")), "replies")
        settled = settled.union(moved.where("settled").drop("settled"))
        unsettled = moved.where("NOT settled").drop("settled")
        left, before = unsettled.count(), left
    return settled


def comment_threads(comments: DataFrame, replies: DataFrame) -> DataFrame:
    """One row for each thread: replies, depth and negative replies below its first comment."""
    comments = materialize(comments.select(*KEY, "content_id", "sentiment"), "comments")
    ids = comments.select(*KEY)
    links = materialize(reply_links(replies).join(ids, KEY, "left_semi").join(
        ids.withColumnRenamed("comment_id", "parent_id"), ["platform", "parent_id"], "left_semi"), "links")
    places = thread_places(links).join(comments.select(*KEY, "sentiment"), KEY)
    below = places.groupBy("platform", F.col("root_id").alias("comment_id")).agg(
        F.count(F.lit(1)).alias("replies"), F.max("depth").alias("max_depth"),
        F.count_if(F.col("sentiment") == NEGATIVE).alias("negative_replies"))
    roots = comments.join(links.select(*KEY), KEY, "left_anti")
    return roots.join(below, KEY, "left").select(
        "platform", F.col("comment_id").alias("root_comment_id"), "content_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("replies", "max_depth", "negative_replies")])


def negative_comment_waves(comments: DataFrame, accounts: DataFrame, gap_hours: int = WAVE_GAP_HOURS,
                           least: int = WAVE_COMMENTS) -> DataFrame:
    """Runs of at least ``least`` negative comments on a content, each at most ``gap_hours`` after the one before.

    ``accounts`` names each content's account.  ``comments`` counts all comments from the wave's first to its last.
    """
    gap = gap_hours * 3600
    time = F.col("comment_timestamp")
    timed = materialize(comments.where(F.col("content_id").isNotNull() & time.isNotNull()).select(
        *CONTENT, "comment_timestamp", "sentiment", F.floor(F.unix_seconds(time) / gap).alias("slot")), "timed-comments")
    slots = timed.where(F.col("sentiment") == NEGATIVE).groupBy(*CONTENT, "slot").agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("negative"))
    order = Window.partitionBy(*CONTENT).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    waves = (slots.withColumn("begins", (F.coalesce(pause, F.lit(2**62)) > gap * 1_000_000).cast("int"))
             .withColumn("wave", F.sum("begins").over(order)).groupBy(*CONTENT, "wave").agg(
                 F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                 F.sum("negative").alias("negative_comments"), F.min("slot").alias("from"), F.max("slot").alias("to"))
             .where(F.col("negative_comments") >= least).drop("wave"))
    waves = materialize(waves, "waves")
    spans = waves.select(*CONTENT, "started_at", "ended_at", F.explode(F.sequence("from", "to")).alias("slot"))
    totals = timed.join(spans, [*CONTENT, "slot"]).where(time.between(F.col("started_at"), F.col("ended_at"))).groupBy(
        *CONTENT, "started_at").agg(F.count(F.lit(1)).alias("comments"))
    return waves.join(totals, [*CONTENT, "started_at"]).join(accounts, CONTENT, "left").select(
        *CONTENT, "account_name", "started_at", "ended_at", "negative_comments", "comments",
        round_half_up(safe_ratio(F.col("negative_comments"), F.col("comments")), 4).alias("negative_share"))


def sentiment_rescorings(raw: DataFrame, platform: str) -> DataFrame:
    """How often a later version of a comment took each label after each other one.

    ``raw`` is one raw comment table.  Versions are in the order in which staging ranks them, exact repeats
    count once, and labels are kept as they are, NULL and unknown ones too.
    """
    order = [F.col("_time").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in raw.columns]]
    versions = Window.partitionBy("_comment").orderBy(*order)
    label = lower_clean("predicted_sentiment")
    steps = (raw.distinct().withColumn("_comment", clean_text("comment_id")).where(F.col("_comment").isNotNull())
             .withColumn("_time", parse_text_timestamp("comment_timestamp"))
             .select("_comment", F.row_number().over(versions).alias("version"), F.lag(label).over(versions).alias("from_label"),
                     label.alias("to_label")).where("version > 1"))
    per_comment = steps.groupBy("from_label", "to_label", "_comment").agg(F.count(F.lit(1)).alias("n"))
    return per_comment.groupBy(F.lit(platform).alias("platform"), "from_label", "to_label").agg(
        F.sum("n").alias("rescorings"), F.count(F.lit(1)).alias("comments"))


def sentiment_rescoring_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Changes of label between the versions of both platforms' comments."""
    configure(spark)
    found = [sentiment_rescorings(read_raw(spark, raw_dir, f"{p}_comments"), p) for p in ("instagram", "tiktok")]
    return found[0].union(found[1])


def comment_reply_depth_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Threads of all comments in ``raw_dir``, with or without replies."""
    configure(spark)
    return comment_threads(models_from_dir(spark, raw_dir).mart_comment_sentiment, read_raw(spark, raw_dir, "comment_replies"))


def negative_comment_waves_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    models = models_from_dir(spark, raw_dir)
    accounts = models.stg_instagram_media.select(*CONTENT, "account_name").union(
        models.stg_tiktok_posts.select(*CONTENT, "account_name"))
    return negative_comment_waves(models.mart_comment_sentiment, accounts)
