"""Continuously maintained comment tables from streaming exports.

Both raw comment tables are read as file streams.  Each micro-batch is merged
into the comment mart by (platform, comment id), which keeps each comment's
winning version as staging chooses it: latest comment time (NULL earliest),
then the greatest raw row.  An older version arriving late changes nothing, and
no watermark is used, so no lateness limit drops rows.  A batch writes only the
comments that are new or replaced.

Sentiment counts and hourly volumes are kept as sums of small tables: each batch
adds its new comments and withdraws the versions they replace.  When the mart was
written anew since, they are counted again from it.

A batch that is replayed after a failure finds its counts by the batch's label and the
mart's rows by their values, so it leaves the same tables.  The checkpoint folder holds
only the progress over the input files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions import clean_text, lower_clean, parse_decimal, parse_text_timestamp
from engagelens.operators import greatest_per_key
from engagelens.plans.incremental import replacing_comments
from engagelens.plans.refresh import COMMENT_MART
from engagelens.schemas import NEGATIVE, NEUTRAL, POSITIVE, STG_COMMENTS
from engagelens.session import materialize
from engagelens.sources.warehouse import MOST_CHANGES, Warehouse, with_keys

RAW_COMMENT_COLUMNS = (
    "social_media", "post_id", "comment_id", "comment_timestamp", "predicted_sentiment",
    "confidence_sentiment",
)
RAW_COMMENT_SCHEMA = ", ".join(f"{c} string" for c in RAW_COMMENT_COLUMNS)
RAW = "_raw"

STREAM_COUNTS = "stream_sentiment_counts"
STREAM_HOURLY = "stream_hourly_comment_volume"


def read_comment_stream(spark: SparkSession, folder: str, platform: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw comment rows of one platform as they arrive in ``folder`` (Parquet files)."""
    reader = spark.readStream.schema(RAW_COMMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(F.lit(platform).alias("platform"), *RAW_COMMENT_COLUMNS)


def comment_versions(raw: DataFrame) -> DataFrame:
    """Raw rows with a comment id, parsed as the comment staging model parses them.

    The raw row comes first, so that it ranks versions of the same time.
    """
    return raw.select(
        F.struct(*RAW_COMMENT_COLUMNS).alias(RAW), "platform",
        clean_text("post_id").alias("content_id"),
        clean_text("comment_id").alias("comment_id"),
        parse_text_timestamp("comment_timestamp").alias("comment_timestamp"),
        lower_clean("predicted_sentiment").alias("sentiment"),
        parse_decimal("confidence_sentiment").alias("confidence_sentiment"),
    ).where(F.col("comment_id").isNotNull())


def _with_label(label: str) -> Column:
    return F.sum(F.when(F.col("sentiment") == label, F.col("times")).otherwise(0))


def sentiment_counts(comments: DataFrame) -> DataFrame:
    """Comments per content, by label; each row counts ``times``."""
    return comments.groupBy("platform", "content_id").agg(
        F.sum("times").alias("total"), _with_label(POSITIVE).alias("positive"),
        _with_label(NEUTRAL).alias("neutral"), _with_label(NEGATIVE).alias("negative"))


def hourly_volume(comments: DataFrame) -> DataFrame:
    """Comments per hour, without those that have no time; each row counts ``times``."""
    hour = F.date_trunc("hour", "comment_timestamp").alias("hour_start")
    return comments.where(F.col("comment_timestamp").isNotNull()).groupBy("platform", hour).agg(
        F.sum("times").alias("comments"), _with_label(NEGATIVE).alias("negative"))


SUMMARIES = {"mart": None, "counts": (STREAM_COUNTS, sentiment_counts), "hourly": (STREAM_HOURLY, hourly_volume)}


def _add_counts(warehouse: Warehouse, stored: DataFrame, replacing: DataFrame, sink: str, label: str) -> None:
    """Add a batch's comments to a summary and take out the versions they replace."""
    name, summarise = SUMMARIES[sink]
    if warehouse.last_full("marts", name) <= warehouse.last_full("marts", COMMENT_MART):
        warehouse.write_table(summarise(stored.withColumn("times", F.lit(1))), "marts", name)
    if not warehouse.has_label("marts", name, label):
        old = replacing.where("_old IS NOT NULL").select("_old.*", F.lit(-1).alias("times"))
        both = replacing.drop("_old").withColumn("times", F.lit(1)).unionByName(old)
        warehouse.add_rows(summarise(both), "marts", name, label)


def merge_batch(warehouse: Warehouse, raw: DataFrame, sink: str, label: str) -> None:
    """Merge one batch of raw rows, named by ``label``, and keep the sink's summary in step.

    Most comments arrive once and are new.  They are written as they come; only the others are
    shuffled to find the winning version.
    """
    versions = comment_versions(raw)
    if not warehouse.exists("marts", COMMENT_MART):
        warehouse.write_table(versions.limit(0), "marts", COMMENT_MART)
    contested = warehouse.contested_keys(versions, "marts", COMMENT_MART)
    # Raw rows are parsed again after the choice, so that each value is shuffled once.
    winners = greatest_per_key(with_keys(versions, contested, COMMENT_MART), F.struct("platform", "comment_id"), "_key",
                               [F.col("comment_timestamp")], [RAW])
    arrived = materialize(comment_versions(winners.select("_key.platform", f"{RAW}.*")), "arrived-comments")
    stored = warehouse.read_table("marts", COMMENT_MART, versions.schema, only=contested)
    merged = materialize(replacing_comments(stored, arrived, ["comment_timestamp", RAW]), "streamed-comments")
    replacing = merged.where("_old IS NOT NULL")
    # The new comments are counted before they join the mart, so that a replayed batch counts them as well.
    path = warehouse.prepare_rows(with_keys(versions, contested, COMMENT_MART, "left_anti").unionByName(
        merged.where("_old IS NULL").drop("_old")), "marts", COMMENT_MART)
    new = warehouse.spark.read.schema(versions.schema).parquet(path)
    if SUMMARIES[sink]:
        both = replacing.unionByName(new.withColumn("_old", F.lit(None).cast(merged.schema["_old"].dataType)))
        _add_counts(warehouse, warehouse.read_table("marts", COMMENT_MART, versions.schema), both, sink, label)
    if len(warehouse.current_versions("marts", COMMENT_MART)) > MOST_CHANGES:
        warehouse.change_rows(replacing.drop("_old").unionByName(new), "marts", COMMENT_MART)
        return
    if not new.isEmpty():
        warehouse.publish_rows(path)
    if not replacing.isEmpty():
        warehouse.change_rows(replacing.drop("_old"), "marts", COMMENT_MART)


def run_comment_stream(spark: SparkSession, instagram_dir: str, tiktok_dir: str, warehouse: Warehouse,
                       checkpoint: str, sink: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Run one sink ('mart', 'counts' or 'hourly') over the comment streams.

    With ``available_now`` the query processes what has arrived, in
    micro-batches, and stops; run it again with the same checkpoint to
    continue where it left off.  Otherwise the query keeps running and is
    returned for the caller to manage.
    """
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    streams = [read_comment_stream(spark, instagram_dir, "instagram", max_files_per_trigger),
               read_comment_stream(spark, tiktok_dir, "tiktok", max_files_per_trigger)]
    writer = (streams[0].unionByName(streams[1]).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: merge_batch(warehouse, batch, sink, f"{name}_{number}")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_mart(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_table("marts", COMMENT_MART).select(*STG_COMMENTS)


def _summed(warehouse: Warehouse, name: str, keys: list[str], values: list[str]) -> DataFrame:
    """Groups that still have a comment."""
    parts = warehouse.read_table("marts", name)
    return parts.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]).where(F.col(values[0]) > 0)


def stream_counts(warehouse: Warehouse) -> DataFrame:
    return _summed(warehouse, STREAM_COUNTS, ["platform", "content_id"], ["total", "positive", "neutral", "negative"])


def stream_hourly(warehouse: Warehouse) -> DataFrame:
    return _summed(warehouse, STREAM_HOURLY, ["platform", "hour_start"], ["comments", "negative"])
