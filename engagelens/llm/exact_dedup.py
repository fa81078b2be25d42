"""Exact duplicates: documents whose texts are equal once ASCII white space is deleted.

Equal texts are combined in three steps, and each step groups by the full content beside its
SHA-256, so only texts that are really equal ever meet:

1. Every input partition combines its own copies.
2. The partitions' rows are merged within salted digest groups.  A partition has one salt, so a
   text that fills a third of the table reaches ``SALTS`` tasks, not one.
3. The winners of all salts are combined into one row for each text.

Documents then find their group by digest; a group with more than a thousandth of all documents
is broadcast (there are fewer than a thousand of them), so that no task gets them all.

Of equal texts, the document with the most characters in its original text stays, then that with
the smallest ``doc_id`` (none last); if the very same row occurs several times, one of them.  A null
text counts as empty, and all empty texts are equal.  Texts are compared whole, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.texts import join_groups, read_table
from engagelens.session import materialize

SALTS = 32


def content(text: Column) -> Column:
    """A text without ASCII white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def digest(contents: Column) -> Column:
    return F.unhex(F.sha2(contents, 256))


def text_groups(documents: DataFrame) -> DataFrame:
    """``digest``, ``size`` and ``keep`` (characters and id of the document that stays) of each distinct text."""
    # The greatest place stays: most characters, then an id, then the smallest id.
    place = F.struct(F.length(F.coalesce("text", F.lit(""))).alias("chars"), F.col("doc_id").isNotNull().alias("has_id"),
                     F.bitwise_not("doc_id").alias("reversed_id"))
    rows = documents.select(place.alias("place"), content(F.col("text")).alias("content")).select(
        digest(F.col("content")).alias("digest"), (F.spark_partition_id() % SALTS).alias("salt"), "content", "place")
    merged = rows.groupBy("digest", "salt", "content").agg(F.max("place").alias("place"), F.count("*").alias("size"))
    combined = merged.groupBy("digest", "content").agg(F.max("place").alias("place"), F.sum("size").alias("size"))
    # Two texts with one digest would stop the job here rather than be taken for copies.
    single = combined.groupBy("digest").agg(F.max("place").alias("place"), F.sum("size").alias("size"),
                                            F.count("*").alias("texts"))
    return single.select("digest", F.when(F.col("texts") == 1, F.col("size")).otherwise(
        F.raise_error(F.lit("different texts share a SHA-256"))).alias("size"),
        F.struct("place.chars", F.bitwise_not("place.reversed_id").alias("doc_id")).alias("keep"))


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` and ``digest`` with ``keep_id``, ``group_size`` and ``kept``."""
    chars = F.length(F.coalesce("text", F.lit(""))).alias("chars")
    rows = documents.select("doc_id", chars, digest(content(F.col("text"))).alias("digest"))
    members = materialize(rows.groupBy("doc_id", "chars", "digest").agg(F.count("*").cast("int").alias("times")), "members")
    groups = materialize(text_groups(documents), "groups")
    stays = F.struct("chars", "doc_id").eqNullSafe(F.col("keep"))
    return join_groups(members, groups, "digest", "size").select(
        "doc_id", "digest", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"), stays.alias("stays"),
        F.explode(F.sequence(F.lit(1), "times")).alias("copy")).select(
        "doc_id", "digest", "keep_id", "group_size", (F.col("stays") & (F.col("copy") == 1)).alias("kept"))


def duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of them stays."""
    groups = duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
