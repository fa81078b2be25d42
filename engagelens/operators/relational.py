"""Anti-joins, repeated keys and unpivoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphans(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key (left anti-join).

    The parent side is reduced to its distinct keys first, so repeated
    parents never multiply and the shuffle carries one row per key.
    """
    keys = parent.select(parent_key.alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    candidates = child.withColumn("__ck", child_key).where(F.col("__ck").isNotNull())
    return candidates.join(keys, candidates["__ck"] == keys["__pk"], "left_anti").drop("__ck")


def repeated_keys(df: DataFrame, key: Column, min_rows: int = 2) -> DataFrame:
    """Distinct non-NULL key values that occur in ``min_rows`` or more rows."""
    return (
        df.select(key.alias("key")).where(F.col("key").isNotNull())
        .groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= min_rows)
    )


def unpivot(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
            metric_name: str = "metric", value_name: str = "value") -> DataFrame:
    """Turn metric columns into (metric, value) rows in a single scan; NULLs kept."""
    return df.unpivot(list(ids), list(metrics), metric_name, value_name)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack DataFrames by column name, duplicates kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
