"""Per-group ranking and global top-k.

``row_number`` is the only ranking used, so ties never return extra rows;
callers pass a complete order.  Filtering on the rank directly lets Spark
insert a ``WindowGroupLimit`` before the shuffle, so a hot group is cut
to N rows per input partition before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) <= n)
    if rank_name:
        return ranked.withColumnRenamed(_RANK, rank_name)
    return ranked.drop(_RANK)


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The single best row of each group."""
    return top_n_per_group(df, keys, order, 1)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top ``k``; planned as TakeOrderedAndProject (per-partition heaps)."""
    return df.orderBy(*order).limit(k)
