"""Keep one row per key: the greatest under a lexicographic order.

Rows are ranked within their key by the ordering columns and then by the
raw values column by column (descending, NULL lowest, text in binary
order), so the result is deterministic under any partitioning.  Filtering
on ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit``
before the shuffle: every input partition keeps one candidate per key, so
a key that holds a third of all rows reaches the shuffle as one row per
partition instead of landing whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__key"
_RANK = "__rank"


def _q(name: str) -> str:
    return f"`{name}`"


def greatest_per_key(df: DataFrame, key: Column, key_name: str,
                     order: Sequence[Column] = (),
                     row_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``.

    Rows are ranked by ``order`` (earlier columns first) and then by the raw
    values of ``row_columns`` (default: all columns, in table order).  The
    result has ``key_name`` followed by ``row_columns`` of the winning row.
    """
    cols = list(row_columns if row_columns is not None else df.columns)
    order_names = [f"__o{i}" for i in range(len(order))]
    prepared = df.select(
        key.alias(_KEY),
        *[o.alias(n) for o, n in zip(order, order_names)],
        *[F.col(_q(c)) for c in cols],
    ).where(F.col(_KEY).isNotNull())
    ranking = [F.col(n).desc_nulls_last() for n in order_names] + [F.col(_q(c)).desc_nulls_last() for c in cols]
    w = Window.partitionBy(_KEY).orderBy(*ranking)
    return (
        prepared.withColumn(_RANK, F.row_number().over(w))
        .where(F.col(_RANK) == 1)
        .select(F.col(_KEY).alias(key_name), *[F.col(_q(c)) for c in cols])
    )
