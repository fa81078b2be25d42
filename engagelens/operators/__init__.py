"""Relational building blocks: keyed deduplication, per-group ranking,
anti-joins, repeated-key detection and unpivoting."""

from engagelens.operators.dedup import greatest_per_key
from engagelens.operators.ranking import best_per_group, top_k, top_n_per_group
from engagelens.operators.relational import orphans, repeated_keys, union_all, unpivot

__all__ = [
    "greatest_per_key", "best_per_group", "top_k", "top_n_per_group",
    "orphans", "repeated_keys", "union_all", "unpivot",
]
