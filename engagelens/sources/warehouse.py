"""Layered storage: raw and mart tables as Parquet folders, staging and
intermediate models as views, found by layer and name.

Every write of a table adds a folder ``<root>/<layer>/<name>.parquet/version-<time>-<label>-<kind>``.
Spark's job commit leaves a ``_SUCCESS`` marker there, and from then on readers
take that version.  A reader keeps the versions it began with, so tables can be
rebuilt while they are read, and a write that stops midway changes nothing.

``full``     the whole table
``add``      rows added to it, such as a later load of a raw table
``change``   rows that replace those with the same key, or are new (``MODEL_KEYS`` names the keys)

So a later load writes in proportion to its own size.  A table is written in full again
after ``MOST_CHANGES`` changes.  Superseded versions stay until their owner removes them
(``superseded`` lists them).

Views are stored as well: each view layer has a table ``views`` of the models published
there (``engagelens.plans.publish`` reads them).  The staging layer may also hold stored copies of its models, which
later loads build upon.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from engagelens.operators import greatest_per_key, union_all
from engagelens.schemas import MODEL_KEYS
from engagelens.session import materialize
from engagelens.sources.raw import VERSION, mark_written, versions

TABLE_LAYERS = ("raw", "marts")
VIEW_LAYERS = ("staging", "intermediate")
LAYERS = ("raw", "staging", "intermediate", "marts")
VIEWS = "views"
MOST_CHANGES = 32
KEY_HASH = "_key_hash"
# So many hashes, some 30 bytes each, are sent to a task at once to pick out rows.
MOST_BROADCAST_KEYS = 2_000_000


class IncompleteTableError(RuntimeError):
    """A stored table is missing or was not committed completely."""


def overlay(table: DataFrame, changes: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``table`` with the rows of ``changes`` in place of those that share their key."""
    keys = list(keys)
    return table.join(changes.select(*keys), keys, "left_anti").unionByName(changes).select(*table.columns)


def with_keys(rows: DataFrame, hashes: Sequence[DataFrame] | None, name: str, how: str = "left_semi") -> DataFrame:
    """The ``rows`` of table ``name`` whose key has one of the ``hashes``; with ``left_anti``, all others.

    ``hashes`` are dealt over one or more parts by their remainder, so that no row is shuffled however many there are.
    """
    if hashes is None:
        return rows
    key = F.xxhash64(*[rows[c] for c in MODEL_KEYS[name]])
    return union_all([rows.where(F.pmod(key, F.lit(len(hashes))) == i).join(F.broadcast(part), key == part[KEY_HASH], how)
                      for i, part in enumerate(hashes)])


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.layer_dir(layer)}/{name}.parquet"

    def layer_dir(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root.rstrip('/')}/{layer}"

    def versions(self, layer: str, name: str) -> list[str]:
        """Committed versions, oldest first."""
        return versions(self.spark, self.path(layer, name))

    def current_versions(self, layer: str, name: str) -> list[str]:
        """The last full version and all later ones."""
        full = self.last_full(layer, name)
        return [v for v in self.versions(layer, name) if v.rsplit("/", 1)[1] >= full]

    def superseded(self, layer: str, name: str) -> list[str]:
        """Versions that new readers no longer use: all before the last full one."""
        full = self.last_full(layer, name)
        return [v for v in self.versions(layer, name) if v.rsplit("/", 1)[1] < full]

    def last_version(self, layer: str, name: str) -> str:
        """Name of the newest version, empty if there is none; the names of all tables sort by time."""
        return max((v.rsplit("/", 1)[1] for v in self.versions(layer, name)), default="")

    def last_full(self, layer: str, name: str) -> str:
        """Name of the newest version that holds the whole table."""
        return max((v.rsplit("/", 1)[1] for v in self.versions(layer, name) if v.endswith("-full")), default="")

    def has_label(self, layer: str, name: str, label: str) -> bool:
        """Whether a current version was written under ``label``."""
        return any(v.rsplit("-", 2)[1] == _label(label) for v in self.current_versions(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def new_version(self, layer: str, name: str, kind: str = "full", label: str | None = None) -> str:
        """A path for the next version; it sorts after all committed ones."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        last = max((v.rsplit(VERSION, 1)[1].split("-")[0] for v in self.versions(layer, name)), default="")
        if stamp <= last:
            stamp = last + "1"
        return f"{self.path(layer, name)}/{VERSION}{stamp}-{_label(label or uuid.uuid4().hex[:8])}-{kind}"

    def write_table(self, df: DataFrame, layer: str, name: str, label: str | None = None) -> DataFrame:
        """Publish ``df`` as the table's new version and return that version."""
        path = self.new_version(layer, name, label=label)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def add_rows(self, df: DataFrame, layer: str, name: str, label: str | None = None) -> None:
        """Add ``df`` to a stored table."""
        df.write.parquet(self.new_version(layer, name, "add", label))

    def prepare_rows(self, df: DataFrame, layer: str, name: str) -> str:
        """Write ``df`` where ``publish_rows`` can add it to a stored table; return its path.

        Until then only those who know the path read it.
        """
        path = self.new_version(layer, name, "add")
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        return path

    def publish_rows(self, path: str) -> None:
        """Add prepared rows to their table."""
        mark_written(self.spark, path)

    def change_rows(self, df: DataFrame, layer: str, name: str, label: str | None = None) -> None:
        """Put the rows of ``df``, one for each key, in place of those with the same key."""
        if len(self.current_versions(layer, name)) > MOST_CHANGES:
            self.write_table(overlay(self.read_table(layer, name, df.schema), df, MODEL_KEYS[name]), layer, name, label)
        else:
            df.write.parquet(self.new_version(layer, name, "change", label))

    def contested_keys(self, rows: DataFrame, layer: str, name: str) -> list[DataFrame]:
        """Hashes of the keys that ``rows`` has several times or shares with the stored table, as ``read_table`` takes them.

        Only hashes are shuffled, not the rows.
        """
        keys = F.xxhash64(*MODEL_KEYS[name]).alias(KEY_HASH)
        stored = self.spark.read.schema(rows.schema).parquet(*self.current_versions(layer, name))
        both = rows.select(keys, F.lit(True).alias("arrived")).union(stored.select(keys, F.lit(False)))
        found = both.groupBy(KEY_HASH).agg(F.count("*").alias("times"), F.bool_or("arrived").alias("arrived"))
        contested = materialize(found.where("arrived AND times > 1").select(KEY_HASH), "contested-keys")
        parts = contested.count() // MOST_BROADCAST_KEYS + 1
        return [contested.where(F.pmod(KEY_HASH, F.lit(parts)) == i) for i in range(parts)]

    def read_table(self, layer: str, name: str, schema: StructType | None = None,
                   only: Sequence[DataFrame] | None = None) -> DataFrame:
        """A stored table; with ``schema``, columns that a version lacks are NULL.

        ``only`` has hashes of the keys to read.
        """
        found = self.current_versions(layer, name)
        if not found:
            raise IncompleteTableError(f"{layer}.{name} is missing or incomplete")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        changes = [v for v in found if v.endswith("-change")]
        table = with_keys(reader.parquet(*[v for v in found if v not in changes]), only, name)
        if not changes:
            return table
        changed = reader.schema(schema or table.schema).parquet(*changes)
        if len(changes) == 1:
            changed = with_keys(changed, only, name)
        else:  # the newest version of each key; version names sort by time
            written = F.regexp_extract("_metadata.file_path", f"/({VERSION}[^/]*)/[^/]*$", 1)
            key = F.struct(*MODEL_KEYS[name])
            dated = with_keys(changed.select("*", written.alias("_version")), only, name)
            changed = greatest_per_key(dated, key, "_key", [F.col("_version")], changed.columns).drop("_key")
        return overlay(table, changed, MODEL_KEYS[name])

    def publish_views(self, layer: str, names: Iterable[str]) -> None:
        """Store that ``layer`` publishes these models as views."""
        if layer not in VIEW_LAYERS:
            raise ValueError(f"layer {layer!r} holds tables, not views")
        self.write_table(self.spark.createDataFrame([(n,) for n in names], "name string"), layer, VIEWS)

    def published_views(self, layer: str) -> list[str]:
        return sorted(r["name"] for r in self.read_table(layer, VIEWS).collect()) if self.exists(layer, VIEWS) else []


def _label(text: str) -> str:
    return re.sub(r"\W", "_", text)
