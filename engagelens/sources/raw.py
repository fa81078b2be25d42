"""Access to raw export tables stored as Parquet, one ``<name>.parquet`` per table.

A table is a Parquet file or folder, or a folder of versions written by the
warehouse, of which the newest full one and all later ones count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from engagelens.schemas import RAW_TABLES

VERSION = "version-"


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def _hadoop(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, target = _hadoop(spark, path)
    return bool(fs.exists(target))


def file_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, target = _hadoop(spark, path)
    return int(fs.getContentSummary(target).getLength())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder in ascending order; none if it does not exist."""
    fs, target = _hadoop(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(target)) if fs.exists(target) else []


def versions(spark: SparkSession, table: str) -> list[str]:
    """Paths of a table's committed versions, oldest first.

    Spark writes ``_SUCCESS`` when all files of a version are in place.
    """
    found = [f"{table}/{name}" for name in child_names(spark, table) if name.startswith(VERSION)]
    return [path for path in found if path_exists(spark, f"{path}/_SUCCESS")]


def mark_written(spark: SparkSession, path: str) -> None:
    """Mark a version as committed whose files are in place."""
    fs, marker = _hadoop(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def current_paths(spark: SparkSession, table: str) -> list[str]:
    """The newest full version and what was added since, or the table itself if it has no versions."""
    found = versions(spark, table)
    full = max((i for i, path in enumerate(found) if path.endswith("-full")), default=0)
    return found[full:] or [table]


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table, every column text, in export column order."""
    return spark.read.parquet(*current_paths(spark, raw_path(raw_dir, name)))


class RawTables(Mapping):
    """The raw tables of a folder by name, each looked up when it is first asked for."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark, self.raw_dir = spark, raw_dir
        self.read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self.read:
            self.read[name] = read_raw(self.spark, self.raw_dir, name)
        return self.read[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def read_all_raw(spark: SparkSession, raw_dir: str) -> RawTables:
    return RawTables(spark, raw_dir)
