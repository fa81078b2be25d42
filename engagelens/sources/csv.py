"""Reading export files as text.

Exports are UTF-8 CSV with a header row; fields are quoted with double
quotes when needed, a quote inside a field is doubled and line breaks inside
quoted fields are kept.  Every value is read as text, with no inference:
spaces and case are kept and literals such as 'NA' or 'null' stay text.
Malformed records fail the read by default instead of being padded or cut.

A file larger than ``WHOLE_FILE_BYTES`` is read by many tasks, also when quoted fields hold line breaks: the
quotes of each block are counted first, which tells whether the next block begins inside a field.  Its records
must end with ``\\n`` or ``\\r\\n`` and have quotes only around fields and doubled inside them.  Exports known to be
single-line can pass ``multiline=False``, which saves the counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.sources.raw import file_bytes

WHOLE_FILE_BYTES = 64 << 20
PIECES = "record string, block long, first_block long"
LEAST_PARTITIONS = "spark.sql.files.minPartitionNum"


def csv_path(csv_dir: str, name: str) -> str:
    return f"{csv_dir.rstrip('/')}/{name}.csv"


def _read(spark: SparkSession, path: str, multiline: bool = True, mode: str = "FAILFAST") -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", mode)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True,
                  mode: str = "FAILFAST") -> DataFrame:
    """All-text DataFrame of a CSV export, columns in header order."""
    whole = _read(spark, path, multiline, mode)
    if not multiline or mode == "DROPMALFORMED" or file_bytes(spark, path) <= WHOLE_FILE_BYTES:
        return whole
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in whole.columns)
    options = {"multiLine": "true", "quote": '"', "escape": '"', "mode": mode}
    return _records(spark, path).select(F.from_csv("record", schema, options).alias("fields")).select("fields.*")


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a large file without its header, each as its text in ``record``."""
    # Blocks must begin at the same places in every scan, also when the cluster grows in between.
    if not spark.conf.get(LEAST_PARTITIONS, None):
        spark.conf.set(LEAST_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_block_start").alias("block"))
    odd = F.length(F.regexp_replace("value", '[^"]+', "")) % 2
    blocks = lines.groupBy("block").agg(F.sum(odd).alias("odd")).orderBy("block").collect()  # a row for each block
    opened, inside, first = {}, False, None
    for row in blocks:
        opened[row["block"]] = first if inside else None
        if row["odd"]:
            inside = inside != bool(row["odd"] % 2)
            first = row["block"]
    records = lines.mapInArrow(_join_lines(opened, whole=True), PIECES).select("record")
    if any(block is not None for block in opened.values()):
        parts = F.sort_array(F.collect_list(F.struct("block", "record")))
        pieces = lines.mapInArrow(_join_lines(opened, whole=False), PIECES)
        records = records.union(pieces.groupBy("first_block").agg(
            F.array_join(F.transform(parts, lambda part: part["record"]), "\n").alias("record")).select("record"))
    if (lines.where("block = 0").first() or [""])[0].endswith("\r"):  # as in small files, such breaks become \n in fields too
        records = records.select(F.regexp_replace("record", "\r(\n|\\z)", "$1").alias("record"))
    return records.where("record != ''")


def _join_lines(opened: dict[int, int | None], whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the lines of each block to records.

    ``opened`` has every block, with the block where the record began in whose middle it begins.  Gives the
    ``whole`` records, or else the parts of those that lie in several blocks, with their first block.
    """

    def pieces(records: pa.Array, block: int, first: int | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            records.cast(pa.string()), pa.array([block] * len(records), pa.int64()), pa.array([first] * len(records), pa.int64())],
            ["record", "block", "first_block"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rest, inside, header = None, None, False, False
        for batch in batches:
            starts = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(starts)) + 1).tolist(), len(starts)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if starts[start] != block:
                    if rest is not None and not whole:
                        yield pieces(pa.array([rest]), block, opened[block] if inside else block)
                    block, rest = int(starts[start]), None
                    inside, header = opened[block] is not None, block == 0
                lines = batch.column("value").slice(start, end - start).cast(pa.large_string())
                if rest is not None:
                    lines = pa.concat_arrays([pa.array([rest], pa.large_string()), lines])
                quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
                after = (np.cumsum(quotes) + inside) % 2 == 1
                begins = np.flatnonzero(np.concatenate([[True], ~after[:-1]]))
                records = pc.binary_join(pa.LargeListArray.from_arrays(
                    pa.array([*begins, len(lines)], pa.int64()), lines), pa.scalar("\n", pa.large_string()))
                rest = records[-1].as_py() if after[-1] else None
                records = records[:-1] if after[-1] else records
                if not len(records):
                    continue
                if inside:
                    if not whole:
                        yield pieces(records[:1], block, opened[block])
                    records, inside = records[1:], False
                if header:
                    named = next((i for i, record in enumerate(records) if record.as_py().strip("\r")), None)
                    if named is None:
                        continue
                    records, header = records[named + 1:], False
                if whole:
                    yield pieces(records, block, None)
        if rest is not None and not whole:
            yield pieces(pa.array([rest]), block, opened[block] if inside else block)

    return join


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header row, without reading the data."""
    return _read(spark, path).columns


def csv_has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a record follows the header; reads no further."""
    return not _read(spark, path).isEmpty()
