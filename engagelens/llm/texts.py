"""Small helpers the text operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACE = re.compile(rb"[\x20\x09-\x0D]")
LETTERS = re.compile(r"[^\W\d_]+")


#: Texts travel to Python workers in batches of about this size, however long they are.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of whole texts; Arrow batches are bounded by bytes from here on."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_hash(text: Column) -> Column:
    """A 64-bit hash of a text; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, where ``groups`` has one row for each ``key``.

    ``size`` is the number of rows in each group.  Groups with over a thousandth of all rows, fewer
    than a thousand, are broadcast, so that their rows need not meet in one task.  Both inputs are
    read twice and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.where(F.col(size) * 1000 > total))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(F.col(size) * 1000 <= total), key)
    return rows.join(hot, key).unionByName(rest)


def word_runs(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The ASCII-space separated words of ``data``, in lists of about ``size`` bytes.

    A long text is cut at white space, so that its words never exist all at once.
    """
    start = 0
    while len(data) - start > size:
        cut = SPACE.search(data, start + size)
        if cut is None:
            break
        yield data[start:cut.start()].split()
        start = cut.end()
    yield data[start:].split()


def text_slices(text: str, size: int = 1 << 18) -> Iterator[str]:
    """``text`` in slices of about ``size`` characters, cut at spaces or line ends."""
    start = 0
    while len(text) - start > size:
        cut = min((p for p in (text.find(" ", start + size), text.find("\n", start + size)) if p >= 0),
                  default=-1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def slice_batches(texts, size: int = 1 << 20) -> Iterator[tuple[list[int], list[str]]]:
    """Slices of many texts with the number of the text each comes from, about
    ``size`` characters at a time; a null text counts as empty."""
    owners: list[int] = []
    slices: list[str] = []
    held = 0
    for number, text in enumerate(texts):
        for part in text_slices(text or ""):
            owners.append(number)
            slices.append(part)
            held += len(part)
            if held >= size:
                yield owners, slices
                owners, slices, held = [], [], 0
    if slices:
        yield owners, slices


class WordTable:
    """Values computed once per distinct word and looked up for every occurrence.

    ``compute`` turns a list of words into a float array with one row each.  At
    most ``limit`` words are remembered between calls; then the table starts anew.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.codes: dict[str, int] = {}
        self.values = np.zeros((0, 0), np.float32)
        self.used = 0

    def lookup(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The table and, for each word, its row in it."""
        if self.used > self.limit:
            self.codes, self.used = {}, 0
        codes = self.codes
        new = [w for w in dict.fromkeys(words) if w not in codes]
        if new:
            rows = self.compute(new)
            if self.used + len(new) > len(self.values):
                grown = np.zeros((2 * (self.used + len(new)), rows.shape[1]), np.float32)
                if self.used:
                    grown[:self.used] = self.values[:self.used]
                self.values = grown
            self.values[self.used:self.used + len(new)] = rows
            codes.update(zip(new, range(self.used, self.used + len(new)), strict=True))
            self.used += len(new)
        return self.values, np.fromiter(map(codes.__getitem__, words), np.int64, len(words))


def labelled_sample(documents: DataFrame, labels: DataFrame, by: str, per_class: int,
                    max_chars: int) -> pd.DataFrame:
    """At most ``per_class`` documents of each value of ``by``, for fitting a model.

    ``labels`` holds ``doc_id`` and the label columns.  Documents are taken in the
    order of a hash of their id, so the choice does not depend on how the tables are
    partitioned; documents without text or of more than ``max_chars`` characters are
    left out.  The number of labels of each value first sets a bound on that hash, which
    leaves about half as many again as are wanted to be ranked.  Only the chosen ids
    (a bounded number) are broadcast to the text scan.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(by).isNotNull()).withColumn(
        "_hash", F.shiftrightunsigned(F.xxhash64("doc_id"), 1))
    share = F.least(F.lit(1.0), F.lit(1.5 * per_class) / F.count("*"))
    bounds = usable.groupBy(by).agg((share * float(2**63)).alias("_bound"))  # a row for each value
    order = Window.partitionBy(by).orderBy("_hash", "doc_id")
    chosen = (usable.join(F.broadcast(bounds), by).where(F.col("_hash") <= F.col("_bound"))
              .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_class)
              .drop("_place", "_hash", "_bound").dropDuplicates(["doc_id"]))
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    found = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    return found.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
