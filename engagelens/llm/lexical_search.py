"""Ranked lexical search: the best documents for each of a set of query items.

Every document is scored against every item by dense blocked matrix products.  A document's
impact for a term grows with the term's frequency in it and shrinks with its length; an item
weighs its terms by their rarity.  Impacts and weights are whole numbers held in float64:

* Items are taken in blocks.  A block's distinct terms form a compact vocabulary, cut into
  tiles whose partial sums stay below 2^53, so that each product is exact in any order.
* A tile of documents by terms times a tile of terms by items gives a tile of partial scores,
  which are added up as 64-bit integers.  Terms that no document of the tile holds are skipped.
* Of each tile of scores only those that reach the item's current last place are kept, equal
  ones included, so ties are settled by ``doc_id`` and not by the order of the data.

A task returns at most ``k`` rows for each item, and Spark ranks those of all tasks.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, of which only
A-Z is lower-cased.  A null or empty text has no terms: as a document it is never found, as an
item it finds nothing.  Repeated item rows are each ranked by themselves.  Documents without an
id come last among equals.  Very long texts are read whole, a megabyte at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from engagelens.llm.texts import read_table, word_runs
from engagelens.operators import top_n_per_group

TOP = 20
ITEMS_AT_ONCE = 512
TERMS_AT_ONCE = 1 << 15
TILE_DOCUMENTS = 512
TILE_TERMS = 2048
HELD_SCORES = 1 << 17
MOST_IMPACT = 10**6  # no impact reaches it
EXACT = 1 << 53

# Bytes that separate terms become spaces; A-Z becomes a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_runs(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of about a megabyte."""
    return word_runs((text or "").encode().translate(TERM_BYTES))


@dataclass(frozen=True)
class CorpusCounts:
    documents: int  # with at least one term
    terms: int  # with repeats
    holding: np.ndarray  # documents that hold each term of the vocabulary


@dataclass(frozen=True)
class ItemTile:
    """Weights of a run of the vocabulary, small enough for exact sums."""

    first: int
    weights: np.ndarray  # terms x items


def corpus_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> CorpusCounts:
    """Counts over all documents; tasks send one row for each term they met."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total, held = 0, set()
                for terms in term_runs(text.as_py()):
                    total += len(terms)
                    held.update(vocabulary.keys() & set(terms))
                found[[vocabulary[t] for t in held]] += 1
                found[size] += total > 0
                found[size + 1] += total
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": pa.array(place, pa.int64()), "n": pa.array(found[place], pa.int64())})

    summed = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = np.zeros(size + 2, np.int64)
    for row in summed.collect():  # one row for each term of the block at most
        counts[row["term"]] = row["n"]
    return CorpusCounts(int(counts[size]), int(counts[size + 1]), counts[:size])


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def item_tiles(items: list[Counter], vocabulary: dict[bytes, int], counts: CorpusCounts) -> Iterator[ItemTile]:
    """The items' weights, cut where a partial sum could pass 2^53."""
    weights = np.zeros((len(vocabulary), len(items)), np.int64)
    for column, terms in enumerate(items):
        for term, times in terms.items():
            place = vocabulary[term]
            weights[place, column] = times * term_weight(counts.documents, int(counts.holding[place]))
    limit = EXACT // MOST_IMPACT
    start = 0
    while start < len(weights):
        end = min(start + TILE_TERMS, len(weights))
        while end > start + 1 and weights[start:end].sum(axis=0).max() >= limit:
            end = start + (end - start) // 2
        tile = weights[start:end]
        while tile.any():  # one term repeated beyond the limit takes several tiles
            part = np.minimum(tile, limit - 1) if end == start + 1 else tile
            yield ItemTile(start, part.astype(np.float64))
            tile = tile - part
        start = end


class BestScores:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)  # scores below it cannot enter
        self.held = [np.zeros((0, 4), np.int64)]  # item, score, document has no id, doc_id

    def add(self, scores: np.ndarray, doc_ids: np.ndarray, missing: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        self.held.append(np.column_stack([item, scores[row, item], missing[row], doc_ids[row]]))
        if sum(map(len, self.held)) > HELD_SCORES + 2 * self.k * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        """Drop what is beyond place ``k``; equal scores go by ascending id."""
        held = np.concatenate(self.held)
        held = held[np.lexsort((held[:, 3], held[:, 2], -held[:, 1], held[:, 0]))]
        begins = np.searchsorted(held[:, 0], held[:, 0], "left")
        place = np.arange(len(held)) - begins
        last = held[place == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]
        self.held = [held[place < self.k]]
        return self.held[0]


def tile_scores(found: list[tuple[int, Counter]], tiles: list[ItemTile], counts: CorpusCounts,
                items: int) -> np.ndarray:
    """Scores of a tile of documents, each given by its length and its counts of vocabulary terms."""
    sizes = [len(c) for _, c in found]
    row = np.repeat(np.arange(len(found)), sizes)
    term = np.fromiter((t for _, c in found for t in c), np.int64, sum(sizes))
    times = np.fromiter((n for _, c in found for n in c.values()), np.int64, sum(sizes))
    length = np.array([75 + 25 * n * counts.documents // max(1, counts.terms) for n, _ in found], np.int64)
    impact = 10**9 * times // (1000 * times + 12 * length[row])
    scores = np.zeros((len(found), items), np.int64)
    for tile in tiles:
        inside = (term >= tile.first) & (term < tile.first + len(tile.weights))
        used, column = np.unique(term[inside] - tile.first, return_inverse=True)
        dense = np.zeros((len(found), len(used)))
        dense[row[inside], column] = impact[inside]
        scores += (dense @ tile.weights[used]).astype(np.int64)
    return scores


def _rank_block(documents: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``item`` (its place in ``texts``), ``doc_id`` and ``score`` of the best documents of each task."""
    items = [Counter(t for terms in term_runs(text) for t in terms) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items)))}
    counts = corpus_counts(documents, vocabulary)
    tiles = list(item_tiles(items, vocabulary, counts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestScores(len(items), k)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                found = []
                for text in part.column(1):
                    total, held = 0, Counter()
                    for terms in term_runs(text.as_py()):
                        total += len(terms)
                        held.update(map(vocabulary.get, terms))
                    held.pop(None, None)
                    found.append((total, held))
                ids = part.column(0)
                best.add(tile_scores(found, tiles, counts, len(items)),
                         ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False))
        item, score, missing, doc_id = best.settle().T
        yield pa.RecordBatch.from_pydict({
            "item": pa.array(item, pa.int32()), "doc_id": pa.array(doc_id, pa.int64(), mask=missing > 0),
            "score": pa.array(score, pa.int64())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item int, doc_id long, score long")


def _item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Item rows in blocks of a bounded number of items and words."""
    block, words = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        words += sum(map(len, term_runs(row["text"])))
        if len(block) >= ITEMS_AT_ONCE or words >= TERMS_AT_ONCE:
            yield block
            block, words = [], 0
    if block:
        yield block


def search(documents: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of every item.

    ``items`` has the columns ``item_id`` and ``text``.  Documents are read twice for each block of items.
    """
    spark = documents.sparkSession
    named = StructType([StructField("item", IntegerType()), StructField("item_id", items.schema["item_id"].dataType)])
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    result = spark.createDataFrame([], named).selectExpr(
        "item_id", "item AS rank", "CAST(NULL AS long) AS doc_id", "CAST(NULL AS long) AS score")
    for block in _item_blocks(items.select("item_id", "text")):
        best = top_n_per_group(_rank_block(documents, [r["text"] for r in block], k), ["item"], order, k, "rank")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], named)
        result = result.union(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
