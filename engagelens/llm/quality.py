"""Document quality from random-indexing word vectors and a small neural network.

Every token is hashed to one of ``SLOTS`` slots, and each slot has a sparse random index
vector.  A token's vector is the sum of the index vectors around its slot's occurrences in
all documents, labelled or not.  A document is the mean of its tokens' vectors.  Repeating the previous token and writing in capitals count as tokens of
their own, so that such text looks different from prose.  A two-layer network turns the
document vector into a probability, whose temperature is set on documents the network
has not seen.

A null or empty text has the zero vector and is scored like any other.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.texts import WordTable, labelled_sample, read_table, slice_batches

TOKENS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
SLOTS = 1 << 18
DIMENSIONS = 32
NONZERO = 4
NEIGHBOURS = 2
# Rows after those of the slots: the gap between documents, and the markers.
GAP, CAPITALS, AGAIN = SLOTS, SLOTS + 1, SLOTS + 2
THRESHOLD = 0.3
HIDDEN = 24
STEPS = 400
# Bounds of the training sample: documents of each label, and their length.
DOCS_PER_LABEL = 2_000
MAX_TRAINING_CHARS = 6_000


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def token_vectors(self, tokens: list[str]) -> np.ndarray:
        rows = self.vectors[token_slots(tokens)]
        loud = np.fromiter((len(t) > 1 and t.isupper() for t in tokens), bool, len(tokens))
        rows[loud] += self.vectors[CAPITALS]
        return rows

    def score(self, documents: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document vector."""
        return _sigmoid(_forward(self.layers, (documents - self.centre) / self.scale)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(layers, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, shift, outer, bias = layers
    hidden = np.tanh(x @ inner + shift)
    return hidden, hidden @ outer + bias


def token_slots(tokens: list[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(t.lower().encode()) % SLOTS for t in tokens), np.int64, len(tokens))


def index_vectors() -> np.ndarray:
    """The random index vectors of all slots and markers; the gap's is zero."""
    draw = np.random.default_rng(11)
    index = np.zeros((SLOTS + 3, DIMENSIONS), np.int8)
    places = np.argsort(draw.random(index.shape, np.float32), axis=1)[:, :NONZERO]
    np.put_along_axis(index, places, draw.choice(np.array([-1, 1], np.int8), places.shape), axis=1)
    index[GAP] = 0
    return index


def add_contexts(sums: np.ndarray, slots: np.ndarray, index: np.ndarray) -> None:
    """Add to each slot's row of ``sums`` the index vectors around its occurrences.

    The first ``NEIGHBOURS`` of ``slots`` were the last of the call before, so pairs among
    them are not counted again.
    """
    used, codes = np.unique(slots, return_inverse=True)
    found = np.empty((DIMENSIONS, len(used)))
    for d, column in enumerate(index[used].T.astype(float)):
        values = column[codes]
        around = np.zeros(len(slots))
        for away in range(1, NEIGHBOURS + 1):
            before, after = slice(NEIGHBOURS - away, len(slots) - away), slice(NEIGHBOURS, None)
            around[before] += values[after]
            around[after] += values[before]
        found[d] = np.bincount(codes, around, len(used))
    sums[used] += found.T.astype(np.int64)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Random-indexing vectors of all slots, from every document, and of the markers."""
    index = index_vectors()
    names = [f"d{d}" for d in range(DIMENSIONS)]

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(lambda tokens: token_slots(tokens)[:, None])  # its floats hold slot numbers exactly
        sums = np.zeros((SLOTS + 1, DIMENSIONS), np.int64)
        gap = np.full(NEIGHBOURS, GAP)
        last = gap
        for batch in batches:
            owner = None
            for owners, slices in slice_batches(batch["text"]):
                parts = [last]
                for number, part in zip(owners, slices, strict=True):
                    if number != owner:
                        parts.append(gap)
                        owner = number
                    values, codes = table.lookup(TOKENS.findall(part))
                    if len(codes):
                        parts.append(values[codes, 0].astype(np.int64))
                slots = np.concatenate(parts)
                add_contexts(sums, slots, index)
                last = slots[-NEIGHBOURS:]
        seen = np.flatnonzero(sums[:GAP].any(axis=1))
        for rows in np.array_split(seen, len(seen) // 10_000 + 1):
            yield pd.DataFrame(sums[rows], columns=names).assign(slot=rows)

    partial = documents.select("text").mapInPandas(contexts, ", ".join(f"{n} long" for n in [*names, "slot"]))
    total = partial.groupBy("slot").agg(*(F.sum(n).cast("float").alias(n) for n in names)).toArrow()
    around, seen = np.zeros(index.shape, np.float32), total["slot"].to_numpy()
    for d, name in enumerate(names):
        around[seen, d] = total[name].to_numpy()
    around /= np.maximum(1e-6, np.linalg.norm(around, axis=1, keepdims=True))
    around[:GAP] += index[:GAP] / np.float32(np.sqrt(NONZERO))
    around[GAP:] = index[GAP:]
    return around


class Pooler:
    """Mean token vector of each text."""

    def __init__(self, model: QualityModel):
        self.again = model.vectors[AGAIN]
        self.table = WordTable(model.token_vectors, limit=200_000)

    def pool(self, texts) -> np.ndarray:
        sums, counts = np.zeros((len(texts), DIMENSIONS)), np.zeros(len(texts))
        for owners, slices in slice_batches(texts):
            tokens = [TOKENS.findall(s) for s in slices]
            lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            filled = lengths > 0
            if not filled.any():
                continue
            owner, lengths = np.array(owners)[filled], lengths[filled]
            values, codes = self.table.lookup([t for ts in tokens for t in ts])
            starts = np.cumsum(lengths) - lengths
            same = np.concatenate([[False], codes[1:] == codes[:-1]])
            same[starts] = False
            total = np.array([values[codes[a:a + n]].sum(axis=0) for a, n in zip(starts, lengths, strict=True)])
            np.add.at(sums, owner, total + np.add.reduceat(same.astype(float), starts)[:, None] * self.again)
            np.add.at(counts, owner, lengths)
        return sums / np.maximum(1, counts)[:, None]


def fit(vectors: np.ndarray, texts: list[str], labels: np.ndarray, weights: np.ndarray) -> QualityModel:
    """Network and temperature from labelled texts, over given word vectors; ``weights`` per text."""
    flat = QualityModel(vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS),
                        (np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), 0.0), 1.0)
    if not len(texts):
        return flat
    x, y = Pooler(flat).pool(texts), np.asarray(labels, float)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / scale
    draw = np.random.default_rng(5)
    unseen = draw.random(len(x)) < 0.2
    layers = [draw.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in layers]
    train = np.flatnonzero(~unseen)
    share = weights[train] / max(1e-9, weights[train].sum())
    for step in range(1, STEPS + 1):
        hidden, logit = _forward(layers, x[train])
        wrong = (_sigmoid(logit) - y[train]) * share
        back = np.outer(wrong, layers[2]) * (1 - hidden ** 2)
        slopes = (x[train].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ wrong + 1e-4 * layers[2],
                  np.array([wrong.sum()]))
        for p, g, (m, v) in zip(layers, slopes, state, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    temperatures = np.geomspace(0.25, 8, 41)
    logit = _forward(layers, x[unseen])[1]
    losses = [-(weights[unseen] * np.log(np.where(y[unseen] > 0, p, 1 - p) + 1e-9)).sum()
              for p in (_sigmoid(logit / t) for t in temperatures)]
    temperature = float(temperatures[int(np.argmin(losses))]) if unseen.any() else 1.0
    return QualityModel(flat.vectors, centre, scale, (*layers[:3], float(layers[3][0])), temperature)


def score(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``documents`` with the probability of good quality in ``score`` (replaced if it exists)."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pooler = Pooler(model)
        for texts in batches:
            yield pd.Series(model.score(pooler.pool(texts)))

    return documents.withColumn("score", scored(F.col(text)))


def held_out() -> Column:
    """True for the fifth of the documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_on(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Word vectors of all documents; the network is fitted on a bounded sample of the labelled
    ones that are not held out."""
    usable = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    counts = {row["quality"]: row["count"] for row in usable.groupBy("quality").count().collect()}
    sample = labelled_sample(documents, usable, "quality", DOCS_PER_LABEL, MAX_TRAINING_CHARS)
    taken = sample["quality"].value_counts()
    weights = sample["quality"].map(lambda q: counts[q] / taken[q]).to_numpy(float)
    return fit(word_vectors(documents), sample["text"].tolist(), sample["quality"].to_numpy(), weights)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score(documents, fit_on(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
