"""Toxicity categories by a chain of classifiers.

The categories are predicted one after the other; each linear model also sees the
probabilities of the categories before it.  While fitting, those probabilities come from
models that did not see the document (out-of-fold), as they will when the chain is used.

A word's evidence for a category is the largest log-odds among the word and its longer
prefixes, counted over the documents of the training sample.  A document is described by
its strongest evidence and by how many words have strong evidence, so one abusive word
counts in a long text as in a short one.

A null or empty text has no evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.texts import LETTERS, WordTable, labelled_sample, read_table, slice_batches, unused_name

PREFIXES = range(4, 9)
LEAST_DOCUMENTS = 4
STRONG = 2.5
FOLDS = 4
THRESHOLD = 0.5
# Abuse in well-formed text, abuse in junk text, and any abuse, which the others inform.
CATEGORIES = ("toxic_prose", "toxic_junk", "toxic")
# Bounds of the training sample: documents of each label, and their length.
DOCS_PER_LABEL = 2_000
MAX_TRAINING_CHARS = 6_000


def word_keys(word: str) -> list[str]:
    """The word and, marked with ``*``, its prefixes."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    categories: tuple[str, ...]
    evidence: dict[str, tuple[float, ...]]
    chain: tuple[np.ndarray, ...]  # weights of each category's linear model, the constant last

    def word_evidence(self, words: list[str]) -> np.ndarray:
        none = (0.0,) * len(self.categories)
        rows = []
        for word in words:
            found = [self.evidence[k] for k in word_keys(word) if k in self.evidence]
            rows.append(tuple(map(max, zip(*found, strict=True))) if found else none)
        return np.array(rows, np.float32)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Run the chain: one column per category."""
        found = np.zeros((len(features), 0))
        for weights in self.chain:
            found = np.column_stack([found, predict(weights, np.column_stack([features, found]))])
        return found


def count_evidence(keys: list[set[str]], targets: np.ndarray) -> dict[str, tuple[float, ...]]:
    """Positive log-odds of each key for each category."""
    all_docs = Counter(k for doc in keys for k in doc)
    columns = []
    for target in targets.T:
        positive = int(target.sum())
        inside = Counter(k for doc, t in zip(keys, target, strict=True) if t for k in doc)
        columns.append({k: float(np.log((n - 0.5) / positive) - np.log((all_docs[k] - n + 0.5) / (len(keys) - positive + 1)))
                        for k, n in inside.items() if n >= LEAST_DOCUMENTS})
    found = {k for column in columns for k, value in column.items() if value > 0.5}
    return {k: tuple(max(0.0, column.get(k, 0.0)) for column in columns) for k in found}


class Describer:
    """Features of texts: per category the strongest evidence and the number of strong words."""

    def __init__(self, model: ToxicityModel):
        self.size = len(model.categories)
        self.table = WordTable(model.word_evidence)

    def describe(self, texts) -> np.ndarray:
        strongest, strong = np.zeros((len(texts), self.size)), np.zeros((len(texts), self.size))
        for owners, slices in slice_batches(texts):
            words = [LETTERS.findall(s.lower()) for s in slices]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            filled = lengths > 0
            if not filled.any():
                continue
            owner, lengths = np.array(owners)[filled], lengths[filled]
            values, codes = self.table.lookup([w for ws in words for w in ws])
            starts = np.cumsum(lengths) - lengths
            found = values[codes]
            np.maximum.at(strongest, owner, np.maximum.reduceat(found, starts))
            np.add.at(strong, owner, np.add.reduceat((found > STRONG).astype(np.float32), starts))
        return np.column_stack([strongest, np.log1p(strong)])


def predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -40, 40)))


def fit_linear(features: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 25,
               penalty: float = 0.3) -> np.ndarray:
    """Logistic regression by Newton's method; a single class gives a constant."""
    if target.min(initial=1) == target.max(initial=0):
        constant = 8.0 if len(target) and target[0] else -8.0
        return np.append(np.zeros(features.shape[1]), constant)
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([*[penalty] * features.shape[1], 1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = predict(weights, features)
        slope = x.T @ (counts * (p - target)) + ridge @ weights
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights = weights - step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(texts: list[str], targets: pd.DataFrame, counts: np.ndarray) -> ToxicityModel:
    """Fit the chain; ``targets`` has a 0/1 column for each category, in chain order.

    ``counts`` says how much each text weighs, so that a sample with more toxic documents
    than the corpus still gives the corpus's probabilities.
    """
    names, truth = tuple(targets.columns), targets.to_numpy(float)
    keys = [{k for w in set(LETTERS.findall(t.lower())) for k in word_keys(w)} for t in texts]
    fold = np.arange(len(texts)) % FOLDS
    features = np.zeros((len(texts), 2 * len(names)))
    for k in range(FOLDS):
        inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        partial = ToxicityModel(names, count_evidence([keys[i] for i in inside], truth[inside]), ())
        features[outside] = Describer(partial).describe([texts[i] for i in outside])
    chain = []
    for column in range(len(names)):
        target = truth[:, column]
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            unseen[fold == k] = predict(fit_linear(features[fold != k], target[fold != k],
                                                       counts[fold != k]), features[fold == k])
        chain.append(fit_linear(features, target, counts))
        features = np.column_stack([features, unseen])
    return ToxicityModel(names, count_evidence(keys, truth), tuple(chain))


def classify(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with each category's probability, and ``is_toxic`` from the last one.

    A column that already has one of these names is replaced.
    """
    columns = [f"p_{name}" for name in model.categories]

    @F.pandas_udf(", ".join(f"{c} double" for c in columns))
    def classified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        describer = Describer(model)
        for texts in batches:
            yield pd.DataFrame(model.probabilities(describer.describe(texts)), columns=columns)

    held = unused_name(documents, "_toxicity")
    found = documents.withColumn(held, classified(F.col(text)))
    found = found.withColumns({c: F.col(f"{held}.{c}") for c in columns}).drop(held)
    return found.withColumn("is_toxic", F.col(columns[-1]) >= THRESHOLD)


def fit_on(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents."""
    usable = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic", "quality")
    total = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    sample = labelled_sample(documents, usable, "toxic", DOCS_PER_LABEL, MAX_TRAINING_CHARS)
    toxic, good = sample["toxic"] == 1, sample["quality"] == 1
    targets = pd.DataFrame({"toxic_prose": toxic & good, "toxic_junk": toxic & ~good, "toxic": toxic}).astype(int)
    share = {label: total[label] / n for label, n in sample["toxic"].value_counts().items()}
    counts = sample["toxic"].map(share).to_numpy(float)
    return fit(sample["text"].tolist(), targets[list(CATEGORIES)], counts / max(1e-9, counts.sum() / max(1, len(counts))))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities and verdict for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return classify(documents, fit_on(documents, read_table(spark, folder, "labels"))).drop("text")
