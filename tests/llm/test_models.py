"""Accuracy of the text models on held-out documents, and their behaviour on odd input."""

from __future__ import annotations

import numpy as np
import pytest

from engagelens.llm import language, quality, toxicity
from engagelens.llm.texts import read_table


@pytest.fixture(scope="module")
def documents(spark, sf_dir):
    return read_table(spark, sf_dir, "documents")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " 12 !?", "x"), (4, "é" * 5000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(size=(3, 1, 2)), draw.normal(size=(2, 2))
    expected = np.zeros((3, 2))
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(sum(scores[t, 0, y] for t, y in enumerate(path))
                        + moves[path[0], path[1]] + moves[path[1], path[2]])
        for t, y in enumerate(path):
            expected[t, y] += weight
    found, _ = language.forward_backward(scores, np.array([3]), moves)
    assert np.allclose(found[:, 0], expected / expected.sum(axis=1, keepdims=True))


def test_language_of_held_out_documents(documents, odd):
    model = language.fit_on(documents)
    found = language.identify(documents.where(language.held_out()), model).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()
    edge = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(odd, model).collect()}
    assert edge[1] == edge[2] == edge[3] == ("und", 0.0)
    assert edge[4][0] in model.languages
    assert language.identify(odd.limit(0), model).count() == 0


def test_quality_of_held_out_documents(spark, sf_dir, documents, odd):
    labels = read_table(spark, sf_dir, "labels")
    model = quality.fit_on(documents, labels)
    unseen = documents.where(quality.held_out()).join(labels, "doc_id")
    found = quality.score(unseen, model).toPandas()
    assert ((found["score"] >= quality.THRESHOLD) == (found["quality"] == 1)).mean() > 0.9
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, model).collect())


def test_word_vectors_count_every_document(spark):
    # Made-up texts; only the first two have labels.
    texts = ["good text here", "bad text there", "a quokka eats leaves", "the zebra runs far", None, "",
             "one two three four five " * 60_000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality long")
    model = quality.fit_on(documents, labels)
    index = quality.index_vectors().astype(float)
    sums = np.zeros_like(index)
    for text in texts:
        slots = quality.token_slots((text or "").split())
        for away in (1, 2):
            np.add.at(sums, slots[away:], index[slots[:-away]])
            np.add.at(sums, slots[:-away], index[slots[away:]])
    for word in ("quokka", "zebra", "three", "good"):
        slot = quality.token_slots([word])[0]
        expected = sums[slot] / np.linalg.norm(sums[slot]) + index[slot] / np.sqrt(quality.NONZERO)
        assert np.allclose(model.token_vectors([word])[0], expected, atol=1e-5)


def test_toxicity_of_unseen_documents(spark, sf_dir, documents, odd):
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit_on(documents, labels.where("doc_id % 4 != 0"))
    found = toxicity.classify(documents.join(labels.where("doc_id % 4 = 0"), "doc_id"), model).toPandas()
    assert (found["is_toxic"] == (found["toxic"] == 1)).mean() > 0.9
    assert not any(r["is_toxic"] for r in toxicity.classify(odd, model).collect())


def test_models_without_any_label(spark, documents, odd):
    none = spark.createDataFrame([], "doc_id long, quality long, toxic long")
    assert toxicity.classify(odd, toxicity.fit_on(documents, none)).count() == 4
    assert quality.score(odd, quality.fit_on(documents, none)).count() == 4
    assert language.identify(odd, language.fit([], [])).where("lang_pred = 'und'").count() == 4
