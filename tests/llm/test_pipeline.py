"""The corpus pipeline over small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from engagelens.llm import simhash

DOCUMENTS = "doc_id long, text string, lang string, source string, component_id long, _toxicity string, is_toxic string"
LETTERS = {"aa": "abcdefgh", "bb": "opqrstuv"}


def _prose(seed: int, lang: str, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(3, 7))) for _ in range(words))


def _rows(texts):
    return [(i, text, lang, "x", 1, "kept?", "kept?") for i, text, lang in texts]


def test_one_document_of_each_group_stays(spark):
    first, other, near = _prose(1, "aa"), _prose(2, "aa"), _prose(4, "aa")
    rows = [(5, first, None), (3, first, None), (3, first, None), (5, other, None), (None, first, None),
            (7, None, None), (8, "", None), (None, _prose(3, "aa"), None), (None, _prose(3, "aa"), None),
            (9, near, None), (9, near + " ", None), (9, near.upper(), None)]
    docs = spark.createDataFrame(_rows(rows), DOCUMENTS)
    kept = simhash.without_copies(docs)
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], (r["text"] or "").strip().lower()) for r in kept.collect()), key=str)
    assert found == sorted([(3, first), (5, other), (7, ""), (9, near), (None, _prose(3, "aa"))], key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = _prose(900, "aa", 14)
    texts = [(i, _prose(i, "aa" if i % 2 else "bb") + (" zzynsult" if i % 5 == 0 else ""), "aa" if i % 2 else "bb")
             for i in range(1, 201)]
    texts += [(301, texts[0][1], None), (302, _prose(302, "bb") + " " + item, None), (303, None, None),
              (304, "12 34", None), (305, _prose(305, "aa", 60_000), None), (306, _prose(306, "bb"), None)]
    spark.createDataFrame(_rows(texts), DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 5 == 0), i % 2) for i in range(1, 201)] + [(None, None, None), (1, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", None), (None, "")], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_clean_documents_stay(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    expected = {i for i in range(1, 201) if i % 5} | {305, 306}
    assert {r["doc_id"] for r in result.select("doc_id").collect()} == expected
    assert result.where("n_tokens < 1 OR is_toxic != 'kept?' OR _toxicity != 'kept?'").count() == 0


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_an_empty_table_passes_through(spark, folder, stage):
    empty = spark.createDataFrame([], DOCUMENTS)
    result = dict(corpus_pipeline.STAGES)[stage](spark, empty, folder)
    assert result.count() == 0
    assert result.columns[:len(empty.columns)] == empty.columns
