"""The training-corpus pipeline: five stages from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is stored as Parquet
and read back as the next stage's ``docs``, so a stage can be repeated from its stored
input.  All but the last return the columns of ``documents``.  Rows with nulls take part:
a document without text has no toxic words, no language and no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm import bpe, decontaminate, language, simhash, toxicity
from engagelens.llm.texts import read_table
from engagelens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifiers, fitted on the labelled ones, let pass."""
    model = toxicity.fit_on(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    found = toxicity.classify(docs.select("text", F.struct("*").alias("_row")), model)
    return found.where(~F.col("is_toxic")).select("_row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop gibberish, encoded data, unlearned languages and documents without a word.

    What counts is how familiar a document's words are in any learned language, so those that mix languages stay.
    """
    found = language.identify(docs.select("text", F.struct("*").alias("_row")), language.fit_on(docs))
    return found.where(F.col("familiar") >= language.LEAST_FAMILIAR).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    return simhash.without_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that holds a passage of a benchmark item."""
    return decontaminate.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are left with their packed token ids."""
    encoded = bpe.encode(docs, bpe.default_ranks())
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
