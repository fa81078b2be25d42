"""Quality rules for documents, applied as a short-circuit cascade.

``text_counts`` measures each text once: words, symbols, repeated lines and repeated
three-word windows.  Texts that are too short or mostly repetition fail the base check.
The others pass through a cascade of rules that stops at the first failure; its order
comes from a sample, on which each rule's cost and share of rejections are measured, so
that cheap rules that reject much run first.  The order changes the work, never the
verdict.  Everything is built from DataFrame expressions.

A null or empty text has no words and fails the base check.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.texts import read_table, unused_name
from engagelens.session import materialize

WORD_BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SAMPLE_ROWS = 4_000


@dataclass(frozen=True)
class Rule:
    """``fails(row)`` is true for a text to reject; it sees ``text`` and the counts."""

    name: str
    fails: Callable[[], Column]


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.lit(1), F.col(whole))


def _letters() -> Column:
    return F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))


RULES = (
    Rule("word_length", lambda: ~_share("word_chars", "n_words").between(2.5, 12)),
    Rule("symbols", lambda: _share("n_symbols", "n_words") > 0.2),
    Rule("repeated_lines", lambda: F.col("n_dup_lines") > 0.3 * (1 + F.regexp_count("text", F.lit("\n")))),
    Rule("repeated_words", lambda: _share("n_repeat_words", "n_words") > 0.35),
    Rule("letters", lambda: _letters() < 0.6 * F.col("word_chars")),
    Rule("capitals", lambda: F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")) > 0.3 * F.col("word_chars")),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _numbers(count: Column) -> Column:
    """0, 1, ... below ``count``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _repeated_starts(words: Column) -> Column:
    """Ascending places (from 0) of the windows whose words occur twice or more.

    Most texts end at the first test: all their windows have different hashes.  Otherwise
    each hash gives its low bits to the window's place, sorting brings equal windows
    together, and neighbours are compared by their words.
    """
    n = F.size(words) - (REPEAT_WINDOW - 1)

    def windows(hashes: Column) -> Column:
        return F.transform(_numbers(n), lambda i: F.xxhash64(*[hashes[i + k] for k in range(REPEAT_WINDOW)]))

    def twins(codes: Column, low: Column) -> Column:
        high = F.bitwise_not(low)

        def place(code: Column) -> Column:
            return code.bitwiseAND(low).cast("int")

        def same(i: Column) -> Column:
            return (codes[i].bitwiseXOR(codes[i + 1]).bitwiseAND(high) == 0) & (
                F.slice(words, place(codes[i]) + 1, REPEAT_WINDOW)
                == F.slice(words, place(codes[i + 1]) + 1, REPEAT_WINDOW))

        return F.array_distinct(F.sort_array(F.flatten(F.transform(
            F.filter(_numbers(n - 1), same), lambda i: F.array(place(codes[i]), place(codes[i + 1]))))))

    def search(hashes: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n))) - 1
        return _let(low, lambda low: _let(F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(
            F.bitwise_not(low)).bitwiseOR(i.cast("long")))), lambda codes: twins(codes, low)))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.array().cast("array<int>")).otherwise(search(hashes)))


def _covered(starts: Column) -> Column:
    """Words inside the windows at ascending ``starts``."""
    seen = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(starts, seen, lambda a, s: F.struct(
        (s + REPEAT_WINDOW).alias("end"),
        (a["total"] + s + REPEAT_WINDOW - F.greatest(a["end"], s)).alias("total")), lambda a: a["total"])


def _word_counts(text: Column) -> Column:
    words = F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        _covered(_repeated_starts(w)).alias("n_repeat_words")))


def text_counts(df: DataFrame) -> DataFrame:
    """``df`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words``
    the words inside three-word windows that occur twice or more, the first included.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    held = unused_name(df, "_words")
    return df.withColumns({
        held: _word_counts(text),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).withColumns({name: F.col(f"{held}.{name}") for name in ("n_words", "word_chars", "n_repeat_words")}).drop(held)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _timed(rows: DataFrame, share: Column) -> tuple[float, float]:
    """Least seconds of two runs over ``rows``, and the mean of ``share``."""
    taken = []
    for _ in range(2):
        start = time.perf_counter()
        value = rows.agg(F.avg(share.cast("double"))).first()[0]
        taken.append(time.perf_counter() - start)
    return min(taken), value or 0.0


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per cost, measured on about ``sample_rows`` of ``documents``."""
    share = max(1, documents.count() // sample_rows)
    chosen = documents.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(share)) == 0)
    sample = materialize(text_counts(chosen), "rule-sample")
    idle, _ = _timed(sample, F.length("text") < 0)
    measured = [(rule, *_timed(sample, F.coalesce(rule.fails(), F.lit(False)))) for rule in rules]
    return [rule for rule, cost, rejected in
            sorted(measured, key=lambda m: m[2] / max(m[1] - idle, 1e-3), reverse=True)]


def passes(rules: list[Rule] | tuple[Rule, ...]) -> Column:
    """True if no rule fails; a rule is only evaluated when those before it passed."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.fails(), F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def apply_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with the counts, ``base_failed`` and ``kept``."""
    counted = text_counts(documents)
    ordered = order_rules(documents, rules)
    return (counted.withColumn("base_failed", base_failed())
            .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(ordered))))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = apply_rules(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
