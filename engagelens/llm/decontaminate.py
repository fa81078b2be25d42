"""Benchmark decontamination: find benchmark passages in training documents.

Benchmark items and documents are reduced to the same words.  Every run of ``WINDOW``
consecutive item words is a window (a shorter item is one window); a document word inside
an occurrence of a window is hit.  All of it runs as DataFrame expressions:

* Any occurrence of a window of ``w`` words covers a whole aligned block of ``(w + 1) // 2``
  document words.  The hashes of all runs of that length in the windows set bits in a
  filter of fixed size, which is all that the document scan carries with it.
* Only around blocks whose bit is set are a document's own windows formed, and these are
  joined to the item windows by their exact words.

A null text has no words.  Rows with the same ``doc_id`` and text share one result, and
each keeps its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.texts import read_table, text_hash

WINDOW = 10
FILTER_BITS = 1 << 22
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, letters a-z and all characters beyond ASCII."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), lambda w: w != "")


def _range(start: Column, count: Column) -> Column:
    """``start, start + 1, ...``: ``count`` numbers, none if it is not positive."""
    return F.when(count > 0, F.sequence(start, start + count - 1)).otherwise(F.array().cast("array<int>"))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct window: its words joined by spaces, their number and the item ids."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.lit(window), F.size("words"))
    found = items.select(
        "item_id", length.alias("length"),
        F.explode(F.transform(_range(F.lit(1), F.size("words") - length + 1),
                              lambda i: F.array_join(F.slice("words", i, length), " "))).alias("passage"))
    return found.groupBy("passage", "length").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _block_hashes(windows: DataFrame) -> DataFrame:
    words = F.split("passage", " ")
    size = F.floor((F.col("length") + 1) / 2).cast("int")
    return windows.select(size.alias("size"), F.explode(F.transform(
        _range(F.lit(1), F.col("length") - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))).alias("hash"))


def _filter_literal(windows: DataFrame, bits: int) -> tuple[Column, list[tuple[int, int]]]:
    """The filter as an array literal, and the window lengths with their block sizes.

    At most ``bits / 64`` numbers reach the driver, whatever the size of the benchmark.
    """
    slot = F.pmod("hash", F.lit(bits))
    cells = (_block_hashes(windows).select(F.floor(slot / 64).cast("int").alias("cell"),
                                           F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")).alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).collect())
    table = ["0"] * (bits // 64)
    for row in cells:
        table[row["cell"]] = str(row["bits"])
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())
    return F.split(F.lit(",".join(table)), ",").cast("array<bigint>"), [(n, (n + 1) // 2) for n in lengths]


def _candidate_starts(words: Column, length: int, size: int, filled: Column, bits: int) -> Column:
    """Places (from 0) where a window of ``length`` words may begin."""
    def hit(block: Column) -> Column:
        slot = F.pmod(F.xxhash64(F.slice(words, block * size + 1, size)), F.lit(bits))
        cell = F.element_at(filled, F.shiftright(slot, 6).cast("int") + 1)
        return F.call_function("getbit", cell, slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    blocks = F.filter(_range(F.lit(0), F.floor(F.size(words) / size).cast("int")), hit)
    around = F.transform(blocks, lambda b: let(
        F.greatest(F.lit(0), b * size - (length - size)),
        lambda first: _range(first, F.least(b * size, F.size(words) - length) - first + 1)))
    return F.array_distinct(F.flatten(around))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document row: ``doc_id``, ``text_hash``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the hit word ranges ``(start, length)`` from 0 in ascending order;
    ``items`` the ids of the items with an occurring window, as strings in ascending order.
    """
    windows = item_windows(benchmark, window)
    filled, lengths = _filter_literal(windows, filter_bits)

    def passages(words: Column, length: int, size: int) -> Column:
        return F.transform(_candidate_starts(words, length, size, filled, filter_bits), lambda start: F.struct(
            start.alias("start"), F.array_join(F.slice(words, start + 1, length), " ").alias("passage")))

    def scan(words: Column) -> Column:
        none = F.array().cast("array<struct<start:int,passage:string>>")
        found = F.concat(none, *[passages(words, length, size) for length, size in lengths])
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("found"))

    scanned = documents.select("doc_id", text_hash(F.col("text")).alias("text_hash"), let(words_of(F.col("text")), scan).alias("scan"))
    rows = scanned.select("doc_id", "text_hash", "scan.n_words",
                          F.posexplode_outer("scan.found").alias("place", "candidate"))
    # A row without a candidate gets a key of its own: a word cannot hold this character.
    passage = F.coalesce("candidate.passage", F.concat(F.lit("\x00"), F.col("text_hash").cast("string")))
    rows = rows.select("doc_id", "text_hash", "n_words", (F.coalesce("place", F.lit(0)) == 0).alias("first"),
                       "candidate.start", passage.alias("passage"))
    matched = rows.join(windows, "passage", "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", "length"))
    found = matched.groupBy("doc_id", "text_hash", "n_words").agg(
        F.count_if("first").cast("int").alias("copies"), F.sort_array(F.collect_set(span)).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy", "copies")


def covered_words(spans: Column) -> Column:
    """Number of words inside at least one span of a sorted list."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        F.greatest(seen["end"], s["start"] + s["length"]).alias("end"),
        (seen["total"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(seen["end"], s["start"])))
        .alias("total")), lambda seen: seen["total"])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row: word and hit counts, the items found and whether there is any hit."""
    found = find_passages(documents, benchmark)
    return found.select(
        "doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark passage, with all their columns."""
    hit = (find_passages(documents, benchmark).where(F.size("spans") > 0)
           .select(F.col("doc_id").alias("_hit_id"), F.col("text_hash").alias("_hit_text")).distinct())
    same = documents["doc_id"].eqNullSafe(hit["_hit_id"]) & (text_hash(documents["text"]) == hit["_hit_text"])
    return documents.join(hit, same, "left_anti")


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document checked against every benchmark item."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
