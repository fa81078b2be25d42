"""SimHash near-duplicate detection with a binary trie self-join.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in at most ``budget`` bits are linked, and linked documents form a
group.  Copies share a fingerprint, so only distinct fingerprints are compared:

* The 64 bits are cut into ``budget + 1`` blocks.  Two fingerprints within the budget
  agree in one block at least, so each fingerprint is sent to one bucket per block.
* Inside a bucket the sorted fingerprints are a binary trie.  Pairs of its nodes are
  walked down together, adding up differing bits; a pair over the budget is dropped
  with everything below it.
* A bucket beyond ``BUCKET_PIECE`` fingerprints is walked by several tasks, each of which
  takes a share of it against the whole.
* A task returns only a spanning forest of its links, never all pairs.

A null or empty text has no words and the fingerprint zero, which is linked like any
other.  A null ``doc_id`` takes part but cannot name a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.components import connected_components
from engagelens.llm.texts import read_table, text_hash, unused_name, word_runs
from engagelens.session import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
BIT_BUDGET = 2
BUCKET_PIECE = 50_000
FRONTIER = 500_000


def text_fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """A bit is set when over half of the shingles' hashes have it set."""
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    total = 0
    carried: list[bytes] = []
    for words in word_runs((text or "").encode().lower()):
        words = carried + words
        hashes = [digest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(width)), strict=False)]
        carried = words[len(hashes):] if len(words) >= width else words
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
    if not total:
        return digest(b" ".join(carried), SEED) if carried else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint",
                     width: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the fingerprint as a 64-bit number (bit 63 is the sign)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return df.withColumn(name, fingerprints(F.col(text)))


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hang the larger root of each pair below the smaller until all pairs agree."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        parent = _roots(parent)
    return parent


def trie_links(values: np.ndarray, pairs: np.ndarray, budget: int = BIT_BUDGET) -> np.ndarray:
    """Walk pairs of trie nodes down and return each value's smallest linked position.

    A node is a run of ``values`` that agree in their leading bits; each row of ``pairs``
    is ``(start, end, start, end)`` of two such runs, sorted inside, at the root.
    """
    parent = np.arange(len(values))
    stack = [(0, np.column_stack([pairs, np.zeros(len(pairs), np.int64)]))]
    while stack:
        depth, nodes = stack.pop()
        if len(nodes) > FRONTIER:
            half = len(nodes) // 2
            stack += [(depth, nodes[:half]), (depth, nodes[half:])]
            continue
        a0, a1, b0, b1, errors = nodes.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = np.bitwise_count(values[i] ^ values[j]) <= budget
            parent = _unite(parent, i[near], j[near])
            a0, a1, b0, b1, errors = (x[~single] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            continue
        if depth == BITS:  # whole runs of equal values
            runs = np.concatenate([np.column_stack([a0, a1]), np.column_stack([b0, b1])])
            length = runs[:, 1] - runs[:, 0]
            members = np.repeat(runs[:, 0] - np.cumsum(length) + length, length) + np.arange(length.sum())
            parent = _unite(parent, members, np.repeat(runs[:, 0], length))
            parent = _unite(parent, a0, b0)
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1))]).astype(np.int64)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        children = [np.column_stack(c) for c in (
            (a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1),
            (am[~same], a1[~same], b0[~same], bm[~same], errors[~same] + 1))]
        below = np.concatenate(children)
        alone = (below[:, 0] == below[:, 2]) & (below[:, 1] == below[:, 3]) & (below[:, 1] - below[:, 0] == 1)
        keep = (below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 4] <= budget) & ~alone
        stack.append((depth + 1, below[keep]))
    return _roots(parent)


def _bucket_links(table: pd.DataFrame, budget: int) -> pd.DataFrame:
    """Links inside the buckets of ``table``, which is sorted by bucket, piece and value."""
    values = table["fingerprint"].to_numpy().view(np.uint64)
    key = table[["block", "value", "piece"]].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)]))
    ends = np.append(starts[1:], len(values))
    own = table["own"].to_numpy()
    owned = np.add.reduceat(own.astype(np.int64), starts)
    whole = owned == ends - starts
    pairs = [np.column_stack([starts, ends, starts, ends])[whole & (ends - starts > 1)]]
    extra, at = [], len(values)
    for start, end in zip(starts[~whole], ends[~whole], strict=True):
        share = values[start:end][own[start:end]]
        extra.append(share)
        pairs.append(np.array([[at, at + len(share), start, end]]))
        at += len(share)
    every = np.concatenate([values, *extra])
    pairs = np.concatenate(pairs)
    root = trie_links(every, pairs[(pairs[:, 1] > pairs[:, 0])], budget)
    linked = every[root] != every
    return pd.DataFrame({"u": every[linked].view(np.int64), "v": every[root[linked]].view(np.int64)})


def _bucket_key(budget: int):
    """One ``(block, value)`` pair for each block of the fingerprint."""
    edges = [BITS * i // (budget + 1) for i in range(budget + 2)]
    blocks = [F.struct(F.lit(i).alias("block"),
                       F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1)).alias("value"))
              for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))]
    return F.explode(F.array(*blocks))


def fingerprint_links(fingerprints: DataFrame, budget: int = BIT_BUDGET) -> DataFrame:
    """Edges ``u, v`` that connect distinct fingerprints within ``budget`` bits."""
    keyed = fingerprints.select("fingerprint", _bucket_key(budget).alias("key")).select("fingerprint", "key.*")
    crowded = keyed.groupBy("block", "value").agg(F.count("*").alias("members")).where("members > 1")
    pieces = F.ceil(F.col("members") / BUCKET_PIECE).cast("int")
    dealt = (keyed.join(crowded, ["block", "value"]).withColumn("pieces", pieces)
             .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("pieces")) == F.col("piece"))
             .select("block", "value", "piece", "own", "fingerprint"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            table = batch.to_pandas()
            last = table[["block", "value", "piece"]].iloc[-1]
            open_rows = (table[["block", "value", "piece"]] == last).all(axis=1).to_numpy()
            if open_rows.all() and (not held or (held[-1][["block", "value", "piece"]].iloc[-1] == last).all()):
                held.append(table)
                continue
            yield pa.RecordBatch.from_pandas(solve([*held, table[~open_rows]]), preserve_index=False)
            held = [table[open_rows]]
        if held:
            yield pa.RecordBatch.from_pandas(solve(held), preserve_index=False)

    def solve(parts: list[pd.DataFrame]) -> pd.DataFrame:
        table = pd.concat(parts)
        if not len(table):
            return pd.DataFrame({"u": np.zeros(0, np.int64), "v": np.zeros(0, np.int64)})
        order = np.lexsort((table["fingerprint"].to_numpy().view(np.uint64), table["piece"], table["value"],
                            table["block"]))
        return _bucket_links(table.iloc[order], budget)

    return (dealt.repartition("block", "value", "piece").sortWithinPartitions("block", "value", "piece")
            .mapInArrow(walk, "u long, v long"))


def _with_smallest(prints: DataFrame, value: Column, name: str, budget: int) -> DataFrame:
    """``prints`` with the smallest ``value`` of each row's near-duplicate group in ``name``."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(value).alias("first")), "distinct")
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), budget))
    rooted = (distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    named = rooted.groupBy("component").agg(F.min("first").alias(name))
    return prints.join(rooted.join(named, "component").select("fingerprint", name), "fingerprint")


def near_duplicate_groups(documents: DataFrame, budget: int = BIT_BUDGET, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches.  ``text_hash``
    tells rows apart that share a ``doc_id`` but not their text.
    """
    prints = materialize(with_fingerprint(documents.select("doc_id", "text"), width=width)
                         .select("doc_id", text_hash(F.col("text")).alias("text_hash"), "fingerprint"), "fingerprints")
    return (_with_smallest(prints, F.col("doc_id"), "component_id", budget)
            .select("doc_id", "text_hash", "fingerprint", "component_id"))


def without_copies(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each near-duplicate group, with all its columns.

    That is a row with the smallest ``doc_id``; rows without an id come last.  The input is
    stored with a number for each row, which tells rows apart that share an id or have none.
    """
    key = unused_name(documents, "_row_number")
    stored = materialize(documents.withColumn(key, F.monotonically_increasing_id()), "numbered")
    prints = materialize(with_fingerprint(stored.select("doc_id", "text", F.col(key).alias("row")))
                         .select("doc_id", "row", "fingerprint"), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    copies = _with_smallest(prints, place, "kept", BIT_BUDGET).where(F.col("row") != F.col("kept.row"))
    return stored.join(copies.select(F.col("row").alias(key)), key, "left_anti").drop(key)


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
