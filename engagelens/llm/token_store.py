"""Packed token ids: a Parquet table of blocks compressed with a Re-Pair grammar.

A store holds the token ids of documents in ascending ``doc_id`` order, each document
followed by an end id.  A row is one block of about ``BLOCK_TOKENS`` ids:

``shard, block``     place of the block: shards, then blocks, ascend with ``doc_id``
``offset``           ids in the shard before this block
``doc_ids, sizes``   the documents and how many ids each has
``symbols``          what is left of the ids, as little-endian unsigned 16-bit numbers
``rules``            two symbols for each rule; rule ``r`` is symbol ``first_rule + r``
``expansions``       how many ids each rule stands for, unsigned 32-bit numbers

Compression replaces the most frequent pairs of neighbouring symbols by new symbols, round
after round, until no pair pays.  With the expansion lengths a reader finds any range of
ids and expands just the symbols there (``read_range``).

A null text is stored as an empty one, which leaves the end id.  A document is never
split over blocks.
"""

from __future__ import annotations

import array
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from engagelens.llm.bpe import SPLIT_PATTERN, safe_pieces
from engagelens.llm.texts import read_table
from engagelens.session import checkpoint_dir

END_ID = 0
BLOCK_TOKENS = 1 << 20
ROUND_RULES = 4096
SYMBOLS = 1 << 16
LEAST_USES = 6  # a rule takes 8 bytes, and each use saves 2 but for what later rules would have saved there
HASH_BITS = 18
REMEMBERED_WORDS = 800_000
REMEMBERED_PARTS = 100_000

STORE = ("shard int, block int, offset long, doc_ids array<long>, sizes array<long>, first_rule int, "
         "symbols binary, rules binary, expansions binary")


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (one row of two symbols each) and expansion lengths of ``ids``."""
    symbols = ids.astype(np.uint32)
    rules = np.zeros((0, 2), np.uint32)
    lengths = np.ones(first_rule, np.uint32)
    while len(symbols) > 1 and len(lengths) < SYMBOLS:
        pairs = symbols[:-1] << np.uint32(16) | symbols[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        uses = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(uses >= LEAST_USES)
        room = min(ROUND_RULES, SYMBOLS - len(lengths))
        if len(often) > room:
            often = often[np.argpartition(uses[often], len(often) - room)[-room:]]
        if not len(often):
            break
        chosen = ordered[starts[often]]
        # Each pair looks itself up in a small hash table; of pairs that clash there the last one stays.
        def slot(p):
            return p * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)
        table = np.zeros(1 << HASH_BITS, np.uint16)
        table[slot(chosen)] = np.arange(len(chosen))
        rule = table[slot(pairs)]
        at = np.flatnonzero(chosen[rule] == pairs)
        # Of matches that overlap in a row, every second one is taken from the left.
        begins = np.concatenate([[True], np.diff(at) > 1])
        position = np.arange(len(at))
        at = at[(position - np.maximum.accumulate(np.where(begins, position, 0))) % 2 == 0]
        taken = np.bincount(rule[at], minlength=len(chosen)) > 0
        used, number = np.flatnonzero(taken), (np.cumsum(taken) - 1)[rule[at]]
        new = np.column_stack([chosen[used] >> np.uint32(16), chosen[used] & np.uint32(0xFFFF)])
        symbols[at] = (len(lengths) + number).astype(np.uint32)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        lengths = np.concatenate([lengths, lengths[new[:, 0]] + lengths[new[:, 1]]])
        rules = np.concatenate([rules, new])
    return symbols.astype(np.uint16), rules.astype(np.uint16), lengths[first_rule:]


def _gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + count]``, one after the other."""
    ends = np.cumsum(counts)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)]


def expand(symbols: np.ndarray, rules: np.ndarray, expansions: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    counts = np.concatenate([np.ones(first_rule, np.int64), expansions.astype(np.int64)])
    starts = np.cumsum(counts) - counts
    flat = np.zeros(counts.sum(), np.uint16)
    flat[:first_rule] = np.arange(first_rule)
    done = first_rule
    while done < len(counts):  # rules whose parts are all written already
        left, right = rules[done - first_rule:].astype(np.int64).T
        ready = np.flatnonzero(np.maximum(left, right) >= done)
        batch = ready[0] if len(ready) else len(left)
        parts = np.column_stack([left[:batch], right[:batch]]).ravel()
        flat[starts[done]:starts[done] + counts[done:done + batch].sum()] = _gather(flat, starts[parts], counts[parts])
        done += batch
    return _gather(flat, starts[symbols], counts[symbols])


def read_range(block: dict, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a block (a row of the store), expanding only those symbols."""
    first_rule = block["first_rule"]
    symbols = np.frombuffer(block["symbols"], "<u2")
    expansions = np.frombuffer(block["expansions"], "<u4")
    ends = np.cumsum(np.concatenate([np.ones(first_rule, np.uint32), expansions])[symbols], dtype=np.int64)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = ends[first - 1] if first else 0
    ids = expand(symbols[first:last], np.frombuffer(block["rules"], "<u2").reshape(-1, 2), expansions, first_rule)
    return ids[start - before:stop - before]


def byte_letters() -> dict[int, str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library, each distinct word once.

    The vocabulary's split never runs across the place between a character and a space after
    it, so a text's ids are those of its space-separated words, one after the other; a new
    word is split by the same pattern and its parts go through the library's BPE model.
    """

    split = regex.compile(SPLIT_PATTERN)

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        if self.size >= SYMBOLS:
            raise ValueError(f"{path} has {self.size} ids; a store holds ids below {SYMBOLS - 1}")
        self.tokenize = self.model.tokenize
        self.letters = byte_letters()
        self.space = self.letters[32]
        self.words: dict[str, bytes] = {}  # by the word, encoded with the space before it
        self.parts: dict[str, bytes] = {}  # matches of the split pattern, as they are

    def _model(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(self.letters)
        return array.array("H", [token.id for token in self.tokenize(letters)]).tobytes()

    def _parts(self, text: str) -> bytes:
        found = []
        for part in self.split.findall(text):
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = self._model(part)
            found.append(ids)
        return b"".join(found)

    def _word(self, word: str) -> bytes:
        if word.isalpha():
            if word.isascii():  # such letters stand for themselves
                return array.array("H", [token.id for token in self.tokenize(self.space + word)]).tobytes()
            return self._model(" " + word)
        head, last = word[:-1], word[-1]
        if head.isalpha():  # a run of letters always ends before another character
            ids = self.words.get(head)
            if ids is None:
                ids = self.words[head] = self._model(" " + head)
            return ids + self._parts(last)
        return self._parts(" " + word)

    def encode(self, text: str | None) -> bytes:
        """Ids as unsigned 16-bit numbers."""
        found: list[bytes] = []
        for piece in safe_pieces(text or ""):
            first, *rest = piece.split(" ")
            new = set(rest).difference(self.words)
            if first[-1:].isspace() or any(not w or w[-1].isspace() for w in new):
                found.append(self._parts(piece))  # white space before a space: the split may run across
                continue
            if len(self.words) > REMEMBERED_WORDS:
                self.words = {}
                new = set(rest)
            if len(self.parts) > REMEMBERED_PARTS:
                self.parts = {}
            self.words.update([(w, self._word(w)) for w in new])
            found.append(self._parts(first))
            found += map(self.words.__getitem__, rest)
        return b"".join(found)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_store(documents: DataFrame, tokenizer_path: str, path: str) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) and write them to a new store at ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        shard, block, offset = TaskContext.get().partitionId(), 0, 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        sizes: list[int] = []

        def packed() -> pa.RecordBatch:
            symbols, rules, expansions = compress(np.frombuffer(b"".join(ids), "<u2"), encoder.size)
            row = {"shard": [shard], "block": [block], "offset": [offset], "doc_ids": [doc_ids], "sizes": [sizes],
                   "first_rule": [encoder.size], "symbols": [symbols.astype("<u2").tobytes()],
                   "rules": [rules.astype("<u2").tobytes()], "expansions": [expansions.astype("<u4").tobytes()]}
            return pa.RecordBatch.from_pydict(row, pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("sizes", pa.list_(pa.int64())), ("first_rule", pa.int32()), ("symbols", pa.binary()),
                ("rules", pa.binary()), ("expansions", pa.binary())]))

        end = np.array([END_ID], "<u2").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                encoded = encoder.encode(text.as_py()) + end
                ids.append(encoded)
                doc_ids.append(doc_id)
                sizes.append(len(encoded) // 2)
                if sum(sizes) >= BLOCK_TOKENS:
                    yield packed()
                    offset += sum(sizes)
                    block, ids, doc_ids, sizes = block + 1, [], [], []
        if ids:
            yield packed()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(blocks, STORE).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the store: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` with the end id, and ``ids`` as little-endian unsigned 32-bit integers."""
    store = spark.read.parquet(path)
    # One row per shard, that is per file of the store.
    totals = store.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, s: n + s)).alias("n"))
    bases = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = expand(np.frombuffer(row.symbols, "<u2"), np.frombuffer(row.rules, "<u2").reshape(-1, 2),
                             np.frombuffer(row.expansions, "<u4"), row.first_rule).astype("<u4")
                ends = np.cumsum(row.sizes)
                starts = ends - row.sizes
                yield pd.DataFrame({
                    "doc_id": pd.array([None if d is None or d != d else int(d) for d in row.doc_ids], "Int64"),
                    "start": row.base + row.offset + starts, "n_tokens": row.sizes,
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]})

    return store.join(F.broadcast(bases), "shard").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def packed_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole corpus as a token store, read it back and report each document's place and checksum."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/engagelens-tokens/{uuid.uuid4().hex}"
    write_store(read_table(spark, folder, "documents"),
                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
