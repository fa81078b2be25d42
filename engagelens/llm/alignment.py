"""Alignment of two tokenizers: which tokens of a byte-level BPE and of a piece model cover the same text.

Both tokenizers read a space and then the text.  Where tokens of both end at the same byte, the text
is cut, and the tokens between two cuts are a group.  Groups are found by pointer jumping: every token
points to its farthest-right overlapping token, and replacing each pointer by its pointer's pointer until
nothing changes brings it to the last token of its group, whose number labels the group.

Tokens of either kind never cross a space or a line end after another character, so texts are cut there into
units, and each distinct unit is tokenized and aligned once.

A token pair is linked in a document if the tokens overlap there.  How many documents link a pair is counted
over the whole corpus.  Documents are kept in blocks of about ``BLOCK_CHARS`` characters that share a dictionary
of units and pairs, so that a count travels once to each block and not to every place where its pair occurs.

A null or empty text has no tokens, nor has one that either tokenizer doesn't give back byte for byte (as with
the character U+2581, which the piece model takes for a space).  A document is never split over blocks, so memory
grows with the longest text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from engagelens.llm.bpe import SPLIT_PATTERN
from engagelens.llm.texts import read_table
from engagelens.llm.token_store import byte_letters
from engagelens.session import materialize

BLOCK_CHARS = 1 << 24
REMEMBERED_UNITS = 400_000
# A unit is white space and what follows it, or a line end between two other characters.  It ends before a space
# or line end, not before other white space.  \x1c to \x1f are no white space to the tokenizers.
UNIT = re.compile(r"\n(?=[\S\x1c-\x1f])|S*N+(?:TS*N*)*|S+".replace("S", r"[^\S\x1c-\x1f]").replace(
    "N", r"[\S\x1c-\x1f]").replace("T", r"[^\S\x1c-\x1f \n]"))
BESIDE = re.compile(r" ?[\S\x1c-\x1f]+\Z")  # units that can be tokenized side by side, with line ends between them

ALIGNMENT = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, units binary, "
             "pairs array<long>, pair_documents array<long>, unit_links binary, links binary")


def token_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every token, from the ends of two tokenizations of the same bytes."""
    n = len(ends_a)
    last_b = np.searchsorted(ends_b, ends_a)  # the token of B that holds the last byte of each token of A
    last_a = np.searchsorted(ends_a, ends_b)
    own = n + np.arange(len(ends_b))
    ends_here = ends_a[last_a] == ends_b if n else np.zeros(0, bool)
    successor = np.concatenate([n + last_b, np.where(ends_here, own, last_a)])
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            break
        successor = farther
    label = np.cumsum(ends_here) - 1
    group = label[successor - n]
    return group[:n], group[n:]


class Aligner:
    """Tokenizes and aligns each distinct unit once."""

    def __init__(self, byte_path: str, piece_path: str):
        letters = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = Tokenizer.from_file(byte_path).get_vocab(with_added_tokens=False)
        ranks = {bytes(letters[c] for c in token): rank for token, rank in vocabulary.items()}
        self.encoding = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(names)]
        self.piece_sizes = np.array(list(map(len, self.piece_bytes)))
        self.token_sizes = np.zeros(1 + max(ranks.values()), np.int64)
        for token, rank in ranks.items():
            self.token_sizes[rank] = len(token)
        self.numbers = np.array([str(i) for i in range(max(len(self.token_sizes), len(names)))], object)
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.groups: list[str] = []  # of each unit, as text
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A and B, groups and links; all 0 where the bytes differ
        self.links = np.zeros(0, np.int64)  # of all units, one after the other

    def _tokens_a(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units, and how many each has."""
        beside = [bool(BESIDE.match(u)) for u in units]
        joined = [u for u, b in zip(units, beside, strict=True) if b]
        ids = np.array(self.encoding.encode_ordinary("\n".join(joined)), np.int64)
        ends = np.cumsum(self.token_sizes[ids])
        line_ends = np.cumsum([len(u.encode()) + 1 for u in joined])  # the last one is beyond the text
        bounds = np.searchsorted(ends, line_ends)  # place of each line end's token
        alone = iter(self.encoding.encode_ordinary(u) for u, b in zip(units, beside, strict=True) if not b)
        runs, start, place = [], 0, iter(bounds.tolist())
        for is_beside in beside:
            if is_beside:
                end = next(place)
                runs.append(ids[start:end])
                start = end + 1
            else:
                runs.append(np.array(next(alone), np.int64))
        return np.concatenate(runs), np.array(list(map(len, runs)))

    def learn(self, units: list[str]) -> None:
        """Align new units, all of them at once."""
        ids_a, counts_a = self._tokens_a(units)
        # The line end keeps the model from adding a space; it is a token of its own after one for that space.
        found = [ids[2:] for ids in self.pieces.encode(["\n" + u for u in units], num_threads=1)]
        spelled = [b"".join(map(self.piece_bytes.__getitem__, ids)) == u.encode() for ids, u in zip(found, units, strict=True)]
        good = np.array(spelled)
        counts_b = np.array(list(map(len, found)))
        ids_b = np.fromiter(chain.from_iterable(found), np.int64, counts_b.sum())
        ids_a, ids_b = ids_a[np.repeat(good, counts_a)], ids_b[np.repeat(good, counts_b)]
        counts_a, counts_b = counts_a * good, counts_b * good
        ends_a, ends_b = np.cumsum(self.token_sizes[ids_a]), np.cumsum(self.piece_sizes[ids_b])
        group_a, group_b = token_groups(ends_a, ends_b)
        unit_a, unit_b = np.repeat(np.arange(len(units)), counts_a), np.repeat(np.arange(len(units)), counts_b)

        # Between two neighbouring token ends of any kind lies the overlap of exactly one pair.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links = ids_a[at_a] << 32 | ids_b[at_b]
        n_links = np.bincount(unit_a[at_a], minlength=len(units))
        is_last = np.append(group_b[1:] != group_b[:-1], True)[:len(group_b)]
        n_groups = np.bincount(unit_b[is_last], minlength=len(units))

        # Each group's tokens of A, then those of B: a token's place counts those of the other kind before it.
        text = np.empty(len(ids_a) + len(ids_b), object)
        place_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a, "left")
        place_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")
        text[place_a], text[place_b] = self.numbers[ids_a], self.numbers[ids_b]
        mark = np.full(len(text), ",", object)
        mark[place_a[np.append(group_a[1:] != group_a[:-1], True)[:len(group_a)]]] = "|"
        mark[place_b[is_last]] = ";"
        mark[place_b[np.append(unit_b[1:] != unit_b[:-1], True)[:len(unit_b)]]] = "\n"
        written = iter("".join(chain.from_iterable(zip(text.tolist(), mark.tolist(), strict=True))).split("\n"))
        self.codes.update(zip(units, range(len(self.codes), len(self.codes) + len(units)), strict=True))
        self.groups += [next(written) if g else "" for g in spelled]
        self.sizes = np.concatenate([self.sizes, np.column_stack([counts_a, counts_b, n_groups, n_links])])
        self.links = np.concatenate([self.links, links])

    def units_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """The unit numbers of each text; none if its tokens don't spell it."""
        split = [UNIT.findall(" " + t) if t else [] for t in texts]
        new = [u for u in dict.fromkeys(chain.from_iterable(split)) if u not in self.codes]
        if new:
            self.learn(new)
        found = [np.fromiter(map(self.codes.__getitem__, units), np.int64, len(units)) for units in split]
        return [codes if (self.sizes[codes, 0] > 0).all() else codes[:0] for codes in found]


@lru_cache(maxsize=1)
def load_aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each run, one run after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _dictionary(aligner: Aligner, documents: list[np.ndarray]) -> dict[str, list]:
    """The pairs and unit links of a block, with the number of its documents that link each pair."""
    sizes = aligner.sizes[:, 3]
    starts = np.cumsum(sizes) - sizes
    used = np.zeros(len(sizes), bool)
    for units in documents:
        used[units] = True
    pairs = np.unique(aligner.links[np.repeat(used, sizes)])
    places = np.searchsorted(pairs, aligner.links)  # meaningless for units that the block doesn't use
    counts = np.zeros(len(pairs), np.int64)
    for units in documents:
        distinct = np.unique(units)
        counts[places[_runs(starts[distinct], sizes[distinct])]] += 1  # once, however many units hold the pair
    return {"pairs": [pairs], "pair_documents": [counts], "unit_links": [(sizes * used).astype("<u4").tobytes()],
            "links": [places[np.repeat(used, sizes)].astype("<u4").tobytes()]}


def align(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row for each document, and one for each block's dictionary (where ``pairs`` is not null).

    ``groups`` lists the aligned ids: ``a1,a2|b1;a3|b2,b3`` are two groups.
    """
    types = {"groups": pa.string(), "units": pa.binary(), "unit_links": pa.binary(), "links": pa.binary(),
             "pairs": pa.list_(pa.int64()), "pair_documents": pa.list_(pa.int64())}
    schema = pa.schema([(name, types.get(name, pa.int64())) for name in
                        (column.split()[0] for column in ALIGNMENT.split(", "))])

    def rows(columns: dict[str, list]) -> pa.RecordBatch:
        length = len(columns["block"])
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * length), f.type) for f in schema],
                                          schema=schema)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_path, piece_path)
        block = TaskContext.get().partitionId() << 32
        held: list[np.ndarray] = []
        chars = 0
        for batch in batches:
            if chars >= BLOCK_CHARS or len(aligner.codes) > REMEMBERED_UNITS:
                if held:
                    yield rows({"block": [block]} | _dictionary(aligner, held))
                    block, held, chars = block + 1, [], 0
                if len(aligner.codes) > REMEMBERED_UNITS:
                    aligner.forget()
            texts = batch.column(1).to_pylist()
            units = aligner.units_of(texts)
            sizes = np.array([aligner.sizes[u].sum(axis=0) for u in units])
            yield rows({
                "block": [block] * len(texts), "doc_id": batch.column(0).to_pylist(), "n_a": sizes[:, 0],
                "n_b": sizes[:, 1], "n_groups": sizes[:, 2], "n_links": sizes[:, 3],
                "groups": [";".join(map(aligner.groups.__getitem__, u.tolist())) for u in units],
                "units": [u.astype("<u4").tobytes() for u in units]})
            held += units
            chars += sum(len(t or "") for t in texts)
        if held:
            yield rows({"block": [block]} | _dictionary(aligner, held))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNMENT)


def pair_counts(alignment: DataFrame) -> DataFrame:
    """``pair`` (A's id in the upper 32 bits), the number of documents that link it, and whether that is A's highest."""
    found = alignment.where("pairs IS NOT NULL").select(
        F.explode(F.arrays_zip("pairs", "pair_documents")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(
        F.sum("p.pair_documents").alias("n"))
    token = F.shiftright("pair", 32).alias("a")
    highest = found.groupBy(token).agg(F.max("n").alias("highest"))
    return found.withColumn("a", token).join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def with_link_counts(alignment: DataFrame) -> DataFrame:
    """The documents of a stored ``alignment`` with ``n_best`` and ``count_sum`` over their links."""
    pairs = alignment.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("place", "pair"))
    values = pairs.join(pair_counts(alignment), "pair").select(
        F.col("block").alias("of_block"), "place", "n", "best")

    def summed(block: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        is_dictionary = block["unit_links"].notna()
        dictionary, documents = block[is_dictionary].iloc[0], block[~is_dictionary]
        of_pair = np.zeros((len(values), 2), np.int64)
        of_pair[values["place"]] = values[["best", "n"]].astype("int64")
        sizes = np.frombuffer(dictionary["unit_links"], "<u4").astype(np.int64)
        totals = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(
            of_pair[np.frombuffer(dictionary["links"], "<u4")], axis=0)])
        ends = np.cumsum(sizes)
        of_unit = totals[ends] - totals[ends - sizes]
        sums = np.array([of_unit[np.frombuffer(u, "<u4")].sum(axis=0) for u in documents["units"]]).reshape(-1, 2)
        return documents[passed].assign(n_best=sums[:, 0], count_sum=sums[:, 1])

    passed = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    blocks = alignment.select("block", *passed, "units", "unit_links", "links")
    return blocks.groupBy("block").cogroup(values.groupBy("of_block")).applyInPandas(
        summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")


def aligned_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digests = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    alignment = materialize(align(read_table(spark, folder, "documents"), *paths).withColumn("groups", digests), "alignment")
    return with_link_counts(alignment).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
