"""Byte-level BPE encoding and decoding with a local rank file.

``encode`` adds the token ids of each text as packed little-endian unsigned 32-bit
integers, the form training readers map into memory; ``decode`` turns such ids back
into the exact bytes.  Long texts are split where the split pattern can never match
across, so the ids are those of the whole text while memory stays bounded.

A null text encodes like an empty one: no ids.  Other columns pass through; a column
that already has the output's name is replaced.
"""

from __future__ import annotations

import array
import base64
import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.texts import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# After a letter run, a digit run or before white space a new match always begins.
SAFE_CUT = regex.compile(
    r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\P{White_Space}(?=\p{White_Space})")
PIECE_CHARS = 1 << 17


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters that encode independently."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    ids = array.array("I")
    for piece in safe_pieces(text or ""):
        ids.extend(encoding.encode_ordinary(piece))
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


def decode_ids(encoding: tiktoken.Encoding, packed: bytes | None) -> bytes:
    ids = array.array("I", packed or b"")
    if sys.byteorder == "big":
        ids.byteswap()
    return b"".join(encoding.decode_bytes(ids[i:i + PIECE_CHARS].tolist())
                    for i in range(0, len(ids), PIECE_CHARS))


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the packed token ids of column ``text`` in column ``ids``."""

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks_path)
        for texts in batches:
            yield pd.Series([encode_text(encoding, t) for t in texts], dtype=object)

    return df.withColumn(ids, packed(F.col(text)))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the packed ids stand for in column ``decoded``."""

    @F.pandas_udf("binary")
    def unpacked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks_path)
        for packed in batches:
            yield pd.Series([decode_ids(encoding, p) for p in packed], dtype=object)

    return df.withColumn(decoded, unpacked(F.col(ids)))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again and report counts and digests of both."""
    ranks = default_ranks()
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode(documents, ranks).select("doc_id", "ids")
    return decode(encoded, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
