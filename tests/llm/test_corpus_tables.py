"""Ranked search, exact duplicates and tokenizer alignment against brute force.

All documents and items are made up for the test.  They include nulls, empty and very long texts,
repeated rows, ties and columns whose names clash with the operators' own.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from engagelens.llm import alignment, exact_dedup, lexical_search
from engagelens.llm.token_store import byte_letters
from engagelens.session import materialize

DOCUMENTS = "doc_id long, text string, rank string, size string, block string"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in rows], DOCUMENTS)


def _texts(seed: int, count: int) -> list[str | None]:
    draw = random.Random(seed)
    words = ["the", "The", "naïve", "漢字", "x1", "a-b", "don't", "\n", "\t", " ", "of", "of", "É", "end."]
    return [" ".join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(count)] + [None, "", " \n", "of " * 5000]


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def _ranking(documents, item, k):
    """The ranking by its definition, one document at a time."""
    terms = [(doc_id, Counter(_terms(text))) for doc_id, text in documents]
    holding = [c for _, c in terms if c]
    total = sum(c.total() for c in holding)
    scored = []
    for doc_id, counts in terms:
        m = 75 + (25 * counts.total() * len(holding)) // max(1, total)
        score = 0
        for term in _terms(item):
            n = sum(term in c for c in holding)
            weight = math.floor(1000 * math.log((2 * len(holding) + 2) / (2 * n + 1)))
            score += weight * ((10**9 * counts[term]) // (1000 * counts[term] + 12 * m))
        scored.append((-score, doc_id is None, doc_id))
    return [(i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(s for s in scored if s[0] < 0)[:k])]


@pytest.mark.parametrize("limits", [{}, {"TILE_DOCUMENTS": 7, "TILE_TERMS": 3, "HELD_SCORES": 5, "ITEMS_AT_ONCE": 2}])
def test_search_ranks_as_defined(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    rows = [*enumerate(_texts(1, 150)), (3, "naïve of"), (3, "naïve of"), (None, "naïve of")]
    items = [("a", "The naïve END"), ("b", "of of of 漢字"), ("c", None), ("d", "absent"), ("a", "x1 É - don't"), (None, "of")]
    found = lexical_search.search(_documents(spark, rows).repartition(5), spark.createDataFrame(
        items, "item_id string, text string"), 9).collect()
    expected = [(item_id, *row) for item_id, text in items for row in _ranking(rows, text, 9)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert lexical_search.search(_documents(spark, []), spark.createDataFrame(items, "item_id string, text string")).count() == 0


def test_search_sums_stay_exact_beyond_double_precision():
    """One term repeated so often that its products pass 2^53 is spread over several tiles."""
    item, vocabulary = Counter({b"a": 5_000_000, b"b": 3}), {b"a": 0, b"b": 1}
    counts = lexical_search.CorpusCounts(10**9, 10**11, np.array([1, 2]))
    tiles = list(lexical_search.item_tiles([item], vocabulary, counts))
    assert len(tiles) > 2 and all(t.weights.sum() * lexical_search.MOST_IMPACT < 2**53 for t in tiles)
    score = lexical_search.tile_scores([(2, Counter({0: 1, 1: 1}))], tiles, counts, 1)[0, 0]
    impact = 10**9 // (1000 + 12 * (75 + 25 * 2 * 10**9 // 10**11))
    assert score == impact * (5_000_000 * lexical_search.term_weight(10**9, 1) + 3 * lexical_search.term_weight(10**9, 2))


def test_exact_duplicates(spark):
    rows = [*enumerate(_texts(2, 60)), (100, "a b"), (101, "a  b"), (99, "a\nb "), (98, "ab"), (97, "A b"), (None, "ab   c"),
            (5, "same row"), (5, "same row"), (70, "samerow"), (None, "q"), (None, "q")]
    found = exact_dedup.duplicate_groups(_documents(spark, rows).repartition(7)).collect()
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    expected = []
    for text, members in groups.items():
        members.sort()
        digest = hashlib.sha256(text.encode()).digest()
        expected += [(m[2], digest, members[0][2], len(members), i == 0) for i, m in enumerate(members)]
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in found), key=str) == sorted(expected, key=str)
    assert exact_dedup.duplicate_groups(_documents(spark, [])).count() == 0


def test_a_digest_clash_never_merges_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest", lambda contents: F.lit(b"0"))
    with pytest.raises(Exception, match="share a SHA-256"):
        exact_dedup.duplicate_groups(_documents(spark, [(1, "a"), (2, "b")])).collect()


def _alignment(tokenizer, pieces, letters, text):
    """Token ids of both kinds with their byte ranges; nothing where they don't spell the text."""
    if not text:
        return [], []
    spans = []
    found = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i)))
             for i in tokenizer.encode(f" {text}", add_special_tokens=False).ids]
    spelled = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
               for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    for tokens in (found, spelled):
        if b"".join(t for _, t in tokens) != f" {text}".encode():
            return [], []
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        spans.append([(i, end - len(t), end) for (i, t), end in zip(tokens, ends, strict=True)])
    return spans


def test_alignment_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 300)
    monkeypatch.setattr(alignment, "REMEMBERED_UNITS", 60)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    draw = random.Random(4)
    parts = [" ", " ", "\n", "\t", "\r", "a", "The", "é", "漢", "'s", "12", ">", "\x1c", " ", "<|endoftext|>", "ing", "é"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(120)]
    texts += [None, "", "a▁b", "x" * 3000, "ab " * 400, texts[0], "</s>"]
    stored = materialize(alignment.align(_documents(spark, [*enumerate(texts), (0, texts[0])]).repartition(3), *paths))
    found = sorted(map(tuple, alignment.with_link_counts(stored).collect()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    tokenizer, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}
    spans = [(i, *_alignment(tokenizer, pieces, letters, t)) for i, t in [*enumerate(texts), (0, texts[0])]]
    links = [[(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] for _, a, b in spans]
    counts = Counter(pair for found_links in links for pair in set(found_links))
    highest: Counter = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = []
    for (doc_id, a, b), linked in zip(spans, links, strict=True):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b))
                  for start, end in zip([0, *cuts], cuts, strict=False)]
        expected.append((doc_id, len(a), len(b), len(cuts), len(linked), ";".join(groups),
                         sum(counts[p] == highest[p[0]] for p in linked), sum(counts[p] for p in linked)))
    assert found == sorted(expected)
    empty = materialize(alignment.align(_documents(spark, []), *paths))
    assert alignment.with_link_counts(empty).count() == 0
