"""Training-data operators against brute force and exact round trips.

All documents, pages and items are made up for the test.  They include nulls, empty and
very long texts, repeated rows and ties.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from engagelens.llm import bpe, decontaminate, main_text, rules, simhash, token_store, warc

DOCUMENTS = "doc_id long, text string, ids string, score string"
ODD_TEXTS = [None, "", " ", "a  b   c ", "\n\n x\ty \n", "don't  we'll", "éÉ ß 漢字 12ab3", "!\x1c x", "a" * 3000,
             "One two three four five six seven eight nine ten eleven. " * 40]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "kept?", "x") for i, t in enumerate(texts)], DOCUMENTS)


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def test_bpe_matches_tiktoken_and_decodes_exactly(spark):
    ranks = bpe.default_ranks()
    encoding: tiktoken.Encoding = bpe.load_encoding(ranks)
    long = _prose(1, 60_000)
    texts = [*ODD_TEXTS, long]
    rows = bpe.decode(bpe.encode(_documents(spark, texts), ranks), ranks).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()
    assert bpe.encode(_documents(spark, []), ranks).count() == 0


def test_trie_join_finds_every_chain_of_links(spark):
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(150)]
    values += [v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in values[:80] for _ in range(3)]
    values = np.array(sorted({*values, 0, 3, 2**64 - 1}), np.uint64)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = simhash.connected_components(simhash.fingerprint_links(frame)).collect()
    group = {int(v): int(v) for v in values.view(np.int64)} | {r["node"]: r["component"] for r in found}
    for i, value in enumerate(values):
        for other in np.flatnonzero(np.bitwise_count(value ^ values) <= 2):
            assert group[int(values.view(np.int64)[i])] == group[int(values.view(np.int64)[other])]
    linked = {int(values.view(np.int64)[i]) for i in range(len(values))
              if (np.bitwise_count(values[i] ^ values) <= 2).sum() > 1}
    assert linked == {r["node"] for r in found}


def test_crowded_bucket_is_shared_out(spark, monkeypatch):
    near = [i << 1 for i in range(64)]
    frame = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    monkeypatch.setattr(simhash, "BUCKET_PIECE", 10)
    found = simhash.connected_components(simhash.fingerprint_links(frame)).collect()
    assert {r["node"] for r in found} == set(near)
    assert {r["component"] for r in found} == {0}


def test_near_duplicate_groups(spark):
    text = _prose(5, 300)
    texts = [text, _prose(6, 300), text, text.upper(), None, "", " \n", _prose(7, 2), _prose(7, 2)]
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(_documents(spark, texts)).collect()}
    assert groups == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4, 6: 4, 7: 7, 8: 7}


def test_contamination_matches_brute_force(spark):
    item = _prose(11, 30)
    items = [(1, item), (2, _prose(12, 4)), (3, None), (4, ""), (5, item)]
    inside = " ".join(item.split()[5:19])
    texts = [f"{_prose(13, 50)} {inside.upper()}, {_prose(14, 50)}", _prose(12, 4), _prose(15, 80), None, "",
             " ".join(item.split()[:9]), f"x {_prose(12, 4)} {item} {item}"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = _documents(spark, texts).union(_documents(spark, texts[:1]))
    found = sorted(decontaminate.contamination(documents, benchmark).collect())
    assert [(r["doc_id"], r["n_hit"], r["n_items"]) for r in found] == [
        (0, 14, 2), (0, 14, 2), (1, 4, 1), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0), (6, 64, 3)]
    assert found[0]["items_sha256"] == hashlib.sha256(b"1,5").hexdigest()
    kept = decontaminate.without_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5]
    assert decontaminate.contamination(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_token_store_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_TOKENS", 2_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, *(_prose(i, 400) for i in range(12))]
    documents = _documents(spark, texts)
    token_store.write_store(documents, path, str(tmp_path / "store"))
    rows = token_store.read_store(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_random_access_into_a_block():
    ids = np.array(random.Random(2).choices(range(8), k=5_000) * 2, np.uint16)
    symbols, grammar, lengths = token_store.compress(ids, 50)
    assert len(symbols) < len(ids) / 2
    block = {"first_rule": 50, "symbols": symbols.tobytes(), "rules": grammar.tobytes(),
             "expansions": lengths.astype("<u4").tobytes()}
    for start, stop in ((0, 1), (17, 3_000), (9_990, 10_000), (0, 10_000)):
        assert np.array_equal(token_store.read_range(block, start, stop), ids[start:stop])


def test_main_text_leaves_the_page_around_it_out():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><header><h1>Head&amp;line</h1></header>"
            "<p>First <b>para\n graph.<p>Second.<div class='comments'><p>Reader says</p></div></article>"
            "<aside>More</aside><form>Name</form><footer>&copy; us</footer>")
    assert main_text.main_text(page) == "Head&line\nFirst para graph.\nSecond."
    plain = "<body><div><a>One</a> <a>Two</a></div><div><p>" + "long text " * 30 + "</p><p>Short.</p></div>"
    assert main_text.main_text(plain) == ("long text " * 30).strip() + "\nShort."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p> </p>") == ""


def test_main_text_keeps_wrapped_articles_headlines_and_short_parts():
    long = ("long text " * 30).strip()
    for name in ("site has-sidebar", "no-sidebar", "social"):
        page = f"<div class='{name}'><a>Menu</a><article><p>{long}</p></article></div>"
        assert main_text.main_text(page) == long
    assert main_text.main_text(f"<div class='no-sidebar'><p>{long}</p></div>") == long
    links = "<div><a>One</a> <a>Two</a></div>"
    assert main_text.main_text(f"{links}<div><h1>Head</h1></div><div><p>{long}</p></div>") == f"Head\n{long}"
    assert main_text.main_text(f"{links}<div><h1>Head</h1></div><article>{long}</article>") == f"Head\n{long}"
    assert main_text.main_text(f"<article>{long}</article><article><p><b>Brief.</b></p></article>") == f"{long}\nBrief."
    comments = "<div class='comments'><article>Reader says</article></div>"
    assert main_text.main_text(f"<main><p>{long}</p>{comments}</main>") == long


def test_archives_keep_every_page(spark, tmp_path):
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n"]
    rows = [(i, f"http://x/{i}\r\nInjected: 1" if i else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(warc.page_records(pages), str(tmp_path / "w"))
    found = {int(re.search(r"\d+", r["record_id"])[0]): r for r in warc.read_archive(
        spark, str(tmp_path / "w")).where("record_type in ('response', 'revisit')").collect()}
    assert {i: r["record_type"] for i, r in found.items()} == {
        0: "response", 1: "response", 2: "revisit", 3: "response", 4: "revisit", 5: "response"}
    for i, row in found.items():
        payload = (html[i] or "").encode()
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload"] is None if row["record_type"] == "revisit" else bytes(row["payload"]) == payload
    revisits = warc.read_archive(spark, str(tmp_path / "w"), payload=False).where(F.col("record_type") == "revisit")
    assert sorted(r["refers_to"] for r in revisits.collect()) == ["<urn:page:0>", "<urn:page:3>"]


def test_quality_rules(spark):
    good = _prose(21, 120)
    texts = [good, None, "", "short", "again and again " * 40, f"{good} " + "### $$$ " * 60, "x  y\n x\n\nx\n x"]
    judged = rules.apply_rules(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["kept"] for r in judged] == [True, *[False] * 6]
    assert (judged[4]["n_words"], judged[4]["n_repeat_words"], judged[4]["base_failed"]) == (120, 120, True)
    assert (judged[5]["base_failed"], judged[5]["n_symbols"]) == (False, 360)  # half repeats: left to the rules
    assert (judged[6]["n_words"], judged[6]["word_chars"], judged[6]["n_dup_lines"]) == (5, 5, 1)
    assert judged[0]["ids"] == "kept?"


@pytest.mark.parametrize("order", [rules.RULES, rules.RULES[::-1]])
def test_rule_order_never_changes_the_verdict(spark, order):
    loud = " ".join(w.upper() for w in _prose(22, 120).split())
    counted = rules.text_counts(_documents(spark, [_prose(21, 120), loud]))
    assert [r["ok"] for r in counted.orderBy("doc_id").select(rules.passes(order).alias("ok")).collect()] == [True, False]
