"""Operators on words and pages against plain versions of their definitions, on random texts.

All texts and pages are made up for the test, gibberish and damaged archives included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash

from engagelens.llm import decontaminate, language, main_text, rules, simhash, token_store, warc

SPACES = r"[^\x20\x09-\x0D]+"


def _texts(seed: int, count: int) -> list[str | None]:
    draw = random.Random(seed)
    words = ["a", "B", "c", "Dé", "漢", "#", "$x", "\n", "\t", " ", "e.", "f'g", "\x1c", " "]
    return [None, "", " \n ", *(" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(count))]


def _frame(spark, texts, more="_words string"):
    return spark.createDataFrame([(i, t, "kept?") for i, t in enumerate(texts)], f"doc_id long, text string, {more}")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination(spark):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    texts = _texts(1, 150)
    items = [(1, texts[9]), (2, "A b"), (3, None), (4, " ".join((texts[20] or "").split()[3:18])), (5, "漢 c dé"), (11, texts[9])]
    found = decontaminate.contamination(_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        words = re.findall(pattern, _lower(texts[row["doc_id"]]))
        hit, held = set(), set()
        for item_id, text in items:
            item = re.findall(pattern, _lower(text))
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    held.add(str(item_id))
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(held))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()


def test_fingerprints(spark):
    texts = [*_texts(2, 80), "One", "one two", "x y z " * 50_000]
    found = simhash.with_fingerprint(_frame(spark, texts)).collect()
    for row in found:
        words = re.findall(SPACES, _lower(row["text"]))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row["fingerprint"] % 2**64 == expected


def test_rule_counts_keep_clashing_columns(spark):
    texts = _texts(3, 200)
    for row in rules.text_counts(_frame(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(SPACES, text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(SPACES, line)]
        assert row["_words"] == "kept?"
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
    assert rules.text_counts(_frame(spark, [])).count() == 0


@pytest.fixture(scope="module")
def model():
    draw = random.Random(5)
    texts = {lang: [" ".join("".join(draw.choices(syllables, k=3)) for _ in range(80)) for _ in range(30)]
             for lang, syllables in (("xx", ["ba", "do", "ki"]), ("yy", ["sne", "vra", "gul"]), ("hi", ["नि", "मे", "को"]))}
    return language.fit([t for group in texts.values() for t in group], [lang for lang in texts for _ in range(30)])


def test_languages_of_odd_texts(spark, model):
    texts = ["½ ² 12", None, "", "badoki " * 3, "badoki" * 500 + " " + "snevra " * 5, "निमेको कोनिमे", "xqzw jjkp wwqx zzzk " * 9]
    found = language.identify(_frame(spark, texts, "score string"), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found[:6]] == ["und", "und", "und", "xx", "xx", "hi"]  # most letters are in the long run
    assert found[6]["familiar"] < language.LEAST_FAMILIAR < min(r["familiar"] for r in found[3:6])
    mixed = language.identify(_frame(spark, ["badoki snevra " * 30]), model).first()
    assert mixed["familiar"] > language.LEAST_FAMILIAR


def test_sequences_form_one_chain(model):
    draw = random.Random(6)
    chains = [[draw.choice(["badoki", "snevra", "baki", "qq", "निमे"]) for _ in range(n)] for n in (700, 64, 65, 1, 0, 128)]
    found = language.Labeller(model).totals([" ".join(words) for words in chains])
    for words, row in zip(chains, found, strict=True):
        if words:
            scores = language.word_scores(model.weights, words)[:, None, :-1]
            alone, _ = language.forward_backward(scores, np.array([len(words)]), model.transitions)
            assert np.allclose(row[:-2], alone.sum(axis=(0, 1)), atol=1e-3)
        assert row[-1] == len(words)


LONG = ("A long sentence of the text that a reader came for. " * 8).strip()


@pytest.mark.parametrize(("page", "text"), [
    (f"<article>Teaser</article><div><p>{LONG}</p><p>{LONG}</p></div>", f"Teaser\n{LONG}\n{LONG}"),
    (f"<p>An opening paragraph.</p><article><p>{LONG}</p></article>", f"An opening paragraph.\n{LONG}"),
    (f"<article><p>{LONG}</p><ul>{'<li><a href=x>Go on</a></li>' * 6}</ul></article>", LONG),
    (f"<article><p>{LONG}</p></article><h2>Sources</h2><ul><li><a href=x>Yearbook of the institute, volume 12</a></li></ul>",
     f"{LONG}\nSources\nYearbook of the institute, volume 12")])
def test_regions_are_chosen_by_their_text(page, text):
    assert main_text.main_text(page) == text


def test_text_ratios_decide_about_lists_of_links(monkeypatch):
    page = f"<article><p>{LONG}</p><ul>{'<li><a href=x>Go on</a></li>' * 6}</ul></article>"
    monkeypatch.setattr(main_text, "smooth", lambda ratios: ratios * 0 + 1)
    assert "Go on" in main_text.main_text(page)


def test_compression_goes_on_while_rules_pay():
    ids = np.array(random.Random(2).choices(range(40), k=60_000), np.uint16)
    symbols, grammar, _ = token_store.compress(ids, 50)
    pairs = np.unique(symbols[:-1].astype(int) << 16 | symbols[1:], return_counts=True)[1]
    assert pairs.max() < token_store.LEAST_USES + 3  # overlapping uses, as in "aaa", count but can't all be replaced
    assert 2 * len(symbols) + 8 * len(grammar) < 2 * len(ids)


def _archive(spark, path, html):
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(warc.page_records(pages), path)
    return [os.path.join(path, n) for n in os.listdir(path) if n.endswith(".gz")]


def test_an_archive_without_pages_is_empty(spark, tmp_path):
    _archive(spark, str(tmp_path / "w"), [])
    assert warc.read_archive(spark, str(tmp_path / "w")).where("record_type = 'response'").count() == 0


def test_unwanted_payloads_are_never_unpacked(spark, tmp_path):
    page = "".join(random.Random(1).choices("abcdefgh <>", k=300_000))
    files = _archive(spark, str(tmp_path / "w"), [page])
    big = max(files, key=os.path.getsize)
    data = bytearray(open(big, "rb").read())
    data[len(data) // 2:len(data) // 2 + 1000] = bytes(1000)  # damage in the middle of the payload
    open(big, "wb").write(data)
    assert warc.read_archive(spark, str(tmp_path / "w"), payload=False).where("record_type = 'response'").count() == 1
    with pytest.raises(Exception, match="(?i)error"):
        warc.read_archive(spark, str(tmp_path / "w")).where("record_type = 'response'").collect()
