"""Language identification by a linear-chain conditional random field over words.

Every word gets a score per language from hashed features: its affixes, its letter
n-grams and the word itself (the learned lexicon).  Learned transition scores tie
neighbouring words together, and forward-backward gives each word's probabilities, so a
text that switches language is labelled word by word.  A document's language is the one
with the largest mean probability over its words; that mean is its score.

Words are runs of letters and their combining marks, lower-cased; a run over ``WORD_LETTERS``
long, as in a script without spaces, is cut into pieces of that length, each a word of its own.
All words of a text form one chain.  It is computed in sequences of ``SEQUENCE`` words side by
side: the product of a sequence's steps carries the forward and backward messages across its
borders.  Only a text beyond ``MOST_HELD`` characters is cut into several chains.

A text without a letter, or a null text, is ``und`` with score 0.  ``familiar`` is the share of a
text's features that occurred in training, over all languages: low for gibberish, encoded data and
languages that were not learned, but not for text that mixes learned ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.texts import WordTable, labelled_sample, read_table, text_slices, unused_name

UNDETERMINED = "und"
SEQUENCE = 64
FEATURE_BITS = 18
WORD_LETTERS = 20
WORDS = regex.compile(rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{WORD_LETTERS - 1}}}")
LEAST_FAMILIAR = 0.7  # below it a text is hardly in a learned language; prose of the learned ones has 0.9 and more
HELD_CHARS = 1 << 20
MOST_HELD = 1 << 23
# Bounds of the training sample: documents of each language, and their length.
DOCS_PER_LANGUAGE = 120
MAX_TRAINING_CHARS = 6_000
STEPS = 25


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # features x languages; row 0 stays zero
    transitions: np.ndarray  # from language x to language


def word_features(words: list[str]) -> np.ndarray:
    """Feature numbers of each word, padded with 0.

    Letter pairs and triples include the word's ends; longer affixes and the whole word
    are added.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.array(words, f"U{WORD_LETTERS}").view(np.uint32).reshape(len(words), -1)[:, :max(1, lengths.max())]
    padded = np.zeros((len(words), letters.shape[1] + 2), np.uint32)
    padded[:, 0] = 1
    padded[:, 1:-1] = letters
    rows = np.arange(len(words))
    padded[rows, lengths + 1] = 2

    def mix(h: np.ndarray, kind: int) -> np.ndarray:
        h = (h ^ np.uint32(kind * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        h ^= h >> np.uint32(13)
        return (h * np.uint32(0xC2B2AE35) >> np.uint32(32 - FEATURE_BITS)).astype(np.int32) | 1

    p = np.uint32(0x01000193)
    pairs = padded[:, :-1] * p + padded[:, 1:]
    triples = pairs[:, :-1] * p + padded[:, 2:]
    found = [np.where(padded[:, 1:] > 0, mix(pairs, 1), 0), np.where(padded[:, 2:] > 0, mix(triples, 2), 0)]
    for width in (4, 5):
        if padded.shape[1] >= width:
            gram = triples[:, :padded.shape[1] - width + 1]
            for k in range(3, width):
                gram = gram * p + padded[:, k:k + gram.shape[1]]
            last = np.maximum(lengths + 2 - width, 0)
            long = lengths + 2 >= width
            found += [np.where(long, mix(gram[:, 0], width), 0)[:, None],
                      np.where(long, mix(gram[rows, last], width + 4), 0)[:, None]]
    whole = np.zeros(len(words), np.uint32)
    for column in padded.T:
        whole = np.where(column > 0, whole * p + column, whole)
    return np.concatenate([*found, mix(whole, 3)[:, None]], axis=1)


def word_scores(weights: np.ndarray, words: list[str], at_once: int = 4096) -> np.ndarray:
    """Each word's score per language, and the share of its features that were learned."""
    learned = weights.any(axis=1)
    found = []
    for start in range(0, len(words), at_once):
        features = word_features(words[start:start + at_once])
        found.append(np.column_stack([weights[features].sum(axis=1), learned[features].sum(axis=1) / (features > 0).sum(axis=1)]))
    return np.concatenate(found)


def border_messages(emit: np.ndarray, lengths: np.ndarray, move: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each sequence hears from those before and after it in its text.

    The sequences of a text are neighbours, ``place`` is their number in it.  ``emit`` is steps x
    sequences x labels.
    """
    steps, count, labels = emit.shape
    product = emit[0][:, None, :] * np.eye(labels)
    for t in range(1, steps):
        active = np.flatnonzero(lengths > t)
        part = product[active] @ move * emit[t, active][:, None, :]
        product[active] = part / part.max(axis=(1, 2), keepdims=True)
    before, after = np.ones((count, labels)), np.ones((count, labels))
    order = np.argsort(place, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(place[order])) + 1)
    for now in groups[1:]:
        heard = np.einsum("nk,nkl->nl", before[now - 1], product[now - 1]) @ move
        before[now] = heard / heard.max(axis=1, keepdims=True)
    for now in reversed(groups[1:]):
        heard = np.einsum("nkl,nl->nk", product[now], after[now]) @ move.T
        after[now - 1] = heard / heard.max(axis=1, keepdims=True)
    return before, after


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, pairs: bool = False,
                     borders: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities of sequences sorted by descending length.

    ``scores`` is steps x sequences x labels.  With ``pairs``, also the expected number of
    each transition.  ``borders`` holds the messages from neighbouring sequences.
    """
    steps, count, labels = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # sequences longer than t
    forward = np.zeros_like(emit)
    backward = np.ones_like(emit)
    if borders:
        forward[0] = borders[0] * emit[0]
        backward[lengths - 1, np.arange(count)] = borders[1]
    else:
        forward[0] = emit[0]
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        n = active[t]
        now = forward[t - 1, :n] @ move * emit[t, :n]
        forward[t, :n] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        before = (backward[t + 1, :n] * emit[t + 1, :n]) @ move.T
        backward[t, :n] = before / before.sum(axis=1, keepdims=True)
    both = forward * backward
    total = both.sum(axis=2, keepdims=True)
    marginals = np.divide(both, total, out=np.zeros_like(both), where=total > 0)
    if not pairs:
        return marginals, None
    expected = np.zeros((labels, labels))
    for t in range(1, steps):
        n = active[t]
        joint = forward[t - 1, :n, :, None] * move * (emit[t, :n] * backward[t, :n])[:, None, :]
        expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return marginals, expected


def _cut(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of sequences that cover runs of ``lengths`` words laid end to end."""
    pieces = -(-lengths // SEQUENCE)
    run = np.repeat(np.arange(len(lengths)), pieces)
    place = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(np.cumsum(lengths) - lengths, pieces) + place * SEQUENCE
    return starts, np.minimum(SEQUENCE, lengths[run] - place * SEQUENCE)


def fit(texts: list[str], languages: list[str], steps: int = STEPS) -> LanguageModel:
    """Maximise the likelihood of the labels with Adam.

    Every other sequence is made of two halves from different places of the sample, so
    that changes of language occur and their transition scores can be learned.
    """
    names = tuple(sorted(set(languages)))
    words = [WORDS.findall(t.lower()) for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    if len(names) == 0 or not lengths.sum():
        return LanguageModel(names, np.zeros((1 << FEATURE_BITS, max(1, len(names))), np.float32),
                             np.zeros((max(1, len(names)),) * 2, np.float32))
    codes, vocabulary = pd.factorize(np.array([w for ws in words for w in ws], object))
    labels = np.repeat(np.searchsorted(names, languages), lengths)
    starts, sizes = _cut(lengths)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    place = starts[None, :] + np.arange(sizes[0])[:, None]
    inside = np.arange(sizes[0])[:, None] < sizes[None, :]
    place = np.where(inside, place, 0)
    mixer = np.random.default_rng(7)
    full = np.flatnonzero(sizes == sizes[0])
    switched = full[::2]
    place[sizes[0] // 2:, switched] = place[sizes[0] // 2:, mixer.permutation(switched)]
    word, truth = codes[place], labels[place]

    features = word_features(list(vocabulary))
    k = len(names)
    weights, moves = np.zeros((1 << FEATURE_BITS, k)), np.zeros((k, k))
    observed = np.zeros((k, k))
    follows = inside[1:]
    np.add.at(observed, (truth[:-1][follows], truth[1:][follows]), 1)
    gold = np.eye(k)[truth] * inside[:, :, None]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, moves)]
    flat = features.ravel()
    for step in range(1, steps + 1):
        scores = weights[features].sum(axis=1)[word]
        marginals, expected = forward_backward(scores, sizes, moves, pairs=True)
        wrong = (gold - marginals * inside[:, :, None]).reshape(-1, k)
        per_word = np.column_stack([np.bincount(word.ravel(), wrong[:, c], len(vocabulary)) for c in range(k)])
        slope = np.column_stack([np.bincount(flat, np.repeat(per_word[:, c], features.shape[1]), len(weights))
                                 for c in range(k)])
        slope[0] = 0
        for p, g, (m, v) in zip((weights, moves), (slope - 0.05 * weights, observed - expected - 0.05 * moves),
                                state, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += 0.08 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return LanguageModel(names, weights.astype(np.float32), moves.astype(np.float32))


class Labeller:
    """Sums word probabilities per text."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = WordTable(lambda words: word_scores(model.weights, words))

    def totals(self, texts) -> np.ndarray:
        """Each text's label probabilities and familiar words, summed, and its number of words."""
        found = np.zeros((len(texts), len(self.model.languages) + 2))
        chains: list[list[str]] = []
        owners: list[int] = []
        held = 0
        for number, text in enumerate(texts):
            words: list[str] = []
            for part in text_slices(text or ""):
                words += WORDS.findall(part.lower())
                held += len(part)
                if held >= MOST_HELD:
                    self._label([*chains, words], [*owners, number], found)
                    chains, owners, words, held = [], [], [], 0
            chains.append(words)
            owners.append(number)
            if held >= HELD_CHARS:
                self._label(chains, owners, found)
                chains, owners, held = [], [], 0
        self._label(chains, owners, found)
        return found

    def _label(self, chains: list[list[str]], owners: list[int], found: np.ndarray) -> None:
        lengths = np.fromiter(map(len, chains), np.int64, len(chains))
        if not lengths.sum():
            return
        values, codes = self.table.lookup([w for words in chains for w in words])
        starts, sizes = _cut(lengths)
        pieces = -(-lengths // SEQUENCE)
        owner = np.repeat(owners, pieces)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.minimum(starts[None, :] + np.arange(sizes.max())[:, None], len(codes) - 1)
        scores = values[codes[at]][:, :, :-1]
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        before, after = border_messages(emit, sizes, np.exp(self.model.transitions), place)
        order = np.argsort(-sizes, kind="stable")
        marginals, _ = forward_backward(scores[:, order], sizes[order], self.model.transitions,
                                        borders=(before[order], after[order]))
        np.add.at(found[:, :-2], owner[order], marginals.sum(axis=0))
        np.add.at(found[:, -2], np.repeat(owners, lengths), values[codes, -1])
        np.add.at(found[:, -1], owners, lengths)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``familiar`` (replaced if they exist)."""

    @F.pandas_udf("lang_pred string, score double, familiar double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(model)
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            if not model.languages:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "familiar": 0.0})
                continue
            *sums, familiar, counts = labeller.totals(texts).T
            sums = np.array(sums)
            yield pd.DataFrame({"lang_pred": names[np.where(counts > 0, sums.argmax(axis=0), len(names) - 1)],
                                "score": np.clip(sums.max(axis=0) / np.maximum(1, counts), 0, 1),
                                "familiar": familiar / np.maximum(1, counts)})

    held = unused_name(documents, "_language")
    found = documents.withColumn(held, predicted(F.col(text)))
    return found.withColumns({c: F.col(f"{held}.{c}") for c in ("lang_pred", "score", "familiar")}).drop(held)


def held_out() -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on(documents: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    labels = documents.where(~held_out()).select("doc_id", "lang")
    sample = labelled_sample(documents, labels, "lang", DOCS_PER_LANGUAGE, MAX_TRAINING_CHARS)
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, folder, "documents")
    scored = identify(documents.select("doc_id", "text"), fit_on(documents))
    return scored.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
