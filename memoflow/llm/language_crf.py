"""Language identification by a linear-chain conditional random field.

Words are labelled with languages, so code-switched text is read word by word:
a word's features (the word itself, its affixes, its character n-grams and what
a corpus-wide lexicon says about it) score each language, learned transitions
say how likely the language stays the same, and the forward-backward algorithm
gives the probability of each language for each word.  A text's language has
the highest mean probability over its words, which is also its score.  Its spans
are runs of words with the same most probable language, from the first letter to
the last in code points, with the mean probability as their score.

Words are runs of letters.  A null text, or one without a
letter, is ``und`` with score 0 and has no spans; so is every text if no labelled
text was given.  Ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memoflow.llm.batches import text_groups

UNDETERMINED = "und"
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
CHAIN = 32
# The weights are fitted on this many labelled texts per language; the lexicon
# counts the words of all of them.
TEXTS_PER_LANGUAGE = 50
STEPS = 40
SPANS = "array<struct<lang: string, start: int, end: int, score: double>>"
SPAN_TYPE = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _hashed(*parts: np.ndarray | int) -> np.ndarray:
    """Feature number of a combination of integers."""
    mixed = np.array([len(parts)], dtype=np.uint64)
    for part in parts:
        mixed = (mixed + part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


@dataclass
class Words:
    """The words of some texts, runs of letters in lower case, with their features."""

    text_of: np.ndarray  # text of each word
    starts: np.ndarray  # first letter of each word, counted over letters
    whole: np.ndarray  # feature of the word itself, also its place in the lexicon
    affixes: list[np.ndarray]  # per word: its first and its last three letters
    ngrams: list[np.ndarray]  # per letter: the bigram and the trigram around it
    bounds: np.ndarray  # per word: where it starts and ends in its text


def read_words(texts: list[str]) -> Words:
    """Find all words and their features in one pass over arrays."""
    # The dotted capital I is the only letter that would become two.
    texts = [text.replace("\u0130", "i").lower() for text in texts]
    codes = np.frombuffer(("\n\n" + "\n".join(texts) + "\n\n\n").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    codes = codes * _letters()[codes]  # 0 stands for any other character
    letters = np.flatnonzero(codes)
    before, at, after = codes[letters - 1], codes[letters], codes[letters + 1]
    starts = np.flatnonzero(before == 0)
    first, last = letters[starts], letters[np.flatnonzero(after == 0)]
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    powers = np.random.default_rng(8).integers(1, 1 << 62, 64, dtype=np.uint64)
    whole = np.add.reduceat(at * powers[place % 64], starts) if len(starts) else at
    second, last_but_one = codes[first + 1], codes[last - 1]
    prefix = _hashed(1, codes[first], second, codes[first + 2] * (second > 0))
    suffix = _hashed(2, codes[last], last_but_one, codes[last - 2] * (last_but_one > 0))
    text_ends = np.cumsum([len(text) + 1 for text in texts]) + 2
    text_of = np.searchsorted(text_ends, first, "right")
    bounds = np.stack([first, last + 1], axis=1) - np.concatenate([[2], text_ends])[text_of, None]
    return Words(text_of, starts, _hashed(whole), [prefix, suffix], [_hashed(3, at, after), _hashed(before, at, after)], bounds)


@dataclass
class Field:
    """A trained field: scores per feature and language, and transitions between languages."""

    languages: list[str]
    lexicon: np.ndarray  # log share of each language per word feature
    weights: np.ndarray
    transitions: np.ndarray
    lexicon_weight: float

    def evidence(self, words: Words) -> np.ndarray:
        """Score of each language for each word."""
        per_word = self.weights[words.whole] + self.lexicon_weight * self.lexicon[words.whole]
        for affix in words.affixes:
            per_word += self.weights[affix]
        for ngram in words.ngrams:
            per_word += np.add.reduceat(self.weights[ngram], words.starts)
        return per_word

    def gradient(self, words: Words, missing: np.ndarray) -> np.ndarray:
        """Sum of ``missing`` (word, language) over the words with each feature."""
        letters = np.repeat(np.arange(len(words.starts)), np.diff(words.starts, append=len(words.ngrams[0])))
        total = np.zeros_like(self.weights)
        for k in range(len(self.languages)):
            for feature in (words.whole, *words.affixes):
                total[:, k] += np.bincount(feature, missing[:, k], FEATURES)
            for ngram in words.ngrams:
                total[:, k] += np.bincount(ngram, missing[letters, k], FEATURES)
        return total


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities (chain, word, language), and expected transitions over all chains."""
    emitted = np.exp(scores - scores.max(axis=2, keepdims=True))
    moves = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(emitted), np.ones_like(emitted)
    forward[:, 0] = emitted[:, 0] / emitted[:, 0].sum(axis=1, keepdims=True)
    steps = scores.shape[1]
    for t in range(1, steps):
        reached = forward[:, t - 1] @ moves * emitted[:, t]
        forward[:, t] = reached / reached.sum(axis=1, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(steps - 2, -1, -1):
        ahead = emitted[:, t + 1] * backward[:, t + 1]
        reached = ahead @ moves.T
        mass = (forward[:, t] * reached).sum(axis=1, keepdims=True)
        expected += (forward[:, t] / mass).T @ ahead * moves
        backward[:, t] = reached / reached.sum(axis=1, keepdims=True)
    labels = forward * backward
    return labels / labels.sum(axis=2, keepdims=True), expected


def _chains(text_of: np.ndarray) -> np.ndarray:
    """Cut the words of each text into chains of ``CHAIN`` word numbers, filled up with -1."""
    lengths = np.bincount(text_of)
    padded = -(-lengths // CHAIN) * CHAIN
    shifts = (np.cumsum(padded) - padded) - (np.cumsum(lengths) - lengths)
    chains = np.full(int(padded.sum()), -1)
    chains[np.arange(len(text_of)) + shifts[text_of]] = np.arange(len(text_of))
    return chains.reshape(-1, CHAIN)


def _chain_scores(evidence: np.ndarray, chains: np.ndarray) -> np.ndarray:
    """Scores along each chain; filled-up places say nothing."""
    return np.concatenate([evidence, np.zeros((1, evidence.shape[1]), evidence.dtype)])[chains]


def fit(texts: list[str], labels: list[str], languages: list[str], lexicon: np.ndarray) -> Field:
    """Fit weights and transitions by gradient ascent on the labels' likelihood.

    Part of the chains are spliced from two texts, so that changes of language
    are seen in training.
    """
    count = len(languages)
    model = Field(languages, lexicon, np.zeros((FEATURES, count)), np.zeros((count, count)), 0.5)
    words = read_words(texts)
    if not count or not len(words.starts):
        return model
    label_of = np.array([languages.index(label) for label in labels])[words.text_of]
    chains = _chains(words.text_of)
    random = np.random.default_rng(4)
    spliced = (random.random(len(chains)) < 0.3)[:, None] & (np.arange(CHAIN) >= random.integers(1, CHAIN, len(chains))[:, None])
    chains = np.where(spliced, chains[random.permutation(len(chains))], chains)
    filled = chains >= 0
    wanted = np.eye(count)[label_of[chains]] * filled[:, :, None]
    seen_moves = np.einsum("ctk,ctl->kl", wanted[:, :-1], wanted[:, 1:])
    known = model.lexicon[words.whole]

    squares = [1e-8, 1e-8, 1e-8]
    for _ in range(STEPS):
        found, expected = forward_backward(_chain_scores(model.evidence(words), chains), model.transitions)
        missing = ((wanted - found) * filled[:, :, None])[filled]
        missing = np.stack([np.bincount(chains[filled], column, len(known)) for column in missing.T], axis=1)
        slopes = [
            model.gradient(words, missing) - 0.1 * model.weights,
            seen_moves - expected * seen_moves.sum() / expected.sum() - 0.1 * model.transitions,
            (missing * known).sum() - 0.1 * model.lexicon_weight,
        ]
        squares = [total + slope**2 for total, slope in zip(squares, slopes)]
        steps = [0.2 * slope / np.sqrt(total) for slope, total in zip(slopes, squares)]
        model.weights += steps[0]
        model.transitions += steps[1]
        model.lexicon_weight += float(steps[2])
    return Field(languages, lexicon.astype(np.float32), model.weights.astype(np.float32), model.transitions.astype(np.float32), model.lexicon_weight)


def word_languages(model: Field, words: Words) -> np.ndarray:
    """Probability of each language for each word."""
    if not model.languages or not len(words.starts):
        return np.zeros((0, len(model.languages)))
    chains = _chains(words.text_of)
    found, _ = forward_backward(_chain_scores(model.evidence(words), chains), model.transitions)
    return found[chains >= 0]


def text_languages(model: Field, text_of: np.ndarray, found: np.ndarray, texts: int) -> list[tuple[str, float]]:
    """Language and score of each text."""
    if not len(found):
        return [(UNDETERMINED, 0.0)] * texts
    counts = np.bincount(text_of, minlength=texts)
    sums = np.stack([np.bincount(text_of, column, texts) for column in found.T], axis=1)
    means = sums / np.maximum(counts, 1)[:, None]
    return [
        (model.languages[k], min(float(mean[k]), 1.0)) if count else (UNDETERMINED, 0.0)
        for k, mean, count in zip(means.argmax(axis=1), means, counts)
    ]


def language_spans(model: Field, words: Words, found: np.ndarray, texts: int) -> pa.ListArray:
    """Spans of each text: runs of words with the same most probable language."""
    if not len(found):
        return pa.array([[]] * texts, pa.list_(SPAN_TYPE))
    best = found.argmax(axis=1)
    changes = (np.diff(best, prepend=-1) != 0) | (np.diff(words.text_of, prepend=-1) != 0)
    first = np.flatnonzero(changes)
    last = np.append(first[1:], len(best)) - 1
    scores = np.minimum(np.add.reduceat(found.max(axis=1), first) / (last - first + 1), 1.0)
    langs = pa.array(np.array(model.languages, dtype=object)[best[first]], pa.string())
    bounds = [words.bounds[first, 0], words.bounds[last, 1]]
    spans = pa.StructArray.from_arrays([langs, *(pa.array(b, pa.int32()) for b in bounds), pa.array(scores)], fields=list(SPAN_TYPE))
    ends = np.searchsorted(words.text_of[first], np.arange(texts + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word feature per language in batches of (lang, text)."""
    for langs, texts in text_groups(batches):
        names, numbers = np.unique(langs, return_inverse=True)
        words = read_words(texts)
        counts = np.bincount(numbers[words.text_of] * FEATURES + words.whole)
        filled = np.flatnonzero(counts)
        columns = [pa.array(names[filled // FEATURES].tolist(), pa.string()), pa.array(filled % FEATURES), pa.array(counts[filled])]
        yield pa.record_batch(columns, ["lang", "feature", "words"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> Field:
    """Train on labelled texts; rows without text or language are left out."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counted = rows.mapInArrow(_count_words, "lang string, feature long, words long")
    counted = counted.groupBy("lang", "feature").agg(F.sum("words").alias("words")).toPandas()  # at most one row per feature and language

    # A fixed number of texts per language, chosen by a hash of the text.
    hashed = rows.select("lang", F.xxhash64("text").alias("hash"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    # Spread by text, so that each task passes on only its first few per language.
    limits = hashed.distinct().repartition("lang", "hash").withColumn("rank", rank).where(F.col("rank") <= texts_per_language).groupBy("lang").agg(F.max("hash").alias("limit"))
    sample = rows.join(F.broadcast(limits), "lang").where(F.xxhash64("text") <= F.col("limit"))  # one row per language
    sample = sample.select("lang", "text").distinct().toPandas().sort_values(["lang", "text"])

    languages = sorted(sample["lang"].unique())
    counts = np.ones((FEATURES, len(languages)))
    for k, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        counts[own["feature"], k] += own["words"]
    lexicon = np.log(counts / counts.sum(axis=1, keepdims=True))
    return fit(sample["text"].tolist(), sample["lang"].tolist(), languages, lexicon)


def identify(docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text and of its parts: (id, lang_pred, score, spans)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the hashed tables

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for keys, texts in text_groups(batches):
            words = read_words(texts)
            found = word_languages(model, words)
            langs, scores = zip(*text_languages(model, words.text_of, found, len(texts)))
            columns = [pa.array(keys, pa.int64()), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch([*columns, language_spans(model, words, found, len(texts))], ["id", "lang_pred", "score", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(label, f"id long, lang_pred string, score double, spans {SPANS}")
