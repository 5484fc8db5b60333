"""BPE encoding and decoding with word ends, prefix by prefix.

The vocabulary's own rules lower-case a text, drop white space and cut it into
words.  The merges of a word are not replayed.  Instead:

* an automaton over all tokens finds, at every position, the tokens that end there,
* of these exactly one is the last token of the word up to there: the one that is
  compatible with the last token of the prefix before it (``compatible``),
* that token is stored for every prefix; following them back from the end gives
  the tokens of the word.

So the time is linear in the length of a word.  Each distinct run of characters
between white space is worked out once and cached.

Special tokens spelled out in a text stand for themselves, as the tokenizer's
library has it.  Null texts count as empty; an empty text has no tokens and decodes
to an empty text.  Rows are independent, so repeated ids are encoded once each.
Memory beyond the ids of a text, however long it is, goes to one run at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from memoflow.llm.batches import text_groups

STEP_CHARS = 500_000
CACHED_RUNS = 500_000
STEP_RUNS = 50_000
ASCII_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-z]+|[0-9]|[^a-z0-9]+")
# Four control characters that Python, unlike the vocabulary's rules, takes for white space.
NOT_WHITE_SPACE = re.compile(r"[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
NEVER = 1 << 62
# Stands for the end of a word; byte-level words hold no line feed.
WORD_END = "\n"


class WordBpe:
    """Encodes and decodes by one vocabulary, the content of a tokenizer file."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        model = content["model"]
        suffix = model["end_of_word_suffix"]
        rules = Tokenizer.from_str(vocabulary)
        self.normalizer, self.pre_tokenizer = rules.normalizer, rules.pre_tokenizer
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.names = {number: name for name, number in [*model["vocab"].items(), *self.special.items()]}

        def marked(name: str) -> str:
            return name[: -len(suffix)] + WORD_END if name.endswith(suffix) else name

        self.ids = {marked(name): number for name, number in model["vocab"].items()}
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.ranks = {(marked(a), marked(b)): rank for rank, (a, b) in enumerate(merges)}
        self.edges: dict[str, tuple[list, list]] = {}
        self.followers: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.cache: dict[str, array] = {}
        self.word_ids: dict[str, array] = {}
        self.matches = ahocorasick.Automaton()
        for token in self.ids:
            self.matches.add_word(token, token)
        self.matches.make_automaton()

    def _edges(self, token: str) -> tuple[list, list]:
        """Parts at the right and the left edge of a token while it is merged.

        Each is a list of (part, rank of the merge that ends it), smallest part
        first.  Both are empty for a token that merging its own text never yields.
        """
        if token not in self.edges:
            parts = _symbols(token)
            left, right = [parts[0]], [parts[-1]]
            left_ends, right_ends = [], []
            while len(parts) > 1:
                rank, i = min((self.ranks.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    left.append(parts[0])
                    left_ends.append(rank)
                if i == len(parts) - 1:
                    right.append(parts[-1])
                    right_ends.append(rank)
            whole = len(parts) == 1
            self.edges[token] = (list(zip(right, [*right_ends, NEVER])), list(zip(left, [*left_ends, NEVER]))) if whole else ([], [])
        return self.edges[token]

    def compatible(self, before: str, after: str) -> bool:
        """Whether merging the text of two tokens gives these two again.

        It does unless a part at the right edge of the first and one at the left
        edge of the second exist at the same time and merge before either is used up.
        """
        return self._compatible(self._edges(before)[0], self._edges(after)[1])

    def _compatible(self, rights: list, lefts: list) -> bool:
        if not rights or not lefts:
            return False
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = rights[i], lefts[j]
            rank = self.ranks.get((a, b), NEVER)
            # Of equal merges the leftmost comes first.
            if rank < a_ends and rank <= b_ends and rank < NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def word_tokens(self, word: str) -> list[str]:
        """The tokens of a byte-level word."""
        word += WORD_END
        last = [""] * (len(word) + 1)
        # For every prefix, which tokens may follow its last one, as far as tested.
        followers: list[dict[str, bool] | None] = [None] * (len(word) + 1)
        followers[0] = self.followers[""]
        for position, token in self.matches.iter(word):
            end = position + 1
            if last[end] or (known := followers[end - len(token)]) is None:
                continue
            fits = known.get(token)
            if fits is None:
                before = last[end - len(token)]
                fits = known[token] = self.compatible(before, token) if before else bool(self._edges(token)[0])
            if fits:
                last[end], followers[end] = token, self.followers[token]
        tokens, end = [], len(word)
        while end:
            tokens.append(last[end])
            end -= len(last[end])
        return tokens[::-1]

    def _words(self, runs: list[str]) -> Iterator[tuple[str, list[str]]]:
        """The words of every run of characters between white space."""
        others = []
        for run in runs:
            if run.isascii() and run.isprintable():
                yield run, ASCII_WORDS.findall(run.lower())  # what the rules come to for these characters
            else:
                others.append(run)
        text = self.normalizer.normalize_str(" ".join(others))
        words = iter(self.pre_tokenizer.pre_tokenize_str(text) if text else [])
        word = next(words, None)
        end = -1
        for run, normal in zip(others, text.split(" "), strict=True) if others else ():
            end += len(normal) + 1
            found = []
            while word and word[1][0] < end:
                found.append(word[0])
                word = next(words, None)
            yield run, found

    def _learn(self, runs: list[str]) -> None:
        """Work out the token ids of new runs."""
        if len(self.cache) + len(runs) > CACHED_RUNS:
            self.cache.clear()
            self.word_ids.clear()  # there are no more words than runs, or few
        for run, words in self._words(runs):
            ids = self.cache[run] = array("i")
            for word in words:
                found = self.word_ids.get(word)
                if found is None:
                    found = self.word_ids[word] = array("i", [self.ids[token] for token in self.word_tokens(word)])
                ids.extend(found)

    def encode(self, text: str) -> array:
        """Token ids of a text."""
        ids = array("i")
        for section in self.special_pattern.split(text):
            if section in self.special:
                ids.append(self.special[section])
                continue
            runs = list(filter(None, WHITE_SPACE.split(section))) if NOT_WHITE_SPACE.search(section) else section.split()
            for start in range(0, len(runs), STEP_RUNS):
                part = runs[start : start + STEP_RUNS]
                distinct = set(part)
                if new := [run for run in distinct if run not in self.cache]:
                    # All of the part, if the cache has to be emptied for it.
                    self._learn(new if len(self.cache) + len(new) <= CACHED_RUNS else list(distinct))
                for found in map(self.cache.__getitem__, part):
                    ids.extend(found)
        return ids

    def decode(self, ids: array) -> str:
        """The tokens' names, separated by blanks: the vocabulary names no other way to join them."""
        return " ".join([self.names[i] for i in ids])


def _symbols(token: str) -> list[str]:
    """The characters of a token; the end of the word belongs to the last one."""
    if token.endswith(WORD_END):
        return [*token[:-2], token[-2:]]
    return list(token)


@lru_cache(maxsize=1)
def word_bpe(vocabulary: str) -> WordBpe:
    """The encoder of a vocabulary, kept by a worker from task to task."""
    return WordBpe(vocabulary)


def _mapped(docs: DataFrame, vocabulary: bytes, id_col: str, text_col: str, columns: dict[str, pa.DataType], row: Callable, schema: str) -> DataFrame:
    """Rows of (id, ``columns``) that ``row(ids, decoded text)`` gives for every text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.decode())  # as large as the vocabulary

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        for keys, texts in text_groups(batches, STEP_CHARS):
            encoded = map(bpe.encode, texts)
            values = zip(*[row(ids, bpe.decode(ids)) for ids in encoded])
            arrays = [pa.array(column, kind) for column, kind in zip(values, columns.values())]
            yield pa.record_batch([pa.array(keys, pa.int64()), *arrays], ["id", *columns])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(convert, schema)


def encode_and_decode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and what they decode to: (id, ids, decoded)."""
    columns = {"ids": pa.list_(pa.int32()), "decoded": pa.string()}
    return _mapped(docs, vocabulary, id_col, text_col, columns, lambda ids, text: (ids, text), "id long, ids array<int>, decoded string")


def digests(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What tells two encodings apart: (id, n_tokens, ids_sha256, decoded_sha256).

    The first digest is that of the decimal ids joined by blanks.
    """

    def summary(ids: array, text: str) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    columns = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return _mapped(docs, vocabulary, id_col, text_col, columns, summary, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
