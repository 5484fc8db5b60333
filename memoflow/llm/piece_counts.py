"""Token counts of a piece vocabulary by a compiled finite-state transducer.

The merges of a BPE vocabulary are turned into a deterministic transducer.  A
state stands for everything earlier text can still change: for each position
at which a piece may yet begin, the piece that ends there and how many tokens
lie before it.  A transition reads one character and carries the change in the
number of tokens, so a text's count is the sum along its path.  States and
transitions are compiled when a text first needs them.

Texts are read in chunks.  A word start puts every state into the same one, so
what a word does is a constant map: one exit state and one count, whatever came
before.  Such maps are kept per distinct word and compose by addition, so a
running total over the words of a whole batch gives the count of each text.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memoflow.llm.batches import text_groups

WORD_MARK = "▁"
WORD = re.compile(f"{WORD_MARK}+[^{WORD_MARK}]*|[^{WORD_MARK}]+")
CACHED_CHUNKS = 500_000
MAX_STATES = 300_000
NO_MERGE = float("-inf")


class State(dict):
    """Transitions of one state: character -> (next state, change in the token count)."""

    __slots__ = ("compiler", "pending", "ends", "mark_last")

    def __init__(self, compiler: Compiler, pending: str, ends: tuple, mark_last: bool):
        self.compiler = compiler
        self.pending = pending  # longest end of the text that may begin a piece
        # Per position of ``pending`` and at its end: (last piece, tokens so far less those at the end).
        self.ends = ends
        self.mark_last = mark_last  # the last character was a word mark

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = step = self.compiler.step(self, char)
        return step


class Compiler:
    """Compiles transitions from pieces and their scores (a higher score merges first)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.prefixes = {piece[:i] for piece in scores for i in range(1, len(piece))}
        # Without pieces across a word mark, every word starts afresh.
        self.words_are_separate = not any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in scores)
        self.reset()

    def reset(self) -> None:
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, State] = {}
        self.start = self._state("", (("", 0),), True)

    def _state(self, pending: str, ends: tuple, mark_last: bool) -> State:
        key = (pending, ends, mark_last)
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key]

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored pair, leftmost first."""
        parts = list(text)
        pairs = [self.scores.get(a + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NO_MERGE:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = self.scores.get(parts[i] + parts[i + 1], NO_MERGE)
            if i:
                pairs[i - 1] = self.scores.get(parts[i - 1] + parts[i], NO_MERGE)
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """Do two pieces stay apart when merged together?"""
        known = self.adjacent.get((left, right))
        if known is None:
            known = self.merge(left + right) == ([left, right] if left else [right])
            self.adjacent[left, right] = known
        return known

    def tokens_of(self, piece: str) -> int:
        """A character outside the vocabulary is written as its bytes."""
        return 1 if piece in self.scores else len(piece.encode())

    def step(self, state: State, char: str) -> tuple[State, int]:
        if self.words_are_separate and char == WORD_MARK and not state.mark_last:
            return self.start[char]
        text = state.pending + char
        # The last piece is the one end of the text that may follow what comes before it.
        for i in range(len(text)):
            piece = text[i:]
            before, tokens = state.ends[i]
            if (len(piece) == 1 or piece in self.scores) and self.may_follow(before, piece):
                break
        change = tokens + self.tokens_of(piece)
        ends = (*state.ends, (piece, change))
        skip = next(i for i in range(len(text) + 1) if i == len(text) or text[i:] in self.prefixes)
        ends = tuple((last, count - change) for last, count in ends[skip:])
        return self._state(text[skip:], ends, char == WORD_MARK), change


class ChunkCounts(dict):
    """Tokens of each chunk read so far; emptied when it is full."""

    def __init__(self, compiler: Compiler):
        super().__init__()
        self.compiler = compiler

    def __missing__(self, chunk: str) -> int:
        if len(self.compiler.states) > MAX_STATES:
            self.compiler.reset()
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        state, tokens = self.compiler.start, 0
        for char in chunk:
            state, change = state[char]
            tokens += change
        self[chunk] = tokens
        return tokens

    def chunks(self, text: str) -> list[str]:
        """Cut a text where the state no longer depends on what came before."""
        return WORD.findall(text) if self.compiler.words_are_separate else [text]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each normalised text, from running totals over all chunks."""
        chunks, bounds = [], [0]
        for text in texts:
            chunks += self.chunks(text)
            bounds.append(len(chunks))
        totals = np.cumsum([0, *map(self.__getitem__, chunks)])
        return np.diff(totals[bounds]).tolist()


@lru_cache(maxsize=1)
def load_model(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, ChunkCounts]:
    """The vocabulary's normaliser and its transducer, kept by a worker from task to task."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    reserved = (processor.is_control, processor.is_unknown, processor.is_byte)
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in range(processor.get_piece_size())
        if not any(kind(i) for kind in reserved)
    }
    return processor, ChunkCounts(Compiler(scores))


def token_counts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text under a piece vocabulary: (id, n_bytes, n_tokens)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, counts = load_model(shared.value)
        for keys, texts in text_groups(batches):
            tokens = counts.count(processor.normalize(texts))
            sizes = [len(text.encode()) for text in texts]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (keys, sizes, tokens)], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(count_batches, "id long, n_bytes long, n_tokens long")
