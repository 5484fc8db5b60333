"""Byte-level BPE encoding and decoding.

Texts are cut into pieces (contractions, letter runs, number runs, other
symbols, white space) without regular expressions: every code point gets a
symbol class from an array, every class is a transition function of a small
automaton, and an associative scan composes the functions to give the state
before each character, which tells where a piece starts.  Each distinct piece
is merged by rank once and cached.  The byte offset of every token is kept, so
decoding copies many tokens in one step.

Null texts count as empty; an empty text has no tokens.  Rows are independent,
so repeated ids are encoded once each.  Very long texts are worked on in parts
that end before white space, where no token can cross.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memoflow.llm.batches import parts_of_text, text_groups

# Symbol classes.  A space is one of three: inside or at the end of white space
# that runs on, a single blank that the next run takes along, or another white
# space character right before a run.
OTHER, LETTER, NUMBER, SPACE, BLANK_BEFORE_RUN, SPACE_BEFORE_RUN, SHORT_CONTRACTION, LONG_CONTRACTION, END = range(9)
# Automaton states: what the piece being read may still take in.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, IN_SPACE, TWO_DUE, ONE_DUE = range(8)

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES = 500_000
LONG_PIECE = 100
# Characters encoded and tokens decoded in one step.
STEP_CHARS = 500_000
STEP_TOKENS = 100_000


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether the character starts a piece."""
    if symbol == END:
        return FRESH, False
    if state == TWO_DUE:
        return ONE_DUE, False
    if state == ONE_DUE:
        return FRESH, False
    if symbol == BLANK_BEFORE_RUN:
        return AFTER_BLANK, True
    if symbol == SPACE_BEFORE_RUN:
        return FRESH, True
    if symbol == SPACE:
        return IN_SPACE, state != IN_SPACE
    if symbol in (SHORT_CONTRACTION, LONG_CONTRACTION) and state not in (IN_OTHERS, AFTER_BLANK):
        return (ONE_DUE if symbol == SHORT_CONTRACTION else TWO_DUE), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    return run, state not in (run, AFTER_BLANK)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transition functions closed under composition.

    Returns the functions (function, state -> state), their composition table
    and the table (state, symbol -> starts a piece).  Function ``i`` below
    ``END + 1`` is that of symbol ``i``; the one after those is the identity.
    """
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(END + 1)]
    functions.append(tuple(range(8)))
    number = {}
    for i, f in enumerate(functions):
        number.setdefault(f, i)
    for f in functions:  # grows while it is read
        for symbol in range(END + 1):
            g = tuple(functions[symbol][state] for state in f)
            if g not in number:
                number[g] = len(functions)
                functions.append(g)
    table = np.array(functions, dtype=np.uint8)
    compose = np.array([[number[tuple(g[state] for state in f)] for g in functions] for f in functions], dtype=np.uint16)
    starts = np.array([[_step(state, symbol)[1] for symbol in range(END + 1)] for state in range(8)])
    return table, compose, starts


@lru_cache(maxsize=1)
def _code_point_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other.

    Letters and numbers are those of the tokenizer library's Unicode version,
    which may be newer than Python's.
    """
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for symbol, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        members = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(members.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = symbol
    classes[WHITE_SPACE] = SPACE
    return classes


def _symbols(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Symbol class of each character; ``ends`` are the positions after each text."""
    symbols = _code_point_classes()[codes]
    symbols[ends] = END
    space = symbols == SPACE
    before_run = np.zeros_like(space)
    before_run[:-1] = space[:-1] & (symbols[1:] != SPACE) & (symbols[1:] != END)
    quotes = np.flatnonzero(codes == ord("'"))
    following = np.concatenate([codes, np.zeros(2, codes.dtype)])
    one, two = following[quotes + 1], following[quotes + 2]
    symbols[before_run] = SPACE_BEFORE_RUN
    symbols[before_run & (codes == ord(" "))] = BLANK_BEFORE_RUN
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
    for first, second in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(first)) & (two == ord(second))]] = LONG_CONTRACTION
    return symbols


def _piece_starts(symbols: np.ndarray, width: int = 256) -> np.ndarray:
    """Positions at which a piece starts, by a scan over transition functions.

    The characters are laid out in columns of ``width``; all columns are
    scanned side by side, then the state at the top of each column follows from
    the composed functions of the columns before it.
    """
    functions, compose, starts = _automaton()
    identity = END + 1
    columns = -(-len(symbols) // width)
    laid_out = np.full(columns * width, identity, dtype=np.uint16)
    laid_out[: len(symbols)] = symbols
    laid_out = np.ascontiguousarray(laid_out.reshape(columns, width).T)
    before = np.empty_like(laid_out)
    before[0] = identity
    for row in range(1, width):
        before[row] = compose[before[row - 1], laid_out[row - 1]]
    totals = compose[before[-1], laid_out[-1]]
    top = list(accumulate(totals[:-1].tolist(), lambda state, f: int(functions[f, state]), initial=FRESH))
    state = functions[before, np.array(top)[None, :]]
    state = state.T.reshape(-1)[: len(symbols)]
    return np.flatnonzero(starts[state, symbols])


def split_pieces(texts: list[str]) -> list[list[str]]:
    """The pieces of each text, in order; joined they give the text back."""
    pieces, counts = _pieces(texts)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return [pieces[a:b] for a, b in zip(bounds, bounds[1:])]


def _pieces(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces of all texts, and the number of pieces per text."""
    joined = "\n".join(texts) + "\n"  # the added character only marks the end
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    starts = _piece_starts(_symbols(codes, ends))
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    stops = np.append(starts[1:], len(joined))
    # The last piece of a text stops at the text's end, not at the next start.
    filled = np.flatnonzero(counts)
    stops[np.cumsum(counts)[filled] - 1] = ends[filled]
    return [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())], counts


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long_piece(piece, ranks)
    none = 1 << 62
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
    return [ranks[p] for p in parts]


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a queue, so that time stays near linear in the length."""
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    left = list(range(-1, len(parts) - 1))
    right = list(range(1, len(parts) + 1))
    queue: list[tuple[int, int, bytes, bytes]] = []

    def offer(i: int) -> None:
        if i >= 0 and right[i] < len(parts):
            a, b = parts[i], parts[right[i]]
            if a + b in ranks:
                heapq.heappush(queue, (ranks[a + b], i, a, b))

    for i in range(len(parts)):
        offer(i)
    while queue:
        _, i, a, b = heapq.heappop(queue)
        j = right[i]
        if parts[i] != a or j >= len(parts) or parts[j] != b:
            continue  # one of the two has been merged since
        parts[i], parts[j] = a + b, None
        right[i] = right[j]
        if right[j] < len(parts):
            left[right[j]] = i
        offer(left[i])
        offer(i)
    return [ranks[p] for p in parts if p is not None]


@lru_cache(maxsize=1)
def _piece_cache(vocabulary: bytes) -> _PieceCache:
    """The cache of a vocabulary, kept by a worker from task to task."""
    return _PieceCache(parse_ranks(vocabulary))


class _PieceCache(dict):
    """Ids of each piece as packed 32-bit integers; emptied when it is full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", merge_piece(piece.encode(), self.ranks)).tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids
        return ids


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file's content: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line.strip())}


def _token_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens in a row, and the start and length of each id's token."""
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    tokens = [b""] * len(lengths)
    for token, rank in ranks.items():
        tokens[rank], lengths[rank] = token, len(token)
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


class Codec:
    """Encodes and decodes texts by one vocabulary."""

    def __init__(self, vocabulary: bytes):
        self.cache = _piece_cache(vocabulary)
        self.data, self.token_starts, self.lengths = _token_table(self.cache.ranks)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, counts = _pieces(texts)
        packed = [self.cache[piece] for piece in pieces]
        piece_ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)) // 4)])
        return np.frombuffer(b"".join(packed), dtype=np.int32), piece_ends[np.concatenate([[0], np.cumsum(counts)])]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the bounds of each text's ids."""
        if len(texts) > 1 or len(texts[0]) <= STEP_CHARS:
            return self._ids(texts)
        ids = np.concatenate([self._ids([part])[0] for part in parts_of_text(texts[0], STEP_CHARS)])
        return ids, np.array([0, len(ids)])

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Byte position of every token in its text."""
        stops = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        return stops[:-1] - np.repeat(stops[bounds[:-1]], np.diff(bounds))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of one text: every token is copied to its offset."""
        text = np.empty(int(offsets[-1] + self.lengths[ids[-1]]) if len(ids) else 0, np.uint8)
        for start in range(0, len(ids), STEP_TOKENS):
            part = ids[start : start + STEP_TOKENS]
            first = int(offsets[start])
            lengths = self.lengths[part]
            size = int(lengths.sum())
            sources = self.token_starts[part] - (offsets[start : start + STEP_TOKENS] - first)
            text[first : first + size] = self.data[np.repeat(sources, lengths) + np.arange(size)]
        return text.tobytes()

    def round_trips(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, list[bytes]]]:
        """Encode batches of (id, text) and decode the result: ids of the rows, token ids, their bounds, decoded texts."""
        for keys, texts in text_groups(batches, STEP_CHARS):
            ids, bounds = self.encode(texts)
            offsets = self.offsets(ids, bounds)
            yield keys, ids, bounds, [self.decode(ids[a:b], offsets[a:b]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def codec(vocabulary: bytes) -> Codec:
    """The codec of a vocabulary, kept by a worker from task to task."""
    return Codec(vocabulary)


def encode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: (id, ids, offsets).

    ``vocabulary`` is the content of a rank file (see ``parse_ranks``).
    ``offsets`` holds the byte position of each token in the UTF-8 text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for keys, texts in text_groups(batches, STEP_CHARS):
            ids, bounds = own.encode(texts)
            offsets = pa.array(own.offsets(ids, bounds), pa.int32())
            bounds = pa.array(bounds, pa.int32())
            columns = [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(ids)), pa.ListArray.from_arrays(bounds, offsets)]
            yield pa.record_batch(columns, ["id", "ids", "offsets"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(encode_batches, "id long, ids array<int>, offsets array<int>")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """UTF-8 bytes of every encoded row: (id, ids, data)."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for part in (batch.slice(start, 256) for batch in batches for start in range(0, batch.num_rows, 256)):
            pairs = zip(part.column("ids"), part.column("offsets"))
            data = [own.decode(*[np.asarray(values.values, dtype=np.int64) for values in pair]) for pair in pairs]
            yield pa.record_batch([part.column("id"), part.column("ids"), pa.array(data, pa.binary())], ["id", "ids", "data"])

    return encoded.select("id", "ids", "offsets").mapInArrow(decode_batches, "id long, ids array<int>, data binary")


def encode_and_decode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the result in the same task: (id, ids, data)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, bounds, data in codec(shared.value).round_trips(batches):
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            yield pa.record_batch([pa.array(keys, pa.int64()), lists, pa.array(data, pa.binary())], ["id", "ids", "data"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(convert, "id long, ids array<int>, data binary")


def digests(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What tells two encodings apart: (id, n_tokens, ids_sha256, decoded_sha256).

    The first digest is that of the ids as little-endian 32-bit integers, the
    second that of the decoded bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, bounds, data in codec(shared.value).round_trips(batches):
            of_ids = [hashlib.sha256(ids[a:b].astype("<u4").tobytes()).hexdigest() for a, b in zip(bounds, bounds[1:])]
            columns = [pa.array(keys, pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(of_ids, pa.string())]
            columns.append(pa.array([hashlib.sha256(text).hexdigest() for text in data], pa.string()))
            yield pa.record_batch(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(summarise, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
