"""Fill-in-the-middle examples: cut a text at two token borders and reorder the parts.

Tokens are words with the white space before them; white space at the end of a text
is one more token.  The border after the n-th token is found without looking at
single characters: the UTF-8 bytes of many texts are read as 64-bit words, arithmetic
on whole words marks the bytes that end a token, the marks per word are counted and
summed up, a binary search in the sums finds the word and the n-th mark in it the byte.

Where and whether a text is cut depends on a hash of its id and the seed alone, so
reruns agree and repeated ids are cut alike.  Null texts count as empty; empty texts and
those that hold one of the markers stay plain.  Very long texts need memory of a few
times their own size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memoflow.llm.batches import text_groups

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

HIGH = np.uint64(0x8080808080808080)
LOW = ~HIGH
EIGHT_BITS, WORD_BITS = np.uint64(8), np.uint64(56)


def _every_byte(value: int) -> np.uint64:
    return np.uint64(value * 0x0101010101010101)


def white_space_marks(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a blank or one of tab to carriage return."""
    low = words & LOW  # additions can't carry into the next byte
    from_tab = low + _every_byte(0x80 - 0x09)
    after_return = low + _every_byte(0x80 - 0x0E)
    not_blank = (low ^ _every_byte(0x20)) + _every_byte(0x7F)
    return (from_tab & ~after_return | ~not_blank) & ~words & HIGH


def token_end_marks(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that ends a word; texts are followed by white space."""
    spaces = white_space_marks(words)
    following = np.append(spaces[1:], HIGH)
    next_is_space = spaces >> EIGHT_BITS | following << WORD_BITS
    return next_is_space & ~spaces & HIGH


class TokenBorders:
    """Finds the byte after the n-th token of each of many texts."""

    def __init__(self, texts: list[bytes]):
        self.lengths = np.array([len(text) for text in texts], dtype=np.int64)
        # One to eight blanks after each text, so that texts start at whole words.
        joined = b"".join([text + b" " * (8 - len(text) % 8) for text in texts])
        self.marks = token_end_marks(np.frombuffer(joined, dtype="<u8"))
        self.sums = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])
        ends = np.cumsum(self.lengths // 8 + 1)
        self.first_words = ends - self.lengths // 8 - 1
        self.words = self.sums[ends] - self.sums[self.first_words]
        last_is_space = [text[-1:] in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r") for text in texts]
        self.counts = self.words + np.array(last_is_space, dtype=np.int64)

    def after(self, n: np.ndarray) -> np.ndarray:
        """Byte position after token ``n[i]`` of text ``i``; 0 for no token."""
        inside = np.clip(n, 1, np.maximum(self.words, 1))
        wanted = self.sums[self.first_words] + inside
        word = np.minimum(np.searchsorted(self.sums, wanted) - 1, len(self.marks) - 1)
        left = self.marks[word]
        passed = wanted - self.sums[word]
        for i in range(1, 8):  # clear the marks before the wanted one
            left = np.where(passed > i, left & (left - np.uint64(1)), left)
        byte = np.bitwise_count((left & (~left + np.uint64(1))) - np.uint64(1)).astype(np.int64) // 8
        found = (word - self.first_words) * 8 + byte + 1
        return np.where(n <= 0, 0, np.where(n > self.words, self.lengths, found))


def _draws(key: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 drawn for a text by its id."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, cut_percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """Reorder texts for fill-in-the-middle training: (id, n, form, prefix_chars, middle_chars, output).

    ``n`` counts the tokens of a text.  ``cut_percent`` of the texts are cut; of these
    ``suffix_first_percent`` start with the suffix, the others with the prefix.  The
    lengths of prefix and middle are in characters, null for plain texts.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_groups(batches):
            data = [text.encode() for text in texts]
            borders = TokenBorders(data)
            draws = np.array([_draws(key, seed) for key in keys], dtype=np.int64)
            cuts = np.sort(draws[:, :2] % (borders.counts[:, None] + 1), axis=1)
            firsts, seconds = borders.after(cuts[:, 0]).tolist(), borders.after(cuts[:, 1]).tolist()
            rows = []
            for text, first, second, (_, _, cut, order) in zip(data, firsts, seconds, draws.tolist()):
                if not text or cut % 100 >= cut_percent or any(marker.encode() in text for marker in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((PLAIN, None, None, text.decode()))
                    continue
                prefix, middle, suffix = text[:first].decode(), text[first:second].decode(), text[second:].decode()
                suffix_first = order % 100 < suffix_first_percent
                parts = (SUFFIX, suffix, PREFIX, prefix) if suffix_first else (PREFIX, prefix, SUFFIX, suffix)
                rows.append((SUFFIX_FIRST if suffix_first else PREFIX_FIRST, len(prefix), len(middle), "".join((*parts, MIDDLE, middle))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(borders.counts), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(convert, "id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an example."""
    middle = F.substring_index(output, MIDDLE, -1)
    before = F.substring_index(output, MIDDLE, 1)
    prefix_first = F.concat(F.substring_index(F.substr(before, F.lit(len(PREFIX) + 1)), SUFFIX, 1), middle, F.substring_index(before, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(before, PREFIX, -1), middle, F.substring_index(F.substr(before, F.lit(len(SUFFIX) + 1)), PREFIX, 1))
    return F.when(form == PREFIX_FIRST, prefix_first).when(form == SUFFIX_FIRST, suffix_first).otherwise(output)
