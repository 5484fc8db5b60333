"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct five-word shingles (words are lower-cased
in A to Z; a shorter text is one shingle).  Two documents link when their sets
have a Jaccard similarity of at least 0.75.

The signature is read in several orders.  In each, all documents are sorted,
and documents with a long common prefix are candidates; where many documents
share a prefix, longer ones are asked for.  Candidates form groups, whose whole
texts are then compared exactly.  Documents with equal sets are compared once.

Documents without words, empty and null texts link with nothing.  Rows that
share an id are one document when links are followed; each row is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memoflow.llm.batches import text_groups
from memoflow.llm.checkpoints import checkpointed
from memoflow.llm.linking import candidate_links, connected_components, exact_links, lookup_join, spanning_links

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
HASHES = 128
# Each tree sorts by 6 hashes of 2 bytes and asks for at least 4 in common.  A
# pair at the limit shares 4 with probability 0.32, so all 24 trees miss it once
# in 10,000 times; where many documents share 4, all 6 are asked for and one in
# 100 such pairs is missed.
TREES = 24
MIN_PREFIX_BYTES, KEY_BYTES = 8, 12
# One bit per hash: pairs at the limit differ in 16 of 128 bits on average.
MAX_SKETCH_DISTANCE = 34
BLOCK_SHINGLES = 2_000_000

MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
OFFSETS = np.random.default_rng(21).integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text."""
    words = text.encode().lower().split()  # of bytes: A to Z and ASCII white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    mixed = np.full(count, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """Smallest value of the shingles under each of the hash functions."""
    lowest = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    folded = (shingle_set >> np.uint64(16)).astype(np.uint32)
    for start in range(0, len(folded), 4096):
        values = folded[None, start : start + 4096] * MULTIPLIERS[:, None] + OFFSETS[:, None]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, texts in text_groups(batches):
        columns = [[], [], [], []]
        for text in texts:
            found = shingles(text)
            lowest = signature(found) if len(found) else np.zeros(HASHES, np.uint32)
            lowest = lowest * np.uint32(0x85EBCA6B)
            columns[0].append(len(found))
            columns[1].append(xxhash.xxh3_128_digest(found.tobytes()))
            columns[2].append((lowest >> np.uint32(16)).astype(">u2").tobytes())
            columns[3].append(np.packbits((lowest >> np.uint32(15) & np.uint32(1)).astype(np.uint8)).tobytes())
        types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        yield pa.record_batch(
            [pa.array(keys, pa.int64()), *[pa.array(c, t) for c, t in zip(columns, types)]],
            ["id", "n_shingles", "set_key", "signature", "sketch"],
        )


def _exact_links(table: pa.Table) -> pa.Table:
    """Links between the documents of one task, from their whole texts."""
    ids = table.column("id").to_numpy()
    sets = [shingles(text) for text in table.column("text").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    present = np.zeros(codes.max() + 1, dtype=bool)

    def similar(i: int, rows: np.ndarray) -> np.ndarray:
        own = codes[starts[i] : starts[i] + sizes[i]]
        # Sets of very different sizes can't be similar enough.
        bounds = 100 * np.minimum(sizes[rows], sizes[i]) >= SIMILARITY_PERCENT * np.maximum(sizes[rows], sizes[i])
        hit = np.zeros(len(rows), dtype=bool)
        near = rows[bounds]
        if len(near):
            present[own] = True
            members = np.concatenate([codes[starts[j] : starts[j] + sizes[j]] for j in near])
            common = np.add.reduceat(present[members].astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            present[own] = False
            hit[bounds] = 100 * common >= SIMILARITY_PERCENT * (sizes[near] + sizes[i] - common)
        return hit

    links = np.array(spanning_links(len(ids), similar), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group of every document: (id, n_shingles, component_id, kept).

    ``component_id`` is the smallest id that links reach, ``kept`` marks the
    document with that id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = texts.mapInArrow(_sketch_batches, "id long, n_shingles long, set_key binary, signature binary, sketch binary")
    sketched = checkpointed(sketched)
    with_words = sketched.where("n_shingles > 0")
    classes = with_words.groupBy("set_key").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))

    distinct = with_words.join(classes.select("class_id"), F.col("id") == F.col("class_id"), "left_semi")
    # The last trees read on into the hashes that no tree starts with.
    keys = F.array(*[F.substring("signature", MIN_PREFIX_BYTES * tree + 1, KEY_BYTES) for tree in range(TREES)])
    candidates = candidate_links(distinct.select("id", keys.alias("keys"), "sketch"), MIN_PREFIX_BYTES, MAX_SKETCH_DISTANCE)
    groups = connected_components(candidates)

    weighted = groups.join(distinct.select("id", F.col("n_shingles").alias("weight")), "id").withColumnRenamed("component", "group")
    components = connected_components(exact_links(weighted, texts, _exact_links, BLOCK_SHINGLES))

    classes = classes.join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    classes = checkpointed(classes.select("set_key", "copies", F.coalesce("component", "class_id").alias("component_id")))
    members = lookup_join(with_words.select("id", "n_shingles", "set_key"), classes, "set_key", with_words.count())
    alone = sketched.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    members = members.select(*alone.columns).unionByName(alone)
    return members.withColumn("kept", F.col("id") == F.col("component_id"))
