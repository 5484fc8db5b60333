"""Near-duplicate vectors by p-stable hashing and exact cosines.

Vectors are scaled to length one.  In each table, Gaussian projections are
shifted at random and cut into cells; vectors that fall into the same cells are
candidates.  The more vectors there are, the more cells are asked for, and tables
are added so that no more links are missed.
Candidates form groups, in which every cosine is then computed in double
precision.  Vectors link at a cosine of at least 0.95.

Null, empty and zero vectors, and those with null or non-finite components,
link with nothing.  Vectors of different lengths don't link.  Equal vectors are
compared once and counted with their copies; rows that share an id are one
vector when links are followed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memoflow.llm.checkpoints import checkpointed
from memoflow.llm.linking import candidate_links, connected_components, lookup_join, meet, spanning_links

COSINE = 0.95
# At the limit, one projection keeps two vectors in a cell with probability 0.83
# and random ones with 0.39.
CELL_WIDTH = 1.5
NEAR_KEPT, RANDOM_KEPT = 0.83, 0.39
MISSED = 4 / 10_000
MIN_CELLS = 6
# Random vectors that share all cells of a table with a vector, on average.
MAX_STRANGERS = 500
SKETCH_BITS = 128
# Vectors at the limit differ in 13 sign bits on average, random ones in 64.
MAX_SKETCH_DISTANCE = 31
BLOCK_VECTORS = 4_000


def table_sizes(count: int) -> tuple[int, int]:
    """Number of tables, and of cells in each, for ``count`` vectors.

    Cells keep the strangers of a vector below ``MAX_STRANGERS``; tables keep the
    part of links at the limit that no table finds below ``MISSED``.
    """
    cells = max(MIN_CELLS, math.ceil(math.log(max(count, 1) / MAX_STRANGERS) / -math.log(RANDOM_KEPT)))
    return math.ceil(math.log(MISSED) / math.log(1 - NEAR_KEPT**cells)), cells


@lru_cache(maxsize=8)
def _projections(length: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Gaussian directions for all cells and sign bits, and the shifts of the cells."""
    random = np.random.default_rng(length)
    return random.standard_normal((length, cells + SKETCH_BITS)), random.uniform(0, CELL_WIDTH, cells)


def _unit_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length one, and which rows can be."""
    vectors = vectors.astype(np.float64)
    usable = np.isfinite(vectors).all(axis=1)
    vectors[~usable] = 0
    largest = np.abs(vectors).max(axis=1, initial=0)
    usable &= largest > 0
    vectors /= np.where(largest > 0, largest, 1)[:, None]  # so that squares neither overflow nor vanish
    lengths = np.sqrt((vectors**2).sum(axis=1))
    return vectors / np.where(usable, lengths, 1)[:, None], usable


def _hash_batches(batches: Iterator[pa.RecordBatch], n_cells: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(1)
        sizes = np.array([0 if size is None else size for size in vectors.value_lengths().to_pylist()])
        for length in np.unique(sizes):
            rows = np.flatnonzero(sizes == length)
            values = vectors.take(pa.array(rows)).fill_null([]).flatten().to_numpy(zero_copy_only=False)
            units, usable = _unit_rows(values.reshape(len(rows), length))
            directions, shifts = _projections(int(length), n_cells)
            projected = units @ directions
            cells = np.floor((projected[:, :n_cells] + shifts) / CELL_WIDTH).clip(-128, 127).astype(np.int8)
            signs = np.packbits(projected[:, n_cells:] > 0, axis=1)
            keys = [xxhash.xxh3_128_digest(v.tobytes()) if ok else None for v, ok in zip(units + 0.0, usable)]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows)), pa.array(keys, pa.binary()), *[pa.array([v.tobytes() for v in part], pa.binary()) for part in (cells, signs)]],
                ["id", "vector_key", "cells", "sketch"],
            )


def _exact_links(table: pa.Table) -> pa.Table:
    """Number of links of each vector of a task, and links (a, b) that connect them."""
    ids = table.column("id").to_numpy()
    lists = table.column("vector").to_pylist()
    lengths = np.array([len(v) for v in lists])
    vectors = np.zeros((len(lists), lengths.max()))
    for row, values in zip(vectors, lists):
        row[: len(values)] = values
    units, _ = _unit_rows(vectors)
    blocks, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
    counts_own = table.column("counts_own").to_numpy()
    linked = np.zeros(len(ids), dtype=np.int64)
    for start in range(0, len(ids), 1024):
        part = slice(start, start + 1024)
        hit = (units[part] @ units.T >= COSINE) & (lengths[part, None] == lengths)
        hit &= (blocks[part, None] != blocks) | counts_own[part, None]
        hit[np.arange(len(hit)), np.arange(start, start + len(hit))] = False
        linked[part] = hit @ copies

    def near(i: int, rows: np.ndarray) -> np.ndarray:
        return (units[rows] @ units[i] >= COSINE) & (lengths[rows] == lengths[i])

    links = np.array(spanning_links(len(ids), near), dtype=np.int64).reshape(-1, 2)
    others = pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(ids[links[:, 1]])])
    return pa.table({"a": np.concatenate([ids, ids[links[:, 0]]]), "b": others, "linked": np.concatenate([linked, np.zeros(len(links), np.int64)])})


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and group of every vector: (id, n_links, component_id, kept).

    ``n_links`` counts the other vectors that a vector links with directly,
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    vector with that id.
    """
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    tables, cells = table_sizes(vectors.count())
    hash_batches = partial(_hash_batches, n_cells=tables * cells)
    hashed = checkpointed(vectors.mapInArrow(hash_batches, "id long, vector_key binary, cells binary, sketch binary"))
    usable = hashed.where("vector_key is not null")
    classes = usable.groupBy("vector_key").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))

    distinct = usable.join(classes.select("class_id"), F.col("id") == F.col("class_id"), "left_semi")
    keys = F.array(*[F.substring("cells", cells * table + 1, cells) for table in range(tables)])
    groups = connected_components(candidate_links(distinct.select("id", keys.alias("keys"), "sketch"), cells, MAX_SKETCH_DISTANCE))

    tasks = meet(groups.withColumn("weight", F.lit(1)), BLOCK_VECTORS)
    tasks = tasks.join(classes.select(F.col("class_id").alias("id"), "copies"), "id").join(vectors, "id")
    found = checkpointed(tasks.groupBy("task").applyInArrow(_exact_links, "a long, b long, linked long"))
    components = connected_components(found.where("b is not null").select("a", "b"))
    linked = found.where("b is null").groupBy(F.col("a").alias("class_id")).agg(F.sum("linked").alias("linked"))

    classes = classes.join(linked, "class_id", "left").join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    n_links = (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    classes = checkpointed(classes.select("vector_key", "copies", n_links, F.coalesce("component", "class_id").alias("component_id")))
    members = lookup_join(usable.select("id", "vector_key"), classes, "vector_key", usable.count())
    alone = hashed.where("vector_key is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    members = members.select(*alone.columns).unionByName(alone)
    return members.withColumn("kept", F.col("id") == F.col("component_id"))
