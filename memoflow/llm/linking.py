"""Group rows that are linked by a similarity, without listing all pairs.

The near-duplicate operators work in the same steps:

1. every row gets search keys (one per table or tree) and a short bit sketch;
   ``candidate_links`` sorts the keys and links rows with a common prefix whose
   sketches are close,
2. ``connected_components`` turns these links into candidate groups,
3. the members of a group are brought together in tasks of bounded size for the
   exact check (``meet`` for all pairs, ``exact_links`` where it is enough to know
   what is connected),
4. the links found there give the final components.

Each step keeps only as many links as are needed to hold a group together
(``spanning_links``).  A group too large for one task is first compared in
blocks; only rows that this leaves apart meet the other blocks (``unsettled``,
``meet_parts``), so n near copies of one text cost n rows, not n * n.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memoflow.llm.checkpoints import checkpointed

RUN_LIMIT = 2_000
# A key with more than this part of all rows counts as frequent.
FREQUENT_PART = 1 / 10_000
# Links that a task contracts at a time.
CONTRACTED_LINKS = 2_000_000
# A side of a join with at most this many short rows goes to every task.
BROADCAST_ROWS = 300_000


def spanning_links(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect every two rows of 0 .. size - 1 which a chain of links connects.

    ``linked(i, rows)`` tells which of ``rows`` row ``i`` links with.  Each row
    is compared with those that no link has reached yet.
    """
    links = []
    left = np.arange(size)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            row = reached.pop()
            hit = linked(row, left)
            found = left[hit].tolist()
            links += [(row, other) for other in found]
            reached += found
            left = left[~hit]
    return links


def _regions(keys: np.ndarray, start: int, stop: int, depth: int) -> Iterator[tuple[int, int]]:
    """Ranges of sorted keys with a common prefix, longer prefixes where many rows share one.

    Neighbouring parts of a crowded region overlap by one row.  Rows that share
    a whole key stay together, however many they are.
    """
    if stop - start <= RUN_LIMIT or depth == keys.shape[1]:
        yield start, stop
        return
    cuts = np.flatnonzero(keys[start + 1 : stop, depth] != keys[start : stop - 1, depth]) + start + 1
    for a, b in zip([start, *cuts.tolist()], [*cuts.tolist(), stop]):
        yield from _regions(keys, max(a - 1, start), b, depth + 1) if b - a <= RUN_LIMIT else _regions(keys, a, b, depth + 1)


def _close_links(sketches: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect rows whose sketches differ in at most ``max_distance`` bits."""

    def close(i: int, rows: np.ndarray) -> np.ndarray:
        return np.bitwise_count(sketches[rows] ^ sketches[i]).sum(axis=1, dtype=np.int32) <= max_distance

    return spanning_links(len(sketches), close)


def _sketch_rows(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint64).reshape(len(sketches), -1)


def _links_of_runs(
    ids: np.ndarray, keys: np.ndarray, sketches: np.ndarray, prefix: int, max_distance: int, first: bool, last: bool
) -> pa.RecordBatch:
    """Links (a, b) between rows of sorted keys that share at least ``prefix`` bytes.

    Rows that may have to meet further ones come also as (a, key, sketch), one per
    sketch: those of runs above ``RUN_LIMIT``, which are compared here in blocks
    only, and those of the partition's ``first`` and ``last`` run, which may go on
    in the neighbouring partitions.
    """
    changes = np.flatnonzero((keys[1:, :prefix] != keys[:-1, :prefix]).any(axis=1)) + 1
    bounds = np.concatenate([[0], changes, [len(ids)]]).tolist()
    links, apart, apart_keys = [], [], []
    for run, (begin, end) in enumerate(zip(bounds, bounds[1:])):
        at_edge = (first and run == 0) or (last and run == len(bounds) - 2)
        if end - begin == 1 and not at_edge:
            continue
        for start, stop in [(begin, end)] if at_edge else _regions(keys, begin, end, prefix):
            crowded = stop - start > RUN_LIMIT + 1  # one row may come from the region before
            for block in range(start, stop, RUN_LIMIT if crowded else stop - start):
                block_end = min(block + RUN_LIMIT, stop) if crowded else stop
                links += [(ids[block + a], ids[block + b]) for a, b in _close_links(sketches[block:block_end], max_distance)]
            if crowded or at_edge:
                _, firsts = np.unique(sketches[start:stop], axis=0, return_index=True)
                # Equal sketches may lie in different blocks: the first one stands for all.
                kept = {sketches[start + i].tobytes(): start + int(i) for i in firsts}
                links += [(ids[kept[sketches[i].tobytes()]], ids[i]) for i in range(start, stop) if kept[sketches[i].tobytes()] != i]
                apart += kept.values()
                apart_keys += [keys[start, : prefix if at_edge else None].tobytes()] * len(kept)
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    rows = np.array(apart, dtype=np.int64)
    columns = [
        pa.array(np.concatenate([pairs[:, 0], ids[rows]])),
        pa.concat_arrays([pa.array(pairs[:, 1]), pa.nulls(len(rows), pa.int64())]),
        pa.concat_arrays([pa.nulls(len(pairs), pa.binary()), pa.array(apart_keys, pa.binary())]),
        pa.concat_arrays([pa.nulls(len(pairs), pa.binary()), pa.array([sketches[row].tobytes() for row in apart], pa.binary())]),
    ]
    return pa.record_batch(columns, ["a", "b", "key", "sketch"])


def candidate_links(rows: DataFrame, prefix: int, max_distance: int) -> DataFrame:
    """Links (a, b) between rows that share a key prefix and have close sketches.

    ``rows`` holds (id, keys, sketch): an array of binary keys of one length,
    and a binary sketch of a multiple of 8 bytes.  Keys at the same position of
    the array are compared over at least ``prefix`` bytes; sketches may differ
    in ``max_distance`` bits.  All rows with one whole key are compared.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        first = True
        for batch in batches:
            ids = batch.column(1).to_numpy()
            keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
            new = [ids, keys, _sketch_rows(batch.column(2))]
            held = new if held is None else [np.concatenate(pair) for pair in zip(held, new)]
            # The last run may go on in the next batch.
            same = (held[1][:, :prefix] == held[1][-1, :prefix]).all(axis=1)
            cut = int(np.argmax(same))
            if cut:
                yield _links_of_runs(*[part[:cut] for part in held], prefix, max_distance, first, last=False)
                held, first = [part[cut:] for part in held], False
        if held is not None:
            yield _links_of_runs(*held, prefix, max_distance, first, last=True)

    def link_task(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        links = np.array(_close_links(_sketch_rows(table.column("sketch")), max_distance), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    keyed = rows.select("id", "sketch", F.posexplode("keys").alias("table", "key"))
    # The table's number leads the key, so all tables are sorted in one pass.
    keyed = keyed.select(F.concat(F.unhex(F.lpad(F.hex("table"), 4, "0")), "key").alias("key"), "id", "sketch")
    ordered = keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    prefix += 2
    found = checkpointed(ordered.mapInArrow(link, "a long, b long, key binary, sketch binary"))
    links = found.where("b is not null").select("a", "b")
    apart = found.where("b is null").select(F.col("a").alias("id"), F.col("key").alias("group"), F.lit(1).alias("weight"), "sketch")
    left = checkpointed(unsettled(apart, links))
    if left.isEmpty():
        return links
    met = meet_parts(left, RUN_LIMIT).select("task", "id", "sketch").groupBy("task").applyInArrow(link_task, "a long, b long")
    return links.unionByName(met)


def sent_if_small(rows: DataFrame) -> DataFrame:
    """Checkpointed rows of a few numbers, marked for broadcast if they are few; else the join shuffles."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, size: int) -> DataFrame:
    """Join ``rows`` with the ``lookup`` row of their key, though one key may hold a third of them.

    ``lookup`` has one row per key, with the number of its rows in ``copies``.
    As ``rows`` are at most three times ``size``, at most 30,000 keys are frequent:
    these go to every task, so their rows stay where they are.  All others are
    joined by shuffle.
    """
    frequent = F.col("copies") > size * FREQUENT_PART
    common = lookup.where(frequent)
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(lookup.where(~frequent), key)
    return rows.join(F.broadcast(common), key).unionByName(others)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point every id of a partition's links (id, parent) at the smallest one it is connected with."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (above := parent.get(top, top)) != top:
            top = above
        while x != top:
            parent[x], x = top, parent[x]
        return top

    def result() -> pa.RecordBatch:
        pairs = np.array([(x, root(x)) for x in list(parent)], dtype=np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["id", "parent"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > CONTRACTED_LINKS:
            yield result()
            parent.clear()
    if parent:
        yield result()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that a chain of links reaches, for every id with a link: (id, component).

    ``links`` holds (a, b).  Each task first contracts the links it has.  Then each
    round moves every id from its parent to the parent's parent and contracts
    again where the links of an id meet, until nothing changes.
    """
    pointers = "id long, parent long"
    pairs = checkpointed(links.where("a <> b").select("a", "b").mapInArrow(_contract, pointers))
    state = None
    while True:
        above = pairs.groupBy(F.col("id").alias("parent")).agg(F.min("parent").alias("grandparent"))
        moved = pairs.join(above, "parent", "left").select("id", F.coalesce("grandparent", "parent").alias("parent"))
        pairs = checkpointed(moved.repartition("id").mapInArrow(_contract, pointers))
        new_state = pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "parent").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
    members = pairs.select("id", F.col("parent").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())


def unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of those groups that ``links`` (a, b) don't connect as a whole.

    ``members`` holds (id, group, weight) and further columns, a row per group that
    an id is in.  ``main`` is added: whether the row is in its group's heaviest part.
    """
    parts = connected_components(links)
    placed = members.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    weights = placed.groupBy("group", "component").agg(F.sum("weight").alias("part_weight"))
    largest = weights.groupBy("group").agg(F.max(F.struct("part_weight", "component")).alias("largest"), F.count("*").alias("parts"))
    open_groups = largest.where("parts > 1").select("group", F.col("largest.component").alias("main_component"))
    placed = placed.join(open_groups, "group").withColumn("main", F.col("component") == F.col("main_component"))
    return placed.select(*members.columns, "main")


def meet_parts(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members of open groups to tasks of bounded size: all columns and ``task``.

    Every two rows of a group share a task, unless both are in its main part.
    """

    def blocks(of_main: bool) -> Column:
        return F.ceil(F.sum(F.when(F.col("main") == of_main, F.col("weight"))) / block_weight).cast("int")

    sizes = members.groupBy("group").agg(blocks(True).alias("main_blocks"), blocks(False).alias("other_blocks"))
    placed = members.join(sizes, "group")
    block = "cast(if(main, pmod(xxhash64(id), main_blocks), main_blocks + pmod(xxhash64(id), other_blocks)) as int)"
    placed = placed.withColumn("block", F.expr(block))
    # Rows of one block outside the main part meet in each of their tasks.
    partners = "if(main, sequence(main_blocks, main_blocks + other_blocks - 1), array_remove(sequence(0, main_blocks + other_blocks - 1), block))"
    placed = placed.withColumn("partner", F.explode(F.expr(partners)))
    task = F.struct("group", F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"))
    return placed.select(*members.columns, task.alias("task"))


def exact_links(members: DataFrame, rows: DataFrame, compare: Callable[[pa.Table], pa.Table], block_weight: int) -> DataFrame:
    """Links (a, b) that connect all rows of a group which a chain of exact links connects.

    ``members`` holds (id, group, weight), ``rows`` (id, ...) what ``compare`` needs to
    find the links among the rows of one task.  A group heavier than ``block_weight``
    is compared in blocks, then only where these leave it in parts.
    """

    def compared(tasks: DataFrame) -> DataFrame:
        tasks = sent_if_small(checkpointed(tasks.select("task", "id")))
        return checkpointed(rows.join(tasks, "id").groupBy("task").applyInArrow(compare, "a long, b long"))

    sizes = members.groupBy("group").agg(F.ceil(F.sum("weight") / block_weight).cast("int").alias("blocks"))
    placed = checkpointed(members.join(sizes, "group"))
    block = F.expr("pmod(xxhash64(id), blocks)")
    links = compared(placed.withColumn("task", F.struct("group", block.alias("block"))))
    large = placed.where("blocks > 1").drop("blocks")
    left = None if large.isEmpty() else checkpointed(unsettled(large, links))
    if left is None or left.isEmpty():
        return links
    return links.unionByName(compared(meet_parts(left, block_weight)))


def meet(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign group members to tasks of bounded size in which every two of them meet.

    ``members`` holds (id, component, weight).  A group heavier than
    ``block_weight`` is cut into blocks, and every two blocks share a task.
    Returns (id, task, block, counts_own): ``counts_own`` is true in exactly one
    task per row, where the pairs within its block are to be counted.  Further
    columns of ``members`` follow.
    """
    further = [name for name in members.columns if name not in ("id", "component", "weight")]
    weights = members.groupBy("component").agg(F.sum("weight").alias("group_weight"))
    blocks = F.ceil(F.col("group_weight") / block_weight).cast("int")
    placed = members.join(weights.select("component", blocks.alias("blocks")), "component")
    placed = placed.withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    others = F.expr("if(blocks = 1, array(0), array_remove(sequence(0, blocks - 1), block))")
    placed = placed.withColumn("other", F.explode(others))
    task = F.struct("component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    counts_own = F.expr("blocks = 1 or other = (block + 1) % blocks")
    return placed.select("id", task.alias("task"), "block", counts_own.alias("counts_own"), *further)
