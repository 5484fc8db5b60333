"""Mix documents of several sources to target weights.

1. Each source gets a target: its share, by weight, of all words.  A source can
   be repeated at most three times; what it can't fill goes to the others by
   weight.
2. A schedule of slots is drawn up, each about as long as a training sequence.
   The points of the van der Corput sequence are mapped through the cumulative
   targets to a source, so every stretch of the schedule holds the sources in
   proportion.  The slots of each source are ranked.  Even a source of one word
   has a slot.
3. The documents of each source are shuffled by a hash and cut into equal blocks,
   one per slot; after its last document a source starts again.  The block of a
   rank fills the slot of that rank: what is in no slot is not taken.

Sizes are counts of words (runs of characters other than blank and tab to
carriage return); a null text has none.  Documents without words take no part.
A null source is a source of its own.  Rows with equal ids are mixed as
separate documents of that id; a very long document spans several slots.
Results depend on the rows alone, so reruns agree.  An empty table gives an empty
mix.  All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memoflow.llm.checkpoints import checkpointed

MAX_REPEATS = 3
BLOCK_WORDS = 2048
# Running totals are built from this many parts per source, so that no task
# has to order a whole source.
PARTS = 4096
CHUNK = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: (source_no, source, source_size, target).

    ``sizes`` holds (source, size) per document.  Sources weigh 1, 2, 3,
    repeating, in the order of their names, null last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # one row per source
    sources = sources.withColumn("source_no", F.row_number().over(by_name))
    sources = sources.withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
    limit = F.col("source_size") * MAX_REPEATS
    # Fill the sources in the order in which they reach their limit.  The level
    # (words per weight) is the first one that no later source's limit is below.
    by_level = Window.orderBy(limit / F.col("weight"), "source_no")
    filled = F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - filled) / open_weight
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    sources = sources.withColumn("level", F.first(fits, ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least(limit.cast("double"), F.col("level") * F.col("weight"))
    return sources.select("source_no", "source", "source_size", target.alias("target"))


def _running_total(rows: DataFrame, value: str, order: list[str], total: str) -> DataFrame:
    """Sum of ``value`` over the rows of a source before each row.

    Rows carry ``source_no`` and ``part``; parts come in order, and ``order``
    sorts the rows of a part.
    """
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source_no", "part").agg(F.sum(value).alias("part_total"))
    by_part = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("part_total").over(by_part), F.lit(0)).alias("part_start"))
    in_part = Window.partitionBy("source_no", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(value).over(in_part), F.lit(0))
    return rows.join(parts, ["source_no", "part"]).withColumn(total, F.col("part_start") + inside).drop("part_start", "part")


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The schedule, a row per slot: (source_no, rank, slot); ``slot`` gives the order."""
    # Each source has one range of numbers.  Read as binary fractions, their reversed
    # digits are the places of these numbers in the van der Corput sequence.
    stop = F.sum("slots").over(Window.orderBy("source_no"))
    digits = F.length(F.bin(F.sum("slots").over(Window.partitionBy())))
    ranges = targets.withColumn("slots", slot_count(block_words)).where("slots > 0")
    ranges = ranges.select("source_no", stop.alias("stop"), (stop - F.col("slots")).alias("start"), digits.alias("digits"))
    chunks = ranges.select("source_no", "digits", "stop", F.explode(F.expr(f"sequence(start, stop - 1, {CHUNK}L)")).alias("start"))
    points = chunks.repartition("source_no", "start").select(
        "source_no", "digits", F.explode(F.expr(f"sequence(start, least(start + {CHUNK}L, stop) - 1)")).alias("point")
    )
    reversed_digits = F.reverse(F.lpad(F.bin("point"), F.col("digits"), F.lit("0")))
    schedule = points.select("source_no", "digits", F.conv(reversed_digits, 2, 10).cast("long").alias("slot"), F.lit(1).alias("one"))
    schedule = schedule.withColumn("part", F.expr(f"cast(slot / pow(2, digits) * {PARTS} as int)"))
    return _running_total(schedule, "one", ["slot"], "rank").select("source_no", "rank", "slot")


def slot_count(block_words: int) -> Column:
    """Number of slots of a source with a ``target``."""
    slots = F.greatest(F.lit(1), F.round(F.col("target") / block_words))
    return F.when(F.round("target") > 0, slots).otherwise(0).cast("long")


def placed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Every document with its place in its shuffled source, and the sources' targets.

    Returns (id, source, size, source_no, source_size, target, place) and the rows of
    ``source_targets``.  ``place`` is the number of words before the document.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sizes = checkpointed(sizes)
    targets = checkpointed(source_targets(sizes))
    numbered = sizes.join(F.broadcast(targets), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])  # a row per source
    shuffled = numbered.withColumn("hash", F.xxhash64(F.lit("mix"), "id"))
    shuffled = shuffled.withColumn("part", F.expr(f"pmod(hash, {PARTS})"))
    return checkpointed(_running_total(shuffled, "size", ["hash", "id", "size"], "place").drop("hash")), targets


def fill_slots(placed: DataFrame, schedule: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix, a row per piece of a document in a slot: (slot, source_no, place, id, first_word, words)."""
    repeats = F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))).alias("repeat")
    runs = placed.where("size > 0").withColumn("slots", slot_count(block_words)).where("slots > 0")
    taken_words = F.round("target").cast("long")
    runs = runs.select("*", repeats, F.ceil(taken_words / F.col("slots")).alias("width"))
    runs = runs.withColumn("start", F.col("place") + F.col("repeat") * F.col("source_size"))
    runs = runs.withColumn("stop", F.least(F.col("start") + F.col("size"), taken_words)).where("start < stop")
    pieces = runs.withColumn("rank", F.explode(F.expr("sequence(start div width, (stop - 1) div width)")))
    first = F.greatest(F.col("start"), F.col("rank") * F.col("width"))
    last = F.least(F.col("stop"), (F.col("rank") + 1) * F.col("width"))
    pieces = pieces.select("source_no", "rank", "place", "id", (first - F.col("start")).alias("first_word"), (last - first).alias("words"))
    return pieces.join(schedule, ["source_no", "rank"]).select("slot", "source_no", "place", "id", "first_word", "words")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix all documents: the rows of ``placed_documents`` and those of ``fill_slots``."""
    placed, targets = placed_documents(docs, id_col, text_col, source_col)
    return placed, fill_slots(placed, slot_schedule(targets, block_words), block_words)


def words_taken(placed: DataFrame, mixed: DataFrame) -> DataFrame:
    """Every document with ``taken``, the words the mix takes from it, repeats counted."""
    taken = mixed.groupBy("source_no", "place").agg(F.sum("words").alias("taken"))
    has_words = placed.where("size > 0").join(taken, ["source_no", "place"], "left")
    rows = has_words.unionByName(placed.where("size = 0"), allowMissingColumns=True)
    return rows.select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix in the order of their slots, whole and with all their columns.

    A document comes once for every time the mix takes its first word: up to
    three times, or not at all where its source has more than its target.
    Rows that share an id share its repeats evenly.
    """
    placed, mixed = mix(docs, id_col, text_col, source_col)
    slots = [F.count("*").alias("starts"), F.min("slot").alias("first"), F.max("slot").alias("last"), F.sum("slot").alias("slot_sum")]
    starts = mixed.where("first_word = 0").groupBy(F.col("id").alias("mixed_id")).agg(*slots)
    rows = placed.groupBy(F.col("id").alias("placed_id")).agg(F.count("*").alias("rows"))
    copies = starts.join(rows, F.col("mixed_id") == F.col("placed_id"))
    copies = copies.withColumn("copies", F.round(F.col("starts") / F.col("rows")).cast("int")).where("copies >= 1")
    # Of at most three slots, the middle one is what the others leave of the sum.
    between = F.when(F.col("starts") > 2, (F.col("slot_sum") - F.col("first") - F.col("last")) / (F.col("starts") - 2))
    in_order = F.when(F.col("copy") == 1, F.col("first")).when(F.col("copy") == F.col("copies"), F.col("last")).otherwise(between)
    copies = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("mixed_id", in_order.cast("long").alias("mixed_slot"))
    names = docs.columns
    joined = docs.join(copies, docs[id_col] == copies["mixed_id"]).select(*[docs[name] for name in names], copies["mixed_slot"])
    return joined.repartitionByRange("mixed_slot").sortWithinPartitions("mixed_slot").select(*names)
