"""Rule-based quality filter with a ledger of rule failures.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; a policy names the rules that count, so a new
policy version, or the effect of leaving a rule out, is worked out from the
bits without reading a text again.

Words are runs of characters other than blank and tab to carriage return.
Null and empty texts have no words and fail ``too_short``.  Rows are judged
independently, so repeated rows get equal verdicts.  All work is done by SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Rule name -> condition on the measurements under which a document fails.
# The position of a rule is its bit; add new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines >= 5 and 10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 25 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}
BASE_RULES = ("too_short", "repetitive")
# Policy version -> the rules that reject a document.
POLICIES = {
    "v1": BASE_RULES,
    "v2": tuple(RULES),
}


def _capitals(text: Column) -> Column:
    return F.char_length(F.regexp_replace(text, r"[^A-Z]+", ""))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every text: (id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_capitals, n_repeat_words).

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside five-word windows that occur twice or
    more in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(id_col).alias("id"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    counted = split.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _capitals(F.col("text")).cast("long").alias("n_capitals"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    return _count_repeated_words(counted)


def _count_repeated_words(rows: DataFrame) -> DataFrame:
    """Replace ``hashes`` (one per word) by the number of words in repeated windows."""
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0)))
    window = F.transform(starts, lambda _, i: F.xxhash64(*[F.col("hashes")[i + k] for k in range(WINDOW)]))
    rows = rows.withColumn("windows", window).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("position")))
    rows = rows.withColumn("placed", F.when(repeats, F.sort_array(placed)).otherwise(F.array().cast("array<struct<hash: long, position: int>>")))

    def occurs_again(item: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(F.col("placed"), i - 1)["hash"] == item["hash"]).otherwise(False)
        after = F.get(F.col("placed"), i + 1)["hash"] == item["hash"]
        return before | F.coalesce(after, F.lit(False))

    positions = F.sort_array(F.transform(F.filter("placed", occurs_again), lambda item: item["position"]))
    # Each window adds the words that the one before it does not cover.
    covered = F.aggregate(
        positions,
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda state, at: F.struct((state["words"] + F.least(at - state["last"], F.lit(WINDOW))).alias("words"), at.alias("last")),
        lambda state: state["words"].cast("long"),
    )
    return rows.withColumn("n_repeat_words", covered).drop("windows", "placed")


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every document and ``failures``, one bit per failed rule."""
    bits = sum((F.expr(rule).cast("long") * (1 << i) for i, rule in enumerate(RULES.values())), F.lit(0))
    # Made to depend on the partition so that Spark doesn't move a filter on the
    # bits below the measurements and evaluate them once per use.
    return measure(docs, id_col, text_col).withColumn("failures", F.when(F.spark_partition_id() >= 0, bits))


def fails(failures: Column, rules: tuple[str, ...]) -> Column:
    """Does a document fail any of the rules?"""
    return failures.bitwiseAND(rule_mask(rules)) != 0


def ablations(judged: DataFrame, policy: str = "v2") -> DataFrame:
    """Effect of each rule of a policy: (rule, failing, failing_alone).

    ``failing_alone`` documents would be kept without the rule.
    """
    counted = F.col("failures").bitwiseAND(rule_mask(POLICIES[policy]))
    patterns = judged.groupBy(counted.alias("failures")).agg(F.count("*").alias("documents"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).alias("bit")) for name in POLICIES[policy]])
    rows = patterns.select("failures", "documents", F.inline(rules))
    failing = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return rows.groupBy("rule").agg(
        F.sum(F.when(failing, F.col("documents")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failures") == F.col("bit"), F.col("documents")).otherwise(0)).alias("failing_alone"),
    )
