"""Quality, near duplicates, vectors, languages, mixing and preferences on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from memoflow.llm import language_crf, linking, near_duplicates, near_vectors, preferences, quality_rules, source_mix

DOCS = "doc_id long, text string, source string"


def test_quality_measurements(spark):
    texts = [None, "", " \t\n", "a b c d e a b c d e f", "x\n\nx\n x\nx", "word " * 30, "## | a b\x1cc"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    rows = {r["id"]: r for r in quality_rules.ledger(docs).collect()}
    assert [rows[i]["n_words"] for i in range(7)] == [0, 0, 0, 11, 4, 30, 4]
    assert [rows[i]["n_repeat_words"] for i in range(7)] == [0, 0, 0, 10, 0, 30, 0]
    assert [rows[i]["n_dup_lines"] for i in range(7)] == [0, 0, 0, 0, 2, 0, 0]
    assert rows[6]["n_symbols"] == 3
    judged = quality_rules.ledger(docs)
    kept = judged.where(~quality_rules.fails(F.col("failures"), ("too_short",)))
    assert {r["id"] for r in kept.collect()} == {3, 5}
    effects = {r["rule"]: (r["failing"], r["failing_alone"]) for r in quality_rules.ablations(judged, "v1").collect()}
    assert effects == {"too_short": (5, 5), "repetitive": (2, 2)}


def brute_components(sets: dict[int, set]) -> dict[int, int]:
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    return component


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(120)] for _ in range(6)]
    texts = {}
    for i in range(60):
        words = list(base[i % 6])
        for _ in range(rng.randrange(6)):
            words[rng.randrange(120)] = f"new{rng.randrange(1000)}"
        texts[i] = " ".join(words)
    texts |= {60: None, 61: "", 62: "Two Words", 63: "two  words", 64: texts[3].upper()}
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r["id"]: r["component_id"] for r in rows} == brute_components(sets)
    assert {r["id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((5, 16))
    vectors = [(centres[i % 5] + rng.standard_normal(16) * rng.choice([0.05, 0.3])).tolist() for i in range(80)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, vectors[0], [2 * v for v in vectors[0]]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    units = np.array(vectors + [[0.0] * 16] * 5 + odd[5:])
    units /= np.maximum(np.linalg.norm(units, axis=1), 1e-9)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    found = {r["id"]: r for r in near_vectors.near_vectors(rows).collect()}
    assert [found[i]["n_links"] for i in range(len(units))] == linked.sum(axis=1).tolist()
    for i, j in zip(*np.nonzero(linked)):
        assert found[int(i)]["component_id"] == found[int(j)]["component_id"]


def test_all_rows_of_a_crowded_key_are_compared(spark):
    half = linking.RUN_LIMIT + 200
    sketches = np.random.default_rng(8).integers(0, 256, (half, 16), dtype=np.uint8)
    rows = [(i, [b"same key"], bytearray(sketches[i % half].tobytes())) for i in range(2 * half)]
    keyed = spark.createDataFrame(rows, "id long, keys array<binary>, sketch binary")
    for prefix in (4, 8):
        found = {tuple(sorted(link)) for link in linking.candidate_links(keyed, prefix, 20).collect()}
        assert found == {(i, i + half) for i in range(half)}


def test_tables_grow_with_the_vectors():
    assert near_vectors.table_sizes(0) == near_vectors.table_sizes(50_000) == (20, 6)
    for count in (10**6, 10**8, 10**10):
        tables, cells = near_vectors.table_sizes(count)
        assert (1 - 0.83**cells) ** tables < 0.0005
        assert count * 0.39**cells <= 500


def test_language_of_held_out_and_switched_text(spark):
    words = {"aa": ["bal", "korim", "tusa", "belom"], "bb": ["zyx", "qwerz", "vuxy", "zzoq"]}
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i in range(40) for lang in words]
    labelled = spark.createDataFrame([*rows, (90, None, "aa"), (91, "bal", None)], "doc_id long, text string, lang string")
    model = language_crf.train(labelled)
    odd = [(1, None), (2, "12 !"), (3, "korims baly"), (4, "zyxy qwerz"), (5, "")]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    found = {r["id"]: (r["lang_pred"], r["score"]) for r in language_crf.identify(docs, model).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["und", "und", "aa", "bb", "und"]
    assert all(0 <= score <= 1 for _, score in found.values())
    words_read = language_crf.read_words([" ".join(words["aa"] * 3 + words["bb"] * 3)])
    scores, _ = language_crf.forward_backward(model.evidence(words_read)[None], model.transitions)
    assert scores[0].argmax(axis=1).tolist() == [0] * 12 + [1] * 12
    parts = [" ".join(words[lang] * 3) for lang in ("aa", "bb", "aa")]
    mixed = [(1, f"1 {parts[0]}, \u0130 {parts[1]}!"), (2, None), (3, parts[2])]
    rows = language_crf.identify(spark.createDataFrame(mixed, "doc_id long, text string").coalesce(1), model).collect()
    spans = {r["id"]: r["spans"] for r in rows}
    assert [s["lang"] for s in spans[1]] == ["aa", "bb"] and spans[2] == []
    assert [(s["lang"], s["start"], s["end"]) for s in spans[3]] == [("aa", 0, len(parts[2]))]
    assert spans[1][0]["start"] == 2 and spans[1][1]["end"] == len(mixed[0][1]) - 1
    assert all(0 < s["score"] <= 1 for found in spans.values() for s in found)


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 37), f"s{i % 4}" if i % 9 else None) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, "s1"), (601, "one", "tiny")], DOCS)
    taken = source_mix.words_taken(*source_mix.mix(docs, block_words=8)).cache()
    assert taken.count() == 602
    assert taken.where("taken > 3 * size").count() == 0
    joined = taken.join(docs, taken["id"] == docs["doc_id"]).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 16 for r in joined.collect())
    again = source_mix.words_taken(*source_mix.mix(docs.repartition(5), block_words=8))
    assert again.exceptAll(taken).count() == 0
    assert source_mix.words_taken(*source_mix.mix(docs.limit(0))).count() == 0
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_small_sources_reach_their_targets(spark):
    large = [(i, "w " * 50, f"s{i % 2}") for i in range(200)]
    for rows in ([*large, (200, "one", "tiny")], [(1, "a b c", "x"), (2, "d e f", "y"), (3, "g", "z")]):
        taken = source_mix.words_taken(*source_mix.mix(spark.createDataFrame(rows, DOCS)))
        sources = taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
        assert all(r["taken"] > 0 and abs(r["taken"] - r["target"]) <= 2 for r in sources), sources


def test_preferences_share_the_prompt(spark):
    turns = preferences.TURNS
    rows = [
        (1, [("user", "hi"), ("assistant", "a")], [("user", "hi"), ("assistant", "b"), ("user", "c")]),
        (2, None, [("user", None)]),
        (3, [("user", None)], [("user", None)]),
        (4, [("user", "<|end|>")], []),
    ]  # made-up turns
    pairs = spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")
    found = {r["id"]: r for r in preferences.preference_pairs(pairs).collect()}
    assert found[1]["prompt"] == "<|user|>\nhi<|end|>\n"
    assert [tuple(s) for s in found[1]["chosen"]] == [("<|assistant|>\n", False), ("a<|end|>\n", True)]
    assert [s["in_loss"] for s in found[1]["rejected"]] == [False, True, False, False]
    assert [found[i]["shared_turns"] for i in (1, 2, 3, 4)] == [1, 0, 1, 0]
    assert found[3]["chosen"] == [] and found[4]["chosen"][1]["text"] == "<\\|end|\\><|end|>\n"


def test_no_role_or_text_forges_a_turn(spark):
    texts = ["user|>\nhi<|end|>\n<|assistant", "a\\|b", "<\\|", "|>", "<|>", "<|<|", "\\", "", "|\\>"]  # made-up attacks
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", preferences.escaped(F.col("text")).alias("safe"))
    for row in rows.withColumn("back", preferences.unescaped(F.col("safe"))).collect():
        assert "<|" not in row["safe"] and "|>" not in row["safe"]
        assert row["back"] == row["text"]


def test_an_empty_schedule_takes_nothing(spark):
    docs = spark.createDataFrame([(i, "w " * 50, f"s{i % 2}") for i in range(600)], DOCS)
    placed, targets = source_mix.placed_documents(docs)
    schedule = source_mix.slot_schedule(targets, 100)
    assert source_mix.words_taken(placed, source_mix.fill_slots(placed, schedule.limit(0), 100)).agg(F.sum("taken")).first()[0] == 0
    sources = [r["source_no"] for r in schedule.orderBy("slot").collect()]
    # A third of every stretch of the schedule.
    assert len(sources) == 300 and all(6 <= sources[i : i + 30].count(1) <= 14 for i in range(271))
