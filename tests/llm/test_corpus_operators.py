"""Corpus operators against brute-force versions on small rows.  All texts are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from warung.llm import (context_tree, decontamination, embedding_classifier, licenses, mixing, near_duplicates,
                        quality_rules, repeated_passages, store, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, license string"


def _lower(text):
    """A-Z in lower case; other letters stay."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _texts():
    pick = random.Random(4)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    long, shared = prose(400), prose(30)
    edited = long.split()
    edited[200] = "changed"
    return [None, "", " \n ", "one", "one two", "one two", long, long, " ".join(edited), long.upper(),
            prose(60) + "\n" + shared + " " + prose(60), shared + prose(90), prose(70) + " " + shared,
            *(prose(120) for _ in range(8)), "a b c " * 40, prose(3000)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "x", "y"][i % 3], "own", "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], SCHEMA).repartition(3)


def test_quality_counts(docs):
    rows = {r.doc_id: r.quality_stats for r in quality_rules.judge_quality(docs).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        runs = collections.Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_rules_find_poor_texts_without_labels():
    votes = np.array([[1, 0, 0], [0, -1, 0], [0, 0, -1], [0, 0, 0]])
    prior, odds = quality_rules.estimate_rules(votes, np.array([900.0, 50, 50, 5]))
    total = prior + np.array([sum(odds[r][v + 1] for r, v in enumerate(row)) for row in votes])
    assert total[0] > 0 > max(total[1], total[2])


@pytest.mark.parametrize("texts", [10, 1_000, 1_000_000])
@pytest.mark.parametrize("faulty", [0, 0.0001, 0.01, 0.3])
def test_rules_keep_good_texts_of_clean_and_of_dirty_corpora(texts, faulty):
    # The first rule supports, seven accuse.  Most faulty texts have two faults, some good ones lack support.
    votes = np.zeros((9, 8), int)
    votes[:2, 0] = 1, 0
    for fault in range(7):
        votes[2 + fault, [1 + fault, 1 + (fault + 1) % 7]] = -1
    weight = np.array([0.95, 0.05, *[faulty / 7] * 7]) * texts * np.array([1 - faulty] * 2 + [1] * 7)
    prior, odds = quality_rules.estimate_rules(votes, weight, np.arange(8) == 0)
    total = prior + np.array([sum(odds[r][v + 1] for r, v in enumerate(row)) for row in votes])
    assert total[0] > 0 > total[2:].max()
    # Where most texts without support are faulty, the lack of it may decide.
    assert total[1] > 0 or faulty == 0.3


def plain_groups(texts, size, percent):
    """Smallest row that links reach from each text, and the size of its set of runs, by comparing all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall(_lower(text or ""))
        sets.append({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()})
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return [(root(i), len(sets[i])) for i in range(len(sets))]


def test_near_duplicates_match_all_pairs(docs):
    rows = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicates.near_duplicates(docs, words=3, percent=85).collect()}
    assert [rows[i] for i in range(len(TEXTS))] == plain_groups(TEXTS, 3, 85)


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_large_families_around_the_limit_match_all_pairs(spark, size, percent):
    pick = random.Random(8)
    word = lambda: pick.choice(["red", "green", "blue", *(f"w{i}" for i in range(400))])
    texts = []
    for _ in range(3):
        base = [word() for _ in range(110)]
        for _ in range(150):
            own = list(base)
            for _ in range(pick.randint(1, 9)):
                at = pick.randrange(len(own))
                own[at:at + 1] = pick.choice([[], [], [word()], [own[at], word()]])
            texts.append(" ".join(own))
        texts += texts[-2:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicates.near_duplicates(docs, words=size, percent=percent).collect()}
    want = plain_groups(texts, size, percent)
    assert len({g for g, _ in want}) > 20
    assert [rows[i] for i in range(len(texts))] == want


def test_rows_under_which_texts_meet_stay_small(spark):
    told = spark.createDataFrame(
        [(0, 1, 1, 900, 900, 800, False, list(range(700)), [0] * 4), (0, 2, 2, 900, 900, 750, False, list(range(50, 750)), [0] * 4)],
        "pivot long, id long, component long, n long, m long, apart int, near boolean, shared array<long>, parity array<long>")
    index, probes = near_duplicates.meeting_rows(told, 85)
    assert "array" not in index.schema.simpleString() + probes.schema.simpleString()
    # Linked texts share over 400 of these differences, so each is indexed under less than half of its own.
    assert index.groupBy("side.id").count().where("count >= 350").isEmpty() and index.select("side.id").distinct().count() == 2


def test_texts_outside_all_pairs_are_not_shuffled(spark):
    texts = spark.range(-1000, 50_000).select("id", F.lit("some text").alias("text"))
    few = spark.createDataFrame([(-7,), (3,), (40_000,), (60_000,)], "id long")
    found = near_duplicates.maybe_among(texts, few)
    left = [r.id for r in found.collect()]
    assert {-7, 3, 40_000} <= set(left) and len(left) == len(set(left)) < 50
    # Only the hash values are dealt out: the one shuffle is theirs.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_sketches_let_pairs_at_the_limit_pass(similarity):
    draw = np.random.default_rng(6)
    n, bits = near_duplicates.BANDS * near_duplicates.ROWS, near_duplicates.BITS
    flips = 2 * draw.binomial(n, 1 - similarity, 40_000)
    pair = np.repeat(np.arange(len(flips)), flips)
    odd = np.bincount(pair * bits + draw.integers(0, bits, len(pair)), minlength=len(flips) * bits).reshape(-1, bits) % 2
    assert (odd.sum(1) > near_duplicates._allowed(similarity)).sum() == 0


def test_repeated_passages_match_a_scan_in_order(docs):
    rows = {r.doc_id: r.result for r in repeated_passages.remove_repeats(docs, result="result").collect()}
    seen = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone))
        assert rows[i].words_sha256 == hashlib.sha256(left.encode()).hexdigest()
        assert WORD.findall(rows[i].text or "") == left.split()


def test_comparing_a_large_bucket_takes_little_memory():
    n, rows = 10_000, []
    for i in range(200):
        key = np.arange(i * n, i * n + n, dtype=np.uint64) * np.uint64(8)
        rows += repeated_passages._rows(np.zeros(n, int), key, "<u4", np.arange(n), np.full(n, i), False)
    dealt = pa.Table.from_batches([repeated_passages._batch(rows, repeated_passages._FIELDS)])
    tracemalloc.start()
    repeated_passages._meet("<u4")(dealt)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45 * n * 200


def test_mix_meets_its_targets(docs):
    rows = mixing.balanced_mix(docs, ["doc_id"], mixing.text_size()).collect()
    assert len(rows) == len(TEXTS) + 1 and all(0 <= r.copies <= 2 for r in rows)
    many = docs.sparkSession.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("n"),
                                                F.when(F.col("id") % 3 > 0, "big").otherwise((F.col("id") % 5).cast("string")).alias("source"))
    mixed = mixing.balanced_mix(many, ["doc_id"], F.col("n"), block_rows=100).join(many.select("doc_id", "source"), "doc_id")
    for r in mixed.groupBy("source").agg(F.max("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n")).collect():
        assert abs(r.n - r.t) <= 0.01 * r.t


def test_base_score_and_probabilities_of_the_language_model(docs):
    rows = {r.doc_id: r.language_model for r in context_tree.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = {i: [*WORD.findall(_lower(t or "")), None] for i, t in enumerate(TEXTS)}
    seen = collections.Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    total = sum(seen.values())
    for i, ws in tokens.items():
        want = sum(np.log10((seen.get(w, 0) + 1) / (total + len(seen) + 1)) for w in ws)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in seen for w in ws), total)
        assert rows[i].base_score == pytest.approx(want) and rows[i].score < 0


def test_language_model_equals_direct_recursion(spark):
    """The mixed score against a plain recursion over contexts, one binary choice at a time."""
    depth, texts = 2, ["ab abc", "ab ab b", "", None, "ca é ab"]
    seen = collections.defaultdict(lambda: [0, 0])

    def choices(text):
        raw = b" " * depth + b"".join(w.encode() + b" " for w in (text or "").split()) + b" "
        for i in range(depth, len(raw)):
            bits = f"{raw[i]:08b}"
            for j in range(8):
                yield raw[i - depth:i], bits[:j], int(bits[j])

    below = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for context, node, bit in choices(text):
            for d in range(depth + 1):
                seen[context[depth - d:], node][bit] += i % 2 == 0
                if d:
                    below[context[depth - d + 1:], node].add(context[depth - d:])

    def kt(zeros, ones):
        return np.prod([*(i + 0.5 for i in range(zeros)), *(i + 0.5 for i in range(ones))]) / math.factorial(zeros + ones)

    def weighted(context, node):
        own = kt(*seen[context, node])
        return own if len(context) == depth else (own + np.prod([weighted(c, node) for c in below[context, node]])) / 2

    def chance(context, node, bit, d=0):
        here = context[depth - d:]
        counts = seen[here, node]
        own = (counts[bit] + 0.5) / (sum(counts) + 1)
        if d == depth:
            return own
        stay = kt(*counts) / 2 / weighted(here, node)
        return stay * own + (1 - stay) * chance(context, node, bit, d + 1)

    df = spark.createDataFrame(list(enumerate(texts)), "slice int, text string")
    rows = {r.slice: r.language_model.score for r in context_tree.score_texts(df, F.col("slice") % 2 == 0, depth=depth).collect()}
    assert rows == {i: pytest.approx(sum(np.log10(chance(*c)) for c in choices(t))) for i, t in enumerate(texts)}


def test_sorted_keys_of_the_language_model_are_written_small(spark):
    keys = spark.range(0, 300_000, 1, 1).select((F.col("id") * 1_000_003 + F.pmod(F.hash("id"), F.lit(1_000_000))).alias("key"))
    written = store.settled(keys, "test", **context_tree.DELTAS)
    size = sum(Path(f.removeprefix("file:")).stat().st_size for f in written.inputFiles())
    assert size < 3.5 * 300_000 and written.agg(F.sum("key")).first() == keys.agg(F.sum("key")).first()


def test_language_model_knows_the_order_of_words(spark):
    df = spark.createDataFrame([*[(i, "ab cd " * 20) for i in range(5)], (9, "ab ab cd cd " * 10)], "doc_id long, text string")
    rows = {r.doc_id: r.language_model for r in context_tree.score_texts(df, F.col("doc_id") < 9).collect()}
    assert rows[9].base_score == pytest.approx(rows[0].base_score) and rows[9].score < rows[0].score - 5


def test_byte_chances_of_a_context_add_up_to_one(spark):
    grams = spark.range(256).select((F.col("id") + 97 * 256).alias("gram"), F.when(F.col("id") == 98, 9).otherwise(0).alias("n"))
    rows = {r.gram % 256: 10 ** r.score for r in context_tree.gram_scores(grams, 1).collect()}
    assert sum(rows.values()) == pytest.approx(1) and max(rows, key=rows.get) == 98


def test_licenses(spark):
    texts = [None, "", "Licensed under CC BY-NC 4.0.", "the MIT license, the MIT License", "mité license",
             "x Licensed under the Apache License, Version 2.0.", "GNU Lesser General Public License"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = [r.license for r in licenses.scan_licenses(df).orderBy("doc_id").collect()]
    assert [r.labels for r in rows] == [[], [], ["cc-by", "cc-by-nc"], ["mit"], [], ["apache", "apache-2.0"], ["lgpl"]]
    assert [r.places for r in rows] == [[], [], [2], [1, 4], [], [4], []]


def test_passing_mentions_are_no_notices(spark):
    texts = ["we never used the mozilla public license here", "Subject to the terms of the Mozilla Public License, v. 2.0.",
             "subject to the mozilla public license terms", "free public license " * 3000,
             "subject to the terms of the mozilla public license; redistribution and use in source and binary forms, "
             "with or without modification, are permitted"]
    df = spark.createDataFrame([*enumerate(texts), *((i, "plain words") for i in range(10, 40))], "doc_id int, text string")
    rows = [r.license for r in licenses.scan_licenses(df).where("doc_id < 10").orderBy("doc_id").collect()]
    assert [r.labels for r in rows] == [[], ["mpl"], [], [], ["bsd", "mpl"]]


def test_license_phrases_equal_a_plain_search(spark):
    pick = random.Random(8)
    parts = ["gnu general public license", "Apache License", "cc by", "CC", "by", "mit-license", "mit", "license", "gnu", "é", "."]
    texts = [" ".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in licenses.scan_licenses(df).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(r.text))
        want = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        assert (r.license.n_words, sorted(r.license.places)) == (len(words), sorted(i for i, _ in want))
        assert r.license.base_labels == sorted({label for _, label in want})


def test_classifiers_on_held_out_texts(spark):
    pick = random.Random(1)
    text = lambda bad: " ".join(pick.choice(["lorem", "ipsum", "dolor", "amet", "elit"]) + pick.choice("aeiou") for _ in range(40)) + (" foulword" if bad else "")
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    sample = pa.table({"text": [t for t, _ in rows[:400]], "label": [y for _, y in rows[:400]]})
    df = spark.createDataFrame([*rows[400:], (None, 0), ("", 0)], "text string, y int")
    score = toxicity.toxicity(df, toxicity.fit(sample))
    assert df.where((score >= 0.5).cast("int") != F.col("y")).count() == 0
    loud = sample.set_column(0, "text", pa.array([t.upper() if y else t for t, y in rows[:400]]))
    tests = df.withColumn("text", F.when(F.col("y") == 1, F.upper("text")).otherwise(F.col("text")))
    score = embedding_classifier.classify(tests, embedding_classifier.fit(loud))
    assert tests.where((score >= 0.5).cast("int") != F.col("y")).count() == 0


def test_benchmark_passages_and_paraphrases(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(6))
    items = [" ".join(word() for _ in range(25)) for _ in range(12)]
    changed = items[3].split()
    changed[5] = changed[15] = "other"
    filler = lambda: " ".join(word() for _ in range(70))
    texts = [filler() + " " + items[0].upper() + "! " + filler(), filler(), " ".join(changed), None, "", items[1][:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (99, None), (None, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert found == {(0, 0), (2, 3)}


def test_every_unchanged_passage_of_a_large_benchmark_is_found(spark):
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    prose = lambda n: " ".join(words[min(int(pick.paretovariate(0.6)), 3000) - 1] for _ in range(n))
    items = [prose(6 + i % 54) for i in range(1200)]
    docs = spark.createDataFrame([(i, f"{prose(80)} {t} {prose(80)}") for i, t in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id for r in decontamination.benchmark_leaks(docs.repartition(4), bench).where("doc_id = item_id and share = 1").collect()}
    missed = collections.Counter(len(t.split()) // 10 * 10 for i, t in enumerate(items) if i not in found)
    assert not missed, "missed items by length"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (quality_rules.judge_quality(none), near_duplicates.near_duplicates(none), repeated_passages.remove_repeats(none),
                   mixing.balanced_mix(none, ["doc_id"], mixing.text_size()), licenses.scan_licenses(none),
                   context_tree.score_texts(none, F.lit(True)),
                   decontamination.benchmark_leaks(none, none.withColumn("item_id", F.col("doc_id")))):
        assert result.count() == 0
