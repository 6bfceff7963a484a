"""Periodic runs against a plain version.  All texts are made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from warung.llm.periodic_runs import periodic_runs, run_digest, runs_of_texts
from warung.llm.words import Words


def plain_runs(words, min_words, min_periods):
    n, found = len(words), set()
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            part = words[start:start + length]
            if length >= max(min_words, min_periods * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.add((start, q, length))
    return sorted(found)


def patchwork(pick):
    words = []
    for _ in range(pick.randint(0, 12)):
        if words and pick.random() < 0.5:
            words += words[-pick.randint(1, min(6, len(words))):] * pick.randint(1, 4)
        else:
            words += pick.choices("abcde"[:pick.randint(1, 5)], k=pick.randint(1, 4))
    return words


@pytest.mark.parametrize("min_words, min_periods", [(24, 3), (6, 3), (5, 4)])
def test_runs_match_a_plain_version(min_words, min_periods):
    pick = random.Random(7)
    texts = [patchwork(pick) for _ in range(600)]
    words = Words(pa.array([" ".join(t) for t in texts]))
    start, length, period = runs_of_texts(words, min_words, min_periods)
    row = words.row[start]
    found = sorted(zip(row.tolist(), (start - words.first[row]).tolist(), period.tolist(), length.tolist()))
    assert found == [(i, *run) for i, t in enumerate(texts) for run in plain_runs(t, min_words, min_periods)]


def test_collapsed_texts_and_odd_rows(spark):
    texts = [None, "", " \n", "one", "x " + "né b\tc " * 10 + "né  y", "a " * 5000, "a " * 5000, "a " * 23]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = docs.withColumn("found", periodic_runs(F.col("text"))).orderBy("doc_id").collect()
    assert all(r.runs == "own" for r in rows)
    assert [r.found.text for r in rows] == ["", "", "", "one", "x né b c y", "a", "a", " ".join("a" * 23)]
    assert [[tuple(run) for run in r.found.runs] for r in rows] == [[], [], [], [], [(1, 31, 3)], [(0, 5000, 1)], [(0, 5000, 1)], []]
    assert docs.limit(0).select(periodic_runs(F.col("text"))).count() == 0


def test_digest_names_the_run_with_most_periods(spark):
    text = "a b c " * 10 + "x " + "d e " * 15 + "y " + "f g " * 15
    row = spark.createDataFrame([(text,), ("",)], "text string").select(periodic_runs(F.col("text")).alias("found"))
    first, empty = row.select(*run_digest(F.col("found"))).collect()
    assert tuple(first)[:5] == (3, 31, 30, 2, 15000)
    assert tuple(empty)[:5] == (0, None, None, None, None) and empty.runs_sha256 == empty.collapsed_sha256
