"""License scans with a positional index of rare words, in Spark SQL functions only.

A small table of license templates lists each license's notice.  Every notice is
stored as words with their positions.  A scan then works in four steps:

1. Each file becomes an array of words; only words of some notice are looked at
   further, with their positions.
2. The corpus tells how many files hold each notice word.  Words in few files have
   a high inverse document frequency (IDF).
3. Each file looks up the rarest of the notice words that it holds itself, as many as it
   takes for any notice in place to show at least one of them.  A word at ``p`` that a
   template has at ``q`` says that the notice would begin at ``p - q``.
4. At each such start the notice's words are intersected with the file's by position and
   weighted by IDF.  A label needs ``SHARE`` of the notice's weight in place, and its
   mandatory key phrase whole, so a passing mention of a license gets none.

Phrases themselves are matched wherever their words stand consecutively.  Null and
empty texts have no words and no labels; repeated rows are scanned alike; an empty
table gives an empty result; other columns pass through unchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warung.sources.tables import read_table

#: Phrases whose every occurrence counts, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, mandatory key phrase and notice of each template, as lower-case words.
TEMPLATES = (
    ("gpl", "gnu general public license", "licensed under the gnu general public license version"),
    ("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version"),
    ("agpl", "gnu affero general public license", "licensed under the gnu affero general public license version"),
    ("apache-2.0", "apache license version 2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
)

#: Everyday words that notices share with any text; the index leaves them out unless a phrase needs them.
EVERYDAY = frozenset("a and any are copy free in into is of or person source the this to use with without".split())

#: Share of a notice's weight that must be in place for its label.
SHARE = 0.6

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _postings(notice: str, key: str) -> list[tuple[int, str]]:
    """Positions and words of a notice that the index holds."""
    return [(i, w) for i, w in enumerate(notice.split()) if w not in EVERYDAY]


def index_words(templates=TEMPLATES, phrases=PHRASES) -> list[str]:
    """All words that the index must find in a file, in order."""
    found = {w for p in phrases for w in p.split()}
    for _, key, notice in templates:
        found |= {w for _, w in _postings(notice, key)} | set(key.split())
    return sorted(found)


def _stands(words: Column, phrase: list[str], start: Column) -> Column:
    """Whether the words of ``phrase`` stand consecutively from ``start`` on."""
    found = F.lit(True)
    for i, word in enumerate(phrase):
        found = found & F.coalesce(F.get(words, start + i) == word, F.lit(False))
    return found


def _places(words: Column, hits: Column, phrase: str) -> Column:
    """Word positions at which the phrase begins."""
    first, *rest = phrase.split()
    return F.transform(F.filter(hits, lambda h: (h["word"] == first) & _stands(words, rest, h["at"] + 1)), lambda h: h["at"])


def _rarest(own: Column, spare: Column) -> Column:
    """The first of ``own``, rarest first, that together weigh more than ``spare``."""
    start = F.struct(F.lit(0.0).alias("weight"), F.lit(0).alias("n"))
    take = lambda seen, p: F.when(seen["weight"] > spare, seen).otherwise(
        F.struct((seen["weight"] + p["weight"]).alias("weight"), (seen["n"] + 1).alias("n")))
    return F.slice(own, F.lit(1), F.aggregate(own, start, take)["n"])


def _template_score(words: Column, hits: Column, held: Column, idf: dict[str, float], key: str, notice: str) -> Column:
    """IDF-weighted share of the notice's words in place at the best start, if large enough and with the key phrase; else 0."""
    postings = sorted(((idf[w], i, w) for i, w in _postings(notice, key)), reverse=True)
    total = sum(weight for weight, _, _ in postings)
    index = F.array(*(F.struct(F.lit(w).alias("word"), F.lit(i).alias("at"), F.lit(weight).alias("weight")) for weight, i, w in postings))
    key_at = f" {notice} ".split(f" {key} ")[0].count(" ")

    own = F.filter(index, lambda p: F.array_contains(held, p["word"]))
    # A notice in place may lack this much of what the file holds of its words.
    spare = F.aggregate(own, F.lit(0.0), lambda sum_, p: sum_ + p["weight"]) - SHARE * total
    starts = F.array_distinct(F.flatten(F.transform(_rarest(own, spare), lambda p: F.transform(
        F.filter(hits, lambda h: h["word"] == p["word"]), lambda h: h["at"] - p["at"]))))

    def score(start: Column) -> Column:
        share = F.aggregate(index, F.lit(0.0), lambda sum_, p: sum_ + F.when(
            F.get(words, start + p["at"]) == p["word"], p["weight"]).otherwise(0.0)) / total
        return F.when(_stands(words, key.split(), start + key_at) & (share >= SHARE), F.least(share, F.lit(1.0))).otherwise(0.0)

    # The key phrase is mandatory, so files without all of its words need no look at positions.
    possible = F.size(F.array_intersect(held, F.array(*map(F.lit, key.split())))) == len(set(key.split()))
    return F.when(possible & (spare >= 0), F.coalesce(F.array_max(F.transform(starts, score)), F.lit(0.0))).otherwise(0.0)


def scan_licenses(docs: DataFrame, text: str = "text", templates=TEMPLATES, phrases=PHRASES) -> DataFrame:
    """Add a struct ``license`` with what each text says about its license.

    Fields: ``n_words``; ``places`` (where phrases begin, counted in words from 0);
    ``base_labels`` of the phrases found; ``labels`` with those of the templates
    added; ``score``, the best template's share of words in place (1 if only a
    phrase is found, 0 if nothing is).

    The document frequencies come from all rows of ``docs``; they make one row per
    index word, so they fit the driver.
    """
    index = index_words(templates, phrases)
    located = lambda words: F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: h["word"].isin(index))
    present = F.array_intersect(words_of(F.col(text)), F.array(*map(F.lit, index)))
    rows = docs.select(F.explode_outer(F.array_append(present, F.lit(""))).alias("word")).groupBy("word").count().collect()
    files = {r["word"]: r["count"] for r in rows}
    n_files = files.get("", 0)  # every file adds one empty word
    idf = {w: float(_idf(n_files, files.get(w, 0))) for w in index}

    words, hits, held = F.col("__license_words"), F.col("__license_hits"), F.col("__license_held")
    found = docs.withColumn("__license_words", words_of(F.col(text))).withColumn("__license_hits", located(words))
    found = found.withColumn("__license_held", F.array_distinct(hits["word"]))
    found = found.withColumn("__license_places", F.array(*(_places(words, hits, p) for p in phrases)))
    found = found.withColumn("__license_scores", F.array(*(_template_score(words, hits, held, idf, key, notice) for _, key, notice in templates)))
    labelled = lambda flags, labels: F.array_compact(F.array(*(F.when(f, F.lit(x)) for f, x in zip(flags, labels))))
    base = labelled([F.size(F.col("__license_places")[i]) > 0 for i in range(len(phrases))], phrases.values())
    more = labelled([F.col("__license_scores")[i] > 0 for i in range(len(templates))], [t[0] for t in templates])
    best = F.array_max("__license_scores")
    return found.withColumn("license", F.struct(
        F.size(words).cast("long").alias("n_words"), F.flatten("__license_places").alias("places"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
        F.array_sort(F.array_union(base, more)).alias("labels"),
        F.when(best > 0, best).when(F.size(base) > 0, 1.0).otherwise(0.0).alias("score"),
    )).drop("__license_words", "__license_hits", "__license_held", "__license_places", "__license_scores")


def _idf(n_files: int, n_with: int) -> float:
    return math.log((n_files + 1) / (n_with + 1)) + 1


def run_license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Number and extent of license phrases, and license labels, for every document."""
    x = F.col("license")
    return scan_licenses(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", x["n_words"].alias("n_words"), F.size(x["places"]).cast("long").alias("n_base"),
        F.array_min(x["places"]).cast("long").alias("first_word"),
        F.array_max(x["places"]).cast("long").alias("last_word"),
        F.concat_ws(",", x["base_labels"]).alias("base_labels"), F.concat_ws(",", x["labels"]).alias("labels"),
        x["score"].alias("score"))
