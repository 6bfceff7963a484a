"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes that it is good, votes that it
is poor, or abstains.  No rule is trusted outright: expectation-maximisation over
the votes of the whole corpus estimates how often each rule is right for good and
for poor texts, and a document is kept when its posterior probability of being good
is high enough.

The corpus enters the estimation only as counts per combination of votes.  With
``R`` rules there are at most ``3 ** R`` combinations, whatever the corpus size, so
that table fits the driver.

Null and empty texts have no words: they get zero counts and fail the base rule.
Repeated rows are judged alike, an empty table gives an empty result, and other
columns pass through unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.words import SPACE, Words, covered, repeated, slices
from warung.sources.tables import read_table

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "n_lines", "n_letters", "n_upper", "n_bare", "n_shouts")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_LETTER[0xC0:] = True  # first byte of a character beyond ASCII
_NOT_COUNTED = ((np.arange(256) & 0xC0) == 0x80) | SPACE  # later bytes of a character, and white space


def _measure(column: pa.Array) -> np.ndarray:
    w = Words(column)
    raw = w.raw
    word_chars = np.diff(w.offsets) - w.bytes_per_row(_NOT_COUNTED[raw])
    bare = (np.maximum.reduceat(_LETTER[raw].view(np.uint8), w.start) == 0) if len(w.start) else np.zeros(0, bool)

    start, key = w.windows(3)
    repeat_words = w.per_row(covered(start[repeated(key, w.row[start])], 3, len(w.key)))

    # Lines begin at a text's start and after each \n; only those with a word count.
    breaks = np.flatnonzero(raw == 10)
    begin = np.union1d(w.offsets[:-1], breaks + 1)
    begin = begin[begin < len(raw)]
    end = np.minimum(np.append(begin[1:], len(raw))[:len(begin)], np.append(breaks, len(raw))[np.searchsorted(breaks, begin)])
    holds = np.searchsorted(w.start, end) > np.searchsorted(w.start, begin)
    begin, end = begin[holds], end[holds]
    row = np.searchsorted(w.offsets, begin, "right") - 1
    n_lines = np.bincount(row, minlength=w.rows)
    distinct = np.unique(np.stack([row.astype(np.uint64), w.span_keys(begin, end)]), axis=1)[0].astype(np.int64)
    return np.stack([
        w.counts(), word_chars, w.bytes_per_row(_SYMBOL[raw]), n_lines - np.bincount(distinct, minlength=w.rows),
        repeat_words, n_lines, w.bytes_per_row(_LETTER[raw]), w.bytes_per_row(_UPPER[raw]),
        w.per_row(bare), w.bytes_per_row(raw == ord("!"))], axis=1)


_STRUCT = T.StructType([T.StructField(name, T.LongType()) for name in STATS])


@F.arrow_udf(_STRUCT)
def text_stats(text: pa.Array) -> pa.Array:
    """Counts of words, symbols, repeated lines and the like for each text."""
    parts = [_measure(text[a:b]) for a, b in slices(text)]
    table = np.concatenate(parts) if parts else np.zeros((0, len(STATS)), np.int64)
    return pa.StructArray.from_arrays([pa.array(table[:, i].astype(np.int64)) for i in range(len(STATS))], list(STATS))


def rule_votes(s: Column) -> dict[str, Column]:
    """The vote of each rule (-1 poor, 0 none, 1 good), from the struct that ``text_stats`` returns.

    Most rules look for one fault and accuse or abstain; a missing value abstains.
    """
    per_word = lambda name: F.try_divide(s[name], s["n_words"])
    length = per_word("word_chars")
    symbols, repeats, bare, shouts = (per_word(x) for x in ("n_symbols", "n_repeat_words", "n_bare", "n_shouts"))
    lines = F.try_divide(s["n_dup_lines"], s["n_lines"])
    upper = F.try_divide(s["n_upper"], s["n_letters"])
    accuse = lambda fault: F.when(fault, -1).otherwise(0)
    prose = length.between(3, 10) & (symbols < 0.05) & (repeats < 0.2) & (upper < 0.2) & (bare < 0.05)
    return {
        "prose": F.when(prose, 1).otherwise(0),
        "word_length": accuse((length < 2) | (length > 14)),
        "symbols": accuse(symbols > 0.2),
        "repeated_words": accuse(repeats > 0.4),
        "repeated_lines": accuse(lines > 0.3),
        "capitals": accuse(upper > 0.5),
        "bare_symbols": accuse(bare > 0.2),
        "exclamations": accuse(shouts > 0.3),
    }


#: Rules that vote for good texts; the others only accuse.
SUPPORTING = ("prose",)

# Chances of the votes -1, 0 and 1 that the estimation starts from.
_SUPPORT = {True: (0.01, 0.29, 0.7), False: (0.05, 0.85, 0.1)}
_ACCUSE = {True: (0.01, 0.98, 0.01), False: (0.3, 0.69, 0.01)}


def estimate_rules(votes: np.ndarray, weight: np.ndarray, supporting: np.ndarray | None = None,
                   rounds: int = 500) -> tuple[float, np.ndarray]:
    """How strongly each vote speaks for good quality, learnt without labels.

    ``votes`` holds -1, 0 or 1 per rule and ``weight`` how many documents voted so.
    ``supporting`` tells the rules that can vote for a text, by default those that do.
    Expectation-maximisation estimates each rule's chance of every vote for good and
    for poor texts.  It starts from the belief that a tenth of the texts are poor, that
    rules seldom accuse a good text, and that an accusing rule abstains on most texts of
    either kind; one document's worth of that belief stays in as smoothing.  So a corpus
    without poor texts keeps its texts, and one with few of them still tells them apart.
    In the end no accusation may speak for a text, and no support against it.

    Returns the prior log-odds and, per rule, the log-odds of votes -1, 0 and 1.
    """
    outcome = np.stack([votes == v for v in (-1, 0, 1)]).astype(float)  # vote, pattern, rule
    supporting = (votes == 1).any(0) if supporting is None else supporting
    belief = {side: np.where(supporting, np.array([_SUPPORT[side]]).T, np.array([_ACCUSE[side]]).T) for side in (True, False)}
    chance, share = dict(belief), 0.9
    evidence = lambda: np.log(chance[True] / chance[False])
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + np.einsum("vpr,vr->p", outcome, evidence())
        good = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
        for side, part in ((True, weight * good), (False, weight * (1 - good))):
            seen = np.einsum("vpr,p->vr", outcome, part) + belief[side]
            chance[side] = seen / seen.sum(0)
        before, share = share, float((weight @ good + 0.9) / (weight.sum() + 1))
        if abs(share - before) < 1e-10:
            break
    found = evidence()
    found[0], found[2] = np.minimum(found[0], 0), np.maximum(found[2], 0)
    return float(np.log(share / (1 - share))), found.T


def judge_quality(docs: DataFrame, text: str = "text", stats: str = "quality_stats",
                  probability: str = "quality_probability", min_words: int = 50,
                  max_repeat_percent: int = 50, threshold: float = 0.5) -> DataFrame:
    """Add the text's counts, the posterior probability of good quality, and the verdict.

    New columns: ``stats`` (a struct), ``probability``, ``base_failed`` (under
    ``min_words`` words, or more than ``max_repeat_percent`` % of the words in
    repeated three-word runs) and ``kept``.  Columns of ``docs`` with these names
    are replaced.
    """
    votes = rule_votes(F.col("s"))
    counts = (docs.select(text_stats(F.col(text)).alias("s")).select(*(v.alias(k) for k, v in votes.items()))
              .groupBy(*votes).count().collect())
    prior, odds = estimate_rules(np.array([r[:-1] for r in counts], int).reshape(-1, len(votes)),
                                 np.array([r["count"] for r in counts], float), np.array([v in SUPPORTING for v in votes]))
    s = F.col(stats)
    total = F.lit(prior)
    for vote, (poor, neither, good) in zip(rule_votes(s).values(), odds.tolist()):
        total = total + F.when(vote == 1, good).when(vote == -1, poor).otherwise(neither)
    failed = (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"])
    return (docs.withColumn(stats, text_stats(F.col(text)))
            .withColumn(probability, 1 / (1 + F.exp(-total)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col(probability) >= threshold)))


def run_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    judged = judge_quality(read_table(spark, base, "documents").select("doc_id", "text"))
    s = F.col("quality_stats")
    return judged.select("doc_id", *(s[c].alias(c) for c in STATS[:5]), "base_failed", "kept",
                         F.col("quality_probability").alias("probability"))
