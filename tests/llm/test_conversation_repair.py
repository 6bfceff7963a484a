"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import heapq
import random
import re

import pytest

from warung.llm import store
from warung.llm.conversation_repair import choose_edits, faults, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain_faults(rows):
    seen, out = set(), []
    for role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role[:1], fault))
    return out


def plain_repair(symbols):
    """Cheapest edits, then the first in the alphabet, by searching all of them in that order."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, said = heapq.heappop(queue)
        if at == len(symbols) and SOUND.fullmatch(said):
            return cost, edits
        # What was said matters only through its last role and whether it can still become sound.
        if (at, said[-1:]) in done:
            continue
        done.add((at, said[-1:]))
        steps = [(2, "I", at, r) for r in "ua"]
        if at < len(symbols):
            role, fault = symbols[at]
            steps.append((3, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                steps += [(more, "K", at + 1, role or "?"), *((2 + more, "R", at + 1, r) for r in "ua")]
        for more, edit, then, role in steps:
            if re.fullmatch(r"s?(ua)*u?", said + role):
                heapq.heappush(queue, (cost + more, edits + edit, then, said + role))


def random_turns(pick, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(pick.choice(roles), pick.choice(["Hi.", "Yes!", "Why?", "cut off", "", " \n", "Sure. ", "Ok."]) + pick.choice(["", "", "."]))
            for _ in range(n)]


def test_edits_match_a_full_search():
    pick = random.Random(3)
    for _ in range(3000):
        rows = random_turns(pick, pick.randint(0, 9)) * pick.choice([1, 1, 2])
        symbols = faults(*map(list, zip(*rows))) if rows else []
        assert symbols == plain_faults(rows)
        edits, _ = choose_edits(symbols)
        assert edits == plain_repair(symbols)[1]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    turns = [(r or " ", " " if t is None else t) for _, r, t in rows]
    symbols = plain_faults(turns)
    cost, edits = plain_repair(symbols)
    numbers = {n for n, _, _ in rows if n is not None}
    counts = [sum(s[1] == f for s in symbols) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts, illegal, cost, edits)


@pytest.mark.parametrize("batch", [10_000, 3])
def test_conversations_of_many_stretches(spark, monkeypatch, batch):
    pick = random.Random(5)
    talks = {i: [(pick.choice([None, *range(40)]), r or None, t or None) for r, t in random_turns(pick, pick.randint(1, 30))]
             for i in [None, *range(40)]}
    rows = [(i, *row, "own") for i, talk in talks.items() for row in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, stretch string").repartition(3)
    monkeypatch.setitem(store._WRITING, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert {i: tuple(r)[1:-1] for i, r in found.items()} == {i: expected(talk) for i, talk in talks.items()}
    for r in found.values():
        assert SOUND.fullmatch("".join(re.findall(r"^(\w)\w*:", r.repaired, re.M)))


def test_repaired_turns_and_empty_table(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 3, "assistant", "cut"), (1, 4, "user", ""), (2, 0, "system", "Be kind.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    one, two = repair_conversations(turns).orderBy("conv_id").collect()
    assert (one.gaps, one.audit, one.cost, one.repaired) == (1, "KIKKD", 6, "user:Hi.\nassistant:\nuser:Hello.\nassistant:cut")
    assert (two.audit, two.cost, two.repaired) == ("D", 3, "")
    assert repair_conversations(turns.limit(0)).count() == 0
