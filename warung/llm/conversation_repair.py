"""Repair of conversation structure: the cheapest edits that let user and assistant take turns.

A sound conversation is an optional system turn, then pairs of a user and an assistant
turn.  A turn can have one fault, the first that applies:

* blank: nothing but white space;
* duplicate: its role and text were seen earlier in the conversation;
* truncated: its text does not end in ``.``, ``!`` or ``?``.

Edits are K (keep), R (give it the role of user or assistant), D (delete) and I (insert
an empty turn); ``COSTS`` holds their costs.  Blank and duplicate turns must go, and a
truncated turn that stays adds to the cost.  Of equally cheap repairs the one whose
edits come first in the alphabet is taken, so results do not depend on the machine.

Turns that are alike in role and fault change the cost in the same way, so each run of
them is one step: a power of its transition in min-plus algebra, built from cached
powers of two.  The edits are then unrolled run by run.

Turns are first sorted and written as stretches, which hold at most one Arrow batch.  A
conversation that spans several stretches, up to one that holds a large share of all
turns, is still repaired as a whole: stretches are summed up on their own, and only the
costs and roles at their borders are put together.

Null roles and texts read as a space, so such a text is blank.  Null turn numbers come
first, and null ids form a conversation of their own.  Turns with equal numbers are
ordered by role and text.  An empty table gives an empty result; other columns are not
read, so their names cannot clash.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.store import settled

COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED = 1
_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 40

# States: nothing said yet, and the role that spoke last.
_AFTER = {"s": 1, "u": 2, "a": 3}
_NEXT = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
#: What it costs to end in each state: missing turns are inserted.
_END = (0, 2 * COSTS["I"], COSTS["I"], 0)

Symbol = tuple[str, str]
Vector = tuple[int, ...]


def moves(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """Edits open to a turn, in alphabetical order, with their cost and the state that follows."""
    initial, fault = symbol
    found = [("D", COSTS["D"], state)]
    if fault not in ("blank", "duplicate"):
        extra, role = TRUNCATED if fault == "truncated" else 0, _NEXT[state]
        if initial == role or (initial == "s" and state == 0):
            found.append(("K", COSTS["K"] + extra, _AFTER[initial]))
        found.append(("R", COSTS["R"] + extra, _AFTER[role]))
    return found


@lru_cache(maxsize=None)
def transition(symbol: Symbol, doublings: int) -> tuple[Vector, ...]:
    """Least cost between states over ``2 ** doublings`` turns of one kind, with insertions before each."""
    if doublings:
        half = transition(symbol, doublings - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    rows = []
    for start in range(4):
        row, state, spent = [_NEVER] * 4, start, 0
        for _ in range(4):
            for _, cost, to in moves(symbol, state):
                row[to] = min(row[to], spent + cost)
            state, spent = _AFTER[_NEXT[state]], spent + COSTS["I"]
        rows.append(tuple(row))
    return tuple(rows)


def cost_before(symbol: Symbol, count: int, after: Vector) -> Vector:
    """Least cost to the end before ``count`` equal turns, given the cost after them."""
    doublings = 0
    while count:
        if count & 1:
            after = tuple(min(map(int.__add__, row, after)) for row in transition(symbol, doublings))
        count, doublings = count >> 1, doublings + 1
    return after


def choose_edits(symbols: list[Symbol], state: int = 0, after: Vector = _END, last: bool = True) -> tuple[str, int]:
    """The edits of the cheapest repair from ``state`` on, and the state that they end in.

    ``after`` is the cost of what follows; missing turns are added at the end if this is the ``last`` stretch.
    """
    runs = [(symbol, len(list(own))) for symbol, own in groupby(symbols)]
    ends = [after]
    for symbol, count in reversed(runs[1:]):
        ends.append(cost_before(symbol, count, ends[-1]))
    edits = []
    for (symbol, count), end in zip(runs, reversed(ends)):
        costs = [end]
        for _ in range(count):
            costs.append(cost_before(symbol, 1, costs[-1]))
        for left in range(count, 0, -1):
            here, then = costs[left], costs[left - 1]
            while True:
                inserted = _AFTER[_NEXT[state]]
                options = [*moves(symbol, state), ("I", COSTS["I"], inserted)]
                edit, to = min((edit, to) for edit, cost, to in options
                               if here[state] == cost + (here if edit == "I" else then)[to])
                edits.append(edit)
                state = to
                if edit != "I":
                    break
    while last and _END[state]:
        edits.append("I")
        state = _AFTER[_NEXT[state]]
    return "".join(edits), state


def turn_key(role: str, text: str) -> bytes:
    return blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()


def faults(roles: list[str], texts: list[str], seen: list[bytes] | None = None) -> list[Symbol]:
    """Role initial and fault of each turn; ``seen`` has the keys of turns in earlier stretches."""
    own, earlier, found = set(), set(seen or ()), []
    for role, text in zip(roles, texts):
        said = text.rstrip(_SPACE)
        if not said:
            fault = "blank"
        elif (role, text) in own or (earlier and turn_key(role, text) in earlier):
            fault = "duplicate"
        else:
            fault = "" if said[-1] in ".!?" else "truncated"
        own.add((role, text))
        found.append((role[:1], fault))
    return found


def repaired_turns(roles: list[str], texts: list[str], edits: str, state: int = 0) -> list[tuple[str, str]]:
    """The turns after the edits, as pairs of role and text."""
    turns, out = iter(zip(roles, texts)), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            role = role if edit == "K" else _ROLES[_NEXT[state]]
            state = _AFTER[role[:1]]
            out.append((role, text))
    return out


_BORDER = T.StructType([
    T.StructField("seen", T.ArrayType(T.BinaryType())), T.StructField("role", T.StringType()),
    T.StructField("turn", T.LongType()), T.StructField("after", T.ArrayType(T.LongType())),
    T.StructField("last", T.BooleanType()), T.StructField("state", T.IntegerType())])
_TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
_REPAIR = T.StructType([
    *(T.StructField(n, T.LongType()) for n in ("first_turn", "last_turn", "distinct_turns", "blank", "duplicate",
                                               "truncated", "illegal", "cost")),
    T.StructField("audit", T.StringType()), T.StructField("turns", T.ArrayType(_TURN))])


def _stretches(batches):
    """Consecutive turns of one conversation within a batch become one row."""
    made = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        code = batch["id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        edges = np.append(np.flatnonzero(np.append(True, code[1:] != code[:-1])), len(code)).astype(np.int32)
        stretch = (np.asarray(batch["part"]).astype(np.int64)[edges[:-1]] << 32) + made + np.arange(len(edges) - 1)
        made += len(stretch)
        lists = [pa.ListArray.from_arrays(pa.array(edges), batch[n]) for n in ("turn", "role", "text")]
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(edges[:-1])), pa.array(stretch), *lists],
                                         names=["id", "stretch", "turn", "role", "text"])


@F.udf(T.ArrayType(T.BinaryType()), useArrow=True)
def _keys(roles, texts):
    return sorted({turn_key(*turn) for turn in zip(roles, texts)})


@F.udf(T.ArrayType(T.ArrayType(T.LongType())), useArrow=True)
def _summary(roles, texts, seen):
    """Least cost between all states over a whole stretch."""
    runs = [(symbol, len(list(own))) for symbol, own in groupby(faults(roles, texts, seen))]
    columns = []
    for to in range(4):
        after = tuple(0 if k == to else _NEVER for k in range(4))
        for symbol, count in reversed(runs):
            after = cost_before(symbol, count, after)
        columns.append(after)
    return [[min(column[start], _NEVER) for column in columns] for start in range(4)]


@F.udf(T.ArrayType(T.ArrayType(T.LongType())), useArrow=True)
def _costs_after(summaries):
    """Cost of all that follows each stretch, from the stretches of one conversation in order."""
    after, found = list(_END), []
    for summary in reversed(summaries):
        found.append(after)
        after = [min(cost + rest for cost, rest in zip(row, after)) for row in summary]
    return found[::-1]


@F.udf(T.ArrayType(T.IntegerType()), useArrow=True)
def _end_states(roles, texts, seen, after, last):
    """The state in which a stretch ends, for each state that it can begin in."""
    symbols = faults(roles, texts, seen)
    return [choose_edits(symbols, state, tuple(after), last)[1] for state in range(4)]


@F.udf(T.ArrayType(T.IntegerType()), useArrow=True)
def _start_states(ends):
    state, found = 0, []
    for own in ends:
        found.append(state)
        state = own[state]
    return found


@F.udf(_REPAIR, useArrow=True)
def _repair(turns, roles, texts, border):
    """All counts, edits and repaired turns of a stretch; counts add up over a conversation."""
    border = border or {"seen": None, "role": None, "turn": None, "after": _END, "last": True, "state": 0}
    symbols = faults(roles, texts, border["seen"])
    edits, _ = choose_edits(symbols, border["state"], tuple(border["after"]), border["last"])
    initials = [*([] if border["role"] is None else [border["role"][:1]]), *(s[0] for s in symbols)]
    numbers = {t for t in turns if t is not None}
    count = lambda fault: sum(s[1] == fault for s in symbols)
    rows = iter(symbols)
    stay = sum(next(rows)[1] == "truncated" and edit != "D" for edit in edits if edit != "I")
    return {"first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
            "distinct_turns": len(numbers - {border["turn"]}), "blank": count("blank"),
            "duplicate": count("duplicate"), "truncated": count("truncated"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": sum(COSTS[edit] for edit in edits) + TRUNCATED * stay, "audit": edits,
            "turns": [{"role": r, "text": t} for r, t in repaired_turns(roles, texts, edits, border["state"])]}


def _borders(stretches: DataFrame) -> DataFrame:
    """What each stretch of a conversation in several stretches must know of the others."""
    several = (stretches.groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
               .select(F.col("id").alias("own"), F.lit(1).alias("one")))
    parts = settled(stretches.join(several, F.col("id").eqNullSafe(F.col("own"))).drop("own", "one"), "conversations")
    in_order = lambda df, *columns: df.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("stretch", *columns))).alias("all"))

    held = parts.select("id", "stretch", F.explode(_keys("role", "text")).alias("key"))
    again = held.groupBy("id", "key").agg(F.sort_array(F.collect_set("stretch")).alias("held"))
    again = again.select(F.explode(F.expr("slice(held, 2, size(held))")).alias("stretch"), "key")
    seen = again.groupBy("stretch").agg(F.collect_list("key").alias("seen"))
    parts = settled(parts.join(seen, "stretch", "left"), "conversations")

    ends = parts.select("id", "stretch", _summary("role", "text", "seen").alias("summary"),
                        F.element_at("role", -1).alias("said"), F.element_at("turn", -1).alias("number"))
    ends = in_order(ends, "summary", "said", "number").withColumn("after", _costs_after("all.summary"))
    ends = ends.select(F.posexplode("after").alias("at", "after"), "all").select(
        F.col("all")[F.col("at")]["stretch"].alias("stretch"), "after", (F.col("at") == F.size("all") - 1).alias("last"),
        *(F.when(F.col("at") > 0, F.col("all")[F.greatest(F.col("at") - 1, F.lit(0))][n]).alias(to)
          for n, to in (("said", "before"), ("number", "number"))))
    ends = settled(ends, "conversations")

    states = parts.join(ends, "stretch").select("id", "stretch", _end_states("role", "text", "seen", "after", "last").alias("to"))
    states = in_order(states, "to").select(F.explode(F.arrays_zip(F.col("all.stretch").alias("stretch"), _start_states("all.to").alias("state"))))
    states = states.select("col.*").toDF("stretch", "state")
    border = F.struct("seen", F.col("before").alias("role"), F.col("number").alias("turn"), "after", "last", "state")
    return settled(parts.select("stretch", "seen").join(ends, "stretch").join(states, "stretch").select(
        "stretch", border.cast(_BORDER).alias("border")), "conversations")


def repair_stretches(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> DataFrame:
    """Repaired conversations in stretches: ``id``, ``stretch`` (their order), ``whole`` and the struct ``repair``.

    ``whole`` tells that a conversation has no other stretch.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn"),
                        filled(role)("role"), filled(text)("text"), F.monotonically_increasing_id().alias("tie"))
    # The last column lets many equal turns spread over several partitions.
    order = ["id", "turn", "role", "text", "tie"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie").withColumn("part", F.spark_partition_id())
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("stretch", T.LongType()),
                           T.StructField("turn", T.ArrayType(T.LongType())), T.StructField("role", T.ArrayType(T.StringType())),
                           T.StructField("text", T.ArrayType(T.StringType()))])
    stretches = settled(rows.mapInArrow(_stretches, schema), "conversations")
    return stretches.join(_borders(stretches), "stretch", "left").select(
        "id", "stretch", F.col("border").isNull().alias("whole"), _repair("turn", "role", "text", "border").alias("repair"))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: ``gaps`` in its turn numbers, faults, ``cost``, ``audit`` (its edits) and ``repaired``.

    ``repaired`` has the repaired turns as ``role:text``, one per line.  It is one value, so a
    conversation of more than 2 GB needs ``repair_stretches`` instead.
    """
    parts = repair_stretches(turns, conversation, **columns)
    said = F.array_join(F.transform("repair.turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    parts = parts.select("id", "stretch", "whole", "repair.*", F.when(F.size("repair.turns") > 0, said).alias("said"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    pieces = F.sort_array(F.collect_list(F.struct("stretch", "audit", "said")))
    split = (parts.where("not whole").groupBy("id")
             .agg(F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"),
                  *(F.sum(c).alias(c) for c in ["distinct_turns", *counts]), pieces.alias("pieces"))
             .withColumn("audit", F.array_join("pieces.audit", "")).withColumn("said", F.array_join("pieces.said", "\n")))
    columns = ["id", "first_turn", "last_turn", "distinct_turns", *counts, "audit", "said"]
    rows = parts.where("whole").select(columns).unionByName(split.select(columns))
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("distinct_turns"), F.lit(0).cast("long"))
    return rows.select(F.col("id").alias(conversation), gaps.alias("gaps"), *counts, "audit",
                       F.coalesce("said", F.lit("")).alias("repaired"))
