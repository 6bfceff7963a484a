"""Near-duplicate groups by MinHash with odd sketches.

A text is the set of its runs of ``words`` words.  Texts are linked when their sets
overlap by at least ``similarity`` (intersection over union), and a group is all that
links reach.  The search goes as follows:

1. Each text gets a MinHash sample, cut into bands, and an odd sketch: a bitmap in
   which every sample value flips one bit.  Equal samples cancel out, so the
   population count of two sketches' XOR tells precisely how similar very similar
   texts are.
2. Texts with equal sets are one from here on.
3. Texts that share a band form a bucket.  Each is compared with one pivot of its
   bucket, not with all others, so thousands of copies make thousands of pairs.
   Candidates pass the sketch estimate, then an exact comparison of the full sets.
4. Where a bucket still holds several groups, its members are described by their
   differences from the pivot.  Two texts that are not both linked to the pivot can only
   be linked if they share more than half of the differences of either.  So each text is
   indexed under the few rarest of its differences, and only texts that meet there are
   compared.  This finds all remaining links of a bucket, whatever its size, without
   pairing its members.  The index holds no lists of differences, only their number and
   a bitmap, which rule out most pairs; the lists are compared for the pairs that remain.

A pair at the limit is missed if it shares no band, or if it is a pivot's and its sketches
differ too much and no other text reveals the link.
The sketch limit is set so that the second chance is below the first: together they are
under 7 in a million at a similarity of 0.80 and under 5 in 100 million at 0.85.

A text with fewer words than a run is one run of its own length.  Null and empty texts
have no runs and no links.  A row without an id keeps a null group.  Repeated rows are
equal texts.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.components import components
from warung.llm.store import settled
from warung.llm.words import Words, mix, slices
from warung.sources.tables import read_table

BANDS, ROWS, BITS = 24, 4, 256
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
#: Rows of the table that tells which texts may be needed; each stands for 64 hash values.
SLOTS = 1 << 18


def _runs(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every distinct run of each text, in row order."""
    w = Words(column, lower=True)
    start, key = w.windows(words)
    row = w.row[start]
    for size in range(1, words):  # texts shorter than a run
        short = np.flatnonzero(w.counts() == size)
        own = np.zeros(len(short), np.uint64)
        for i in range(size):
            own = mix(own + w.key[w.first[short] + i])
        row, key = np.concatenate([row, short]), np.concatenate([key, own])
    # Sorting a bijection of (row, key) groups equal runs of a text.
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[new], key[new]


_SIGNATURE = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.ArrayType(T.LongType())),
    T.StructField("sketch", T.ArrayType(T.LongType())), T.StructField("bands", T.ArrayType(T.LongType()))])


def _sign(column: pa.Array, words: int) -> list[np.ndarray]:
    row, key = _runs(column, words)
    n = np.bincount(row, minlength=len(column))
    full = np.flatnonzero(n)
    begin = np.concatenate([[0], np.cumsum(n)])[full]
    sample = np.zeros((len(full), len(_SEEDS)), np.uint64)
    if len(full):
        for i, seed in enumerate(_SEEDS):
            sample[:, i] = np.minimum.reduceat((key ^ seed) * (seed | np.uint64(1)), begin)
    sample = mix(sample + _SEEDS)
    bits = np.zeros((len(full), BITS), bool)
    for i in range(len(_SEEDS)):
        bits[np.arange(len(full)), (sample[:, i] % np.uint64(BITS)).astype(int)] ^= True
    sketch = np.packbits(bits, axis=1).view(np.int64)
    bands = mix(sample.reshape(len(full), BANDS, ROWS).sum(2, dtype=np.uint64) + _SEEDS[:BANDS]).view(np.int64)
    keys = np.zeros((len(full), 2), np.int64)
    if len(full):
        keys[:, 0] = np.add.reduceat(mix(key), begin).view(np.int64)
        keys[:, 1] = np.add.reduceat(mix(key ^ _SEEDS[0]), begin).view(np.int64)
    out = []
    for part in (keys, sketch, bands):
        spread = np.zeros((len(column), part.shape[1]), np.int64)
        spread[full] = part
        out.append(spread)
    return [n, *out]


def signature(text: Column, words: int) -> Column:
    """Set size, set key, odd sketch and bands of each text."""
    @F.arrow_udf(_SIGNATURE)
    def sign(column: pa.Array) -> pa.Array:
        parts = [_sign(column[a:b], words) for a, b in slices(column)]
        lists = []
        for i, width in enumerate((0, 2, BITS // 64, BANDS)):
            whole = np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64)
            lists.append(pa.array(whole.astype(np.int64)) if not i else pa.ListArray.from_arrays(
                np.arange(len(column) + 1, dtype=np.int32) * width, whole.reshape(-1)))
        return pa.StructArray.from_arrays(lists, fields=[
            pa.field(f.name, pa.int64() if not i else pa.list_(pa.int64())) for i, f in enumerate(_SIGNATURE)])
    return sign(text)


def _pair_slices(left: pa.Array, right: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts on both sides together have a bounded size."""
    for a, b in slices(left):
        for c, d in slices(right[a:b]):
            yield a + c, a + d


def linked(a: Column, b: Column, words: int, percent: int) -> Column:
    """Whether the full sets of two texts overlap by at least ``percent`` %."""
    @F.arrow_udf(T.BooleanType())
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for at, to in _pair_slices(left, right):
            sets = []
            for column in (left[at:to], right[at:to]):
                row, key = _runs(column, words)
                sets.append((np.bincount(row, minlength=to - at), mix(key + mix(row.astype(np.uint64))), row))
            (n, one, row), (m, other, _) = sets
            both = np.bincount(row[np.isin(one, other)], minlength=to - at)
            out.append((100 * both >= percent * (n + m - both)) & (both > 0))
        return pa.array(np.concatenate(out) if out else np.zeros(0, bool))
    return compare(a, b)


_DIFFERENCES = T.StructType([T.StructField("n", T.LongType()), T.StructField("m", T.LongType()),
                             T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("parity", T.ArrayType(T.LongType()))])


def differences(a: Column, b: Column, words: int) -> Column:
    """Sizes ``n`` and ``m`` of the sets of two texts, and the keys that only one of them has.

    Each of these keys flips one bit of ``parity``, a bitmap of fixed size.
    """
    @F.arrow_udf(_DIFFERENCES)
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes, keys, parity = [], [], [np.zeros(0, np.int64)]
        for at, to in _pair_slices(left, right):
            (row, key), (other, more) = _runs(left[at:to], words), _runs(right[at:to], words)
            sizes.append([np.bincount(r, minlength=to - at) for r in (row, other)])
            row, key = np.concatenate([row, other]), np.concatenate([key, more])
            order = np.lexsort((key, row))
            row, key = row[order], key[order]
            same = np.append((row[1:] == row[:-1]) & (key[1:] == key[:-1]), False)
            alone = ~(same | np.append(False, same[:-1]))[:len(row)]
            offsets = np.append(0, np.cumsum(np.bincount(row[alone], minlength=to - at))).astype(np.int32)
            keys.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(key[alone].view(np.int64))))
            flips = np.bincount(row[alone] * BITS + (key[alone] % np.uint64(BITS)).astype(np.int64), minlength=(to - at) * BITS)
            parity.append(np.packbits((flips & 1).astype(bool)).view(np.int64))
        n, m = np.concatenate(sizes, axis=1) if sizes else np.zeros((2, 0), np.int64)
        bitmaps = pa.ListArray.from_arrays(np.arange(len(left) + 1, dtype=np.int32) * (BITS // 64), np.concatenate(parity))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(m), pa.concat_arrays(keys) if keys else pa.array([], pa.list_(pa.int64())), bitmaps],
                                          _DIFFERENCES.names)
    return compare(a, b)


def _apart(a: Column, b: Column) -> Column:
    """Number of bits in which two sketches differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITS // 64)), F.lit(0))


def _flipped(a: Column, b: Column) -> Column:
    """Number of bits in which two parity structs differ: at most the number of differences between the texts."""
    return sum((F.bit_count(a[f"p{i}"].bitwiseXOR(b[f"p{i}"])) for i in range(BITS // 64)), F.lit(0))


def _band_loss(similarity: float) -> float:
    """Chance that two texts of this similarity share no band."""
    return (1 - similarity ** ROWS) ** BANDS


def _allowed(similarity: float) -> int:
    """Differing bits up to which a pair is compared in full.

    A pair of this similarity has more of them with a smaller chance than that of sharing no band.
    """
    n = len(_SEEDS)
    unequal = [math.comb(n, k) * (1 - similarity) ** k * similarity ** (n - k) for k in range(n + 1)]
    differing = np.zeros(BITS + 1)
    bits = np.arange(BITS + 1)
    chance = (bits == 0).astype(float)  # of each number of differing bits after some flips
    for share in unequal:
        differing += share * chance
        for _ in range(2):  # each unequal sample value flips a bit of either sketch
            up, down = chance * (BITS - bits) / BITS, chance * bits / BITS
            chance = np.append(0, up[:-1]) + np.append(down[1:], 0)
    beyond = np.append(np.cumsum(differing[::-1])[::-1][1:], 0)
    return int(np.argmax(beyond < _band_loss(similarity)))


def maybe_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is in ``ids``, and a few others whose hash is the same.

    Only a small table of hash values goes to all tasks, so the other texts are never shuffled.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(SLOTS * 64))
    slot, bit = F.floor(place / 64).alias("slot"), (place % 64).cast("int").alias("bit")
    seen = ids.select(slot, bit).groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("seen"))
    return (texts.select("*", slot, bit).join(F.broadcast(seen), "slot")
            .where(F.expr("shiftrightunsigned(seen, bit) & 1 = 1")).drop("slot", "bit", "seen"))


def with_texts(pairs: DataFrame, texts: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with both texts, ``own`` and ``other``; only the texts that occur in a pair are shuffled."""
    needed = pairs.select(F.col(a).alias("id")).unionByName(pairs.select(F.col(b).alias("id")))
    needed = settled(needed.distinct(), "near-duplicates")
    some = settled(maybe_among(texts, needed).join(needed, "id", "left_semi"), "near-duplicates")
    return (pairs.join(some.select(F.col("id").alias(a), F.col("text").alias("own")), a)
            .join(some.select(F.col("id").alias(b), F.col("text").alias("other")), b))


def meeting_rows(told: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Rows ``pivot``, ``key``, ``side`` under which linked texts meet, at least one of them not near the pivot.

    The second table holds only texts that are not near.  ``shared`` lists a text's
    differences from the rarest on.  Two texts that share s of them have their first common
    one before the last s - 1 of either, so the least possible s tells how many to index.
    A row has the same size however many differences its text has: ``left`` counts those
    from this one on.
    """
    def rows(texts: DataFrame, skip: Column) -> DataFrame:
        first = F.greatest(F.size("shared") - F.greatest(skip, F.lit(0)), F.lit(0)).cast("int")
        keys = texts.select("*", F.size("shared").alias("all"), F.posexplode(F.slice("shared", F.lit(1), first)).alias("at", "key"))
        return keys.select("pivot", "key", F.struct(
            "id", "component", "n", "apart", (F.col("all") - F.col("at")).alias("left"),
            F.struct(*(F.col("parity")[i].alias(f"p{i}") for i in range(BITS // 64))).alias("parity")).alias("side"))

    whole, rest = 100 + percent, 100 - percent
    beside_far = F.floor((whole * F.col("apart") + rest * (F.col("m") - F.col("n"))) / (2 * whole))
    beside_any = F.ceil((whole * F.col("apart") - rest * (F.col("m") + F.col("n"))) / (2 * whole)) - 1
    return rows(told, beside_far), rows(told.where("not near"), beside_any)


def links_beyond_pivots(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All links ``a``, ``b`` between different components within a bucket.

    ``members`` has ``id``, ``bucket`` and ``component``.  With D differences between two
    texts whose sets have n and m runs, they are linked if ``(100 + percent) * D`` is at
    most ``(100 - percent) * (n + m)``; and D is what they differ from the pivot, less
    twice the differences that they share.
    """
    split = (members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket", "pivot"))
    pairs = settled(members.join(split, "bucket").where("id <> pivot").select("pivot", "id", "component").distinct(), "near-duplicates")
    told = settled(with_texts(pairs, texts, "id", "pivot").select("pivot", "id", "component", differences(F.col("own"), F.col("other"), words).alias("d"))
                   .select("pivot", "id", "component", "d.*", F.size("d.keys").alias("apart")), "near-duplicates")
    within = lambda apart, sizes: (100 + percent) * apart <= (100 - percent) * sizes
    told = told.withColumn("near", within(F.col("apart"), F.col("n") + F.col("m")))

    # Differences that only one component has cannot link it to another.
    single = told.select("pivot", "id", "component", F.explode("keys").alias("key"))
    common = (single.groupBy("pivot", "key").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").select("pivot", "key", "times"))
    shared = single.join(common, ["pivot", "key"]).groupBy("pivot", "id").agg(
        F.sort_array(F.collect_list(F.struct("times", "key")))["key"].alias("shared"))
    told = settled(told.drop("keys").join(shared, ["pivot", "id"], "left").withColumn(
        "shared", F.coalesce("shared", F.array().cast("array<bigint>"))), "near-duplicates")

    index, probes = meeting_rows(told, percent)
    a, b, sizes = F.col("a"), F.col("b"), F.col("a.n") + F.col("b.n")
    # Two lower bounds of the differences between a and b leave few pairs to look at in full.
    met = settled(index.withColumnRenamed("side", "a").join(probes.withColumnRenamed("side", "b"), ["pivot", "key"])
                  .where((a["component"] != b["component"]) & within(_flipped(a["parity"], b["parity"]), sizes)
                         & within(a["apart"] + b["apart"] - 2 * F.least(a["left"], b["left"]), sizes))
                  .select("pivot", F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct(), "near-duplicates")
    side = lambda name: told.select("pivot", F.col("id").alias(name), F.struct("n", "apart", "shared").alias(f"of_{name}"))
    apart = F.col("of_a.apart") + F.col("of_b.apart") - 2 * F.size(F.array_intersect("of_a.shared", "of_b.shared"))
    found = met.join(side("a"), ["pivot", "a"]).join(side("b"), ["pivot", "b"]).where(within(apart, F.col("of_a.n") + F.col("of_b.n")))
    direct = told.where("near").select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    return settled(found.select("a", "b").unionByName(direct).distinct(), "near-duplicates")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the group, per row of ``docs``.

    ``percent`` is the similarity from which texts are linked.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = settled(texts.select("id", signature(F.col("text"), words).alias("s")).select("id", "s.*"), "near-duplicates")
    some = signed.where("n_shingles > 0 and id is not null")
    first = settled(some.groupBy("set_key").agg(F.min_by(F.struct("id", "sketch", "bands"), "id").alias("r"))
                    .select("set_key", "r.*"), "near-duplicates")

    # Every text has a row per band, so these hold ids alone; sketches join the few pairs.
    members = first.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where("n > 1")
    limit = _allowed(percent / 100)

    members = settled(members.join(shared, "bucket"), "near-duplicates")
    pairs = members.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    near = settled(pairs.join(first.select(F.col("id").alias("a"), F.col("sketch").alias("of_a")), "a")
                   .join(first.select(F.col("id").alias("b"), F.col("sketch").alias("of_b")), "b")
                   .where(_apart(F.col("of_a"), F.col("of_b")) <= limit).select("a", "b"), "near-duplicates")
    links = settled(with_texts(near, texts, "a", "b").where(linked(F.col("own"), F.col("other"), words, percent)).select("a", "b"), "near-duplicates")
    groups = components(links)
    grouped = members.where("n > 2").select("id", "bucket").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = links_beyond_pivots(grouped, texts, words, percent)
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    named = first.select("set_key", F.col("id").alias("first_id"))
    return (signed.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(named, "set_key", "left")
            .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "first_id", "id").alias("component_id")))


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-duplicates of every document, with runs of three words and a similarity of 0.85."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return near_duplicates(docs, words=3, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
