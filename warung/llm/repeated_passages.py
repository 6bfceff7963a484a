"""Removal of passages that repeat text of earlier documents.

A passage counts as repeated when at least ``length`` consecutive words also stand,
word for word, in a document with a smaller id.  The search uses fixed-block anchors:

1. Every document is cut into non-overlapping blocks of half that length.  A repeated
   passage always holds one whole block of the document that it repeats.
2. Every run of that many words, at any position, probes the blocks.
3. Around each hit, all runs of ``length`` words are compared between documents by a
   64-bit key, which extends the hits to the whole repeated passage.

Both comparisons deal their keys over many small buckets.  Keys and positions travel
as packed arrays, a few bytes per word.  A key that stands in many documents is sent
once by each slice of documents, which settles the rest of its occurrences itself, so
a passage that a third of all documents share does not fill one task.

Ids are integers.  A row without an id is neither changed nor a source of removals;
rows with the same id are copies of one document.  Null and empty texts have no words.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.store import settled
from warung.llm.words import Words, covered, slices
from warung.sources.tables import read_table

LENGTH = 13
#: Text whose keys one bucket holds on average.
BUCKET_BYTES = 16_000_000
_ALIGNED = np.uint64(1 << 31)
_FIELDS = [("bucket", pa.int32()), ("found", pa.bool_()), ("keys", pa.binary()), ("at", pa.binary()),
           ("ids", pa.binary()), ("counts", pa.binary())]
_DEALT = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("found", T.BooleanType())]
                      + [T.StructField(n, T.BinaryType()) for n in ("keys", "at", "ids", "counts")])
_HITS = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.BinaryType())])


def pack(values: np.ndarray, kind: str) -> bytes:
    """Bytes of an array, all first bytes first: small numbers leave runs of zeros that compress away."""
    own = np.ascontiguousarray(values.astype(kind))
    return own.view(np.uint8).reshape(len(own), own.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _rows(bucket: np.ndarray, keys: np.ndarray, kind: str, at: np.ndarray, ids: np.ndarray, found: bool) -> Iterator[tuple]:
    """One row per bucket, with positions in order and the run of words that each document has."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        own = order[a:b]
        first = np.flatnonzero(np.append(True, ids[own][1:] != ids[own][:-1]))
        step = np.diff(at[own], prepend=0)
        step[first] = at[own][first]
        yield (int(bucket[own[0]]), found, pack(keys[own], kind), pack(step, "<u4"), pack(ids[own][first], "<i8"),
               pack(np.diff(first, append=b - a), "<u4"))


def _positions(at: bytes, ids: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Document id and word position of each entry of a dealt row."""
    ids, counts, step = unpack(ids, "<i8"), unpack(counts, "<u4").astype(int), unpack(at, "<u4").astype(np.int64)
    sums = np.cumsum(step)
    first = np.cumsum(counts) - counts
    return np.repeat(ids, counts), (sums - np.repeat(sums[first] - step[first], counts)).astype(np.uint32)


def _by_id(ids: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(ids, kind="stable")
    edges = np.flatnonzero(np.append(True, ids[order][1:] != ids[order][:-1])) if len(ids) else np.zeros(0, int)
    for a, b in zip(edges, np.append(edges[1:], len(ids))):
        yield int(ids[order[a]]), pack(np.sort(at[order[a:b]]), "<u4")


def _first_of_key(key: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key and ``then``, and for each place in that order where its key begins."""
    order = np.lexsort((then, key))
    new = np.append(True, key[order][1:] != key[order][:-1])[:len(key)]
    return order, np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))


def _deal_blocks(block: int, buckets: int):
    """Keys of all runs of ``block`` words; those at a multiple of ``block`` are the index."""
    def run(batches):
        for batch in batches:
            for a, b in slices(batch["text"]):
                w = Words(batch["text"][a:b])
                start, key = w.windows(block)
                row = w.row[start]
                at = start - w.first[row]
                ids = np.asarray(batch["id"][a:b])[row]
                order, first = _first_of_key(key, np.arange(len(key)))
                size = np.bincount(first, minlength=len(key))[first]
                aligned = np.zeros(len(key), bool)
                np.logical_or.at(aligned, first, (at % block == 0)[order])
                send = order[first == np.arange(len(key))]
                # Runs that repeat within this slice are hits already; one of them tells the others.
                known = np.sort(order[size > 1])
                bucket = lambda own: ((key[own] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                flag = np.zeros(len(key), np.uint64)
                flag[order] = np.where(aligned[first], _ALIGNED, np.uint64(0))
                send = np.sort(send)
                tail = (key & np.uint64(0xFFFFFF)) | flag
                rows = [*_rows(bucket(send), tail[send], "<u4", at[send], ids[send], False),
                        *_rows(bucket(known[:1]).repeat(len(known)), tail[known] * np.uint64(0), "<u4", at[known], ids[known], True)]
                yield _batch(rows, _FIELDS)
    return run


def _deal_windows(length: int, block: int, buckets: int):
    """Keys of the runs of ``length`` words that hold a hit."""
    def run(batches):
        for batch in batches:
            for a, b in slices(batch["text"]):
                w = Words(batch["text"][a:b])
                hit = np.zeros(len(w.key) + 1, bool)
                for i, parts in enumerate(batch["hits"][a:b].to_pylist()):
                    for part in parts:
                        own = unpack(part, "<u4").astype(np.int64) + w.first[i]
                        hit[own[own < w.first[i + 1]]] = True
                start, key = w.windows(length)
                sums = np.concatenate([[0], np.cumsum(hit)])
                near = sums[start + length - block + 1] > sums[start]
                start, key = start[near], key[near]
                row = w.row[start]
                at, ids = start - w.first[row], np.asarray(batch["id"][a:b])[row]
                order, first = _first_of_key(key, ids)
                late = np.zeros(len(key), bool)
                late[order] = ids[order] > ids[order[first]]
                bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                early, late = np.flatnonzero(~late), np.flatnonzero(late)
                rows = [*_rows(bucket[early], key[early], "<u8", at[early], ids[early], False),
                        *_rows(bucket[late[:1]].repeat(len(late)), key[late] * np.uint64(0), "<u8", at[late], ids[late], True)]
                yield _batch(rows, _FIELDS)
    return run


def _batch(rows: list[tuple], fields) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _on_block(key: np.ndarray) -> np.ndarray:
    """Which entries share their key with another one, at least one of them at a block."""
    aligned, key = key >= _ALIGNED, key & np.uint32(0xFFFFFF)
    block, several = np.zeros((2, 1 << 24), bool)
    block[key[aligned]] = True
    ordered = np.sort(key)
    several[ordered[1:][ordered[1:] == ordered[:-1]]] = True
    block &= several
    return block[key]


def _later(key: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have the key of a document with a smaller id."""
    order, first = _first_of_key(key, ids)
    hit = np.zeros(len(key), bool)
    hit[order] = ids[order] > ids[order[first]]
    return hit


def _meet(kind: str):
    """Within one bucket, find the runs that also stand in another (earlier) document.

    Keys are compared as a whole; positions, which take more memory, are unpacked row by row.
    """
    def run(table: pa.Table) -> pa.Table:
        def rows() -> Iterator[list]:
            for batch in table.select(["found", "keys", "at", "ids", "counts"]).to_batches():
                for row in zip(*batch.columns):
                    yield [value.as_py() for value in row]

        key = np.concatenate([np.zeros(0, kind), *(unpack(keys, kind) for found, keys, *_ in rows() if not found)])
        if kind == "<u4":
            hit = _on_block(key)
        else:
            hit = _later(key, np.concatenate([np.zeros(0, np.int64), *(_positions(*where)[0] for found, _, *where in rows() if not found)]))
        out, done = [], 0
        for found, _, *where in rows():
            ids, at = _positions(*where)
            if not found:
                own = hit[done:done + len(ids)]
                done += len(ids)
                ids, at = ids[own], at[own]
            out += _by_id(ids, at)
        batch = _batch(out, [("id", pa.int64()), ("at", pa.binary())])
        return pa.Table.from_batches([batch])
    return run


def _found(dealt: DataFrame, kind: str) -> DataFrame:
    """Word positions found in each document, as a list of packed arrays."""
    hits = settled(dealt.groupBy("bucket").applyInArrow(_meet(kind), _HITS), "repeated-passages")
    return hits.groupBy("id").agg(F.collect_list("at").alias("hits"))


def repeated_runs(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``hits``: where runs of ``length`` words begin that also stand in an earlier document."""
    block = (length + 1) // 2
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(32, math.ceil(size / BUCKET_BYTES))
    anchors = _found(texts.mapInArrow(_deal_blocks(block, buckets), _DEALT), "<u4")
    near = texts.join(anchors, "id").select("id", "text", "hits")
    return _found(near.mapInArrow(_deal_windows(length, block, buckets), _DEALT), "<u8")


_KEPT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                      T.StructField("text", T.StringType()), T.StructField("words_sha256", T.StringType())])


def without_runs(text: Column, hits: Column, length: int = LENGTH) -> Column:
    """Each text without the words of its repeated runs.

    Fields: ``n_words``, ``n_removed``, ``text`` (white space between kept words stays
    as it was) and ``words_sha256`` (of the kept words joined by single spaces).
    """
    @F.arrow_udf(_KEPT)
    def cut(column: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for a, b in slices(column):
            w = Words(column[a:b])
            starts = [unpack(part, "<u4").astype(np.int64) + w.first[i]
                      for i, parts in enumerate(found[a:b].to_pylist()) for part in parts or ()]
            gone = covered(np.concatenate(starts), length, len(w.key)) if starts else np.zeros(len(w.key), bool)
            removed, raw = w.per_row(gone), w.raw
            for i, whole in enumerate(column[a:b].to_pylist()):
                own = slice(w.first[i], w.first[i + 1])
                begin, end, kept = w.start[own], w.end[own], np.flatnonzero(~gone[own])
                joined = b" ".join([raw[begin[k]:end[k]].tobytes() for k in kept]) if removed[i] else b" ".join((whole or "").encode().split())
                if removed[i]:
                    after = np.append(begin[1:], w.offsets[i + 1])
                    whole = b"".join([raw[begin[k]:after[k]].tobytes() for k in kept]).decode()
                out.append((len(begin), int(removed[i]), whole, hashlib.sha256(joined).hexdigest()))
        columns = list(zip(*out)) if out else [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _KEPT.names)
    return cut(text, hits)


def remove_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text",
                   result: str = "kept") -> DataFrame:
    """``docs`` with a struct ``result``, see ``without_runs``.  Windows are judged on the texts as they come in."""
    runs = repeated_runs(docs, length, doc_id, text).select(F.col("id").alias("__run_id"), F.col("hits").alias("__runs"))
    joined = docs.join(runs, docs[doc_id].cast("long") == runs["__run_id"], "left")
    return joined.withColumn(result, without_runs(F.col(text), F.col("__runs"), length)).drop("__run_id", "__runs")


def run_repeat_removal(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    kept = F.col("kept")
    return remove_repeats(docs).select("doc_id", kept["n_words"].alias("n_words"), kept["n_removed"].alias("n_removed"),
                                       kept["words_sha256"].alias("kept_sha256"))
