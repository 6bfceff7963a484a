"""Token counts of whole documents, attributed to their sections.

Each document is encoded once and whole, so tokens are those that training will see.
The tokenizer works on bytes: its tokens, laid end to end, are the text's UTF-8 bytes,
which gives every token its span.  The spans are then joined with those of the sections.

Sections are lines; a line's end belongs to it.  A token that crosses a border counts
for the section that holds most of its bytes, and for the first of these if several
hold equally many.  So the sections' counts add up to the document's.

Null and empty texts have no tokens and no sections.  Repeated rows are counted alike,
an empty table gives an empty result, and other columns pass through unchanged.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.words import slices
from warung.sources.tables import read_table

#: How byte-level BPE vocabularies of this kind cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COUNTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_crossing", T.LongType()),
                        T.StructField("sections", T.ArrayType(T.LongType()))])
_encoders: dict[int, tuple] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base64 and its number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _encoder(ranks: dict[bytes, int]) -> tuple:
    """The encoder with the byte length of each token; built once per Python process."""
    if id(ranks) not in _encoders:
        import tiktoken

        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        _encoders[id(ranks)] = ranks, tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encoders[id(ranks)][1:]


def attribute(end: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens cross a border.

    ``end`` holds the end of each token, ``edges`` the start of each section and the
    text's end.
    """
    start = np.concatenate([[0], end[:-1]])
    first = np.searchsorted(edges, start, "right") - 1
    last = np.searchsorted(edges, end - 1, "right") - 1
    owner, most = first.copy(), np.minimum(end, edges[first + 1]) - start
    for step in range(1, int((last - first).max(initial=0)) + 1):
        at = np.flatnonzero(first + step <= last)
        section = first[at] + step
        held = np.minimum(end[at], edges[section + 1]) - edges[section]
        more = held > most[at]
        owner[at[more]], most[at[more]] = section[more], held[more]
    return np.bincount(owner, minlength=len(edges) - 1), int((first < last).sum())


def token_counts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> Column:
    """``n_tokens``, ``n_crossing`` and the tokens of each section; the vocabulary travels by broadcast."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(_COUNTS)
    def count(column: pa.Array) -> pa.Array:
        encoder, lengths = _encoder(sent.value)
        out = []
        for a, b in slices(column):
            for whole in column[a:b].to_pylist():
                if not whole:
                    out.append((0, 0, []))
                    continue
                raw = np.frombuffer(whole.encode(), np.uint8)
                edges = np.unique(np.concatenate([[0], np.flatnonzero(raw == 10) + 1, [len(raw)]]))
                tokens = np.asarray(encoder.encode_ordinary(whole), np.int64)
                sections, crossing = attribute(np.cumsum(lengths[tokens]), edges)
                out.append((len(tokens), crossing, sections))
        columns = list(zip(*out)) if out else [()] * 3
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.list_(pa.int64()))], _COUNTS.names)
    return count(F.col(text))


def run_token_counts(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines.

    ``ranks_path`` names the rank file; by default ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return docs.select("doc_id", token_counts(docs, ranks).alias("counts")).select("doc_id", "counts.*")
