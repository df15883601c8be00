"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Keys of at least ``min_chars`` characters that occur in ``min_docs``
documents or more keep their lines in one document only, that with the largest
doc_id; all other lines with such a key go.

1. Every task puts the keys of its documents into two Bloom filters: one of keys
   seen, one of keys seen in a second document.  When two tasks' filters meet, bits
   set in both "seen" filters enter the second one too, so it never misses a
   key that occurs in two documents, wherever they lie.
2. Only keys that the merged second filter suspects are shuffled, as 128-bit
   hashes, to count their documents exactly and choose the one that keeps them.
3. The lines to drop meet their documents again.

The filter follows the number of lines up to ``max_filter_bits``.  Past that more
unshared lines reach the exact count, which costs time and never changes the result.

Defined cases: a null or empty text is one empty line; rows that repeat a doc_id
are one document, and so are all rows with a null doc_id, which is the smallest;
a text whose lines all go becomes empty; other columns are ignored.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from signalframe.llm.batches import text_slices, texts_of
from signalframe.llm.hashing import MIX_A
from signalframe.llm.joins import sent_if_small
from signalframe.session import materialize

HASHES = 2
#: Bits of the filter merged by one task.
SLICE_BITS = 20
#: Keys that a task holds before it hands on its filters.
HELD_KEYS = 2_000_000


def line_keys(text: bytes) -> list[bytes]:
    return [line.strip().lower() for line in text.split(b"\n")]


def long_keys(text: bytes, min_chars: int) -> set[bytes]:
    """Distinct keys of the text with at least ``min_chars`` characters."""
    return {k for k in line_keys(text) if len(k) >= min_chars and (k.isascii() or len(k.decode("utf-8", "replace")) >= min_chars)}


def digests(keys: list[bytes]) -> np.ndarray:
    """128-bit hash of each key as a row of two numbers."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def filter_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Positions of each hash in a filter of 2 ** bits bits, one column for each hash function."""
    return np.stack([hashes[:, 0] >> np.uint64(64 - bits), (hashes[:, 1] * MIX_A) >> np.uint64(64 - bits)], axis=1)


def seen_twice(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The merged filter of keys that occur in a second document, packed into bytes."""
    own_bits = min(bits, SLICE_BITS)

    def parts(hashes: np.ndarray):
        """Bits set in the two filters of one task, cut into slices."""
        found, times = np.unique(hashes, axis=0, return_counts=True)
        once = np.unique(filter_bits(found, bits))
        twice = np.unique(filter_bits(found[times > 1], bits))
        edges = np.arange((1 << (bits - own_bits)) + 1, dtype=np.uint64) << np.uint64(own_bits)
        a, b = np.searchsorted(once, edges), np.searchsorted(twice, edges)
        low = np.uint64((1 << own_bits) - 1)
        full = np.flatnonzero(np.diff(a))
        cut = lambda x, at: pa.array([(x[at[i]:at[i + 1]] & low).astype("<u4").tobytes() for i in full], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), cut(once, a), cut(twice, b)], ["slice", "once", "twice"])

    def fill(batches):
        held, count = [], 0
        for batch in text_slices(batches):
            held += [digests(list(long_keys(t, min_chars))) for t in texts_of(batch)]
            count += sum(map(len, held[-batch.num_rows:]))
            if count >= HELD_KEYS:
                yield parts(np.concatenate(held))
                held, count = [], 0
        if count:
            yield parts(np.concatenate(held))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(1 << own_bits, bool), np.zeros(1 << own_bits, bool)
        for seen, again in zip(group["once"], group["twice"]):
            at = np.frombuffer(seen, "<u4")
            twice[at[once[at]]] = True
            twice[np.frombuffer(again, "<u4")] = True
            once[at] = True
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "bits": [np.packbits(twice, bitorder="little").tobytes()]})

    merged = (docs.select("text").mapInArrow(fill, "slice int, once binary, twice binary")
              .groupBy("slice").applyInPandas(merge, "slice int, bits binary"))
    out = np.zeros(1 << (bits - 3), np.uint8)
    for row in merged.toArrow().to_pylist():  # as many bytes as the filter has
        out[row["slice"] << (own_bits - 3):(row["slice"] + 1) << (own_bits - 3)] = np.frombuffer(row["bits"], np.uint8)
    return out


def remove_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, max_filter_bits: int = 29,
                          digest_only: bool = False) -> DataFrame:
    """doc_id, text (kept lines), n_lines, n_dropped and kept_sha256 of every row.

    ``min_docs`` is 2 or more.  ``digest_only`` leaves the text out.
    """
    if min_docs < 2:
        raise ValueError("a line is repeated from two documents on")
    lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    bits = min(max_filter_bits, max(16, (4 * lines).bit_length()))
    repeated = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, min_chars, bits))

    def suspect(batches):
        for batch in text_slices(batches):
            keys = [list(long_keys(t, min_chars)) for t in texts_of(batch)]
            hashes = digests([k for row in keys for k in row])
            at = filter_bits(hashes, bits).astype(np.int64)
            hit = ((repeated.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])[hit]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array([h.tobytes() for h in hashes[hit]], pa.binary())],
                                             ["doc_id", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    suspects = materialize(docs.select("doc_id", "text").mapInArrow(suspect, f"doc_id {kind}, key binary").distinct(), "suspects")
    shared = materialize(suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
                         .where(F.col("n") >= min_docs).select("key", "keeper"), "shared-lines")
    dropped = suspects.join(sent_if_small(shared, 24), "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    by_doc = dropped.groupBy(F.col("doc_id").alias("own")).agg(F.collect_list("key").alias("keys"))
    joined = docs.select("doc_id", "text").join(by_doc, F.col("doc_id").eqNullSafe(F.col("own")), "left")

    def cut(batches):
        for batch in text_slices(batches):
            kept, total, gone = [], [], []
            for text, keys in zip(texts_of(batch), batch.column("keys").to_pylist()):
                rows = text.split(b"\n")
                total.append(len(rows))
                if keys:
                    known = set(keys)
                    rows = [r for r, k in zip(rows, line_keys(text)) if len(k) < min_chars or xxh3_128_digest(k) not in known]
                gone.append(total[-1] - len(rows))
                kept.append(b"\n".join(rows))
            columns = {"doc_id": batch.column("doc_id")}
            if not digest_only:
                columns["text"] = pa.array(kept, pa.binary()).cast(pa.string())
            columns |= {"n_lines": pa.array(total, pa.int64()), "n_dropped": pa.array(gone, pa.int64()),
                        "kept_sha256": pa.array([sha256(k).hexdigest() for k in kept], pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    return joined.select("doc_id", "text", "keys").mapInArrow(
        cut, f"doc_id {kind}, " + "text string, " * (not digest_only) + "n_lines bigint, n_dropped bigint, kept_sha256 string")
