"""Removal of word passages that occur more than once in a corpus.

A window is ``width`` consecutive words of one document.  Each word covered by
a window whose word sequence also starts anywhere else, in the same document
or another, is removed; all windows are judged on the input.

1. Every partition sketches how often it saw the anchor of each window (the
   smallest hash of the shorter word runs inside).  Equal windows have equal
   anchors at different places, so the merged count-min sketch never counts a
   window too low.
2. Windows that the sketch calls single are done.  The others are grouped
   exactly by their sequence, held as a 64-bit hash within a bucket chosen by the
   independent anchor hash.  Sequences repeated within a batch of documents are
   settled there and sent once, so a passage shared by a third of the corpus
   makes one entry per batch.
3. The repeated runs meet the texts again and the words go.

The sketch's width follows the corpus up to ``max_sketch_bits``; past that it
lets more single windows through to the exact grouping, which costs time and
never changes the result.

Defined cases: a null text has no words; a text shorter than the window keeps
all words; rows that repeat both doc_id and text are copies of each other and
lose the same words; other columns are ignored.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.batches import text_slices, texts_of
from signalframe.llm.hashing import MIX_A, joined, sliding_max, sliding_min, window_hashes, word_hashes

SLICE_BITS = 22
ROWS = 2
#: Bytes of text for each bucket of the exact grouping.
BUCKET_BYTES = 16 << 20
#: Bytes of text whose windows a task holds at a time.
SLICE_BYTES = 8 << 20
PACK = "bucket int, known binary, hashes binary, keys binary, starts binary, lengths binary"


class Batch:
    """Windows of a batch of documents, numbered by their first word."""

    def __init__(self, texts: list[bytes], width: int):
        span = 1 << max(0, (width // 2).bit_length() - 1)
        own = [word_hashes(t.split()) for t in texts]  # the words themselves are let go text by text
        self.sizes = np.fromiter(map(len, own), np.int64, len(own))
        self.ends = np.cumsum(self.sizes)
        hashes = np.concatenate([np.empty(0, np.uint64), *own])
        runs = window_hashes(hashes, width - span + 1)
        self.anchors = sliding_min(runs, span) if len(hashes) >= width else np.empty(0, np.uint64)
        self.windows = window_hashes(hashes, width)
        self.doc = np.repeat(np.arange(len(own)), self.sizes)
        count = len(self.windows)
        self.inside = np.arange(count) + width <= self.ends[self.doc[:count]]
        self.runs, self.span = runs, span

    def places(self) -> np.ndarray:
        """Anchor hash of each place that is the smallest of some window, ties included."""
        if not len(self.anchors):
            return self.anchors
        pad = np.zeros(self.span - 1, np.uint64)
        return self.runs[sliding_max(np.concatenate([pad, self.anchors, pad]), self.span) == self.runs]


def cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """Cell of each anchor in each row of the sketch."""
    mixed = joined(anchors, anchors)
    return [(mixed >> np.uint64(64 - bits)).astype(np.int64),
            ((mixed * MIX_A) >> np.uint64(64 - bits)).astype(np.int64) + (1 << bits)]


def repeated_cells(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """Merged count-min sketch as one bit per cell: whether its count is 2 or more."""
    own_bits = min(bits, SLICE_BITS)

    def sketch(batches):
        for batch in text_slices(batches, size=SLICE_BYTES):
            places = Batch(texts_of(batch), width).places()
            found, counts = np.unique(np.concatenate(cells(places, bits)), return_counts=True)
            part = found >> own_bits
            cuts = np.flatnonzero(np.diff(part)) + 1
            rows = [(int(p[0]), (f & ((1 << own_bits) - 1)).astype("<u4").tobytes(), (c > 1).tobytes())
                    for p, f, c in zip(np.split(part, cuts), np.split(found, cuts), np.split(counts, cuts)) if len(p)]
            yield pa.RecordBatch.from_pylist([dict(zip(("slice", "cells", "twice"), r)) for r in rows],
                                             pa.schema([("slice", pa.int32()), ("cells", pa.binary()), ("twice", pa.binary())]))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << own_bits, np.uint8)
        for found, twice in zip(group["cells"], group["twice"]):
            at = np.frombuffer(found, "<u4")  # each cell once in a sketch
            counts[at] = np.minimum(counts[at] + 1 + np.frombuffer(twice, np.uint8), 2)
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "bits": [np.packbits(counts > 1, bitorder="little").tobytes()]})

    merged = (docs.select("text").mapInArrow(sketch, "slice int, cells binary, twice binary")
              .groupBy("slice").applyInPandas(merge, "slice int, bits binary"))
    out = np.zeros(ROWS << (bits - 3), np.uint8)
    for row in merged.toArrow().to_pylist():  # as many bytes as the sketch has
        at = row["slice"] << (own_bits - 3)
        out[at:at + (1 << (own_bits - 3))] = np.frombuffer(row["bits"], np.uint8)
    return out


def runs_of(places: np.ndarray, *also: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths, as positions in ``places``, of runs of consecutive places equal in ``also``."""
    breaks = np.diff(places) != 1
    for x in also:
        breaks |= np.diff(x) != 0
    starts = np.concatenate(([0], np.flatnonzero(breaks) + 1)) if len(places) else np.empty(0, np.int64)
    return starts, np.diff(np.append(starts, len(places)))


def candidates(keys: np.ndarray, batch: Batch, sketch: np.ndarray, bits: int, buckets: int) -> list[tuple]:
    """Rows of PACK for the windows that the sketch calls repeated."""
    maybe = np.flatnonzero(batch.inside)
    for row in range(ROWS):
        cell = cells(batch.anchors[maybe], bits)[row]
        maybe = maybe[(sketch[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1]
    bucket = (batch.anchors[maybe] % np.uint64(buckets)).astype(np.int32)
    _, first, same, counts = np.unique(batch.windows[maybe], return_index=True, return_inverse=True, return_counts=True)
    offsets = np.concatenate(([0], batch.ends[:-1]))

    def packed(which: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, ...]:
        starts, lengths = runs_of(which, batch.doc[which], number)
        head = which[starts]
        return number[starts], keys[batch.doc[head]], (head - offsets[batch.doc[head]]).astype("<i4"), lengths.astype("<i4")

    rows = []
    settled = maybe[counts[same] > 1]
    if len(settled):
        _, key, start, length = packed(settled, np.zeros(len(settled), np.int32))
        rows.append((int(key[0]) % buckets, b"", b"", key.tobytes(), start.tobytes(), length.tobytes()))
    told, once = first[counts > 1], np.flatnonzero(counts[same] == 1)
    told, once = told[np.argsort(bucket[told], kind="stable")], once[np.argsort(bucket[once], kind="stable")]
    run_bucket, key, start, length = packed(maybe[once], bucket[once])
    edges = np.arange(buckets + 1)
    a, b, c = (np.searchsorted(x, edges) for x in (bucket[told], bucket[once], run_bucket))
    known, asked = batch.windows[maybe[told]], batch.windows[maybe[once]]
    for i in np.flatnonzero((np.diff(a) > 0) | (np.diff(b) > 0)).tolist():
        r = slice(c[i], c[i + 1])
        rows.append((i, known[a[i]:a[i + 1]].tobytes(), asked[b[i]:b[i + 1]].tobytes(),
                     key[r].tobytes(), start[r].tobytes(), length[r].tobytes()))
    return rows


def settle(group: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Group one bucket's windows exactly; runs of repeated ones, packed by the part of the corpus that holds them."""
    def join(name: str, kind: str, rows: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name]), kind)

    asks = group["hashes"].str.len() > 0
    done, open_ = group[~asks], group[asks]
    hashes, known = join("hashes", "<u8", open_), join("known", "<u8", group)
    _, same, counts = np.unique(np.concatenate([hashes, known, known]), return_inverse=True, return_counts=True)
    again = counts[same[:len(hashes)]] > 1
    lengths = join("lengths", "<i4", open_).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    key = np.repeat(join("keys", "<i8", open_), lengths)[again]
    start = (np.repeat(join("starts", "<i4", open_) - first, lengths) + np.arange(len(hashes)))[again]
    heads, sizes = runs_of(start, key)
    key = np.concatenate([key[heads], join("keys", "<i8", done)])
    start = np.concatenate([start[heads], join("starts", "<i4", done)]).astype("<i4")
    sizes = np.concatenate([sizes, join("lengths", "<i4", done)]).astype("<i4")
    part = key % buckets
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    return pd.DataFrame([(int(part[o[0]]), key[o].tobytes(), start[o].tobytes(), sizes[o].tobytes())
                         for o in np.split(order, cuts) if len(o)], columns=["part", "keys", "starts", "lengths"])


def cut_texts(docs: pa.Table, runs: pa.Table, width: int):
    """Each document without its repeated passages: (doc_id, kept words, words, words removed)."""
    key, start, length = (np.frombuffer(b"".join(runs.column(n).to_pylist()), k)
                          for n, k in (("keys", "<i8"), ("starts", "<i4"), ("lengths", "<i4")))
    order = np.argsort(key, kind="stable")
    key, start, length = key[order], start[order], length[order]
    own = docs.column("key").to_numpy()
    low, high = np.searchsorted(key, own), np.searchsorted(key, own, "right")
    for i, text in enumerate(docs.column("text").cast(pa.binary())):
        words = (text.as_py() or b"").split()
        total = len(words)
        if high[i] > low[i]:
            steps = np.zeros(total + 1, np.int64)
            np.add.at(steps, start[low[i]:high[i]], 1)
            np.add.at(steps, start[low[i]:high[i]] + length[low[i]:high[i]] + width - 1, -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
        yield b" ".join(words), total, total - len(words)


def remove_repeated_passages(docs: DataFrame, width: int = 35, max_sketch_bits: int = 30,
                             digest_only: bool = False) -> DataFrame:
    """doc_id, text (kept words joined by one space), n_words, n_removed and kept_sha256 of every row.

    ``digest_only`` leaves the text out.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max_sketch_bits - 1, max(SLICE_BITS, (size // 16).bit_length()))
    buckets = max(64, size // BUCKET_BYTES)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, width, bits))
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))

    def find(batches):
        kinds = [("bucket", pa.int32()), *((n, pa.binary()) for n in ("known", "hashes", "keys", "starts", "lengths"))]
        for batch in text_slices(batches, size=SLICE_BYTES):
            rows = candidates(batch.column("key").to_numpy(zero_copy_only=False), Batch(texts_of(batch), width), sketch.value, bits, buckets)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, (_, k) in enumerate(kinds)],
                                             [n for n, _ in kinds])

    runs = (keyed.select("text", "key").mapInArrow(find, PACK).groupBy("bucket")
            .applyInPandas(lambda g: settle(g, buckets), "part bigint, keys binary, starts binary, lengths binary"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(docs_part: pa.Table, runs_part: pa.Table) -> pa.Table:
        rows = list(cut_texts(docs_part, runs_part, width))
        out = {"doc_id": docs_part.column("doc_id")}
        if not digest_only:
            out["text"] = pa.array([r[0] for r in rows], pa.binary()).cast(pa.string())
        return pa.table(out | {
            "n_words": pa.array([r[1] for r in rows], pa.int64()), "n_removed": pa.array([r[2] for r in rows], pa.int64()),
            "kept_sha256": pa.array([sha256(r[0]).hexdigest() for r in rows], pa.string())})

    return (keyed.withColumn("part", F.pmod("key", F.lit(buckets))).groupBy("part").cogroup(runs.groupBy("part"))
            .applyInArrow(cut, f"doc_id {kind}, " + "text string, " * (not digest_only)
                          + "n_words bigint, n_removed bigint, kept_sha256 string"))
