"""Ranked search of a whole corpus by the words of many queries at once.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.  A document's score for a query is the sum, over the query's distinct
terms, of the term's weight times an impact that grows with the term's count in
the document and shrinks with the document's length.  All of it is integer
arithmetic, so results are the same everywhere.

1. One pass counts documents, terms, and the documents that hold each query term.
2. In the second pass every document folds the impacts of all its terms into a
   sketch: terms share ``width`` cells by hash, and a cell keeps its largest impact.
   A query reads the cells of its terms for all documents of a slice in one matrix
   product.  Cells are never too low, so neither is this bound.
3. Documents are scored exactly in descending order of their bound, until the bound
   falls below the lowest score that is still among the task's best.
4. The best of every task are ranked together.

Queries are taken in blocks of ``block`` rows, each sent to all tasks and matched in a
pass of its own, so their number has no limit.

Defined cases: a null text, document or query, has no terms; queries without terms and
documents with score 0 give no rows; queries that repeat an item_id are one query
with the terms of all its rows; rows that repeat a doc_id are ranked as documents of their
own; a null doc_id comes first among equal scores; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.batches import text_slices, texts_of
from signalframe.llm.hashing import word_hashes
from signalframe.session import materialize

#: Bytes of a text as term characters in lower case, all others as spaces.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Most documents whose sketches are held at a time, and most of their counts of query terms.
SLICE_DOCS = 1000
SLICE_COUNTS = 16_000_000
#: Documents scored exactly between two looks at the threshold.
STEP = 32


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def length_norm(length, documents: int, terms: int):
    return 10 + (90 * length * documents) // terms


def impact(count, norm):
    """What ``count`` occurrences add for each unit of the term's weight."""
    return (1_000_000_000 * count) // (1000 * count + 8 * norm)


def term_weight(documents: int, holders: int) -> int:
    return floor(1000 * log((2 * documents + 2) / (2 * holders + 1)))


def corpus_counts(docs: DataFrame, vocabulary: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all their terms, and the documents that hold each word of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        holders, documents, total = Counter(), 0, 0
        for batch in text_slices(batches):
            for text in texts_of(batch):
                words = terms_of(text)
                documents += bool(words)
                total += len(words)
                holders.update(known.value.intersection(words))
        yield pa.RecordBatch.from_arrays([pa.array([None, *holders], pa.binary()), pa.array([documents, *holders.values()], pa.int64()),
                                          pa.array([total] + [0] * len(holders), pa.int64())], ["term", "documents", "total"])

    rows = (docs.select("text").mapInArrow(count, "term binary, documents bigint, total bigint")
            .groupBy("term").agg(F.sum("documents"), F.sum("total")).collect())  # a row for each word of the vocabulary
    found = {None if t is None else bytes(t): (n, total) for t, n, total in rows}
    documents, total = found.pop(None, (0, 0))
    return documents, total, {t: n for t, (n, _) in found.items()}


class Queries:
    """The terms of a block of queries with their weights, ready for matching."""

    def __init__(self, words: list[set[bytes]], weights: dict[bytes, int], width: int):
        self.number = {t: i for i, t in enumerate(weights)}
        self.weights = np.fromiter(weights.values(), np.int64, len(weights))
        self.terms = [np.array(sorted(self.number[t] for t in own if t in self.number), np.int64) for own in words]
        cells = (word_hashes(list(weights)) % np.uint64(width)).astype(np.int64)
        self.cells = np.zeros((width, len(words)), np.float32)
        for i, own in enumerate(self.terms):
            np.add.at(self.cells[:, i], cells[own], self.weights[own])


class Best:
    """The ``k`` best documents of each query that a task has met."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found: list[list[tuple[int, tuple]]] = [[] for _ in range(queries)]  # (-score, order of the document)

    def threshold(self, query: int) -> int:
        found = self.found[query]
        return -found[-1][0] if len(found) == self.k else 1

    def add(self, query: int, scores: np.ndarray, keys: list[tuple]) -> None:
        new = [(-int(s), key) for s, key in zip(scores, keys) if s >= self.threshold(query)]
        if new:
            self.found[query] = sorted(self.found[query] + new)[:self.k]


def match(queries: Queries, texts: list[bytes], keys: list[tuple], best: Best, documents: int, total: int) -> None:
    """Meet a slice of documents: bound all of them, score those that may be among the best."""
    width = len(queries.cells)
    words = [terms_of(t) for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    norms = length_norm(lengths, documents, total)
    row = np.repeat(np.arange(len(words)), lengths)
    # equal words have equal hashes, so counting hashes never counts a term too low
    hashes = word_hashes([w for own in words for w in own])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(hashes) != 0)))) if len(row) else np.empty(0, np.int64)
    counts = np.diff(np.append(starts, len(row)))
    sketch = np.zeros((len(words), width), np.float32)
    np.maximum.at(sketch, (row[starts], (hashes[starts] % np.uint64(width)).astype(np.int64)), impact(counts, norms[row[starts]]).astype(np.float32))
    # float32 sums may fall short of the exact ones by far less than this
    bounds = (sketch @ queries.cells).T * np.float32(1.0001) + 1
    held = np.zeros((len(words), len(queries.weights)), np.int32)
    for i, own in enumerate(words):
        counted = Counter(filter(queries.number.__contains__, own))
        held[i, [queries.number[t] for t in counted]] = list(counted.values())
    for query, terms in enumerate(queries.terms):
        if not len(terms):
            continue
        may = np.flatnonzero(bounds[query] >= best.threshold(query))
        may = may[np.argsort(-bounds[query][may], kind="stable")]
        for at in range(0, len(may), STEP):
            if bounds[query][may[at]] < best.threshold(query):
                break
            some = may[at:at + STEP]
            scores = (impact(held[np.ix_(some, terms)].astype(np.int64), norms[some, None]) * queries.weights[terms]).sum(axis=1)
            best.add(query, scores, [keys[i] for i in some])


def search(docs: DataFrame, items: DataFrame, k: int = 10, width: int = 1024, block: int = 500) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each row of ``items`` (item_id, text)."""
    kinds = {n: t.schema[n].dataType.simpleString() for t, n in ((items, "item_id"), (docs, "doc_id"))}
    item_kind, doc_kind = kinds["item_id"], kinds["doc_id"]
    numbered = materialize(items.groupBy("item_id").agg(F.collect_list("text").alias("texts")).select(
        (F.row_number().over(Window.orderBy("item_id")) - 1).alias("number"), "item_id", "texts"), "queries")
    found = None
    for first in range(0, max(1, numbered.count()), block):
        rows = numbered.where(F.col("number").between(first, first + block - 1)).orderBy("number").collect()
        words = [{t for text in r["texts"] for t in terms_of(text.encode())} for r in rows]
        documents, total, holders = corpus_counts(docs, set().union(*words))
        weights = {t: term_weight(documents, n) for t, n in sorted(holders.items())}
        shared = docs.sparkSession.sparkContext.broadcast(Queries(words, weights, width))

        def run(batches, shared=shared, first=first, documents=documents, total=total):
            queries = shared.value
            best = Best(len(queries.terms), k)
            step = max(1, min(SLICE_DOCS, SLICE_COUNTS // max(1, len(queries.weights))))
            for batch in text_slices(batches):
                for at in range(0, batch.num_rows, step):
                    part = batch.slice(at, step)
                    keys = [(d is not None, d) for d in part.column("doc_id").to_pylist()]
                    if total:
                        match(queries, texts_of(part), keys, best, documents, total)
            flat = [(first + i, key[1], -score) for i, own in enumerate(best.found) for score, key in own]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in flat], pa.int32()), pa.array([r[1] for r in flat], batch_kind),
                                              pa.array([r[2] for r in flat], pa.int64())], ["number", "doc_id", "score"])

        batch_kind = pa.int64() if doc_kind == "bigint" else pa.int32() if doc_kind == "int" else pa.string()
        part = materialize(docs.select("doc_id", "text").mapInArrow(run, f"number int, doc_id {doc_kind}, score bigint"), "found")
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.join(numbered.select("number", "item_id"), "number").select(
        F.col("item_id").cast(item_kind).alias("item_id"), F.col("rank").cast("int").alias("rank"), "doc_id", "score")
