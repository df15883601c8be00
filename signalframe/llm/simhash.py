"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles.  Fingerprints that differ in at most ``max_distance`` bits are
linked, and linked documents form groups.

Links are found by the generalised pigeonhole principle: the 64 bits are cut
into parts, correlated bits together, and part ``i`` gets a threshold ``t_i``
with ``sum(t_i) = max_distance - parts + 1``.  Two fingerprints within
``max_distance`` are then within ``t_i`` on at least one part.  A dynamic
program picks the thresholds, -1 (skip the part) included, that make the
fewest estimated probes and candidates; every candidate is verified.  The
estimates come from a bounded sample and steer cost only, never the result.

Equal fingerprints are collapsed before any search, so exact copies cost
nothing, and a bucket of many near copies is reduced to a star of links
instead of all its pairs.

Defined cases: a null text counts as empty; a text without words has
fingerprint zero and is linked like any other; a text shorter than a shingle is
one shingle; repeated rows get equal results; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from signalframe.llm.graph import components
from signalframe.session import materialize

SEED = 42
BLOCK = 8192


def simhash(text: bytes, shingle: int) -> int:
    """Bitwise majority of the shingles' hashes, a tie giving 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        octets = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's bits are kept in a signed bigint."""
    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            prints = np.fromiter((simhash(t or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the 64 bit positions into equal parts, each grown from a bit by its most correlated ones."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits ** 2).sum(axis=0)) + 1e-9
    like = np.abs(bits.T @ bits) / np.outer(spread, spread)
    free, out = list(range(64)), []
    for left in range(parts, 0, -1):
        size, part = len(free) // left, [free.pop(0)]
        while len(part) < size:
            best = max(free, key=lambda b: (like[b, part].sum(), -b))
            free.remove(best)
            part.append(best)
        out.append(sorted(part))
    return out


def cleared(values: np.ndarray, bits: list[int], most: int) -> list[np.ndarray]:
    """For each way to clear up to ``most`` of the given bits that are set: (rows, values after)."""
    out, layer = [(np.arange(len(values)), values)], [(np.arange(len(values)), values, 0)]
    for _ in range(most):
        grown = []
        for rows, now, first in layer:
            for at in range(first, len(bits)):
                bit = np.uint64(1 << bits[at])
                on = (now & bit) != 0
                grown.append((rows[on], now[on] ^ bit, at + 1))
        layer = grown
        out += [(rows, now) for rows, now, _ in grown]
    return out


def allocate(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """The (bits, threshold) of each part to probe, cheapest by estimate for ``total`` fingerprints."""
    scale = max(1.0, total / max(1, len(sample)))
    best = (float("inf"), [])
    for count in range(2, max_distance + 2):
        parts = correlated_parts(sample, count)
        budget = max_distance - count + 1
        # plans[spent] = (estimated cost, thresholds so far); thresholds are -1, 0, 1 or 2
        plans = {0: (0.0, [])}
        for part in parts:
            mask = np.uint64(sum(1 << b for b in part))
            costs = {-1: 0.0}
            for threshold in range(0, min(2, max_distance) + 1):
                keys = np.concatenate([v for _, v in cleared(sample & mask, part, threshold)])
                _, sizes = np.unique(keys, return_counts=True)
                pairs = (sizes.astype(np.float64) * (sizes - 1)).sum() / 2
                costs[threshold] = len(keys) * scale + pairs * scale ** 2 / 50
            grown = {}
            for spent, (cost, chosen) in plans.items():
                for threshold, more in costs.items():
                    option = (cost + more, [*chosen, threshold])
                    grown[spent + threshold] = min(grown.get(spent + threshold, option), option)
            plans = grown
        if budget in plans and plans[budget][0] < best[0]:
            best = (plans[budget][0], [(p, t) for p, t in zip(parts, plans[budget][1]) if t >= 0])
    return best[1]


def star(prints: np.ndarray, max_distance: int) -> tuple[list, list]:
    """Links that connect a bucket as all its pairs within the distance would.

    Each fingerprint reached is compared with those not reached yet, so a
    dense bucket is done after a few passes.
    """
    rest, left, right = prints, [], []
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= max_distance
            if near.any():
                found = rest[near].tolist()
                rest = rest[~near]
                left += [root] * len(found)
                right += found
                reached += [np.uint64(x) for x in found]
    return left, right


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_distance: int, small: int = 8) -> np.ndarray:
    """Verified links within runs of equal keys, two columns."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    size_of = np.repeat(sizes, sizes)
    found = []
    for step in range(1, small):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & (size_of[step:] <= small))
        near = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= max_distance]
        found.append(np.stack([prints[near], prints[near + step]], axis=1))
    for at in np.flatnonzero(sizes > small):
        a, b = star(np.unique(prints[starts[at]:starts[at] + sizes[at]]), max_distance)
        found.append(np.array([a, b], np.uint64).reshape(2, -1).T)
    links = np.concatenate(found) if found else np.empty((0, 2), np.uint64)
    return links[links[:, 0] != links[:, 1]]


def linked_fingerprints(prints: DataFrame, total: int, max_distance: int, sample_rows: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all within the distance."""
    rate = min(1.0, sample_rows / max(1, total))
    drawn = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(rate * (1 << 30)) + 1)
    sample = np.array([r[0] for r in drawn.limit(2 * sample_rows).collect()], np.int64).view(np.uint64)
    plan = allocate(np.sort(sample) if len(sample) else np.zeros(1, np.uint64), total, max_distance)

    def probe(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, (part, threshold) in enumerate(plan):
                mask = np.uint64(sum(1 << b for b in part))
                for rows, values in cleared(own & mask, part, threshold):
                    # an odd factor keeps keys distinct within a part; equal keys of two parts only add candidates
                    keys = (values + np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(own[rows].view(np.int64))], ["key", "fingerprint"])

    def link(batches):
        keys, own = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            own = np.concatenate([own, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if whole:
                yield linked(keys[:whole], own[:whole])
                keys, own = keys[whole:], own[whole:]
        if len(keys):
            yield linked(keys, own)

    def linked(keys, own):
        links = bucket_links(keys, own, max_distance).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())], ["a", "b"])

    return (prints.select("fingerprint").mapInArrow(probe, "key bigint, fingerprint bigint")
            .repartition("key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint"))


def simhash_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3, sample_rows: int = 20_000) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links reach."""
    own = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = linked_fingerprints(distinct, distinct.count(), max_distance, sample_rows)
    member = components(links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(member, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = grouped.select("fingerprint", "root").join(first, "root").select("fingerprint", "component_id")
    return own.join(ids, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
