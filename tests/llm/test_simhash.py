"""SimHash groups against all pairs of fingerprints of small invented texts."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from signalframe.llm.graph import components
from signalframe.llm.simhash import bucket_links, linked_fingerprints, simhash, simhash_groups


def slow_print(text):
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0


def slow_groups(prints, far=3):
    """Smallest index reachable over links of at most ``far`` bits."""
    root = list(range(len(prints)))
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= far:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [top(i) for i in range(len(prints))]


def signed(p):
    return int(np.uint64(p).view(np.int64))


def test_fingerprint_by_definition():
    for text in ["", " \n", "One", "one two", "A b C", "a a a a", "É é x y z Z", "word " * 9000]:
        assert simhash(text.encode(), 3) == slow_print(text), text[:20]


def test_groups_equal_all_pairs(spark):
    pick = random.Random(1)
    base = [" ".join(f"w{pick.randrange(500)}" for _ in range(150)) for _ in range(40)]
    texts = base + [b.replace("w7", "W7", 1) for b in base] + [b + f" tail{i}" for b in base for i in range(3)]
    texts += [None, "", "  ", "one", "ONE", "x y z " * 30]
    rows = [(1000 - i, t, "x", 5) for i, t in enumerate(texts)] + [(1000, texts[0], "y", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, root int").repartition(4)
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in simhash_groups(docs).collect())
    rows.sort()
    prints = [slow_print(r[1]) for r in rows]
    want = [(r[0], f"{p:016x}", rows[g][0]) for r, p, g in zip(rows, prints, slow_groups(prints))]
    assert got == want


@pytest.mark.parametrize("far", [1, 2, 3, 5])
def test_search_loses_no_link(spark, far):
    pick = random.Random(far)
    prints = {0, 2**64 - 1}
    for _ in range(25):  # crowded and lone neighbourhoods, and chains
        p = pick.getrandbits(64)
        for _ in range(pick.choice([1, 3, 60])):
            prints.add(p)
            p ^= sum(1 << b for b in pick.sample(range(64), pick.randrange(1, far + 2)))
    prints = sorted(prints)
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")
    links = linked_fingerprints(table, len(prints), far, 50)
    root = {r.node: r.root for r in components(links).collect()}
    want = slow_groups(prints, far)
    groups = {}
    for p, g in zip(prints, want):
        groups.setdefault(g, set()).add(root.get(signed(p), signed(p)))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_dense_bucket_gives_a_star():
    prints = np.unique(np.array([0] + [1 << i for i in range(40)] + [3 << 60], np.uint64))
    links = bucket_links(np.zeros(len(prints), np.int64), prints, 3)
    assert len(links) == len(prints) - 1


def test_components_of_a_path_and_an_empty_table(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 91), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in components(path).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {91: 90}
    assert components(path.limit(0)).collect() == []
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash_groups(docs).collect() == []
