"""Ranked search against plain scoring of every pair over small invented texts."""

import math
import random
import re

import pytest

from signalframe.llm import lexical_search
from signalframe.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, items, k=10):
    terms = lambda t: [w.translate(LOWER) for w in TERM.findall(t or "")]
    held = [(d, terms(t)) for d, t in docs]
    N, L = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        query = {w for i, t in items if i == item for w in terms(t)}
        weight = {w: math.floor(1000 * math.log((2 * N + 2) / (2 * sum(w in own for _, own in held) + 1))) for w in query}
        scored = []
        for d, own in held:
            if own:
                m = 100 - 90 + (90 * len(own) * N) // L
                scored.append((-sum(weight[w] * (1000000000 * own.count(w) // (1000 * own.count(w) + 8 * m)) for w in query), d is not None, d))
        out += [(item, r + 1, d, -s) for r, (s, _, d) in enumerate(sorted(x for x in scored if x[0] < 0)[:k])]
    return out


def corpus(seed=1):
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "ß1", "naïve", "X9"]
    text = lambda n: " ".join(pick.choice(vocabulary[:pick.choice([10, 60, 304])]) + pick.choice(["", "", ",", "\n", "_"]) for _ in range(n))
    docs = [(i, text(pick.randrange(1, 80))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, " ., "), (403, "w1 " * 3000), (404, text(4000)), (405, docs[3][1]), (406, docs[3][1]), (406, docs[4][1]), (None, docs[3][1])]
    items = [(i, text(25)) for i in range(12)] + [(20, None), (21, "..."), (22, "unheard"), (23, "W1"), (24, docs[3][1]), (24, "w7 w8")]
    return docs, items


@pytest.mark.parametrize("width,block", [(1024, 500), (8, 5)])
def test_equals_plain_scoring(spark, width, block, monkeypatch):
    docs, items = corpus()
    got = search(spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id bigint, text string, score string, rank int").repartition(5),
                 spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, number int"), width=width, block=block)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(plain(docs, items), key=lambda r: r[:2])


def test_bounds_leave_most_documents_unscored(monkeypatch):
    docs, items = corpus(2)
    texts = [(t or "").encode() for _, t in docs]
    terms = [set(lexical_search.terms_of((t or "").encode())) for _, t in items]
    words = [lexical_search.terms_of(t) for t in texts]
    documents, total = sum(map(bool, words)), sum(map(len, words))
    weights = {t: lexical_search.term_weight(documents, sum(t in w for w in words)) for t in sorted(set().union(*terms))}
    best = lexical_search.Best(len(items), 3)
    scored = []
    add = best.add
    best.add = lambda query, scores, keys: (scored.extend(scores), add(query, scores, keys))
    lexical_search.match(lexical_search.Queries(terms, weights, 1024), texts, [(True, i) for i in range(len(texts))], best, documents, total)
    assert len(scored) < 0.5 * len(texts) * len(items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
