"""Shared benchmark windows against a brute-force search."""

import random
import re

from signalframe.llm.decontaminate import mark_contamination


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute(docs, items, width=10):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(width, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


def tables(short):
    pick = random.Random(4)
    text = lambda n, v=300: " ".join(f"W{pick.randrange(v)}" for _ in range(n))
    items = [(i, text(pick.randrange(10, 60))) for i in range(30)] + [(3, text(20)), (None, text(15)), (40, None), (41, "?! "), (42, "É a " * 9)]
    items += [(50, "a a a a a a a a a a a a"), (51, items[1][1])]
    if short:
        items += [(60, "Lone"), (61, "two words"), (62, text(5)), (63, text(9))]
    docs = [(i, text(pick.randrange(80))) for i in range(60)]
    for i, (_, t) in enumerate(items):
        w = words(t)
        a = pick.randrange(max(1, len(w) - 9))
        docs.append((100 + i, f"{text(5)}, {'-'.join(w[a:a + pick.randrange(8, 14)]).upper()}; {text(30)}"))
        docs.append((200 + i, f"{text(5)} {t}. lone"))
    return docs + [(300, None), (301, ""), (302, "a " * 3000), (303, "é a " * 20), docs[70], docs[71]], items


def check(spark, docs, items):
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, words int, item_id string").repartition(3)
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, doc_id int")
    got = [(r.doc_id, r.n_words, r.n_hit, list(r.items)) for r in mark_contamination(frame, bench).collect()]
    assert sorted(got, key=str) == brute(docs, items)


def test_equals_brute_force(spark):
    check(spark, *tables(short=False))


def test_short_items(spark):
    check(spark, *tables(short=True))


def test_empty_tables(spark):
    docs, items = tables(short=False)
    check(spark, docs[:5], [])
    check(spark, [], items)


def test_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr("signalframe.llm.joins.BROADCAST_BYTES", 0)
    check(spark, *tables(short=False))
