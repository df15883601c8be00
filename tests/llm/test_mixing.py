"""Mixing against targets worked out in plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from signalframe.llm.mixing import mix_sources, tilted


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    out, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def test_targets_are_met(spark):
    pick = random.Random(6)
    rows = []
    for source, count in [("a", 900), ("B", 200), ("é", 150), (None, 300), ("z", 100), ("tiny", 1), ("", 40), ("void", 3)]:
        for _ in range(count):
            n = 0 if source == "void" else int(pick.lognormvariate(3, 1))
            rows.append((len(rows), source, None if n == 0 else "w " * n, 0.5, 1))
    rows += [rows[5]] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, rate double, size int").repartition(6)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, source, text, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = plain_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert all(r.source_size == size and r.target == pytest.approx(targets[source], rel=1e-9) for r in own)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
        if source != "tiny":
            assert sum(r.taken for r in own) == pytest.approx(targets[source], rel=0.02), source
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_two_sets_of_constraints(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 50), ("b", "x", 30), ("b", "y", 80)], "source string, lang string, size bigint")
    table = lambda name, **t: spark.createDataFrame([(k, float(v)) for k, v in t.items()], f"{name} string, target double")
    got = tilted(cells, {"source": table("source", a=90, b=150), "lang": table("lang", x=120, y=120)}, near=1e-6)
    for column, want in [("source", {"a": 90, "b": 150}), ("lang", {"x": 120, "y": 120})]:
        sums = {r[0]: r[1] for r in got.groupBy(column).agg(F.sum(F.col("size") * F.col("rate"))).collect()}
        assert sums == pytest.approx(want, rel=1e-4)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, source string, text string")).collect() == []
