"""Repeated passages against a brute-force removal over small invented texts."""

import hashlib
import random
from collections import Counter

import pytest

from signalframe.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id bigint, text string, key string, part int"


def brute(rows, width):
    words = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, kept.decode(), len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def rows_with_repeats(seed):
    pick = random.Random(seed)
    text = lambda n, v=40: " ".join(f"w{pick.randrange(v)}" for _ in range(n))
    shared = text(60)
    rows = [(i, text(pick.randrange(0, 90))) for i in range(60)]
    rows += [(100 + i, text(9) + "\n" + shared + "\t" + text(5)) for i in range(30)]
    rows += [(200, "a " * 70), (201, "b c " * 40), (202, None), (203, ""), (204, " \n\t "), (205, text(3000, 3)),
             (206, shared), (207, "é ü x " * 20), (208, "a " * 6)]
    return rows + [rows[3], rows[61]]


@pytest.mark.parametrize("width", [1, 2, 7, 35])
def test_equals_brute_force(spark, width):
    rows = rows_with_repeats(width)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in remove_repeated_passages(docs, width).collect())
    assert got == sorted(brute(rows, width))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_full_sketch_changes_nothing(spark):
    rows = rows_with_repeats(5)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(tuple(r) for r in remove_repeated_passages(docs, 7, max_sketch_bits=4).collect())
    assert got == sorted(brute(rows, 7))
