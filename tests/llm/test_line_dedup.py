"""Shared lines against a plain removal over small invented texts."""

import hashlib
import random
from collections import defaultdict

import pytest

from signalframe.llm.line_dedup import remove_repeated_lines

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars, min_docs):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == own]
        joined = "\n".join(kept)
        out.append((doc_id, joined, len(lines), len(lines) - len(kept), hashlib.sha256(joined.encode()).hexdigest()))
    return out


def rows_with_shared_lines():
    pick = random.Random(3)
    lines = [f"line number {i} " + "abcÉß"[i % 5] * pick.randrange(0, 12) for i in range(60)]
    rows = [(i, "\n".join(pick.choice(lines) for _ in range(pick.randrange(1, 9)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "  LINE number 1 bbbbbbbbbbbb\t\r\nmore"), (204, "é" * 19), (205, "é" * 20),
             (206, " " + "é" * 20), (207, "É" * 20), (208, "é" * 20 + "\v"), (209, "the same line twice in one text\n" * 5),
             (210, "the same line twice in one text"), (None, lines[3] + "\n" + lines[4]), (None, lines[3])]
    rows += [(300 + i, "shared by very many documents\n" + str(i)) for i in range(300)]
    return rows + [rows[5], rows[6], (7, lines[0])]


@pytest.mark.parametrize("min_chars,min_docs", [(20, 3), (1, 2), (14, 8)])
def test_equals_plain_removal(spark, min_chars, min_docs):
    rows = rows_with_shared_lines()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, key string, own int").repartition(7)
    got = remove_repeated_lines(docs, min_chars, min_docs).collect()
    order = lambda r: (r[0] is None, r[0] or 0, tuple(r)[1:])
    assert sorted(map(tuple, got), key=order) == sorted(plain(rows, min_chars, min_docs), key=order)


def test_a_full_filter_changes_nothing(spark):
    rows = rows_with_shared_lines()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    few = remove_repeated_lines(docs, max_filter_bits=5, digest_only=True)
    assert few.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(r[3] for r in few.collect()) == sorted(r[4] for r in plain(rows, 20, 3))


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
