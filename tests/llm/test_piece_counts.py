"""Piece counts against a plain greedy longest match."""

import random

from signalframe.llm.piece_counts import PieceCounter, count_pieces


def greedy(word, pieces):
    text, at, count = b" " + word, 0, 0
    while at < len(text):
        fits = [p for p in pieces if text.startswith(p, at) and p.startswith(b" ") == (at == 0) and p]
        if not fits:
            return 1
        at += len(max(fits, key=len))
        count += 1
    return count


def test_equals_greedy_match():
    pick = random.Random(3)
    for _ in range(60):
        some = lambda n: bytes(pick.choice(b"abc") for _ in range(pick.randrange(1, n)))
        pieces = [some(6) for _ in range(12)] + [b" " + some(5) for _ in range(6)] + [b" "] * pick.randrange(2)
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = some(14)
            assert counter[word] == greedy(word, pieces), (word, pieces)


def test_documents(spark):
    pieces = [b" ", b" ab", b"a", b"b", b"ab"]
    rows = [(1, "ab abb\tabab", 0), (2, None, 0), (3, "", 0), (4, "é a", 0), (5, "b" * 50000, 0), (1, "ab", 0), (None, "a", 0)]
    got = count_pieces(spark.createDataFrame(rows, "doc_id bigint, text string, n_words int"), pieces).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 3, 5), (2, 0, 0), (3, 0, 0), (4, 2, 3), (5, 1, 50001), (1, 1, 1), (None, 1, 2)], key=str)
