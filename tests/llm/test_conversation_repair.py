"""Repaired conversations against an exhaustive search over small invented ones."""

import heapq
import itertools
import random
import re

import pytest

from signalframe.llm.conversation_repair import cheapest, repair_conversations


def exhaustive(turns: str) -> tuple[int, str]:
    """Cheapest edits by trying all of them in order of cost, then audit."""
    sound = re.compile(r"(s?(ua)+)?")
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, made = heapq.heappop(queue)
        if at == len(turns) and sound.fullmatch(made):
            return cost, audit
        if len(made) > len(turns) + 3:
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", at, made + role))
        if at < len(turns):
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, made))
            if turns[at] != "-":
                more = 3 * turns[at].isupper()
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, made + turns[at].lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, made + role))


@pytest.mark.parametrize("size", range(4))
def test_all_short_conversations(size):
    for letters in itertools.product("uasxUAS-", repeat=size):
        turns = "".join(letters)
        assert cheapest(turns) == exhaustive(turns), turns


def test_longer_conversations():
    pick = random.Random(4)
    for _ in range(60):
        turns = "".join(pick.choice("uauauasUAx-") for _ in range(pick.randrange(4, 7)))
        assert cheapest(turns) == exhaustive(turns), turns


def test_a_very_long_conversation():
    turns = "s" + "ua" * 700 + "-" + "ua" * 700 + "uua"
    assert cheapest(turns) == (7, "K" * 1401 + "D" + "K" * 1400 + "KIKK")


def test_reports_and_repairs(spark):
    # made-up turns
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "assistant", "Hello!"), (1, 5, "user", "And"), (1, 5, None, None),
            (2, None, "user", " \t"), (3, 7, "system", "Be kind."), (3, 8, "assistant", "Yes?"), (None, 1, "user", "Why?"), (None, 2, "tool", "So.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, audit string")
    got = {r["conv_id"]: r.asDict(recursive=True) for r in repair_conversations(docs).collect()}
    one = got[1]
    assert [one[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 1, 1, 1, 3]
    assert (one["cost"], one["audit"]) == (12, "KKDDD")
    assert one["repaired"] == [{"role": "user", "text": "Hi."}, {"role": "assistant", "text": "Hello!"}]
    assert (got[2]["gaps"], got[2]["cost"], got[2]["audit"], got[2]["repaired"]) == (0, 4, "D", [])
    assert got[2]["repaired_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (got[3]["cost"], got[3]["audit"]) == (3, "KIK")
    assert (got[None]["cost"], got[None]["audit"]) == (3, "KR")


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).collect() == []
