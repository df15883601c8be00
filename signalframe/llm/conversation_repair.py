"""Repair of the turn structure of conversations.

A sound conversation reads, in role initials, ``(s?(ua)+)?``: an optional system
turn, then user and assistant in turn, or nothing at all.  Each turn is kept (K),
given another role (R) or deleted (D), and empty turns are inserted (I).  The
cheapest edits win; among equally cheap ones the first in alphabetical order.

Turns are aligned with the grammar's strings as in the Wagner-Fischer edit distance.
Shorter strings of the grammar are prefixes of longer ones, so one table with the
system turn and one without cover every feasible length: row i, column j holds the
least cost of fitting the turns from i on to the string from j on, for all ends the
grammar allows.  A simple repair gives a first cost.  No better alignment can stray further
from the diagonal than that cost pays for, so only this band is computed, and the
second table's band follows the better cost of the first.  Both tables are traced,
and the audits compared.

A conversation is one sequence and is read by one task; its turns are
streamed in sorted order, and no more than one conversation is held at a time.

Defined cases: a null conv_id is a conversation like any other; rows are ordered by turn
(nulls first), then role and text; null roles and texts count as one space; other columns
are ignored.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.batches import text_slices

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
NEVER = 1 << 40
FAULTS = ("blank", "duplicate", "truncated")
STOPS = (".", "!", "?")
SPACE = " \t\n\v\f\r"


def first_cost(turns: str) -> int:
    """Cost of a simple repair: drop what cannot stay, insert the turn that is missing."""
    cost, expected = 0, "u"
    for place, turn in enumerate(turns):
        role = turn.lower()
        if turn == "-" or role not in "ua" and not (role == "s" and place == 0 and len(turns) > 1):
            cost += DELETE
            continue
        cost += TRUNCATED * turn.isupper()
        if role == "s":
            continue
        cost += INSERT * (role != expected)
        expected = "ua"[role == "u"]
    # a system turn alone still needs a user and an assistant
    return cost + INSERT * (expected == "a") + 2 * INSERT


class Table:
    """Costs of aligning ``turns`` with the grammar's strings that begin with ``head``, within a band."""

    def __init__(self, turns: str, head: str, cost: int):
        self.turns, self.head = turns, head
        self.low, self.high = cost // DELETE, cost // INSERT  # deletions and insertions that the cost pays for
        self.wide = self.low + self.high + 1
        self.step = max(1, int(len(turns) ** 0.5))
        row = self.after_all()
        self.stored = {len(turns): row}
        for i in range(len(turns) - 1, -1, -1):
            row = self.above(i, row)
            if i % self.step == 0:
                self.stored[i] = row
        self.block: dict[int, np.ndarray] = {}

    def target(self, j):
        """Role in column ``j``: 0 user, 1 assistant, 2 system."""
        return np.where(j < len(self.head), 2, (j - len(self.head)) % 2)

    def columns(self, i: int) -> np.ndarray:
        return np.arange(i - self.low, i + self.high + 1)

    def with_insertions(self, row: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Let every cell reach a cheaper one to its right by inserting turns; a system turn cannot be inserted."""
        reached = np.minimum.accumulate((row + INSERT * j)[::-1])[::-1] - INSERT * j
        return np.where(j < 0, NEVER, np.where(j < len(self.head), row, np.minimum(row, reached)))

    def after_all(self) -> np.ndarray:
        j = self.columns(len(self.turns))
        whole = (j - len(self.head)) % 2 == 0
        ends = whole & (j >= len(self.head) + 2) | (j == 0)
        return self.with_insertions(np.where(ends, 0, NEVER), j)

    def fitting(self, i: int, j):
        """Cost of fitting turn ``i`` to column ``j``."""
        turn = self.turns[i]
        if turn == "-":
            return np.full(np.shape(j), NEVER)
        role = "uas".find(turn.lower())
        want = self.target(j)
        return np.where(want == role, 0, np.where(want == 2, NEVER, REROLE)) + TRUNCATED * turn.isupper()

    def above(self, i: int, below: np.ndarray) -> np.ndarray:
        """Row ``i`` from row ``i + 1``, whose band lies one column further right."""
        j = self.columns(i)
        deleted = np.append(NEVER, below[:-1]) + DELETE
        return np.minimum(self.with_insertions(np.minimum(deleted, below + self.fitting(i, j)), j), NEVER)

    def row(self, i: int) -> np.ndarray:
        if i not in self.stored and i not in self.block:
            last = min(-(-i // self.step) * self.step, len(self.turns))
            self.block, row = {}, self.stored[last]
            for k in range(last - 1, i - 1, -1):
                row = self.block[k] = self.above(k, row)
        return self.stored[i] if i in self.stored else self.block[i]

    def cell(self, i: int, j: int) -> int:
        at = j - i + self.low
        return int(self.row(i)[at]) if 0 <= at < self.wide else NEVER

    def audit(self) -> tuple[int, str]:
        """The least cost and the first of its audits in alphabetical order."""
        total = left = self.cell(0, 0)
        i = j = 0
        letters = []
        if total >= NEVER:
            return NEVER, ""
        while i < len(self.turns) or left:
            if i < len(self.turns) and DELETE + self.cell(i + 1, j) == left:
                i, letter = i + 1, "D"
            elif j >= len(self.head) and INSERT + self.cell(i, j + 1) == left:
                j, letter = j + 1, "I"
            else:
                letter = "K" if self.turns[i].lower() == "uas"[int(self.target(j))] else "R"
                i, j = i + 1, j + 1
            letters.append(letter)
            left = self.cell(i, j)
        return total, "".join(letters)


@lru_cache(maxsize=100_000)
def cheapest(turns: str) -> tuple[int, str]:
    """Cost and audit of a conversation written as one letter a turn.

    u, a and s are roles, in upper case where the text breaks off; ``x`` is any other
    role (``X`` broken off) and ``-`` a turn that must go.
    """
    plain = Table(turns, "", first_cost(turns)).audit()
    return min(plain, Table(turns, "s", min(plain[0], first_cost(turns))).audit())


def repaired(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits."""
    size = len(audit) - audit.count("D")
    roles = iter(["system"] * (size % 2) + ["user", "assistant"] * (size // 2))
    left, out = iter(rows), []
    for edit in audit:
        if edit == "D":
            next(left)
            continue
        role = next(roles)
        if edit == "I":
            out.append((role, ""))
        else:
            own, text = next(left)
            out.append((own if edit == "K" else role, text))
    return out


def report(turns: list, rows: list[tuple[str, str]]) -> dict:
    """Faults, cheapest edits and the repaired turns of one conversation."""
    seen, letters = set(), []
    faults = dict.fromkeys(FAULTS, 0)
    for role, text in rows:
        end = text.rstrip(SPACE)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if not end.endswith(STOPS) else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    initials = [role[:1] for role, _ in rows]
    numbers = {t for t in turns if t is not None}
    cost, audit = cheapest("".join(letters)) if len(letters) < 64 else cheapest.__wrapped__("".join(letters))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
            "cost": cost, "audit": audit, "turns": repaired(rows, audit)}


COUNTS = ["gaps", *FAULTS, "illegal", "cost"]


def repair_conversations(turns: DataFrame, digest_only: bool = False) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): the counts of faults
    (gaps, blank, duplicate, truncated, illegal neighbours), cost and audit of the
    repair, the repaired turns as an array, and repaired_sha256.

    ``digest_only`` leaves the repaired turns out.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), space("role"), space("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def conversations(batches):
        own, numbers, held = None, [], []
        for batch in text_slices(batches):
            for key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held and key != own:
                    yield own, report(numbers, held)
                    numbers, held = [], []
                own = key
                numbers.append(turn)
                held.append((role, text))
        if held:
            yield own, report(numbers, held)

    def run(batches):
        key_type = None

        def packed(found):
            columns = {"conv_id": pa.array([k for k, _ in found], key_type)} | {c: pa.array([r[c] for _, r in found], pa.int64()) for c in COUNTS}
            columns["audit"] = pa.array([r["audit"] for _, r in found], pa.string())
            if not digest_only:
                columns["repaired"] = pa.array([[{"role": a, "text": b} for a, b in r["turns"]] for _, r in found],
                                               pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            lines = ["\n".join([f"{a}:{b}" for a, b in r["turns"]]) for _, r in found]
            columns["repaired_sha256"] = pa.array([sha256(x.encode()).hexdigest() for x in lines], pa.string())
            return pa.RecordBatch.from_pydict(columns)

        def typed():
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field("conv_id").type
                yield batch

        found, size = [], 0
        for key, result in conversations(typed()):
            found.append((key, result))
            size += len(result["turns"])
            if size > 2000:
                yield packed(found)
                found, size = [], 0
        if found:
            yield packed(found)

    return rows.mapInArrow(run, f"conv_id {kind}, " + "".join(f"{c} bigint, " for c in COUNTS) + "audit string, "
                           + "repaired array<struct<role:string,text:string>>, " * (not digest_only) + "repaired_sha256 string")
