"""Word-piece counts by longest match, in time linear in the text.

The vocabulary becomes a trie.  Each node has a failure link, taken when no
child fits the next byte, and the precomputed number of pieces that are
complete when the link is taken.  Walking a word adds up those numbers, so
greedy longest-match lengths come out without building a piece or going back.

Defined cases: a null text has no words; a word that the vocabulary cannot
spell counts as one unknown piece; repeated rows repeat their counts; other
columns are ignored.
"""

from __future__ import annotations

import base64
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame

from signalframe.llm.shards import opened

MEMO_WORDS = 400_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file: lines of base64 token and rank."""
    with opened(path) as file:
        return [base64.b64decode(line.split()[0]) for line in file.read().splitlines() if line.strip()]


class PieceCounter(dict):
    """Maps a word to its number of pieces.

    Pieces that begin with ``mark`` can only begin a word, and each word is
    read with the mark before it; all others can only continue one.
    """

    def __init__(self, pieces: list[bytes], mark: bytes = b" "):
        super().__init__()
        self.mark = mark
        start, inner, nodes = 0, 1, 2
        step: dict[int, int] = {}  # node * 256 + byte -> node
        whole = set()
        for piece in pieces:
            at = start if piece.startswith(mark) else inner
            for byte in piece:
                key = at * 256 + byte
                if key not in step:
                    step[key] = nodes
                    nodes += 1
                at = step[key]
            whole.add(at)
        fail, popped = [-1] * nodes, [0] * nodes
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in step.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        queue = deque([start, inner])
        while queue:
            parent = queue.popleft()
            for byte, node in children.get(parent, ()):
                queue.append(node)
                if node in whole:
                    fail[node], popped[node] = inner, 1
                    continue
                at, count = fail[parent], popped[parent]
                while at >= 0 and at * 256 + byte not in step:
                    count += popped[at]
                    at = fail[at]
                if at >= 0:
                    fail[node], popped[node] = step[at * 256 + byte], count
        self.step, self.fail, self.popped, self.inner = step, fail, popped, inner

    def __missing__(self, word: bytes) -> int:
        step, fail, popped = self.step, self.fail, self.popped
        at = count = 0
        for byte in self.mark + word:
            while (next_ := step.get(at * 256 + byte, -1)) < 0:
                count += popped[at]
                at = fail[at]
                if at < 0:
                    break
            if next_ < 0:
                break
            at = next_
        while at >= 0 and at != self.inner:
            count += popped[at]
            at = fail[at]
        self[word] = count = count if at >= 0 else 1
        return count


def count_pieces(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """doc_id, n_words and n_pieces of every row; the vocabulary is sent to each executor once."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        counter = PieceCounter(shared.value)
        for batch in batches:
            words, counts = [], []
            for text in batch.column(1).cast(pa.binary()):
                own = (text.as_py() or b"").split()
                words.append(len(own))
                counts.append(sum(map(counter.__getitem__, own)))
                if len(counter) > MEMO_WORDS:
                    counter.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_words", "n_pieces"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, n_pieces bigint")
