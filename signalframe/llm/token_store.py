"""Token ids of a corpus in compact binary files.

Ids are replaced by their rank of frequency in the corpus, so common tokens
take one byte.  A rank takes one to four bytes; the lengths of four ranks
share a control byte, and control bytes stand apart from the data, so a block
is decoded by table lookup on whole arrays.

A dataset folder holds ``ranks`` (Parquet: id by rank), ``manifest`` (Parquet:
one row per shard, in order of doc_id) and the shards.  A shard is a sequence
of blocks: three little-endian u32 (documents, ids, data bytes), then i64
doc_ids, u32 ids per document, control bytes and data.

Defined cases: a null text is empty and has the end id alone; rows with a null
doc_id come first; rows that repeat a doc_id are kept, one after another; other
columns are ignored; an empty table gives a dataset without shards.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalframe.llm.shards import create, opened, shared
from signalframe.session import materialize

#: Lengths of the four ranks of a control byte, and the bytes of each that are stored.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
STORED = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 16)
NULL_ID = np.iinfo(np.int64).min
MEMO_WORDS = 1_200_000
#: Words encoded in one piece, and how byte-level vocabularies write a space.
LINE_WORDS = 200
SPACE = "\u0120"
BLOCK_BYTES = 8 << 20


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of the ranks."""
    ranks = np.concatenate([ranks, np.zeros(-len(ranks) % 4, np.uint32)]).astype("<u4")
    codes = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = (codes << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8)[STORED[control].ravel()].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    out = np.zeros(len(control) * 16, np.uint8)
    out[STORED[control].ravel()] = data
    return out.view("<u4")[:count]


class WordEncoder:
    """Encodes texts as the tokenizer does, remembering words it has seen.

    The tokenizer never joins ids across a single space between two other
    characters, so a text is cut there and each distinct word encoded once.
    ``memo`` maps a word after a space to its ids as bytes.  New words are encoded
    many at a time, as a call costs more than a word; ``opens`` marks the ids that
    begin with a space and so show where each word starts.
    """

    odd = re.compile(r"\s\s")
    between = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.memo: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        plain = [w for w in words if w and " " not in w and not w[-1].isspace()]
        lines = [plain[at:at + LINE_WORDS] for at in range(0, len(plain), LINE_WORDS)]
        for line, ids in zip(lines, self.ids(["".join([" " + w for w in line]) for line in lines])):
            starts = np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")]) * 4
            if len(starts) == len(line) and starts[0] == 0:
                cuts = [*starts.tolist(), len(ids)]
                self.memo.update(zip(line, [ids[a:b] for a, b in zip(cuts, cuts[1:])]))
        rest = [w for w in words if w not in self.memo]
        self.memo.update(zip(rest, self.ids([" " + w for w in rest])))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian u32; the new words of all texts are learned together."""
        cut = [self.between.split(t) if self.odd.search(t) else t.split(" ") for t in texts]
        heads = self.ids([words.pop(0) for words in cut])
        words = set().union(*cut)
        new = words.difference(self.memo)
        if len(self.memo) + len(new) > MEMO_WORDS:
            self.memo.clear()
            new = words
        if new:
            self.learn(list(new))
        for head, rest in zip(heads, cut):
            yield head + b"".join(map(self.memo.__getitem__, rest))


@cache
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so later tasks know its words."""
    return WordEncoder(path)


def encode(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """(doc_id, ids) of every row: little-endian u32, the end id last, split into byte planes and compressed."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder, press = shared_encoder(tokenizer), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for at in range(0, len(texts), 500):
                rows = [press.compress(np.frombuffer(i + end, np.uint8).reshape(-1, 4).T.tobytes()) for i in encoder.encode(texts[at:at + 500])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 500), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def staged_ids(rows: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row that ``encode`` made."""
    plain = zstandard.ZstdDecompressor()
    for row in rows:
        yield np.frombuffer(plain.decompress(row.as_py()), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def count_ids(encoded: DataFrame) -> DataFrame:
    """(id, count) over all documents, summed per task before the shuffle."""
    def run(batches):
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                own = np.bincount(np.concatenate(list(staged_ids(batch.column(0).slice(at, 500)))))
                if len(own) > len(counts):
                    counts = np.pad(counts, (0, len(own) * 2 - len(counts)))
                counts[:len(own)] += own
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "count"])

    return encoded.select("ids").mapInArrow(run, "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count"))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """doc_ids and ids of neighbouring rows, up to ``BLOCK_BYTES`` or one row at a time."""
    keys, rows, size = [], [], 0
    for batch in batches:
        for key, ids in zip(batch.column(0).fill_null(NULL_ID).to_pylist(), staged_ids(batch.column(1))):
            if rows and size + ids.nbytes > BLOCK_BYTES:
                yield keys, rows
                keys, rows, size = [], [], 0
            keys.append(key)
            rows.append(ids)
            size += ids.nbytes
    if rows:
        yield keys, rows


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode the texts and write them in ascending doc_id order into a new dataset folder."""
    spark = docs.sparkSession
    encoded = materialize(encode(docs, tokenizer, end_id), "encoded")
    # the count has as many rows as the vocabulary has ids
    ranked = [r[0] for r in count_ids(encoded).orderBy(F.desc("count"), "id").select("id").collect()]
    spark.createDataFrame([(r, i) for r, i in enumerate(ranked)], "rank int, id bigint").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    ranks, files = spark.sparkContext.broadcast(rank_of), shared(spark, folder)

    def write(batches):
        path = out = None
        docs_written = ids_written = 0
        first = None
        for keys, rows in blocks(batches):
            ids = np.concatenate(rows)
            control, data = pack(ranks.value[ids])
            if out is None:
                first = int(keys[0])
                path, out = create(files, ".ids")
            out.write(np.array([len(rows), len(ids), len(data)], "<u4").tobytes() + np.array(keys, "<i8").tobytes()
                      + np.array([len(r) for r in rows], "<u4").tobytes() + control + data)
            docs_written += len(rows)
            ids_written += len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"first_id": first, "path": path, "documents": docs_written, "ids": ids_written}])

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "first_id bigint, path string, documents bigint, ids bigint").write.parquet(f"{folder}/manifest"))


def read_blocks(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, ids per document, ranks) of each block of a shard."""
    with opened(path) as file:
        while head := file.read(12):
            count, total, size = np.frombuffer(head, "<u4").tolist()
            keys, lengths = np.frombuffer(file.read(8 * count), "<i8"), np.frombuffer(file.read(4 * count), "<u4")
            control = np.frombuffer(file.read(-(-total // 4)), np.uint8)
            yield keys, lengths, unpack(control, np.frombuffer(file.read(size), np.uint8), total)


def read_token_store(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and the ids (array) from the files."""
    ranks = [r[0] for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").select("id").collect()]
    id_of = spark.sparkContext.broadcast(np.array(ranks, np.uint32))
    shards = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("ids").over(Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for keys, lengths, coded in read_blocks(path):
                    ids = id_of.value[coded].astype("<u4")
                    ends = np.cumsum(lengths, dtype=np.int64)
                    parts = np.split(ids, ends[:-1])
                    columns = [pa.array(keys, mask=keys == NULL_ID), pa.array(start + ends - lengths), pa.array(lengths.astype(np.int64)),
                               pa.array([zlib.crc32(p) for p in parts], pa.int64())]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(ids.astype(np.int32))))
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])
                    start += int(ends[-1])

    # one row per shard: dealt out one by one, as each stands for a file
    listed = materialize(shards.select("path", F.coalesce(before, F.lit(0)).alias("start")), "shards")
    return listed.repartition(max(1, listed.count()), "path").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)
