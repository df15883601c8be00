"""Round trips through the token files."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from signalframe.llm.token_store import WordEncoder, pack, read_token_store, unpack, write_token_store

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n b", "a \nb", "x\t \ty  z", "it's  we'll 'tis", "naïve   café x",
       "日本語 テキスト", "12 345,6 7", "a  b  c", "\x1c \x1c a", "<|endoftext|> end", "z" * 3000, "one two " * 2000, "\r\n \r\n q"]


def test_words_encode_like_whole_texts():
    encoder = WordEncoder(TOKENIZER)
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    for text, got in zip(ODD, encoder.encode(ODD)):
        assert np.frombuffer(got, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text[:30])


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1000])
def test_packing_round_trip(count):
    ranks = (2.0 ** np.random.default_rng(count).uniform(0, 32, count)).astype(np.uint32)
    ranks[:4] = [0, 255, 256, 2**32 - 1][:count]
    control, data = pack(ranks)
    assert len(control) == -(-count // 4)
    assert (unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), count) == ranks).all()


def test_store_round_trip(spark, tmp_path):
    rows = [(i * 7 % 101, t, i) for i, t in enumerate(ODD * 4)] + [(500, None, 1), (None, "no id", 2), (500, "again", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int").repartition(6)
    write_token_store(docs, f"{tmp_path}/store", TOKENIZER)
    got = read_token_store(spark, f"{tmp_path}/store").collect()
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    ids = lambda t: [*plain.encode(t or "", add_special_tokens=False).ids, 0]
    assert sorted((r.doc_id or -1, r.ids) for r in got) == sorted((d or -1, ids(t)) for d, t, _ in rows)
    got.sort(key=lambda r: r.start)
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    at = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        at += r.n_tokens


def test_empty_table(spark, tmp_path):
    write_token_store(spark.createDataFrame([], "doc_id bigint, text string"), f"{tmp_path}/none", TOKENIZER)
    assert read_token_store(spark, f"{tmp_path}/none").collect() == []
