"""The classifier on texts invented for the test, one rude word included."""

import math
import random

import pytest
from pyspark.sql import functions as F

from signalframe.llm.language_model import classify, smoothed

PARTS = ["ta", "ri", "mo", "le", "sun", "ke"]


def text(pick, words=60):
    return " ".join("".join(pick.choice(PARTS) for _ in range(pick.randrange(1, 4))) for _ in range(words))


def test_probabilities_sum_to_one(spark):
    pick = random.Random(1)
    seen = {}
    for _ in range(20):
        line = "\x02\x02" + text(pick) + "\x03"
        for i in range(len(line) - 2):
            seen[line[i:i + 3]] = seen.get(line[i:i + 3], 0) + 1
    letters = sorted({g[-1] for g in seen})
    asked = {before + c: seen.get(before + c, 0) for before in ["ta", "un", "\x02\x02", "zz", "n ", "xs"] for c in letters}
    rows = [(g, n, 0) for g, n in (asked | seen).items()]
    got = {r.gram: r for r in smoothed(spark.createDataFrame(rows, "gram string, trusted bigint, rejected bigint"), 3).collect()}
    assert got.keys() == {g for g, _, _ in rows}
    unseen = 1 / (len(letters) + 1)  # at most what one more letter, which stands for all unseen ones, can take
    for before in {g[:2] for g in asked}:
        total = sum(math.exp(got[before + c].trusted) for c in letters)
        assert 1 - unseen <= total <= 1 + 1e-9, repr(before)
    assert all(r.rejected == pytest.approx(0) for r in got.values())  # without counts, the one letter for all unseen ones has all


def test_repeated_words_are_rejected(spark):
    pick = random.Random(3)
    sentences = lambda: " ".join(text(pick, 6).capitalize() + "." for _ in range(10))
    rows = [(i, sentences(), "aa") for i in range(400)]
    again = lambda: " ".join(w for w in text(pick, 4).title().split() for _ in range(40))  # made up, like "The The The"
    rows += [(i, again(), "aa") for i in range(400, 460)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 400), 0) for i in [*range(300), *range(400, 430)]], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in classify(docs, labels).where("kept").collect()}
    assert len(kept & set(range(300, 400))) >= 98
    assert not kept & set(range(430, 460))


def test_all_labelled_text_is_learnt(spark):
    pick = random.Random(4)
    rude = ["".join(pick.choice("bdfgjpvw") for _ in range(9)) for _ in range(20)]  # made-up insults, each in one labelled document
    rows = [(i, text(pick, 12), int(i < 2000), 0) for i in range(9000)]
    rows += [(9000 + i, f"{text(pick, 6)} {w} {text(pick, 6)}", 1, 1) for i, w in enumerate(rude)]
    rows += [(9100 + i, f"{text(pick, 6)} {w} {text(pick, 6)}", None, None) for i, w in enumerate(rude)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int").withColumn("lang", F.lit("aa"))
    got = classify(table, table.where("quality IS NOT NULL")).where("doc_id >= 9100").collect()
    assert len(got) == 20 and min(r.contrast for r in got) > 10


def test_held_out_accuracy(spark):
    pick = random.Random(2)
    rows, labels = [], []
    for i in range(500):
        kind = i % 5
        t = text(pick)
        if kind == 3:
            t = t.upper().replace(" ", "!! ")
        if kind == 4:
            t = t.replace(" ", " oaf ", 2)
        rows.append((i, t, "aa" if i % 2 else "bb", 1.0))
        if i < 350:
            labels.append((i, int(kind != 3), int(kind == 4)))
    rows += [(900, None, "aa", 0.0), (901, " \n", None, 0.0), (902, text(pick), None, 0.0), (903, text(pick, 9000), "cc", 0.0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, kind double")
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r.kept for r in classify(docs, table).collect()}
    right = [got[i] == (i % 5 < 3) for i in range(350, 500)]
    assert sum(right) / len(right) > 0.97
    assert all(got[i] for i in (900, 901, 902, 903))
    assert classify(docs, table.limit(0)).where("kept").count() == len(rows)
    assert classify(docs.limit(0), table).collect() == []
