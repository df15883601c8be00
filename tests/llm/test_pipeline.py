"""Stages of the corpus pipeline on rows made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, copies string, chosen_id int"


def documents(spark):
    words = [" ".join(f"w{(i * 31 + j * j) % 997}x{i}" for j in range(60)) for i in range(30)]
    rows = [(i, t, "en", "ab"[i % 2], "extra", i) for i, t in enumerate(words)]
    return spark.createDataFrame(rows + [rows[3]] * 3 + [(100, words[5], "en", "a", "copy", 0), (4, words[6] + " other " * 90, "en", "a", None, 1)], COLUMNS)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(30), 4])


def test_mix_repeats_no_row_more_than_twice(spark):
    docs = documents(spark)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    in_docs = {(r.doc_id, r.text): r["count"] for r in docs.groupBy("doc_id", "text").count().collect()}
    for r in mixed.groupBy("doc_id", "text").count().collect():
        assert r["count"] <= 2 * in_docs[r.doc_id, r.text]


def test_rows_without_id_are_judged_one_by_one(spark, tmp_path):
    passage = " ".join(f"q{i * i}" for i in range(40))
    clean = [" ".join(f"c{k}w{i * i % 89}" for i in range(60)) for k in range(3)]
    copy = clean[0] + " end"
    texts = [*clean, copy, clean[1] + " " + passage]
    docs = spark.createDataFrame([(None, t, "en", "a", "", 0) for t in texts], COLUMNS)
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(texts[:4])
    same = docs.where(F.col("text").isin(clean[2], clean[2].upper())).union(docs.where(F.col("text") == clean[2]).withColumn("text", F.upper("text")))
    assert corpus_pipeline.one_of_each_group(spark, same, "").count() == 1


def test_classifier_drops_only_the_bad_row_of_an_id(spark, tmp_path):
    good = [" ".join(f"{'tarimole'[(i * j) % 7:][:3]}a" for j in range(1, 50)) for i in range(1, 200)]
    rows = [(i, t, "en", "a", "", 0) for i, t in enumerate(good)] + [(1000 + i, "#%! " * 50, "en", "a", "", 0) for i in range(20)]
    docs = spark.createDataFrame(rows + [(None, good[0], "en", "a", "", 0), (None, "#%! " * 50, "en", "a", "", 0)], COLUMNS)
    spark.createDataFrame([(r[0], int(r[0] < 1000), 0) for r in rows], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.good_documents(spark, docs, str(tmp_path)).where("doc_id IS NULL").collect()
    assert [r.text for r in kept] == [good[0]]
