"""From raw documents to token files for training, in five stages.

Each stage is a function of (spark, docs, data_dir) and works on all rows that
the one before kept.  All but the last return documents in their own columns.
``run`` writes the result of every stage as Parquet and reads it again, so a lost
executor never sends the job back past the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm import decontaminate, language_model, mixing, simhash, token_store
from signalframe.llm.queries import table, tokenizer_file
from signalframe.session import materialize, scratch_path


def row_key() -> Column:
    """Tells rows apart whose id is null or repeated; filled ids sort first, by id."""
    return F.struct(F.isnull("doc_id").alias("missing"), "doc_id", F.xxhash64("text", "lang", "source").alias("content"))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key as their id, for operators that judge by id."""
    return docs.withColumn("doc_id", row_key())


def chosen(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose row key is a doc_id in ``verdicts``."""
    return docs.join(verdicts.select(F.col("doc_id").alias("chosen_key")), row_key() == F.col("chosen_key"), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the language models reject."""
    judged = language_model.classify(docs.withColumn("row_key", row_key()), table(spark, data_dir, "labels"), also=("row_key",))
    return chosen(docs, judged.where("kept").select(F.col("row_key").alias("doc_id")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows that repeat its id and text go too."""
    first = materialize(simhash.simhash_groups(keyed(docs)).where("doc_id <=> component_id").groupBy("doc_id").count(), "first-of-group")
    once, repeated = first.where("count = 1"), first.where("count > 1")
    if repeated.isEmpty():
        return chosen(docs, once)
    return chosen(docs, once).union(chosen(docs, repeated).dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    marked = decontaminate.mark_contamination(keyed(docs), table(spark, data_dir, "benchmark"))
    return chosen(docs, materialize(marked, "marked").where("n_hit = 0"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights; rows that repeat an id and its content get equal copies."""
    copies = mixing.mix_sources(keyed(docs)).groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies")).where("copies > 0")
    whole = docs.select(row_key().alias("key"), F.struct(*docs.columns).alias("row"))
    return whole.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    folder = scratch_path(spark, "token-store")
    token_store.write_token_store(docs, folder, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, folder, with_ids=False)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
