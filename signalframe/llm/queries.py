"""Corpus jobs over the tables of one data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm import (
    decontaminate, language_model, lexical_search, line_dedup, mixing, piece_counts, quality_rules, secret_ledger, simhash, substring_dedup, token_store, warc,
)
from signalframe.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token ids and report on each from the files."""
    folder = scratch_path(spark, "token-store")
    token_store.write_token_store(table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, folder, with_ids=False)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages shared with benchmark items."""
    marked = decontaminate.mark_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of each document under a public vocabulary."""
    pieces = piece_counts.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return piece_counts.count_pieces(table(spark, data_dir, "documents"), pieces)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document after the removal of passages of 35 words found more than once."""
    return substring_dedup.remove_repeated_passages(table(spark, data_dir, "documents"), digest_only=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed to target weights."""
    return mixing.mix_sources(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list their records from the files."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict of the rules on each document."""
    return quality_rules.apply_rules(table(spark, data_dir, "documents"))


def language_model_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of the quality classifier on each document."""
    return language_model.classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, scanned once per distinct text through a new ledger."""
    found = secret_ledger.scan_documents(table(spark, data_dir, "documents"), scratch_path(spark, "secret-ledger"))
    order = F.array(*[F.lit(r.kind) for r in secret_ledger.RULES])
    kind = lambda f: F.substring_index(f["rule"], "@", 1)
    ordered = F.array_sort(F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), F.array_position(order, kind(f)).alias("rank"), f["end"].alias("end"), kind(f).alias("kind"))))
    text = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda name: F.size(F.filter("ordered", lambda f: f["kind"] == name)).cast("bigint").alias(f"n_{name}")
    return found.select("doc_id", ordered.alias("ordered")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(text(F.filter("ordered", lambda f: f["rank"] <= 3)), 256).alias("base_sha256"), text(F.col("ordered")).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document after the removal of lines that three or more documents share."""
    return line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"), digest_only=True)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
