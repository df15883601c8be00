"""Benchmark passages inside training documents, found by winnowing.

A window is ``width`` consecutive words of a benchmark item, or all words of a
shorter item.  From every such span of words, in items and documents, the
smallest hash of its shorter word runs is kept as its fingerprint.  Equal
spans have equal fingerprints, so joining the two sides misses no shared span,
while neighbouring spans mostly share a fingerprint and few are joined.
Documents with a hit are then compared with the items word by word, and their
hits extended to whole shared passages.

Words are runs of digits, letters and other characters beyond ASCII, with A-Z
in lower case.

Defined cases: a null text has no words; items with a null item_id mark words but
are not listed; items of one id count once; rows that repeat doc_id and text
get equal results; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.joins import sent_if_small
from signalframe.session import materialize

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.array_remove(F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), BREAKS), "")


def fingerprints(table: DataFrame, widths: list[int]) -> DataFrame:
    """Add ``prints<width>`` for each width: the fingerprint of every window, by first word.

    Explode these lists with an outer explode only: a plain one adds a filter on
    the list, which Spark moves below and computes anew for every word.
    """
    runs = {w: (w + 1) // 2 for w in widths}
    for run in sorted(set(runs.values())):
        parts = ", ".join(f"words[i + {j}]" for j in range(run))
        table = table.withColumn(f"runs{run}", F.expr(
            f"CASE WHEN size(words) >= {run} THEN transform(sequence(0, size(words) - {run}), i -> xxhash64({parts})) ELSE array() END"))
    for width, run in runs.items():
        span = width - run + 1
        if span == 1:
            table = table.withColumn(f"prints{width}", F.col(f"runs{run}"))
            continue
        low = ", ".join(f"runs{run}[i + {j}]" for j in range(span))
        table = table.withColumn(f"prints{width}", F.expr(
            f"CASE WHEN size(words) >= {width} THEN transform(sequence(0, size(words) - {width}), i -> least({low})) ELSE array() END"))
    return table


def spans(table: DataFrame, widths: list[int], *keep: str) -> DataFrame:
    """One row per window: ``keep``, its first word, width, fingerprint and a 128-bit hash of its words."""
    out = None
    for width in widths:
        rows = table.select(*keep, "words", F.posexplode_outer(f"prints{width}").alias("at", "print")).select(
            *keep, "at", F.lit(width).alias("width"), "print", F.array_join(F.slice("words", F.col("at") + 1, width), " ").alias("span"))
        out = rows if out is None else out.union(rows)
    return out.select(*keep, "at", "width", "print", F.xxhash64("span").alias("h1"), F.xxhash64("width", "span").alias("h2"))


def mark_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """doc_id, text_hash, n_words, n_hit (words inside shared windows) and items (sorted ids) of every row."""
    items = materialize(benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0), "items")
    widths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(width))).distinct().collect()]  # at most ``width`` values
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    counted = own.select("doc_id", "text_hash", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(CASED_WORD)).cast("bigint").alias("n_words"))
    if not widths:
        return counted.select("*", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    known = spans(fingerprints(items, widths), widths, "item_id", "words").where(
        (F.col("width") == F.least(F.size("words"), F.lit(width))) & F.col("print").isNotNull())
    known = materialize(known.groupBy("print", "h1", "h2").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids")), "windows")

    worded = fingerprints(own.select("doc_id", "text_hash", words_of(F.col("text")).alias("words")), widths)
    every = F.array_distinct(F.concat(*[f"prints{w}" for w in widths]))
    wanted = sent_if_small(known.select("print").distinct(), 8)
    touched = materialize(worded.select("doc_id", "text_hash", F.explode_outer(every).alias("print")).join(wanted, "print", "left_semi")
                          .select("doc_id", "text_hash").distinct(), "touched")

    few = sent_if_small(touched.select(F.struct("doc_id", "text_hash").alias("own")), 24)
    again = own.join(few, F.struct("doc_id", "text_hash") == F.col("own"), "left_semi")
    again = fingerprints(again.select("doc_id", "text_hash", words_of(F.col("text")).alias("words")), widths)
    size = F.lit(40) + F.coalesce(F.aggregate("ids", F.lit(0), lambda n, i: n + F.octet_length(i) + 16), F.lit(0))
    hits = spans(again, widths, "doc_id", "text_hash").join(sent_if_small(known, size), ["print", "h1", "h2"])
    found = hits.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("at", (F.col("at") + F.col("width")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
    n_hit = F.expr("""aggregate(spans, struct(0 AS covered, 0 AS reach), (a, s) -> struct(
        a.covered + greatest(0, s.end - greatest(s.at, a.reach)) AS covered, greatest(a.reach, s.end) AS reach), a -> a.covered)""")
    found = found.select(F.struct("doc_id", "text_hash").alias("own"), n_hit.cast("bigint").alias("n_hit"), "items")
    return (counted.join(found, F.struct("doc_id", "text_hash") == F.col("own"), "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
