"""Document quality rules compiled into one projection.

``THRESHOLDS`` lists the allowed range of each measure; ``judged`` turns the
table into SQL conditions over measures that are SQL expressions themselves,
so the whole verdict runs inside Spark without user functions.

Defined cases: a null text has no words and fails; a ratio with nothing to
divide by is 0; repeated rows repeat their verdict; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Frequent words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in a is that it for was with on as be by this are from "
              "der die das und den von zu mit sich des ein nicht auf für "
              "le la les et des un une du que est dans pour qui par "
              "el los las en y se del con una su al lo").split()

#: Measure, least and most allowed value (None: open).
THRESHOLDS = (
    ("n_words", 50, None),
    ("mean_word_length", 2, 14),
    ("symbols_per_word", None, 0.3),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.5),
    ("repeat_word_ratio", None, 0.5),
    ("shouted_ratio", None, 0.6),
)

MEASURES = {
    "n_words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "stop_word_ratio": "n_stop_words / greatest(n_words, 1)",
    "dup_line_ratio": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_ratio": "n_repeat_words / greatest(n_words, 1)",
    "shouted_ratio": "n_capitals / greatest(word_chars, 1)",
}


def judged(thresholds=THRESHOLDS) -> Column:
    """Whether every measure lies in its range."""
    parts = [f"({MEASURES[name]}) {sign} {bound}" for name, least, most in thresholds
             for sign, bound in ((">=", least), ("<=", most)) if bound is not None]
    return F.expr(" AND ".join(parts) or "true")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the measures use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
    # windows of three words in order of their hash, so equal ones are neighbours
    windows = split.withColumn("windows", F.expr("""
        CASE WHEN size(words) > 2 THEN sort_array(transform(sequence(0, size(words) - 3),
            i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS at)))
        ELSE array() END"""))
    again = windows.withColumn("again", F.expr("""
        array_sort(array_distinct(flatten(filter(
            zip_with(windows, slice(windows, 2, greatest(size(windows), 1)),
                     (a, b) -> CASE WHEN a.h = b.h THEN array(a.at, b.at) END), p -> p IS NOT NULL))))"""))
    # a repeated window adds its words up to the start of the next one
    covered = F.expr("""aggregate(zip_with(again, slice(again, 2, greatest(size(again), 1)),
        (a, b) -> least(3, coalesce(b - a, 3))), 0, (total, n) -> total + n)""")
    counts = F.struct(
        F.size("words").cast("bigint").alias("n_words"), F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        covered.cast("bigint").alias("n_repeat_words"), F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"))
    # an outer generator keeps later filters from being moved below and computing the lists again for each element
    return again.select("doc_id", F.inline_outer(F.array(counts)))


def apply_rules(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """doc_id, the counts, base_failed (too short or mostly repeated) and kept."""
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return measured(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & judged(thresholds))
