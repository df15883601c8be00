"""Mixing of sources to target amounts of words by entropy balancing.

Each document gets a rate, the expected number of its copies.  Of all rates
that give every source its target, those closest to 1 in relative entropy,
counted per word, are exponentials of one multiplier per constraint.  Newton
steps on the convex dual find the multipliers: each step sums the tilted words
of every constraint in Spark and moves its multiplier by residual over mass.
Documents can be held to several sets of constraints at once, for example
sources and languages; the sets then take turns until all hold.

Rates are rounded to whole copies in order of size, so the documents picked for
another copy stand for those passed over, and the start of the count is the one
of ``PHASES`` that comes nearest to the target.

Defined cases: a null text has size 0; a null source is a source of its own,
last in order; rows that repeat an id are documents of their own; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.joins import sent_if_small
from signalframe.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
PHASES = 32
#: Documents of a source are ranked within size classes of about 3 % and this many parts of each.
CLASS_STEPS, CLASS_PARTS = 32, 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """source, source_size and target from one row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words by weight.  A target stops at ``most`` times its
    source; what is left over is shared again by the others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    # sources reach their cap in order of cap per weight; the level is what a unit of weight gets once they have
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.lit(share) * F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    levels = weighed.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(Window.partitionBy())).select(
        "source", F.col("source_size").cast("bigint").alias("source_size"),
        F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target"))


def tilted(cells: DataFrame, constraints: dict[str, DataFrame], passes: int = 60, near: float = 1e-10) -> DataFrame:
    """Add ``rate`` to ``cells`` (constraint columns and ``size``).

    ``constraints`` maps a column to a table (column, target).  All documents of
    a cell share its constraints and so its rate.
    """
    now = cells.withColumn("log_rate", F.lit(0.0))
    for _ in range(passes):
        worst = 0.0
        for column, targets in constraints.items():
            key = F.struct(F.col(column))  # structs of nulls are equal
            mass = now.groupBy(key.alias("key")).agg(F.sum(F.col("size") * F.exp("log_rate")).alias("mass"))
            step = mass.join(targets.select(key.alias("key"), "target"), "key").select(
                "key", F.when(F.col("mass") > 0, F.greatest(F.lit(-4.0), F.col("target") / F.col("mass") - 1)).otherwise(0.0).alias("step"))
            now = materialize(now.withColumn("key", key).join(step, "key").withColumn(
                "log_rate", F.col("log_rate") + F.col("step")).drop("key"), "tilt")
            worst = max(worst, now.agg(F.max(F.abs("step"))).first()[0] or 0.0)
            now = now.drop("step")
        if worst <= near:
            break
    return now.withColumn("rate", F.round(F.exp("log_rate"), 8)).drop("log_rate")


def per_source(table: DataFrame) -> DataFrame:
    """A table of few rows for each source (``key``), stored and sent to all tasks if small, so no large source fills one task."""
    return sent_if_small(materialize(table, "per-source"), F.coalesce(F.octet_length("key.source"), F.lit(0)) + 80)


def copies_of(docs: DataFrame, most: int = 2) -> DataFrame:
    """Round ``rate`` to ``copies``; docs has doc_id, source, size, rate and target (the source's words)."""
    part = ["source", "class", "part"]
    dealt = docs.withColumn("class", F.floor(F.log(F.col("size") + 1.0) * CLASS_STEPS)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(CLASS_PARTS)))
    counts = dealt.groupBy(*part).agg(F.count("*").alias("count"))
    before = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_source(counts.select(F.struct(*part).alias("key"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy(*part).orderBy(F.xxhash64("doc_id"), "doc_id", "size"))
    ranked = dealt.withColumn("place", place).join(offsets, F.struct(*part) == F.col("key")).withColumn("place", F.col("place") + F.col("offset"))
    whole = F.floor("rate")
    rest = F.col("rate") - whole

    def copies(phase):
        upto = lambda place: F.floor(rest * place + phase)
        return F.least(F.lit(most), whole + upto(F.col("place")) - upto(F.col("place") - 1)).cast("int")

    ranked = materialize(ranked.select("doc_id", "source", "size", "rate", "target", "place"), "ranked")
    sums = ranked.groupBy("source").agg(F.first("target").alias("target"), *[
        F.sum(F.col("size") * copies(p / PHASES)).alias(f"s{p}") for p in range(PHASES)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{p}") - F.col("target")).alias("off"), F.lit(p / PHASES).alias("phase"))
                                 for p in range(PHASES)]))["phase"]
    phases = per_source(sums.select(F.struct("source").alias("key"), best.alias("phase")))
    return ranked.join(phases, F.struct("source") == F.col("key")).select(
        "doc_id", "source", "size", copies(F.col("phase")).alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken (size times copies) of every row."""
    sized = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    cells = materialize(sized.groupBy("source").agg(F.sum("size").alias("size")), "cells")
    targets = materialize(source_targets(cells.withColumnRenamed("size", "source_size"), weights, share, most), "targets")
    rates = tilted(cells, {"source": targets}).select(F.struct("source").alias("key"), "rate")
    known = per_source(targets.select(F.struct("source").alias("own"), "source_size", "target").join(rates, F.col("own") == F.col("key")).drop("own"))
    rated = sized.join(known, F.struct("source") == F.col("key")).drop("key")
    chosen = copies_of(rated, most)
    return (chosen.join(known.drop("rate"), F.struct("source") == F.col("key"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))
