"""How features order instruments, and how far they drift from what models learnt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.session import spread


def long_features(table: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """One row per feature value: the columns ``keep``, feature and x."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    return table.select(*keep, F.explode(values).alias("v")).select(*keep, "v.*")


def mean_rank(column: str, keys: list[str]) -> Column:
    """Rank within the keys; equal values share the mean of their ranks."""
    w = Window.partitionBy(*keys).orderBy(column)
    return F.rank().over(w) + (F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.currentRow)) - 1) / 2


def factor_ic(table: DataFrame, features: list[str], min_symbols: int = 5) -> DataFrame:
    """Rank correlation of each feature with the next return across instruments, summed up over days.

    Ranks are taken within a feature and day, so a task orders no more values
    than there are instruments.  A day counts with ``min_symbols`` instruments
    or more where neither side is constant.
    """
    keys = ["feature", "trade_date"]
    rows = long_features(table, features, ["trade_date", "next_return"]).where(~F.isnan("x") & ~F.isnan("next_return"))
    ranked = rows.select(*keys, mean_rank("x", keys).alias("a"), mean_rank("next_return", keys).alias("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b")) & (F.count(F.lit(1)) >= min_symbols)
    correlation = F.covar_pop("a", "b") / (F.stddev_pop("a") * F.stddev_pop("b"))  # F.corr fails on a constant side
    daily = ranked.groupBy(*keys).agg(F.when(varied, correlation).alias("ic")).where(F.col("ic").isNotNull())
    found = daily.groupBy("feature").agg(F.count(F.lit(1)).alias("days"), F.avg("ic").alias("mean_ic"), F.stddev_pop("ic").alias("std_ic"),
                                         F.avg((F.col("ic") > 1e-9).cast("double")).alias("share_positive"))
    every = table.sparkSession.range(1).select(F.explode(F.lit(features)).alias("feature"))
    return every.join(found, "feature", "left").select(
        "feature", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), "mean_ic", "std_ic",
        F.when(F.col("std_ic") >= 1e-9, F.col("mean_ic") / F.col("std_ic")).alias("ir"), "share_positive")


def feature_shift(split: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """Largest gap between the cumulative shares of each feature's training and test values (0 to 1).

    The values, many times more than the rows, are spread and ordered once.  Features
    travel as their positions, and equal values share the totals of the last of them.
    """
    keys = [*(keys or ["symbol"]), "feature"]
    counted = lambda part: ((F.col("split") == part) & F.col("x").isNotNull() & ~F.isnan("x")).cast("int")
    parts = {part: F.coalesce(counted(part), F.lit(0)).alias(part) for part in ("train", "test")}
    values = split.select(*keys[:-1], "split", F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("feature", "x"))
    values = spread(values.select(*keys, "x", *parts.values()), *keys)
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda part: F.try_divide(F.sum(part).over(upto), F.sum(part).over(whole))
    found = values.withColumn("gap", F.abs(share("train") - share("test"))).groupBy(*keys).agg(
        F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"), F.max("gap").alias("shift"))
    return found.withColumn("feature", F.element_at(F.lit(features), F.col("feature") + 1))
