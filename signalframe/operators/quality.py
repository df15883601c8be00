"""Data-quality checks on bar series, all computed in one aggregate per check.

Every function takes a bars table (one row per symbol and trade_date, value
columns typed double with NaN already null) and returns a small report keyed
by symbol.  Reports are built from conditional counts inside a single
``groupBy(symbol)``, then unpivoted, so each check scans the bars once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.columns import KEY, PRICE_COLUMNS, VALUE_COLUMNS
from signalframe.functions import corrected_kurtosis, corrected_skewness, finite

OHLC_RULE_NAMES = ["high_ge_open", "high_ge_close", "low_le_open", "low_le_close"]


def ohlc_rules() -> dict[str, Column]:
    """The four open-high-low-close ordering rules by name."""
    return {
        "high_ge_open": F.col("high") >= F.col("open"),
        "high_ge_close": F.col("high") >= F.col("close"),
        "low_le_open": F.col("low") <= F.col("open"),
        "low_le_close": F.col("low") <= F.col("close"),
    }

ZERO_CHECK_COLUMNS = ["vol", "amount", "close", "open", "high", "low"]


def _unpivot(agg: DataFrame, keys: list[str], label: str, names: list[str],
             value: str) -> DataFrame:
    """Wide per-key counts (one column per name) to (keys, label, value) rows."""
    return agg.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(n).alias(label), F.col(f"`{n}`").alias(value))
                            for n in names])).alias("u"),
    ).select(*keys, "u.*")


def price_violations(bars: DataFrame) -> DataFrame:
    """Non-positive prices per symbol and price column; null passes, -inf counts."""
    agg = bars.groupBy("symbol").agg(
        *[F.count_if(F.col(c) <= 0).alias(c) for c in PRICE_COLUMNS])
    return _unpivot(agg, ["symbol"], "column", PRICE_COLUMNS, "n_bad")


def _rule_broken(rule: Column) -> Column:
    return ~F.coalesce(rule, F.lit(False))


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Bars breaking each open-high-low-close rule; a null operand breaks it."""
    agg = bars.groupBy("symbol").agg(
        *[F.count_if(_rule_broken(r)).alias(n) for n, r in ohlc_rules().items()])
    return _unpivot(agg, ["symbol"], "rule", OHLC_RULE_NAMES, "n_bad")


def bar_is_valid() -> Column:
    """No non-positive price and no broken OHLC rule (nulls break the rules)."""
    no_bad_price = ~reduce(lambda a, b: a | b,
                           [F.coalesce(F.col(c) <= 0, F.lit(False)) for c in PRICE_COLUMNS])
    ohlc_ok = reduce(lambda a, b: a & b, [F.coalesce(r, F.lit(False)) for r in ohlc_rules().values()])
    return no_bad_price & ohlc_ok


def bar_is_complete() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in VALUE_COLUMNS])


class InvalidBarsError(ValueError):
    """Raised by :func:`clean_bars` in ``raise`` mode when any bar is implausible."""


def clean_bars(bars: DataFrame, on_invalid: str = "raise",
               symbols: list[str] | None = None) -> DataFrame:
    """Complete, plausible bars for modelling.

    ``on_invalid='raise'`` fails when any bar of the requested symbols has a
    non-positive price or breaks an OHLC rule; ``'drop'`` removes such bars.
    Either way rows with a null among the 32 value columns are dropped;
    infinities are kept.
    """
    if on_invalid not in ("raise", "drop"):
        raise ValueError("on_invalid must be 'raise' or 'drop'")
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    if on_invalid == "raise":
        bad = bars.where(~bar_is_valid())
        if not bad.isEmpty():
            # the message names a bounded sample of the offending symbols
            counts = removed_bar_counts(bars).where(F.col("invalid") > 0).orderBy("symbol").limit(20).collect()
            raise InvalidBarsError(
                "implausible bars (first symbols): " + ", ".join(f"{r.symbol}={r.invalid}" for r in counts))
    return bars.where(bar_is_valid() & bar_is_complete()).select(*KEY, *VALUE_COLUMNS)


def removed_bar_counts(bars: DataFrame) -> DataFrame:
    """Bars removed by cleaning per symbol: invalid, incomplete-but-valid, total."""
    valid = bar_is_valid()
    return bars.groupBy("symbol").agg(
        F.count_if(~valid).alias("invalid"),
        F.count_if(valid & ~bar_is_complete()).alias("incomplete"),
        F.count_if(~(valid & bar_is_complete())).alias("removed"),
    )


def _duplicate_rows(bars: DataFrame) -> DataFrame:
    """Bars whose 32 values equal those of an earlier bar of the same symbol."""
    return (
        bars.groupBy("symbol", F.struct(*VALUE_COLUMNS).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("symbol")
        .agg((F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"))
    )


def _missing_cells() -> Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in VALUE_COLUMNS])


def quality_report(bars: DataFrame) -> DataFrame:
    """Per symbol: rows, columns, missing cells, duplicate rows and date range."""
    base = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(_missing_cells()).cast("bigint").alias("missing_values"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return base.join(_duplicate_rows(bars), "symbol", "left").select(
        "symbol", "total_rows", F.lit(len(VALUE_COLUMNS)).alias("total_columns"),
        "missing_values", F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        "first_date", "last_date",
    )


def quality_issues(bars: DataFrame) -> DataFrame:
    """Every non-zero finding per symbol: missing, duplicates, infinities, zeros."""
    inf = F.lit(float("inf"))
    findings = [("missing", None, F.sum(_missing_cells()))]
    findings += [("infinite", c, F.count_if(F.abs(F.col(c)) == inf)) for c in VALUE_COLUMNS]
    findings += [("zero", c, F.count_if(F.col(c) == 0)) for c in ZERO_CHECK_COLUMNS]
    names = [f"f{i}" for i in range(len(findings))]
    agg = bars.groupBy("symbol").agg(*[e.alias(n) for (_, _, e), n in zip(findings, names)])
    long = agg.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(issue).alias("issue"), F.lit(col).cast("string").alias("column"),
                 F.col(n).cast("bigint").alias("n"))
        for (issue, col, _), n in zip(findings, names)])).alias("u")).select("symbol", "u.*")
    dups = _duplicate_rows(bars).select(
        "symbol", F.lit("duplicates").alias("issue"), F.lit(None).cast("string").alias("column"),
        F.col("duplicate_rows").alias("n"))
    return long.unionByName(dups).where(F.col("n") > 0)


def series_coverage(bars: DataFrame) -> DataFrame:
    """Per symbol: rows, first and last date, calendar days, years, usable columns."""
    agg = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        reduce(lambda a, b: a + b,
               [(F.count(c) > 0).cast("int") for c in VALUE_COLUMNS]).alias("n_features"),
    )
    days = F.datediff("last_date", "first_date")
    return agg.select("symbol", "rows", "first_date", "last_date", days.alias("days"),
                      (days / F.lit(365.25)).alias("years"), "n_features")


def missing_profile(bars: DataFrame) -> DataFrame:
    """Null count and percent per symbol and column, for columns with any null."""
    agg = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in VALUE_COLUMNS])
    long = _unpivot(agg, ["symbol", "__rows"], "column", VALUE_COLUMNS, "missing")
    return long.where(F.col("missing") > 0).select(
        "symbol", "column", F.col("missing").cast("bigint").alias("missing"),
        F.bround(F.lit(100.0) * F.col("missing") / F.col("__rows"), 2).alias("missing_pct"))


def unpivot_values(df: DataFrame, keys: list[str], columns: list[str],
                   name: str = "column", value: str = "x") -> DataFrame:
    """Long form (keys, column, x) of the given value columns."""
    return df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                            for c in columns])).alias("u"),
    ).select(*keys, "u.*")


def describe_numeric(df: DataFrame, keys: list[str] | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, max, corrected skewness and kurtosis per
    key and column, over non-null finite values.

    Moments use Spark's streaming central-moment aggregates (stable for
    large values) and are corrected for sample bias afterwards.
    """
    keys = keys or ["symbol"]
    columns = columns or VALUE_COLUMNS
    long = unpivot_values(df, keys, columns)
    x = F.when(finite("x"), F.col("x"))
    agg = long.groupBy(*keys, "column").agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.skewness(x).alias("g1"),
        F.kurtosis(x).alias("g2"),
    )
    n = F.col("count").cast("double")
    return agg.select(
        *keys, "column", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "max",
        corrected_skewness(n, F.col("g1")).alias("skewness"),
        corrected_kurtosis(n, F.col("g2")).alias("kurtosis"),
    )
