"""Risk and performance metrics of daily equity series.

Input is any equity table with one row per series key and trade_date
(``run_id, model, symbol, strategy_id`` by default) and a ``capital``
column (joined from the strategy table).  Each metric is a window pass
over the series in date order followed by one aggregate per series.

Three conventions are kept apart: the percent metrics (equity_metrics),
the fee-aware summary (net_metrics, positive drawdown, yearly Sharpe) and
the fraction-based metrics of daily returns (returns_metrics).
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.columns import RUN_KEYS, SERIES_KEYS
from signalframe.functions import corrected_kurtosis, corrected_skewness
from signalframe.operators.stats import exact_median
from signalframe.session import spread


def _w(keys):
    return Window.partitionBy(*keys).orderBy("trade_date")


def with_capital(equity: DataFrame, strategies: DataFrame) -> DataFrame:
    """Attach each strategy's starting capital (the strategy table is small and fixed)."""
    small = strategies.select("strategy_id", "capital")
    return equity.join(small, "strategy_id")


def daily_returns(equity: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """r = equity / previous equity - 1 (null on each series' first row)."""
    keys = keys or SERIES_KEYS
    prev = F.lag("equity").over(_w(keys))
    return equity.withColumn("r", F.try_divide(F.col("equity"), F.when(prev != 0, prev)) - 1)


def drawdown_series(equity: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily drawdown in percent from the running peak of equity."""
    keys = keys or SERIES_KEYS
    peak = F.max("equity").over(_w(keys).rowsBetween(Window.unboundedPreceding, 0))
    return equity.select(*keys, "trade_date",
                         (F.lit(100.0) * F.try_divide(F.col("equity") - peak, peak)).alias("drawdown"))


def equity_metrics(equity: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Total and annual return, volatility, Sharpe, maximum drawdown, final value (percent)."""
    keys = keys or SERIES_KEYS
    w = _w(keys)
    peak = F.max("equity").over(w.rowsBetween(Window.unboundedPreceding, 0))
    x = daily_returns(equity, keys).withColumn(
        "dd", F.lit(100.0) * F.try_divide(F.col("equity") - peak, peak))
    agg = x.groupBy(*keys).agg(
        F.max_by("equity", "trade_date").alias("final_value"),
        F.first("capital").alias("capital"),
        F.coalesce(F.avg("r"), F.lit(0.0)).alias("mean_r"),
        F.coalesce(F.stddev_pop("r"), F.lit(0.0)).alias("std_r"),
        F.min("dd").alias("max_drawdown"),
    )
    annual = F.lit(100.0 * 252) * F.col("mean_r")
    vol = F.lit(100.0 * math.sqrt(252)) * F.col("std_r")
    return agg.select(
        *keys,
        (F.lit(100.0) * (F.col("final_value") - F.col("capital")) / F.col("capital")).alias("total_return"),
        annual.alias("annual_return"),
        vol.alias("volatility"),
        F.when(vol == 0, F.lit(0.0)).otherwise((annual - 2) / vol).alias("sharpe"),
        "max_drawdown", "final_value",
    )


def yearly_sharpe(equity: DataFrame, keys: list[str] | None = None, risk_free: float = 0.01) -> DataFrame:
    """Sharpe ratio of calendar-year returns (first year against capital);
    null with one year or no variation."""
    keys = keys or SERIES_KEYS
    years = equity.groupBy(*keys, F.year("trade_date").alias("year")).agg(
        F.max_by("equity", "trade_date").alias("year_end"), F.first("capital").alias("capital"))
    prev = F.coalesce(F.lag("year_end").over(Window.partitionBy(*keys).orderBy("year")), F.col("capital"))
    yr = years.withColumn("ret", F.col("year_end") / prev - 1)
    agg = yr.groupBy(*keys).agg(F.avg(F.col("ret") - risk_free).alias("m"),
                                F.stddev_pop("ret").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(*keys, F.when((F.col("n") > 1) & (F.col("s") != 0),
                                    F.col("m") / F.col("s")).alias("sharpe"))


def trade_stats(series: DataFrame, trades: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trades opened (open one included), won (net profit >= 0), lost, win rate in percent.

    ``series`` lists the series keys (every series gets a row, zeros when it
    never traded); ``trades`` needs ``sell_date`` and ``net_profit`` (null while open).
    """
    keys = keys or SERIES_KEYS
    t = trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("sell_date").isNotNull() & (F.col("net_profit") >= 0)).alias("won"),
        F.count_if(F.col("sell_date").isNotNull() & (F.col("net_profit") < 0)).alias("lost"))
    j = series.select(*keys).distinct().join(t, on=keys, how="left")
    trades_n = F.coalesce("trades", F.lit(0)).cast("bigint")
    won = F.coalesce("won", F.lit(0)).cast("bigint")
    return j.select(*keys, trades_n.alias("trades"), won.alias("won"),
                    F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost"),
                    (F.lit(100.0) * won / F.greatest(trades_n, F.lit(1))).alias("win_rate"))


def net_metrics(equity: DataFrame, trades: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Return, final value, yearly Sharpe, drawdown as a positive percent, trade counts.

    ``trades`` is as for :func:`trade_stats`; a position bought and held is a trade
    that never closes (:func:`signalframe.operators.trades.held_positions`).
    """
    keys = keys or SERIES_KEYS
    em = equity_metrics(equity, keys)
    ys = yearly_sharpe(equity, keys)
    ts = trade_stats(equity, trades, keys)
    return em.join(ys, keys).join(ts, keys).select(
        *keys, "total_return", "final_value", ys["sharpe"],
        (F.lit(0.0) - F.col("max_drawdown")).alias("max_drawdown"), "trades", "won", "lost", "win_rate")


def log_return_summary(equity: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """ln(last / first equity), bars, mean log return per bar, compounded over 252 bars."""
    keys = keys or SERIES_KEYS
    agg = equity.groupBy(*keys).agg(F.max_by("equity", "trade_date").alias("last"),
                                    F.min_by("equity", "trade_date").alias("first"),
                                    F.count(F.lit(1)).alias("bars"))
    lr = F.log(F.col("last") / F.col("first"))
    return agg.select(*keys, lr.alias("log_return"), F.col("bars").cast("bigint").alias("bars"),
                      (lr / F.col("bars")).alias("mean_log_return"),
                      (F.exp(F.lit(252.0) * lr / F.col("bars")) - 1).alias("annual_log_return"))


def _compounded(equity: DataFrame, keys: list[str]) -> DataFrame:
    """Daily returns with the compounded path w_t = prod(1 + r) and its running peak.

    A day without a return leaves both as they were, null before the first return.
    """
    upto = _w(keys).rowsBetween(Window.unboundedPreceding, 0)
    x = daily_returns(equity, keys).withColumn("w", F.product(1 + F.col("r")).over(upto))
    return x.withColumn("peak", F.max("w").over(upto))


def returns_max_drawdown(equity: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Lowest (w - peak) / peak of the compounded return path; 0 without returns or where a key is null."""
    keys = keys or SERIES_KEYS
    dd = _compounded(equity, keys).groupBy(*keys).agg(F.min((F.col("w") - F.col("peak")) / F.col("peak")).alias("mdd"))
    named = reduce(and_, [F.col(k).isNotNull() for k in keys])
    return dd.select(*keys, F.coalesce(F.when(named, F.col("mdd")), F.lit(0.0)).alias("max_drawdown"))


def returns_metrics(equity: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Compound and annual return, volatility, Sharpe, drawdown, positive share and
    corrected moments, all from daily fractional returns."""
    keys = keys or SERIES_KEYS
    x = _compounded(equity, keys)
    agg = x.groupBy(*keys).agg(
        F.count("r").alias("n"),
        F.product(1 + F.col("r")).alias("growth"),
        F.avg("r").alias("mean"),
        F.stddev_samp("r").alias("std"),
        F.avg((F.col("r") > 0).cast("double")).alias("positive_share"),
        F.skewness("r").alias("g1"),
        F.kurtosis("r").alias("g2"),
        F.min((F.col("w") - F.col("peak")) / F.col("peak")).alias("mdd"),
    )
    base = equity.select(*keys).distinct().join(agg, keys, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    total = F.coalesce(F.col("growth"), F.lit(1.0)) - 1
    sharpe = F.when(F.col("std") == 0, F.lit(0.0)).otherwise(
        F.lit(math.sqrt(252)) * F.col("mean") / F.col("std"))
    return base.select(
        *keys, total.alias("total"),
        F.when(n > 0, F.pow(1 + total, F.lit(252.0) / n) - 1).alias("annual"),
        (F.lit(math.sqrt(252)) * F.col("std")).alias("volatility"),
        sharpe.alias("sharpe"),
        F.coalesce("mdd", F.lit(0.0)).alias("max_drawdown"),
        "positive_share",
        corrected_skewness(n, F.col("g1")).alias("skewness"),
        corrected_kurtosis(n, F.col("g2")).alias("kurtosis"),
    )


def compare_strategies(metrics: DataFrame, strategies: DataFrame) -> DataFrame:
    """One row per strategy and series, best total return first (ties: smaller id).

    The metrics can be a union of strategy kinds, so a series' rows are brought together first.
    """
    names = strategies.select("strategy_id", "name")
    j = spread(metrics.join(names, "strategy_id"), *RUN_KEYS)
    w = Window.partitionBy("run_id", "model", "symbol").orderBy(F.desc("total_return"), "strategy_id")
    return j.select("run_id", "model", "symbol", F.row_number().over(w).cast("int").alias("position"),
                    "strategy_id", "name", "total_return", "sharpe", "max_drawdown", "final_value")


def strategy_sweep(metrics: DataFrame) -> DataFrame:
    """Per strategy: series count, mean and median return, share positive, mean drawdown.

    A strategy's rows grow with the number of series, so the median is the
    distributed exact one (:func:`signalframe.operators.stats.exact_median`).
    """
    agg = metrics.groupBy("strategy_id").agg(
        F.count(F.lit(1)).alias("series"),
        F.avg("total_return").alias("mean_total_return"),
        F.avg((F.col("total_return") > 0).cast("double")).alias("share_positive"),
        F.avg("max_drawdown").alias("mean_max_drawdown"),
    )
    med = exact_median(metrics, ["strategy_id"], "total_return")
    return agg.join(med, "strategy_id", "left").select(
        "strategy_id", "series", "mean_total_return", F.col("median").alias("median_total_return"),
        "share_positive", "mean_max_drawdown")
