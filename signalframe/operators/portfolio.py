"""One portfolio over many instruments, rebalanced on every scored day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.columns import KEY
from signalframe.functions import finite

PORTFOLIO_KEYS = ["run_id", "model"]


def next_close_returns(closes: DataFrame) -> DataFrame:
    """Return from each usable close to the symbol's next one; the last close has none and is left out."""
    following = F.lead("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    usable = closes.where(finite("close") & (F.col("close") > 0))
    return usable.select(*KEY, (following / F.col("close") - 1).alias("next_return")).where(F.col("next_return").isNotNull())


def portfolio_backtest(test_bars: DataFrame, closes: DataFrame, capital: float = 100_000.0, commission: float = 0.001) -> DataFrame:
    """Hold the instruments predicted to rise in equal parts and pay for every change of weight.

    Each held position adds its weight on its own day and takes it off on the
    portfolio's next day, so the changes of a day are sums by symbol: also for symbols
    that leave or were never scored again, and without ordering any symbol's rows.
    Only the days of a portfolio are ordered, and the calendar bounds them.
    """
    rows = test_bars.join(next_close_returns(closes), KEY)
    held = F.col("signal") == 1
    days = rows.groupBy(*PORTFOLIO_KEYS, "trade_date").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(held).alias("held"),
        F.coalesce(F.avg(F.when(held, F.col("next_return"))), F.lit(0.0)).alias("gross"), F.avg("next_return").alias("market_return"))
    order = Window.partitionBy(*PORTFOLIO_KEYS).orderBy("trade_date")
    days = days.withColumn("day", F.row_number().over(order))
    weight = 1 / F.col("held")
    moves = F.array(F.struct("day", weight.alias("change")), F.struct((F.col("day") + 1).alias("day"), (-weight).alias("change")))
    changes = (rows.where(held).join(days.select(*PORTFOLIO_KEYS, "trade_date", "day", "held"), [*PORTFOLIO_KEYS, "trade_date"])
               .select(*PORTFOLIO_KEYS, "symbol", F.explode(moves).alias("m"))
               .groupBy(*PORTFOLIO_KEYS, "symbol", "m.day").agg(F.abs(F.sum("m.change")).alias("change"))
               .groupBy(*PORTFOLIO_KEYS, "day").agg(F.sum("change").alias("turnover")))
    out = days.join(changes, [*PORTFOLIO_KEYS, "day"], "left").withColumn("turnover", F.coalesce("turnover", F.lit(0.0)))
    out = out.withColumn("net_return", F.col("gross") - commission * F.col("turnover"))
    growth = F.product(1 + F.col("net_return")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return out.select(*PORTFOLIO_KEYS, "trade_date", "scored", "held", "turnover", "net_return", (capital * growth).alias("equity"), "market_return")
