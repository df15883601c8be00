"""From stored predictions to trades and daily account values.

Strategies are rows of a parameter table (capital, commission, position
size, confidence threshold, stop-loss, take-profit, exit-on-signal), so one
job backtests every strategy against every (run_id, model, symbol) series.

Whole-share sizes depend on earlier cash and exits depend on the entry
price, so one trade follows from the last.  A grouped pandas task takes one
series (one model's test period of one instrument, bounded by the calendar),
searches its day arrays for the next entry and the next exit, and emits the
trades.  Daily cash, shares and equity are then rebuilt with Spark: fills
and days go through one running-sum window.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.columns import RUN_KEYS, SERIES_KEYS
from signalframe.functions import finite
from signalframe.session import spread

SETTING_TYPES = {"strategy_id": "bigint", "exit_on_signal": "boolean"}

TRADE_SCHEMA = (
    "run_id bigint, model string, symbol string, strategy_id bigint, trade_no int, "
    "buy_date date, buy_fill_date date, buy_price double, size bigint, sell_date date, "
    "sell_price double, buy_fee double, sell_fee double"
)


def attach_signals(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Test bars: each stored prediction (copies once) with its day's open and close.

    Bars need open and close present, finite and positive.  signal is the
    predicted class; confidence the probability, or 1.0 when none is given.

    Both sides grow with the data, so neither is broadcast, and the predictions are
    spread by day before their copies are dropped.
    """
    s = spread(scores, "symbol", "trade_date").dropDuplicates(["run_id", "model", "symbol", "trade_date"])
    ok = finite("open") & finite("close") & (F.col("open") > 0) & (F.col("close") > 0)
    b = bars.where(ok).select("symbol", "trade_date", "open", "close")
    return s.join(b.hint("merge"), on=["symbol", "trade_date"], how="inner").select(
        "run_id", "model", "symbol", "trade_date", "open", "close",
        F.col("predicted").alias("signal"),
        F.coalesce(F.col("probability"), F.lit(1.0)).alias("confidence"))


def strategy_list(strategies: DataFrame, kind: str) -> list[dict]:
    """The settings of one strategy kind, which every series is traded with."""
    return [r.asDict() for r in strategies.where(F.col("kind") == kind).orderBy("strategy_id").collect()]


def _strategy_array(params: list[dict], fields: list[str]) -> Column:
    """The strategies as one array literal, to pair every bar with every setting."""
    rows = json.dumps([{f: p[f] for f in fields} for p in params])
    return F.from_json(F.lit(rows), "array<struct<" + ", ".join(f"{f}: {SETTING_TYPES.get(f, 'double')}" for f in fields) + ">>")


def with_strategies(bars: DataFrame, params: list[dict], fields: list[str]) -> DataFrame:
    """Each bar once per strategy setting (strategy columns added)."""
    fields = ["strategy_id"] + [f for f in fields if f != "strategy_id"]
    return bars.withColumn("_st", F.explode(_strategy_array(params, fields))).select(
        *bars.columns, *[F.col(f"_st.{f}").alias(f) for f in fields])


def whole_shares(cash, price):
    """Largest whole number n with n x price <= cash (Python numbers)."""
    if not (price > 0) or not (cash > 0):
        return 0
    n = math.floor(cash / price)
    if (n + 1) * price <= cash:
        n += 1
    while n > 0 and n * price > cash:
        n -= 1
    return int(n)


def whole_shares_col(cash: Column, price: Column) -> Column:
    """Largest whole number n with n x price <= cash, as a Spark column."""
    n0 = F.floor(cash / price)
    n = F.when((n0 + 1) * price <= cash, n0 + 1).when(n0 * price > cash, n0 - 1).otherwise(n0)
    return F.when((price > 0) & (cash > 0), F.greatest(n, F.lit(0))).otherwise(F.lit(0)).cast("bigint")


# ------------------------------------------------------------ close-fill rule

def _first(condition: np.ndarray, start: int) -> int | None:
    """The first index from ``start`` on where ``condition`` holds; it covers these indexes only."""
    at = int(condition.argmax()) if len(condition) else 0
    return start + at if len(condition) and condition[at] else None


def _trade_frame(rows: list) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[f.split()[0] for f in TRADE_SCHEMA.split(", ")])


def _close_fill_trades(params: list[dict]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="mergesort")
        dates, close = pdf["trade_date"].tolist(), pdf["close"].to_numpy(dtype="float64")
        buy, sell = (pdf["signal"] == 1).to_numpy(), (pdf["signal"] == 0).to_numpy()
        head = (pdf["run_id"].iloc[0], pdf["model"].iloc[0], pdf["symbol"].iloc[0])
        out = []
        for p in params:
            cash, no = float(p["capital"]), 0
            i = _first(buy & (close <= cash), 0)
            while i is not None:
                no += 1
                size = whole_shares(cash, close[i])
                trade = [*head, p["strategy_id"], no, dates[i], dates[i], close[i], size, None, None, 0.0, 0.0]
                out.append(trade)
                cash -= size * close[i]
                j = _first(sell[i + 1:], i + 1)
                if j is None:
                    break
                cash += size * close[j]
                trade[9:11] = dates[j], close[j]
                i = _first(buy[j + 1:] & (close[j + 1:] <= cash), j + 1)
        return _trade_frame(out)
    return run


def close_fill_trades(test_bars: DataFrame, params: list[dict]) -> DataFrame:
    """Round trips of the all-in close-fill rule: buy at the close on signal 1,
    sell at the close on signal 0; no fees; an open position stays open."""
    cols = ["run_id", "model", "symbol", "trade_date", "close", "signal"]
    return spread(test_bars.select(*cols), *RUN_KEYS).groupBy(*RUN_KEYS).applyInPandas(
        _close_fill_trades(params), TRADE_SCHEMA)


# ------------------------------------------------------------ bracket rule

def _bracket_trades(params: list[dict]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="mergesort")
        dates = pdf["trade_date"].tolist()
        open_, close, sure = (pdf[c].to_numpy(dtype="float64") for c in ("open", "close", "confidence"))
        rise, fall = (pdf["signal"] == 1).to_numpy(), (pdf["signal"] == 0).to_numpy()
        head = (pdf["run_id"].iloc[0], pdf["model"].iloc[0], pdf["symbol"].iloc[0])
        out, last = [], len(dates) - 1  # orders placed on one day fill at the next day's open
        for p in params:
            fee, share = float(p["commission"]), float(p["position_size"])
            wanted = rise & (sure >= (0.5 if p["confidence_threshold"] is None else float(p["confidence_threshold"])))
            cash, no, day = float(p["capital"]), 0, 0
            while day < last:
                size = np.floor(cash * share / close[day:last])
                cost = size * open_[day + 1:]
                i = _first(wanted[day:last] & (size > 0) & (cost + fee * size * open_[day + 1:] <= cash), day)
                if i is None:
                    break
                n, price = int(size[i - day]), open_[i + 1]
                cash -= n * price + fee * n * price
                no += 1
                trade = [*head, p["strategy_id"], no, dates[i], dates[i + 1], price, n, None, None, fee * n * price, 0.0]
                out.append(trade)
                move = (close[i + 1:last] - price) / price
                leave = (move <= float(p["stop_loss"])) | (move >= float(p["take_profit"]))
                j = _first(leave | fall[i + 1:last] if p["exit_on_signal"] else leave, i + 1)
                if j is None:
                    break
                day = j + 1
                trade[9], trade[10], trade[12] = dates[day], open_[day], fee * n * open_[day]
                cash += n * open_[day] - trade[12]
        return _trade_frame(out)
    return run


def bracket_trades(test_bars: DataFrame, params: list[dict]) -> DataFrame:
    """Round trips of the stop-loss / take-profit rule with next-open fills and fees."""
    cols = ["run_id", "model", "symbol", "trade_date", "open", "close", "signal", "confidence"]
    return spread(test_bars.select(*cols), *RUN_KEYS).groupBy(*RUN_KEYS).applyInPandas(
        _bracket_trades(params), TRADE_SCHEMA)


def entry_signals(test_bars: DataFrame, params: list[dict]) -> DataFrame:
    """Bars where the bracket rule may open: signal 1 with confidence >= threshold."""
    x = with_strategies(test_bars, params, ["strategy_id", "confidence_threshold"])
    t = F.coalesce(F.col("confidence_threshold"), F.lit(0.5))
    return x.select(*SERIES_KEYS, "trade_date",
                    ((F.col("signal") == 1) & (F.col("confidence") >= t)).alias("entry"))


# ------------------------------------------------------------ outputs

def trade_table(trades: DataFrame, with_fees: bool) -> DataFrame:
    """Public trade columns; profit and net profit for closed trades only."""
    profit = F.col("size") * (F.col("sell_price") - F.col("buy_price"))
    fees = F.col("buy_fee") + F.coalesce(F.col("sell_fee"), F.lit(0.0))
    base = [*SERIES_KEYS, "trade_no", "buy_date", "buy_price", "size", "sell_date", "sell_price"]
    if not with_fees:
        return trades.select(*base)
    return trades.select(*base, fees.alias("fees"), profit.alias("profit"), (profit - fees).alias("net_profit"))


def _by_series(rows: DataFrame) -> DataFrame:
    """Days of a series together, shuffled before the strategies multiply them and so in smaller partitions."""
    return spread(rows, *RUN_KEYS, finer=2)


def equity_from_trades(test_bars: DataFrame, trades: DataFrame, params: list[dict]) -> DataFrame:
    """Daily cash, shares and equity rebuilt from the fills of ``trades``.

    Every fill becomes a cash and share change on its fill day (a bar day of
    its series).  Fill rows and day rows go into one window over each series,
    fills before the day row of the same date, so a running sum gives the
    position after that day's fills, marked at the close.  No join is
    needed: the day rows are shuffled once, before the strategies multiply them.
    """
    size = F.col("size")
    fills = trades.select(*SERIES_KEYS, F.stack(
        F.lit(2),
        F.col("buy_fill_date"), -(size * F.col("buy_price")) - F.col("buy_fee"), size,
        F.col("sell_date"), size * F.col("sell_price") - F.col("sell_fee"), -size,
    ).alias("trade_date", "dcash", "dshares"), F.lit(0).alias("_day")).where(F.col("trade_date").isNotNull())
    days = test_bars.select(*RUN_KEYS, "trade_date", "close", F.lit(1).alias("_day"))
    rows = _by_series(days.unionByName(fills, allowMissingColumns=True))
    # a day belongs to every strategy, a fill to its own
    own = F.array(F.struct("strategy_id", F.lit(None).cast("double").alias("capital")))
    rows = rows.withColumn("_st", F.explode(
        F.when(F.col("_day") == 1, _strategy_array(params, ["strategy_id", "capital"])).otherwise(own))).select(
        *RUN_KEYS, "_st.*", "trade_date", "_day", "close", "dcash", "dshares")
    w = Window.partitionBy(*SERIES_KEYS).orderBy("trade_date", "_day").rowsBetween(Window.unboundedPreceding, 0)
    j = rows.withColumns({
        "cash": F.col("capital") + F.coalesce(F.sum("dcash").over(w), F.lit(0.0)),
        "shares": F.coalesce(F.sum("dshares").over(w), F.lit(0)).cast("bigint"),
    }).where(F.col("_day") == 1)
    return j.select(*SERIES_KEYS, "trade_date", "cash", "shares",
                    (F.col("cash") + F.col("shares") * F.col("close")).alias("equity"))


def buy_hold_equity(test_bars: DataFrame, params: list[dict]) -> DataFrame:
    """Whole shares bought at the first test close with all capital, held, no fees."""
    x = with_strategies(_by_series(test_bars.select(*RUN_KEYS, "trade_date", "close")), params,
                        ["strategy_id", "capital"])
    w = Window.partitionBy(*SERIES_KEYS).orderBy("trade_date")
    first = F.first("close").over(w.rowsBetween(Window.unboundedPreceding, 0))
    x = x.withColumn("_first", first).withColumn("shares", whole_shares_col(F.col("capital"), F.col("_first")))
    return x.select(*SERIES_KEYS, "trade_date", "shares",
                    (F.col("capital") - F.col("shares") * F.col("_first")
                     + F.col("shares") * F.col("close")).alias("equity"))


def buy_hold_net_equity(test_bars: DataFrame, params: list[dict]) -> DataFrame:
    """Shares decided on the first test bar, bought at the second bar's open with a
    fee, never sold; dropped when unaffordable or zero."""
    x = with_strategies(_by_series(test_bars.select(*RUN_KEYS, "trade_date", "open", "close")), params,
                        ["strategy_id", "capital", "commission", "position_size"])
    w = Window.partitionBy(*SERIES_KEYS).orderBy("trade_date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = x.withColumns({
        "_rn": F.row_number().over(w),
        "_first_close": F.first("close").over(whole),
        "_open2": F.nth_value("open", 2).over(whole),
    })
    size = F.floor(F.col("capital") * F.col("position_size") / F.col("_first_close"))
    filled = (size > 0) & F.col("_open2").isNotNull() & \
        (size * F.col("_open2") + F.col("commission") * size * F.col("_open2") <= F.col("capital"))
    held = F.when(filled & (F.col("_rn") >= 2), size).otherwise(F.lit(0)).cast("bigint")
    spent = F.when(held > 0, size * F.col("_open2") + F.col("commission") * size * F.col("_open2")) \
        .otherwise(F.lit(0.0))
    x = x.withColumn("shares", held).withColumn("_cash", F.col("capital") - spent)
    return x.select(*SERIES_KEYS, "trade_date", "shares",
                    (F.col("_cash") + F.col("shares") * F.col("close")).alias("equity"))


def held_positions(equity: DataFrame) -> DataFrame:
    """One trade that never closes for each series of a buy-and-hold ``equity`` table that holds shares."""
    return equity.where(F.col("shares") > 0).groupBy(*SERIES_KEYS).agg(
        F.lit(None).cast("date").alias("sell_date"), F.lit(None).cast("double").alias("net_profit"))
