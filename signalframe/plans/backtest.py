"""Backtest jobs: stored predictions to trades, equity and risk metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.columns import SERIES_KEYS
from signalframe.operators import features as FE
from signalframe.operators import indicators as IND
from signalframe.operators import portfolio as PF
from signalframe.operators import risk as R
from signalframe.operators import trades as T
from signalframe.plans.ingest import bar_values, bars_of_days, canonical_bars
from signalframe.plans.sql_parts import BARS_CTE
from signalframe.session import materialize, stored_by_symbol
from signalframe.sources.tables import read_table


def test_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with open and close; only deliveries of scored days are deduplicated."""
    scores = read_table(spark, data_dir, "model_scores")
    return T.attach_signals(scores, bars_of_days(spark, data_dir, scores, ["open", "close"]))


def staged_test_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test bars written once below the checkpoint folder.

    Jobs that read the test bars in several branches (trades, equity, fills)
    would otherwise deduplicate the whole delivery table once per branch.
    """
    return materialize(test_bars(spark, data_dir), "test-bars")


def strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "strategy_params")


def _params(spark, data_dir, kind):
    return T.strategy_list(strategies(spark, data_dir), kind)


ATTACH_SIGNALS_SQL = f"""WITH {BARS_CTE}, s AS (SELECT DISTINCT * FROM model_scores)
SELECT s.run_id, s.model, s.symbol, s.trade_date, b.open, b.close, s.predicted AS signal,
       coalesce(s.probability, 1.0) AS confidence
FROM s JOIN bars b USING (symbol, trade_date)
WHERE isfinite(b.open) AND isfinite(b.close) AND b.open > 0 AND b.close > 0"""


# Test bars as a common table expression ``tb``.
TEST_BARS_CTE = ATTACH_SIGNALS_SQL.replace("WITH ", "", 1).replace(
    "\nSELECT s.run_id", ",\ntb AS (SELECT s.run_id", 1) + ")"


def attach_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored prediction with its day's prices: the bars every backtest runs on."""
    return test_bars(spark, data_dir)


# ------------------------------------------------------------ close-fill

def signal_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips of the all-in close-fill strategy."""
    trades = T.close_fill_trades(test_bars(spark, data_dir), _params(spark, data_dir, "close_fill"))
    return T.trade_table(trades, with_fees=False)


def signal_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cash, shares and equity of the close-fill strategy."""
    bars = staged_test_bars(spark, data_dir)
    params = _params(spark, data_dir, "close_fill")
    return T.equity_from_trades(bars, materialize(T.close_fill_trades(bars, params), "trades"), params)


BUY_HOLD_EQUITY_SQL = f"""WITH {TEST_BARS_CTE},
st AS (SELECT strategy_id, capital FROM strategy_params WHERE kind = 'buy_hold'),
f AS (SELECT tb.*, st.strategy_id, st.capital,
             first_value(close) OVER (PARTITION BY run_id, model, symbol, st.strategy_id ORDER BY trade_date) AS fc
      FROM tb, st),
g AS (SELECT *, CAST(floor(capital / fc) AS BIGINT) AS n0 FROM f),
h AS (SELECT *, CASE WHEN (n0 + 1) * fc <= capital THEN n0 + 1 WHEN n0 * fc > capital THEN n0 - 1 ELSE n0 END AS shares FROM g)
SELECT run_id, model, symbol, strategy_id, trade_date, shares, capital - shares * fc + shares * close AS equity FROM h"""


def buy_hold_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value of whole shares bought at the first test close and held."""
    return T.buy_hold_equity(test_bars(spark, data_dir), _params(spark, data_dir, "buy_hold"))


# ------------------------------------------------------------ bracket

ENTRY_SIGNALS_SQL = f"""WITH {TEST_BARS_CTE}
SELECT run_id, model, symbol, strategy_id, trade_date,
       signal = 1 AND confidence >= coalesce(confidence_threshold, 0.5) AS entry
FROM tb, (SELECT * FROM strategy_params WHERE kind = 'bracket') st"""


def entry_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which each bracket strategy may open a position."""
    return T.entry_signals(test_bars(spark, data_dir), _params(spark, data_dir, "bracket"))


def bracket_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips of the stop-loss / take-profit strategy with fees."""
    trades = T.bracket_trades(test_bars(spark, data_dir), _params(spark, data_dir, "bracket"))
    return T.trade_table(trades, with_fees=True)


def bracket_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value of the bracket strategy net of fees."""
    bars = staged_test_bars(spark, data_dir)
    params = _params(spark, data_dir, "bracket")
    return T.equity_from_trades(bars, materialize(T.bracket_trades(bars, params), "trades"), params)


BUY_HOLD_NET_EQUITY_SQL = f"""WITH {TEST_BARS_CTE},
st AS (SELECT strategy_id, capital, commission, position_size FROM strategy_params WHERE kind = 'buy_hold_net'),
f AS (SELECT tb.*, st.*,
        row_number() OVER w AS rn,
        first_value(close) OVER w2 AS fc, nth_value(open, 2) OVER w2 AS o2
      FROM tb, st
      WINDOW w AS (PARTITION BY run_id, model, symbol, st.strategy_id ORDER BY trade_date),
             w2 AS (PARTITION BY run_id, model, symbol, st.strategy_id ORDER BY trade_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
g AS (SELECT *, floor(capital * position_size / fc) AS size FROM f),
h AS (SELECT *, size > 0 AND o2 IS NOT NULL AND size * o2 + commission * size * o2 <= capital AS filled FROM g),
k AS (SELECT *, CAST(CASE WHEN filled AND rn >= 2 THEN size ELSE 0 END AS BIGINT) AS shares FROM h)
SELECT run_id, model, symbol, strategy_id, trade_date, shares,
       capital - CASE WHEN shares > 0 THEN size * o2 + commission * size * o2 ELSE 0.0 END + shares * close AS equity
FROM k"""


def buy_hold_net_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value of buying at the second test bar's open with a fee and holding."""
    return T.buy_hold_net_equity(test_bars(spark, data_dir), _params(spark, data_dir, "buy_hold_net"))


# ------------------------------------------------------------ equity of every strategy

def every_strategy(bars: DataFrame, st: DataFrame, with_trades: bool):
    """Daily equity (with capital) of every strategy of the table against every
    series and, with ``with_trades``, the close-fill and bracket trade table and
    the positions that fee-paying buy-and-hold strategies keep.

    ``bars`` are stored test bars and ``st`` the strategy table.  Trades are stored
    when both the equity and the trade table read them.
    """
    cf = T.strategy_list(st, "close_fill")
    br = T.strategy_list(st, "bracket")
    held = T.buy_hold_net_equity(bars, T.strategy_list(st, "buy_hold_net"))
    cf_trades = T.close_fill_trades(bars, cf)
    br_trades = T.bracket_trades(bars, br)
    if with_trades:
        cf_trades = materialize(cf_trades, "close-fill-trades")
        br_trades = materialize(br_trades, "bracket-trades")
    cols = SERIES_KEYS + ["trade_date", "equity"]
    eq = T.equity_from_trades(bars, cf_trades, cf).select(*cols)
    for p in (T.equity_from_trades(bars, br_trades, br),
              T.buy_hold_equity(bars, T.strategy_list(st, "buy_hold")), held):
        eq = eq.unionByName(p.select(*cols))
    eq = R.with_capital(eq, st)
    if not with_trades:
        return eq, None, None
    # the fee-aware summary reads the equity three times (returns, yearly Sharpe, series list)
    eq = materialize(eq, "equity")
    trades = T.trade_table(cf_trades, with_fees=True).unionByName(T.trade_table(br_trades, with_fees=True))
    return eq, trades, T.held_positions(held)


def _every_strategy(spark: SparkSession, data_dir: str, with_trades: bool):
    return every_strategy(staged_test_bars(spark, data_dir), strategies(spark, data_dir), with_trades)


def all_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily equity of every strategy of the table against every series, with capital."""
    return _every_strategy(spark, data_dir, with_trades=False)[0]


def all_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of every close-fill and bracket strategy, with net profit."""
    bars = staged_test_bars(spark, data_dir)
    st = strategies(spark, data_dir)
    cf = T.trade_table(T.close_fill_trades(bars, T.strategy_list(st, "close_fill")), with_fees=True)
    br = T.trade_table(T.bracket_trades(bars, T.strategy_list(st, "bracket")), with_fees=True)
    return cf.unionByName(br)


def equity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent performance metrics of every equity series."""
    return R.equity_metrics(all_equity(spark, data_dir))


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drawdown from the running peak of every equity series."""
    return R.drawdown_series(all_equity(spark, data_dir))


def yearly_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpe ratio of calendar-year returns of every equity series."""
    return R.yearly_sharpe(all_equity(spark, data_dir))


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades opened, won and lost and win rate of every strategy series."""
    equity, trades, _ = _every_strategy(spark, data_dir, with_trades=True)
    return R.trade_stats(equity, trades)


def net_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee-aware summary of every strategy series."""
    equity, trades, held = _every_strategy(spark, data_dir, with_trades=True)
    return R.net_metrics(equity, trades.unionByName(held, allowMissingColumns=True))


def log_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log return, per-bar mean and its 252-bar compounding of every equity series."""
    return R.log_return_summary(all_equity(spark, data_dir))


def returns_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction-based metrics from daily returns of every equity series."""
    return R.returns_metrics(all_equity(spark, data_dir))


def returns_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum drawdown of the compounded return path of every equity series."""
    return R.returns_max_drawdown(all_equity(spark, data_dir))


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comparison row per strategy for each run, model and symbol."""
    return R.compare_strategies(equity_metrics(spark, data_dir), strategies(spark, data_dir))


def strategy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored strategy against every series, summarised per strategy."""
    # the summary reads the metrics in several passes (moments, median ranges)
    return R.strategy_sweep(materialize(equity_metrics(spark, data_dir), "metrics"))


# ------------------------------------------------------------ whole jobs

def backtest_close_fill(spark: SparkSession, data_dir: str, trades_path: str | None = None,
                        equity_path: str | None = None) -> DataFrame:
    """Close-fill and buy-and-hold backtests: trades, equity and percent metrics.

    Trades and equity are written partitioned by symbol, below the checkpoint
    folder unless paths are given, and the metrics come from the written equity.
    """
    bars = staged_test_bars(spark, data_dir)
    st = strategies(spark, data_dir)
    cf = T.strategy_list(st, "close_fill")
    trades = materialize(T.close_fill_trades(bars, cf), "close-fill-trades")
    stored_by_symbol(T.trade_table(trades, with_fees=False), trades_path, "trades")
    eq = T.equity_from_trades(bars, trades, cf).select(*SERIES_KEYS, "trade_date", "equity").unionByName(
        T.buy_hold_equity(bars, T.strategy_list(st, "buy_hold")).select(*SERIES_KEYS, "trade_date", "equity"))
    return R.equity_metrics(R.with_capital(stored_by_symbol(eq, equity_path, "equity"), st))


def backtest_bracket(spark: SparkSession, data_dir: str, trades_path: str | None = None,
                     equity_path: str | None = None) -> DataFrame:
    """Bracket and fee-paying buy-and-hold backtests: trades, equity and net metrics.

    Trades and equity are written as in :func:`backtest_close_fill`.
    """
    bars = staged_test_bars(spark, data_dir)
    st = strategies(spark, data_dir)
    br = T.strategy_list(st, "bracket")
    trades = materialize(T.bracket_trades(bars, br), "bracket-trades")
    held = T.buy_hold_net_equity(bars, T.strategy_list(st, "buy_hold_net"))
    eq = T.equity_from_trades(bars, trades, br).select(*SERIES_KEYS, "trade_date", "equity").unionByName(
        held.select(*SERIES_KEYS, "trade_date", "equity"))
    table = stored_by_symbol(T.trade_table(trades, with_fees=True), trades_path, "trades")
    eq = stored_by_symbol(eq, equity_path, "equity")
    opened = table.unionByName(T.held_positions(held), allowMissingColumns=True)
    return R.net_metrics(R.with_capital(eq, st), opened).select(
        *SERIES_KEYS, "total_return", "final_value", "sharpe", "max_drawdown",
        "trades", "won", "lost", "win_rate")


def trend_vs_hold(spark: SparkSession, data_dir: str, capital: float = 100_000.0,
                  test_size: float = 0.2) -> DataFrame:
    """Did a moving-average crossover beat buy-and-hold over each symbol's last part?

    Signal 1 while the recomputed 5-row mean of close is above the 20-row
    mean; the close-fill rule trades it over the test part of each symbol's
    history (the last ``test_size`` of rows with both means), against
    whole shares bought at the first test close and held.
    """
    bars = IND.add_indicators(canonical_bars(spark, data_dir), ["sma"]).where(
        F.col("ma_bfq_5").isNotNull() & F.col("ma_bfq_20").isNotNull())
    split = FE.chronological_split(bars, test_size)
    tb = materialize(split.where(F.col("split") == "test").select(
        F.lit(0).cast("bigint").alias("run_id"), F.lit("sma_5_20").alias("model"), "symbol", "trade_date",
        "open", "close", (F.col("ma_bfq_5") > F.col("ma_bfq_20")).cast("int").alias("signal"),
        F.lit(1.0).alias("confidence")), "trend-test-bars")
    trend = [{"strategy_id": 1, "capital": float(capital)}]
    hold = [{"strategy_id": 2, "capital": float(capital)}]
    eq = T.equity_from_trades(tb, T.close_fill_trades(tb, trend), trend).select(
        *SERIES_KEYS, "trade_date", "equity").unionByName(
        T.buy_hold_equity(tb, hold).select(*SERIES_KEYS, "trade_date", "equity"))
    m = R.equity_metrics(eq.withColumn("capital", F.lit(float(capital))))
    t = m.where("strategy_id = 1").select("symbol", *[F.col(c).alias(f"trend_{c}") for c in (
        "total_return", "sharpe", "max_drawdown", "final_value")])
    h = m.where("strategy_id = 2").select("symbol", *[F.col(c).alias(f"hold_{c}") for c in (
        "total_return", "sharpe", "max_drawdown", "final_value")])
    return t.join(h, "symbol").withColumn("trend_wins", F.col("trend_total_return") > F.col("hold_total_return"))


PORTFOLIO_BACKTEST_SQL = f"""WITH {TEST_BARS_CTE},
nx AS (SELECT symbol, trade_date, lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) / close - 1 AS r
       FROM bars WHERE isfinite(close) AND close > 0),
x AS (SELECT tb.run_id, tb.model, tb.symbol, tb.trade_date, tb.signal, nx.r FROM tb JOIN nx USING (symbol, trade_date) WHERE nx.r IS NOT NULL),
dy AS (SELECT run_id, model, trade_date, count(*) AS scored, count(*) FILTER (WHERE signal = 1) AS held,
              coalesce(avg(r) FILTER (WHERE signal = 1), 0.0) AS gross, avg(r) AS market_return FROM x GROUP BY ALL),
dn AS (SELECT *, lag(trade_date) OVER (PARTITION BY run_id, model ORDER BY trade_date) AS before FROM dy),
wt AS (SELECT run_id, model, trade_date, symbol, CAST(1 AS DOUBLE) / held AS w FROM x JOIN dy USING (run_id, model, trade_date) WHERE signal = 1),
sy AS (SELECT DISTINCT run_id, model, symbol FROM x),
tn AS (SELECT dn.run_id, dn.model, dn.trade_date, sum(abs(coalesce(a.w, 0) - coalesce(b.w, 0))) AS turnover
       FROM dn JOIN sy USING (run_id, model)
       LEFT JOIN wt a ON a.run_id = dn.run_id AND a.model = dn.model AND a.symbol = sy.symbol AND a.trade_date = dn.trade_date
       LEFT JOIN wt b ON b.run_id = dn.run_id AND b.model = dn.model AND b.symbol = sy.symbol AND b.trade_date = dn.before GROUP BY ALL),
nr AS (SELECT *, gross - CAST('0.001' AS DOUBLE) * turnover AS net_return FROM dy JOIN tn USING (run_id, model, trade_date))
SELECT run_id, model, trade_date, scored, held, turnover, net_return,
       100000 * product(1 + net_return) OVER (PARTITION BY run_id, model ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS equity, market_return
FROM nr"""


def portfolio_backtest(spark: SparkSession, data_dir: str, capital: float = 100_000.0, commission: float = 0.001) -> DataFrame:
    """Each stored run and model traded as one portfolio over all its instruments."""
    return PF.portfolio_backtest(staged_test_bars(spark, data_dir), bar_values(spark, data_dir, ["close"]), capital, commission)
