import datetime as dt
import math

import numpy as np
import pytest

from signalframe.operators import portfolio as PF
from signalframe.operators import risk as R
from signalframe.operators import trades as T
from signalframe.plans import backtest as P
from tests.helpers import assert_matches_sql, assert_stays_spread

CASES = [
    ("attach_signals", P.attach_signals, P.ATTACH_SIGNALS_SQL),
    ("buy_hold_equity", P.buy_hold_equity, P.BUY_HOLD_EQUITY_SQL),
    ("entry_signals", P.entry_signals, P.ENTRY_SIGNALS_SQL),
    ("buy_hold_net_equity", P.buy_hold_net_equity, P.BUY_HOLD_NET_EQUITY_SQL),
    ("portfolio_backtest", P.portfolio_backtest, P.PORTFOLIO_BACKTEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, rel=1e-9)


def _bars(spark, rows):
    d0 = dt.date(2024, 1, 1)
    data = [(1, "m", "A.QX", d0 + dt.timedelta(days=i), float(o), float(c), int(s), float(conf))
            for i, (o, c, s, conf) in enumerate(rows)]
    return spark.createDataFrame(data, "run_id bigint, model string, symbol string, trade_date date, "
                                       "open double, close double, signal int, confidence double")


CLOSE_FILL = [{"strategy_id": 1, "capital": 1000.0}]
BRACKET = [{"strategy_id": 2, "capital": 10000.0, "commission": 0.001, "position_size": 0.95,
            "confidence_threshold": 0.5, "stop_loss": -0.05, "take_profit": 0.10, "exit_on_signal": False}]


def test_close_fill_by_hand(spark):
    bars = _bars(spark, [(100, 100, 1, 1), (110, 110, 1, 1), (120, 120, 0, 1), (90, 90, 1, 1), (99, 99, 1, 1)])
    trades = T.close_fill_trades(bars, CLOSE_FILL)
    got = [(r.trade_no, r.size, r.buy_price, r.sell_price) for r in
           T.trade_table(trades, False).orderBy("trade_no").collect()]
    assert got == [(1, 10, 100.0, 120.0), (2, 13, 90.0, None)]
    eq = [r.equity for r in T.equity_from_trades(bars, trades, CLOSE_FILL).orderBy("trade_date").collect()]
    assert eq == pytest.approx([1000, 1100, 1200, 1200, 1317])
    m = R.equity_metrics(R.with_capital(T.equity_from_trades(bars, trades, CLOSE_FILL),
                                        spark.createDataFrame([(1, 1000.0)], "strategy_id bigint, capital double"))).first()
    assert m.total_return == pytest.approx(31.7) and m.max_drawdown == 0


def test_equity_plan_shuffles_the_day_grid_once_without_a_join(spark):
    bars = _bars(spark, [(100, 100, 1, 1), (110, 110, 0, 1), (120, 120, 1, 1), (90, 90, 0, 1)])
    trades = T.close_fill_trades(bars, CLOSE_FILL)
    eq = T.equity_from_trades(bars, trades, CLOSE_FILL)
    plan = eq._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert [r.equity for r in eq.orderBy("trade_date").collect()] == pytest.approx([1000, 1100, 1100, 1100 - 9 * 120 + 9 * 90])


def test_unaffordable_first_bar_waits_for_next_signal(spark):
    bars = _bars(spark, [(150, 150, 1, 1), (80, 80, 1, 1)])
    params = [{"strategy_id": 1, "capital": 100.0}]
    t = T.trade_table(T.close_fill_trades(bars, params), False).collect()
    assert [(r.buy_date.day, r.size) for r in t] == [(2, 1)]


def test_bracket_by_hand(spark):
    rows = [(100, 100, 1), (101, 105, 0), (106, 112, 0), (113, 110, 1), (109, 103, 0), (102, 104, 1), (105, 106, 0)]
    bars = _bars(spark, [(o, c, s, 1.0) for o, c, s in rows])
    trades = T.bracket_trades(bars, BRACKET)
    t = T.trade_table(trades, True).orderBy("trade_no").collect()
    assert [r.size for r in t] == [95, 96, 95]
    assert t[0].net_profit == pytest.approx(1119.670)
    assert t[1].net_profit == pytest.approx(-692.256)
    assert t[2].sell_date is None and t[2].net_profit is None
    eq = [r.equity for r in T.equity_from_trades(bars, trades, BRACKET).orderBy("trade_date").collect()]
    assert eq == pytest.approx([10000.0, 10370.405, 11035.405, 11119.670, 10533.206, 10427.414, 10512.439])
    series = T.equity_from_trades(bars, trades, BRACKET)
    stats = R.trade_stats(series, T.trade_table(trades, True)).first()
    assert (stats.trades, stats.won, stats.lost) == (3, 1, 1)
    assert stats.win_rate == pytest.approx(100 / 3)


def _simulate_close_fill(rows, capital):
    cash, shares, out = capital, 0, []
    for c, s in rows:
        if shares == 0 and s == 1:
            n = T.whole_shares(cash, c)
            if n > 0:
                cash -= n * c
                shares = n
        elif shares > 0 and s == 0:
            cash += shares * c
            shares = 0
        out.append(cash + shares * c)
    return out


def test_equity_rebuilt_by_windows_equals_direct_simulation(spark, sf001):
    bars = P.test_bars(spark, sf001)
    params = T.strategy_list(P.strategies(spark, sf001), "close_fill")
    eq = T.equity_from_trades(bars, T.close_fill_trades(bars, params), params).toPandas()
    pdf = bars.toPandas().sort_values("trade_date")
    for (run, model, sym), g in pdf.groupby(["run_id", "model", "symbol"]):
        for p in params:
            want = _simulate_close_fill(list(zip(g["close"], g["signal"])), p["capital"])
            got = eq[(eq.run_id == run) & (eq.model == model) & (eq.symbol == sym)
                     & (eq.strategy_id == p["strategy_id"])].sort_values("trade_date")["equity"].tolist()
            assert got == pytest.approx(want, rel=1e-9)


def test_risk_metrics_against_numpy(spark, sf001):
    eq = P.all_equity(spark, sf001).cache()
    pdf = eq.toPandas().sort_values("trade_date")
    em = {(r.run_id, r.model, r.symbol, r.strategy_id): r for r in R.equity_metrics(eq).collect()}
    rm = {(r.run_id, r.model, r.symbol, r.strategy_id): r for r in R.returns_metrics(eq).collect()}
    ys = {(r.run_id, r.model, r.symbol, r.strategy_id): r for r in R.yearly_sharpe(eq).collect()}
    for key, g in pdf.groupby(["run_id", "model", "symbol", "strategy_id"]):
        v = g["equity"].to_numpy()
        cap = g["capital"].iloc[0]
        r = v[1:] / v[:-1] - 1
        m = em[key]
        assert m.total_return == pytest.approx(100 * (v[-1] - cap) / cap)
        assert m.annual_return == pytest.approx(100 * 252 * r.mean() if len(r) else 0.0, abs=1e-9)
        peak = np.maximum.accumulate(v)
        assert m.max_drawdown == pytest.approx((100 * (v - peak) / peak).min(), abs=1e-9)
        if len(r):
            w = np.cumprod(1 + r)
            pk = np.maximum.accumulate(w)
            assert rm[key].max_drawdown == pytest.approx(((w - pk) / pk).min(), abs=1e-12)
            assert rm[key].total == pytest.approx(w[-1] - 1, rel=1e-9, abs=1e-12)
        years = g.assign(y=g["trade_date"].map(lambda d: d.year)).groupby("y")["equity"].last().to_numpy()
        yr = years / np.r_[cap, years[:-1]] - 1
        s = yr.std()
        want = None if len(yr) < 2 or s == 0 else float((yr - 0.01).mean() / s)
        got = ys[key].sharpe
        assert (got is None and want is None) or got == pytest.approx(want)
    eq.unpersist()


def test_returns_drawdown_ignores_first_day_loss(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [(1, "m", "A", 1, d0 + dt.timedelta(days=i), e, 100.0) for i, e in enumerate([100.0, 90.0, 94.5])]
    eq = spark.createDataFrame(rows, "run_id bigint, model string, symbol string, strategy_id bigint, "
                                     "trade_date date, equity double, capital double")
    assert R.returns_max_drawdown(eq).first().max_drawdown == 0.0
    flat = spark.createDataFrame([(1, "m", "A", 1, d0 + dt.timedelta(days=i), 100.0, 100.0) for i in range(5)],
                                 eq.schema)
    m = R.equity_metrics(flat).first()
    assert (m.volatility, m.sharpe) == (0.0, 0.0)
    assert math.isclose(R.returns_metrics(flat).first().sharpe, 0.0)


def test_trend_vs_hold_compares_both_strategies(spark, sf001):
    rows = P.trend_vs_hold(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.trend_wins == (r.trend_total_return > r.hold_total_return)
        assert r.hold_max_drawdown <= 0 and r.trend_max_drawdown <= 0


def test_strategy_sweep_matches_pandas(spark, sf001):
    metrics = P.equity_metrics(spark, sf001).toPandas()
    got = {r.strategy_id: r for r in R.strategy_sweep(spark.createDataFrame(metrics)).collect()}
    want = metrics.groupby("strategy_id")
    assert set(got) == set(want.groups)
    for sid, g in want:
        r = got[sid]
        assert r.series == len(g)
        assert r.mean_total_return == pytest.approx(g.total_return.mean(), rel=1e-12)
        assert r.median_total_return == pytest.approx(g.total_return.median(), rel=1e-12)
        assert r.share_positive == pytest.approx((g.total_return > 0).mean(), rel=1e-12)
        assert r.mean_max_drawdown == pytest.approx(g.max_drawdown.mean(), rel=1e-12)


def test_one_day_series_has_no_moments(spark):
    one = spark.createDataFrame([(1, "m", "A.QX", 1, dt.date(2020, 1, 1), 100.0)],
                                "run_id bigint, model string, symbol string, strategy_id bigint, trade_date date, equity double")
    got = R.returns_metrics(one).first()
    assert (got.skewness, got.kurtosis, got.total, got.max_drawdown) == (None, None, 0.0, 0.0)


def test_drawdown_and_log_return_by_hand(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(4)]
    rows = [(1, "m", "A.QX", 1, d, v) for d, v in zip(days, [100.0, 120.0, 90.0, 110.0])]
    equity = spark.createDataFrame(rows, "run_id bigint, model string, symbol string, strategy_id bigint, trade_date date, equity double")
    falls = [r[-1] for r in R.drawdown_series(equity).orderBy("trade_date").collect()]
    assert falls == pytest.approx([0.0, 0.0, -25.0, -100 / 12])
    assert R.log_return_summary(equity).first().log_return == pytest.approx(math.log(1.1))


def _simulate_bracket(rows, p):
    """The rule day by day: orders fill at the next open, before that day's decision."""
    cash, shares, order, out = p["capital"], 0, None, []
    for i, (o, c, signal, confidence) in enumerate(rows):
        if order == "sell":
            cash += shares * o - p["commission"] * shares * o
            out[-1] += (i,)
            shares = 0
        elif order and order * o + p["commission"] * order * o <= cash:
            cash -= order * o + p["commission"] * order * o
            shares, paid = order, o
            out.append((i, order))
        order = None
        if i == len(rows) - 1:
            break
        if shares:
            move = (c - paid) / paid
            if move <= p["stop_loss"] or move >= p["take_profit"] or (p["exit_on_signal"] and signal == 0):
                order = "sell"
        elif signal == 1 and confidence >= p["confidence_threshold"]:
            order = math.floor(cash * p["position_size"] / c) or None
    return out


def test_searched_bracket_trades_equal_a_daily_simulation(spark):
    rng = np.random.default_rng(8)
    for case in range(6):
        close = 100 * np.exp(np.cumsum(rng.normal(0, 0.04, 160)))
        rows = [(float(c * (1 + rng.normal(0, 0.02))), float(c), int(rng.integers(0, 2)), float(rng.random())) for c in close]
        p = BRACKET[0] | {"exit_on_signal": case % 2 == 0, "capital": [300.0, 10000.0, 90.0][case % 3], "position_size": [0.95, 1.0][case // 3]}
        got = T.bracket_trades(_bars(spark, rows), [p]).orderBy("trade_no").collect()
        day = lambda d: (d - dt.date(2024, 1, 1)).days
        assert [(day(r.buy_fill_date), r.size) + ((day(r.sell_date),) if r.sell_date else ()) for r in got] == _simulate_bracket(rows, p)


def test_any_number_of_strategies(spark):
    bars = _bars(spark, [(100, 100, 1, 1), (110, 110, 0, 1)])
    table = spark.range(1, 10_002).selectExpr("id AS strategy_id", "'close_fill' AS kind", "100.0 * id AS capital")
    params = T.strategy_list(table.withColumn("capital", table.capital.cast("double")), "close_fill")
    trades = T.close_fill_trades(bars, params)
    assert trades.count() == 10_001
    equity = T.equity_from_trades(bars, trades, params)
    assert equity.count() == 20_002
    assert equity.where("strategy_id = 10001").orderBy("trade_date").collect()[-1].equity == pytest.approx(1_100_110.0)


def test_a_held_position_is_one_open_trade(spark, sf001):
    got = P.backtest_bracket(spark, sf001).collect()
    held = {r.strategy_id for r in P.strategies(spark, sf001).where("kind = 'buy_hold_net'").collect()}
    invested = {tuple(r)[:4] for r in P.buy_hold_net_equity(spark, sf001).where("shares > 0").collect()}
    assert invested
    for r in got:
        if r.strategy_id in held:
            assert (r.trades, r.won, r.lost, r.win_rate) == (int(tuple(r)[:4] in invested), 0, 0, 0.0)
    assert sorted(got) == sorted(r for r in P.net_metrics(spark, sf001).collect() if r.strategy_id in {g.strategy_id for g in got})


def test_strategies_compared_by_hand(spark):
    rows = [(1, "m", "A.QX", i, r, 0.0, 0.0, 100.0 + r) for i, r in ((1, 5.0), (2, 9.0), (3, 5.0))]
    metrics = spark.createDataFrame(rows, "run_id bigint, model string, symbol string, strategy_id bigint, total_return double, "
                                          "sharpe double, max_drawdown double, final_value double")
    names = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "strategy_id bigint, name string")
    got = R.compare_strategies(metrics, names).orderBy("position").collect()
    assert [(r.position, r.name, r.total_return) for r in got] == [(1, "two", 9.0), (2, "one", 5.0), (3, "three", 5.0)]


def test_test_bars_read_only_the_columns_they_need(spark, sf001):
    plan = P.attach_signals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ma_bfq_5" not in plan and "vol" not in plan


def test_predictions_and_prices_are_never_broadcast(spark, sf001):
    plan = P.entry_signals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_test_bars_are_made_in_many_tasks(spark, sf001):
    assert_stays_spread(P.attach_signals(spark, sf001))


def test_equity_is_ordered_in_many_tasks(spark):
    bars = _bars(spark, [(100, 100, 1, 1), (110, 110, 0, 1)])
    assert_stays_spread(T.equity_from_trades(bars, T.close_fill_trades(bars, CLOSE_FILL), CLOSE_FILL))
    assert_stays_spread(T.buy_hold_equity(bars, CLOSE_FILL))


def test_days_are_shuffled_before_strategies_multiply_them_and_trades_are_made_once(spark):
    bars = _bars(spark, [(100, 100, 1, 1), (110, 110, 0, 1), (120, 120, 1, 1), (90, 90, 0, 1)])
    two = CLOSE_FILL + [{"strategy_id": 3, "capital": 500.0}]
    eq = T.equity_from_trades(bars, T.close_fill_trades(bars, two), two)
    plan = eq._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert plan.index("Generate explode") < plan.index("Exchange")  # a plan lists the last step first
    assert {(r.strategy_id, r.trade_date.day): r.equity for r in eq.collect()} == {
        (1, 1): 1000, (1, 2): 1100, (1, 3): 1100, (1, 4): 830, (3, 1): 500, (3, 2): 550, (3, 3): 550, (3, 4): 430}


def test_drawdown_reads_the_equity_once_and_is_0_where_a_key_is_null(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 5)]
    rows = [(1, m, "A", 1, d, e) for m in ("m", None) for d, e in zip(days, [100.0, 120.0, 90.0, 108.0], strict=True)]
    eq = spark.createDataFrame(rows + [(1, "one day", "A", 1, days[0], 100.0)],
                               "run_id bigint, model string, symbol string, strategy_id bigint, trade_date date, equity double")
    got = R.returns_max_drawdown(eq)
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    assert {r.model: r.max_drawdown for r in got.collect()} == {"m": pytest.approx(-0.25), None: 0.0, "one day": 0.0}


def test_portfolio_by_hand(spark):
    # three symbols over three days; C is scored on the first day only, D has no later close
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    prices = {"A": [10.0, 11.0, 11.0, 22.0], "B": [20.0, 20.0, 10.0, 10.0], "C": [5.0, 5.5, 5.5, 5.5], "D": [1.0]}
    closes = spark.createDataFrame([(s, d, p) for s, row in prices.items() for d, p in zip(days, row)], "symbol string, trade_date date, close double")
    signals = {("A", 0): 1, ("B", 0): 0, ("C", 0): 1, ("D", 0): 1, ("A", 1): 1, ("B", 1): 0, ("A", 2): 0, ("B", 2): 0}
    bars = spark.createDataFrame([(1, "m", s, days[i], x) for (s, i), x in signals.items()], "run_id bigint, model string, symbol string, trade_date date, signal int")
    got = PF.portfolio_backtest(bars, closes, capital=1000.0, commission=0.01).orderBy("trade_date").collect()
    assert [(r.scored, r.held) for r in got] == [(3, 2), (2, 1), (2, 0)]
    assert [r.turnover for r in got] == pytest.approx([1.0, 1.0, 1.0])
    assert [r.net_return for r in got] == pytest.approx([0.1 - 0.01, -0.01, -0.01])
    assert got[-1].equity == pytest.approx(1000 * 1.09 * 0.99 * 0.99)
    assert [r.market_return for r in got] == pytest.approx([0.2 / 3, -0.25, 0.5])
