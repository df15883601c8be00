import datetime as dt

import numpy as np
import pytest

from signalframe.operators import indicators as I
from signalframe.plans import indicators as P
from tests.helpers import assert_matches_sql

SINGLE = [(name, getattr(P, name), sql) for name, sql in P.SINGLE_INDICATOR_SQL.items()]


@pytest.mark.parametrize("name,job,sql", SINGLE, ids=[c[0] for c in SINGLE])
def test_single_indicator_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001, rel=1e-8)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_compute_indicators_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(P.compute_indicators(spark, data_dir), P.COMPUTE_INDICATORS_SQL, data_dir,
                       rel=1e-8)


def _bars(spark, closes, symbol="T.QX"):
    start = dt.date(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), float(c), float(c) + 1.0, float(c) - 1.0, float(c), 100.0 + i)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, "
                                       "low double, close double, vol double")


def test_ema_recursion_and_streaks_by_hand(spark):
    closes = [10.0, 11.0, 12.0, 12.0, 11.0, 10.0, 11.0]
    out = I.compute_indicators(_bars(spark, closes), ["ema", "streaks", "obv"]).orderBy("trade_date").collect()
    y, a = closes[0], 2 / 11
    for r, c in zip(out, closes):
        if r is not out[0]:
            y = y + a * (c - y)
        assert r.ema_bfq_10 == pytest.approx(y, rel=1e-15)
    assert [r.updays for r in out] == [0, 1, 2, 0, 0, 0, 1]
    assert [r.downdays for r in out] == [0, 0, 0, 0, 1, 2, 0]
    vols = [100.0 + i for i in range(len(closes))]
    assert [r.obv_bfq for r in out] == [0, vols[1], vols[1] + vols[2], vols[1] + vols[2],
                                        vols[1] + vols[2] - vols[4],
                                        vols[1] + vols[2] - vols[4] - vols[5],
                                        vols[1] + vols[2] - vols[4] - vols[5] + vols[6]]


def test_windows_are_null_until_full_and_symbols_independent(spark):
    closes = list(np.linspace(10, 30, 70))
    a = _bars(spark, closes, "A.QX")
    b = _bars(spark, [5.0] * 70, "B.QX")
    both = I.compute_indicators(a.unionByName(b), ["sma", "rsi"])
    alone = I.compute_indicators(a, ["sma", "rsi"])
    got = sorted(r for r in both.collect() if r.symbol == "A.QX")
    assert got == sorted(alone.collect())
    rows = sorted(got, key=lambda r: r.trade_date)
    assert all(r.ma_bfq_60 is None for r in rows[:59]) and rows[59].ma_bfq_60 is not None
    flat = both.where("symbol = 'B.QX'").collect()
    assert all(r.rsi_bfq_12 is None for r in flat)


def test_future_bars_do_not_change_past_values(spark):
    closes = list(10 + np.sin(np.arange(80) / 3.0))
    full = {r.trade_date: r for r in I.compute_indicators(_bars(spark, closes)).collect()}
    part = I.compute_indicators(_bars(spark, closes[:50])).collect()
    for r in part:
        f = full[r.trade_date]
        for c in I.COMPUTED_COLUMNS:
            x, y = getattr(r, c), getattr(f, c)
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-12, abs=1e-12), c


def test_indicator_drift_against_pandas(spark, odd):
    from signalframe.plans import indicators as PI
    from signalframe.plans.ingest import canonical_bars
    bars = canonical_bars(spark, odd)
    comp = I.compute_indicators(bars).toPandas()
    raw = bars.toPandas()
    j = raw.merge(comp, on=["symbol", "trade_date"], suffixes=("_v", "_c"))
    got = {(r.symbol, r.column): r for r in PI.indicator_drift(spark, odd).collect()}
    for sym, g in j.groupby("symbol"):
        for c in I.COMPUTED_COLUMNS:
            v, w = g[f"{c}_v"].to_numpy(dtype=float), g[f"{c}_c"].to_numpy(dtype=float)
            ok = np.isfinite(v) & np.isfinite(w)
            r = got[(sym, c)]
            assert r.n == ok.sum()
            if ok.sum():
                d = np.abs(v[ok] - w[ok])
                assert r.mean_abs_diff == pytest.approx(d.mean(), rel=1e-9, abs=1e-12)
                assert r.max_abs_diff == pytest.approx(d.max(), rel=1e-9, abs=1e-12)
                assert r.share_close == pytest.approx((d <= 1e-6 * np.maximum(1, np.abs(w[ok]))).mean())
            else:
                assert r.mean_abs_diff is None and r.share_close is None


def test_flat_prices_have_no_cci(spark):
    d0 = dt.date(2020, 1, 1)
    rows = [("A.QX", d0 + dt.timedelta(days=i), *[10.1] * 4, 5.0) for i in range(20)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double, vol double")
    assert {r.cci_bfq for r in I.compute_indicators(bars, ["cci"]).collect()} == {None}


def test_smoothing_equals_the_recurrence():
    x = np.array([np.nan, 3.0, np.nan, 5.0, 4.0, np.nan, 9.0])
    want, y = [], np.nan
    for v in x:
        y = y if np.isnan(v) else v if np.isnan(y) else y + 0.3 * (v - y)
        want.append(np.nan if np.isnan(v) else y)
    assert np.allclose(I._ew(x, 0.3), want, equal_nan=True)
