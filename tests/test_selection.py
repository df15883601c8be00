import datetime as dt

import numpy as np
import pytest

from signalframe.operators import selection as SE
from signalframe.plans import selection as P
from tests.helpers import assert_matches_sql

CASES = [
    ("corr_pearson", P.corr_pearson, P.CORR_PEARSON_SQL),
    ("corr_spearman", P.corr_spearman, P.CORR_SPEARMAN_SQL),
    ("corr_kendall", P.corr_kendall, P.CORR_KENDALL_SQL),
    ("anova_select", P.anova_select, P.ANOVA_SELECT_SQL),
    ("top_features", P.top_features, P.TOP_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001, rel=1e-7)


def _planted(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    a, b, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    lin = 2 * a - b  # an exact linear combination
    label = (a + 0.5 * b + 0.3 * rng.normal(size=n) > 0).astype(int)
    d0 = dt.date(2020, 1, 1)
    rows = [("A.QX", d0 + dt.timedelta(days=i), float(a[i]), float(b[i]), float(noise[i]), float(lin[i]),
             int(label[i]), "train") for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, a double, b double, noise double, "
                                       "lin double, label int, split string")


def test_vif_flags_exact_combination_and_prune_removes_it(spark):
    df = _planted(spark)
    feats = ["a", "b", "noise", "lin"]
    v = {r.feature: r.vif for r in SE.vif_scores(df, feats).collect()}
    assert v["lin"] == float("inf") and v["a"] == float("inf")
    assert v["noise"] < 2
    x = df.toPandas()[feats].to_numpy()
    y = x[:, 2]
    others = np.delete(x, 2, axis=1)
    coef, *_ = np.linalg.lstsq(others, y, rcond=None)
    assert v["noise"] == pytest.approx(float(y @ y) / float(((y - others @ coef) ** 2).sum()))
    pr = {r.feature: (r.kept, r.removed_round) for r in SE.vif_prune(df, feats).collect()}
    assert pr["a"] == (False, 1)
    assert sum(not k for k, _ in pr.values()) == 1


def test_anova_ranks_signal_first(spark):
    df = _planted(spark)
    out = {r.feature: r for r in SE.anova_select(df, ["noise", "a", "b"], k=2).collect()}
    assert out["a"].rank == 1 and out["a"].selected
    assert not out["noise"].selected


def test_constant_columns_have_no_correlation():
    from signalframe.operators.stats import _pearson
    assert _pearson(np.full(7, 12.34), np.arange(7.0)) is None


def test_pruning_repeats_its_regressions_on_a_small_triangle(monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 8))
    x[:, 6], x[:, 7] = x[:, 0] + x[:, 1], x[:, 2] + 0.01 * x[:, 3]
    shapes, values = [], SE._vif_values
    monkeypatch.setattr(SE, "_vif_values", lambda m: shapes.append(m.shape) or values(m))
    removed = SE._prune(x, list("abcdefgh"), 10.0)
    assert removed == dict.fromkeys("abcdefgh") | {"a": 1, ("c" if removed["c"] else "h"): 2}
    assert max(rows for rows, _ in shapes) <= 8


def test_kendall_counts_many_columns_at_once_with_ties_and_gaps():
    from signalframe.operators.stats import _count_inversions, _kendall_pairs
    rng = np.random.default_rng(8)
    a = np.array([rng.permutation(77) for _ in range(5)])
    assert _count_inversions(a).tolist() == [int(np.triu(r[:, None] > r[None, :], 1).sum()) for r in a]
    x = rng.integers(0, 9, (60, 4)).astype(float)
    x[5, 1], x[9, 1] = np.inf, np.nan
    for i, j, n, tau in _kendall_pairs(x):
        v = x[np.isfinite(x[:, [i, j]]).all(axis=1)][:, [i, j]]
        s, t = (np.sign(c[:, None] - c[None, :]) for c in v.T)
        assert n == len(v) and tau == pytest.approx((s * t).sum() / np.sqrt((s * s).sum() * (t * t).sum()))
