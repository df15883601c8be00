import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.operators import learners as L
from signalframe.operators import modelling as MO
from signalframe.plans import modelling as PM


def _planted(spark, n=400, seed=5, symbol="A.QX"):
    # made-up feature rows: a label driven by a and b, plus noise and an exact combination
    rng = np.random.default_rng(seed)
    a, b, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    lin = a + b
    label = (a - 0.7 * b + 0.3 * rng.normal(size=n) > 0).astype(int)
    d0 = dt.date(2015, 1, 1)
    rows = [(symbol, d0 + dt.timedelta(days=i), float(a[i]), float(b[i]), float(noise[i]), float(lin[i]),
             int(label[i]), "train" if i < int(n * 0.8) else "test") for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, a double, b double, noise double, "
                                       "lin double, label int, split string")


FEATS = ["a", "b", "noise", "lin"]


def test_boosted_trees_learn_planted_signal():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1200, 5))
    y = (x[:, 0] - x[:, 1] > 0).astype(float)
    m = L.BoostedTrees(50, 0.1, 3).fit(x[:900], y[:900])
    assert L.auc(y[900:], m.predict_proba(x[900:])) > 0.9
    imp = m.importances()
    assert imp.sum() == pytest.approx(1.0) and imp[:2].sum() > 0.8


def test_logistic_matches_optimality_conditions():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3))
    y = (x[:, 0] + rng.normal(size=300) > 0).astype(float)
    w, b = L.logistic_l2(x, y, 1.0)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    assert np.allclose(w + x.T @ (p - y), 0, atol=1e-6)
    assert abs((p - y).sum()) < 1e-6


def test_selection_steps_on_planted_features(spark):
    df = _planted(spark)
    rfe = {r.feature: r for r in MO.rfe_select(df, FEATS, n_keep=2).collect()}
    assert sum(r.selected for r in rfe.values()) == 2 and not rfe["noise"].selected
    imp = {r.feature: r for r in MO.importance_select(df, FEATS).collect()}
    assert sum(r.selected for r in imp.values()) == 3
    assert all(r.importance >= 0 for r in imp.values())
    chain = {r.feature: r for r in MO.select_features(df, FEATS).collect()}
    assert sum(r.kept for r in chain.values()) >= 3
    assert chain["a"].kept or chain["lin"].kept


def test_clusters_are_stable_and_cover_every_id(spark):
    df = _planted(spark)
    el = MO.elbow_k(df, FEATS).collect()
    assert sorted(r.k for r in el) == list(range(2, 11)) and sum(r.chosen for r in el) == 1
    k = next(r.k for r in el if r.chosen)
    cl = MO.cluster_feature(df, FEATS).join(df, ["symbol", "trade_date"])
    train_ids = {r.cluster for r in cl.where("split = 'train'").collect()}
    assert train_ids == set(range(k))
    again = MO.cluster_feature(df, FEATS).orderBy("trade_date").collect()
    assert again == MO.cluster_feature(df.repartition(3), FEATS).orderBy("trade_date").collect()


def test_tuning_scores_and_no_fold_sees_the_future(spark):
    df = _planted(spark)
    d = MO.design_matrix(df, FEATS).cache()
    cands = [{"candidate_id": 1, "family": "f1", "n_trees": 20, "learning_rate": 0.1, "max_depth": 2,
              "subsample": None},
             {"candidate_id": 2, "family": "f1", "n_trees": 20, "learning_rate": 0.1, "max_depth": 3,
              "subsample": 0.8}]
    from signalframe.operators.features import time_series_folds
    folds = time_series_folds(d.where("split = 'train'").select("symbol", "trade_date"))
    span = folds.groupBy("fold", "role").agg(F.min("trade_date").alias("a"), F.max("trade_date").alias("b")).collect()
    byk = {(r.fold, r.role): r for r in span}
    assert all(byk[(i, "train")].b < byk[(i, "validate")].a for i in range(3))
    g = MO.grid_search(d, folds, cands).collect()
    assert len(g) == 6 and all(0 <= r.auc <= 1 for r in g)
    s = MO.cv_summary(MO.grid_search(d, folds, cands))
    assert s.where("best").count() == 1
    preds = MO.score_models(d, s, cands).collect()
    assert len(preds) == df.where("split = 'test'").count()
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in preds)
    d.unpersist()


def test_modelling_outputs_are_stored(spark, sf001, tmp_path):
    PM.write_modelling_outputs(spark, sf001, str(tmp_path))
    preds = spark.read.parquet(str(tmp_path / "predictions"))
    fitted = spark.read.parquet(str(tmp_path / "preparations")).collect()
    assert preds.count() > 0 and fitted
    for r in fitted:
        assert r.names[-1] == "cluster" and len(r.names) == len(r.mean) == len(r.scale)
        assert all(s > 0 for s in r.scale)
    dup = preds.groupBy("model", "symbol", "trade_date").count().where("count > 1").count()
    assert dup == 0


def test_infinite_features_and_missing_training_rows(spark):
    df = _planted(spark).withColumn("a", F.when(F.dayofmonth("trade_date") == 5, float("inf")).otherwise(F.col("a")))
    short = _planted(spark, 3, symbol="B.QX").withColumn("split", F.lit("test"))
    assert MO.cluster_feature(df, FEATS).where("cluster IS NULL").count() == 0
    got = MO.importance_select(df.union(short), FEATS).groupBy("symbol").agg(F.sum("importance"), F.count_if("selected")).collect()
    assert {r[0]: (round(r[1], 6), r[2]) for r in got} == {"A.QX": (1.0, 3), "B.QX": (0.0, 3)}


def test_constant_features_are_only_centred():
    x = np.array([[12.34, 1.0]] * 7 + [[12.34, 2.0]])
    mean, scale = MO._scaler(x)
    assert ((x - mean) / scale)[:, 0].tolist() == [0.0] * 8


def test_stored_models_score_as_they_did_and_nothing_is_fitted_again(spark, sf001, tmp_path, monkeypatch):
    path = str(tmp_path / "training")
    scored = {(r.model, r.symbol, r.trade_date): r.probability for r in PM.train_and_score(spark, sf001, path).collect()}
    assert scored and PM.stored_training(spark, sf001) == path
    for fitting in ("fit_preparation", "grid_search", "refit_models"):
        monkeypatch.delattr(MO, fitting)
    rows = MO.prepare(PM.split_table(spark, sf001).where("split = 'test'").select("symbol", "trade_date", *PM.FEATURE_COLUMNS),
                      spark.read.parquet(f"{path}/preparations"), PM.FEATURE_COLUMNS)
    again = MO.score_rows(rows, spark.read.parquet(f"{path}/models")).collect()
    assert {(r.model, r.symbol, r.trade_date): r.probability for r in again} == scored
    new = PM.predict_next_day(spark, sf001).collect()
    assert sorted(new) == sorted(PM.predict_next_day(spark, sf001, path).collect())
    assert {(r.model, r.symbol) for r in new} == {k[:2] for k in scored} and len(new) == len({k[:2] for k in scored})
    assert all(r.trade_date > max(d for _, s, d in scored if s == r.symbol) and 0 <= r.probability <= 1 for r in new)
    without = {r.symbol for r in PM.symbols_without_model(spark, sf001).collect()}
    assert without.isdisjoint(r.symbol for r in new)
    assert without | {r.symbol for r in new} == {r.symbol for r in PM.newest_features(spark, sf001).collect()}


def test_later_years_change_no_earlier_prediction(spark):
    df = _planted(spark, 1500).union(_planted(spark, 500, seed=6, symbol="B.QX")).drop("split")
    got = {(r.symbol, r.trade_date): r for r in MO.walk_forward_scores(df, FEATS).collect()}
    assert {d.year for _, d in got} == {2016, 2017, 2018, 2019}
    assert all(r.train_rows == (dt.date(r.trade_date.year, 1, 1) - dt.date(2015, 1, 1)).days for r in got.values())
    own = [r for r in got.values() if r.symbol == "A.QX"]
    assert L.auc(np.array([r.label for r in own]), np.array([r.probability for r in own])) > 0.85
    changed = df.where("symbol = 'A.QX'").withColumn("a", F.when(F.year("trade_date") >= 2018, -F.col("a")).otherwise(F.col("a")))
    for r in MO.walk_forward_scores(changed, FEATS).where("year(trade_date) < 2018").collect():
        assert r == got[(r.symbol, r.trade_date)]
    flat = df.withColumn("label", F.when(F.year("trade_date") == 2015, 1).otherwise(F.col("label")))
    assert {(r.symbol, r.year) for r in MO.unlearnable_years(flat).collect()} == {(s, y) for s in ("A.QX", "B.QX") for y in (2015, 2016)}
    assert MO.walk_forward_scores(flat, FEATS).where("year(trade_date) < 2017").isEmpty()


def test_one_fit_per_symbol_and_candidate(spark):
    cands = [{"candidate_id": i, "family": "f", "n_trees": 5 * i, "learning_rate": 0.2, "max_depth": 2, "subsample": None} for i in (1, 2, 3)]
    got = {r.candidate_id: r for r in MO.fit_boosted(MO.design_matrix(_planted(spark), FEATS), cands).collect()}
    assert {i: r.train_rows for i, r in got.items()} == {1: 320, 2: 320, 3: 320}
    assert 0.6 < got[1].train_auc < got[3].train_auc <= 1


def test_a_research_run_saves_its_summary(spark, sf001, tmp_path):
    got = PM.run_research(spark, sf001, str(tmp_path / "summary")).collect()
    assert len(got) == 1 and 0 <= got[0].pooled_auc <= 1
    assert set(got[0].strategies) == {r.name for r in PM.BT.strategies(spark, sf001).collect()}
    saved = [line for f in (tmp_path / "summary").rglob("*.json") for line in f.read_text().splitlines()]
    assert len(saved) == 1 and f'"run_id":{got[0].run_id}' in saved[0]


def test_nearest_centre_is_exact_where_centres_are_equally_near():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 3, (400, 6)) * 0.1 + 1e4  # far from the origin, where the matrix product loses digits
    centres = np.vstack([x[:6], x[:3]])
    direct = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (L.nearest(x, (x**2).sum(axis=1), centres) == direct).all()


def test_bins_lie_by_feature_and_stored_models_predict_the_same():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 4))
    y = (x[:, 0] + x[:, 2] > 0).astype(float)
    for subsample in (1.0, 0.8):
        model = L.BoostedTrees(20, 0.1, 3, subsample).fit(x, y)
        assert model._bin(x).shape == (4, 300)
        p = model.predict_proba(x)
        assert L.auc(y, p) > 0.95 and (L.BoostedTrees.restored(model.state()).predict_proba(x) == p).all()


def test_kmeans_centres_are_the_exact_means_of_their_rows():
    x = np.random.default_rng(3).normal(size=(300, 4)) + np.repeat([[0.0], [9.0], [30.0]], 100, axis=0)
    centres, lab, cost = L.kmeans(x, 3)
    assert sorted(np.bincount(lab)) == [100, 100, 100]
    assert all((centres[j] == x[lab == j].mean(axis=0)).all() for j in range(3))
    assert cost == float(((x - centres[lab]) ** 2).sum(axis=1).sum())


def test_candidates_fitted_together_equal_their_own_fits_and_bin_the_rows_once(monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4)).round(1)
    y = (x[:, 0] + rng.normal(size=300) > 0).astype(float)
    cands = [{"candidate_id": i, "n_trees": 5 + 5 * (i % 2), "learning_rate": 0.1 * (i % 3 + 1), "max_depth": 2 + i % 4 // 2,
              "subsample": (None, 0.7)[i % 5 // 3]} for i in range(20)]
    alone = [MO._model(c).fit(x, y) for c in cands]
    calls, bins = [], L.BoostedTrees._bin
    monkeypatch.setattr(L.BoostedTrees, "_bin", lambda self, rows: calls.append(1) or bins(self, rows))
    together = MO.fit_candidates(cands, x, y)
    assert len(calls) == 1
    assert [m.state() for m in together] == [m.state() for m in alone]
    assert all((m.gain == o.gain).all() for m, o in zip(together, alone))
    broken = cands[0] | {"max_depth": -5}  # cannot be fitted
    got = MO.fit_candidates([broken, cands[1]], x, y)
    assert got[0] is None and got[1].state() == alone[1].state()


def test_trees_stored_in_narrow_numbers_predict_the_same():
    x = np.random.default_rng(9).normal(size=(60, 3))
    model = L.BoostedTrees(10, 0.1, 5).fit(x, (x[:, 0] > 0).astype(float))
    state = model.state()
    narrow = state | {k: [np.array(t, dtype="int32") for t in state[k]] for k in ("splits", "cuts")}
    assert (L.BoostedTrees.restored(narrow).predict_proba(x) == model.predict_proba(x)).all()


def test_settings_that_differ_in_their_number_of_trees_only_are_grown_once(monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 4)).round(1)
    y = (x[:, 0] + rng.normal(size=400) > 0).astype(float)
    cands = [{"candidate_id": i, "n_trees": n, "learning_rate": 0.1, "max_depth": 3, "subsample": s}
             for i, (n, s) in enumerate([(5, None), (20, 1.0), (12, float("nan")), (0, None), (20, 0.8), (5, 0.8)])]
    alone = [MO._model(c).fit(x[:300], y[:300]) for c in cands]
    grown, grow = [], L._grow
    monkeypatch.setattr(L, "_grow", lambda models, *rest: grown.extend(m.n_trees for m in models) or grow(models, *rest))
    together = MO.fit_candidates(cands, x[:300], y[:300])
    assert sorted(grown) == [5, 20, 20]  # each seed draws rows of its own
    assert [m.state() for m in together] == [m.state() for m in alone]
    assert all((m.gain == o.gain).all() for m, o in zip(together, alone))
    probabilities = L.predict_together([None, *together], x[300:])
    assert probabilities[0] is None
    assert all((p == m.predict_proba(x[300:])).all() for p, m in zip(probabilities[1:], alone))


def test_yearly_fits_move_every_row_once(spark, monkeypatch):
    df = _planted(spark, 1500).drop("split")
    moved, spread = [], MO.spread
    monkeypatch.setattr(MO, "spread", lambda rows, *keys: moved.append(rows.count()) or spread(rows, *keys))
    assert MO.walk_forward_scores(df, FEATS).count() == df.where("year(trade_date) > 2015").count()
    assert moved == [1500]
