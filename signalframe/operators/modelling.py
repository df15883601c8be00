"""Per-instrument model fitting: clustering, feature selection, tuning, scoring.

Every step is fitted on a symbol's training rows only and runs as a grouped
pandas task keyed by symbol (or symbol and validation fold).  Spark does the
distribution: the split feature table is shuffled by symbol, validation folds
are expanded with a join, candidate settings come from the tuning table, and the
fold scores are summarised with ordinary aggregates.

What is fitted is itself a table: preparations (scalers, selected features, cluster
centres) by symbol, and models (trees) by symbol and family.  Test rows, new rows
and streamed rows are all scored from these tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators import learners as L
from signalframe.operators.selection import _prune, mean_filled
from signalframe.session import spread

K_RANGE = list(range(2, 11))


def _key_schema(df: DataFrame, keys: list[str]) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"{k} {types[k]}" for k in keys)


def _in_date_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows in date order, so seeded fits do not depend on how rows arrived."""
    return pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)


def _train_matrix(pdf: pd.DataFrame, features: list[str]):
    """Features and labels of all training rows; infinite values count as the feature's mean."""
    tr = pdf[pdf["split"] == "train"]
    return mean_filled(tr[features].to_numpy(dtype="float64")), tr["label"].to_numpy(dtype="float64"), tr


def _scaler(x: np.ndarray):
    if not len(x):
        return np.zeros(x.shape[1]), np.ones(x.shape[1])
    constant = x.min(axis=0) == x.max(axis=0)
    return np.where(constant, x[0], x.mean(axis=0)), np.where(constant, 1.0, x.std(axis=0))


# ------------------------------------------------------------------ clustering

def _sweep(z: np.ndarray):
    costs, models = [], {}
    for k in K_RANGE:
        if len(z) < k:
            costs.append(float("nan"))
            continue
        centres, lab, cost = L.kmeans(z, k)
        costs.append(cost)
        models[k] = centres
    try:
        chosen = L.knee(K_RANGE, costs)
    except Exception:  # a failed fit keeps the conventional default
        chosen = 3
    return costs, chosen, models


def elbow_k(split: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """k-means cost for k = 2..10 on standardized training rows and the knee."""
    keys = keys or ["symbol"]
    schema = _key_schema(split, keys) + ", k int, cost double, chosen boolean"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_date_order(pdf)
        head = [pdf[k].iloc[0] for k in keys]
        x, _, _ = _train_matrix(pdf, features)
        mean, scale = _scaler(x)
        costs, chosen, _ = _sweep((x - mean) / scale)
        rows = [(*head, k, None if math.isnan(c) else c, k == chosen) for k, c in zip(K_RANGE, costs)]
        return pd.DataFrame(rows, columns=keys + ["k", "cost", "chosen"])

    return spread(split.select(*keys, "trade_date", "split", "label", *features), *keys) \
        .groupBy(*keys).applyInPandas(run, schema)


def _centres(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaler and sorted cluster centres of the training rows; no centres where rows are too few."""
    mean, scale = _scaler(x)
    centres = None
    if len(x) > 5:
        _, chosen, models = _sweep((x - mean) / scale)
        centres = models.get(chosen)
    if centres is None:
        return mean, scale, np.empty((0, x.shape[1]))
    return mean, scale, centres[np.lexsort(centres.T[::-1])]


def _nearest(x: np.ndarray, mean: np.ndarray, scale: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cluster id of every row (nan without centres)."""
    if not len(centres):
        return np.full(len(x), np.nan)
    z = (x - mean) / scale
    z[~np.isfinite(z)] = 0.0
    return ((z[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1).astype("float64")


def _cluster_ids(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    """Cluster id of every row (nan where unavailable); ids numbered by sorted centre."""
    x, _, _ = _train_matrix(pdf, features)
    return _nearest(pdf[features].to_numpy(dtype="float64"), *_centres(x))


def cluster_feature(split: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """Nearest-centre id of every row, centres fitted on standardized training rows."""
    keys = keys or ["symbol"]
    schema = _key_schema(split, keys) + ", trade_date date, cluster int"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_date_order(pdf)
        ids = _cluster_ids(pdf, features)
        out = pdf[keys + ["trade_date"]].copy()
        out["cluster"] = pd.array([None if np.isnan(v) else int(v) for v in ids], dtype="Int32")
        return out

    return spread(split.select(*keys, "trade_date", "split", "label", *features), *keys) \
        .groupBy(*keys).applyInPandas(run, schema)


# ------------------------------------------------------------------ selection

def _anova_f(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = np.full(x.shape[1], np.nan)
    for j in range(x.shape[1]):
        v = x[:, j]
        m = np.isfinite(v)
        v, lab = v[m], y[m]
        classes = np.unique(lab)
        c, n = len(classes), len(v)
        if c < 2:
            continue
        mu = v.mean()
        ssb = sum(len(v[lab == k]) * (v[lab == k].mean() - mu) ** 2 for k in classes)
        ssw = sum(((v[lab == k] - v[lab == k].mean()) ** 2).sum() for k in classes)
        if ssw != 0:
            out[j] = (ssb / (c - 1)) / (ssw / (n - c))
    return out


def _top_by_score(scores: np.ndarray, k: int) -> list[int]:
    """Indices of the k best scores (nan last, ties by position), in column order."""
    order = sorted(range(len(scores)), key=lambda i: (np.isnan(scores[i]), -np.nan_to_num(scores[i]), i))
    return sorted(order[:k])


def _importance_keep(x, y, ratio):
    p = x.shape[1]
    imp = L.BoostedTrees(50, 0.1, 3).fit(x, y).importances() if len(x) else np.zeros(p)  # nothing to fit on
    count = min(p, max(3, int(math.floor(p * ratio))))
    order = sorted(range(p), key=lambda i: (-imp[i], i))
    return imp, order[:count]


def run_chain(names: list[str], stages: list[tuple]) -> dict[str, str | None]:
    """Each name with the stage that removed it (None if kept).

    A stage gets the positions still alive and returns which of them stay; one
    that fails keeps them all.
    """
    removed: dict[str, str | None] = dict.fromkeys(names)
    alive = list(range(len(names)))
    for stage, keep in stages:
        try:
            kept = [alive[i] for i in keep(alive)]
        except Exception:  # the stage keeps all of its input features
            continue
        removed |= {names[i]: stage for i in alive if i not in kept}
        alive = kept
    return removed


def select_chain(x: np.ndarray, y: np.ndarray, names: list[str]) -> dict[str, str | None]:
    """Four-stage selection; each name maps to the stage that removed it (None if kept)."""
    def vif(cols):
        r = _prune(x[:, cols], [names[i] for i in cols], 10.0)
        return [i for i, c in enumerate(cols) if r[names[c]] is None]

    def anova(cols):
        p = len(cols)
        return _top_by_score(_anova_f(x[:, cols], y), min(p, max(10, int(0.75 * p))))

    def rfe(cols):
        p = len(cols)
        ranks = L.rfe_ranks(x[:, cols], y, min(p, max(5, int(math.floor(0.67 * p)))))
        return [i for i in range(p) if ranks[i] == 1]

    def importance(cols):
        return sorted(_importance_keep(x[:, cols], y, 0.8)[1])

    return run_chain(names, [("vif_prune", vif), ("anova_select", anova), ("rfe_select", rfe), ("importance_select", importance)])


def rfe_select(split: DataFrame, features: list[str], n_keep: int = 15,
               keys: list[str] | None = None) -> DataFrame:
    """Recursive elimination with L2 logistic regression (C = 1) on unscaled training rows."""
    keys = keys or ["symbol"]
    schema = _key_schema(split, keys) + ", feature string, rank int, selected boolean"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_date_order(pdf)
        head = [pdf[k].iloc[0] for k in keys]
        x, y, _ = _train_matrix(pdf, features)
        ranks = L.rfe_ranks(x, y, min(n_keep, len(features)))
        rows = [(*head, f, int(r), bool(r == 1)) for f, r in zip(features, ranks)]
        return pd.DataFrame(rows, columns=keys + ["feature", "rank", "selected"])

    return spread(split.select(*keys, "trade_date", "split", "label", *features), *keys) \
        .groupBy(*keys).applyInPandas(run, schema)


def importance_select(split: DataFrame, features: list[str], ratio: float = 0.8,
                      keys: list[str] | None = None) -> DataFrame:
    """Normalised split-gain importance of a 50-tree, depth-3 boosted model; top share kept."""
    keys = keys or ["symbol"]
    schema = _key_schema(split, keys) + ", feature string, importance double, selected boolean"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_date_order(pdf)
        head = [pdf[k].iloc[0] for k in keys]
        x, y, _ = _train_matrix(pdf, features)
        imp, keep = _importance_keep(x, y, ratio)
        rows = [(*head, f, float(imp[i]), i in keep) for i, f in enumerate(features)]
        return pd.DataFrame(rows, columns=keys + ["feature", "importance", "selected"])

    return spread(split.select(*keys, "trade_date", "split", "label", *features), *keys) \
        .groupBy(*keys).applyInPandas(run, schema)


def select_features(split: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """The four-stage chain: VIF pruning, ANOVA, RFE, boosted-tree importance."""
    keys = keys or ["symbol"]
    schema = _key_schema(split, keys) + ", feature string, kept boolean, removed_at string"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_date_order(pdf)
        head = [pdf[k].iloc[0] for k in keys]
        x, y, _ = _train_matrix(pdf, features)
        removed = select_chain(x, y, features)
        rows = [(*head, f, removed[f] is None, removed[f]) for f in features]
        return pd.DataFrame(rows, columns=keys + ["feature", "kept", "removed_at"])

    return spread(split.select(*keys, "trade_date", "split", "label", *features), *keys) \
        .groupBy(*keys).applyInPandas(run, schema)


# ------------------------------------------------------------------ design matrix

PREPARATION_SCHEMA = ("symbol string, trained_until date, names array<string>, mean array<double>, scale array<double>, "
                      "cluster_mean array<double>, cluster_scale array<double>, centres array<array<double>>")


def fit_preparation(split: DataFrame, features: list[str]) -> DataFrame:
    """One row per symbol: how its model inputs are made from feature rows.

    The selected features plus the cluster id, with training means and population
    deviations, and the scaler and centres that give the cluster id.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_date_order(pdf)
        x, y, _ = _train_matrix(pdf, features)
        removed = select_chain(x, y, features)
        chosen = [i for i, f in enumerate(features) if removed[f] is None]
        cluster = _centres(x)
        raw = pdf.loc[pdf["split"] == "train", features].to_numpy(dtype="float64")
        inputs = np.column_stack([x[:, chosen], np.nan_to_num(_nearest(raw, *cluster), nan=0.0)])
        mean, scale = _scaler(inputs)
        last = pdf.loc[pdf["split"] == "train", "trade_date"].max()
        values = [last, [features[i] for i in chosen] + ["cluster"], *(v.tolist() for v in (mean, scale, *cluster))]
        return pd.DataFrame({"symbol": pdf["symbol"].iloc[:1], **{n.split()[0]: [v] for n, v in zip(PREPARATION_SCHEMA.split(", ")[1:], values)}})

    rows = split.select("symbol", "trade_date", "split", "label", *features)
    return spread(rows, "symbol").groupBy("symbol").applyInPandas(run, PREPARATION_SCHEMA)


def prepare(rows: DataFrame, preparation: DataFrame, features: list[str]) -> DataFrame:
    """The model inputs ``x`` of feature rows, with their other columns; non-finite inputs become 0.

    Rows of symbols without a preparation are left out.
    """
    kept = [c for c in rows.columns if c not in features]
    schema = _key_schema(rows, kept) + ", x array<double>"

    def run(pdf: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or fitted.empty:
            return pd.DataFrame(columns=[*kept, "x"])
        f = fitted.iloc[0]
        centres = np.array([list(c) for c in f["centres"]]).reshape(-1, len(features))
        ids = _nearest(pdf[features].to_numpy(dtype="float64"), f["cluster_mean"], f["cluster_scale"], centres)
        x = np.column_stack([pdf[list(f["names"][:-1])].to_numpy(dtype="float64"), np.nan_to_num(ids, nan=0.0)])
        x = (x - f["mean"]) / f["scale"]
        x[~np.isfinite(x)] = 0.0
        return pdf[kept].assign(x=list(x))

    return spread(rows, "symbol").groupBy("symbol").cogroup(preparation.groupBy("symbol")).applyInPandas(run, schema)


def design_matrix(split: DataFrame, features: list[str]) -> DataFrame:
    """Per row of the split feature table: its model inputs, fitted on the training rows."""
    rows = split.select("symbol", "trade_date", "split", "label", *features)
    return prepare(rows, fit_preparation(split, features), features)


def candidate_list(grid: DataFrame) -> list[dict]:
    """The settings that every symbol is tuned with."""
    return [r.asDict() for r in grid.orderBy("candidate_id").collect()]


def _model(c: dict) -> L.BoostedTrees:
    return L.BoostedTrees(c["n_trees"], c["learning_rate"], c["max_depth"], c["subsample"],
                          seed=int(c["candidate_id"]))


def fit_candidates(candidates: list[dict], x: np.ndarray, y: np.ndarray) -> list[L.BoostedTrees | None]:
    """A model of each candidate, all fitted on the same rows; None where a fit fails."""
    try:
        models = [_model(c) for c in candidates]
        L.fit_together(models, x, y)
        return models
    except Exception:  # one failure must not cost the others their model
        return [None] if len(candidates) == 1 else [fit_candidates([c], x, y)[0] for c in candidates]


def fold_scores(candidates: list[dict], x: np.ndarray, y: np.ndarray, later: np.ndarray) -> list[float | None]:
    """AUC of each candidate on the ``later`` rows, fitted on the others; None where a fit fails or no row is later."""
    models = fit_candidates(candidates, x[~later], y[~later])
    if not later.any():
        return [None] * len(models)
    return [None if p is None else L.auc(y[later], p) for p in L.predict_together(models, x[later])]


def grid_search(design: DataFrame, folds: DataFrame, candidates: list[dict]) -> DataFrame:
    """AUC of every candidate on every expanding validation fold, per symbol.

    Fold rows are joined to the design matrix, then each (symbol, fold) group
    fits all candidates together; a candidate whose fit fails scores null.
    """
    j = design.join(folds, on=["symbol", "trade_date"], how="inner")
    schema = "symbol string, family string, candidate_id bigint, fold int, auc double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        x = np.vstack(pdf["x"].to_numpy())
        y = pdf["label"].to_numpy(dtype="float64")
        later = (pdf["role"] != "train").to_numpy()
        # a failed family is recorded, not fatal
        rows = [(pdf["symbol"].iloc[0], c["family"], int(c["candidate_id"]), int(pdf["fold"].iloc[0]), score)
                for c, score in zip(candidates, fold_scores(candidates, x, y, later))]
        return pd.DataFrame(rows, columns=["symbol", "family", "candidate_id", "fold", "auc"])

    rows = j.select("symbol", "fold", "trade_date", "role", "label", "x")
    return spread(rows, "symbol", "fold").groupBy("symbol", "fold").applyInPandas(run, schema)


def cv_summary(folds: DataFrame) -> DataFrame:
    """Mean and population std of fold AUCs per candidate; rank 1 per family is best."""
    agg = folds.groupBy("symbol", "family", "candidate_id").agg(
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
    w = Window.partitionBy("symbol", "family").orderBy(F.desc_nulls_last("mean_auc"), "candidate_id")
    return agg.select("symbol", "family", "candidate_id", "mean_auc", "std_auc",
                      F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("best", F.col("rank") == 1)


MODEL_SCHEMA = ("symbol string, family string, candidate_id bigint, base double, edges array<array<double>>, "
                "splits array<array<int>>, cuts array<array<int>>, leaves array<array<double>>")


def refit_models(design: DataFrame, summary: DataFrame, candidates: list[dict]) -> DataFrame:
    """Each family's best candidate fitted on all training rows, one row per symbol and family.

    A family that cannot be fitted has no row.
    """
    by_id = {int(c["candidate_id"]): c for c in candidates}
    best = summary.where("best").select("symbol", "family", "candidate_id")
    rows = design.where(F.col("split") == "train").select("symbol", "trade_date", "label", "x").join(best, "symbol")
    names = [c.split()[0] for c in MODEL_SCHEMA.split(", ")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_date_order(pdf)
        key = {c: pdf[c].iloc[0] for c in ("symbol", "family", "candidate_id")}
        try:
            model = _model(by_id[int(key["candidate_id"])]).fit(np.vstack(pdf["x"].to_numpy()), pdf["label"].to_numpy(dtype="float64"))
        except Exception:  # the family stays without a model
            return pd.DataFrame(columns=names)
        return pd.DataFrame({c: [v] for c, v in (key | model.state()).items()})[names]

    return spread(rows, "symbol", "family").groupBy("symbol", "family").applyInPandas(run, MODEL_SCHEMA)


def score_rows(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Probability and class of prepared rows (symbol, trade_date, x and others) under each model of their symbol."""
    kept = [c for c in rows.columns if c not in ("x", "split")]
    columns = ["model", *kept, "probability", "prediction"]

    def run(pdf: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(pdf) and len(fitted):
            x = np.vstack(pdf["x"].to_numpy())
            for _, row in fitted.iterrows():
                p = L.BoostedTrees.restored(row).predict_proba(x)
                parts.append(pdf[kept].assign(model=row["family"], probability=p, prediction=(p > 0.5).astype("int32")))
        return pd.concat(parts)[columns] if parts else pd.DataFrame(columns=columns)

    schema = f"model string, {_key_schema(rows, kept)}, probability double, prediction int"
    return spread(rows, "symbol").groupBy("symbol").cogroup(models.groupBy("symbol")).applyInPandas(run, schema)


def score_later_days(rows: DataFrame, preparation: DataFrame, models: DataFrame, features: list[str]) -> DataFrame:
    """Predictions for the feature rows dated after each symbol's last training day, from stored tables."""
    later = rows.join(preparation.select("symbol", "trained_until"), "symbol").where(F.col("trade_date") > F.col("trained_until"))
    return score_rows(prepare(later.drop("trained_until"), preparation, features), models)


def score_models(design: DataFrame, summary: DataFrame, candidates: list[dict]) -> DataFrame:
    """Refit each family's best candidate on all training rows; score the test rows."""
    return score_rows(design.where(F.col("split") == "test"), refit_models(design, summary, candidates))


def fit_boosted(design: DataFrame, candidates: list[dict]) -> DataFrame:
    """One fit per symbol and candidate on the training rows, with its training AUC."""
    schema = ("symbol string, candidate_id bigint, family string, train_rows bigint, "
              "n_features int, train_auc double")
    by_id = {int(c["candidate_id"]): c for c in candidates}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_date_order(pdf)
        x, y = np.vstack(pdf["x"].to_numpy()), pdf["label"].to_numpy(dtype="float64")
        c = by_id[int(pdf["candidate_id"].iloc[0])]
        try:
            score = L.auc(y, _model(c).fit(x, y).predict_proba(x))
        except Exception:  # recorded as a failed fit
            score = None
        return pd.DataFrame([(pdf["symbol"].iloc[0], int(c["candidate_id"]), c["family"], len(x), x.shape[1], score)],
                            columns=[f.split()[0] for f in schema.split(", ")])

    rows = design.where(F.col("split") == "train").select("symbol", "trade_date", "label", "x").withColumn(
        "candidate_id", F.explode(F.lit(list(by_id))))
    return spread(rows, "symbol", "candidate_id").groupBy("symbol", "candidate_id").applyInPandas(run, schema)


# ------------------------------------------------------------------ walking forward

def yearly_histories(table: DataFrame) -> DataFrame:
    """Every row once for its own year (``predicted``) and once for each later year of its symbol, which learns from it."""
    last = F.max(F.year("trade_date")).over(Window.partitionBy("symbol"))
    return table.withColumn("_last", last).withColumn("year", F.explode(F.sequence(F.year("trade_date"), "_last"))) \
        .withColumn("predicted", F.year("trade_date") == F.col("year")).drop("_last")


def unlearnable_years(table: DataFrame) -> DataFrame:
    """Symbols and years with rows to predict whose earlier rows lack either label."""
    own = yearly_histories(table.select("symbol", "trade_date", "label")).groupBy("symbol", "year").agg(
        F.count_if("predicted").alias("rows"), F.count_if(~F.col("predicted")).alias("train_rows"),
        F.count_if(~F.col("predicted") & (F.col("label") == 1)).alias("rises"))
    return own.where("rows > 0 AND (rises = 0 OR rises = train_rows)").drop("rises")


def walk_forward_scores(table: DataFrame, features: list[str], n_trees: int = 50, learning_rate: float = 0.1,
                        max_depth: int = 3) -> DataFrame:
    """Out-of-sample predictions of whole histories: each symbol and year has a model of its own,
    fitted on the symbol's rows before that year.

    One task fits all years of a symbol, so each row travels once and not once for every later year.
    Years whose earlier rows lack either label give no rows (:func:`unlearnable_years`).
    """
    schema = "symbol string, trade_date date, label int, train_rows bigint, probability double, prediction int"
    columns = [c.split()[0] for c in schema.split(", ")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _in_date_order(pdf)
        years = pd.to_datetime(pdf["trade_date"]).dt.year.to_numpy()
        # trees only compare values, so the ends of the range stand for infinite ones
        x, y = np.nan_to_num(pdf[features].to_numpy(dtype="float64"), nan=0.0), pdf["label"].to_numpy(dtype="float64")
        parts = []
        for year in np.unique(years):
            start, end = np.searchsorted(years, [year, year + 1])
            past = y[:start]
            if start and past.min() != past.max():
                p = L.BoostedTrees(n_trees, learning_rate, max_depth).fit(x[:start], past).predict_proba(x[start:end])
                parts.append(pdf[["symbol", "trade_date", "label"]].iloc[start:end].assign(
                    train_rows=start, probability=p, prediction=(p > 0.5).astype("int32")))
        return pd.concat(parts) if parts else pd.DataFrame(columns=columns)

    rows = table.select("symbol", "trade_date", "label", *features)
    return spread(rows, "symbol").groupBy("symbol").applyInPandas(run, schema)
