"""Feature scoring and selection per instrument, fitted on training rows.

ANOVA F is pure Spark: per (symbol, feature, label) moments in one
aggregate, combined per (symbol, feature).  Variance inflation needs one
least-squares solve per feature on the symbol's training matrix, so it runs
as one grouped pandas task per symbol (rows bounded by the trading calendar,
p features), with every elimination round of the pruning reusing that
matrix instead of rescanning the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import finite
from signalframe.session import spread


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


# ------------------------------------------------------------------ ANOVA

def anova_select(train: DataFrame, features: list[str], k: int = 20,
                 keys: list[str] | None = None) -> DataFrame:
    """One-way ANOVA F of each feature against the label; top k selected.

    rank: F descending, nulls last, ties in column order; selected = rank <= min(k, p).
    """
    keys = keys or ["symbol"]
    order = {f: i for i, f in enumerate(features)}
    long = train.select(*keys, "label", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(order[f]).alias("pos"), F.col(f).cast("double").alias("x"))
        for f in features])).alias("u")).select(*keys, "label", "u.*")
    # non-finite values become null and drop out of the moments, but every feature
    # of every key still reaches the result, with a null score when it has no finite values
    x = F.when(finite("x"), F.col("x"))
    groups = long.groupBy(*keys, "feature", "pos", "label").agg(
        F.count(x).alias("n"), F.avg(x).alias("m"), F.var_pop(x).alias("v"))
    present = F.col("n") > 0
    total = groups.groupBy(*keys, "feature", "pos").agg(
        F.sum("n").alias("n"),
        F.try_divide(F.sum(F.when(present, F.col("n") * F.col("m"))), F.sum("n")).alias("mu"),
        F.count_if(present).alias("c"),
        F.collect_list(F.when(present, F.struct("n", "m", "v"))).alias("g"))
    ssb = F.aggregate("g", F.lit(0.0), lambda acc, s: acc + s["n"] * (s["m"] - F.col("mu")) ** 2)
    ssw = F.aggregate("g", F.lit(0.0), lambda acc, s: acc + s["n"] * s["v"])
    fval = F.when((F.col("c") >= 2) & (F.col("ssw") != 0),
                  (F.col("ssb") / (F.col("c") - 1)) / (F.col("ssw") / (F.col("n") - F.col("c"))))
    out = total.withColumns({"ssb": ssb, "ssw": ssw}).withColumn("f_score", fval)
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("f_score"), "pos")
    p = len(features)
    return out.select(*keys, "feature", "f_score", F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("selected", F.col("rank") <= min(k, p))


def top_features(anova: DataFrame, n: int = 10, keys: list[str] | None = None) -> DataFrame:
    """The n highest F scores per key, ties by feature name, null scores last."""
    keys = keys or ["symbol"]
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("f_score"), "feature")
    return anova.select(*keys, F.row_number().over(w).cast("int").alias("position"), "feature", "f_score") \
        .where(F.col("position") <= n)


# ------------------------------------------------------------------ VIF

def _vif_values(x: np.ndarray) -> np.ndarray:
    """Uncentred variance inflation of each column of x (no intercept)."""
    n, p = x.shape
    out = np.full(p, np.nan)
    if p < 2:
        return out
    for i in range(p):
        y = x[:, i]
        ss = float(y @ y)
        others = np.delete(x, i, axis=1)
        coef, *_ = np.linalg.lstsq(others, y, rcond=None)
        resid = y - others @ coef
        rss = float(resid @ resid)
        if ss == 0:
            continue
        if rss < 1e-10 * ss:
            out[i] = np.inf
        else:
            out[i] = ss / rss
    return out


def _prune(x: np.ndarray, names: list[str], threshold: float) -> dict[str, int | None]:
    """Drop the highest-VIF feature (first on ties) until max <= threshold or 5 or fewer remain."""
    if len(x) > len(names):
        x = np.linalg.qr(x, mode="r")  # least squares on this small triangle leaves the residuals of least squares on all rows
    alive = list(range(len(names)))
    removed: dict[str, int | None] = {n: None for n in names}
    rnd = 0
    while len(alive) >= 2:
        v = _vif_values(x[:, alive])
        vv = np.where(np.isnan(v), -np.inf, v)
        top = float(vv.max())
        if not top > threshold:
            break
        rnd += 1
        j = int(np.argmax(vv))
        removed[names[alive[j]]] = rnd
        del alive[j]
        if len(alive) <= 5:
            break
    return removed


def mean_filled(x: np.ndarray) -> np.ndarray:
    """Every row, with infinite or missing values replaced by the mean of the column's others."""
    ok = np.isfinite(x)
    if ok.all():
        return x
    mean = np.where(ok, x, 0.0).sum(axis=0) / np.maximum(ok.sum(axis=0), 1)
    return np.where(ok, x, mean)


def _finite_matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    return mean_filled(pdf[features].to_numpy(dtype="float64"))


def vif_scores(train: DataFrame, features: list[str], threshold: float = 10.0,
               keys: list[str] | None = None) -> DataFrame:
    """VIF of each feature per key from its training rows, flagged above threshold.

    Rows with a non-finite feature value are left out of the regressions.
    No rows for fewer than 2 features.
    """
    keys = keys or ["symbol"]
    types = dict(train.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + ", feature string, vif double, flagged boolean"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        head = [pdf[k].iloc[0] for k in keys]
        if len(features) < 2:
            return pd.DataFrame(columns=keys + ["feature", "vif", "flagged"])
        v = _vif_values(_finite_matrix(pdf, features))
        rows = [(*head, f, None if np.isnan(x) else float(x), bool(x > threshold) if not np.isnan(x) else None)
                for f, x in zip(features, v)]
        return pd.DataFrame(rows, columns=keys + ["feature", "vif", "flagged"])

    return spread(train.select(*keys, *features), *keys).groupBy(*keys).applyInPandas(run, schema)


def vif_prune(train: DataFrame, features: list[str], threshold: float = 10.0,
              keys: list[str] | None = None) -> DataFrame:
    """Round-by-round removal of the most collinear feature: kept and removed_round."""
    keys = keys or ["symbol"]
    types = dict(train.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + ", feature string, kept boolean, removed_round int"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        head = [pdf[k].iloc[0] for k in keys]
        removed = _prune(_finite_matrix(pdf, features), features, threshold)
        rows = [(*head, f, removed[f] is None, removed[f]) for f in features]
        return pd.DataFrame(rows, columns=keys + ["feature", "kept", "removed_round"]).astype(
            {"removed_round": "Int32"})

    return spread(train.select(*keys, *features), *keys).groupBy(*keys).applyInPandas(run, schema)
