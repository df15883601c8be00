"""Descriptive statistics behind the research charts: histograms, box plots,
pairwise correlations.

Inputs are long or wide DataFrames keyed by any grouping columns.  Bounds
and quartiles are computed by one aggregate per group and joined back to
the values (a small table per group), so no group is ever gathered into a
single task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import finite
from signalframe.operators.quality import unpivot_values
from signalframe.session import spread


def exact_median(df: DataFrame, keys: list[str], value: str, ranges: int = 64,
                 accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values;
    nulls left out), without gathering a group in one task.

    A quantile sketch cuts each group into about ``ranges`` value ranges of
    similar size; counts per range locate the ranges holding the two middle
    ranks, and only those ranges are ordered, as distinct values with their
    counts, so ties do not pile up either.  Returns keys and ``median``.
    """
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("x"))
    probs = [i / ranges for i in range(1, ranges)]
    edges = v.groupBy(*keys).agg(F.percentile_approx("x", probs, accuracy).alias("_edges"),
                                 F.count(F.lit(1)).alias("_n"))
    cuts = F.coalesce(F.col("_edges"), F.array().cast("array<double>"))
    rng = F.size(F.filter(cuts, lambda e: e < F.col("x")))
    values = v.join(edges, on=keys).groupBy(*keys, rng.alias("_r"), "x").agg(
        F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    lo, hi = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    per_range = values.groupBy(*keys, "_r").agg(F.sum("_c").alias("_rc"), F.first("_n").alias("_n"))
    before = F.coalesce(F.sum("_rc").over(Window.partitionBy(*keys).orderBy("_r").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    per_range = per_range.withColumn("_before", before)

    def holds(r: Column) -> Column:
        return (F.col("_before") < r) & (r <= F.col("_before") + F.col("_rc"))

    wanted = per_range.where(holds(lo) | holds(hi)).select(*keys, "_r", "_before")
    cand = values.join(wanted, on=[*keys, "_r"])
    upto = F.col("_before") + F.sum("_c").over(
        Window.partitionBy(*keys, "_r").orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    ranked = cand.withColumn("_upto", upto)

    def at(r: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_c") < r) & (r <= F.col("_upto")), F.col("x")))

    return ranked.groupBy(*keys).agg(((at(lo) + at(hi)) / 2).alias("median"))


def histogram_bins(long: DataFrame, keys: list[str], bins: int = 50,
                   value: str = "x") -> DataFrame:
    """Equal-width histogram of ``value`` per group of ``keys``.

    Bins 1..bins cut min..max (a constant range is widened by 0.5 each
    side); each holds lo <= x < hi, the last also x = max.  Bin assignment
    follows the usual edge-corrected rule, so a value on an edge goes to the
    bin that starts there.  Empty bins are listed with count 0; density =
    count / (n x width).  Non-finite values are ignored.
    """
    vals = long.where(finite(value)).select(*keys, F.col(value).alias("x"))
    bounds = vals.groupBy(*keys).agg(F.min("x").alias("mn"), F.max("x").alias("mx"),
                                     F.count(F.lit(1)).alias("n"))
    bounds = bounds.select(
        *keys, "n",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("hi")).otherwise(i * F.col("step") + F.col("lo"))

    j = vals.join(bounds, on=keys, how="inner")
    raw = F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(bins)))
    j = j.withColumn("i0", F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int"))
    j = j.withColumn("i1", F.when(F.col("x") < edge(F.col("i0")), F.col("i0") - 1)
                     .otherwise(F.col("i0")))
    j = j.withColumn("i2", F.when((F.col("x") >= edge(F.col("i1") + 1)) & (F.col("i1") != bins - 1),
                                  F.col("i1") + 1).otherwise(F.col("i1")))
    counts = j.groupBy(*keys, (F.col("i2") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*keys, "n", "lo", "hi", "step",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, on=keys + ["bin"], how="left")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return out.select(
        *keys, "bin",
        edge(F.col("bin") - 1).alias("lo"),
        edge(F.col("bin")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * width)).alias("density"),
    )


def histogram(df: DataFrame, columns: list[str], keys: list[str] | None = None,
              bins: int = 50) -> DataFrame:
    """Histogram of each of ``columns`` per key: (keys, column, bin, lo, hi, count, density)."""
    keys = keys or ["symbol"]
    long = unpivot_values(df, keys, columns)
    return histogram_bins(long, keys + ["column"], bins)


def _whiskers(vals: DataFrame, quart: DataFrame, keys: list[str]) -> DataFrame:
    q = quart.select(*keys, "q1", "median", "q3",
                     (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lf"),
                     (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("uf"))
    j = vals.join(q, on=keys, how="inner")
    w = j.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= F.col("lf"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("uf"), F.col("x"))).alias("whisker_high"),
    )
    counted = j.join(w.select(*keys, "whisker_low", "whisker_high"), on=keys).groupBy(*keys).agg(
        F.count_if((F.col("x") < F.col("whisker_low")) | (F.col("x") > F.col("whisker_high")))
        .cast("bigint").alias("outliers"))
    return w.join(counted, on=keys).select(*keys, "q1", "median", "q3", "whisker_low",
                                           "whisker_high", "outliers")


def box_stats(df: DataFrame, columns: list[str], keys: list[str] | None = None,
              accuracy: int | None = None) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR and outlier counts.

    With ``accuracy`` set, quartiles come from Spark's streaming quantile
    sketch (``percentile_approx``): each is a value of the column whose rank
    is within n / accuracy of the exact one, with memory bounded per group.
    Without it they are exact (``percentile``).
    """
    keys = (keys or ["symbol"]) + ["column"]
    long = unpivot_values(df, keys[:-1], columns)
    vals = long.where(finite("x")).select(*keys, "x")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if accuracy is None:
        qexpr = F.percentile(F.col("x"), probs)
    else:
        qexpr = F.percentile_approx(F.col("x"), probs, accuracy)
    quart = vals.groupBy(*keys).agg(qexpr.alias("q")).select(
        *keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    return _whiskers(vals, quart, keys)


# ----------------------------------------------------------- correlations

def _pairwise(values: np.ndarray, fn) -> list[tuple[int, int, int, float | None]]:
    p = values.shape[1]
    finite_mask = np.isfinite(values)
    out = []
    for a in range(p):
        for b in range(a + 1, p):
            m = finite_mask[:, a] & finite_mask[:, b]
            x, y = values[m, a], values[m, b]
            out.append((a, b, int(m.sum()), fn(x, y)))
    return out


def _pearson(x: np.ndarray, y: np.ndarray) -> float | None:
    n = len(x)
    if n < 2 or x.min() == x.max() or y.min() == y.max():
        return None
    dx, dy = x - x.mean(), y - y.mean()
    sxx, syy = float(dx @ dx), float(dy @ dy)
    if sxx == 0 or syy == 0:
        return None
    return float(dx @ dy) / np.sqrt(sxx * syy)


def _average_ranks(x: np.ndarray) -> np.ndarray:
    s = pd.Series(x)
    return s.rank(method="average").to_numpy()


def _spearman(x: np.ndarray, y: np.ndarray) -> float | None:
    if len(x) < 2:
        return None
    return _pearson(_average_ranks(x), _average_ranks(y))


def _count_inversions(a: np.ndarray) -> np.ndarray:
    """Number of pairs i < j with a[i] > a[j] in each row; a row holds every number from 0 to n - 1 once.

    Numbers are parted by their highest bit, then each half by the next, in O(n log n).  A block's
    pairs out of order are told by how far its lower numbers lie behind their places in front.
    """
    q, n = a.shape
    bits = max(1, (n - 1).bit_length())
    size = 1 << bits
    # numbers that fill a row up to a power of two stand in order behind the others
    a = np.hstack([a, np.tile(np.arange(n, size, dtype=a.dtype), (q, 1))])
    found = np.zeros(q, dtype=np.int64)
    for bit in reversed(range(bits)):
        half = 1 << bit
        low = (a & half) == 0
        at = np.flatnonzero(low).reshape(q, -1, half)
        in_front = np.arange(0, q * size, 2 * half).reshape(q, -1, 1)
        found += at.sum(axis=(1, 2)) - half * in_front.sum(axis=(1, 2)) - size // (2 * half) * (half * (half - 1) // 2)
        a = np.stack([a.take(at), a.take(np.flatnonzero(~low).reshape(at.shape))], axis=2).reshape(q, size)
    return found


def _run_pairs(breaks: np.ndarray, n: int) -> int:
    """Pairs inside runs of a sorted sequence, given where consecutive values differ."""
    edges = np.concatenate([[0], np.flatnonzero(breaks) + 1, [n]])
    lengths = np.diff(edges)
    return int((lengths * (lengths - 1) // 2).sum())


def _dense_ranks(x: np.ndarray) -> tuple[np.ndarray, int]:
    """Ranks from 0, equal for equal values, and the number of pairs of equal values."""
    _, ranks, counts = np.unique(x, return_inverse=True, return_counts=True)
    return ranks, int((counts * (counts - 1) // 2).sum())


def _kendall(first: tuple[np.ndarray, int], others: list[tuple[np.ndarray, int]]) -> list[float | None]:
    """Kendall tau-b of one column with each of several others by Knight's O(n log n) method, from their dense ranks."""
    (x, tx), n = first, len(first[0])
    if n < 2 or not others:
        return [None] * len(others)
    shift = n.bit_length()
    # sorting whole numbers made of both ranks gives the second in the order of the first, ties in the second's own order
    both = np.sort((x << shift) | np.array([y for y, _ in others]), axis=1)
    ys = both & ((1 << shift) - 1)
    # discordant pairs are the inversions of ys; those of the places of its sorted values are as many, without ties
    discordant = _count_inversions((np.sort((ys << shift) | np.arange(n), axis=1) & ((1 << shift) - 1)).astype("int32"))
    p = n * (n - 1) // 2
    out = []
    for row, (_, ty), d in zip(both, others, discordant.tolist()):
        txy = _run_pairs(np.diff(row) != 0, n)
        den = (p - tx) * (p - ty)
        out.append(float(p - tx - ty + txy - 2 * d) / float(np.sqrt(den)) if den > 0 else None)
    return out


def _kendall_pairs(values: np.ndarray) -> list[tuple[int, int, int, float | None]]:
    """Kendall tau-b of every pair of columns; columns without gaps are ranked once."""
    p, ok = values.shape[1], np.isfinite(values)
    whole = ok.all(axis=0)
    ranks = {a: _dense_ranks(values[:, a]) for a in np.flatnonzero(whole)}
    out = []
    for a in range(p):
        later = [b for b in range(a + 1, p) if whole[a] and whole[b]]
        tau = dict(zip(later, _kendall(ranks[a], [ranks[b] for b in later]))) if later else {}
        for b in range(a + 1, p):
            if b in tau:
                out.append((a, b, len(values), tau[b]))
            else:
                m = ok[:, a] & ok[:, b]
                out.append((a, b, int(m.sum()), _kendall(_dense_ranks(values[m, a]), [_dense_ranks(values[m, b])])[0]))
    return out


_METHODS = {"pearson": ("r", lambda v: _pairwise(v, _pearson)), "spearman": ("rho", lambda v: _pairwise(v, _spearman)),
            "kendall": ("tau", _kendall_pairs)}


def correlations(df: DataFrame, features: list[str], method: str = "pearson",
                 keys: list[str] | None = None) -> DataFrame:
    """Correlation of every unordered feature pair per key, over rows where
    both values are finite.

    Each key's rows go to one pandas task (``applyInPandas``): a key is one
    instrument's daily history, bounded by the trading calendar, and all
    p(p-1)/2 pairs are then computed on that in-memory matrix instead of
    shuffling one row per pair.  Kendall uses O(n log n) counting.
    """
    keys = keys or ["symbol"]
    name, fn = _METHODS[method]
    key_schema = ", ".join(f"{k} {dict(df.dtypes)[k]}" for k in keys)
    schema = f"{key_schema}, feature_a string, feature_b string, n bigint, {name} double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf[features].to_numpy(dtype="float64")
        rows = []
        head = [pdf[k].iloc[0] for k in keys]
        for a, b, n, v in fn(vals):
            rows.append((*head, features[a], features[b], n, v))
        return pd.DataFrame(rows, columns=keys + ["feature_a", "feature_b", "n", name])

    sel = df.select(*keys, *[F.col(c).cast("double") for c in features])
    return spread(sel, *keys).groupBy(*keys).applyInPandas(run, schema)
