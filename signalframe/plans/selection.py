"""Feature-relationship and feature-selection jobs on the split feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.columns import FEATURE_COLUMNS
from signalframe.operators import selection as SE
from signalframe.operators import stats as S
from signalframe.plans.features import FEATURE_TABLE_CTE, split_table

_FEATS = ", ".join(FEATURE_COLUMNS)
_POS = ", ".join(f"({i}, '{f}')" for i, f in enumerate(FEATURE_COLUMNS))

# Feature values in long form with their column position (u) and finite pairs (pr).
_PAIRS_CTE = f"""{FEATURE_TABLE_CTE},
u0 AS (UNPIVOT (SELECT symbol, trade_date, split, label, {_FEATS} FROM sp) ON {_FEATS} INTO NAME feature VALUE x),
u AS (SELECT u0.*, p.pos FROM u0 JOIN (VALUES {_POS}) p(pos, name) ON p.name = u0.feature),
pr AS (SELECT a.symbol, a.trade_date, a.feature AS feature_a, b.feature AS feature_b, a.x AS xa, b.x AS xb
       FROM u a JOIN u b ON a.symbol = b.symbol AND a.trade_date = b.trade_date AND a.pos < b.pos
       WHERE isfinite(a.x) AND isfinite(b.x))"""

CORR_PEARSON_SQL = f"""WITH {_PAIRS_CTE}
SELECT symbol, feature_a, feature_b, count(*) AS n,
  CASE WHEN count(*) < 2 OR var_pop(xa) = 0 OR var_pop(xb) = 0 THEN NULL ELSE corr(xa, xb) END AS r
FROM pr GROUP BY ALL"""

CORR_SPEARMAN_SQL = f"""WITH {_PAIRS_CTE},
rk AS (SELECT *, rank() OVER (PARTITION BY symbol, feature_a, feature_b ORDER BY xa)
                 + (count(*) OVER (PARTITION BY symbol, feature_a, feature_b, xa) - 1) / 2.0 AS ra,
                 rank() OVER (PARTITION BY symbol, feature_a, feature_b ORDER BY xb)
                 + (count(*) OVER (PARTITION BY symbol, feature_a, feature_b, xb) - 1) / 2.0 AS rb FROM pr)
SELECT symbol, feature_a, feature_b, count(*) AS n,
  CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS rho
FROM rk GROUP BY ALL"""

CORR_KENDALL_SQL = f"""WITH {_PAIRS_CTE},
c AS (SELECT p.symbol, p.feature_a, p.feature_b,
        sum(CASE WHEN sign(p.xa - q.xa) * sign(p.xb - q.xb) > 0 THEN 1 ELSE 0 END) AS con,
        sum(CASE WHEN sign(p.xa - q.xa) * sign(p.xb - q.xb) < 0 THEN 1 ELSE 0 END) AS dis,
        sum(CASE WHEN p.xa = q.xa THEN 1 ELSE 0 END) AS ta,
        sum(CASE WHEN p.xb = q.xb THEN 1 ELSE 0 END) AS tb, count(*) AS pairs
      FROM pr p JOIN pr q ON p.symbol = q.symbol AND p.feature_a = q.feature_a AND p.feature_b = q.feature_b
        AND p.trade_date < q.trade_date GROUP BY ALL),
n AS (SELECT symbol, feature_a, feature_b, count(*) AS n FROM pr GROUP BY ALL)
SELECT n.symbol, n.feature_a, n.feature_b, n.n,
  CASE WHEN (c.pairs - c.ta) * (c.pairs - c.tb) > 0
       THEN (c.con - c.dis) / sqrt((c.pairs - c.ta) * (c.pairs - c.tb)) END AS tau
FROM n LEFT JOIN c USING (symbol, feature_a, feature_b)"""


def corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every feature pair per symbol."""
    return S.correlations(split_table(spark, data_dir), FEATURE_COLUMNS, "pearson")


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every feature pair per symbol."""
    return S.correlations(split_table(spark, data_dir), FEATURE_COLUMNS, "spearman")


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b of every feature pair per symbol."""
    return S.correlations(split_table(spark, data_dir), FEATURE_COLUMNS, "kendall")


def _train(spark, data_dir):
    return SE.train_rows(split_table(spark, data_dir))


ANOVA_SELECT_SQL = f"""WITH {_PAIRS_CTE},
v AS (SELECT symbol, feature, pos, label, x FROM u WHERE split = 'train' AND isfinite(x)),
g AS (SELECT symbol, feature, pos, label, count(*) AS nk, avg(x) AS mk, var_pop(x) AS vk FROM v GROUP BY ALL),
t AS (SELECT symbol, feature, pos, sum(nk) AS n, sum(nk * mk) / sum(nk) AS mu, count(*) AS c FROM g GROUP BY ALL),
s AS (SELECT t.symbol, t.feature, t.pos, t.n, t.c, sum(g.nk * (g.mk - t.mu) ^ 2) AS ssb, sum(g.nk * g.vk) AS ssw
      FROM t JOIN g USING (symbol, feature, pos) GROUP BY ALL),
f AS (SELECT symbol, feature, pos,
        CASE WHEN c >= 2 AND ssw <> 0 THEN (ssb / (c - 1)) / (ssw / (n - c)) END AS f_score FROM s),
allf AS (SELECT DISTINCT symbol, feature, pos FROM u WHERE split = 'train'),
j AS (SELECT allf.symbol, allf.feature, allf.pos, f.f_score FROM allf LEFT JOIN f USING (symbol, feature, pos))
SELECT symbol, feature, f_score,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY f_score DESC NULLS LAST, pos) AS INTEGER) AS rank,
  row_number() OVER (PARTITION BY symbol ORDER BY f_score DESC NULLS LAST, pos) <= 20 AS selected
FROM j"""


def anova_select(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """ANOVA F of each feature against the label, top k selected."""
    return SE.anova_select(_train(spark, data_dir), FEATURE_COLUMNS, k)


TOP_FEATURES_SQL = f"""WITH a AS ({ANOVA_SELECT_SQL})
SELECT symbol, position, feature, f_score FROM (
  SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY f_score DESC NULLS LAST, feature) AS INTEGER) AS position,
         feature, f_score FROM a) WHERE position <= 10"""


def top_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n highest-scoring features per symbol by ANOVA F."""
    return SE.top_features(anova_select(spark, data_dir), n)


def vif_scores(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Uncentred variance inflation factor of each feature per symbol."""
    return SE.vif_scores(_train(spark, data_dir), FEATURE_COLUMNS, threshold)


def vif_prune(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Collinear features removed one per round by highest VIF."""
    return SE.vif_prune(_train(spark, data_dir), FEATURE_COLUMNS, threshold)
