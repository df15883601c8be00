"""Evaluation jobs over the stored model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import evaluation as EV
from signalframe.plans.ingest import bar_values
from signalframe.plans.sql_parts import BARS_CTE, histogram_sql
from signalframe.session import materialize, scratch_path
from signalframe.sources.tables import read_table


def scored(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Stored predictions with next-bar labels."""
    return EV.scored_rows(read_table(spark, data_dir, "model_scores"),
                          bar_values(spark, data_dir, ["pct_change"]), threshold)


def staged_scored(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Scored rows written once below the checkpoint folder, for jobs that read
    them in several branches (counts and AUC, bounds and bins of histograms);
    labelling needs the deduplicated bars, which would otherwise be rebuilt
    from the deliveries once per branch."""
    return materialize(scored(spark, data_dir, threshold), "scored")


# Scored rows: copies once, label from the first later bar's return.
SCORED_CTE = f"""{BARS_CTE},
sc0 AS (SELECT DISTINCT * FROM model_scores),
sc1 AS (SELECT s.*, (SELECT b.pct_change FROM bars b WHERE b.symbol = s.symbol AND b.trade_date > s.trade_date
                     ORDER BY b.trade_date LIMIT 1) AS next_pct FROM sc0 s),
sc AS (SELECT run_id, model, symbol, trade_date, probability, predicted,
              CAST(next_pct > 0.2 AS INTEGER) AS label FROM sc1 WHERE next_pct IS NOT NULL),
grp AS (SELECT DISTINCT run_id, model, symbol FROM sc),
pairs AS (SELECT a.run_id, a.model, a.symbol,
                 sum(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0 END) AS num,
                 count(*) AS pn
          FROM sc a JOIN sc b ON a.run_id = b.run_id AND a.model = b.model AND a.symbol = b.symbol
          WHERE a.label = 1 AND b.label = 0 AND a.probability IS NOT NULL AND b.probability IS NOT NULL
          GROUP BY ALL),
auc AS (SELECT g.*, p.num / p.pn AS auc FROM grp g LEFT JOIN pairs p USING (run_id, model, symbol)),
cm AS (SELECT run_id, model, symbol, count(*) AS n, count(probability) AS n_prob,
              count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
              count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
              count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
              count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn FROM sc GROUP BY ALL)"""


def _r(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END)"


def _f(p: str, r: str) -> str:
    return f"(CASE WHEN ({p}) + ({r}) = 0 THEN 0.0 ELSE 2 * ({p}) * ({r}) / (({p}) + ({r})) END)"


_P1, _R1 = _r("tp", "tp + fp"), _r("tp", "tp + fn")
_P0, _R0 = _r("tn", "tn + fn"), _r("tn", "tn + fp")

EVALUATE_RUNS_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, model, symbol, n, n_prob, auc, tp, fp, fn, tn, {_r('tp + tn', 'n')} AS accuracy,
       {_P1} AS precision, {_R1} AS recall, {_f(_P1, _R1)} AS f1
FROM cm JOIN auc USING (run_id, model, symbol)"""


def evaluate_runs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Classification quality of every stored model run per symbol.

    Writes one table per kind of metric below ``path``, or below the checkpoint folder.
    """
    s = staged_scored(spark, data_dir)
    path = path or scratch_path(spark, "metrics")
    for name, table in (("roc_curve", EV.roc_curve), ("confusion_matrix", EV.confusion_matrix),
                        ("classification_report", EV.classification_report)):
        table(s).write.mode("errorifexists").parquet(f"{path}/{name}")
    return materialize(EV.evaluate_runs(s), path=f"{path}/summary")


POOLED_EVALUATION_SQL = f"""WITH {SCORED_CTE},
pc AS (SELECT run_id, model, probability AS p,
              count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
       FROM sc WHERE probability IS NOT NULL GROUP BY ALL),
pa AS (SELECT a.run_id, a.model,
              sum(a.pos * b.neg * CASE WHEN a.p > b.p THEN CAST(1 AS DOUBLE) ELSE CAST(0.5 AS DOUBLE) END) AS num
       FROM pc a JOIN pc b ON a.run_id = b.run_id AND a.model = b.model AND a.p >= b.p GROUP BY ALL),
tot AS (SELECT run_id, model, sum(pos) AS P, sum(neg) AS N FROM pc GROUP BY ALL),
pauc AS (SELECT t.run_id, t.model, CASE WHEN t.P > 0 AND t.N > 0 THEN pa.num / (t.P * t.N) END AS auc
         FROM tot t LEFT JOIN pa USING (run_id, model)),
pcm AS (SELECT run_id, model, count(*) AS n, count(probability) AS n_prob,
               count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
               count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
               count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
               count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn FROM sc GROUP BY ALL)
SELECT run_id, model, n, n_prob, auc, tp, fp, fn, tn, {_r('tp + tn', 'n')} AS accuracy,
       {_P1} AS precision, {_R1} AS recall, {_f(_P1, _R1)} AS f1
FROM pcm LEFT JOIN pauc USING (run_id, model)"""


def pooled_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification quality of every stored model run pooled over all its instruments.

    The scores of a pooled group grow with the number of instruments, so
    the exact AUC takes its running totals per score-range bucket.
    """
    return EV.evaluate_runs(staged_scored(spark, data_dir), ["run_id", "model"])


ROC_AUC_SQL = f"WITH {SCORED_CTE} SELECT run_id, model, symbol, auc FROM auc"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per stored model run and symbol."""
    return EV.roc_auc(staged_scored(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed AUC for very large score sets."""
    return EV.approx_roc_auc(staged_scored(spark, data_dir))


ROC_CURVE_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT run_id, model, symbol, probability AS s, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM sc WHERE probability IS NOT NULL GROUP BY ALL),
k AS (SELECT *, sum(pos) OVER w AS tps, sum(neg) OVER w AS fps,
             sum(pos) OVER (PARTITION BY run_id, model, symbol) AS P, sum(neg) OVER (PARTITION BY run_id, model, symbol) AS N
      FROM c WINDOW w AS (PARTITION BY run_id, model, symbol ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
l AS (SELECT *, lag(tps) OVER w2 AS tp0, lead(tps) OVER w2 AS tp2, lag(fps) OVER w2 AS fp0, lead(fps) OVER w2 AS fp2
      FROM k WINDOW w2 AS (PARTITION BY run_id, model, symbol ORDER BY s DESC)),
kept AS (SELECT * FROM l WHERE P > 0 AND N > 0
         AND NOT coalesce(2 * fps = fp0 + fp2 AND 2 * tps = tp0 + tp2, false)),
pts AS (SELECT run_id, model, symbol, s AS threshold, fps / N AS fpr, tps / P AS tpr FROM kept
        UNION ALL SELECT DISTINCT run_id, model, symbol, 'inf'::DOUBLE, 0.0, 0.0 FROM kept)
SELECT run_id, model, symbol,
       CAST(row_number() OVER (PARTITION BY run_id, model, symbol ORDER BY threshold DESC) - 1 AS INTEGER) AS point,
       threshold, fpr, tpr FROM pts"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each stored model run per symbol."""
    return EV.roc_curve(scored(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, model, symbol, a.actual, a.predicted,
       (SELECT count(*) FROM sc WHERE sc.run_id = g.run_id AND sc.model = g.model AND sc.symbol = g.symbol
          AND sc.label = a.actual AND sc.predicted = a.predicted) AS n
FROM grp g, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) a(actual, predicted)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual x predicted counts per stored model run and symbol."""
    return EV.confusion_matrix(scored(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_CTE},
m AS (SELECT *, {_P0} AS p0, {_R0} AS r0, {_f(_P0, _R0)} AS f0, tn + fp AS s0,
              {_P1} AS p1, {_R1} AS r1, {_f(_P1, _R1)} AS f1, tp + fn AS s1, {_r('tp + tn', 'n')} AS acc FROM cm)
SELECT run_id, model, symbol, '0' AS row_kind, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM m
UNION ALL SELECT run_id, model, symbol, '1', p1, r1, f1, s1 FROM m
UNION ALL SELECT run_id, model, symbol, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m
UNION ALL SELECT run_id, model, symbol, 'weighted avg', {_r('p0 * s0 + p1 * s1', 'n')}, {_r('r0 * s0 + r1 * s1', 'n')},
                 {_r('f0 * s0 + f1 * s1', 'n')}, n FROM m
UNION ALL SELECT run_id, model, symbol, 'accuracy', acc, acc, acc, n FROM m"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support."""
    return EV.classification_report(scored(spark, data_dir))


_MODEL_RANK = ("CASE model WHEN 'gbt_shallow' THEN 0 WHEN 'gbt_deep' THEN 1 WHEN 'gbt_sub80' THEN 2 "
               "WHEN 'gbt_wide' THEN 3 ELSE 4 END")

COMPARE_MODELS_SQL = f"""WITH e AS ({EVALUATE_RUNS_SQL})
SELECT run_id, symbol, CAST(row_number() OVER (PARTITION BY run_id, symbol
         ORDER BY auc DESC NULLS LAST, {_MODEL_RANK}, model) AS INTEGER) AS position,
       model, auc, precision, recall, f1, accuracy FROM e"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models side by side per run and symbol, best AUC first."""
    return EV.compare_models(EV.evaluate_runs(staged_scored(spark, data_dir)))


BEST_MODEL_SQL = f"""WITH c AS ({COMPARE_MODELS_SQL})
SELECT run_id, symbol, model, auc FROM c WHERE position = 1 AND auc IS NOT NULL"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-AUC model per run and symbol."""
    return EV.best_model(compare_models(spark, data_dir))


_ALL = histogram_sql(f"{SCORED_CTE}, v AS (SELECT run_id, model, symbol, 'all' AS part, probability AS x FROM sc WHERE probability IS NOT NULL)",
                     ["run_id", "model", "symbol", "part"], 50)
_LAB = histogram_sql(f"{SCORED_CTE}, v AS (SELECT run_id, model, symbol, 'label_' || label AS part, probability AS x FROM sc WHERE probability IS NOT NULL)",
                     ["run_id", "model", "symbol", "part"], 30)

SCORE_DISTRIBUTION_SQL = f"SELECT * FROM ({_ALL}) UNION ALL SELECT * FROM ({_LAB})"


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability histograms overall and per true label."""
    return EV.score_distribution(staged_scored(spark, data_dir))


RESIDUALS_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, model, symbol, trade_date, probability - label AS residual FROM sc WHERE probability IS NOT NULL"""


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability minus label for every scored row."""
    return EV.residuals(scored(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin count histogram of residuals per group."""
    return EV.residual_histogram(EV.residuals(staged_scored(spark, data_dir)))


AUC_SIGNIFICANCE_SQL = f"""WITH {SCORED_CTE},
m AS (SELECT run_id, symbol, trade_date, model, label, probability AS p FROM sc WHERE probability IS NOT NULL AND NOT isnan(probability)),
c AS (SELECT * FROM m UNION ALL SELECT DISTINCT run_id, symbol, trade_date, 'chance', label, 0.5 FROM m),
pr AS (SELECT a.run_id, a.symbol, a.trade_date, a.model AS model_a, b.model AS model_b, a.label, a.p AS pa, b.p AS pb
       FROM m a JOIN c b USING (run_id, symbol, trade_date) WHERE b.model = 'chance' OR a.model < b.model),
pl AS (SELECT x.run_id, x.symbol, x.model_a, x.model_b, x.trade_date, x.label,
              avg(CASE WHEN x.pa = y.pa THEN 0.5 WHEN (x.pa > y.pa) = (x.label = 1) THEN 1.0 ELSE 0.0 END) AS a,
              avg(CASE WHEN x.pb = y.pb THEN 0.5 WHEN (x.pb > y.pb) = (x.label = 1) THEN 1.0 ELSE 0.0 END) AS b
       FROM pr x LEFT JOIN pr y ON x.run_id = y.run_id AND x.symbol = y.symbol AND x.model_a = y.model_a AND x.model_b = y.model_b
                                AND x.label <> y.label GROUP BY ALL),
g AS (SELECT run_id, symbol, model_a, model_b, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
             CASE WHEN negatives > 0 THEN avg(a) FILTER (WHERE label = 1) END AS auc_a,
             CASE WHEN negatives > 0 THEN avg(b) FILTER (WHERE label = 1) END AS auc_b,
             CASE WHEN positives > 1 AND negatives > 1 THEN sqrt(var_samp(a - b) FILTER (WHERE label = 1) / positives
                                                                 + var_samp(a - b) FILTER (WHERE label = 0) / negatives) END AS std_error
      FROM pl GROUP BY ALL)
SELECT *, CASE WHEN std_error >= 1e-12 THEN (auc_a - auc_b) / std_error END AS z FROM g"""


def auc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored model's AUC differs from chance and from the other models' by more than luck."""
    return EV.auc_significance(scored(spark, data_dir))
