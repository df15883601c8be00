import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalframe.operators import evaluation as EV
from signalframe.plans import evaluation as P
from tests.helpers import assert_matches_sql, assert_stays_spread

CASES = [
    ("evaluate_runs", P.evaluate_runs, P.EVALUATE_RUNS_SQL),
    ("pooled_evaluation", P.pooled_evaluation, P.POOLED_EVALUATION_SQL),
    ("roc_auc", P.roc_auc, P.ROC_AUC_SQL),
    ("roc_curve", P.roc_curve, P.ROC_CURVE_SQL),
    ("confusion_matrix", P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
    ("classification_report", P.classification_report, P.CLASSIFICATION_REPORT_SQL),
    ("compare_models", P.compare_models, P.COMPARE_MODELS_SQL),
    ("best_model", P.best_model, P.BEST_MODEL_SQL),
    ("score_distribution", P.score_distribution, P.SCORE_DISTRIBUTION_SQL),
    ("residuals", P.residuals, P.RESIDUALS_SQL),
    ("auc_significance", P.auc_significance, P.AUC_SIGNIFICANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, rel=1e-9)


def _scored(spark, labels, scores, preds=None):
    d0 = dt.date(2024, 1, 1)
    preds = preds or [int(s > 0.5) for s in scores]
    rows = [(1, "m", "A.QX", d0 + dt.timedelta(days=i), s, p, lab)
            for i, (lab, s, p) in enumerate(zip(labels, scores, preds))]
    return spark.createDataFrame(rows, "run_id bigint, model string, symbol string, trade_date date, "
                                       "probability double, predicted int, label int")


def test_auc_with_ties(spark):
    s = _scored(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    assert EV.roc_auc(s).first().auc == pytest.approx(0.875)
    assert EV.approx_roc_auc(s).first().auc == pytest.approx(0.875)


def test_auc_null_without_both_classes(spark):
    s = _scored(spark, [1, 1], [0.2, 0.9])
    assert EV.roc_auc(s).first().auc is None
    assert EV.approx_roc_auc(s).first().auc is None
    assert EV.roc_curve(s).count() == 0


def test_approx_auc_within_error(spark):
    import random
    rnd = random.Random(7)
    labels = [rnd.randint(0, 1) for _ in range(3000)]
    scores = [round(min(1.0, max(0.0, rnd.gauss(0.5 + 0.1 * y, 0.2))), 3) for y in labels]
    s = _scored(spark, labels, scores)
    exact = EV.roc_auc(s).first().auc
    assert abs(EV.approx_roc_auc(s).first().auc - exact) <= 0.005


def test_approx_auc_of_scores_that_lie_close(spark):
    labels = [i % 2 for i in range(2000)]
    s = _scored(spark, labels, [0.5 + 1e-8 * (lab + i / 1500) for i, lab in enumerate(labels)])
    exact = EV.roc_auc(s).first().auc
    assert 0.6 < exact < 1
    assert abs(EV.approx_roc_auc(s).first().auc - exact) <= 0.005


def test_published_counts_reproduce_metrics(spark):
    # confusion counts that reproduce a published precision / recall / F1 triple
    tp, fp, fn, tn = 27, 30, 341, 580
    labels = [1] * tp + [0] * fp + [1] * fn + [0] * tn
    preds = [1] * (tp + fp) + [0] * (fn + tn)
    s = _scored(spark, labels, [0.5] * len(labels), preds)
    r = EV.evaluate_runs(s).first()
    assert (r.precision, r.recall, r.f1) == pytest.approx((0.4737, 0.0734, 0.1271), abs=5e-5)


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    num = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return num / (len(pos) * len(neg))


def _brute_roc(labels, scores):
    pts = [(float("inf"), 0, 0)]
    tp = fp = 0
    for s in sorted(set(scores), reverse=True):
        tp += sum(1 for y, x in zip(labels, scores) if x == s and y == 1)
        fp += sum(1 for y, x in zip(labels, scores) if x == s and y == 0)
        pts.append((s, tp, fp))
    keep = [pts[0]] + [pts[i] for i in range(1, len(pts) - 1)
                       if not (i > 1 and 2 * pts[i][1] == pts[i - 1][1] + pts[i + 1][1]
                               and 2 * pts[i][2] == pts[i - 1][2] + pts[i + 1][2])] + [pts[-1]]
    P, N = sum(labels), len(labels) - sum(labels)
    return [(i, s, f / N, t / P) for i, (s, t, f) in enumerate(keep)]


@pytest.mark.parametrize("buckets", [1, 256])
def test_ordered_totals_match_brute_force(spark, buckets):
    import random
    rnd = random.Random(11)
    labels = [rnd.randint(0, 1) for _ in range(1500)]
    # spread over every score bucket, with repeated scores and both ends of [0, 1]
    scores = [round(rnd.random(), 3) for _ in labels]
    scores[:6] = [0.0, 1.0, 0.0, 1.0, 0.5, 0.5]
    s = _scored(spark, labels, scores)
    assert EV.roc_auc(s, buckets=buckets).first().auc == pytest.approx(_brute_auc(labels, scores), rel=1e-12)
    got = [(r.point, r.threshold, r.fpr, r.tpr)
           for r in EV.roc_curve(s, buckets=buckets).orderBy("point").collect()]
    want = _brute_roc(labels, scores)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1] == w[1]
        assert g[2:] == pytest.approx(w[2:], rel=1e-12)


@pytest.mark.parametrize("buckets", [1, 16])
def test_straight_runs_collapse_across_buckets(spark, buckets):
    # one positive and one negative at every score: all interior points are collinear
    scores = [i / 40 for i in range(1, 40)]
    s = _scored(spark, [1] * 39 + [0] * 39, scores + scores)
    got = [(r.threshold, r.fpr, r.tpr) for r in EV.roc_curve(s, buckets=buckets).orderBy("point").collect()]
    assert got == [(float("inf"), 0.0, 0.0), (scores[-1], 1 / 39, 1 / 39), (scores[0], 1.0, 1.0)]
    assert EV.roc_auc(s, buckets=buckets).first().auc == pytest.approx(0.5)


def test_pooled_groups_use_score_buckets(spark):
    # pooled over instruments (no symbol key): bucketed totals, same AUC as one ordered pass
    import random
    rnd = random.Random(5)
    labels = [rnd.randint(0, 1) for _ in range(800)]
    scores = [round(rnd.random(), 2) for _ in labels]
    s = _scored(spark, labels, scores)
    pooled = EV.roc_auc(s, keys=["run_id", "model"]).first().auc
    assert pooled == pytest.approx(_brute_auc(labels, scores), rel=1e-12)


def test_highest_and_lowest_threshold_always_stay(spark):
    # one positive and one negative at each of four thresholds: the curve is straight from the origin on
    s = _scored(spark, [0, 1] * 4, [0.8, 0.8, 0.6, 0.6, 0.4, 0.4, 0.2, 0.2])
    got = EV.roc_curve(s).orderBy("point").collect()
    assert [(r.point, r.threshold, r.fpr, r.tpr) for r in got] == [(0, float("inf"), 0.0, 0.0), (1, 0.8, 0.25, 0.25), (2, 0.2, 1.0, 1.0)]


def test_significance_ignores_the_scale_of_scores(spark):
    labels = [0, 1, 1, 0, 1, 0, 1, 1, 0, 0]
    a = _scored(spark, labels, [0.1, 0.9, 0.7, 0.3, 0.6, 0.65, 0.8, 0.2, 0.4, 0.15])
    b = _scored(spark, labels, [0.5, 0.6, 0.5, 0.3, 0.7, 0.5, 0.2, 0.9, 0.8, 0.1]).withColumn("model", F.lit("n"))
    pairs = {(r.model_a, r.model_b): r for r in EV.auc_significance(a.union(b)).collect()}
    assert set(pairs) == {("m", "n"), ("m", "chance"), ("n", "chance")}
    assert pairs[("m", "chance")].auc_a == pytest.approx(21 / 25) and pairs[("m", "chance")].auc_b == 0.5
    again = EV.auc_significance(a.withColumn("probability", F.col("probability") ** 3).union(b)).collect()
    assert sorted(again) == sorted(pairs.values())


def test_close_scores_are_spread_over_the_ranges(spark):
    # made-up scores of a model near chance: all within a thousandth
    counts = spark.range(4000).selectExpr("1 AS run_id", "0.5 + id / 4e6 AS s", "id % 2 AS pos", "(id + 1) % 2 AS neg")
    sizes = [r["count"] for r in EV._in_buckets(counts, ["run_id"], 16).groupBy("_b").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 300


def test_scores_are_labelled_and_compared_in_many_tasks(spark, sf001):
    assert_stays_spread(P.scored(spark, sf001))
    assert_stays_spread(P.auc_significance(spark, sf001))
