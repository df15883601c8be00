"""Classification quality of stored predictions, per (run_id, model, symbol).

Every metric is an aggregate over the scored rows of a group.  The ROC
curve and the exact AUC first collapse each group to one row per distinct
probability (with positive and negative counts); running totals in score
order are then taken per score-range bucket and offset by the buckets
above, so no ordered window spans a whole group.  The approximate AUC
collapses further to buckets cut at quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.columns import MODEL_ORDER, RUN_KEYS
from signalframe.operators.stats import histogram_bins
from signalframe.session import spread


def next_bar_returns(bars: DataFrame, dates: DataFrame) -> DataFrame:
    """pct_change of the first bar strictly after each (symbol, trade_date) in ``dates``.

    Score dates and bar dates of a symbol are merged into one date-ordered
    series (bars sort before scores on the same day), and each score date
    takes the first following bar's return.  Only distinct (symbol, date)
    pairs are merged, so the series is bounded by the calendar.
    """
    b = bars.select("symbol", "trade_date", F.lit(0).alias("kind"),
                    F.col("pct_change").alias("bar_pct"), F.lit(True).alias("is_bar"))
    d = dates.select("symbol", "trade_date").distinct().select(
        "symbol", "trade_date", F.lit(1).alias("kind"), F.lit(None).cast("double").alias("bar_pct"),
        F.lit(False).alias("is_bar"))
    # newest first: the frame before a score row holds the later bars, and a growing
    # frame is evaluated incrementally (a frame to the end would be rescanned per row)
    w = Window.partitionBy("symbol").orderBy(F.desc("trade_date"), F.desc("kind")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    nxt = F.last(F.when(F.col("is_bar"), F.struct("trade_date", "bar_pct")), ignorenulls=True).over(w)
    merged = spread(b.unionByName(d), "symbol").withColumn("next_bar", nxt)
    return merged.where(~F.col("is_bar")).select(
        "symbol", "trade_date", F.col("next_bar.trade_date").alias("next_date"),
        F.col("next_bar.bar_pct").alias("next_pct"))


def scored_rows(scores: DataFrame, bars: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Stored predictions (copies once) labelled by the next bar's return.

    label = 1 when the symbol's next bar has pct_change > threshold; rows
    without a next bar or with a null next return are left out.

    Both sides grow with the data, so neither is broadcast, and the predictions are
    spread by day before their copies are dropped.
    """
    s = spread(scores, "symbol", "trade_date").dropDuplicates(["run_id", "model", "symbol", "trade_date"])
    nxt = next_bar_returns(bars, s)
    j = s.join(nxt.hint("merge"), on=["symbol", "trade_date"], how="inner").where(F.col("next_pct").isNotNull())
    return j.select(*RUN_KEYS, "trade_date", "probability", "predicted",
                    (F.col("next_pct") > F.lit(float(threshold))).cast("int").alias("label"))


def _score_counts(scored: DataFrame, keys: list[str], score: Column) -> DataFrame:
    return scored.where(F.col("probability").isNotNull()).groupBy(*keys, score.alias("s")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))


# Score-range buckets per pooled group: running totals are taken inside each
# bucket and offset by the totals of the buckets above it.
SCORE_BUCKETS = 256


def _bucket_count(keys: list[str], buckets: int | None) -> int:
    """Buckets for a grouping: one per instrument series, whose scores are
    bounded by the trading calendar; ``SCORE_BUCKETS`` for pooled groups
    (no symbol key), which grow with the data."""
    if buckets is not None:
        return max(1, int(buckets))
    return 1 if "symbol" in keys else SCORE_BUCKETS


def _in_buckets(counts: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Adds the score range ``_b`` of each row, higher for higher scores (NaN last).

    Ranges end at quantiles of each group's scores, so they hold about equally many
    however close the scores lie; equal scores share a range.
    """
    ends = counts.groupBy(*keys).agg(F.array_distinct(F.percentile_approx("s", [i / buckets for i in range(1, buckets)], 20 * buckets)).alias("_ends"))
    return counts.join(ends, on=keys).withColumn("_b", F.size(F.filter("_ends", lambda end: end < F.col("s")))).drop("_ends")


def _descending_totals(counts: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Per-score counts (keys, s, pos, neg) with totals in descending score order.

    Adds tps / fps (positives / negatives at or above s), P and N (group
    totals), the next lower score's pos / neg (null on the last row) and
    ``first`` (true on the highest score).  No window spans a whole group:
    scores are cut into ``buckets`` ranges, a window over (group, bucket)
    gives the running sums inside a range, and a summary of at most
    ``buckets`` rows per group gives each range's offset and its successor's
    first row.  A group holding most of the scores is spread over many tasks.
    With one bucket the totals are plain windows over the group.
    """
    if buckets <= 1:
        wg = Window.partitionBy(*keys).orderBy(F.desc("s"))
        upto = wg.rowsBetween(Window.unboundedPreceding, 0)
        whole = Window.partitionBy(*keys)
        return counts.select(
            *keys, "s", "pos", "neg", F.lit(0).alias("_b"),
            F.sum("pos").over(whole).alias("P"), F.sum("neg").over(whole).alias("N"),
            F.sum("pos").over(upto).alias("tps"), F.sum("neg").over(upto).alias("fps"),
            F.lead("pos").over(wg).alias("pos_next"), F.lead("neg").over(wg).alias("neg_next"),
            (F.row_number().over(wg) == 1).alias("first"))
    c = _in_buckets(counts, keys, buckets)
    summary = c.groupBy(*keys, "_b").agg(
        F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"),
        F.max_by(F.struct("pos", "neg"), "s").alias("_top"))
    wk = Window.partitionBy(*keys).orderBy(F.desc("_b"))
    above = wk.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    summary = summary.select(
        *keys, "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_p_above"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_n_above"),
        F.lead("_top").over(wk).alias("_next_top"),
        F.lag("_b").over(wk).isNull().alias("_top_bucket"),
        F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    wb = Window.partitionBy(*keys, "_b").orderBy(F.desc("s"))
    upto = wb.rowsBetween(Window.unboundedPreceding, 0)
    nxt = F.coalesce(F.lead(F.struct("pos", "neg")).over(wb), F.col("_next_top"))
    j = c.join(summary, on=[*keys, "_b"], how="inner")
    return j.select(
        *keys, "s", "pos", "neg", "_b", "P", "N",
        (F.col("_p_above") + F.sum("pos").over(upto)).alias("tps"),
        (F.col("_n_above") + F.sum("neg").over(upto)).alias("fps"),
        nxt.getField("pos").alias("pos_next"), nxt.getField("neg").alias("neg_next"),
        (F.col("_top_bucket") & (F.row_number().over(wb) == 1)).alias("first"))


def _auc_from_counts(counts: DataFrame, keys: list[str], buckets: int | None = None) -> DataFrame:
    """AUC from per-score positive/negative counts; ties count one half.

    Each negative at score s is outranked by the positives strictly above s
    (tps - pos) and ties with the pos positives at s.
    """
    t = _descending_totals(counts, keys, _bucket_count(keys, buckets))
    agg = t.groupBy(*keys).agg(
        F.sum(F.col("neg") * (F.col("tps") - 0.5 * F.col("pos"))).alias("num"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(*keys, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                    F.col("num") / (F.col("P") * F.col("N"))).alias("auc"))


def _groups(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.select(*keys).distinct()


def roc_auc(scored: DataFrame, keys: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Exact area under the ROC curve per group (null without both classes).

    ``buckets`` sets how many score ranges split each group's running totals
    (default: one per instrument series, more for pooled groups).
    """
    keys = keys or RUN_KEYS
    auc = _auc_from_counts(_score_counts(scored, keys, F.col("probability")), keys, buckets)
    return _groups(scored, keys).join(auc, on=keys, how="left")


def approx_roc_auc(scored: DataFrame, keys: list[str] | None = None, cuts: int = 200) -> DataFrame:
    """AUC from probabilities bucketed at quantiles of each group's positives.

    A bucket is either one of the ``cuts`` + 1 quantile scores alone or the open
    range between two of them, which holds about 1 / ``cuts`` of the positives at
    most.  Pairs in one bucket count as ties, so the error stays near
    1 / (2 ``cuts``) however close the scores lie, and a group has at most
    2 ``cuts`` + 3 buckets.
    """
    keys = keys or RUN_KEYS
    at = [i / cuts for i in range(cuts + 1)]
    marks = scored.where(F.col("label") == 1).groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx("probability", at, 100 * cuts)).alias("_cuts"))
    s = F.col("probability")
    bucket = 2 * F.size(F.filter("_cuts", lambda c: c < s)) + F.array_contains("_cuts", s).cast("int")
    auc = _auc_from_counts(_score_counts(scored.join(marks, on=keys), keys, bucket), keys, 1)
    return _groups(scored, keys).join(auc, on=keys, how="left")


def roc_curve(scored: DataFrame, keys: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """ROC points per group: threshold, fpr, tpr, from (0, 0) at +infinity.

    Thresholds are the distinct probabilities, descending.  Interior points
    whose false- and true-positive counts are both the averages of their
    neighbours' lie on a straight segment and are dropped: the step into the
    point equals the step out of it.  Points are numbered like the running
    totals, per score bucket plus the kept points of the buckets above.
    """
    keys = keys or RUN_KEYS
    nb = _bucket_count(keys, buckets)
    t = _descending_totals(_score_counts(scored, keys, F.col("probability")), keys, nb)
    straight = (~F.col("first")) & (F.col("pos") == F.col("pos_next")) & (F.col("neg") == F.col("neg_next"))
    kept = t.where((F.col("P") > 0) & (F.col("N") > 0) & ~F.coalesce(straight, F.lit(False)))
    in_bucket = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(F.desc("s")))
    if nb <= 1:
        numbered = kept.withColumn("point", in_bucket)
    else:
        per_bucket = kept.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_k"))
        before = per_bucket.select(*keys, "_b", F.coalesce(F.sum("_k").over(
            Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_k_above"))
        numbered = kept.join(before, on=[*keys, "_b"], how="inner").withColumn(
            "point", F.col("_k_above") + in_bucket)

    def point(num, threshold, fpr, tpr):
        return F.struct(num.cast("int").alias("point"), threshold.alias("threshold"),
                        fpr.alias("fpr"), tpr.alias("tpr"))

    here = point(F.col("point"), F.col("s"), F.col("fps") / F.col("N"), F.col("tps") / F.col("P"))
    # the highest score also emits the curve's origin, so no second pass builds it
    origin = point(F.lit(0), F.lit(float("inf")), F.lit(0.0), F.lit(0.0))
    rows = F.when(F.col("first"), F.array(origin, here)).otherwise(F.array(here))
    return numbered.select(*keys, F.explode(rows).alias("p")).select(*keys, "p.*")


def _confusion_counts(scored: DataFrame, keys: list[str]) -> DataFrame:
    lab, pred = F.col("label"), F.col("predicted")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("probability").alias("n_prob"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
    )


def confusion_matrix(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Counts of actual x predicted class per group, all four cells present."""
    keys = keys or RUN_KEYS
    c = _confusion_counts(scored, keys)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return c.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).cast("bigint").alias("n"))
        for a, p, n in cells])).alias("u")).select(*keys, "u.*")


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    keys = keys or RUN_KEYS
    c = _confusion_counts(scored, keys)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    m = c.select(*keys, "n", p0.alias("p0"), r0.alias("r0"), _f1(p0, r0).alias("f0"),
                 (tn + fp).alias("s0"), p1.alias("p1"), r1.alias("r1"), _f1(p1, r1).alias("f1"),
                 (tp + fn).alias("s1"), _ratio(tp + tn, n).alias("acc"))
    P = {k: F.col(k) for k in ("p0", "r0", "f0", "s0", "p1", "r1", "f1", "s1", "acc", "n")}

    def row(kind, prec, rec, f1, support):
        return F.struct(F.lit(kind).alias("row_kind"), prec.alias("precision"), rec.alias("recall"),
                        f1.alias("f1"), support.cast("bigint").alias("support"))

    def wmean(a, b):
        return _ratio(a * P["s0"] + b * P["s1"], P["n"])

    rows = F.array(
        row("0", P["p0"], P["r0"], P["f0"], P["s0"]),
        row("1", P["p1"], P["r1"], P["f1"], P["s1"]),
        row("macro avg", (P["p0"] + P["p1"]) / 2, (P["r0"] + P["r1"]) / 2, (P["f0"] + P["f1"]) / 2, P["n"]),
        row("weighted avg", wmean(P["p0"], P["p1"]), wmean(P["r0"], P["r1"]), wmean(P["f0"], P["f1"]), P["n"]),
        row("accuracy", P["acc"], P["acc"], P["acc"], P["n"]),
    )
    return m.select(*keys, F.explode(rows).alias("u")).select(*keys, "u.*")


def evaluate_runs(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per group: sizes, exact AUC, confusion counts, accuracy, precision, recall, F1."""
    keys = keys or RUN_KEYS
    c = _confusion_counts(scored, keys)
    auc = _auc_from_counts(_score_counts(scored, keys, F.col("probability")), keys)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p, r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.join(auc, on=keys, how="left").select(
        *keys, F.col("n").cast("bigint").alias("n"), F.col("n_prob").cast("bigint").alias("n_prob"), "auc",
        *[F.col(x).cast("bigint").alias(x) for x in ("tp", "fp", "fn", "tn")],
        _ratio(tp + tn, F.col("n")).alias("accuracy"), p.alias("precision"), r.alias("recall"),
        _f1(p, r).alias("f1"))


def model_rank(model: Column) -> Column:
    """Position of a model name in the listing order; unknown names after, by name."""
    expr = F.lit(len(MODEL_ORDER))
    for i, m in reversed(list(enumerate(MODEL_ORDER))):
        expr = F.when(model == m, F.lit(i)).otherwise(expr)
    return expr


def compare_models(evaluation: DataFrame) -> DataFrame:
    """Per (run_id, symbol): models by AUC descending (nulls last), ties in listing order."""
    w = Window.partitionBy("run_id", "symbol").orderBy(
        F.desc_nulls_last("auc"), model_rank(F.col("model")), "model")
    return evaluation.select("run_id", "symbol", F.row_number().over(w).cast("int").alias("position"),
                             "model", "auc", "precision", "recall", "f1", "accuracy")


def best_model(comparison: DataFrame) -> DataFrame:
    """The first-placed model per (run_id, symbol) when its AUC exists."""
    return comparison.where((F.col("position") == 1) & F.col("auc").isNotNull()) \
        .select("run_id", "symbol", "model", "auc")


def score_distribution(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Probability histograms: 'all' in 50 bins, 'label_0' and 'label_1' in 30 bins each."""
    keys = keys or RUN_KEYS
    probs = scored.where(F.col("probability").isNotNull())
    allp = probs.select(*keys, F.lit("all").alias("part"), F.col("probability").alias("x"))
    bylab = probs.select(*keys, F.concat(F.lit("label_"), F.col("label").cast("string")).alias("part"),
                         F.col("probability").alias("x"))
    return histogram_bins(allp, keys + ["part"], 50).unionByName(
        histogram_bins(bylab, keys + ["part"], 30))


def residuals(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """probability - label for every scored row with a probability."""
    keys = keys or RUN_KEYS
    return scored.where(F.col("probability").isNotNull()).select(
        *keys, "trade_date", (F.col("probability") - F.col("label")).alias("residual"))


def residual_histogram(res: DataFrame, keys: list[str] | None = None, bins: int = 30) -> DataFrame:
    """30-bin count histogram of residuals per group."""
    keys = keys or RUN_KEYS
    return histogram_bins(res.withColumnRenamed("residual", "x"), keys, bins)


def _placements(side: str, keys: list[str]) -> Column:
    """Share of the other label's rows that a row stands on the right side of, ties counting half."""
    w = Window.partitionBy(*keys).orderBy(side)
    upto, ties = w.rangeBetween(Window.unboundedPreceding, 0), w.rangeBetween(0, 0)
    whole = Window.partitionBy(*keys)
    rises, falls = F.col("label"), 1 - F.col("label")
    above = F.sum(falls).over(upto) - F.sum(falls).over(ties) / 2
    below = F.sum(rises).over(whole) - F.sum(rises).over(upto) + F.sum(rises).over(ties) / 2
    return F.when(F.col("label") == 1, F.try_divide(above, F.sum(falls).over(whole))).otherwise(F.try_divide(below, F.sum(rises).over(whole)))


def auc_significance(scored: DataFrame) -> DataFrame:
    """AUC difference of every two models on their common days, in standard errors.

    The error comes from how much the placements of single days differ between the
    two models (DeLong's estimate).  ``chance`` is a further model that always says 0.5.
    A day's models, which are few, are paired within one row, so nothing is joined.
    """
    valid = scored.where(F.col("probability").isNotNull() & ~F.isnan("probability"))
    days = valid.groupBy("run_id", "symbol", "trade_date").agg(
        F.first("label").alias("label"), F.array_sort(F.collect_list(F.struct("model", F.col("probability").alias("p")))).alias("models"))
    chance = F.struct(F.lit("chance").alias("model"), F.lit(0.5).alias("p"))
    pairs = F.transform("models", lambda a: F.transform(
        F.concat(F.filter("models", lambda b: b["model"] > a["model"]), F.array(chance)), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    keys = ["run_id", "symbol", "model_a", "model_b"]
    rows = days.select("run_id", "symbol", "label", F.explode(F.flatten(pairs)).alias("m")).select(
        "run_id", "symbol", F.col("m.a.model").alias("model_a"), F.col("m.b.model").alias("model_b"), "label",
        F.col("m.a.p").alias("p_a"), F.col("m.b.p").alias("p_b"))
    placed = spread(rows, *keys).select(*keys, "label", _placements("p_a", keys).alias("a"), _placements("p_b", keys).alias("b"))
    rise, fall = F.col("label") == 1, F.col("label") == 0
    d = F.col("a") - F.col("b")
    found = placed.groupBy(*keys).agg(
        F.count_if(rise).alias("positives"), F.count_if(fall).alias("negatives"),
        F.avg(F.when(rise, F.col("a"))).alias("auc_a"), F.avg(F.when(rise, F.col("b"))).alias("auc_b"),
        F.var_samp(F.when(rise, d)).alias("of_rises"), F.var_samp(F.when(fall, d)).alias("of_falls"))
    error = F.when((F.col("positives") > 1) & (F.col("negatives") > 1),
                   F.sqrt(F.col("of_rises") / F.col("positives") + F.col("of_falls") / F.col("negatives")))
    return found.withColumn("std_error", error).select(
        *keys, "positives", "negatives", "auc_a", "auc_b", "std_error",
        F.when(F.col("std_error") >= 1e-12, (F.col("auc_a") - F.col("auc_b")) / F.col("std_error")).alias("z"))
