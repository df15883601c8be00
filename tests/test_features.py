import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalframe.operators import factors as FA
from signalframe.operators import features as FE
from signalframe.plans import features as P
from tests.helpers import assert_matches_sql, assert_stays_spread

CASES = [
    ("build_feature_table", P.build_feature_table, P.BUILD_FEATURE_TABLE_SQL),
    ("log_transform", P.log_transform, P.LOG_TRANSFORM_SQL),
    ("first_difference", P.first_difference, P.FIRST_DIFFERENCE_SQL),
    ("interaction_features", P.interaction_features, P.INTERACTION_FEATURES_SQL),
    ("next_bar_label", P.next_bar_label, P.NEXT_BAR_LABEL_SQL),
    ("chronological_split", P.chronological_split, P.CHRONOLOGICAL_SPLIT_SQL),
    ("feature_matrix", P.feature_matrix, P.FEATURE_MATRIX_SQL),
    ("complete_ohlcv", P.complete_ohlcv, P.COMPLETE_OHLCV_SQL),
    ("time_series_folds", P.time_series_folds, P.TIME_SERIES_FOLDS_SQL),
    ("class_distribution", P.class_distribution, P.CLASS_DISTRIBUTION_SQL),
    ("standardize", P.standardize, P.STANDARDIZE_SQL),
    ("factor_ic", P.factor_ic, P.FACTOR_IC_SQL),
    ("feature_shift", P.feature_shift, P.FEATURE_SHIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, rel=1e-8)


def test_labels_follow_the_next_surviving_row(spark):
    start = dt.date(2024, 1, 1)
    rows = [("A.QX", start + dt.timedelta(days=i), r) for i, r in enumerate([0.0, 0.2, 0.21, -1.0])]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, pct_change double")
    got = [r.label for r in FE.next_bar_label(df).orderBy("trade_date").collect()]
    assert got == [0, 1, 0]


def test_split_and_folds_sizes(spark):
    start = dt.date(2000, 1, 1)
    rows = [("A.QX", start + dt.timedelta(days=i)) for i in range(4886)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date")
    split = FE.chronological_split(df)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 3908, "test": 978}
    folds = FE.time_series_folds(split.where("split = 'train'"))
    sizes = {(r.fold, r.role): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    assert [sizes[(i, "train")] for i in range(3)] == [977, 1954, 2931]
    assert all(sizes[(i, "validate")] == 977 for i in range(3))
    last_train = {r.fold: r.d for r in folds.where("role = 'train'").groupBy("fold").agg({"trade_date": "max"})
                  .withColumnRenamed("max(trade_date)", "d").collect()}
    first_val = {r.fold: r.d for r in folds.where("role = 'validate'").groupBy("fold").agg({"trade_date": "min"})
                 .withColumnRenamed("min(trade_date)", "d").collect()}
    assert all(last_train[i] < first_val[i] for i in range(3))


def test_symbols_with_one_labelled_row_keep_their_rows(spark):
    rows = [("A.QX", dt.date(2024, 1, d), float(d), "train" if d < 4 else "test") for d in range(1, 6)] + [("B.QX", dt.date(2024, 1, 1), 3.0, "test")]
    split = spark.createDataFrame(rows, "symbol string, trade_date date, a double, split string")
    got = FE.standardize_long(split, FE.fit_scaler(split, ["a"]), ["a"]).orderBy("symbol", "trade_date").collect()
    assert [r.z for r in got][-1] is None and len(got) == 6
    assert got[0].z == pytest.approx(-1.5 ** 0.5)


def test_factors_by_hand(spark):
    day = lambda d, rows: [(dt.date(2024, 1, d), *r) for r in rows]
    inf, nan = float("inf"), float("nan")
    rows = day(1, [(1.0, 0.1), (2.0, 0.2), (3.0, 0.3), (4.0, 0.4), (inf, 0.5)]) + day(2, [(1.0, 0.5), (2.0, 0.4), (3.0, 0.3), (4.0, 0.2), (-inf, 0.9)])
    rows += day(3, [(1.0, 0.1), (2.0, 0.2), (3.0, 0.3), (4.0, 0.4), (nan, 0.5)]) + day(4, [(7.0, 0.1 * i) for i in range(6)])
    table = spark.createDataFrame(rows, "trade_date date, a double, next_return double").withColumn("b", -F.col("a") ** 3).withColumn("none", F.lit(1.0))
    got = {r.feature: r for r in FA.factor_ic(table, ["a", "b", "none"]).collect()}
    assert (got["a"].days, got["a"].mean_ic, got["a"].std_ic, got["a"].share_positive) == (2, pytest.approx(0), pytest.approx(1), 0.5)
    assert got["b"].mean_ic == pytest.approx(0) and (got["none"].days, got["none"].mean_ic, got["none"].ir) == (0, None, None)


def test_feature_shift_by_hand(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("A", "train", v, v, 1.0) for v in (1.0, 2.0, 3.0, nan)] + [("A", "test", v, v + 9, 1.0) for v in (2.0, 3.0, inf, 3.0)] + [("B", "test", 1.0, nan, 1.0)]
    split = spark.createDataFrame(rows, "symbol string, split string, a double, b double, c double")
    got = {(r.symbol, r.feature): (r.train_rows, r.test_rows, r.shift) for r in FA.feature_shift(split, ["a", "b", "c"]).collect()}
    assert got == {("A", "a"): (3, 4, pytest.approx(5 / 12)), ("A", "b"): (3, 4, 1.0), ("A", "c"): (4, 4, 0.0),
                   ("B", "a"): (0, 1, None), ("B", "b"): (0, 0, None), ("B", "c"): (0, 1, None)}


def test_feature_shift_orders_values_in_many_tasks(spark):
    split = spark.createDataFrame([("A", "train", 1.0), ("A", "test", 2.0)], "symbol string, split string, a double")
    assert_stays_spread(FA.feature_shift(split, ["a"]))


def test_price_columns_come_from_one_scan(spark, sf001):
    plan = P.complete_ohlcv(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan
