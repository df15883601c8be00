"""Preparation jobs: from raw deliveries to the labelled, split feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.columns import FEATURE_COLUMNS, KEY, VALUE_COLUMNS
from signalframe.operators import factors as FA
from signalframe.operators import features as FE
from signalframe.operators import quality as Q
from signalframe.plans.ingest import canonical_bars
from signalframe.plans.sql_parts import CLEAN_CTE
from signalframe.session import materialize, stored_by_symbol


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.clean_bars(canonical_bars(spark, data_dir), "drop")


def feature_table(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    return FE.build_feature_table(clean(spark, data_dir), threshold)


def split_table(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """The labelled feature table with its train / test tag."""
    return FE.chronological_split(feature_table(spark, data_dir), test_size)


# ---------------------------------------------------------------- SQL parts

_FEATS = ", ".join(FEATURE_COLUMNS)
_W = "(PARTITION BY symbol ORDER BY trade_date)"

_STEPS_CTE = CLEAN_CTE + f""",
st AS (SELECT symbol, trade_date, open, high, low, close, {", ".join(c for c in VALUE_COLUMNS if c not in ("vol", "amount", "obv_bfq"))},
         ln(1 + vol) AS vol_log, ln(1 + amount) AS amount_log,
         obv_bfq - lag(obv_bfq) OVER {_W} AS obv_bfq_diff,
         ma_bfq_20 * rsi_bfq_12 AS inter_ma20_rsi12, rsi_bfq_12 * mfi_bfq AS inter_rsi12_mfi,
         CASE WHEN atr_bfq + 1e-6 = 0 THEN NULL ELSE ma_bfq_20 / (atr_bfq + CAST('1e-06' AS DOUBLE)) END AS inter_ma20_div_atr,
         CASE WHEN rsi_bfq_12 < 30 THEN close - boll_lower_bfq ELSE 0.0 END AS inter_boll_rsi_pattern
       FROM clean),
cm AS (SELECT * FROM st WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ["open", "high", "low", "close"] + FEATURE_COLUMNS)}),
lb AS (SELECT *, lead(pct_change) OVER {_W} AS next_return FROM cm),
ft AS (SELECT symbol, trade_date, {_FEATS}, next_return, CAST(next_return > 0.2 AS INTEGER) AS label
       FROM lb WHERE next_return IS NOT NULL),
sp AS (SELECT *, CASE WHEN row_number() OVER {_W} <= floor(count(*) OVER (PARTITION BY symbol) * CAST(0.8 AS DOUBLE))
                      THEN 'train' ELSE 'test' END AS split FROM ft)"""

FEATURE_TABLE_CTE = _STEPS_CTE

# ---------------------------------------------------------------- jobs

BUILD_FEATURE_TABLE_SQL = f"WITH {_STEPS_CTE} SELECT * FROM ft"


def build_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The labelled feature table used for training, per symbol.

    It is written partitioned by symbol, below the checkpoint folder unless a path
    is given; ``feature_steps_lost`` reports the rows that each step leaves out.
    """
    return stored_by_symbol(feature_table(spark, data_dir), path, "features")


LOG_TRANSFORM_SQL = f"WITH {CLEAN_CTE} SELECT symbol, trade_date, ln(1 + vol) AS vol_log, ln(1 + amount) AS amount_log FROM clean"


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """log(1 + x) of volume and turnover on cleaned bars."""
    return FE.log_transform(clean(spark, data_dir)).select(*KEY, "vol_log", "amount_log")


FIRST_DIFFERENCE_SQL = f"""WITH {CLEAN_CTE}, d AS (SELECT symbol, trade_date, obv_bfq - lag(obv_bfq) OVER {_W} AS obv_bfq_diff FROM clean)
SELECT * FROM d WHERE obv_bfq_diff IS NOT NULL"""


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day change of on-balance volume on cleaned bars."""
    return FE.first_difference(clean(spark, data_dir)).select(*KEY, "obv_bfq_diff")


INTERACTION_FEATURES_SQL = f"""WITH {CLEAN_CTE}, i AS (
  SELECT symbol, trade_date, ma_bfq_20 * rsi_bfq_12 AS inter_ma20_rsi12, rsi_bfq_12 * mfi_bfq AS inter_rsi12_mfi,
    CASE WHEN atr_bfq + 1e-6 = 0 THEN NULL ELSE ma_bfq_20 / (atr_bfq + CAST('1e-06' AS DOUBLE)) END AS inter_ma20_div_atr,
    CASE WHEN rsi_bfq_12 < 30 THEN close - boll_lower_bfq ELSE 0.0 END AS inter_boll_rsi_pattern FROM clean)
SELECT * FROM i WHERE inter_ma20_rsi12 IS NOT NULL AND inter_rsi12_mfi IS NOT NULL
  AND inter_ma20_div_atr IS NOT NULL AND inter_boll_rsi_pattern IS NOT NULL"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four interaction features on cleaned bars."""
    return FE.interaction_features(clean(spark, data_dir)).select(*KEY, *FE.INTERACTIONS)


NEXT_BAR_LABEL_SQL = f"WITH {_STEPS_CTE} SELECT symbol, trade_date, next_return, label FROM ft"


def next_bar_label(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Next-row return and its 0/1 label."""
    return feature_table(spark, data_dir, threshold).select(*KEY, "next_return", "label")


CHRONOLOGICAL_SPLIT_SQL = f"WITH {_STEPS_CTE} SELECT symbol, trade_date, split FROM sp"


def chronological_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Earlier 'train' and later 'test' rows per symbol."""
    return split_table(spark, data_dir, test_size).select(*KEY, "split")


def split_report(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Rows and date range of each part per symbol."""
    return FE.split_summary(split_table(spark, data_dir, test_size))


FEATURE_MATRIX_SQL = f"WITH {_STEPS_CTE} SELECT symbol, trade_date, {_FEATS} FROM ft"


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs without label, next return or prices."""
    return FE.feature_matrix(feature_table(spark, data_dir))


COMPLETE_OHLCV_SQL = f"""WITH {_STEPS_CTE}, j AS (SELECT f.symbol, f.trade_date, c.close, f.vol_log FROM ft f JOIN clean c USING (symbol, trade_date))
SELECT symbol, trade_date, coalesce(lag(close) OVER {_W}, close) AS open, close AS high, close AS low, close,
       vol_log AS volume FROM j"""


def complete_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest-ready OHLCV columns for the close-only feature series."""
    rows = FE.next_bar_label(FE.feature_rows(clean(spark, data_dir), also=("close",)))
    return FE.complete_ohlcv(rows.select(*KEY, "close", "vol_log"))


TIME_SERIES_FOLDS_SQL = f"""WITH {_STEPS_CTE},
tr AS (SELECT symbol, trade_date, row_number() OVER {_W} AS rn, count(*) OVER (PARTITION BY symbol) AS n FROM sp WHERE split = 'train'),
f AS (SELECT tr.*, fold, n - (3 - fold) * (n // 4) AS e, n // 4 AS t FROM tr, range(0, 3) r(fold))
SELECT symbol, CAST(fold AS INTEGER) AS fold, trade_date, CASE WHEN rn <= e THEN 'train' ELSE 'validate' END AS role
FROM f WHERE rn <= e + t"""


def time_series_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Expanding-window validation folds over each symbol's training rows."""
    train = split_table(spark, data_dir).where("split = 'train'")
    return FE.time_series_folds(train, k)


CLASS_DISTRIBUTION_SQL = f"""WITH {_STEPS_CTE},
t AS (SELECT symbol, 'all' AS split, label FROM sp UNION ALL SELECT symbol, split, label FROM sp),
c AS (SELECT symbol, split, label, count(*) AS n FROM t GROUP BY ALL)
SELECT symbol, split, label, n, n / sum(n) OVER (PARTITION BY symbol, split) AS share FROM c"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares overall and within train and test."""
    return FE.class_distribution(split_table(spark, data_dir))


STANDARDIZE_SQL = f"""WITH {_STEPS_CTE},
u AS (UNPIVOT (SELECT symbol, trade_date, split, {_FEATS} FROM sp) ON {_FEATS} INTO NAME feature VALUE x),
p AS (SELECT symbol, feature, avg(x) AS m, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS s
      FROM u WHERE split = 'train' GROUP BY ALL)
SELECT u.symbol, u.trade_date, u.feature, u.split, (u.x - p.m) / p.s AS z FROM u LEFT JOIN p USING (symbol, feature)"""


def standardize(spark: SparkSession, data_dir: str, scaler_path: str | None = None) -> DataFrame:
    """Train-fitted z-scores of every feature for every row, in long form.

    The means and scales are written as a table, for scoring later rows.
    """
    # the scaler is fitted on the split table and then applied to it: stage it once
    split = materialize(split_table(spark, data_dir), "split")
    scaler = materialize(FE.fit_scaler(split, FEATURE_COLUMNS), "scaler", scaler_path)
    return FE.standardize_long(split, scaler, FEATURE_COLUMNS)


def feature_steps_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lost by each preparation step, per symbol."""
    return FE.feature_steps_lost(clean(spark, data_dir))


FACTOR_IC_SQL = f"""WITH {_STEPS_CTE},
u AS (UNPIVOT (SELECT trade_date, next_return, {_FEATS} FROM ft) ON {_FEATS} INTO NAME feature VALUE x),
r AS (SELECT feature, trade_date,
             rank() OVER (PARTITION BY feature, trade_date ORDER BY x) + (count(*) OVER (PARTITION BY feature, trade_date, x) - 1) / 2.0 AS a,
             rank() OVER (PARTITION BY feature, trade_date ORDER BY next_return)
               + (count(*) OVER (PARTITION BY feature, trade_date, next_return) - 1) / 2.0 AS b
      FROM u WHERE NOT isnan(x) AND NOT isnan(next_return)),
d AS (SELECT feature, trade_date, corr(a, b) AS ic FROM r GROUP BY ALL HAVING count(*) >= 5 AND min(a) < max(a) AND min(b) < max(b)),
f AS (SELECT feature, count(*) AS days, avg(ic) AS mean_ic, stddev_pop(ic) AS std_ic, avg(CAST(ic > 1e-9 AS INTEGER)) AS share_positive
      FROM d GROUP BY ALL)
SELECT e.feature, coalesce(days, 0) AS days, mean_ic, std_ic, CASE WHEN std_ic >= 1e-9 THEN mean_ic / std_ic END AS ir, share_positive
FROM (SELECT unnest({FEATURE_COLUMNS}) AS feature) e LEFT JOIN f USING (feature)"""


def factor_ic(spark: SparkSession, data_dir: str, min_symbols: int = 5) -> DataFrame:
    """How well each feature orders the instruments of a day by their next return."""
    return FA.factor_ic(feature_table(spark, data_dir), FEATURE_COLUMNS, min_symbols)


FEATURE_SHIFT_SQL = f"""WITH {_STEPS_CTE},
u AS (UNPIVOT (SELECT symbol, split, {_FEATS} FROM sp) ON {_FEATS} INTO NAME feature VALUE x),
c AS (SELECT symbol, feature, x, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b
      FROM u WHERE NOT isnan(x) GROUP BY ALL),
s AS (SELECT symbol, feature, sum(a) OVER w AS a, sum(b) OVER w AS b, sum(a) OVER (PARTITION BY symbol, feature) AS n,
             sum(b) OVER (PARTITION BY symbol, feature) AS m
      FROM c WINDOW w AS (PARTITION BY symbol, feature ORDER BY x ROWS UNBOUNDED PRECEDING)),
g AS (SELECT symbol, feature, max(n) AS train_rows, max(m) AS test_rows,
             max(CASE WHEN n > 0 AND m > 0 THEN abs(a / n - b / m) END) AS shift FROM s GROUP BY ALL)
SELECT symbol, feature, coalesce(train_rows, 0)::BIGINT AS train_rows, coalesce(test_rows, 0)::BIGINT AS test_rows, shift
FROM (SELECT DISTINCT symbol, feature FROM u) LEFT JOIN g USING (symbol, feature)"""


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input's test values lie from those it was trained on, per symbol."""
    return FA.feature_shift(split_table(spark, data_dir), FEATURE_COLUMNS)
