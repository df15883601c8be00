"""Quality and descriptive-statistics jobs over the canonical bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.columns import PRICE_COLUMNS, VALUE_COLUMNS
from signalframe.operators import quality as Q
from signalframe.operators import stats as S
from signalframe.plans.ingest import canonical_bars, staged_bars
from signalframe.plans.sql_parts import BARS_CTE, CLEAN_CTE, histogram_sql
from signalframe.session import materialize

_VALUES = ", ".join(VALUE_COLUMNS)


def _staged_columns(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """symbol and ``columns`` of the canonical bars, written once below the
    checkpoint folder: histograms and box plots read their values in several
    passes (bounds, then bins or whiskers), and each pass would otherwise
    deduplicate the deliveries again."""
    return materialize(canonical_bars(spark, data_dir).select("symbol", *columns), "bar-values")


def _unpivot_sql(columns: list[str], name: str = "column", value: str = "x") -> str:
    return " UNION ALL ".join(
        f"SELECT symbol, '{c}' AS \"{name}\", CAST({c} AS DOUBLE) AS {value} FROM bars" for c in columns)


PRICE_VIOLATIONS_SQL = f"""WITH {BARS_CTE}
SELECT symbol, "column", count(*) FILTER (WHERE x <= 0) AS n_bad
FROM ({_unpivot_sql(PRICE_COLUMNS)}) GROUP BY ALL"""


def price_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-positive prices per symbol and price column."""
    return Q.price_violations(canonical_bars(spark, data_dir))


OHLC_VIOLATIONS_SQL = f"""WITH {BARS_CTE}
SELECT symbol, rule, n_bad FROM (
  SELECT symbol,
    count(*) FILTER (WHERE NOT coalesce(high >= open, false)) AS high_ge_open,
    count(*) FILTER (WHERE NOT coalesce(high >= close, false)) AS high_ge_close,
    count(*) FILTER (WHERE NOT coalesce(low <= open, false)) AS low_le_open,
    count(*) FILTER (WHERE NOT coalesce(low <= close, false)) AS low_le_close
  FROM bars GROUP BY symbol)
UNPIVOT (n_bad FOR rule IN (high_ge_open, high_ge_close, low_le_open, low_le_close))"""


def ohlc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars breaking each OHLC ordering rule per symbol."""
    return Q.ohlc_violations(canonical_bars(spark, data_dir))


CLEAN_BARS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def clean_bars(spark: SparkSession, data_dir: str, on_invalid: str = "drop") -> DataFrame:
    """Complete, plausible bars ('drop' mode; 'raise' fails on any implausible bar)."""
    return Q.clean_bars(canonical_bars(spark, data_dir), on_invalid)


def clean_bars_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of bars removed by cleaning, per symbol."""
    return Q.removed_bar_counts(canonical_bars(spark, data_dir))


_MISSING_SUM = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in VALUE_COLUMNS)
_DUPS = f"""dups AS (SELECT symbol, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
  FROM (SELECT symbol, count(*) AS n FROM bars GROUP BY symbol, {_VALUES}) GROUP BY symbol)"""

QUALITY_REPORT_SQL = f"""WITH {BARS_CTE}, {_DUPS}
SELECT b.symbol, count(*) AS total_rows, 32 AS total_columns,
       CAST(sum({_MISSING_SUM}) AS BIGINT) AS missing_values,
       any_value(d.duplicate_rows) AS duplicate_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM bars b JOIN dups d USING (symbol) GROUP BY b.symbol"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, missing cells, duplicate rows and date range per symbol."""
    return Q.quality_report(staged_bars(spark, data_dir))


QUALITY_ISSUES_SQL = f"""WITH {BARS_CTE}, {_DUPS},
f AS (
  SELECT symbol, 'missing' AS issue, NULL AS "column", CAST(sum({_MISSING_SUM}) AS BIGINT) AS n FROM bars GROUP BY symbol
  UNION ALL SELECT symbol, 'duplicates', NULL, duplicate_rows FROM dups
  UNION ALL SELECT symbol, 'infinite', "column", count(*) FILTER (WHERE isinf(x)) FROM ({_unpivot_sql(VALUE_COLUMNS)}) GROUP BY ALL
  UNION ALL SELECT symbol, 'zero', "column", count(*) FILTER (WHERE x = 0) FROM ({_unpivot_sql(Q.ZERO_CHECK_COLUMNS)}) GROUP BY ALL)
SELECT symbol, issue, "column", n FROM f WHERE n > 0"""


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-zero quality finding per symbol."""
    return Q.quality_issues(staged_bars(spark, data_dir))


SERIES_COVERAGE_SQL = f"""WITH {BARS_CTE}
SELECT symbol, count(*) AS rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CAST(date_diff('day', min(trade_date), max(trade_date)) AS INTEGER) AS days,
       date_diff('day', min(trade_date), max(trade_date)) / 365.25 AS years,
       CAST({" + ".join(f"CAST(count({c}) > 0 AS INTEGER)" for c in VALUE_COLUMNS)} AS INTEGER) AS n_features
FROM bars GROUP BY symbol"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, span and usable columns per symbol."""
    return Q.series_coverage(canonical_bars(spark, data_dir))


MISSING_PROFILE_SQL = f"""WITH {BARS_CTE},
u AS ({_unpivot_sql(VALUE_COLUMNS)}),
m AS (SELECT symbol, "column", count(*) FILTER (WHERE x IS NULL) AS missing, count(*) AS rows FROM u GROUP BY ALL)
SELECT symbol, "column", missing, round_even(100.0 * missing / rows, 2) AS missing_pct FROM m WHERE missing > 0"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and percents per symbol and column that has nulls."""
    return Q.missing_profile(canonical_bars(spark, data_dir))


DESCRIBE_NUMERIC_SQL = f"""WITH {BARS_CTE},
u AS (SELECT symbol, "column", CASE WHEN isfinite(x) THEN x END AS x FROM ({_unpivot_sql(VALUE_COLUMNS)})),
m AS (SELECT symbol, "column", avg(x) AS mu FROM u GROUP BY ALL),
a AS (SELECT u.symbol, u."column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
        sum(power(x - mu, 2)) AS m2, sum(power(x - mu, 3)) AS m3, sum(power(x - mu, 4)) AS m4
      FROM u JOIN m USING (symbol, "column") GROUP BY ALL)
SELECT symbol, "column", n AS count, mean, CASE WHEN n >= 2 THEN std END AS std, mn AS min, mx AS max,
  CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
       ELSE (m3 / n) / power(m2 / n, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness,
  CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0
       ELSE ((n + 1.0) * ((m4 / n) / power(m2 / n, 2) - 3) + 6) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) END AS kurtosis
FROM a"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, range and corrected moments per symbol and column."""
    return Q.describe_numeric(canonical_bars(spark, data_dir))


HISTOGRAM_SQL = histogram_sql(
    f"""{BARS_CTE}, v AS (SELECT * FROM ({_unpivot_sql(["pct_change", "vol"])}) WHERE isfinite(x))""",
    ["symbol", '"column"'], 50)


def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms of daily return and volume per symbol."""
    cols = ["pct_change", "vol"]
    return S.histogram(_staged_columns(spark, data_dir, cols), cols, bins=bins)


BOX_COLUMNS = ["pct_change", "vol", "amount", "close"]

BOX_STATS_SQL = f"""WITH {BARS_CTE},
v AS (SELECT * FROM ({_unpivot_sql(BOX_COLUMNS)}) WHERE isfinite(x)),
q AS (SELECT symbol, "column", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY ALL),
w AS (SELECT q.symbol, q."column", q.q1, q.median, q.q3,
        min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM v JOIN q USING (symbol, "column") GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM v WHERE v.symbol = w.symbol AND v."column" = w."column"
                AND (v.x < w.whisker_low OR v.x > w.whisker_high)) AS outliers
FROM w"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of returns, volume, turnover and close."""
    return S.box_stats(_staged_columns(spark, data_dir, BOX_COLUMNS), BOX_COLUMNS)


def approx_box_stats(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Box-plot figures from bounded-memory quantile sketches (rank error <= n / accuracy)."""
    return S.box_stats(_staged_columns(spark, data_dir, BOX_COLUMNS), BOX_COLUMNS, accuracy=accuracy)
