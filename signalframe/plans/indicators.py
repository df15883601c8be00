"""Indicator jobs: recompute the vendor's indicator columns from raw prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.columns import COMPUTED_COLUMNS
from signalframe.operators import indicators as I
from signalframe.plans.ingest import canonical_bars, staged_bars
from signalframe.plans.sql_parts import BARS_CTE
from signalframe.session import stored_by_symbol


def _job(groups: list[str]):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return I.compute_indicators(canonical_bars(spark, data_dir), groups)
    return job


def compute_indicators(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All 25 indicator columns and the daily return, recomputed per symbol.

    The table is written partitioned by symbol, below the checkpoint folder unless a path is given.
    """
    return stored_by_symbol(I.compute_indicators(canonical_bars(spark, data_dir)), path, "indicators")


def pct_change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily percent change of close."""
    return _job(["pct_change"])(spark, data_dir)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-, 20- and 60-row simple moving averages of close."""
    return _job(["sma"])(spark, data_dir)


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """10- and 60-row exponential moving averages of close."""
    return _job(["ema"])(spark, data_dir)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD difference, signal and histogram lines."""
    return _job(["macd"])(spark, data_dir)


def dmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directional movement indicators and the averaged index."""
    return _job(["dmi"])(spark, data_dir)


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-row rate of change of close, in percent."""
    return _job(["rate_of_change"])(spark, data_dir)


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-row momentum of close."""
    return _job(["momentum"])(spark, data_dir)


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current runs of rising and of falling closes."""
    return _job(["streaks"])(spark, data_dir)


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row average true range."""
    return _job(["atr"])(spark, data_dir)


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row Bollinger bands at two population standard deviations."""
    return _job(["bollinger"])(spark, data_dir)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-row relative strength index."""
    return _job(["rsi"])(spark, data_dir)


def cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-row commodity channel index."""
    return _job(["cci"])(spark, data_dir)


def williams_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row Williams %R."""
    return _job(["williams_r"])(spark, data_dir)


def kdj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-row stochastic K and D lines."""
    return _job(["kdj"])(spark, data_dir)


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-balance volume."""
    return _job(["obv"])(spark, data_dir)


def mfi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-row money flow index."""
    return _job(["mfi"])(spark, data_dir)


def indicator_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered against recomputed indicators, per symbol and column."""
    bars = staged_bars(spark, data_dir)
    return I.indicator_drift(bars, I.compute_indicators(bars))


# ------------------------------------------------------------ reference SQL

def _d(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE ({a}) / ({b}) END)"


def _roll(expr: str, fn: str, n: int) -> str:
    frame = f"(PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"(CASE WHEN count({expr}) OVER {frame} = {n} THEN {fn}({expr}) OVER {frame} END)"


def _lag(expr: str, n: int = 1) -> str:
    return f"lag({expr}, {n}) OVER (PARTITION BY symbol ORDER BY trade_date)"


def _a(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


def _ew_step(state: str, x: str, a: float) -> str:
    """New recurrence state after input x (null x keeps the state)."""
    return (f"(CASE WHEN {x} IS NULL THEN {state} WHEN {state} IS NULL THEN {x} "
            f"ELSE {state} + {_a(a)} * ({x} - {state}) END)")


_BASE = f"""{BARS_CTE},
ub AS (SELECT symbol, trade_date, open, high, low, close, vol FROM bars
       WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(vol)),
s0 AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn,
              {_lag('close')} AS c1, {_lag('high')} AS h1, {_lag('low')} AS l1,
              (high + low + close) / 3 AS tp FROM ub),
s1 AS (SELECT *, close - c1 AS d,
              greatest(high - low, coalesce(abs(high - c1), high - low), coalesce(abs(low - c1), high - low)) AS tr,
              high - h1 AS up, l1 - low AS down, {_lag('tp')} AS tp1 FROM s0),
s AS (SELECT *, 100.0 * {_d(f"close - {_roll('low', 'min', 9)}", f"{_roll('high', 'max', 9)} - {_roll('low', 'min', 9)}")} AS rsv
      FROM s1)"""


PCT_CHANGE_SERIES_SQL = f"WITH {_BASE} SELECT symbol, trade_date, 100.0 * ({_d('close', 'c1')} - 1) AS pct_change FROM s"

SMA_SQL = f"""WITH {_BASE} SELECT symbol, trade_date, {_roll('close', 'avg', 5)} AS ma_bfq_5,
  {_roll('close', 'avg', 20)} AS ma_bfq_20, {_roll('close', 'avg', 60)} AS ma_bfq_60 FROM s"""

RATE_OF_CHANGE_SQL = f"WITH {_BASE} SELECT symbol, trade_date, 100.0 * ({_d('close', _lag('close', 12))} - 1) AS roc_bfq FROM s"

MOMENTUM_SQL = f"WITH {_BASE} SELECT symbol, trade_date, close - {_lag('close', 12)} AS mtm_bfq FROM s"

BOLLINGER_SQL = f"""WITH {_BASE} SELECT symbol, trade_date,
  {_roll('close', 'avg', 20)} + 2 * {_roll('close', 'stddev_pop', 20)} AS boll_upper_bfq,
  {_roll('close', 'avg', 20)} - 2 * {_roll('close', 'stddev_pop', 20)} AS boll_lower_bfq FROM s"""

WILLIAMS_R_SQL = f"""WITH {_BASE} SELECT symbol, trade_date,
  100.0 * {_d(f"{_roll('high', 'max', 10)} - close", f"{_roll('high', 'max', 10)} - {_roll('low', 'min', 10)}")} AS wr_bfq FROM s"""

ATR_SQL = f"WITH {_BASE} SELECT symbol, trade_date, {_roll('tr', 'avg', 20)} AS atr_bfq FROM s"

STREAKS_SQL = f"""WITH {_BASE}, st AS (SELECT *, coalesce(sign(d), 0) AS dir FROM s)
SELECT symbol, trade_date,
  CAST(rn - max(CASE WHEN dir <> 1 THEN rn END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS updays,
  CAST(rn - max(CASE WHEN dir <> -1 THEN rn END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS downdays
FROM st"""

OBV_SQL = f"""WITH {_BASE} SELECT symbol, trade_date,
  sum(coalesce(sign(d), 0) * vol) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS obv_bfq FROM s"""

DMI_SQL = f"""WITH {_BASE},
dm AS (SELECT *, CASE WHEN up IS NULL OR down IS NULL THEN NULL WHEN up > down AND up > 0 THEN up ELSE 0.0 END AS pdm,
                 CASE WHEN up IS NULL OR down IS NULL THEN NULL WHEN down > up AND down > 0 THEN down ELSE 0.0 END AS mdm
       FROM s),
di AS (SELECT *, 100.0 * {_d(_roll('pdm', 'sum', 14), _roll('tr', 'sum', 14))} AS dmi_pdi_bfq,
                 100.0 * {_d(_roll('mdm', 'sum', 14), _roll('tr', 'sum', 14))} AS dmi_mdi_bfq FROM dm),
dx AS (SELECT *, 100.0 * {_d('abs(dmi_pdi_bfq - dmi_mdi_bfq)', 'dmi_pdi_bfq + dmi_mdi_bfq')} AS dx FROM di)
SELECT symbol, trade_date, dmi_pdi_bfq, dmi_mdi_bfq, {_roll('dx', 'avg', 6)} AS dmi_adx_bfq FROM dx"""

CCI_SQL = f"""WITH {_BASE},
c AS (SELECT *, {_roll('tp', 'avg', 14)} AS m,
             list(tp) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l FROM s)
SELECT symbol, trade_date,
  {_d('tp - m', '0.015 * (list_sum(list_transform(l, lambda x: abs(x - m))) / 14)')} AS cci_bfq FROM c"""

MFI_SQL = f"""WITH {_BASE},
f AS (SELECT *, CASE WHEN tp1 IS NULL THEN NULL WHEN tp > tp1 THEN tp * vol ELSE 0.0 END AS pos,
                CASE WHEN tp1 IS NULL THEN NULL WHEN tp < tp1 THEN tp * vol ELSE 0.0 END AS neg FROM s)
SELECT symbol, trade_date,
  100.0 * {_d(_roll('pos', 'sum', 14), f"{_roll('pos', 'sum', 14)} + {_roll('neg', 'sum', 14)}")} AS mfi_bfq FROM f"""

# One recursive pass carrying every recurrence state; outputs are null where the input is null.
_REC = f"""{_BASE},
RECURSIVE r AS (
  SELECT symbol, rn, trade_date, close AS e10, close AS e60, close AS e12, close AS e26,
         CAST(0.0 AS DOUBLE) AS dea,
         CAST(NULL AS DOUBLE) AS up, CAST(NULL AS DOUBLE) AS tot,
         rsv AS k, rsv AS dd, rsv AS k_out
  FROM s WHERE rn = 1
  UNION ALL
  SELECT s.symbol, s.rn, s.trade_date,
         r.e10 + {_a(2 / 11)} * (s.close - r.e10), r.e60 + {_a(2 / 61)} * (s.close - r.e60),
         r.e12 + {_a(2 / 13)} * (s.close - r.e12), r.e26 + {_a(2 / 27)} * (s.close - r.e26),
         r.dea + {_a(2 / 10)} * (((r.e12 + {_a(2 / 13)} * (s.close - r.e12)) - (r.e26 + {_a(2 / 27)} * (s.close - r.e26))) - r.dea),
         {_ew_step('r.up', 'greatest(s.d, 0.0)', 1 / 12)},
         {_ew_step('r.tot', 'abs(s.d)', 1 / 12)},
         {_ew_step('r.k', 's.rsv', 1 / 3)},
         {_ew_step('r.dd', f"(CASE WHEN s.rsv IS NULL THEN NULL ELSE {_ew_step('r.k', 's.rsv', 1 / 3)} END)", 1 / 3)},
         CASE WHEN s.rsv IS NULL THEN NULL ELSE {_ew_step('r.k', 's.rsv', 1 / 3)} END
  FROM r JOIN s ON s.symbol = r.symbol AND s.rn = r.rn + 1
)"""

_REC = _REC.replace(",\nRECURSIVE r AS", ", r AS")

EMA_SQL = f"WITH RECURSIVE {_REC} SELECT symbol, trade_date, e10 AS ema_bfq_10, e60 AS ema_bfq_60 FROM r"

MACD_SQL = f"""WITH RECURSIVE {_REC} SELECT symbol, trade_date, e12 - e26 AS macd_dif_bfq, dea AS macd_dea_bfq,
  2 * ((e12 - e26) - dea) AS macd_bfq FROM r"""

RSI_SQL = f"""WITH RECURSIVE {_REC} SELECT symbol, trade_date,
  CASE WHEN r.rn = 1 THEN NULL ELSE 100.0 * {_d('up', 'tot')} END AS rsi_bfq_12 FROM r"""

KDJ_SQL = f"""WITH RECURSIVE {_REC}, x AS (SELECT r.*, s.rsv FROM r JOIN s USING (symbol, rn))
SELECT symbol, trade_date, k_out AS kdj_k_bfq, CASE WHEN rsv IS NULL THEN NULL ELSE dd END AS kdj_d_bfq FROM x"""

SINGLE_INDICATOR_SQL = {
    "pct_change_series": PCT_CHANGE_SERIES_SQL, "sma": SMA_SQL, "ema": EMA_SQL, "macd": MACD_SQL,
    "dmi": DMI_SQL, "rate_of_change": RATE_OF_CHANGE_SQL, "momentum": MOMENTUM_SQL,
    "streaks": STREAKS_SQL, "atr": ATR_SQL, "bollinger": BOLLINGER_SQL, "rsi": RSI_SQL,
    "cci": CCI_SQL, "williams_r": WILLIAMS_R_SQL, "kdj": KDJ_SQL, "obv": OBV_SQL, "mfi": MFI_SQL,
}

_ALL_PARTS = [
    ("pct_change_series", ["pct_change"]), ("sma", ["ma_bfq_5", "ma_bfq_20", "ma_bfq_60"]),
    ("ema", ["ema_bfq_10", "ema_bfq_60"]), ("macd", ["macd_dif_bfq", "macd_dea_bfq", "macd_bfq"]),
    ("dmi", ["dmi_adx_bfq", "dmi_pdi_bfq", "dmi_mdi_bfq"]), ("rate_of_change", ["roc_bfq"]),
    ("momentum", ["mtm_bfq"]), ("streaks", ["updays", "downdays"]), ("atr", ["atr_bfq"]),
    ("bollinger", ["boll_upper_bfq", "boll_lower_bfq"]), ("rsi", ["rsi_bfq_12"]), ("cci", ["cci_bfq"]),
    ("williams_r", ["wr_bfq"]), ("kdj", ["kdj_k_bfq", "kdj_d_bfq"]), ("obv", ["obv_bfq"]),
    ("mfi", ["mfi_bfq"]),
]


def _all_sql() -> str:
    ctes = []
    for name, _ in _ALL_PARTS:
        body = SINGLE_INDICATOR_SQL[name]
        ctes.append(f"{name} AS ({body})")
    joins = " ".join(f"JOIN {name} USING (symbol, trade_date)" for name, _ in _ALL_PARTS[1:])
    return (f"WITH {', '.join(ctes)} SELECT symbol, trade_date, {', '.join(COMPUTED_COLUMNS)} "
            f"FROM {_ALL_PARTS[0][0]} {joins}")


COMPUTE_INDICATORS_SQL = _all_sql()

