"""Technical indicators recomputed from raw bars, per symbol in date order.

The vendor delivers 25 indicator columns precomputed with its own
conventions.  These operators recompute them from open/high/low/close/volume
with textbook definitions, so their drift can be measured and so bars from
any source can be enriched:

* rolling means, sums, extremes, deviations, lags and streaks are native
  window functions over one window specification (one shuffle by symbol,
  one sort by date, shared by every column);
* the exponential recurrences (EMA, MACD, RSI, KDJ) run as one grouped
  pandas pass per symbol, after the native windows, on the partitioning the
  windows already produced.  A symbol's history is bounded by the trading
  calendar (about 250 rows a year), so each group is small and the work
  spreads over symbols.

Conventions: windows count rows and are null until they hold n non-null
values; a zero denominator gives null; EW(x, a) is y <- y + a (x - y),
seeded with the first non-null x, and a null x leaves y unchanged and gives
null.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.columns import COMPUTED_COLUMNS, KEY
from signalframe.functions import finite, safe_div
from signalframe.session import spread

# Which output columns each indicator produces.
INDICATOR_GROUPS = {
    "pct_change": ["pct_change"],
    "sma": ["ma_bfq_5", "ma_bfq_20", "ma_bfq_60"],
    "ema": ["ema_bfq_10", "ema_bfq_60"],
    "macd": ["macd_dif_bfq", "macd_dea_bfq", "macd_bfq"],
    "dmi": ["dmi_pdi_bfq", "dmi_mdi_bfq", "dmi_adx_bfq"],
    "rate_of_change": ["roc_bfq"],
    "momentum": ["mtm_bfq"],
    "streaks": ["updays", "downdays"],
    "atr": ["atr_bfq"],
    "bollinger": ["boll_upper_bfq", "boll_lower_bfq"],
    "rsi": ["rsi_bfq_12"],
    "cci": ["cci_bfq"],
    "williams_r": ["wr_bfq"],
    "kdj": ["kdj_k_bfq", "kdj_d_bfq"],
    "obv": ["obv_bfq"],
    "mfi": ["mfi_bfq"],
}

RECURSIVE_GROUPS = {"ema", "macd", "rsi", "kdj"}


def usable_bars(bars: DataFrame) -> DataFrame:
    """Bars whose open, high, low, close and volume are all present and finite."""
    ok = finite("open") & finite("high") & finite("low") & finite("close") & finite("vol")
    return bars.where(ok).select(*KEY, "open", "high", "low", "close", "vol")


def _rolling(x: Column, n: int, w, fn) -> Column:
    """fn(x) over the last n rows, null until the frame holds n non-null values."""
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(x).over(frame) == n, fn(x).over(frame))


def _native_columns(groups: set[str], w) -> dict[str, Column]:
    """Window-function columns for the requested indicator groups.

    Columns whose names start with ``_`` are inputs of the recurrence pass.
    """
    c, h, lo, v = F.col("close"), F.col("high"), F.col("low"), F.col("vol")
    c1 = F.lag("close", 1).over(w)
    out: dict[str, Column] = {}
    if "pct_change" in groups:
        out["pct_change"] = F.lit(100.0) * (safe_div(c, c1) - 1)
    if "sma" in groups:
        for n in (5, 20, 60):
            out[f"ma_bfq_{n}"] = _rolling(c, n, w, F.avg)
    if "rate_of_change" in groups:
        out["roc_bfq"] = F.lit(100.0) * (safe_div(c, F.lag("close", 12).over(w)) - 1)
    if "momentum" in groups:
        out["mtm_bfq"] = c - F.lag("close", 12).over(w)
    if "bollinger" in groups:
        m = _rolling(c, 20, w, F.avg)
        s = _rolling(c, 20, w, F.stddev_pop)
        out["boll_upper_bfq"] = m + 2 * s
        out["boll_lower_bfq"] = m - 2 * s
    if "williams_r" in groups:
        hh = _rolling(h, 10, w, F.max)
        ll = _rolling(lo, 10, w, F.min)
        out["wr_bfq"] = F.lit(100.0) * safe_div(hh - c, hh - ll)
    if "kdj" in groups:
        hh = _rolling(h, 9, w, F.max)
        ll = _rolling(lo, 9, w, F.min)
        out["_rsv"] = F.lit(100.0) * safe_div(c - ll, hh - ll)
    if "rsi" in groups or "ema" in groups or "macd" in groups:
        out["_d"] = c - c1
    return out


def _staged_columns(groups: set[str], w) -> list[dict[str, Column]]:
    """Columns that need earlier window outputs, in dependency stages."""
    c, h, lo, v = F.col("close"), F.col("high"), F.col("low"), F.col("vol")
    stage1: dict[str, Column] = {}
    stage2: dict[str, Column] = {}
    stage3: dict[str, Column] = {}
    if {"dmi", "atr"} & groups:
        c1 = F.lag("close", 1).over(w)
        stage1["_tr"] = F.greatest(h - lo, F.abs(h - c1), F.abs(lo - c1))
    if "dmi" in groups:
        up = h - F.lag("high", 1).over(w)
        down = F.lag("low", 1).over(w) - lo
        stage1["_pdm"] = F.when(up.isNull() | down.isNull(), F.lit(None).cast("double")) \
            .when((up > down) & (up > 0), up).otherwise(F.lit(0.0))
        stage1["_mdm"] = F.when(up.isNull() | down.isNull(), F.lit(None).cast("double")) \
            .when((down > up) & (down > 0), down).otherwise(F.lit(0.0))
        tr14 = _rolling(F.col("_tr"), 14, w, F.sum)
        stage2["dmi_pdi_bfq"] = F.lit(100.0) * safe_div(_rolling(F.col("_pdm"), 14, w, F.sum), tr14)
        stage2["dmi_mdi_bfq"] = F.lit(100.0) * safe_div(_rolling(F.col("_mdm"), 14, w, F.sum), tr14)
        pdi, mdi = F.col("dmi_pdi_bfq"), F.col("dmi_mdi_bfq")
        stage3["_dx"] = F.lit(100.0) * safe_div(F.abs(pdi - mdi), pdi + mdi)
    if "atr" in groups:
        stage2["atr_bfq"] = _rolling(F.col("_tr"), 20, w, F.avg)
    if "streaks" in groups:
        d = F.coalesce(F.signum(c - F.lag("close", 1).over(w)), F.lit(0.0))
        stage1["_rn"] = F.row_number().over(w)
        stage1["_dir"] = d
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        last_not_up = F.max(F.when(F.col("_dir") != 1, F.col("_rn"))).over(upto)
        last_not_down = F.max(F.when(F.col("_dir") != -1, F.col("_rn"))).over(upto)
        stage2["updays"] = (F.col("_rn") - last_not_up).cast("double")
        stage2["downdays"] = (F.col("_rn") - last_not_down).cast("double")
    if "obv" in groups:
        step = F.coalesce(F.signum(c - F.lag("close", 1).over(w)), F.lit(0.0)) * v
        stage1["obv_bfq"] = F.sum(step).over(w.rowsBetween(Window.unboundedPreceding, 0))
    if "cci" in groups:
        stage1["_tp"] = (h + lo + c) / 3
        frame = w.rowsBetween(-13, 0)
        tp = F.col("_tp")
        stage2["_m14"] = _rolling(tp, 14, w, F.avg)
        stage2["_tp14"] = F.collect_list(tp).over(frame)
        # rounding leaves a tiny deviation on flat prices, which must count as none
        flat = F.array_min("_tp14") == F.array_max("_tp14")
        mad = F.when(~flat, F.aggregate("_tp14", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_m14"))) / 14)
        stage3["cci_bfq"] = safe_div(tp - F.col("_m14"), F.lit(0.015) * mad)
    if "mfi" in groups:
        tp = (h + lo + c) / 3
        stage1["_tp_m"] = tp
        stage1["_tp_m1"] = F.lag(tp, 1).over(w)
        flow = F.col("_tp_m") * v
        has_prev = F.col("_tp_m1").isNotNull()
        stage2["_pos"] = F.when(has_prev, F.when(F.col("_tp_m") > F.col("_tp_m1"), flow).otherwise(0.0))
        stage2["_neg"] = F.when(has_prev, F.when(F.col("_tp_m") < F.col("_tp_m1"), flow).otherwise(0.0))
        pos = _rolling(F.col("_pos"), 14, w, F.sum)
        neg = _rolling(F.col("_neg"), 14, w, F.sum)
        stage3["mfi_bfq"] = F.lit(100.0) * safe_div(pos, pos + neg)
    return [stage1, stage2, stage3]


def _ew(x: np.ndarray, a: float) -> np.ndarray:
    """y <- y + a (x - y) seeded with the first non-null x; null x gives null."""
    smooth = pd.Series(x).ewm(alpha=a, adjust=False, ignore_na=True).mean().to_numpy()
    return np.where(np.isnan(x), np.nan, smooth)


def _recurrences(groups: set[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="mergesort")
        c = pdf["close"].to_numpy(dtype="float64")
        res = {}
        if "ema" in groups:
            res["ema_bfq_10"] = _ew(c, 2 / 11)
            res["ema_bfq_60"] = _ew(c, 2 / 61)
        if "macd" in groups:
            dif = _ew(c, 2 / 13) - _ew(c, 2 / 27)
            dea = _ew(dif, 2 / 10)
            res["macd_dif_bfq"] = dif
            res["macd_dea_bfq"] = dea
            res["macd_bfq"] = 2 * (dif - dea)
        if "rsi" in groups:
            d = pdf["_d"].to_numpy(dtype="float64")
            up = _ew(np.where(np.isnan(d), np.nan, np.maximum(d, 0.0)), 1 / 12)
            tot = _ew(np.abs(d), 1 / 12)
            with np.errstate(divide="ignore", invalid="ignore"):
                rsi = np.where(tot == 0, np.nan, 100.0 * up / tot)
            res["rsi_bfq_12"] = rsi
        if "kdj" in groups:
            rsv = pdf["_rsv"].to_numpy(dtype="float64")
            k = _ew(rsv, 1 / 3)
            res["kdj_k_bfq"] = k
            res["kdj_d_bfq"] = _ew(k, 1 / 3)
        out = pdf.drop(columns=[x for x in pdf.columns if x.startswith("_")])
        for name, arr in res.items():
            out[name] = arr
        return out
    return run


def add_indicators(bars: DataFrame, groups: list[str] | set[str] | None = None,
                   keys: list[str] | None = None) -> DataFrame:
    """Bars (usable rows only) with the requested indicator groups added.

    ``groups`` names keys of :data:`INDICATOR_GROUPS`; default all.  The
    input needs ``keys`` (default symbol), trade_date, open, high, low,
    close and vol.
    """
    keys = keys or ["symbol"]
    groups = set(groups or INDICATOR_GROUPS)
    unknown = groups - set(INDICATOR_GROUPS)
    if unknown:
        raise ValueError(f"unknown indicators: {sorted(unknown)}")
    w = Window.partitionBy(*keys).orderBy("trade_date")
    df = spread(usable_bars(bars) if keys == ["symbol"] else bars, *keys)
    native = _native_columns(groups, w)
    if native:
        df = df.withColumns(native)
    for stage in _staged_columns(groups, w):
        if stage:
            df = df.withColumns(stage)
    if "dmi" in groups:
        df = df.withColumn("dmi_adx_bfq", _rolling(F.col("_dx"), 6, w, F.avg))
    rec = groups & RECURSIVE_GROUPS
    if rec:
        rec_cols = [c for g in sorted(rec) for c in INDICATOR_GROUPS[g]]
        keep = [c for c in df.columns if not c.startswith("_")]
        helper = [c for c in ("_d", "_rsv") if c in df.columns]
        schema_types = dict(df.dtypes)
        fields = [f"`{c}` {schema_types[c]}" for c in keep] + [f"`{c}` double" for c in rec_cols]
        df = df.select(*keep, *helper).groupBy(*keys).applyInPandas(
            _recurrences(rec), ", ".join(fields))
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def indicator_columns(groups: list[str]) -> list[str]:
    """Output columns of the given groups, in the vendor's column order."""
    wanted = {c for g in groups for c in INDICATOR_GROUPS[g]}
    return [c for c in COMPUTED_COLUMNS if c in wanted]


def compute_indicators(bars: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """(symbol, trade_date) plus pct_change and the indicator columns, recomputed.

    One group keeps its own column order; several use the vendor's order.
    """
    groups = list(groups or INDICATOR_GROUPS)
    cols = INDICATOR_GROUPS[groups[0]] if len(groups) == 1 else indicator_columns(groups)
    return add_indicators(bars, groups).select(*KEY, *cols)


def indicator_drift(bars: DataFrame, computed: DataFrame) -> DataFrame:
    """Per symbol and column: how far delivered indicators are from recomputed ones.

    Over rows where both values are finite: n, mean and max absolute
    difference, and the share within 1e-6 x max(1, |computed|).
    """
    j = bars.select(*KEY, *[F.col(c).alias(f"v_{c}") for c in COMPUTED_COLUMNS]).join(
        computed.select(*KEY, *[F.col(c).alias(f"c_{c}") for c in COMPUTED_COLUMNS]), on=KEY)
    long = j.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"v_{c}").alias("v"), F.col(f"c_{c}").alias("c"))
        for c in COMPUTED_COLUMNS])).alias("u")).select("symbol", "u.*")
    both = finite("v") & finite("c")
    diff = F.when(both, F.abs(F.col("v") - F.col("c")))
    close = F.when(both, (diff <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("c"))).cast("double"))
    return long.groupBy("symbol", "column").agg(
        F.count(diff).alias("n"),
        F.avg(diff).alias("mean_abs_diff"),
        F.max(diff).alias("max_abs_diff"),
        F.avg(close).alias("share_close"),
    )
