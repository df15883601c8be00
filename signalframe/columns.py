"""Column names shared by every module.

The bar table carries 7 price and volume columns and 25 indicator columns
whose names follow the vendor's delivery format.
"""

# Price and volume columns of a delivered bar, in delivery order.
BAR_COLUMNS = ["open", "high", "low", "close", "vol", "amount", "pct_change"]

# The vendor's precomputed indicator columns, in delivery order.
INDICATOR_COLUMNS = [
    "ma_bfq_5", "ma_bfq_20", "ma_bfq_60", "ema_bfq_10", "ema_bfq_60",
    "macd_dif_bfq", "macd_dea_bfq", "macd_bfq", "dmi_adx_bfq", "dmi_pdi_bfq",
    "dmi_mdi_bfq", "roc_bfq", "mtm_bfq", "updays", "downdays", "atr_bfq",
    "boll_upper_bfq", "boll_lower_bfq", "rsi_bfq_12", "cci_bfq", "wr_bfq",
    "kdj_k_bfq", "kdj_d_bfq", "obv_bfq", "mfi_bfq",
]

VALUE_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS
PRICE_COLUMNS = ["open", "high", "low", "close"]
FETCH_COLUMNS = ["fetch_id", "fetched_at"]
KEY = ["symbol", "trade_date"]

# Columns recomputed from raw prices: the daily return and all indicators.
COMPUTED_COLUMNS = ["pct_change"] + INDICATOR_COLUMNS

# Columns added by the feature steps, in the order they are created.
DERIVED_FEATURES = [
    "vol_log", "amount_log", "obv_bfq_diff", "inter_ma20_rsi12",
    "inter_rsi12_mfi", "inter_ma20_div_atr", "inter_boll_rsi_pattern",
]

# Feature columns of the labelled feature table, in table order.
FEATURE_COLUMNS = (
    ["pct_change"]
    + [c for c in INDICATOR_COLUMNS if c != "obv_bfq"]
    + DERIVED_FEATURES
)

# Rank order of the stored model names when AUCs tie.
MODEL_ORDER = ["gbt_shallow", "gbt_deep", "gbt_sub80", "gbt_wide"]

# Series identifiers of stored predictions and of backtests.
RUN_KEYS = ["run_id", "model", "symbol"]
SERIES_KEYS = ["run_id", "model", "symbol", "strategy_id"]
