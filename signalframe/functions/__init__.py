"""Column expressions used across operators (all JVM-side built-ins)."""

from signalframe.functions.columns import (
    corrected_kurtosis,
    corrected_skewness,
    finite,
    nan_to_null,
    parse_trade_date,
    safe_div,
    series_window,
)

__all__ = [
    "corrected_kurtosis",
    "corrected_skewness",
    "finite",
    "nan_to_null",
    "parse_trade_date",
    "safe_div",
    "series_window",
]
