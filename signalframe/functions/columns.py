"""Small column builders.

Everything here returns a ``Column`` built from Spark's own functions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

DATE_PATTERN = "^[0-9]{8}$"


def parse_trade_date(col: str | Column) -> Column:
    """Vendor ``yyyyMMdd`` text to a date; null unless exactly 8 digits of a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes null; every other value, infinities included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def finite(col: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(num, F.when(den != 0, den))


def series_window(keys: list[str], order: str = "trade_date") -> WindowSpec:
    """Window over one series in time order."""
    return Window.partitionBy(*keys).orderBy(order)


def corrected_skewness(n: Column, g1: Column) -> Column:
    """Bias-corrected sample skewness G1 from Spark's population skewness g1.

    Null for n < 3; 0 when every value is equal (g1 is then null).
    """
    corr = F.sqrt(n * (n - 1)) / (n - 2)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(g1.isNull() | F.isnan(g1), F.lit(0.0))
        .otherwise(g1 * corr)
    )


def corrected_kurtosis(n: Column, g2: Column) -> Column:
    """Bias-corrected excess kurtosis G2 from Spark's population excess kurtosis g2.

    Null for n < 4; 0 when every value is equal.
    """
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(g2.isNull() | F.isnan(g2), F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )
