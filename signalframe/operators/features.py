"""Feature preparation: transforms, interactions, labels, splits and folds.

All steps are per-symbol window functions over the date order (lags and
leads count rows, not days) or plain projections, so one shuffle by symbol
serves the whole preparation and filters between steps keep that order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.columns import FEATURE_COLUMNS, KEY, PRICE_COLUMNS
from signalframe.functions import safe_div


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("trade_date")


def log_transform(df: DataFrame) -> DataFrame:
    """Replace vol and amount by vol_log = ln(1 + vol) and amount_log = ln(1 + amount)."""
    return df.withColumns({"vol_log": F.log1p("vol"), "amount_log": F.log1p("amount")}) \
        .drop("vol", "amount")


def first_difference(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Replace obv_bfq by its change from the previous row and drop rows where it is null."""
    keys = keys or ["symbol"]
    return (df.withColumn("obv_bfq_diff", F.col("obv_bfq") - F.lag("obv_bfq").over(_w(keys)))
            .drop("obv_bfq")
            .where(F.col("obv_bfq_diff").isNotNull()))


INTERACTIONS = ["inter_ma20_rsi12", "inter_rsi12_mfi", "inter_ma20_div_atr", "inter_boll_rsi_pattern"]


def interaction_columns() -> dict[str, Column]:
    """Two products, a guarded ratio and an oversold-gated band distance."""
    rsi = F.col("rsi_bfq_12")
    gated = F.when(rsi.isNull() | F.col("close").isNull() | F.col("boll_lower_bfq").isNull(),
                   F.lit(None).cast("double")) \
        .when(rsi < 30, F.col("close") - F.col("boll_lower_bfq")).otherwise(F.lit(0.0))
    return {
        "inter_ma20_rsi12": F.col("ma_bfq_20") * rsi,
        "inter_rsi12_mfi": rsi * F.col("mfi_bfq"),
        "inter_ma20_div_atr": safe_div(F.col("ma_bfq_20"), F.col("atr_bfq") + F.lit(1e-6)),
        "inter_boll_rsi_pattern": gated,
    }


def interaction_features(df: DataFrame) -> DataFrame:
    """Add the four interaction features and drop rows where any is null."""
    out = df.withColumns(interaction_columns())
    return out.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in INTERACTIONS]))


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df.columns]))


def next_bar_label(df: DataFrame, threshold: float = 0.2, keys: list[str] | None = None) -> DataFrame:
    """next_return = next row's pct_change; last row dropped; label = next_return > threshold."""
    keys = keys or ["symbol"]
    out = df.withColumn("next_return", F.lead("pct_change").over(_w(keys)))
    out = out.where(F.col("next_return").isNotNull())
    return out.withColumn("label", (F.col("next_return") > F.lit(float(threshold))).cast("int"))


def feature_rows(clean: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Every complete row of features from cleaned bars, the newest of each symbol included.

    log volume and turnover, OBV change, the four interactions, then a drop of
    incomplete rows; prices are not output unless named in ``also``.
    """
    steps = first_difference(log_transform(clean)).withColumns(interaction_columns())
    return drop_incomplete(steps).select(*KEY, *FEATURE_COLUMNS, *also)


def build_feature_table(clean: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Labelled feature table from cleaned bars, per symbol in date order: the
    feature rows with the next row's return and its label."""
    return next_bar_label(feature_rows(clean), threshold).select(*KEY, *FEATURE_COLUMNS, "next_return", "label")


def newest_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The last row of each key, whose next return isn't known yet."""
    keys = keys or ["symbol"]
    later = F.lead("trade_date").over(_w(keys))
    return rows.withColumn("_later", later).where(F.col("_later").isNull()).drop("_later")


def feature_steps_lost(clean: DataFrame) -> DataFrame:
    """Rows lost per preparation step and symbol (for the preparation report)."""
    w = _w(["symbol"])
    obv_diff = F.col("obv_bfq") - F.lag("obv_bfq").over(w)
    staged = log_transform(clean).withColumn("obv_bfq_diff", obv_diff).drop("obv_bfq") \
        .withColumns(interaction_columns())
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in staged.columns])
    kept = staged.withColumn("_complete", complete)
    return kept.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("obv_bfq_diff").isNull()).alias("lost_first_difference"),
        F.count_if(F.col("obv_bfq_diff").isNotNull() & ~F.col("_complete")).alias("lost_incomplete"),
        F.count_if(F.col("_complete")).alias("complete_rows"),
    ).withColumn("lost_last_row", F.when(F.col("complete_rows") > 0, F.lit(1)).otherwise(F.lit(0)))


def chronological_split(df: DataFrame, test_size: float = 0.2,
                        keys: list[str] | None = None) -> DataFrame:
    """Tag each row 'train' (first floor(n (1 - test_size)) rows per key) or 'test'."""
    keys = keys or ["symbol"]
    w = _w(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n.cast("double") * F.lit(1.0 - float(test_size)))
    return df.withColumn("split", F.when(F.row_number().over(w) <= cut, F.lit("train"))
                         .otherwise(F.lit("test")))


def split_summary(split: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows and date range of each part per key."""
    keys = keys or ["symbol"]
    return split.groupBy(*keys, "split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"))


def feature_matrix(table: DataFrame) -> DataFrame:
    """The model inputs: keys and every feature column, without label or next return."""
    return table.select(*KEY, *[c for c in table.columns if c in FEATURE_COLUMNS])


def complete_ohlcv(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Open, high, low and volume for a close-only series.

    open = previous close (own close on the first row), high = low = close;
    volume from ``volume``, ``vol``, ``vol_log`` or a constant 1,000,000, in that order.
    """
    keys = keys or ["symbol"]
    cols = set(series.columns)
    w = _w(keys)
    out = series
    if "open" not in cols:
        out = out.withColumn("open", F.coalesce(F.lag("close").over(w), F.col("close")))
    if "high" not in cols:
        out = out.withColumn("high", F.col("close"))
    if "low" not in cols:
        out = out.withColumn("low", F.col("close"))
    for source in ("volume", "vol", "vol_log"):
        if source in cols:
            volume = F.col(source)
            break
    else:
        volume = F.lit(1_000_000.0)
    return out.withColumn("volume", volume.cast("double")) \
        .select(*keys, "trade_date", *PRICE_COLUMNS, "volume")


def time_series_folds(train: DataFrame, k: int = 3, keys: list[str] | None = None) -> DataFrame:
    """Expanding-window folds: fold i trains on rows 1..n-(k-i)t and validates
    on the next t rows, t = floor(n / (k + 1)).  One row per key, fold and row used."""
    keys = keys or ["symbol"]
    w = _w(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    base = train.select(*keys, "trade_date", F.row_number().over(w).alias("rn"), n.alias("n"))
    t = F.floor(F.col("n") / F.lit(k + 1))
    folds = base.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    end = F.col("n") - (F.lit(k) - F.col("fold")) * t
    role = F.when(F.col("rn") <= end, F.lit("train")) \
        .when(F.col("rn") <= end + t, F.lit("validate"))
    return folds.select(*keys, F.col("fold").cast("int").alias("fold"), "trade_date",
                        role.alias("role")).where(F.col("role").isNotNull())


def class_distribution(split: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Count and share of each label overall ('all') and within 'train' and 'test'."""
    keys = keys or ["symbol"]
    tagged = split.select(*keys, "label", F.explode(F.array(F.lit("all"), F.col("split"))).alias("split"))
    counts = tagged.groupBy(*keys, "split", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys, "split"))
    return counts.select(*keys, "split", "label", "n", (F.col("n") / total).alias("share"))


def fit_scaler(split: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per key and feature: mean and population std of the train rows (0 std -> 1)."""
    keys = keys or ["symbol"]
    long = split.where(F.col("split") == "train").select(
        *keys, F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                                   for c in features])).alias("u")).select(*keys, "u.*")
    stats = long.groupBy(*keys, "feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("s"))
    return stats.select(*keys, "feature", "mean",
                        F.when((F.col("s") == 0) | F.col("s").isNull(), F.lit(1.0))
                        .otherwise(F.col("s")).alias("scale"))


def standardize_long(split: DataFrame, scaler: DataFrame, features: list[str],
                     keys: list[str] | None = None) -> DataFrame:
    """z = (x - mean) / scale for every row and feature, in long form; null for keys without a scaler."""
    keys = keys or ["symbol"]
    long = split.select(*keys, "trade_date", "split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features
    ])).alias("u")).select(*keys, "trade_date", "split", "u.*")
    j = long.join(scaler, on=keys + ["feature"], how="left")
    return j.select(*keys, "trade_date", "feature", "split",
                    ((F.col("x") - F.col("mean")) / F.col("scale")).alias("z"))


def standardize_wide(split: DataFrame, scaler: DataFrame, features: list[str],
                     keys: list[str] | None = None) -> DataFrame:
    """Replace each feature column by its z-score, keeping the row layout."""
    keys = keys or ["symbol"]
    params = scaler.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.struct("feature", F.struct("mean", "scale")))).alias("_p"))
    j = split.join(params, on=keys, how="inner")
    return j.withColumns({
        c: (F.col(c) - F.col("_p")[c]["mean"]) / F.col("_p")[c]["scale"] for c in features
    }).drop("_p")
