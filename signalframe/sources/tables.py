"""Typed reads of the research tables stored as Parquet files under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.columns import VALUE_COLUMNS

BAR_FEED_SCHEMA = (
    "fetch_id bigint, symbol string, trade_date string, "
    + ", ".join(f"{c} double" for c in VALUE_COLUMNS)
    + ", fetched_at timestamp"
)

SCHEMAS = {
    "bar_feed": BAR_FEED_SCHEMA,
    "fetch_requests": (
        "fetch_id bigint, symbol string, start_date date, end_date date, "
        "requested_at timestamp, status string, rows_returned int, "
        "cache_key string, error_text string"
    ),
    "instruments": (
        "symbol string, name string, kind string, exchange string, list_date date, "
        "delist_date date, board_lot int, sector string, note string"
    ),
    "trading_calendar": "cal_date date, is_open boolean, note string",
    "model_scores": (
        "run_id bigint, model string, symbol string, trade_date date, "
        "probability double, predicted int, scored_at timestamp"
    ),
    "run_results": "run_id bigint, written_at timestamp, path string, body string",
    "strategy_params": (
        "strategy_id bigint, name string, kind string, capital double, "
        "commission double, confidence_threshold double, position_size double, "
        "stop_loss double, take_profit double, exit_on_signal boolean"
    ),
    "tuning_grid": (
        "candidate_id bigint, family string, n_trees int, learning_rate double, "
        "max_depth int, subsample double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so no file footer is trusted for types."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
