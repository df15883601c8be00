"""Ingest jobs: raw deliveries to canonical bars, plus delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.columns import VALUE_COLUMNS
from signalframe.plans.sql_parts import BARS_CTE, EARLIEST_BARS_CTE, LINES_CTE
from signalframe.session import is_stored, materialize, scratch_path, stored_by_symbol
from signalframe.sources import bars as B
from signalframe.sources.tables import read_table

_VALUES = ", ".join(VALUE_COLUMNS)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed")


def canonical_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical bars of ``data_dir``'s deliveries (the start of most jobs)."""
    return B.ingest_bar_feed(feed(spark, data_dir))


def bar_values(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Chosen values of the canonical bars, reading no more columns than these need."""
    return B.bar_values(feed(spark, data_dir), columns)


def bars_of_days(spark: SparkSession, data_dir: str, days: DataFrame, columns: list[str]) -> DataFrame:
    """Chosen values of the canonical bars on the (symbol, trade_date) pairs in ``days``.

    Lines of other days leave before the deduplication.
    """
    return B.bar_values(feed(spark, data_dir), columns, days)


def staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical bars written once below the checkpoint folder, for jobs
    that read them in several branches; each branch would otherwise scan
    and deduplicate the whole delivery table again."""
    return materialize(canonical_bars(spark, data_dir), "bars")


# ------------------------------------------------------------------ jobs

NORMALIZE_BARS_SQL = f"WITH {LINES_CTE} SELECT fetch_id, symbol, trade_date, {_VALUES}, fetched_at FROM vlines"


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delivered lines with valid dates; repeats kept."""
    return B.normalize_bars(feed(spark, data_dir))


INGEST_BAR_FEED_SQL = f"WITH {BARS_CTE} SELECT * FROM bars"


def ingest_bar_feed(spark: SparkSession, data_dir: str, bars_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """One canonical bar per (symbol, trade_date), latest delivery winning.

    Writes the bars table by symbol, and the lines with unusable dates with
    their raw values.  Without paths both go below the checkpoint folder; a
    path that exists already raises, so no earlier table is replaced.
    """
    raw = feed(spark, data_dir)
    materialize(B.invalid_date_lines(raw), "unusable-dates", quarantine_path)
    return stored_by_symbol(B.ingest_bar_feed(raw), bars_path, "bars")


SCAN_BARS_SQL = f"WITH {BARS_CTE} SELECT symbol, trade_date, {_VALUES} FROM bars"


def scan_bars(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
              start: str | None = None, end: str | None = None,
              fields: list[str] | None = None) -> DataFrame:
    """Chosen fields for chosen symbols and dates; defaults read everything.

    Symbol and date bounds are also applied to the raw lines so they reach
    the Parquet reader: a valid trade_date is exactly eight digits, whose text
    order is date order, so the text range keeps every valid line in range.
    """
    raw = feed(spark, data_dir)
    if symbols is not None:
        raw = raw.where(F.col("symbol").isin(list(symbols)))
    if start is not None:
        raw = raw.where(F.col("trade_date") >= start.replace("-", ""))
    if end is not None:
        raw = raw.where(F.col("trade_date") <= end.replace("-", "") + "~")
    bars = B.ingest_bar_feed(raw) if fields is None else B.bar_values(raw, fields)
    return B.scan_bars(bars, symbols, start, end, fields, lines=B.normalize_bars(raw, []))


REFRESH_BAR_CACHE_SQL = f"WITH {EARLIEST_BARS_CTE} SELECT * FROM bars"


def default_cutoff(raw: DataFrame) -> str:
    """Midpoint of the delivery times: splits the feed into cached and new lines."""
    row = raw.agg(F.min("fetched_at").alias("a"), F.max("fetched_at").alias("b")).first()
    mid = row.a + (row.b - row.a) / 2
    return mid.strftime("%Y-%m-%d %H:%M:%S.%f")


def refresh_bar_cache(spark: SparkSession, data_dir: str, cutoff: str | None = None,
                      path: str | None = None) -> DataFrame:
    """Append the keys that the cache at ``path`` lacks and return it whole.

    Where no cache is stored yet, it is first written as of ``cutoff``.  A stored
    cache is only ever added to, so running the job again adds nothing.
    Without a ``path`` the cache goes below the checkpoint folder.
    """
    raw = feed(spark, data_dir)
    path = path or scratch_path(spark, "bar-cache")
    if not is_stored(spark, path):
        cutoff = cutoff or default_cutoff(raw)
        stored_by_symbol(B.initial_cache(raw, cutoff), path)
    B.append_missing_to_cache(path, raw)
    return spark.read.schema(B.earliest_bars(raw).schema).parquet(path).select(*B.BAR_OUTPUT)


def _raw_value(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


QUARANTINE_BAD_BARS_SQL = f"""
WITH x AS (
  SELECT fetch_id, symbol, trade_date AS raw_trade_date, fetched_at,
    NOT coalesce(regexp_full_match(trade_date, '[0-9]{{8}}')
                 AND try_strptime(trade_date, '%Y%m%d') IS NOT NULL, false) AS bad_date,
    coalesce({_raw_value('open')} <= 0, false) OR coalesce({_raw_value('high')} <= 0, false)
      OR coalesce({_raw_value('low')} <= 0, false) OR coalesce({_raw_value('close')} <= 0, false)
      AS nonpositive_price,
    NOT coalesce({_raw_value('high')} >= {_raw_value('open')} AND {_raw_value('high')} >= {_raw_value('close')}
      AND {_raw_value('low')} <= {_raw_value('open')} AND {_raw_value('low')} <= {_raw_value('close')}, false) AS ohlc,
    {' OR '.join(f'{_raw_value(c)} IS NULL' for c in VALUE_COLUMNS)} AS missing_value,
    {' OR '.join(f'coalesce(isinf({c}), false)' for c in VALUE_COLUMNS)} AS infinite_value
  FROM bar_feed)
{' UNION ALL '.join(f"SELECT fetch_id, symbol, raw_trade_date, fetched_at, '{r}' AS reason FROM x WHERE {r}" for r in B.QUARANTINE_REASONS)}
"""


def quarantine_bad_bars(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every raw line that cannot enter a clean series, once per reason."""
    return materialize(B.quarantine_bad_bars(feed(spark, data_dir)), "bad-bars", path)


FETCH_REQUEST_AUDIT_SQL = """
WITH d AS (
  SELECT fetch_id, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                        THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS d
  FROM bar_feed),
dl AS (SELECT fetch_id, count(*) AS distinct_lines FROM (SELECT DISTINCT * FROM bar_feed) GROUP BY fetch_id),
a AS (
  SELECT r.fetch_id, count(d.fetch_id) AS lines, count(DISTINCT d.d) AS distinct_dates,
         min(d.d) AS first_date, max(d.d) AS last_date,
         count(*) FILTER (WHERE d.d IS NOT NULL AND (d.d < r.start_date OR d.d > r.end_date)) AS outside_range
  FROM fetch_requests r LEFT JOIN d ON d.fetch_id = r.fetch_id GROUP BY r.fetch_id)
SELECT r.fetch_id, r.symbol, r.status, a.lines, a.distinct_dates, a.first_date, a.last_date,
       a.outside_range,
       r.rows_returned IS NULL OR r.rows_returned <> coalesce(dl.distinct_lines, 0) AS count_mismatch,
       (r.status IN ('empty', 'error') AND a.lines = 0) OR (r.status = 'ok' AND a.lines > 0) AS empty_ok
FROM fetch_requests r JOIN a ON a.fetch_id = r.fetch_id LEFT JOIN dl ON dl.fetch_id = r.fetch_id
"""


def fetch_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request checked against its delivered lines."""
    return B.fetch_request_audit(read_table(spark, data_dir, "fetch_requests"),
                                 feed(spark, data_dir))


CACHE_HITS_SQL = """
SELECT r.fetch_id, r.cache_key,
  EXISTS (SELECT 1 FROM fetch_requests o WHERE o.cache_key = r.cache_key AND o.status = 'ok'
          AND o.requested_at < r.requested_at) AS hit,
  (SELECT o.fetch_id FROM fetch_requests o WHERE o.cache_key = r.cache_key AND o.status = 'ok'
          AND o.requested_at < r.requested_at ORDER BY o.requested_at, o.fetch_id LIMIT 1) AS first_fetch_id
FROM fetch_requests r
"""


def cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an exact-key cache would have answered each request."""
    return B.cache_hits(read_table(spark, data_dir, "fetch_requests"))


CALENDAR_GAPS_SQL = f"""
WITH {BARS_CTE}, spans AS (SELECT symbol, min(trade_date) AS a, max(trade_date) AS b FROM bars GROUP BY symbol)
SELECT s.symbol, c.cal_date AS missing_date
FROM spans s JOIN trading_calendar c ON c.cal_date BETWEEN s.a AND s.b AND c.is_open
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = s.symbol AND b.trade_date = c.cal_date)
"""


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open trading days with no bar inside each symbol's history."""
    return B.calendar_gaps(staged_bars(spark, data_dir),
                           read_table(spark, data_dir, "trading_calendar"))


LATE_DELIVERIES_SQL = f"""
WITH l AS (
  SELECT DISTINCT fetch_id, symbol, CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) AS trade_date,
         {_VALUES}, fetched_at
  FROM bar_feed
  WHERE regexp_full_match(trade_date, '[0-9]{{8}}') AND try_strptime(trade_date, '%Y%m%d') IS NOT NULL),
v AS (SELECT symbol, trade_date, count(*) AS versions
      FROM (SELECT DISTINCT symbol, trade_date, {_VALUES} FROM l) GROUP BY ALL),
k AS (
  SELECT symbol, trade_date, count(*) AS lines,
         count(*) FILTER (WHERE date_diff('day', trade_date, CAST(fetched_at AS DATE)) > 30) AS late,
         count(DISTINCT fetch_id) AS fetches,
         max(date_diff('day', trade_date, CAST(fetched_at AS DATE))) AS max_lag
  FROM l GROUP BY ALL)
SELECT k.symbol, sum(lines)::BIGINT AS lines, sum(late)::BIGINT AS late_lines, count(*) AS keys,
       count(*) FILTER (WHERE fetches >= 2) AS multi_keys,
       count(*) FILTER (WHERE versions >= 2) AS revised_keys,
       max(max_lag)::INTEGER AS max_lag_days
FROM k JOIN v USING (symbol, trade_date) GROUP BY k.symbol
"""


def late_deliveries(spark: SparkSession, data_dir: str, lag_days: int = 30) -> DataFrame:
    """Lateness and revision rates of deliveries per symbol."""
    return B.late_deliveries(feed(spark, data_dir), lag_days)


LISTING_VIOLATIONS_SQL = f"""
WITH {BARS_CTE}
SELECT b.symbol, b.trade_date,
  CASE WHEN i.symbol IS NULL THEN 'unknown_symbol'
       WHEN b.trade_date < i.list_date THEN 'before_listing'
       ELSE 'after_delisting' END AS reason
FROM bars b LEFT JOIN instruments i ON i.symbol = b.symbol
WHERE i.symbol IS NULL OR b.trade_date < i.list_date
   OR (i.delist_date IS NOT NULL AND b.trade_date >= i.delist_date)
"""


def listing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars outside their instrument's listing period or of unknown instruments."""
    return B.listing_violations(canonical_bars(spark, data_dir),
                                read_table(spark, data_dir, "instruments"))


BAR_HISTORY_SQL = f"""WITH {LINES_CTE},
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date, fetched_at
        ORDER BY fetch_id DESC, {", ".join(f"{c} ASC NULLS FIRST" for c in VALUE_COLUMNS)}) AS rn FROM vlines) WHERE rn = 1),
c AS (SELECT *, row({_VALUES}) AS v, lag(row({_VALUES})) OVER w AS before, row_number() OVER w AS n
      FROM k WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY fetched_at)),
b AS (SELECT * FROM c WHERE n = 1 OR v IS DISTINCT FROM before)
SELECT symbol, trade_date, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       fetch_id, {_VALUES} FROM b WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY fetched_at)"""


def bar_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every version of each bar with the time it was valid, for research on the data as known then."""
    return stored_by_symbol(B.bar_history(feed(spark, data_dir)), path, "bar-history")
