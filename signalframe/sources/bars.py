"""From raw vendor deliveries to canonical daily bars.

A delivered line is keyed in spirit by (symbol, trade_date), but the same
bar arrives in several overlapping and sometimes revised deliveries, with
exact repeats, late arrivals and malformed dates.  These functions parse,
deduplicate, audit and cache those lines.

Scale notes: deduplication is a sort aggregate on (symbol, trade_date) whose
partial step runs before the shuffle, so a heavily re-delivered instrument is
collapsed map-side instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from signalframe.columns import FETCH_COLUMNS, KEY, PRICE_COLUMNS, VALUE_COLUMNS
from signalframe.functions import nan_to_null, parse_trade_date
from signalframe.session import spread

BAR_OUTPUT = ["symbol", "trade_date"] + VALUE_COLUMNS + FETCH_COLUMNS


def normalize_bars(feed: DataFrame, values: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Typed lines: valid ``yyyyMMdd`` dates only, NaN as null, repeats kept."""
    return (
        feed.select(
            "fetch_id",
            "symbol",
            parse_trade_date("trade_date").alias("trade_date"),
            *[nan_to_null(c).alias(c) for c in values],
            "fetched_at",
        )
        .where(F.col("trade_date").isNotNull())
    )


def _latest_first_key() -> list[Column]:
    """Sort key whose minimum is the winning delivery of a bar.

    Latest ``fetched_at`` first, then the larger ``fetch_id``, then the line
    with the smallest values in column order (nulls first).
    """
    return [
        (-F.unix_micros("fetched_at")).alias("k_time"),
        (-F.col("fetch_id")).alias("k_fetch"),
    ]


def _earliest_first_key() -> list[Column]:
    """Sort key whose minimum is the first delivery of a bar."""
    return [
        F.unix_micros("fetched_at").alias("k_time"),
        F.col("fetch_id").alias("k_fetch"),
    ]


def _pick_per_key(lines: DataFrame, order_key: list[Column], values: list[str] = VALUE_COLUMNS) -> DataFrame:
    """One line per (symbol, trade_date): the minimum of ``order_key`` + values.

    ``min`` over a struct is an ordinary aggregate, so Spark combines
    partial minima on the map side before shuffling on the key.
    """
    ranked = F.struct(*order_key, *[F.col(c) for c in values], F.col("fetch_id"), F.col("fetched_at"))
    return (
        lines.groupBy(*KEY)
        .agg(F.min(ranked).alias("w"))
        .select(*KEY, *[F.col(f"w.{c}").alias(c) for c in values + FETCH_COLUMNS])
    )


def ingest_bar_feed(feed: DataFrame) -> DataFrame:
    """One canonical bar per (symbol, trade_date): the latest delivery wins.

    Invalid dates are left out (see :func:`invalid_date_lines`), NaN becomes
    null, infinities stay, no price rule removes a row.  The result does not
    depend on line order or on repeated lines.
    """
    return _pick_per_key(normalize_bars(feed), _latest_first_key())


def bar_values(feed: DataFrame, columns: list[str], days: DataFrame | None = None) -> DataFrame:
    """Chosen values of the canonical bars, on the (symbol, trade_date) pairs in ``days`` if given.

    Ties between deliveries go by the values in column order, so the columns after
    the last chosen one cannot change the chosen values and are not read.

    Few columns compress so well that partitions sized by shuffled bytes hold very
    many lines.  The lines are therefore spread once, by key, and are filtered and
    deduplicated in these partitions.
    """
    upto = VALUE_COLUMNS[:1 + max(map(VALUE_COLUMNS.index, columns))]
    lines = spread(normalize_bars(feed, upto), *KEY)
    if days is not None:  # days grow with the data, whatever the size of their file suggests
        lines = lines.join(days.select(*KEY).distinct().hint("merge"), KEY, "left_semi")
    return _pick_per_key(lines, _latest_first_key(), upto).select(*KEY, *columns)


def earliest_bars(feed: DataFrame) -> DataFrame:
    """One bar per key carrying its earliest valid delivery (first values stay)."""
    return _pick_per_key(normalize_bars(feed), _earliest_first_key())


def invalid_date_lines(feed: DataFrame) -> DataFrame:
    """Raw lines whose trade_date is not a real ``yyyyMMdd`` date, values as delivered."""
    return feed.where(parse_trade_date("trade_date").isNull())


class EmptyScanError(ValueError):
    """Raised when a bar scan matches no rows."""


def scan_bars(bars: DataFrame, symbols: list[str] | None = None,
              start: str | None = None, end: str | None = None,
              fields: list[str] | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Chosen fields of bars for some symbols and an inclusive date range.

    Filters reach the Parquet scan when ``bars`` is read from the bars
    table (partition pruning on symbol, min/max pruning on date).  An empty
    result raises :class:`EmptyScanError` naming the symbols.  Where ``bars`` are yet to
    be made from delivered ``lines``, one line in range shows that there are some.
    """
    fields = list(fields) if fields is not None else list(VALUE_COLUMNS)
    unknown = [f for f in fields if f not in VALUE_COLUMNS]
    if unknown:
        raise ValueError(f"unknown fields: {unknown}")
    cond = F.lit(True)
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    if start is not None:
        cond = cond & (F.col("trade_date") >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("trade_date") <= F.to_date(F.lit(end)))
    if (bars if lines is None else lines).where(cond).isEmpty():
        raise EmptyScanError(
            f"no bars for symbols {symbols if symbols is not None else 'all'}"
            f" between {start or 'start'} and {end or 'end'}")
    return bars.where(cond).select(*KEY, *fields)


# ---------------------------------------------------------------- versions

def bar_history(feed: DataFrame) -> DataFrame:
    """Every version of each bar with the time it was the canonical one.

    The newest delivery always wins, so the bar known at a time is the best line
    of the last delivery time before it.  Repeated lines are combined before the
    shuffle; a version begins where the values differ from those before.
    """
    lines = normalize_bars(feed)
    best = F.struct((-F.col("fetch_id")).alias("newest"), *VALUE_COLUMNS)
    known = lines.groupBy(*KEY, "fetched_at").agg(F.min(best).alias("w")).select(
        *KEY, F.col("fetched_at").alias("valid_from"), (-F.col("w.newest")).alias("fetch_id"), F.struct(*[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS]).alias("v"))
    order = Window.partitionBy(*KEY).orderBy("valid_from")
    begins = known.withColumn("before", F.lag("v").over(order)).where(F.col("before").isNull() | ~F.col("v").eqNullSafe(F.col("before")))
    return begins.select(*KEY, F.row_number().over(order).alias("version"), "valid_from",
                         F.lead("valid_from").over(order).alias("valid_to"), "fetch_id", "v.*")


def bars_known_at(history: DataFrame, time: str) -> DataFrame:
    """The canonical bars as known at ``time``, from the table of :func:`bar_history`."""
    t = F.to_timestamp(F.lit(time))
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))) \
        .select(*KEY, *VALUE_COLUMNS)


# ---------------------------------------------------------------- cache

def initial_cache(feed: DataFrame, cutoff: str) -> DataFrame:
    """The cache as of ``cutoff``: each key's earliest valid line delivered by then."""
    return earliest_bars(feed.where(F.col("fetched_at") <= F.to_timestamp(F.lit(cutoff))))


def append_missing_to_cache(cache_path: str, feed: DataFrame, cutoff: str | None = None) -> int:
    """Append the missing keys, of lines delivered after ``cutoff`` if given, to a cache table stored at ``cache_path``.

    Only new files are added (append mode); Spark's job commit publishes
    them at the end, so a failed write leaves the existing cache readable.
    Returns the number of rows appended, counted while they are written.
    """
    late = feed if cutoff is None else feed.where(F.col("fetched_at") > F.to_timestamp(F.lit(cutoff)))
    fresh = earliest_bars(late).select(*BAR_OUTPUT)
    cache = feed.sparkSession.read.schema(fresh.schema).parquet(cache_path)  # else a symbol such as 000300 reads as a number
    added = Observation()
    missing = fresh.join(cache.select(*KEY), on=KEY, how="left_anti").observe(added, F.count(F.lit(1)).alias("rows"))
    missing.write.mode("append").partitionBy("symbol").parquet(cache_path)
    return added.get["rows"]


# ---------------------------------------------------------------- audits

QUARANTINE_REASONS = ["bad_date", "nonpositive_price", "ohlc", "missing_value", "infinite_value"]


def _ohlc_broken(o: Column, h: Column, lo: Column, c: Column) -> Column:
    ok = (h >= o) & (h >= c) & (lo <= o) & (lo <= c)
    return ~F.coalesce(ok, F.lit(False))


def quarantine_bad_bars(feed: DataFrame) -> DataFrame:
    """One row per raw line and each reason it cannot enter a clean series."""
    v = {c: nan_to_null(c) for c in VALUE_COLUMNS}
    inf = F.lit(float("inf"))
    rules = {
        "bad_date": parse_trade_date("trade_date").isNull(),
        "nonpositive_price": reduce(lambda a, b: a | b,
                                    [F.coalesce(v[c] <= 0, F.lit(False)) for c in PRICE_COLUMNS]),
        "ohlc": _ohlc_broken(v["open"], v["high"], v["low"], v["close"]),
        "missing_value": reduce(lambda a, b: a | b, [v[c].isNull() for c in VALUE_COLUMNS]),
        "infinite_value": reduce(lambda a, b: a | b,
                                 [F.coalesce(F.abs(F.col(c)) == inf, F.lit(False))
                                  for c in VALUE_COLUMNS]),
    }
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                       lambda x: x.isNotNull())
    return (
        feed.select("fetch_id", "symbol", F.col("trade_date").alias("raw_trade_date"),
                    "fetched_at", reasons.alias("reasons"))
        .select("fetch_id", "symbol", "raw_trade_date", "fetched_at",
                F.explode("reasons").alias("reason"))
    )


def fetch_request_audit(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Each vendor request against what it delivered.

    Lines are first collapsed to distinct lines with a repeat count (one
    shuffle, combined map-side), then to (fetch_id, date) and joined to the
    requests, so the join sees at most one row per request and day.
    """
    line_counts = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_day = (
        line_counts
        .select("fetch_id", parse_trade_date("trade_date").alias("d"), "copies")
        .groupBy("fetch_id", "d")
        .agg(F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    )
    r = requests.select("fetch_id", "symbol", "status", "start_date", "end_date", "rows_returned")
    joined = r.join(per_day, on="fetch_id", how="left")
    outside = F.col("d").isNotNull() & ~F.col("d").between(F.col("start_date"), F.col("end_date"))
    agg = joined.groupBy("fetch_id", "symbol", "status", "rows_returned").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.count("d").cast("bigint").alias("distinct_dates"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.coalesce(F.sum(F.when(outside, F.col("lines"))), F.lit(0)).cast("bigint")
        .alias("outside_range"),
    )
    return agg.select(
        "fetch_id", "symbol", "status", "lines", "distinct_dates", "first_date", "last_date",
        "outside_range",
        (F.col("rows_returned").isNull()
         | (F.col("rows_returned").cast("bigint") != F.col("distinct_lines"))).alias("count_mismatch"),
        (((F.col("status").isin("empty", "error")) & (F.col("lines") == 0))
         | ((F.col("status") == "ok") & (F.col("lines") > 0))).alias("empty_ok"),
    )


def cache_hits(requests: DataFrame) -> DataFrame:
    """Whether an exact-key cache would have served each request from an earlier ok one."""
    first_ok = (
        requests.where(F.col("status") == "ok")
        .groupBy("cache_key")
        .agg(F.min(F.struct("requested_at", "fetch_id")).alias("f"))
    )
    joined = requests.join(first_ok, on="cache_key", how="left")
    hit = F.coalesce(F.col("f.requested_at") < F.col("requested_at"), F.lit(False))
    return joined.select(
        "fetch_id", "cache_key", hit.alias("hit"),
        F.when(hit, F.col("f.fetch_id")).alias("first_fetch_id"),
    )


def late_deliveries(feed: DataFrame, lag_days: int = 30) -> DataFrame:
    """How late bars arrive and how often re-deliveries revise them, per symbol.

    Valid lines only; exact repeats count once.  Values are compared as
    delivered (null equals null, NaN equals NaN).
    """
    lines = (
        feed.select("fetch_id", "symbol", parse_trade_date("trade_date").alias("trade_date"),
                    *VALUE_COLUMNS, "fetched_at")
        .where(F.col("trade_date").isNotNull())
        .distinct()
        .withColumn("lag", F.datediff(F.to_date("fetched_at"), F.col("trade_date")))
    )
    per_key = lines.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag") > lag_days).alias("late"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("versions"),
        F.max("lag").alias("max_lag"),
    )
    return per_key.groupBy("symbol").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("late").cast("bigint").alias("late_lines"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if(F.col("fetches") >= 2).cast("bigint").alias("multi_keys"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("revised_keys"),
        F.max("max_lag").cast("int").alias("max_lag_days"),
    )


def listing_violations(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bars of unknown instruments or dated outside the listing period."""
    inst = instruments.select("symbol", "list_date", "delist_date",
                              F.lit(True).alias("known"))
    j = bars.select(*KEY).join(inst, on="symbol", how="left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_symbol"))
        .when(F.col("trade_date") < F.col("list_date"), F.lit("before_listing"))
        .when(F.col("delist_date").isNotNull() & (F.col("trade_date") >= F.col("delist_date")),
              F.lit("after_delisting"))
    )
    return j.select(*KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def calendar_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open trading days inside each symbol's bar span that have no bar.

    Each span is expanded to its calendar days, equi-joined to the open
    days of the (fixed-size, broadcast) calendar, then anti-joined to bars.
    """
    spans = bars.groupBy("symbol").agg(F.min("trade_date").alias("a"),
                                       F.max("trade_date").alias("b"))
    days = spans.select("symbol", F.explode(F.sequence("a", "b")).alias("missing_date"))
    open_days = F.broadcast(
        calendar.where(F.col("is_open")).select(F.col("cal_date").alias("missing_date")))
    candidates = days.join(open_days, on="missing_date", how="inner")
    have = bars.select("symbol", F.col("trade_date").alias("missing_date"))
    return candidates.join(have, on=["symbol", "missing_date"], how="left_anti") \
        .select("symbol", "missing_date")
