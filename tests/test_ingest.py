import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from signalframe.plans import ingest as P
from signalframe.sources import bars as B
from signalframe.sources.tables import BAR_FEED_SCHEMA
from tests.helpers import assert_matches_sql

CASES = [
    ("normalize_bars", P.normalize_bars, P.NORMALIZE_BARS_SQL),
    ("ingest_bar_feed", P.ingest_bar_feed, P.INGEST_BAR_FEED_SQL),
    ("scan_bars", P.scan_bars, P.SCAN_BARS_SQL),
    ("refresh_bar_cache", P.refresh_bar_cache, P.REFRESH_BAR_CACHE_SQL),
    ("quarantine_bad_bars", P.quarantine_bad_bars, P.QUARANTINE_BAD_BARS_SQL),
    ("fetch_request_audit", P.fetch_request_audit, P.FETCH_REQUEST_AUDIT_SQL),
    ("cache_hits", P.cache_hits, P.CACHE_HITS_SQL),
    ("calendar_gaps", P.calendar_gaps, P.CALENDAR_GAPS_SQL),
    ("late_deliveries", P.late_deliveries, P.LATE_DELIVERIES_SQL),
    ("listing_violations", P.listing_violations, P.LISTING_VIOLATIONS_SQL),
    ("bar_history", P.bar_history, P.BAR_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _line(fetch_id, symbol, date, close, fetched, **values):
    row = {c: 1.0 for c in B.VALUE_COLUMNS}
    row.update(open=close, high=close, low=close, close=close)
    row.update(values)
    return (fetch_id, symbol, date, *[row[c] for c in B.VALUE_COLUMNS], fetched)


def test_latest_delivery_wins_and_order_does_not_matter(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [
        _line(1, "A.QX", "20200102", 10.0, t0),
        _line(2, "A.QX", "20200102", 11.0, t1),            # later delivery revises the close
        _line(2, "A.QX", "20200102", 11.0, t1),            # exact repeat
        _line(3, "A.QX", "20200102", 9.0, t1),             # same time, larger fetch id wins
        _line(4, "A.QX", "2020-01-03", 12.0, t1),          # dashed date: rejected
        _line(5, "A.QX", "20200230", 12.0, t1),            # not a real day: rejected
        _line(6, "A.QX", "20200106", float("nan"), t0),    # NaN close becomes null
    ]
    df = spark.createDataFrame(rows, BAR_FEED_SCHEMA)
    out = {r.trade_date: r for r in B.ingest_bar_feed(df).collect()}
    assert set(out) == {dt.date(2020, 1, 2), dt.date(2020, 1, 6)}
    assert out[dt.date(2020, 1, 2)].close == 9.0 and out[dt.date(2020, 1, 2)].fetch_id == 3
    assert out[dt.date(2020, 1, 6)].close is None
    shuffled = spark.createDataFrame(list(reversed(rows)), BAR_FEED_SCHEMA).repartition(3)
    assert sorted(B.ingest_bar_feed(shuffled).collect()) == sorted(out.values())


def test_heavily_redelivered_key_is_combined_before_the_shuffle(spark):
    # one (symbol, day) delivered 600 times over many input partitions, beside a few other keys
    base = dt.datetime(2020, 1, 1)
    hot = [_line(i, "HOT.QX", "20200102", 100.0 + i % 7, base + dt.timedelta(hours=i % 50))
           for i in range(600)]
    other = [_line(1000 + d, "B.QX", f"2020010{d}", 5.0 + d, base) for d in range(2, 8)]
    df = spark.createDataFrame(hot + other, BAR_FEED_SCHEMA).repartition(24)
    out = B.ingest_bar_feed(df)
    rows = out.collect()
    assert len(rows) == 1 + 6
    winner = [r for r in rows if r.symbol == "HOT.QX"][0]
    latest = max(h for h in hot if h[-1] == max(x[-1] for x in hot))
    assert winner.fetch_id == latest[0] and winner.close == latest[3 + B.VALUE_COLUMNS.index("close")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    # copies are reduced by a partial aggregate in each input task, before any exchange
    assert "partial_min" in plan


def test_ties_go_to_smallest_values_nulls_first(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [_line(1, "A.QX", "20200102", 10.0, t, vol=5.0),
            _line(1, "A.QX", "20200102", 10.0, t, vol=None)]
    df = spark.createDataFrame(rows, BAR_FEED_SCHEMA)
    assert B.ingest_bar_feed(df).first().vol is None


def test_scan_bars_filters_and_fails_when_empty(spark, sf001):
    bars = P.canonical_bars(spark, sf001)
    sym = bars.select("symbol").first().symbol
    out = B.scan_bars(bars, [sym], "2000-01-01", "2100-01-01", ["close"])
    assert out.columns == ["symbol", "trade_date", "close"]
    assert out.where(F.col("symbol") != sym).count() == 0
    with pytest.raises(B.EmptyScanError, match="NO_SUCH"):
        B.scan_bars(bars, ["NO_SUCH"])


def test_cache_refresh_appends_only_missing_keys(spark, sf001, tmp_path):
    raw = P.feed(spark, sf001)
    cutoff = P.default_cutoff(raw)
    path = str(tmp_path / "cache")
    B.initial_cache(raw, cutoff).write.partitionBy("symbol").parquet(path)
    before = spark.read.parquet(path).count()
    added = B.append_missing_to_cache(path, raw, cutoff)
    assert added > 0
    assert spark.read.parquet(path).count() == before + added
    assert B.append_missing_to_cache(path, raw, cutoff) == 0
    full = spark.read.parquet(path)
    assert full.groupBy("symbol", "trade_date").count().where("count > 1").count() == 0
    assert full.count() == B.earliest_bars(raw).count()


def test_missing_bars_go_straight_into_the_cache(spark, tmp_path):
    t = dt.datetime(2020, 1, 1)
    old = [_line(1, "A.QX", "20200102", 10.0, t)]
    new = [_line(2, "A.QX", "20200102", 11.0, t), _line(2, "A.QX", "20200103", 12.0, None), _line(2, None, "20200103", 13.0, t), _line(2, "A.QX", None, 14.0, t)]
    path = str(tmp_path / "cache")
    B.earliest_bars(spark.createDataFrame(old, BAR_FEED_SCHEMA)).write.partitionBy("symbol").parquet(path)
    staged = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*.parquet"))
    assert B.append_missing_to_cache(path, spark.createDataFrame(new, BAR_FEED_SCHEMA)) == 2
    assert B.append_missing_to_cache(path, spark.createDataFrame(new, BAR_FEED_SCHEMA)) == 1  # no cached key equals a missing symbol
    assert B.append_missing_to_cache(path, spark.createDataFrame([], BAR_FEED_SCHEMA)) == 0
    assert sorted(r.close for r in spark.read.parquet(path).collect()) == [10.0, 12.0, 13.0, 13.0]
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*.parquet")) == staged


def test_ingest_writes_the_same_tables_again_and_replaces_none(spark, odd, tmp_path):
    first, second = [P.ingest_bar_feed(spark, odd, str(tmp_path / f"bars{i}"), str(tmp_path / f"dates{i}")) for i in (1, 2)]
    bars = P.canonical_bars(spark, odd)
    for written in (first, second):
        assert written.exceptAll(bars).isEmpty() and bars.exceptAll(written).isEmpty()
    assert any(p.name.startswith("symbol=") for p in (tmp_path / "bars1").iterdir())
    bad = B.invalid_date_lines(P.feed(spark, odd))
    assert spark.read.parquet(str(tmp_path / "dates2")).exceptAll(bad).isEmpty() and bad.count() > 0
    with pytest.raises(AnalysisException, match="exists"):
        P.ingest_bar_feed(spark, odd, str(tmp_path / "bars1"))


def test_jobs_leave_their_tables(spark, sf001, tmp_path):
    cache = P.refresh_bar_cache(spark, sf001, path=str(tmp_path / "cache"))
    assert cache.count() == spark.read.parquet(str(tmp_path / "cache")).count() > 0
    bad = P.quarantine_bad_bars(spark, sf001, str(tmp_path / "bad"))
    assert bad.count() == spark.read.parquet(str(tmp_path / "bad")).count() > 0


def test_refreshing_a_stored_cache_again_adds_nothing(spark, odd, tmp_path):
    path = str(tmp_path / "cache")
    first = sorted(P.refresh_bar_cache(spark, odd, path=path).collect(), key=str)
    files = sorted(f.name for f in (tmp_path / "cache").rglob("*.parquet"))
    assert sorted(P.refresh_bar_cache(spark, odd, path=path).collect(), key=str) == first
    assert sorted(f.name for f in (tmp_path / "cache").rglob("*.parquet")) == files


def test_chosen_values_are_those_of_the_whole_bars(spark, odd):
    for columns in (["open", "close"], ["pct_change"], ["mfi_bfq", "open"]):
        assert sorted(P.bar_values(spark, odd, columns).collect(), key=str) == \
            sorted(P.canonical_bars(spark, odd).select("symbol", "trade_date", *columns).collect(), key=str)


def test_scan_with_pushed_down_bounds_equals_filtered_ingest(spark, odd):
    bars = P.canonical_bars(spark, odd)
    syms = [r.symbol for r in bars.select("symbol").distinct().limit(3).collect()]
    got = P.scan_bars(spark, odd, syms, "2019-01-01", "2024-06-30", ["close", "vol"])
    want = bars.where(F.col("symbol").isin(syms) & F.col("trade_date").between("2019-01-01", "2024-06-30")) \
        .select("symbol", "trade_date", "close", "vol")
    assert sorted(got.collect()) == sorted(want.collect())


def test_bars_known_at_any_time_equal_an_ingest_of_the_lines_until_then(spark, odd):
    raw = P.feed(spark, odd)
    history = P.bar_history(spark, odd)
    for q in (0.2, 0.5, 0.9):
        time = raw.agg(F.percentile_approx(F.unix_micros("fetched_at"), q)).first()[0]
        text = str(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=time))
        want = B.ingest_bar_feed(raw.where(F.unix_micros("fetched_at") <= time)).select("symbol", "trade_date", *B.VALUE_COLUMNS)
        got = B.bars_known_at(history, text)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()
