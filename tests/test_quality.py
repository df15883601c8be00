import pytest
from pyspark.sql import functions as F

from signalframe.operators import quality as Q
from signalframe.plans import quality as P
from signalframe.plans.ingest import canonical_bars
from tests.helpers import assert_matches_sql

CASES = [
    ("price_violations", P.price_violations, P.PRICE_VIOLATIONS_SQL),
    ("ohlc_violations", P.ohlc_violations, P.OHLC_VIOLATIONS_SQL),
    ("clean_bars", P.clean_bars, P.CLEAN_BARS_SQL),
    ("quality_report", P.quality_report, P.QUALITY_REPORT_SQL),
    ("quality_issues", P.quality_issues, P.QUALITY_ISSUES_SQL),
    ("series_coverage", P.series_coverage, P.SERIES_COVERAGE_SQL),
    ("missing_profile", P.missing_profile, P.MISSING_PROFILE_SQL),
    ("describe_numeric", P.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    ("histogram", P.histogram, P.HISTOGRAM_SQL),
    ("box_stats", P.box_stats, P.BOX_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, rel=1e-7)


def test_raise_mode_fails_on_implausible_bars(spark, odd):
    with pytest.raises(Q.InvalidBarsError):
        P.clean_bars(spark, odd, on_invalid="raise")


def test_approx_box_stats_within_rank_error(spark, odd):
    bars = canonical_bars(spark, odd)
    approx = {(r.symbol, r.column): r for r in P.approx_box_stats(spark, odd).collect()}
    exact = {(r.symbol, r.column): r for r in P.box_stats(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for (sym, col), a in approx.items():
        vals = sorted(x[0] for x in bars.where((F.col("symbol") == sym))
                      .select(col).collect()
                      if x[0] is not None and abs(x[0]) != float("inf"))
        n = len(vals)
        for p, q in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            assert q in vals
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals) - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("ranges", [1, 4, 64])
def test_exact_median_matches_numpy(spark, ranges):
    import random

    import numpy as np

    from signalframe.operators import stats as S
    rnd = random.Random(3)
    rows = []
    for g in range(6):
        n = [1, 2, 7, 50, 301, 1000][g]
        # repeated values (rounded) and a few nulls, which the median leaves out
        rows += [(g, round(rnd.gauss(0, 10), 0 if g == 5 else 2)) for _ in range(n)]
        rows += [(g, None)] * (g % 3)
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r.median for r in S.exact_median(df, ["g"], "x", ranges=ranges).collect()}
    for g in range(6):
        vals = [x for k, x in rows if k == g and x is not None]
        assert got[g] == pytest.approx(float(np.median(vals)), abs=0, rel=1e-15)
    assert 9 not in got
