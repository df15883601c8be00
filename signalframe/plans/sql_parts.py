"""Shared DuckDB reference-SQL fragments (common table expressions).

The fragments define, in plain SQL, the canonical bars every job starts
from.  They are used only to state expected results in tests.
"""

from signalframe.columns import VALUE_COLUMNS

_V = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in VALUE_COLUMNS)
_ORDER_VALUES = ", ".join(f"{c} ASC NULLS FIRST" for c in VALUE_COLUMNS)
_VALUES = ", ".join(VALUE_COLUMNS)

# Valid-date lines of bar_feed with NaN turned into NULL.
LINES_CTE = f"""lines AS (
  SELECT fetch_id, symbol,
         CASE WHEN regexp_full_match(trade_date, '[0-9]{{8}}')
              THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
         {_V}, fetched_at
  FROM bar_feed
), vlines AS (SELECT * FROM lines WHERE trade_date IS NOT NULL)"""

# One bar per (symbol, trade_date): latest delivery, then larger fetch_id, then smallest values.
BARS_CTE = LINES_CTE + f""", bars AS (
  SELECT symbol, trade_date, {_VALUES}, fetch_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
      ORDER BY fetched_at DESC, fetch_id DESC, {_ORDER_VALUES}) AS rn
    FROM vlines) WHERE rn = 1
)"""

# One bar per key carrying its earliest valid delivery.
EARLIEST_BARS_CTE = LINES_CTE + f""", bars AS (
  SELECT symbol, trade_date, {_VALUES}, fetch_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
      ORDER BY fetched_at ASC, fetch_id ASC, {_ORDER_VALUES}) AS rn
    FROM vlines) WHERE rn = 1
)"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in VALUE_COLUMNS)

# Bars kept by cleaning in drop mode.
CLEAN_CTE = BARS_CTE + f""", clean AS (
  SELECT symbol, trade_date, {_VALUES} FROM bars
  WHERE NOT (coalesce(open <= 0, false) OR coalesce(high <= 0, false)
             OR coalesce(low <= 0, false) OR coalesce(close <= 0, false))
    AND coalesce(high >= open AND high >= close AND low <= open AND low <= close, false)
    AND {_COMPLETE}
)"""


def histogram_sql(values_cte: str, keys: list[str], bins: int, extra_cols: str = "") -> str:
    """Reference SQL for an edge-corrected equal-width histogram.

    ``values_cte`` must define a relation ``v`` with the key columns and a
    value ``x`` (finite values only).
    """
    k = ", ".join(keys)
    on = " AND ".join(f"g.{c} IS NOT DISTINCT FROM c.{c}" for c in keys)

    def e(i: str) -> str:
        return f"(CASE WHEN {i} >= {bins} THEN hi ELSE {i} * step + lo END)"

    return f"""WITH {values_cte},
b AS (SELECT {k}, count(*) AS n,
        CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
        CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY ALL),
b2 AS (SELECT *, (hi - lo) / {float(bins)} AS step FROM b),
j0 AS (SELECT v.x, b2.* FROM v JOIN b2 USING ({k})),
j1 AS (SELECT *, CAST(least(greatest(floor((x - lo) / (hi - lo) * {float(bins)}), 0), {bins - 1}) AS BIGINT) AS i0 FROM j0),
j2 AS (SELECT *, CASE WHEN x < {e('i0')} THEN i0 - 1 ELSE i0 END AS i1 FROM j1),
j3 AS (SELECT *, CASE WHEN x >= {e('(i1 + 1)')} AND i1 <> {bins - 1} THEN i1 + 1 ELSE i1 END AS i2 FROM j2),
c AS (SELECT {k}, i2 + 1 AS bin, count(*) AS cnt FROM j3 GROUP BY ALL),
g AS (SELECT b2.*, r.bin FROM b2, range(1, {bins + 1}) r(bin))
SELECT {", ".join(f"g.{c}" for c in keys)}{extra_cols}, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.bin - 1 >= {bins} THEN g.hi ELSE (g.bin - 1) * g.step + g.lo END AS lo,
       CASE WHEN g.bin >= {bins} THEN g.hi ELSE g.bin * g.step + g.lo END AS hi,
       coalesce(c.cnt, 0) AS count,
       coalesce(c.cnt, 0) / (g.n * ((g.hi - g.lo) / {float(bins)})) AS density
FROM g LEFT JOIN c ON {on} AND c.bin = g.bin
"""
