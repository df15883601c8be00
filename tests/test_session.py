import pytest
from pyspark.errors import AnalysisException

from signalframe.session import bounded_broadcast, stored_by_symbol


def test_bounded_broadcast_checks_the_row_bound(spark):
    small = spark.createDataFrame([(i, float(i)) for i in range(5)], "strategy_id bigint, capital double")
    b = bounded_broadcast(small, 5, "strategy table")
    assert sorted(r.strategy_id for r in b.collect()) == [0, 1, 2, 3, 4]
    assert b.schema == small.schema
    with pytest.raises(ValueError, match="more than 4 rows"):
        bounded_broadcast(small, 4, "strategy table")


def test_bounded_broadcast_is_planned_as_a_broadcast(spark):
    big = spark.range(1000).withColumnRenamed("id", "strategy_id")
    small = spark.createDataFrame([(1, 10.0), (2, 20.0)], "strategy_id bigint, capital double")
    plan = big.join(bounded_broadcast(small, 10), "strategy_id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_tables_by_symbol_keep_symbols_and_are_never_replaced(spark, tmp_path):
    rows = spark.createDataFrame([("000300", 1), ("A.QX", 2), (None, 3)], "symbol string, n int")
    stored = stored_by_symbol(rows, f"{tmp_path}/table")
    assert stored.columns == ["symbol", "n"]
    assert sorted((r.n, r.symbol) for r in stored.collect()) == [(1, "000300"), (2, "A.QX"), (3, None)]
    with pytest.raises(AnalysisException):
        stored_by_symbol(rows, f"{tmp_path}/table")
