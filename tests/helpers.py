from signalframe.oracle import compare, duckdb_rows


def assert_matches_sql(df, sql, data_dir, rel=1e-9, digits=6):
    """The Spark result equals the reference SQL's rows (column order included)."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    problems = compare(got, expected, rel=rel, digits=digits)
    assert not problems, "\n".join(problems)


def assert_stays_spread(df):
    """The result comes from as many tasks as the data was spread over, however few bytes were shuffled."""
    assert df.rdd.getNumPartitions() >= 4 * df.sparkSession.sparkContext.defaultParallelism
