"""Jobs of the form ``job(spark, data_dir) -> DataFrame``.

Each job reads the research tables under ``data_dir`` and composes
operators into one lazy plan.  Reference SQL constants beside the jobs state
what several of them return, written for DuckDB over the same Parquet files
registered as views under their table names; the tests compare the two.
"""
