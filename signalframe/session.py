"""Session settings and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall-clock timestamps and adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", app: str = "signalframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the package defaults; on a cluster pass ``master=None``.

    ``shuffle_partitions`` defaults to 8 on a local master.  On a cluster it
    is left to the cluster's own setting unless given: adaptive execution
    merges small shuffle partitions but never splits large ones, so the
    starting count must suit the data, not a laptop.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is None and master and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so
    the cluster decides where shared scratch space lives.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint directory for one staged table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def materialize(df: DataFrame, name: str = "stage", path: str | None = None) -> DataFrame:
    """Compute ``df`` once into a Parquet table and continue from that table, cutting the lineage.

    Without a ``path`` it goes to a fresh folder below the shared checkpoint
    folder; a path that exists already raises.

    Unlike an unpersisted ``checkpoint()``, the plan runs a single time, and
    the table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stored_by_symbol(df: DataFrame, path: str | None = None, name: str = "table") -> DataFrame:
    """Write ``df`` partitioned by symbol and continue from the written table.

    Without a ``path`` it goes to a fresh folder below the checkpoint folder; a
    path that exists already raises.  The schema is kept for reading, which
    would otherwise take a symbol such as 000300 for a number.
    """
    path = path or scratch_path(df.sparkSession, name)
    df.repartition("symbol").write.mode("errorifexists").partitionBy("symbol").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def spread(df: DataFrame, *keys: str, per_core: int = 4, finer: int = 1) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, at least as finely as other shuffles.

    For CPU-heavy grouped tasks (model fits): adaptive execution would merge
    small shuffle partitions by size into a few tasks; an explicit count keeps
    every core busy, and the grouped operator that follows reuses this
    partitioning.  ``spark.sql.shuffle.partitions``, which suits the data, is
    the lower bound, so large inputs aren't squeezed into a few partitions.
    ``finer`` multiplies the count, for rows that grow in number after the shuffle.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * per_core)
    return df.repartition(n * finer, *keys)


def bounded_broadcast(df: DataFrame, max_rows: int, what: str = "table") -> DataFrame:
    """``df`` marked for broadcast after checking it has at most ``max_rows`` rows.

    At most ``max_rows + 1`` rows are fetched to check the bound; a larger
    table raises instead of being shipped to every executor.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; too large to broadcast")
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
