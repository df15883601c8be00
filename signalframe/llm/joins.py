"""Joins with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A side is sent to every executor only up to this many bytes.
BROADCAST_BYTES = 32 << 20


def sent_if_small(table: DataFrame, row_bytes: Column | int) -> DataFrame:
    """The stored table, marked for broadcast if its measured bytes allow it; else Spark shuffles the join."""
    size = table.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
