"""Broadcasts and shuffles that fit the size of the data.

A broadcast copies one side of a join to every executor, so it is only safe
for a side whose size is known to be small. :func:`small_side` counts at most
``max_rows + 1`` rows of the side and hints a broadcast only when it is within
the limit; otherwise the join is left to Spark's shuffle strategies.

Spark sizes the partitions of a shuffle by the bytes that move. Where short rows
grow into many more after the shuffle, or a task sorts all it gets, :func:`dealt`
lets the number of partitions grow with the rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row limit for lookup tables derived from the data (one row per matrix, product or file).
LOOKUP_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = LOOKUP_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def dealt(df: DataFrame, rows: int, rows_per_task: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, partitioned by ``keys`` into parts of about ``rows_per_task`` rows at most."""
    if rows <= rows_per_task:
        return df.repartition(*keys)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // rows_per_task)), *keys)
