"""Top-k selection, globally and per group.

Both forms let Spark keep only k rows per task before any data moves:
a global ``orderBy().limit()`` plans as ``TakeOrderedAndProject``, and a
``row_number() <= k`` filter over a partitioned window plans a partial
``WindowGroupLimit`` ahead of the exchange, so one huge group never ships
more than k rows from any task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with a 1-based rank column.

    ``order`` must end in a unique key so that the cut is deterministic.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # The window runs over at most k rows that the limit already gathered.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Up to ``k`` rows per group in ``order``, ranked from 1 within the group."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def values_at_shares(df: DataFrame, shares: Sequence[tuple[int, int]], bins: int = 200) -> list:
    """For each share ``(i, n)`` the value that ``i/n`` of all rows, rounded up, don't exceed.

    ``df`` has one column ``value`` without nulls. A value is found exactly and
    without sorting all rows in one task: rows are counted per distinct value, the
    values are dealt into ``bins`` ranges, and only running counts within a
    range are sorted. The caller gets one value per share.
    """
    number = F.col("value").cast("double")
    cuts = df.agg(F.percentile_approx(number, [i / bins for i in range(1, bins)], 10 * bins)).first()[0]
    if not cuts:
        return []
    limits = F.lit(sorted(set(cuts)))
    counts = df.groupBy("value").agg(F.count("*").alias("n"))
    counts = counts.withColumn("bin", F.size(F.filter(limits, lambda cut: cut < number)))
    before, offsets = 0, {}
    for row in counts.groupBy("bin").agg(F.sum("n").alias("n")).orderBy("bin").collect():
        offsets[row.bin] = (before, before + row.n)
        before += row.n
    wanted = [-(-i * before // n) for i, n in shares]
    running = F.sum("n").over(Window.partitionBy("bin").orderBy("value"))
    places = [
        (bin_, place, place - low) for place in set(wanted) for bin_, (low, high) in offsets.items() if low < place <= high
    ]
    hits = [
        F.when((F.col("bin") == b) & (F.col("upto") >= rest) & (F.col("upto") - F.col("n") < rest), F.lit(place))
        for b, place, rest in places
    ]
    ranged = counts.where(F.col("bin").isin([b for b, _, _ in places])).withColumn("upto", running)
    found = ranged.select("value", F.explode(F.array_compact(F.array(*hits))).alias("place")).collect()
    at = {row.place: row.value for row in found}
    return [at[place] for place in wanted]
