"""The few main directions of dense matrices, by singular value decomposition.

The directions of a matrix are the eigenvectors of its columns' products with
each other. Those products are sums over rows, so every task adds up its own
rows and only the sums are shuffled. A matrix wider than long is turned over
first. One task then solves a square matrix as large as the shorter side, which
is the only bound: 8 bytes times the square of that side must fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.operators.matrix import BLOCK, matrix_rows, row_shapes
from loomwork.operators.sizing import small_side
from loomwork.worktables import WorkTables

# Singular values up to this part of the largest count as zero.
LEAST_PART = 1e-6

DIRECTIONS = "matrix string, rank int, sigma double, direction array<double>"


def _rows_of(values: pa.ListArray) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).ravel()))


def _column_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products of all pairs of columns, summed over the rows of a matrix that follow each other."""

    def sums(matrix: str, total: np.ndarray) -> pa.RecordBatch:
        names = pa.array([matrix] * len(total), pa.string())
        return pa.RecordBatch.from_arrays([names, pa.array(np.arange(len(total))), _lists(total)], ["matrix", "i", "row"])

    current, total = None, None
    for batch in batches:
        names = np.array(batch.column("matrix").to_pylist(), object)
        starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            rows = _rows_of(batch.column("row").slice(start, end - start))
            if names[start] != current:
                if total is not None:
                    yield sums(current, total)
                current, total = names[start], 0.0
            total = total + rows.T @ rows
    if total is not None:
        yield sums(current, total)


def _added(table: pa.Table) -> pa.Table:
    total = sum(row.values.to_numpy() for row in table["row"])
    return table.slice(0, 1).set_column(2, "row", _lists(total[None, :]))


def _main_directions(rows: DataFrame, k: int) -> DataFrame:
    """Directions of matrices that are at least as long as wide."""

    def solve(table: pa.Table) -> pa.Table:
        squares, vectors = np.linalg.eigh(_rows_of(table.sort_by("i")["row"].combine_chunks()))
        sigma = np.sqrt(np.maximum(squares[::-1], 0))[:k]
        sigma = sigma[sigma > LEAST_PART * sigma[0]]
        n = len(sigma)
        names = pa.array([table["matrix"][0].as_py()] * n, pa.string())
        columns = [names, pa.array(np.arange(1, n + 1), pa.int32()), pa.array(sigma), _lists(vectors.T[::-1][:n])]
        return pa.Table.from_arrays(columns, ["matrix", "rank", "sigma", "direction"])

    schema = "matrix string, i bigint, row array<double>"
    products = rows.select("matrix", "row").mapInArrow(_column_products, schema)
    return products.groupBy("matrix", "i").applyInArrow(_added, schema).groupBy("matrix").applyInArrow(solve, DIRECTIONS)


def _turned(rows: DataFrame) -> DataFrame:
    """Columns as rows, a block of columns at a time."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, pieces = None, []

        def columns() -> pa.RecordBatch:
            block = np.array(pieces).T
            numbers = pa.array(place[1] * BLOCK + np.arange(len(block)))
            return pa.RecordBatch.from_arrays(
                [pa.array([place[0]] * len(block), pa.string()), numbers, _lists(block)], ["matrix", "i", "row"]
            )

        for batch in batches:
            for *here, piece in zip(*(batch.column(c).to_pylist() for c in ("matrix", "block")), batch.column("piece")):
                if here != place:
                    if pieces:
                        yield columns()
                    place, pieces = here, []
                pieces.append(piece.values.to_numpy(zero_copy_only=False))
        if pieces:
            yield columns()

    blocks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.size("row") - 1) / BLOCK))
    cut = F.transform(
        blocks, lambda b: F.struct(b.alias("block"), F.slice("row", (b * BLOCK + 1).cast("int"), BLOCK).alias("piece"))
    )
    pieces = rows.select("matrix", "i", F.inline(cut)).repartition("matrix", "block")
    return pieces.sortWithinPartitions("matrix", "block", "i").mapInArrow(turn, "matrix string, i bigint, row array<double>")


def coordinates(rows: DataFrame, directions: DataFrame) -> DataFrame:
    """``(matrix, i, place)``: each row as its coordinates along the matrix's directions, by rank."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "direction")))
    known = directions.groupBy("matrix").agg(F.transform(ranked, lambda d: d["direction"]).alias("directions"))
    product = F.transform(
        "directions",
        lambda d: F.aggregate(F.zip_with("row", d, lambda x, y: x * y), F.lit(0.0), lambda total, part: total + part),
    )
    return rows.join(known, "matrix").select("matrix", "i", product.alias("place"))


def decompose(lines: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """The ``k`` main directions of every matrix, and its rows as coordinates along them.

    The first table has ``matrix``, ``rank`` (1 for the largest), ``sigma``, the
    singular value, and ``direction`` with one number per column; directions are
    orthogonal and have length 1. Singular values of practically zero are left
    out, so a matrix of zeros has no directions and no coordinates. The second
    has ``matrix``, ``i`` and ``place``. Matrices whose rows differ in length
    are left out, lines without values aren't rows, and a value that isn't a
    number fails the job.
    """
    work = WorkTables(lines.sparkSession)
    rows = matrix_rows(lines, work)
    shapes = row_shapes(rows).where("ok").select("matrix", (F.col("n_cols") > F.col("n_rows")).alias("wide"))
    rows = rows.join(small_side(work.save(shapes, "matrix_shapes")), "matrix")
    bad = F.exists("row", lambda v: v.isNull())
    place = F.concat_ws(" ", F.lit("not a number in row"), "i", F.lit("of"), "matrix")
    rows = rows.withColumn("row", F.when(bad, F.raise_error(place)).otherwise(F.col("row")))
    turned = work.save(_turned(rows.where("wide")), "turned_rows")
    across = work.save(_main_directions(turned, k), "row_directions")

    def upright(table: pa.Table) -> pa.Table:
        """Directions over the columns, freed of rounding errors that small singular values magnify."""
        table = table.sort_by("rank")
        vectors = _rows_of(table["direction"].combine_chunks()) / table["sigma"].to_numpy()[:, None]
        return table.set_column(3, "direction", _lists(np.linalg.qr(vectors.T)[0].T))

    places = coordinates(turned, across).select("matrix", "i", F.posexplode("place").alias("rank", "value"))
    places = places.groupBy("matrix", (F.col("rank") + 1).alias("rank")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda p: p["value"]).alias("direction")
    )
    wide = across.drop("direction").join(places, ["matrix", "rank"]).select("matrix", "rank", "sigma", "direction")
    wide = wide.groupBy("matrix").applyInArrow(upright, DIRECTIONS)
    found = work.save(_main_directions(rows.where("NOT wide"), k).union(wide), "directions")
    return found, coordinates(rows, found)
