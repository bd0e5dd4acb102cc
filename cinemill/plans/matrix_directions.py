"""The directions in which the tall dense matrix is largest, and its rows shortened to them.

The matrix is tall: it has many rows, and few enough columns that a table of columns by columns is
small.  Tasks sum the products of their rows with themselves, these sums are added up row by row of the
small table, and only that table, whose size does not depend on the number of rows, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemill.session import fresh_dir
from cinemill.sources.tables import read_table

KEPT_DIRECTIONS = 10
DIRECTIONS_SCHEMA = "direction int, weights array<double>"


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_products(matrix: DataFrame, vals: str) -> np.ndarray | None:
    """The inner product of each pair of columns, up to one common positive factor; None without rows.

    Rows of unequal length and null, NaN or infinite elements are an error.
    """
    odd = F.exists(vals, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    seen = matrix.agg(
        F.min(F.size(vals)).alias("least"), F.max(F.size(vals)).alias("most"), F.count_if(F.col(vals).isNull() | odd).alias("odd"),
        F.max(F.greatest(F.array_max(vals), -F.array_min(vals))).alias("largest"),
    ).first()
    if seen["least"] is None:
        return None
    if seen["odd"] or seen["least"] != seen["most"]:
        raise ValueError("matrix rows must have equal length and finite elements")
    scale, width = seen["largest"] or 1.0, seen["most"]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _rows(batch.column(0)) / scale
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array([r.tobytes() for r in total], pa.binary())], names=["place", "sums"])

    def add(part: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_py()) for x in part["sums"]], axis=0)
        return pa.table({"place": part["place"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "place long, sums binary"
    sums = matrix.select(vals).mapInArrow(multiply, schema).groupBy("place").applyInArrow(add, schema).toArrow().sort_by("place")
    return np.stack([np.frombuffer(x.as_py()) for x in sums["sums"]])


def leading_directions(matrix: DataFrame, vals: str, k: int) -> DataFrame:
    """The ``k`` orthogonal unit vectors that together keep most of the matrix, largest first:
    ``direction`` (from 1) and ``weights``, whose sum is not negative.  Empty without rows."""
    products = column_products(matrix, vals)
    found = np.empty((0, 0)) if products is None else np.linalg.eigh(products)[1].T[::-1][:k]
    rows = [(i, [float(x) for x in (-own if own.sum() < 0 else own)]) for i, own in enumerate(found, 1)]
    if rows and len(rows) < k:
        raise ValueError(f"the matrix has fewer than {k} columns")
    return matrix.sparkSession.createDataFrame(rows, DIRECTIONS_SCHEMA)


def reduce_rows(matrix: DataFrame, vals: str, directions: DataFrame, out: str = "reduced") -> DataFrame:
    """``matrix`` with the inner products of each row and the ``directions`` in ``out``, instead of ``vals``."""
    axes = [row["weights"] for row in directions.orderBy("direction").collect()]
    others = [c for c in matrix.columns if c != vals]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Row by row, so that equal rows give equal numbers wherever they stand.
            reduced = [(np.array(axes) @ row).tolist() for row in _rows(batch.column(len(others)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(reduced, pa.list_(pa.float64()))], names=[*others, out])

    schema = ", ".join([*(f"{c} {matrix.schema[c].dataType.simpleString()}" for c in others), f"{out} array<double>"])
    return matrix.select(*others, vals).mapInArrow(project, schema)


def matrix_leading_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The direction in which the matrix stretches a vector most, one row per column."""
    found = leading_directions(read_table(spark, base_dir, "matrix_rows"), "vals", 1)
    return found.select(F.posexplode("weights").alias("position", "weight")).withColumn("position", F.col("position") + 1)


def matrix_reduced_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matrix row as ten numbers, by directions that are saved so that later rows can follow."""
    matrix, path = read_table(spark, base_dir, "matrix_rows"), fresh_dir(spark, "matrix_directions")
    leading_directions(matrix, "vals", KEPT_DIRECTIONS).write.parquet(path)
    return reduce_rows(matrix.select("row_id", "vals"), "vals", spark.read.parquet(path))
