"""Numeric table operators: matrix-vector products over row tables and hit ratios of point
samples.

A dot product is one higher-order array expression per row (``zip_with`` + ``aggregate``),
evaluated in the JVM; the matrix stays distributed by rows and only the vector travels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_dot(row: Column, vector: Column) -> Column:
    """sum(row[i] * vector[i]) in double precision; raises on a length mismatch or a null
    element instead of returning a value."""
    product = F.aggregate(
        F.zip_with(row.cast("array<double>"), vector.cast("array<double>"), lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    bad_length = F.size(row) != F.size(vector)
    has_null = F.exists(row, lambda v: v.isNull()) | F.exists(vector, lambda v: v.isNull())
    return (
        F.when(vector.isNull(), F.raise_error(F.lit("probe vector not found")))
        .when(bad_length, F.raise_error(F.concat(F.lit("row and vector lengths differ: "),
                                                 F.size(row).cast("string"), F.lit(" vs "),
                                                 F.size(vector).cast("string"))))
        .when(has_null, F.raise_error(F.lit("null element in row or vector")))
        .otherwise(product)
    )


def matrix_vector(rows: DataFrame, row_id: str, vals: str, vector: Column) -> DataFrame:
    """y = A x: one (row_id, y) per matrix row.  ``vector`` is a scalar array column, e.g.
    a one-row scalar subquery, which Spark evaluates once and ships to every task."""
    # The vector is attached as a column first: subqueries may not sit inside array lambdas.
    with_vector = rows.select(F.col(row_id), F.col(vals), vector.alias("_x"))
    return with_vector.select(F.col(row_id), checked_dot(F.col(vals), F.col("_x")).alias("y"))


def hit_ratio(points: DataFrame, hit: Column, scale: float) -> DataFrame:
    """One row: hits, total and ``scale * hits / total`` (null for no rows)."""
    counts = points.agg(F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("total"))
    estimate = F.when(F.col("total") > 0, F.lit(scale) * F.col("hits") / F.col("total"))
    return counts.withColumn("estimate", estimate.cast("double"))
