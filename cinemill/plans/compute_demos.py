"""The two compute demos as table jobs: a tall matrix times probe vectors, and the Monte
Carlo estimate of pi from random points of the unit square.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemill.operators import numeric
from cinemill.operators.ranking import positions
from cinemill.sources.tables import read_table

DEFAULT_VECTOR = 2
MAX_POWER = 18  # sizes 10 .. 10^18 cover any table a long can count


def _hit() -> F.Column:
    x, y = F.col("x"), F.col("y")
    return x * x + y * y <= F.lit(1.0)


def matrix_vector_product(spark: SparkSession, base_dir: str, vector_id: int = DEFAULT_VECTOR) -> DataFrame:
    """y = A x for the probe vector ``vector_id``: row_id, y."""
    rows = read_table(spark, base_dir, "matrix_rows")
    probe = read_table(spark, base_dir, "probe_vectors").filter(F.col("vector_id") == F.lit(vector_id))
    # vector_id is unique, so the subquery has at most one row: a single vector is shipped.
    x = probe.select("vals").scalar()
    return numeric.matrix_vector(rows, "row_id", "vals", x)


def matrix_vector_all_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    """y for every (matrix row, probe vector): row_id, vector_id, y.

    The result is every pair, so this is a cross join; Spark sends the probes to every task if
    they are small in bytes and otherwise pairs partitions.
    """
    rows = read_table(spark, base_dir, "matrix_rows").select("row_id", F.col("vals").alias("_row"))
    probes = read_table(spark, base_dir, "probe_vectors").select("vector_id", F.col("vals").alias("_vec"))
    paired = rows.crossJoin(probes)
    return paired.select("row_id", "vector_id", numeric.checked_dot(F.col("_row"), F.col("_vec")).alias("y"))


def pi_hit_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """hits (x*x + y*y <= 1), total, and the estimate 4 * hits / total."""
    return numeric.hit_ratio(read_table(spark, base_dir, "sample_points"), _hit(), 4.0)


def pi_estimate_convergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The estimate from the first n points by point_id, for n = 10, 100, ... below N and N.

    Points are numbered by a distributed sort (no single task holds the table); one
    aggregate then counts the hits below every power of ten at once.
    """
    points = read_table(spark, base_dir, "sample_points").select("point_id", _hit().alias("_hit"))
    numbered = positions(points, [F.col("point_id").asc()], "_n")
    sizes = [10 ** k for k in range(1, MAX_POWER + 1)]
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_if("_hit").alias("_all")]
    aggs += [F.count_if(F.col("_hit") & (F.col("_n") <= F.lit(s))).alias(f"_h{i}") for i, s in enumerate(sizes)]
    counts = numbered.agg(*aggs)
    entries = [F.struct(F.lit(s).cast("long").alias("n"), F.col(f"_h{i}").alias("hits")) for i, s in enumerate(sizes)]
    entries.append(F.struct(F.col("_total").alias("n"), F.col("_all").alias("hits")))
    rows = counts.select("_total", F.inline(F.array(*entries)))
    rows = rows.filter((F.col("n") < F.col("_total")) | ((F.col("n") == F.col("_total")) & (F.col("_total") > 0)))
    estimate = F.lit(4.0) * F.col("hits") / F.col("n")
    return rows.select(
        "n", "hits", estimate.alias("estimate"), F.abs(estimate - F.lit(math.pi)).alias("abs_error")
    )


# ---------------------------------------------------------------- DuckDB statements of the results

MATRIX_VECTOR_PRODUCT_DUCKDB = f"""
SELECT m.row_id, list_dot_product(m.vals, p.vals) AS y
FROM matrix_rows m, (SELECT vals FROM probe_vectors WHERE vector_id = {DEFAULT_VECTOR}) p"""

MATRIX_VECTOR_ALL_PROBES_DUCKDB = """
SELECT m.row_id, p.vector_id, list_dot_product(m.vals, p.vals) AS y
FROM matrix_rows m, probe_vectors p"""

PI_HIT_RATIO_DUCKDB = """
SELECT CAST(count(*) FILTER (WHERE x * x + y * y <= 1) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS total,
  CASE WHEN count(*) > 0 THEN 4.0 * count(*) FILTER (WHERE x * x + y * y <= 1) / count(*) END AS estimate
FROM sample_points"""

PI_ESTIMATE_CONVERGENCE_DUCKDB = f"""
WITH numbered AS (SELECT row_number() OVER (ORDER BY point_id) AS rn, x * x + y * y <= 1 AS hit FROM sample_points),
total AS (SELECT count(*) AS n FROM sample_points),
sizes AS (SELECT CAST(pow(10, k) AS BIGINT) AS n FROM range(1, 19) t(k) WHERE pow(10, k) < (SELECT n FROM total)
          UNION SELECT n FROM total WHERE n > 0)
SELECT s.n, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS hits,
  4.0 * count(*) FILTER (WHERE hit) / s.n AS estimate,
  abs(4.0 * count(*) FILTER (WHERE hit) / s.n - {math.pi!r}) AS abs_error
FROM sizes s JOIN numbered ON numbered.rn <= s.n GROUP BY s.n"""
