"""Leading directions of a matrix and rows reduced to them."""

from __future__ import annotations

import numpy as np
import pytest

from cinemill.plans import kv_service, matrix_directions
from cinemill.sources.tables import read_table
from tests.helpers import assert_matches_duckdb

SCHEMA = "row_id long, vals array<double>"


def made_up_matrix(rows=400, columns=12, sizes=(3.0, 2.9997)):
    """Random directions, of which the first two are almost equally long."""
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.normal(size=(columns, columns)))[0]
    left = np.linalg.qr(rng.normal(size=(rows, columns)))[0]
    return left * [*sizes, *np.linspace(1, 0.1, columns - 2)] @ axes.T, axes


@pytest.mark.parametrize("factor", [1.0, 1e-180, 1e180])
def test_close_directions_are_told_apart(spark, factor):
    matrix, axes = made_up_matrix()
    df = spark.createDataFrame([(i, (factor * row).tolist()) for i, row in enumerate(matrix)], SCHEMA).repartition(5)
    found = np.array(matrix_directions.leading_directions(df, "vals", 1).first()["weights"])
    wanted = axes[:, 0] * np.sign(axes[:, 0].sum())
    assert np.abs(found / wanted - 1).max() < 1e-5


def test_reduced_rows_keep_what_ten_numbers_can(spark, sf_tiny):
    matrix = np.array([r.vals for r in read_table(spark, sf_tiny, "matrix_rows").orderBy("row_id").collect()])
    reduced = np.array([r.reduced for r in matrix_directions.matrix_reduced_rows(spark, sf_tiny).orderBy("row_id").collect()])
    least = (np.linalg.svd(matrix, compute_uv=False)[10:] ** 2).sum()
    assert (matrix**2).sum() - (reduced**2).sum() <= 1.0001 * least + 1e-9 * (matrix**2).sum()
    weights = [r.weight for r in matrix_directions.matrix_leading_direction(spark, sf_tiny).orderBy("position").collect()]
    leading = np.linalg.svd(matrix)[2][0]
    assert np.allclose(weights, leading * np.sign(leading.sum()), rtol=1e-5, atol=0)


@pytest.mark.parametrize("vals", [None, [1.0], [1.0, None], [1.0, float("nan")], [1.0, float("inf")]])
def test_odd_rows_are_errors(spark, vals):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, vals)], SCHEMA)
    with pytest.raises(ValueError):
        matrix_directions.leading_directions(df, "vals", 1)
    assert matrix_directions.leading_directions(df.limit(0), "vals", 1).count() == 0


def test_replica_load_matches_duckdb(spark, sf_tiny):
    assert_matches_duckdb(kv_service.kv_replica_load(spark, sf_tiny), sf_tiny, kv_service.KV_REPLICA_LOAD_DUCKDB)
