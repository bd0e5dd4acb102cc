"""Key/value state, lookups and replay; matrix-vector products and hit ratios."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cinemill.operators import numeric
from cinemill.plans import compute_demos as cdm
from cinemill.plans import kv_service as kv
from tests.helpers import assert_matches_duckdb, multiset

T0 = dt.datetime(2026, 3, 1)


def _writes(spark, rows):
    return spark.createDataFrame(
        [(i, k, v, T0 + dt.timedelta(seconds=s)) for i, k, v, s in rows], "write_id long, key string, value string, set_at timestamp_ntz"
    )


def test_same_set_at_goes_to_greater_write_id(spark):
    writes = _writes(spark, [(5, "k", "late", 10), (4, "k", "early", 10)])
    assert kv.state_of(writes).first().value == "late"


def test_replay_brute_force_with_hot_key(spark, partition_layout):
    # Made-up service log: one hot key, late and repeated writes, reads before any write.
    ws = [(i, "hot" if i % 3 else f"k{i % 7}", f"v{i}", (i * 37) % 500) for i in range(300)]
    ws += ws[:20]
    rs = [(1000 + j, "hot" if j % 2 else f"k{j % 9}", (j * 53) % 520) for j in range(400)]
    rs += rs[:10]
    writes = _writes(spark, ws)
    reads = spark.createDataFrame([(r, k, T0 + dt.timedelta(seconds=s)) for r, k, s in rs],
                                  "read_id long, key string, read_at timestamp_ntz")
    out = kv.replay_of(writes, reads).collect()
    expected = {}
    for rid, key, s in rs:
        cands = [(ws_s, wid, v) for wid, k, v, ws_s in ws if k == key and ws_s <= s]
        best = max(cands) if cands else None
        expected[rid] = (rid, key, T0 + dt.timedelta(seconds=s), best[2] if best else None, "ok" if best else "not_found")
    assert multiset(out) == multiset(expected.values())


@pytest.mark.parametrize("name", ["kv_apply_writes", "kv_state_as_of", "kv_get_lookup", "kv_read_replay"])
def test_kv_matches_duckdb(spark, data_root, name):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        assert_matches_duckdb(getattr(kv, name)(spark, folder), folder, getattr(kv, f"{name.upper()}_DUCKDB"))


def test_as_of_after_last_write_equals_final_state(spark, sf_small):
    late = kv.kv_state_as_of(spark, sf_small, "2100-01-01 00:00:00")
    assert multiset(late.collect()) == multiset(kv.kv_apply_writes(spark, sf_small).collect())


def test_apply_writes_job_is_idempotent(spark, sf_small, tmp_path):
    table = str(tmp_path / "state")
    first = kv.apply_writes_job(spark, f"{sf_small}/kv_writes.parquet", table).collect()
    again = kv.apply_writes_job(spark, f"{sf_small}/kv_writes.parquet", table).collect()
    assert multiset(first) == multiset(again) == multiset(kv.kv_apply_writes(spark, sf_small).collect())


def test_dot_products(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "row_id long, vals array<double>")
    out = numeric.matrix_vector(rows, "row_id", "vals", F.array(F.lit(5.0), F.lit(6.0))).collect()
    assert sorted(tuple(r) for r in out) == [(1, 17.0), (2, 39.0)]
    with pytest.raises(Exception):
        numeric.matrix_vector(rows, "row_id", "vals", F.array(F.lit(5.0))).collect()
    with pytest.raises(Exception):
        numeric.matrix_vector(rows, "row_id", "vals", F.array(F.lit(5.0), F.lit(None).cast("double"))).collect()


def test_hit_ratio(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (0.5, 0.5), (1.0, 1.0)], "x double, y double")
    hit = F.col("x") * F.col("x") + F.col("y") * F.col("y") <= 1.0
    assert tuple(numeric.hit_ratio(pts, hit, 4.0).first()) == (3, 4, 3.0)
    assert numeric.hit_ratio(pts.limit(0), hit, 4.0).first().estimate is None


@pytest.mark.parametrize("name", ["matrix_vector_product", "matrix_vector_all_probes", "pi_hit_ratio",
                                  "pi_estimate_convergence"])
def test_numeric_matches_duckdb(spark, sf_small, name):
    assert_matches_duckdb(getattr(cdm, name)(spark, sf_small), sf_small, getattr(cdm, f"{name.upper()}_DUCKDB"))


def test_convergence_law(spark, sf_small):
    rows = {r.n: r for r in cdm.pi_estimate_convergence(spark, sf_small).collect()}
    whole = cdm.pi_hit_ratio(spark, sf_small).first()
    assert rows[whole.total].hits == whole.hits
    assert sorted(rows) == [10, 100, 1000, whole.total]
    assert all(math.isclose(r.abs_error, abs(r.estimate - math.pi)) for r in rows.values())


def test_all_probes_hold_each_single_product(spark, sf_small):
    every = cdm.matrix_vector_all_probes(spark, sf_small).collect()
    for vector_id in (1, 4):
        one = cdm.matrix_vector_product(spark, sf_small, vector_id).collect()
        assert multiset((r.row_id, r.y) for r in one) == multiset(
            (r.row_id, r.y) for r in every if r.vector_id == vector_id)


def test_state_as_of_includes_the_moment(spark):
    moment = T0 + dt.timedelta(seconds=10)
    writes = _writes(spark, [(1, "k", "before", 5), (2, "k", "at", 10), (3, "k", "after", 10.000001), (4, "j", "late", 11)])
    state = kv.state_of(writes, F.lit(moment).cast("timestamp_ntz")).collect()
    assert [(r.key, r.value) for r in state] == [("k", "at")]
