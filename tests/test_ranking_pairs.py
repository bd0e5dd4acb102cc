"""Distributed ranking and the pair grid against brute force on skewed made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinemill.operators import ranking
from tests.helpers import multiset


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 20)}"
        rows.append((group, rnd.randint(0, 5), i % 50))
    rows += [("hot", 3, 7)] * 40  # exact copies tied on every ordering value
    return spark.createDataFrame(rows, "g string, score int, id int"), rows


def test_rank_within_matches_brute_force(spark, partition_layout):
    df, rows = _skewed(spark)
    out = ranking.rank_within(df, ["g"], [F.col("score").desc(), F.col("id").asc()], "rank").collect()
    expected = []
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for g, members in by_group.items():
        members.sort(key=lambda r: (-r[1], r[2]))
        expected += [(g, m[1], m[2], i + 1) for i, m in enumerate(members)]
    assert multiset(out) == multiset(expected)


def test_positions_number_whole_table(spark, partition_layout):
    df = spark.range(0, 2500).select((F.col("id") * 7 % 2500).alias("k"))
    out = ranking.positions(df, [F.col("k").asc()], "n").collect()
    assert sorted((r.k, r.n) for r in out) == [(k, k + 1) for k in range(2500)]


def test_top_k_within(spark):
    df, rows = _skewed(spark)
    out = ranking.top_k_within(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 3, "rank")
    assert out.groupBy("g").agg(F.max("rank").alias("m")).filter("m > 3").count() == 0
